"""Error metrics and report tables over held-out predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.temporal import shift_timestamp


def forecast_errors(predictions: DataFrame, by=("model", "hospital")) -> DataFrame:
    """Per group: rows, MAE, MSE and R squared (1 - SSE/SST; null when SST is 0)."""
    err = F.col("actual") - F.col("predicted")
    stats = predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"),
    )
    return stats.select(
        *by, "n", "mae", "mse", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2")
    )


def errors_with_total(predictions: DataFrame, columns: dict[str, str]) -> DataFrame:
    """MAE and MSE of several predictions per hospital, and over all of them where ``scope`` is 'all'.

    ``columns`` maps each column of predictions to the suffix of its errors.
    """
    error = {name: F.col("actual") - F.col(column) for column, name in columns.items()}
    measures = [m for name, e in error.items() for m in (F.avg(F.abs(e)).alias(f"mae{name}"), F.avg(e * e).alias(f"mse{name}"))]
    scope = F.when(F.grouping("hospital") == 1, "all").otherwise("hospital").alias("scope")
    return predictions.rollup("hospital").agg(scope, F.count(F.lit(1)).alias("n"), *measures)


def actual_vs_predicted(predictions: DataFrame) -> DataFrame:
    """Prediction rows on a time axis with their error and 1-based order per model and hospital."""
    w = Window.partitionBy("model", "hospital").orderBy("visit_date", "shift")
    return predictions.select(
        "model",
        "hospital",
        "visit_date",
        "shift",
        shift_timestamp(F.col("visit_date"), F.col("shift")).alias("shift_ts"),
        F.col("actual").cast("long").alias("actual"),
        "predicted",
        (F.col("predicted") - F.col("actual")).alias("error"),
    ).withColumn("seq", F.row_number().over(w).cast("int"))


def prediction_counts_by_shift(predictions: DataFrame) -> DataFrame:
    """Per model and shift: prediction rows, mean actual and mean predicted patients."""
    return predictions.groupBy("model", "shift").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
    )


MODEL_ORDER = ["mean", "tree", "forest", "gbt", "hist_gbt", "arima"]


def compare_models(errors: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per eligible hospital: each model's MAE and the model with the lowest one (list order on a tie)."""
    wide = errors.groupBy("hospital").pivot("model", MODEL_ORDER).agg(F.first("mae"))
    ranks = F.array(
        *[F.struct(F.col(m).alias("mae"), F.lit(i).alias("rank"), F.lit(m).alias("name")) for i, m in enumerate(MODEL_ORDER)]
    )
    present = F.filter(ranks, lambda s: s["mae"].isNotNull())
    best = F.array_min(present)["name"]
    return eligible.select("hospital", F.col("n_test")).join(wide, "hospital", "left").select(
        "hospital",
        "n_test",
        *[F.col(m).alias(f"mae_{m}") for m in MODEL_ORDER],
        best.alias("best_model"),
    )
