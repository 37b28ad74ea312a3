"""Forecasting jobs over the shift summary: splits, models, scores and reports."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.functions.temporal import shift_label, shift_timestamp
from wardcast.operators import features, forecast, metrics, splits
from wardcast.plans.visits import build_shift_summary
from wardcast.runtime import cut_lineage, new_work_dir

KEY = ["hospital", "visit_date", "shift"]
# The slowest search comes first, so that the others fill the cores it leaves free.
TUNED_MODELS = ["gbt", "hist_gbt", "forest", "tree"]


def modelling_summary(spark: SparkSession, base: str) -> DataFrame:
    """The shift summary, checkpointed.

    Every model reads this frame several times; the checkpoint in the shared
    folder keeps the visit pipeline from running once per read and survives
    the loss of executors.
    """
    return cut_lineage(build_shift_summary(spark, base))


def skipped_series(summary: DataFrame) -> DataFrame:
    """The hospitals that no model forecasts, with the reason as ``status``."""
    reason = F.when(F.col("n_rows") < splits.MIN_ROWS, f"skipped: fewer than {splits.MIN_ROWS} modelling rows")
    return splits.eligible_series(summary).filter("not eligible").select(
        "hospital", reason.otherwise("skipped: no rows on one side of the cutoff").alias("status")
    )


def publish_report(report: DataFrame, model: str, path: str | None) -> None:
    """Write a model's report to ``path``, or to a new folder under the shared work folder."""
    report.write.parquet(path or new_work_dir(report.sparkSession, f"report-{model}"))


def eligible_series(spark: SparkSession, base: str) -> DataFrame:
    """Per hospital: modelling rows, cutoff, train and test sizes and eligibility."""
    return splits.eligible_series(build_shift_summary(spark, base))


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Each modelling row of an eligible hospital labelled train or test, with its position."""
    return splits.holdout_split(build_shift_summary(spark, base)).select(*KEY, "side", "position")


def time_series_folds(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the three expanding validation folds of each eligible hospital."""
    split = splits.holdout_split(build_shift_summary(spark, base))
    return splits.time_series_folds(split).select("hospital", "fold", "visit_date", "shift", "position", "role")


def gapped_split(spark: SparkSession, base: str) -> DataFrame:
    """Final fold of the gapped split of every long series."""
    return splits.gapped_split(build_shift_summary(spark, base)).select(*KEY, "position", "role")


def training_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Scaled and one-hot features of each eligible hospital, fitted on its training rows."""
    return features.training_matrix(splits.holdout_split(build_shift_summary(spark, base)))


def shift_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Each shift-summary row placed on a time axis, with a text label."""
    return build_shift_summary(spark, base).select(
        *KEY,
        shift_timestamp(F.col("visit_date"), F.col("shift")).alias("shift_ts"),
        shift_label(F.col("visit_date"), F.col("shift")).alias("shift_label"),
    )


def forecast_mean_baseline(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Holdout predictions equal to each hospital's training mean.

    Also writes each hospital's errors, or why it was skipped.
    """
    summary = modelling_summary(spark, base)
    predictions = forecast.mean_baseline(splits.holdout_split(summary))
    errors = metrics.forecast_errors(predictions, by=("hospital",)).withColumn("status", F.lit("ok"))
    publish_report(errors.unionByName(skipped_series(summary), allowMissingColumns=True), "mean", report_path)
    return predictions


def _tuned(spark: SparkSession, base: str, model: str, report_path: str | None) -> DataFrame:
    summary = modelling_summary(spark, base)
    predictions, report = forecast.tuned_forecast(splits.holdout_split(summary), model)
    publish_report(report.unionByName(skipped_series(summary), allowMissingColumns=True), model, report_path)
    return predictions


def forecast_tree(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Regression tree tuned on time folds, refitted, holdout predictions.

    Like every forecast here it also writes a report with one row per hospital:
    chosen parameters, fold score, test errors, and why a hospital has none.
    """
    return _tuned(spark, base, "tree", report_path)


def forecast_forest(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Random forest without bootstrap tuned on time folds, holdout predictions."""
    return _tuned(spark, base, "forest", report_path)


def forecast_gbt_all(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Gradient boosting tuned by squared error for every hospital, holdout predictions."""
    return _tuned(spark, base, "gbt", report_path)


def forecast_hist_gbt_all(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Histogram gradient boosting tuned by absolute error for every hospital, holdout predictions."""
    return _tuned(spark, base, "hist_gbt", report_path)


def forecast_gbt_fixed(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Fixed-setting boosting on the gapped final fold of each long series."""
    outcomes = cut_lineage(forecast.gbt_fixed_forecast(build_shift_summary(spark, base)))
    publish_report(forecast.series_report(outcomes), "gbt-fixed", report_path)
    return forecast.predictions_of(outcomes)


def forecast_arima(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """ARIMA(2,1,2) per hospital, one multi-step forecast over the holdout."""
    summary = modelling_summary(spark, base)
    outcomes = cut_lineage(forecast.arima_forecast(splits.holdout_split(summary)))
    report = forecast.series_report(outcomes).unionByName(skipped_series(summary), allowMissingColumns=True)
    publish_report(report, "arima", report_path)
    return forecast.predictions_of(outcomes)


def backtest_arima(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """ARIMA(2,1,2) refitted on three expanding folds per hospital, with fold MAE.

    Also writes each hospital's mean over the folds that did not fail.
    """
    folds = cut_lineage(forecast.arima_backtest(splits.holdout_split(modelling_summary(spark, base))))
    means = folds.groupBy("hospital").agg(F.avg("mae").alias("mean_mae"), F.count("mae").alias("folds"))
    publish_report(means, "arima-backtest", report_path)
    return folds


def grid_search_scores(spark: SparkSession, base: str) -> DataFrame:
    """Fold MAE of every regression-tree candidate per eligible hospital, and the chosen one."""
    split = splits.holdout_split(modelling_summary(spark, base))
    scores = cut_lineage(forecast.grid_scores(split, "tree"))
    wide = scores.groupBy("hospital", "candidate").agg(
        *[F.first(F.when(F.col("fold") == i, F.col("mae")), ignorenulls=True).alias(f"fold_mae_{i}") for i in range(3)]
    ).withColumn("mean_mae", (F.col("fold_mae_0") + F.col("fold_mae_1") + F.col("fold_mae_2")) / 3)
    chosen = forecast.choose_candidates(scores, "mae").select("hospital", F.col("candidate").alias("_chosen"))
    grid = spark.createDataFrame(
        [(i, c["max_depth"], c["min_split"], c["min_leaf"]) for i, c in enumerate(forecast.TREE_GRID)],
        "candidate int, max_depth int, min_split int, min_leaf int",
    )
    return (
        wide.join(F.broadcast(grid), "candidate")
        .join(chosen, "hospital", "left")
        .select(
            "hospital",
            "max_depth",
            "min_split",
            "min_leaf",
            "fold_mae_0",
            "fold_mae_1",
            "fold_mae_2",
            "mean_mae",
            F.coalesce(F.col("candidate") == F.col("_chosen"), F.lit(False)).alias("chosen"),
        )
    )


def run_models(summary: DataFrame, path: str | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Holdout predictions of every model, tagged by model name, and one report per model.

    The predictions are written as one table and read back. The searches are
    submitted together, so no core waits for the last series of one model.
    """
    spark, split = summary.sparkSession, splits.holdout_split(summary)
    parts = {"mean": forecast.mean_baseline(split)}
    reports = {"mean": metrics.forecast_errors(parts["mean"], by=("hospital",)).withColumn("status", F.lit("ok"))}
    with ThreadPoolExecutor(len(TUNED_MODELS)) as pool:
        tuned = list(pool.map(lambda model: forecast.tuned_forecast(split, model), TUNED_MODELS))
    for model, (predictions, report) in zip(TUNED_MODELS, tuned, strict=True):
        parts[model], reports[model] = predictions, report
    arima = cut_lineage(forecast.arima_forecast(split))
    parts["arima"], reports["arima"] = forecast.predictions_of(arima), forecast.series_report(arima)
    tagged = [p.select(F.lit(model).alias("model"), *KEY, "actual", "predicted") for model, p in parts.items()]
    path = path or new_work_dir(spark, "predictions")
    reduce(DataFrame.unionByName, tagged).write.parquet(path)
    return spark.read.schema(tagged[0].schema).parquet(path), reports


def all_predictions(summary: DataFrame, path: str | None = None) -> DataFrame:
    """Holdout predictions of every model as one table; also writes each model's report."""
    predictions, reports = run_models(summary, path)
    skipped = skipped_series(summary)
    for model, report in reports.items():
        publish_report(report.unionByName(skipped, allowMissingColumns=True), model, None)
    return predictions


PARAMETERS = {"trees": "int", "learning_rate": "double", "max_depth": "int", "min_split": "int", "min_leaf": "int", "l2": "double"}


def _parameter_columns(params: F.Column) -> list[F.Column]:
    """A candidate's settings from its JSON text; boosting iterations count as trees."""
    found = F.from_json(params, "n_trees int, n_iter int, " + ", ".join(f"{name} {kind}" for name, kind in PARAMETERS.items()))
    trees = F.coalesce(found["n_trees"], found["n_iter"]).alias("trees")
    return [trees, *(found[name].alias(name) for name in PARAMETERS if name != "trees")]


def forecast_run_report(spark: SparkSession, base: str, predictions_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Run every model for every hospital and tell how each run went.

    One row per model and hospital: whether it ran and if not, why; the chosen
    parameters, their validation score, and the errors on the held-out rows.
    Predictions and report are written as tables.
    """
    summary = modelling_summary(spark, base)
    split = splits.holdout_split(summary)
    _, reports = run_models(summary, predictions_path)
    folds = forecast.arima_backtest(split).groupBy("hospital").agg(F.avg("mae").alias("cv_score"))
    reports["arima"] = reports["arima"].join(folds, "hospital", "left")
    columns = "hospital string, params string, cv_score double, mae double, mse double, status string, model string"
    runs = spark.createDataFrame([], columns)
    for model, report in reports.items():
        known = [c for c in runs.columns if c in report.columns]
        runs = runs.unionByName(report.select(*known, F.lit(model).alias("model")), allowMissingColumns=True)
    hospitals = splits.eligible_series(summary).withColumn("model", F.explode(F.array(*map(F.lit, metrics.MODEL_ORDER))))
    ran = F.col("eligible") & F.coalesce(F.col("status") == "ok", F.lit(False))
    why = F.when(F.col("n_rows") < splits.MIN_ROWS, "few_rows").otherwise("empty_side")
    failure = F.coalesce(F.regexp_replace("status", "^failed: ", ""), F.lit("no forecast"))
    report = hospitals.join(runs, ["hospital", "model"], "left").select(
        "model",
        "hospital",
        F.col("n_train").cast("long").alias("n_train"),
        F.col("n_test").cast("long").alias("n_test"),
        F.when(~F.col("eligible"), "skipped").when(ran, "ok").otherwise("failed").alias("status"),
        F.when(~F.col("eligible"), why).when(~ran, failure).alias("reason"),
        *_parameter_columns(F.when(ran, F.col("params"))),
        *(F.when(ran, F.col(c)).alias(c) for c in ("cv_score", "mae", "mse")),
    )
    path = report_path or new_work_dir(spark, "run-report")
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def grid_search_scores_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Fold scores of every candidate of the forest and both boosting grids per hospital, and the chosen ones.

    The score is the mean squared error for gradient boosting and the mean
    absolute error for the others. A failed fit has no scores. The searches are
    submitted together, so no core waits for the last series of one model.
    """
    split = splits.holdout_split(modelling_summary(spark, base))
    models = ("gbt", "hist_gbt", "forest")
    with ThreadPoolExecutor(len(models)) as pool:
        searched = list(pool.map(lambda model: cut_lineage(forecast.grid_scores(split, model)), models))
    tables = []
    for model, scores in zip(models, searched, strict=True):
        metric = forecast.CHOICE_METRIC[model]
        folds = [F.max(F.when(F.col("fold") == i, F.col(metric))).alias(f"fold_score_{i}") for i in range(3)]
        wide = scores.groupBy("hospital", "candidate").agg(*folds)
        chosen = forecast.choose_candidates(scores, metric).select("hospital", F.col("candidate").alias("_chosen"))
        grid = spark.createDataFrame([(i, json.dumps(c)) for i, c in enumerate(forecast.GRIDS[model])], "candidate int, params string")
        tables.append(
            wide.join(F.broadcast(grid), "candidate")
            .join(chosen, "hospital", "left")
            .select(
                "hospital",
                F.lit(model).alias("model"),
                (F.col("candidate") + 1).alias("candidate"),
                *_parameter_columns(F.col("params")),
                *(f"fold_score_{i}" for i in range(3)),
                ((F.col("fold_score_0") + F.col("fold_score_1") + F.col("fold_score_2")) / 3).alias("mean_score"),
                F.coalesce(F.col("candidate") == F.col("_chosen"), F.lit(False)).alias("chosen"),
            )
        )
    return reduce(DataFrame.unionByName, tables)


def forecast_errors(spark: SparkSession, base: str) -> DataFrame:
    """MAE, MSE and R squared per model and hospital over the holdout."""
    return metrics.forecast_errors(all_predictions(modelling_summary(spark, base)))


def actual_vs_predicted(spark: SparkSession, base: str) -> DataFrame:
    """Actual and predicted patients per model, hospital and held-out shift on a time axis."""
    return metrics.actual_vs_predicted(all_predictions(modelling_summary(spark, base)))


def prediction_counts_by_shift(spark: SparkSession, base: str) -> DataFrame:
    """Per model and shift: held-out predictions, mean actual and mean predicted."""
    return metrics.prediction_counts_by_shift(all_predictions(modelling_summary(spark, base)))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Every model's holdout MAE per eligible hospital and the best model."""
    summary = modelling_summary(spark, base)
    errors = metrics.forecast_errors(all_predictions(summary))
    return metrics.compare_models(errors, splits.eligible_series(summary).filter("eligible"))
