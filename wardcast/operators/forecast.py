"""Per-series forecasting jobs: baseline, tuned tree models and ARIMA.

Work is distributed by series. The candidate search runs one grouped-map task
per (series, fold): the task receives that fold's rows (at most one series,
three rows a day), builds the design matrix from its training rows and scores
every candidate. Fold scores are averaged and the winner chosen with Spark
aggregates; the winner is then refitted per series on all training rows and
applied to the held-out rows. A series whose fit raises is reported with
status 'failed' and does not stop the others.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcast.models.arima import fit_arima
from wardcast.models.estimators import PREDICTORS, gbt_predictions
from wardcast.operators.features import NUMERIC_FEATURES
from wardcast.operators.metrics import forecast_errors
from wardcast.operators.splits import gapped_split, time_series_folds
from wardcast.runtime import cut_lineage, ship_library_code

ship_library_code()

KEY = ["hospital", "visit_date", "shift"]
MODEL_COLUMNS = ["hospital", "visit_date", "shift", "position", "patients", "season", *NUMERIC_FEATURES]

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("hospital", T.StringType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("shift", T.StringType()),
        T.StructField("actual", T.LongType()),
        T.StructField("predicted", T.DoubleType()),
    ]
)

OUTCOME_SCHEMA = T.StructType([*PREDICTION_SCHEMA.fields, T.StructField("status", T.StringType())])

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("hospital", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("candidate", T.IntegerType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

# Candidate grids of the tuned models, in search order.
TREE_GRID = [
    {"max_depth": d, "min_split": s, "min_leaf": leaf}
    for d, s, leaf in itertools.product([4, 8, 12], [2, 10, 20], [1, 5, 10])
]
FOREST_GRID = [
    {"n_trees": n, "max_depth": d, "min_split": s, "min_leaf": leaf}
    for n, d, s, leaf in itertools.product([100, 200], [4, 8, 12], [2, 10, 20], [1, 5, 10])
]
GBT_GRID = [
    {"n_trees": n, "learning_rate": lr, "max_depth": d, "min_split": s, "min_leaf": leaf}
    for n, lr, d, s, leaf in itertools.product([100, 200], [0.01, 0.05, 0.1], [2, 4, 8], [2, 4, 8], [2, 4, 8])
]
HIST_GBT_GRID = [
    {"learning_rate": lr, "n_iter": it, "max_depth": d, "min_leaf": leaf, "l2": l2, "max_leaves": 31}
    for lr, it, d, leaf, l2 in itertools.product([0.01, 0.05, 0.1], [100, 200], [4, 8, None], [20, 50], [0.0, 0.1, 1.0])
]
GRIDS = {"tree": TREE_GRID, "forest": FOREST_GRID, "gbt": GBT_GRID, "hist_gbt": HIST_GBT_GRID}
# Fold score each model is chosen by.
CHOICE_METRIC = {"tree": "mae", "forest": "mae", "gbt": "mse", "hist_gbt": "mae"}
# Whether numeric features are standardised before fitting.
SCALED = {"tree": True, "forest": True, "gbt": True, "hist_gbt": False}


def design(train: pd.DataFrame, test: pd.DataFrame, scale: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numeric features z-scored on train, then one-hot season learned on train.

    Without ``scale`` the season comes first and the numeric features stay as they are.
    """
    numbers = [side[NUMERIC_FEATURES].astype("float64").to_numpy() for side in (train, test)]
    levels = sorted(train["season"].dropna().unique())
    seasons = [np.column_stack([np.zeros((len(side), 0)), *[(side["season"] == lv).to_numpy(float) for lv in levels]]) for side in (train, test)]
    if not scale:
        return np.hstack([seasons[0], numbers[0]]), np.hstack([seasons[1], numbers[1]])
    mu, sd = numbers[0].mean(axis=0), numbers[0].std(axis=0)
    sd[sd == 0] = 1.0
    return np.hstack([(numbers[0] - mu) / sd, seasons[0]]), np.hstack([(numbers[1] - mu) / sd, seasons[1]])


def guarded(fit, schema: T.StructType):
    """``fit`` for one series, with a single row naming the reason where it fails or its forecast is not finite."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        try:
            found = fit(pdf)
            if not np.all(np.isfinite(found["predicted"].to_numpy(float))):
                raise ValueError("non-finite forecast")
            return found.assign(status="ok")
        except Exception as exc:
            row = dict.fromkeys(schema.names) | {"hospital": pdf["hospital"].iloc[0], "status": f"failed: {exc}"}
            return pd.DataFrame([row])

    return run


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into a fixed number of partitions.

    The grouped model fits are small in bytes but heavy in CPU; a shuffle with
    an explicit partition count is not merged by adaptive execution, so the
    groups stay spread over all executor cores. With many more partitions than
    cores few of them hold several groups, and none keeps the others waiting.
    """
    n = 32 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *keys)


def _fold_rows(split: DataFrame, n_splits: int) -> DataFrame:
    folds = time_series_folds(split.select(*MODEL_COLUMNS, "side"), n_splits)
    return folds.select(*MODEL_COLUMNS, "fold", "role")


def _score_fn(model: str, grid: Sequence[dict]):
    predict = PREDICTORS[model]
    scale = SCALED[model]

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        hospital = pdf["hospital"].iloc[0]
        fold = int(pdf["fold"].iloc[0])
        pdf = pdf.sort_values("position")
        train, test = pdf[pdf["role"] == "train"], pdf[pdf["role"] == "test"]
        y = test["patients"].to_numpy(float)
        try:
            if train.empty or test.empty:
                raise ValueError("empty fold side")
            Xtr, Xte = design(train, test, scale)
            preds = predict(Xtr, train["patients"].to_numpy(float), Xte, grid)
            rows = [
                (hospital, fold, i, len(y), float(np.mean(np.abs(y - p))), float(np.mean((y - p) ** 2)), "ok")
                for i, p in enumerate(preds)
            ]
        except Exception as exc:
            rows = [(hospital, fold, i, len(y), None, None, f"failed: {exc}") for i in range(len(grid))]
        return pd.DataFrame(rows, columns=[f.name for f in SCORE_SCHEMA.fields])

    return score


def grid_scores(split: DataFrame, model: str, grid: Sequence[dict] | None = None, n_splits: int = 3) -> DataFrame:
    """Score of every candidate on every expanding fold of each series' training rows."""
    grid = list(GRIDS[model] if grid is None else grid)
    rows = spread(_fold_rows(split, n_splits), "hospital", "fold")
    return rows.groupBy("hospital", "fold").applyInPandas(_score_fn(model, grid), SCORE_SCHEMA)


def choose_candidates(scores: DataFrame, metric: str) -> DataFrame:
    """Per series, the candidate with the lowest mean fold score (earliest on a tie).

    Series where any fold failed for every candidate are left out.
    """
    # Folds are added in their order, so equal candidates get equal means.
    folds = F.array_sort(F.collect_list(F.struct("fold", F.col(metric).alias("score"))))
    per_candidate = scores.groupBy("hospital", "candidate").agg(
        (F.aggregate(folds, F.lit(0.0), lambda total, f: total + f["score"]) / F.count(F.lit(1))).alias("cv_score"),
        F.count_if(F.col("status") != "ok").alias("_failed"),
    )
    ok = per_candidate.filter((F.col("_failed") == 0) & F.col("cv_score").isNotNull())
    return ok.groupBy("hospital").agg(
        F.min_by("candidate", F.struct("cv_score", "candidate")).alias("candidate"),
        F.min("cv_score").alias("cv_score"),
    )


def _refit_fn(model: str, grid: Sequence[dict]):
    predict = PREDICTORS[model]
    scale = SCALED[model]

    def refit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        cand = grid[int(pdf["candidate"].iloc[0])]
        train, test = pdf[pdf["side"] == "train"], pdf[pdf["side"] == "test"]
        Xtr, Xte = design(train, test, scale)
        pred = predict(Xtr, train["patients"].to_numpy(float), Xte, [cand])[0]
        return pd.DataFrame(
            {
                "hospital": test["hospital"].to_numpy(),
                "visit_date": test["visit_date"].to_numpy(),
                "shift": test["shift"].to_numpy(),
                "actual": test["patients"].astype("int64").to_numpy(),
                "predicted": pred,
            }
        )

    return refit


def refit_predict(split: DataFrame, chosen: DataFrame, model: str, grid: Sequence[dict] | None = None) -> DataFrame:
    """Refit each series' chosen candidate on all its training rows and predict its test rows.

    ``status`` is 'ok'; a series that fails has one row without a prediction
    whose status names the reason.
    """
    grid = list(GRIDS[model] if grid is None else grid)
    rows = spread(split.select(*MODEL_COLUMNS, "side").join(chosen.select("hospital", "candidate"), "hospital"), "hospital")
    return rows.groupBy("hospital").applyInPandas(guarded(_refit_fn(model, grid), OUTCOME_SCHEMA), OUTCOME_SCHEMA)


def predictions_of(outcomes: DataFrame) -> DataFrame:
    """The rows of ``outcomes`` that hold a prediction."""
    return outcomes.filter(F.col("status") == "ok").drop("status")


def series_report(outcomes: DataFrame) -> DataFrame:
    """Per series: test rows, MAE, MSE, R squared, and 'ok' or the reason of its failure."""
    errors = forecast_errors(outcomes, by=("hospital",))
    status = outcomes.groupBy("hospital").agg(F.max(F.when(F.col("status") != "ok", F.col("status"))).alias("_failure"))
    return errors.join(status, "hospital").select(
        "hospital",
        F.when(F.col("_failure").isNull(), F.col("n")).otherwise(0).alias("n_test"),
        "mae",
        "mse",
        "r2",
        F.coalesce("_failure", F.lit("ok")).alias("status"),
    )


def tuned_forecast(split: DataFrame, model: str, grid: Sequence[dict] | None = None, n_splits: int = 3) -> tuple[DataFrame, DataFrame]:
    """Grid search on folds, choice, refit and holdout predictions.

    Returns ``(predictions, report)``. The report has one row per series: the
    winning parameters as JSON text, their fold score, and the columns of
    ``series_report``. Scores and forecasts are stored, so each fit runs once.
    """
    grid = list(GRIDS[model] if grid is None else grid)
    scores = cut_lineage(grid_scores(split, model, grid, n_splits))
    params = split.sparkSession.createDataFrame(
        [(i, json.dumps(c)) for i, c in enumerate(grid)], "candidate int, params string"
    )
    chosen = choose_candidates(scores, CHOICE_METRIC[model]).join(F.broadcast(params), "candidate")
    outcomes = cut_lineage(refit_predict(split, chosen, model, grid))
    searched = scores.groupBy("hospital").agg(F.max(F.when(F.col("status") != "ok", F.col("status"))).alias("_search"))
    report = (
        searched.join(chosen.drop("candidate"), "hospital", "left")
        .join(series_report(outcomes), "hospital", "left")
        .withColumn("status", F.coalesce("status", "_search"))
        .select("hospital", "params", "cv_score", "n_test", "mae", "mse", "r2", "status")
    )
    return predictions_of(outcomes), report


def mean_baseline(split: DataFrame) -> DataFrame:
    """Predict every test row with its series' training mean of ``patients``."""
    means = split.filter(F.col("side") == "train").groupBy("hospital").agg(F.avg("patients").alias("predicted"))
    return (
        split.filter(F.col("side") == "test")
        .join(means, "hospital")
        .select(*KEY, F.col("patients").alias("actual"), "predicted")
        .withColumn("abs_error", F.abs(F.col("actual") - F.col("predicted")))
    )


ARIMA_SCHEMA = T.StructType(
    [
        T.StructField("hospital", T.StringType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("shift", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("actual", T.LongType()),
        T.StructField("predicted", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def _arima_fn(order):
    p, _, q = order

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        train, test = pdf[pdf["side"] == "train"], pdf[pdf["side"] == "test"]
        pred = fit_arima(train["patients"].to_numpy(float), p, q).forecast(len(test))
        return pd.DataFrame(
            {
                "hospital": test["hospital"].to_numpy(),
                "visit_date": test["visit_date"].to_numpy(),
                "shift": test["shift"].to_numpy(),
                "step": np.arange(1, len(test) + 1, dtype=np.int32),
                "actual": test["patients"].astype("int64").to_numpy(),
                "predicted": pred,
            }
        )

    return run


def arima_forecast(split: DataFrame, order=(2, 1, 2)) -> DataFrame:
    """ARIMA fitted to each series' training rows, forecasting all its test rows in one run.

    Has the ``status`` column of ``refit_predict``.
    """
    rows = spread(split.select("hospital", "visit_date", "shift", "position", "patients", "side"), "hospital")
    return rows.groupBy("hospital").applyInPandas(guarded(_arima_fn(order), ARIMA_SCHEMA), ARIMA_SCHEMA)


BACKTEST_SCHEMA = T.StructType(
    [
        T.StructField("hospital", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("mae", T.DoubleType()),
    ]
)


def _backtest_fn(order):
    p, _, q = order

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        train, test = pdf[pdf["role"] == "train"], pdf[pdf["role"] == "test"]
        status, mae = "ok", None
        try:
            fit = fit_arima(train["patients"].to_numpy(float), p, q)
            pred = fit.forecast(len(test))
            if not np.all(np.isfinite(pred)):
                raise ValueError("non-finite forecast")
            mae = float(np.mean(np.abs(test["patients"].to_numpy(float) - pred)))
        except Exception:
            status = "failed"
        return pd.DataFrame(
            [(pdf["hospital"].iloc[0], int(pdf["fold"].iloc[0]), len(train), len(test), status, mae)],
            columns=[f.name for f in BACKTEST_SCHEMA.fields],
        )

    return run


def arima_backtest(split: DataFrame, order=(2, 1, 2), n_splits: int = 3) -> DataFrame:
    """Refit ARIMA on each expanding fold of the training rows; one row per series and fold."""
    rows = time_series_folds(split.select("hospital", "visit_date", "shift", "position", "patients", "side"), n_splits)
    rows = spread(rows, "hospital", "fold")
    return rows.groupBy("hospital", "fold").applyInPandas(_backtest_fn(order), BACKTEST_SCHEMA)


FIXED_GBT = {"n_trees": 100, "learning_rate": 0.05, "max_depth": 3, "min_split": 2, "min_leaf": 3}


def _gbt_fixed_fn(params):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        cols = NUMERIC_FEATURES + ["triage_seq_sum"]
        levels = sorted(pdf["season"].dropna().unique())[1:]
        X = np.column_stack(
            [pdf[cols].astype("float64").to_numpy()] + [(pdf["season"] == lv).to_numpy(float) for lv in levels]
        )
        is_train = (pdf["role"] == "train").to_numpy()
        test = pdf[~is_train]
        pred = gbt_predictions(X[is_train], pdf.loc[is_train, "patients"].to_numpy(float), X[~is_train], [params])[0]
        return pd.DataFrame(
            {
                "hospital": test["hospital"].to_numpy(),
                "visit_date": test["visit_date"].to_numpy(),
                "shift": test["shift"].to_numpy(),
                "actual": test["patients"].astype("int64").to_numpy(),
                "predicted": pred,
            }
        )

    return run


def gbt_fixed_forecast(summary: DataFrame, params: dict | None = None, **split_args) -> DataFrame:
    """Boosting with fixed settings on the gapped last-fold split of each long series.

    Has the ``status`` column of ``refit_predict``.
    """
    rows = spread(gapped_split(summary, **split_args).select(*MODEL_COLUMNS, "triage_seq_sum", "role"), "hospital")
    return rows.groupBy("hospital").applyInPandas(guarded(_gbt_fixed_fn(params or FIXED_GBT), OUTCOME_SCHEMA), OUTCOME_SCHEMA)
