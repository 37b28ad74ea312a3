"""Per-hospital eligibility, holdout cutoffs and time-ordered validation folds.

Every operator here works on the shift summary, which holds at most three rows
per hospital and day, so windows partitioned by hospital stay small however
many visits feed a hospital.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.temporal import shift_order

SERIES_KEY = "hospital"
MIN_ROWS = 100
HOLDOUT_MONTHS = 3


def series_order(chronological: bool = False) -> list:
    """Order of a series: date, then the shift as text (or in time order)."""
    if chronological:
        return [F.col("visit_date"), shift_order(F.col("shift"))]
    return [F.col("visit_date"), F.col("shift")]


def is_complete(summary: DataFrame) -> Column:
    """Whether a row has a value in every column; NaN counts as none."""
    numbers = {name for name, kind in summary.dtypes if kind in ("double", "float")}
    present = [F.col(c).isNotNull() & ~F.isnan(c) if c in numbers else F.col(c).isNotNull() for c in summary.columns]
    return reduce(Column.__and__, present)


def modelling_rows(summary: DataFrame) -> DataFrame:
    """Shift-summary rows with no null in any column (drops each series' warm-up rows)."""
    return summary.filter(is_complete(summary))


def eligible_series(summary: DataFrame, min_rows: int = MIN_ROWS, months: int = HOLDOUT_MONTHS) -> DataFrame:
    """Per hospital of the summary: modelling rows, cutoff, train and test sizes, eligibility.

    ``cutoff`` is the date of the latest modelling row minus ``months`` calendar
    months (day clamped). The summary is read once.
    """
    date = F.when(is_complete(summary), F.col("visit_date"))
    last = F.max("_date").over(Window.partitionBy(SERIES_KEY))
    rows = summary.select(SERIES_KEY, date.alias("_date")).withColumn("cutoff", F.add_months(last, -months))
    return (
        rows.groupBy(SERIES_KEY)
        .agg(
            F.count("_date").alias("n_rows"),
            F.first("cutoff").alias("cutoff"),
            F.count_if(F.col("_date") <= F.col("cutoff")).alias("n_train"),
            F.count_if(F.col("_date") > F.col("cutoff")).alias("n_test"),
        )
        .withColumn("eligible", (F.col("n_rows") >= min_rows) & (F.col("n_train") > 0) & (F.col("n_test") > 0))
    )


def holdout_split(
    summary: DataFrame,
    min_rows: int = MIN_ROWS,
    months: int = HOLDOUT_MONTHS,
    by: str | list[str] = SERIES_KEY,
    chronological: bool = False,
) -> DataFrame:
    """Modelling rows of eligible series with ``side`` ('train'/'test'), ``position`` and ``cutoff``.

    ``position`` is the 0-based place in series order. Series are formed by
    ``by`` (the hospital by default, or several columns); with ``min_rows=0`` every series with
    both sides non-empty takes part.
    """
    rows = modelling_rows(summary)
    w = Window.partitionBy(by)
    ordered = w.orderBy(*series_order(chronological))
    labelled = rows.withColumns(
        {
            "cutoff": F.add_months(F.max("visit_date").over(w), -months),
            "position": (F.row_number().over(ordered) - 1).cast("int"),
            "_n": F.count(F.lit(1)).over(w),
        }
    ).withColumn("side", F.when(F.col("visit_date") <= F.col("cutoff"), "train").otherwise("test"))
    sized = labelled.withColumns(
        {
            "_n_train": F.count_if(F.col("side") == "train").over(w),
            "_n_test": F.count_if(F.col("side") == "test").over(w),
        }
    )
    return sized.filter(
        (F.col("_n") >= min_rows) & (F.col("_n_train") > 0) & (F.col("_n_test") > 0)
    ).drop("_n", "_n_train", "_n_test")


def time_series_folds(split: DataFrame, n_splits: int = 3, by: str | list[str] = SERIES_KEY) -> DataFrame:
    """Expanding folds over the training rows of each series.

    With n training rows and ``t = n // (n_splits + 1)``, fold ``i`` tests
    positions ``[s, s + t)`` with ``s = n - (n_splits - i) * t`` and trains on
    ``[0, s)``. Adds ``fold``, ``role`` and the fold bounds; rows after a
    fold's test range are absent from it.
    """
    train = split.filter(F.col("side") == "train")
    w = Window.partitionBy(by)
    sized = train.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_t", F.floor(F.col("_n") / (n_splits + 1)))
    folds = sized.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.col("_n") - (F.lit(n_splits) - F.col("fold")) * F.col("_t")
    with_start = folds.withColumns({"fold_start": start.cast("int"), "fold_size": F.col("_t").cast("int")})
    pos = F.col("position")
    return (
        with_start.filter(pos < F.col("fold_start") + F.col("fold_size"))
        .withColumn("role", F.when(pos < F.col("fold_start"), "train").otherwise("test"))
        .drop("_n", "_t")
    )


def gapped_split(
    summary: DataFrame, gap: int = 48, max_train: int = 10_000, test_size: int = 1_000, by: str = SERIES_KEY
) -> DataFrame:
    """Final fold of a gapped time split over all modelling rows of each series.

    Tests the last ``test_size`` rows and trains on up to ``max_train`` rows
    ending ``gap`` rows before the test range. Only series with more than
    ``2 * (test_size + gap)`` rows take part.
    """
    rows = modelling_rows(summary)
    w = Window.partitionBy(by)
    numbered = rows.withColumns(
        {
            "position": (F.row_number().over(w.orderBy(*series_order())) - 1).cast("int"),
            "_n": F.count(F.lit(1)).over(w),
        }
    ).filter(F.col("_n") > 2 * (test_size + gap))
    test_start = F.col("_n") - test_size
    train_end = test_start - gap
    train_start = F.greatest(F.lit(0), train_end - max_train)
    pos = F.col("position")
    role = F.when(pos >= test_start, "test").when((pos >= train_start) & (pos < train_end), "train")
    return numbered.withColumn("role", role).filter(F.col("role").isNotNull()).drop("_n")
