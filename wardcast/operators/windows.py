"""Per-shift running counters, shift means and rolling means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHIFT_KEY = ["hospital", "visit_date", "shift"]


def shift_counters(visits: DataFrame, key: Sequence[str] = SHIFT_KEY, keyed_only: bool = False) -> DataFrame:
    """Add ``shift_seq``, ``triage_seq``, ``mean_age`` and ``male_share``.

    ``shift_seq`` numbers the visits 1..n within the shift key in ``visit_id``
    (input) order, ``triage_seq`` does the same within key and triage level;
    ``mean_age`` and ``male_share`` (a 0-1 fraction of non-null ``is_male``)
    describe the whole shift. All four windows share one partitioning, so Spark
    shuffles once.

    Rows with a null hospital or date get nulls, each in a window of its own so
    that they never meet in one task. With ``keyed_only`` they are dropped first.
    """
    has_key = reduce(Column.__and__, [F.col(k).isNotNull() for k in key if k != "shift"])
    if keyed_only:
        visits, parts = visits.filter(has_key), list(key)
    else:
        parts = [*key, F.when(~has_key, F.col("visit_id"))]
    by_shift = Window.partitionBy(*parts)
    by_triage = Window.partitionBy(*parts, "triage_level")
    return visits.withColumns(
        {
            "shift_seq": F.when(has_key, F.row_number().over(by_shift.orderBy("visit_id"))).cast("long"),
            "triage_seq": F.when(has_key, F.row_number().over(by_triage.orderBy("visit_id"))).cast("long"),
            "mean_age": F.when(has_key, F.avg("age").over(by_shift)),
            "male_share": F.when(has_key, F.avg("is_male").over(by_shift)),
        }
    )


def rolling_mean(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[Column | str],
    size: int,
    out: str,
    exclude_current: bool = False,
) -> DataFrame:
    """Mean of ``value`` over the last ``size`` rows of each series.

    Includes the current row by default; with ``exclude_current`` it uses the
    ``size`` rows before it. Null until the window is full.
    """
    if exclude_current:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(-size, -1)
    else:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(1 - size, 0)
    full = F.count(F.lit(1)).over(w) == size
    return df.withColumn(out, F.when(full, F.avg(value).over(w)))
