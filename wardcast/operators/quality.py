"""Data-quality audits of the raw and typed visits.

Each audit returns a DataFrame report; nothing is removed from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast import labels
from wardcast.functions.temporal import DMY_DATE, HH_MM, ISO_DATE, parse_visit_date


def null_profile(features: DataFrame, year: int | None = None, exclude: Sequence[str] = ("visit_id",)) -> DataFrame:
    """Null count per column, plus a ``__total__`` row; optionally for one year of visit dates.

    One pass: a single aggregate of ``count_if(isNull)`` per column, unpivoted.
    """
    rows = features if year is None else features.filter(F.year("visit_date") == F.lit(year))
    cols = [c for c in features.columns if c not in exclude]
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "nulls")
    total = long.agg(F.sum("nulls").cast("long").alias("nulls")).select(
        F.lit("__total__").alias("column_name"), "nulls"
    )
    return long.select("column_name", F.col("nulls").cast("long")).unionByName(total)


def null_cooccurrence(features: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """For each column pair: nulls in each and rows where exactly one of the two is null."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        na, nb = F.col(a).isNull(), F.col(b).isNull()
        aggs += [
            F.count_if(na).alias(f"a{i}"),
            F.count_if(nb).alias(f"b{i}"),
            F.count_if(na != nb).alias(f"m{i}"),
        ]
    rows = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.col(f"a{i}").alias("nulls_a"),
            F.col(f"b{i}").alias("nulls_b"),
            F.col(f"m{i}").alias("mismatched"),
            (F.col(f"m{i}") == 0).alias("same_rows"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return features.agg(*aggs).select(F.inline(F.array(*rows)))


def missing_by_month(features: DataFrame, col: str = "triage_level") -> DataFrame:
    """Per year-month, visits and missing values of ``col``; the percentage is null when none are missing."""
    return (
        features.filter(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if(F.col(col).isNull()).alias("missing"))
        .withColumn("pct_missing", F.when(F.col("missing") > 0, 100.0 * F.col("missing") / F.col("visits")))
    )


def missing_rows_profile(
    features: DataFrame, col: str = "triage_level", dims: Sequence[str] = ("year", "is_urban", "health_zone")
) -> DataFrame:
    """For rows with ``col`` null: each distinct value of each dimension (null included) and its rows."""
    rows = features.filter(F.col(col).isNull()).select(*[F.col(d).cast("string").alias(d) for d in dims])
    long = rows.unpivot([], list(dims), "dimension", "value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_rows(features: DataFrame, id_col: str = "visit_id") -> DataFrame:
    """Sets of rows equal in every column but the id (nulls equal): first id, copies, surplus."""
    others = [c for c in features.columns if c != id_col]
    return (
        features.groupBy(*others)
        .agg(F.min(id_col).alias("first_visit_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("first_visit_id", "copies", (F.col("copies") - 1).alias("surplus"))
    )


def distinct_counts(features: DataFrame) -> DataFrame:
    """Distinct non-null health zones and urban flags per area and hospital."""
    return (
        features.filter(F.col("area").isNotNull() & F.col("hospital").isNotNull())
        .groupBy("area", "hospital")
        .agg(F.count_distinct("health_zone").alias("zones"), F.count_distinct("is_urban").alias("urban_levels"))
    )


def distinct_values_by(features: DataFrame, by: str = "province", col: str = "area", order_col: str = "visit_id") -> DataFrame:
    """Per ``by`` value, its distinct ``col`` values (null included) in first-seen order.

    First sightings are found by a grouped ``min``; only the small set of
    distinct pairs is collected into each list.
    """
    firsts = (
        features.filter(F.col(by).isNotNull())
        .groupBy(by, col)
        .agg(F.min(order_col).alias("_first"))
    )
    return firsts.groupBy(by).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_first", col))), lambda s: s[col]).alias(f"{col}s")
    )


def entity_coverage(features: DataFrame, col: str = "hospital", year: int = 2021) -> DataFrame:
    """Distinct non-null ``col`` values, whether each occurs in ``year``, and their rows."""
    return (
        features.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(
            F.coalesce(F.bool_or(F.year("visit_date") == F.lit(year)), F.lit(False)).alias("in_year"),
            F.count(F.lit(1)).alias("visits"),
        )
        .orderBy(col)
    )


def describe_numeric(features: DataFrame, col: str = "age") -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of ``col``.

    Spark's exact ``percentile`` keeps one counter per distinct value, so its
    state is bounded by the value domain, not by the row count.
    """
    c = F.col(col)
    return features.filter(c.isNotNull()).agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).cast("double").alias("min"),
        F.percentile(c, 0.25).alias("q25"),
        F.percentile(c, 0.5).alias("q50"),
        F.percentile(c, 0.75).alias("q75"),
        F.max(c).cast("double").alias("max"),
    )


def out_of_range(features: DataFrame, col: str = "age", lo: float = labels.AGE_MIN, hi: float = labels.AGE_MAX) -> DataFrame:
    """Rows whose ``col`` lies outside [lo, hi]; null is not flagged."""
    return features.filter(~F.col(col).between(lo, hi)).select("visit_id", col)


def out_of_domain(raw: DataFrame, col: str = "weekday_name", allowed: Sequence[str] = labels.WEEKDAY_NAMES) -> DataFrame:
    """Rows whose ``col`` is null or not exactly one of ``allowed``."""
    c = F.col(col)
    return raw.filter(c.isNull() | ~c.isin(list(allowed))).select("visit_id", col)


def _month_length(year, month):
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month.isin(4, 6, 9, 11), 30)
        .when(month == 2, F.when(leap, 29).otherwise(28))
        .otherwise(31)
    )


def invalid_dates(raw: DataFrame, col: str = "visit_date") -> DataFrame:
    """Raw dates that are missing, name a day beyond their month, or cannot be read."""
    c = F.col(col)
    iso = c.rlike(ISO_DATE)
    dmy = c.rlike(DMY_DATE)
    year = F.when(iso, F.substring(c, 1, 4)).when(dmy, F.substring(c, 7, 4)).cast("int")
    month = F.when(iso, F.substring(c, 6, 2)).when(dmy, F.substring(c, 4, 2)).cast("int")
    day = F.when(iso, F.substring(c, 9, 2)).when(dmy, F.substring(c, 1, 2)).cast("int")
    shaped = (iso | dmy) & month.between(1, 12) & day.between(1, 31)
    reason = (
        F.when(c.isNull() | (c == ""), F.lit("missing"))
        .when(shaped & (day > _month_length(year, month)), F.lit("day_out_of_month"))
        .otherwise(F.lit("unparseable"))
    )
    return raw.filter(parse_visit_date(c).isNull()).select("visit_id", col, reason.alias("reason"))


def malformed_values(raw: DataFrame, col: str = "visit_time", pattern: str = HH_MM) -> DataFrame:
    """Distinct raw values (null included) that fail ``pattern``, with their row counts."""
    return (
        raw.filter(~F.coalesce(F.col(col).rlike(pattern), F.lit(False)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def value_counts(features: DataFrame, col: str = "triage_level", count_name: str = "visits") -> DataFrame:
    """Frequency of each non-null value, most frequent first, with a 1-based position.

    The position window runs over the aggregate, one row per distinct value.
    """
    counts = features.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.orderBy(F.desc(count_name), F.asc(col))
    return counts.withColumn("position", F.row_number().over(w).cast("int"))


def top_values(raw: DataFrame, col: str = "visit_date", k: int = 10, prefix: int = 10) -> DataFrame:
    """The ``k`` most frequent ``prefix``-character prefixes of non-null ``col``, with positions."""
    counts = (
        raw.filter(F.col(col).isNotNull())
        .groupBy(F.substring(F.col(col), 1, prefix).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    top = counts.orderBy(F.desc("rows"), F.asc("prefix")).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc("prefix"))
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def unlocated_entities(features: DataFrame, col: str = "hospital") -> DataFrame:
    """Non-null ``col`` values with any row lacking lat or lon, their rows and which part is missing."""
    return (
        features.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.bool_or(F.col("lat").isNull()).alias("lat_missing"),
            F.bool_or(F.col("lon").isNull()).alias("lon_missing"),
        )
        .filter(F.col("lat_missing") | F.col("lon_missing"))
    )


def distinct_sites(visits: DataFrame) -> DataFrame:
    """Distinct non-null (area, lat, lon) with their visit counts."""
    return (
        visits.filter(F.col("area").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("area", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def latest_record_per_visit(visit_log: DataFrame, content: Sequence[str]) -> DataFrame:
    """Collapse re-sent records (equal in ``content``) to the newest copy.

    Keeps the visit id and arrival of the latest copy (higher id on a tie),
    with the copy count and the first arrival.
    """
    newest = F.struct("received_at", "visit_id")
    return (
        visit_log.groupBy(*content)
        .agg(
            F.max(newest).alias("_newest"),
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received_at"),
        )
        .select(
            F.col("_newest.visit_id").alias("visit_id"),
            F.col("_newest.received_at").alias("received_at"),
            "copies",
            "first_received_at",
        )
    )
