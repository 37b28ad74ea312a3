"""Visit counts by calendar unit and the reports built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast.functions.temporal import month_name

DEFAULT_YEARS = (2021, 2022, 2023)


def yearly_counts(visits: DataFrame) -> DataFrame:
    """Visits per calendar year of the visit date (null dates excluded)."""
    return (
        visits.filter(F.col("visit_date").isNotNull())
        .groupBy(F.year("visit_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy("year")
    )


def weekly_counts(visits: DataFrame, iso_year: bool = False) -> DataFrame:
    """Visits per (year, ISO week) of the visit date.

    By default the calendar year is paired with the ISO week, so 1 January 2021
    falls in (2021, 53); ``iso_year=True`` pairs the week with its ISO year.
    """
    d = F.col("visit_date")
    year = F.extract(F.lit("YEAROFWEEK"), d) if iso_year else F.year(d)
    return (
        visits.filter(d.isNotNull())
        .groupBy(year.cast("int").alias("year"), F.weekofyear(d).alias("week"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def daily_counts(visits: DataFrame) -> DataFrame:
    """Visits per observed date, with its year, month and day."""
    d = F.col("visit_date")
    return (
        visits.filter(d.isNotNull())
        .groupBy("visit_date")
        .agg(F.count(F.lit(1)).alias("visits"))
        .select("visit_date", F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"), "visits")
    )


def _month_counts(visits: DataFrame, years: Sequence[int]) -> DataFrame:
    d = F.col("visit_date")
    return (
        visits.filter(F.year(d).isin(list(years)))
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def monthly_counts(visits: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Visits of every month of ``years``, zero for empty months, with Spanish month names.

    The (year, month) spine is a fixed 12 x len(years) frame; the counts are
    one partial-then-final aggregate joined onto it.
    """
    spark = visits.sparkSession
    spine = spark.range(1, 13).select(F.col("id").cast("int").alias("month")).crossJoin(
        spark.createDataFrame([(int(y),) for y in years], "year int")
    )
    counts = _month_counts(visits, years)
    return (
        spine.join(counts, ["year", "month"], "left")
        .select(
            "year",
            "month",
            month_name(F.col("month")).alias("month_name"),
            F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("visits"),
        )
        .orderBy("year", "month")
    )


def month_by_year(visits: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Twelve month rows with one count column per year; an empty cell is null."""
    d = F.col("visit_date")
    counts = visits.filter(F.year(d).isin(list(years))).select(F.year(d).alias("year"), F.month(d).alias("month"))
    pivoted = counts.groupBy("month").pivot("year", list(years)).count()
    spine = visits.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return (
        spine.join(pivoted, "month", "left")
        .select("month", *[F.col(str(y)).cast("long").alias(f"visits_{y}") for y in years])
        .orderBy("month")
    )


def year_over_year(
    by_month: DataFrame, base: int = 2021, later: Sequence[int] = (2022, 2023), denominator: str = "later"
) -> DataFrame:
    """Per month, the percentage change of visits from ``base`` to each later year.

    The change is divided by the later year's count by default, as the original
    report did; ``denominator='base'`` divides by the base year.
    """
    b = F.col(f"visits_{base}")
    cols = []
    for y in later:
        v = F.col(f"visits_{y}")
        den = v if denominator == "later" else b
        cols.append(F.try_divide(100.0 * (v - b), den.cast("double")).alias(f"pct_{y}"))
    return by_month.select("month", *cols).orderBy("month")


def normalized_monthly(visits: DataFrame, days: int = 30) -> DataFrame:
    """Visits per year-month scaled to a ``days``-day month by the observed dates in it."""
    d = F.col("visit_date")
    return (
        visits.filter(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct(d).alias("observed_days"))
        .withColumn("per_30_days", F.col("visits") / F.col("observed_days") * days)
    )


def extreme_months(normalized: DataFrame) -> DataFrame:
    """Per year, the months with the highest and lowest normalized rate (earliest on a tie)."""
    v = F.col("per_30_days")
    m = F.col("month")
    return normalized.groupBy("year").agg(
        F.min_by(m, F.struct(-v, m)).alias("busiest_month"),
        F.max(v).alias("busiest_rate"),
        F.min_by(m, F.struct(v, m)).alias("quietest_month"),
        F.min(v).alias("quietest_rate"),
    )


def extreme_days(daily: DataFrame) -> DataFrame:
    """Per year, the busiest and quietest observed day and their counts (earliest on a tie)."""
    v = F.col("visits")
    d = F.col("visit_date")
    return daily.groupBy("year").agg(
        F.min_by(d, F.struct(-v, d)).alias("busiest_date"),
        F.max(v).alias("busiest_visits"),
        F.min_by(d, F.struct(v, d)).alias("quietest_date"),
        F.min(v).alias("quietest_visits"),
    )


def rank_months(normalized: DataFrame) -> DataFrame:
    """All year-months by descending normalized rate, with a unique 1-based position.

    The ranking window has no partition key; it runs over the year-month
    aggregate, which holds at most twelve rows per year of data.
    """
    w = Window.orderBy(F.desc("per_30_days"), "year", "month")
    return normalized.select(
        "year", "month", "per_30_days", F.row_number().over(w).cast("int").alias("position")
    )
