"""The periodic activity report: visits, triage mix and patient profile of each place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRIAGE_LEVELS = range(1, 6)
SUMS = ["visits", *(f"triage_{level}" for level in TRIAGE_LEVELS), "_male", "_sex_known", "_rural", "_origin_known"]


def _part(period: Column, month_no: Column, level: str, place: Column) -> Column:
    return F.struct(period.alias("period"), month_no.alias("_month_no"), F.lit(level).alias("level"), place.alias("place"))


def activity_report(clean: DataFrame) -> DataFrame:
    """One row per month and year for the region, each province and each hospital with visits.

    Visits are counted once per month, province, hospital and year of age. All
    periods, places and medians then come from these counts, whose number does
    not grow with the visits. ``change_pct`` compares a month with the same
    month a year earlier, as a share of the later one; years have none, since
    cleaning drops part of 2021.
    """
    month = F.trunc("visit_date", "month").alias("_month")
    counts = (
        clean.filter(F.col("visit_date").isNotNull())
        .groupBy(month, "province", "hospital", "age")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            *(F.count_if(F.col("triage_level") == level).alias(f"triage_{level}") for level in TRIAGE_LEVELS),
            F.count_if(F.col("is_male") == 1).alias("_male"),
            F.count("is_male").alias("_sex_known"),
            F.count_if(F.col("is_urban") == 0).alias("_rural"),
            F.count("is_urban").alias("_origin_known"),
        )
    )
    date_text = F.col("_month").cast("string")
    month_no = F.year("_month") * 12 + F.month("_month")
    places = {"region": F.lit(None).cast("string"), "province": F.col("province"), "hospital": F.col("hospital")}
    parts = [
        _part(period, number, level, place)
        for period, number in ((F.substring(date_text, 1, 7), month_no), (F.substring(date_text, 1, 4), F.lit(None).cast("int")))
        for level, place in places.items()
    ]
    report = (
        counts.select("age", *SUMS, F.inline(F.array(*parts)))
        .filter((F.col("level") == "region") | F.col("place").isNotNull())
        .groupBy("period", "_month_no", "level", "place")
        .agg(
            (F.sum(F.col("age") * F.col("visits")) / F.sum("visits")).alias("mean_age"),
            F.percentile("age", 0.5, F.col("visits")).alias("median_age"),
            *(F.sum(name).alias(name) for name in SUMS),
        )
    )
    year_before = Window.partitionBy("level", "place").orderBy("_month_no").rangeBetween(-12, -12)
    before = F.when(F.col("_month_no").isNotNull(), F.sum("visits").over(year_before))
    return report.select(
        "period",
        "level",
        "place",
        "visits",
        *(f"triage_{level}" for level in TRIAGE_LEVELS),
        "mean_age",
        "median_age",
        F.try_divide(F.col("_male") * 100.0, "_sex_known").alias("male_pct"),
        F.try_divide(F.col("_rural") * 100.0, "_origin_known").alias("rural_pct"),
        ((F.col("visits") - before) * 100.0 / F.col("visits")).alias("change_pct"),
    )
