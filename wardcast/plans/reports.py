"""Calendar counts and data-quality reports over the visit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators import activity, counts, quality
from wardcast.plans.visits import clean_visits, raw_visit_log, visit_features
from wardcast.runtime import deal_rows
from wardcast.sources.tables import Inputs, RAW_TEXT_COLUMNS

# Copies of a visit agree in these columns, so they meet in one part.
COPY_KEY = ["visit_ts", "hospital", "health_zone"]


def activity_report(spark: SparkSession, base: str) -> DataFrame:
    """Visits, triage mix, patient profile and yearly change per month and year, for every place."""
    return activity.activity_report(clean_visits(spark, base))


def yearly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clean visits per calendar year."""
    return counts.yearly_counts(clean_visits(spark, base))


def weekly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clean visits per calendar year and ISO week."""
    return counts.weekly_counts(clean_visits(spark, base))


def monthly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clean visits of every month of 2021-2023, zero when empty."""
    return counts.monthly_counts(clean_visits(spark, base))


def daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clean visits per observed day."""
    return counts.daily_counts(clean_visits(spark, base))


def month_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Typed visits (before filtering) per month, one column per year."""
    return counts.month_by_year(visit_features(spark, base))


def year_over_year(spark: SparkSession, base: str) -> DataFrame:
    """Monthly percentage change from 2021 to 2022 and 2023, over the later year."""
    return counts.year_over_year(counts.month_by_year(visit_features(spark, base)))


def normalized_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Clean visits per year-month scaled to 30 observed days."""
    return counts.normalized_monthly(clean_visits(spark, base))


def extreme_months(spark: SparkSession, base: str) -> DataFrame:
    """Per year, the busiest and quietest months by normalized rate."""
    return counts.extreme_months(counts.normalized_monthly(clean_visits(spark, base)))


def extreme_days(spark: SparkSession, base: str) -> DataFrame:
    """Per year, the busiest and quietest observed days."""
    return counts.extreme_days(counts.daily_counts(clean_visits(spark, base)))


def rank_months(spark: SparkSession, base: str) -> DataFrame:
    """All year-months ranked by normalized rate."""
    return counts.rank_months(counts.normalized_monthly(clean_visits(spark, base)))


def null_profile(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Nulls per column of the typed visits, whole table or one year."""
    return quality.null_profile(visit_features(spark, base), year)


def null_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Whether zone and urban flag, and age and sex flag, are null on the same rows."""
    return quality.null_cooccurrence(visit_features(spark, base), [("health_zone", "is_urban"), ("age", "is_male")])


def missing_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Per year-month, typed visits and missing triage levels."""
    return quality.missing_by_month(visit_features(spark, base))


def missing_rows_profile(spark: SparkSession, base: str) -> DataFrame:
    """Years, urban flags and zones of the visits with no triage level."""
    return quality.missing_rows_profile(visit_features(spark, base))


def duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """Sets of typed visits equal in every column but the id."""
    return quality.duplicate_rows(deal_rows(visit_features(spark, base), Inputs(spark, base).visit_log, *COPY_KEY))


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct zones and urban flags per area and hospital."""
    return quality.distinct_counts(visit_features(spark, base))


def distinct_values_by(spark: SparkSession, base: str) -> DataFrame:
    """Per province, its areas in first-seen order."""
    return quality.distinct_values_by(visit_features(spark, base))


def entity_coverage(spark: SparkSession, base: str, year: int = 2021) -> DataFrame:
    """Hospitals overall and in one year, with their visits."""
    return quality.entity_coverage(visit_features(spark, base), year=year)


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of age over the typed visits."""
    return quality.describe_numeric(visit_features(spark, base))


def out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Typed visits with an age outside 0-117."""
    return quality.out_of_range(visit_features(spark, base))


def out_of_domain(spark: SparkSession, base: str) -> DataFrame:
    """Raw visits whose weekday name is missing or not an accepted name."""
    return quality.out_of_domain(raw_visit_log(spark, base))


def invalid_dates(spark: SparkSession, base: str) -> DataFrame:
    """Raw visits whose date is missing, out of its month, or unreadable."""
    return quality.invalid_dates(raw_visit_log(spark, base))


def malformed_times(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw times that are not HH:MM, with their rows."""
    return quality.malformed_values(raw_visit_log(spark, base))


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency table of the typed triage level."""
    return quality.value_counts(visit_features(spark, base))


def top_date_prefixes(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent 10-character prefixes of the raw date text."""
    return quality.top_values(raw_visit_log(spark, base))


def distinct_sites(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (area, lat, lon) of the clean visits."""
    return quality.distinct_sites(clean_visits(spark, base))


def unlocated_hospitals(spark: SparkSession, base: str) -> DataFrame:
    """Hospitals still missing coordinates after both lookups."""
    return quality.unlocated_entities(visit_features(spark, base))


def latest_record_per_visit(spark: SparkSession, base: str) -> DataFrame:
    """Re-sent records collapsed to the newest copy of each visit."""
    log = Inputs(spark, base).visit_log
    return quality.latest_record_per_visit(deal_rows(log, log, *RAW_TEXT_COLUMNS), RAW_TEXT_COLUMNS)


def approx_distinct_zones(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per hospital, an approximate distinct count of health zones (HyperLogLog++)."""
    from pyspark.sql import functions as F

    return clean_visits(spark, base).groupBy("hospital").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("health_zone", rsd).alias("zones_approx")
    )


def approx_age_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per hospital, approximate quartiles of age (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    from pyspark.sql import functions as F

    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return (
        clean_visits(spark, base)
        .groupBy("hospital")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "hospital",
            "n",
            F.col("_q")[0].cast("int").alias("q25"),
            F.col("_q")[1].cast("int").alias("q50"),
            F.col("_q")[2].cast("int").alias("q75"),
        )
    )


AUDIT_REPORTS = [
    "null_profile",
    "null_cooccurrence",
    "missing_by_month",
    "missing_rows_profile",
    "duplicate_rows",
    "distinct_counts",
    "distinct_values_by",
    "entity_coverage",
    "describe_numeric",
    "out_of_range",
    "out_of_domain",
    "invalid_dates",
    "malformed_times",
    "value_counts",
    "top_date_prefixes",
    "unlocated_hospitals",
]


def audit_visits(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Run every data-quality report and publish each one as a table under ``output_dir``.

    The typed visits are checkpointed once and shared by the reports. Returns
    one row per report with its location and row count.
    """
    from wardcast.runtime import cut_lineage, new_work_dir
    from wardcast.sources.sinks import write_table

    out = (output_dir or new_work_dir(spark, "audit")).rstrip("/")
    features = cut_lineage(visit_features(spark, base))
    raw = raw_visit_log(spark, base)
    reports = {
        "null_profile": quality.null_profile(features),
        "null_cooccurrence": quality.null_cooccurrence(features, [("health_zone", "is_urban"), ("age", "is_male")]),
        "missing_by_month": quality.missing_by_month(features),
        "missing_rows_profile": quality.missing_rows_profile(features),
        "duplicate_rows": quality.duplicate_rows(deal_rows(features, features, *COPY_KEY)),
        "distinct_counts": quality.distinct_counts(features),
        "distinct_values_by": quality.distinct_values_by(features),
        "entity_coverage": quality.entity_coverage(features),
        "describe_numeric": quality.describe_numeric(features),
        "out_of_range": quality.out_of_range(features),
        "out_of_domain": quality.out_of_domain(raw),
        "invalid_dates": quality.invalid_dates(raw),
        "malformed_times": quality.malformed_values(raw),
        "value_counts": quality.value_counts(features),
        "top_date_prefixes": quality.top_values(raw),
        "unlocated_hospitals": quality.unlocated_entities(features),
    }
    rows = []
    for name in AUDIT_REPORTS:
        path = f"{out}/{name}"
        write_table(reports[name], path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, location string, rows bigint")
