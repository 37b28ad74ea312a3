"""Jobs that build the visit tables and the shift summaries from the visit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators import clean, enrich, rosters, summaries, windows
from wardcast.runtime import cut_lineage, deal_rows, new_work_dir
from wardcast.sources.tables import Inputs, RAW_TEXT_COLUMNS

ENRICHED_REPORT_COLUMNS = [
    "visit_id",
    "hospital",
    "visit_date",
    "shift",
    "triage_level",
    "shift_seq",
    "triage_seq",
    "mean_age",
    "male_share",
    "rural_pct",
]


def features_from(inputs: Inputs, visit_log: DataFrame | None = None) -> DataFrame:
    """Typed and enriched visits for ``visit_log`` (default: the whole log)."""
    log = inputs.visit_log if visit_log is None else visit_log
    return clean.visit_features(log, inputs.holiday_dates, inputs.hospital_sites, inputs.site_fallbacks)


def visit_features(spark: SparkSession, base: str) -> DataFrame:
    """Every raw visit typed, repaired and enriched with calendar, shift and coordinates."""
    return features_from(Inputs(spark, base))


def clean_visits(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned visits table: typed visits that pass the age, triage and period rules."""
    return clean.filter_valid_visits(visit_features(spark, base))


def rejected_visits(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Typed visits the cleaning drops, with the rules each one failed, as a written quarantine table."""
    rejected = clean.rejected_visits(visit_features(spark, base))
    path = path or new_work_dir(spark, "rejected-visits")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def attach_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Each visit's hospital coordinates from the gazetteer, then the fallback list."""
    inputs = Inputs(spark, base)
    located = enrich.attach_coordinates(
        inputs.visit_log.select("visit_id", "hospital"), inputs.hospital_sites, inputs.site_fallbacks
    )
    return located.select("visit_id", "hospital", "lat", "lon")


def enriched_visits(spark: SparkSession, base: str) -> DataFrame:
    """Clean visits with shift counters, shift means and rural share (all columns)."""
    return summaries.enrich_visits(clean_visits(spark, base))


def enrich_visits(spark: SparkSession, base: str) -> DataFrame:
    """Per-visit shift counters, shift means of age and sex, and the shift label's rural share."""
    return enriched_visits(spark, base).select(*ENRICHED_REPORT_COLUMNS)


def counted_visits(spark: SparkSession, base: str) -> DataFrame:
    """Clean visits of a known hospital and date, with the shift counters and means the summaries read.

    The rural share is left out: no summary column uses it, and computing it
    costs a second pass over the visits.
    """
    visits = clean_visits(spark, base).filter("hospital is not null and visit_date is not null")
    dealt = deal_rows(visits, Inputs(spark, base).visit_log, *windows.SHIFT_KEY)
    return windows.shift_counters(dealt, keyed_only=True)


def build_shift_summary(spark: SparkSession, base: str) -> DataFrame:
    """The forecasting table: one row per hospital, date and shift."""
    return summaries.shift_summary(counted_visits(spark, base))


def build_triage_summary(spark: SparkSession, base: str) -> DataFrame:
    """The shift summary split by triage level."""
    return summaries.triage_summary(counted_visits(spark, base))


def shift_summary_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Shift summary with true counts, date holidays, time order, filled gaps and lagged rolling means."""
    return summaries.shift_summary_fixed(clean_visits(spark, base), Inputs(spark, base).holiday_dates)


def demand_profile(spark: SparkSession, base: str) -> DataFrame:
    """Usual patient load per hospital, weekday and shift, for planning rosters."""
    return rosters.demand_profile(shift_summary_fixed(spark, base))


def unusual_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Surges and lulls: shifts whose patient count is an outlier for their hospital, weekday and shift."""
    return rosters.unusual_shifts(shift_summary_fixed(spark, base))


def surge_relief(spark: SparkSession, base: str) -> DataFrame:
    """For each surge, the nearest hospital that was no busier than usual in the same shift."""
    inputs = Inputs(spark, base)
    loads = rosters.with_usual_load(shift_summary_fixed(spark, base))
    # Surges and the hospitals that may help are two selections of these rows.
    return rosters.surge_relief(cut_lineage(enrich.attach_coordinates(loads, inputs.hospital_sites, inputs.site_fallbacks)))


def holiday_effect(spark: SparkSession, base: str) -> DataFrame:
    """How much busier or quieter each hospital is on and around public holidays than on ordinary days."""
    return rosters.holiday_effect(shift_summary_fixed(spark, base), Inputs(spark, base).holiday_dates)


def rural_share_by_shift(spark: SparkSession, base: str) -> DataFrame:
    """Per shift label, the percentage of rural visits among those with a known origin."""
    return summaries.rural_share(clean_visits(spark, base)).select("shift", "rural_visits", "known_origin", "rural_pct")


def daily_hospital_totals(spark: SparkSession, base: str) -> DataFrame:
    """Patients per hospital and day, with each shift's part."""
    return summaries.daily_hospital_totals(build_shift_summary(spark, base))


def select_series(
    spark: SparkSession, base: str, mode: str = "pattern", value: str = "universitario"
) -> DataFrame:
    """Shift-summary rows of the hospitals equal to a name or matching a pattern (case ignored)."""
    summary = build_shift_summary(spark, base)
    picked = (
        summaries.select_series(summary, name=value)
        if mode == "equal"
        else summaries.select_series(summary, pattern=value)
    )
    return picked.select("hospital", "visit_date", "shift", "patients", "mean_age", "male_share")


def busiest_hospital(summary: DataFrame) -> DataFrame:
    """One-row frame with the hospital that has the most shift rows (name order on a tie)."""
    return (
        summary.filter(F.col("hospital").isNotNull())
        .groupBy("hospital")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy(F.desc("_rows"), "hospital")
        .limit(1)
        .select("hospital")
    )


def age_trend(spark: SparkSession, base: str, hospital: str | None = None) -> DataFrame:
    """One hospital's shift mean age beside its 7-shift rolling mean.

    Without a name, the hospital with the longest series is used.
    """
    summary = build_shift_summary(spark, base)
    if hospital is None:
        return summaries.age_trend(summary.join(busiest_hospital(summary), "hospital", "left_semi"), None)
    return summaries.age_trend(summary, hospital)


def series_slices(spark: SparkSession, base: str, hospital: str | None = None) -> DataFrame:
    """First 100 and last 50 shifts of one hospital in time order (default: longest series)."""
    summary = build_shift_summary(spark, base)
    if hospital is None:
        return summaries.series_slices(summary.join(busiest_hospital(summary), "hospital", "left_semi"), None)
    return summaries.series_slices(summary, hospital)


def raw_visit_log(spark: SparkSession, base: str) -> DataFrame:
    """The visit log with its declared all-text schema."""
    return Inputs(spark, base).visit_log.select("visit_id", *RAW_TEXT_COLUMNS, "received_at")
