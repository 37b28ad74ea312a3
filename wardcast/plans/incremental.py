"""Bringing a stored shift summary up to date with visits that arrived later.

The store keeps clean visits and their shift summary in one folder per month of
the visit date and merge. A log, written last, names the folders that count:
all of a month's visits, and the newest of its summaries. Readers switch to a
merge at once, files of months it does not change stay as they are, and a merge
that breaks off leaves the store as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators import clean, summaries, windows
from wardcast.operators.splits import series_order
from wardcast.runtime import cut_lineage, new_work_dir
from wardcast.sources.tables import Inputs

KEY = ["hospital", "visit_date", "shift"]
MERGE_COLUMNS = [*KEY, "patients", "triage_seq_sum", "mean_age", "male_share", "patients_roll_3", "patients_roll_9"]
VISIT_SCHEMA = (
    "visit_id long, hospital string, visit_date date, shift string, triage_level int, age int, is_male int, "
    "is_holiday int, season string, month_of_year int, weekday_name string"
)
SUMMARY_SCHEMA = (
    "hospital string, visit_date date, shift string, patients long, triage_seq_sum long, mean_age double, "
    "male_share double, patients_roll_3 double, patients_roll_9 double"
)
LOG_SCHEMA = "merge int, kind string, month string, folder string"


def _month(date: str = "visit_date") -> F.Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none")).alias("month")


def _log(spark: SparkSession, store: str) -> list:
    """The store's log: a row per month, table and merge that changed it."""
    try:
        return spark.read.schema(LOG_SCHEMA).json(f"{store}/log").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":  # nothing was merged yet
            return []
        raise


def _read(spark: SparkSession, log: list, kind: str, schema: str, months: set[str] | None = None) -> DataFrame:
    """Stored visits or summaries, of some months or all."""
    rows = sorted((r for r in log if r.kind == kind and (months is None or r.month in months)), key=lambda r: r.merge)
    folders = {r.month: r.folder for r in rows}.values() if kind == "summary" else [r.folder for r in rows]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _write(table: DataFrame, store: str, kind: str) -> list[tuple[str, str, str]]:
    """Write a table by month into a new folder; returns (kind, month, folder) of each."""
    folder = f"{store}/{kind}-{uuid.uuid4().hex[:12]}"
    table = cut_lineage(table.withColumn("month", _month()))
    table.repartition("month").write.partitionBy("month").parquet(folder)
    return [(kind, r.month, f"{folder}/month={r.month}") for r in table.select("month").distinct().collect()]


def _with_rolling_means(rows: DataFrame) -> DataFrame:
    for size in (3, 9):
        rows = windows.rolling_mean(rows, "patients", ["hospital"], series_order(), size, f"patients_roll_{size}")
    return rows.select(*MERGE_COLUMNS)


def merge_new_visits(spark: SparkSession, new_visits: DataFrame, store: str) -> int:
    """Merge clean visits into the store; returns how many were new.

    Visits are told apart by id, so merging the same ones again writes nothing.
    Only shifts that received visits are counted anew, from the visits of their
    months. The rolling means of the shifts after them follow from the summary.
    """
    log = _log(spark, store)
    fields = [field.split() for field in VISIT_SCHEMA.split(", ")]
    new_visits = cut_lineage(new_visits.select(*(F.col(name).cast(kind).alias(name) for name, kind in fields)))
    months = {r.month for r in new_visits.select(_month()).distinct().collect()}
    known = _read(spark, log, "visits", VISIT_SCHEMA, months)
    fresh = cut_lineage(new_visits.join(known.select("visit_id"), "visit_id", "left_anti"))
    count = fresh.count()
    if not count:
        return 0
    touched = fresh.filter("hospital is not null and visit_date is not null").select(*KEY).distinct()
    recount = known.join(touched, KEY, "left_semi").unionByName(fresh)
    counted = summaries.shift_summary(windows.shift_counters(recount, keyed_only=True)).select(*MERGE_COLUMNS)

    old = _read(spark, log, "summary", SUMMARY_SCHEMA)
    series = old.join(touched.select("hospital").distinct(), "hospital", "left_semi")
    updated = cut_lineage(_with_rolling_means(series.join(touched, KEY, "left_anti").unionByName(counted)))
    changed = cut_lineage(updated.exceptAll(series))
    stale = {r.month for r in changed.select(_month()).distinct().collect()}
    kept = _read(spark, log, "summary", SUMMARY_SCHEMA, stale).join(changed.select(*KEY), KEY, "left_anti")

    entries = _write(fresh, store, "visits") + _write(kept.unionByName(changed), store, "summary")
    merge = max((r.merge for r in log), default=0) + 1
    spark.createDataFrame([(merge, *e) for e in entries], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{store}/log")
    return count


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    """The current shift summary of a store."""
    return _read(spark, _log(spark, store), "summary", SUMMARY_SCHEMA)


def merge_shift_summary(spark: SparkSession, base: str, cut=None, store: str | None = None) -> DataFrame:
    """Build a summary from records received up to ``cut``, then merge the later ones, twice.

    ``cut`` defaults to 30 days before the last arrival. The second merge of the
    same records changes nothing. Returns the summary after the merges.
    """
    inputs = Inputs(spark, base)
    log = inputs.visit_log
    cut = cut or log.agg(F.max("received_at") - F.expr("INTERVAL 30 DAYS")).first()[0]
    store = store or new_work_dir(spark, "merge")

    def cleaned(rows: DataFrame) -> DataFrame:
        return clean.filter_valid_visits(clean.visit_features(rows, inputs.holiday_dates, inputs.hospital_sites, inputs.site_fallbacks))

    late = F.col("received_at") > F.lit(cut).cast("timestamp_ntz")
    merge_new_visits(spark, cleaned(log.filter(~late)), store)
    later = cut_lineage(cleaned(log.filter(late)))
    merge_new_visits(spark, later, store)
    merge_new_visits(spark, later, store)
    return read_summary(spark, store)
