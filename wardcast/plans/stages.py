"""The restartable batch entry point and the partitioned publication of visits."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators import clean, summaries
from wardcast.plans.visits import clean_visits
from wardcast.runtime import deal_rows, new_work_dir
from wardcast.sources.sinks import partition_report, read_marker, read_table_like, write_marker, write_table
from wardcast.sources.tables import Inputs, table_path

STAGE_TABLES = ["visits", "visits_enriched", "shift_summary", "triage_summary"]
INPUT_TABLES = ["visit_log", "holiday_dates", "hospital_sites", "site_fallbacks"]


def input_token(spark: SparkSession, input_dir: str) -> str:
    """Fingerprint of the input files (path, size, modification time)."""
    paths = [table_path(input_dir, t) for t in INPUT_TABLES]
    listing = (
        spark.read.format("binaryFile")
        .load(paths)
        .select("path", "length", F.col("modificationTime").cast("string").alias("mtime"))
        .orderBy("path")
        .collect()
    )
    text = "|".join(f"{r['path']}:{r['length']}:{r['mtime']}" for r in listing)
    return hashlib.sha256(f"{input_dir}|{text}".encode()).hexdigest()


def run_stages(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write visits, visits_enriched, shift_summary and triage_summary under ``output_dir``.

    Each stage reads the table the stage before it wrote and replaces its own
    table. A stage is skipped on a rerun when its completion marker matches
    the current input fingerprint and no earlier stage was redone, so a run
    that stopped part way redoes only the unfinished stages. Fails if
    enrichment changed the number of visits. Returns one row per table with
    its row count.
    """
    out = output_dir.rstrip("/")
    token = input_token(spark, input_dir)
    paths = {t: f"{out}/{t}" for t in STAGE_TABLES}
    inputs = Inputs(spark, input_dir)
    visits_like = clean.filter_valid_visits(
        clean.visit_features(inputs.visit_log, inputs.holiday_dates, inputs.hospital_sites, inputs.site_fallbacks)
    )

    def build(name: str) -> DataFrame:
        if name == "visits":
            return visits_like
        visits = read_table_like(spark, paths["visits"], visits_like)
        if name == "visits_enriched":
            return summaries.enrich_visits(visits)
        enriched = read_table_like(spark, paths["visits_enriched"], summaries.enrich_visits(visits_like))
        if name == "shift_summary":
            return summaries.shift_summary(enriched)
        return summaries.triage_summary(enriched)

    redo = False
    for name in STAGE_TABLES:
        marker = f"{out}/_stages/{name}"
        if not redo and read_marker(spark, marker) == token:
            continue
        redo = True
        write_table(build(name), paths[name])
        if name == "visits_enriched":
            n_visits = spark.read.parquet(paths["visits"]).count()
            n_enriched = spark.read.parquet(paths["visits_enriched"]).count()
            if n_visits != n_enriched:
                raise RuntimeError(f"enrichment changed the row count: {n_visits} -> {n_enriched}")
        write_marker(spark, marker, token)

    counts = [(name, spark.read.parquet(paths[name]).count()) for name in STAGE_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def run_stages_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the four stages from ``base`` into a fresh folder under the shared checkpoint folder."""
    return run_stages(spark, base, new_work_dir(spark, "stages"))


def publish_visits_by_year(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean visits partitioned by year (replacing any earlier version) and report each partition.

    Each task sorts its visits by year before it writes them, so they are dealt out first.
    """
    out = output_dir or new_work_dir(spark, "visits-by-year")
    visits = clean_visits(spark, base)
    write_table(deal_rows(visits, Inputs(spark, base).visit_log, "visit_id"), out, partition_by=["year"])
    return partition_report(read_table_like(spark, out, visits))
