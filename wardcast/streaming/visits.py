"""Streaming jobs: incremental cleaning, running shift counts and late-arrival counts.

The source is a folder where exported visit files land. Each job keeps its
progress (and, for aggregates, its state) in a checkpoint folder, so a
restart resumes after the last committed batch. No watermark is set: late
records are never dropped, and aggregate state is bounded by the number of
(hospital, date, shift) keys, which grows with calendar time rather than
with the number of records.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators import clean
from wardcast.sources.tables import VISIT_LOG_SCHEMA, Inputs

STREAM_VISIT_COLUMNS = [
    "visit_id",
    "visit_date",
    "visit_ts",
    "triage_level",
    "age",
    "is_male",
    "is_urban",
    "hospital",
    "is_holiday",
    "season",
    "shift",
    "lat",
    "lon",
]


# Every batch costs seconds of planning and state commits, however few records it has.
BYTES_PER_BATCH = 1 << 30


def visit_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw visit records from Parquet files landing in ``landing_dir``, with the declared schema.

    A batch takes files up to ``BYTES_PER_BATCH``, so many small files share
    one; ``files_per_batch`` limits their number instead.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(VISIT_LOG_SCHEMA).option(*limit).parquet(landing_dir)


def _features(stream: DataFrame, side_dir: str) -> DataFrame:
    side = Inputs(stream.sparkSession, side_dir)
    return clean.visit_features(stream, side.holiday_dates, side.hospital_sites, side.site_fallbacks)


def ingest_visits(stream: DataFrame, side_dir: str, visits_dir: str, checkpoint_dir: str) -> None:
    """Clean arriving records and append them to the visits table until the landed files are consumed.

    The file sink commits each batch atomically with its checkpoint, so a
    restart neither loses nor repeats a record.
    """
    visits = clean.filter_valid_visits(_features(stream, side_dir)).select(*STREAM_VISIT_COLUMNS)
    query = (
        visits.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(visits_dir)
    )
    query.awaitTermination()


def _upsert_batches(result_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch_id={batch_id}")

    return write


@contextmanager
def _one_state_per_core(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their aggregates in one part per core, or fewer if the session says so.

    Every part is loaded and committed with each batch, which for few keys takes
    longer than counting. A restarted query keeps the number it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _run_update(agg: DataFrame, result_dir: str, checkpoint_dir: str) -> None:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_upsert_batches(result_dir))
        .trigger(availableNow=True)
    )
    with _one_state_per_core(agg.sparkSession):
        query = writer.start()
    query.awaitTermination()


def latest_values(spark: SparkSession, result_dir: str, key: list[str]) -> DataFrame:
    """Current value of each key: its row from the latest batch that updated it.

    Each batch writes its updated keys to its own folder, replacing it if the
    batch is replayed after a restart, so replays never double count.
    """
    rows = spark.read.parquet(result_dir)
    values = [c for c in rows.columns if c not in key and c != "batch_id"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*key, "_v.*")


def shift_counts(stream: DataFrame, side_dir: str, result_dir: str, checkpoint_dir: str) -> None:
    """Keep running counts of clean visits per hospital, date and shift."""
    visits = clean.filter_valid_visits(_features(stream, side_dir)).filter(
        F.col("hospital").isNotNull() & F.col("visit_date").isNotNull()
    )
    agg = visits.groupBy("hospital", "visit_date", "shift").agg(F.count(F.lit(1)).alias("visits"))
    _run_update(agg, result_dir, checkpoint_dir)


def late_arrivals(stream: DataFrame, side_dir: str, result_dir: str, checkpoint_dir: str, late_hours: float = 24.0) -> None:
    """Keep per hospital and visit date the records received, the late ones and the largest delay."""
    side = Inputs(stream.sparkSession, side_dir)
    typed = clean.visit_features(
        stream, side.holiday_dates, side.hospital_sites, side.site_fallbacks, extra=["received_at"]
    ).filter(F.col("visit_ts").isNotNull() & F.col("hospital").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("visit_ts"), F.col("received_at")) / 3_600_000_000
    agg = typed.withColumn("_delay", delay).groupBy("hospital", "visit_date").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("_delay") > late_hours).alias("late"),
        F.max("_delay").alias("max_delay_hours"),
    )
    _run_update(agg, result_dir, checkpoint_dir)
