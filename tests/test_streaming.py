"""Streaming jobs end equal to their batch counterparts after a stop and restart."""

import tempfile

from pyspark.sql import functions as F

from wardcast.plans.visits import clean_visits
from wardcast.sources.tables import Inputs
from wardcast.streaming import visits as streaming


def _land(spark, base, landing, part):
    log = Inputs(spark, base).visit_log
    cut = log.agg(F.expr("percentile_approx(received_at, 0.5)").alias("m")).collect()[0]["m"]
    rows = log.filter(F.col("received_at") <= cut) if part == 0 else log.filter(F.col("received_at") > cut)
    rows.repartition(3).write.mode("append").parquet(landing)


def test_ingest_and_counts_match_batch_after_restart(spark, data_root):
    base = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{work}/landing"
    for part in (0, 1):
        _land(spark, base, landing, part)
        stream = streaming.visit_stream(spark, landing, files_per_batch=2)
        streaming.ingest_visits(stream, base, f"{work}/visits", f"{work}/ck-visits")
        stream = streaming.visit_stream(spark, landing, files_per_batch=2)
        streaming.shift_counts(stream, base, f"{work}/counts", f"{work}/ck-counts")
    batch = clean_visits(spark, base)
    got = spark.read.parquet(f"{work}/visits")
    want = batch.select(*streaming.STREAM_VISIT_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    counts = streaming.latest_values(spark, f"{work}/counts", ["hospital", "visit_date", "shift"])
    expected = (
        batch.filter(F.col("hospital").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("hospital", "visit_date", "shift")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    assert counts.exceptAll(expected).count() == 0 and expected.exceptAll(counts).count() == 0


def test_small_files_share_a_batch(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    Inputs(spark, base).visit_log.limit(60).repartition(5).write.parquet(f"{tmp_path}/landing")
    streaming.shift_counts(streaming.visit_stream(spark, f"{tmp_path}/landing"), base, f"{tmp_path}/counts", f"{tmp_path}/ck")
    assert [p.name for p in (tmp_path / "counts").glob("batch_id=*")] == ["batch_id=0"]


def test_ingest_takes_small_files_together(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    Inputs(spark, base).visit_log.limit(60).repartition(4).write.parquet(f"{tmp_path}/landing")
    streaming.ingest_visits(streaming.visit_stream(spark, f"{tmp_path}/landing"), base, f"{tmp_path}/visits", f"{tmp_path}/ck")
    assert [p.name for p in (tmp_path / "ck" / "commits").glob("[0-9]*")] == ["0"]


def test_counts_keep_at_most_one_state_per_core(spark, data_root, tmp_path):
    landing, before = str(tmp_path / "landing"), spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 3))
    try:
        base = f"{data_root}/sf0.001"
        Inputs(spark, base).visit_log.limit(50).write.parquet(landing)
        streaming.shift_counts(streaming.visit_stream(spark, landing), base, str(tmp_path / "counts"), str(tmp_path / "kept"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (tmp_path / "kept/state/0").iterdir() if p.name.isdigit()]) == cores
