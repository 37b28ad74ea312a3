"""CSV export round trip and the partitioned publication of visits."""

import tempfile

from wardcast.sources import csv
from wardcast.sources.csv import read_visits_csv, write_visits_csv
from wardcast.sources.tables import RAW_TEXT_COLUMNS, VISIT_LOG_SCHEMA
from wardcast.plans.stages import publish_visits_by_year, run_stages
from wardcast.plans.visits import clean_visits


def test_csv_round_trip_keeps_text_and_nulls_tokens(spark):
    # Made-up records with separators, quotes, line breaks, padding and missing-value tokens.
    odd = ["a;b", 'say "hi"', "two\nlines", "  padded ", "Área ñ", "NA", "", None, "nan", "N/A", "3.0"]
    rows = [(i, *([v] * len(RAW_TEXT_COLUMNS)), None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, VISIT_LOG_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-test-") + "/export"
    write_visits_csv(df, path)
    back = {r.visit_id: r.visit_date for r in read_visits_csv(spark, path).collect()}
    expected = {i: (None if v in (None, "", "NA", "nan", "N/A") else v) for i, v in enumerate(odd)}
    assert back == expected


def test_csv_export_is_split_into_files_of_limited_length(spark, monkeypatch):
    monkeypatch.setattr(csv, "RECORDS_PER_FILE", 10)
    rows = [(i, *(["x"] * len(RAW_TEXT_COLUMNS)), None) for i in range(35)]
    path = tempfile.mkdtemp(prefix="csv-test-") + "/export"
    write_visits_csv(spark.createDataFrame(rows, VISIT_LOG_SCHEMA).coalesce(1), path)
    assert len(read_visits_csv(spark, path).inputFiles()) == 4
    assert sorted(r.visit_id for r in read_visits_csv(spark, path).collect()) == list(range(35))


def test_publish_by_year_deals_visits_into_many_parts(spark, data_root):
    out = tempfile.mkdtemp(prefix="publish-test-") + "/visits"
    publish_visits_by_year(spark, f"{data_root}/sf0.001", out)
    files = spark.read.parquet(out).filter("year = 2022").inputFiles()
    assert sum("year=2022" in f for f in files) > 1


def test_publish_by_year_reads_back_the_clean_visits(spark, data_root):
    base = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="publish-test-") + "/visits"
    report = publish_visits_by_year(spark, base, out)
    visits = clean_visits(spark, base)
    assert report.agg({"rows": "sum"}).collect()[0][0] == visits.count()
    back = spark.read.schema(visits.schema).parquet(out).select(*visits.columns)
    assert back.exceptAll(visits).count() == 0 and visits.exceptAll(back).count() == 0


def test_run_stages_resumes_without_redoing_finished_stages(spark, data_root):
    base = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="stages-test-")
    first = {r.table_name: r.rows for r in run_stages(spark, base, out).collect()}
    assert first["visits"] == first["visits_enriched"] == clean_visits(spark, base).count()
    again = {r.table_name: r.rows for r in run_stages(spark, base, out).collect()}
    assert again == first
