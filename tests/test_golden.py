"""Small hand-checked cases for the visit pipeline, splits and metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardcast.operators import clean, counts, metrics, splits, summaries
from wardcast.sources.tables import HOLIDAYS_SCHEMA, SITES_SCHEMA, VISIT_LOG_SCHEMA

H = "Hospital Uno"
DAYS = ["LUNES", "MARTES", "MIÉRCOLES", "JUEVES", "VIERNES", "SÁBADO", "DOMINGO"]


def _wd(d):
    return DAYS[dt.date.fromisoformat(d).weekday()]


# Made-up visits exercising each cleaning and counting rule.
ELEVEN = [
    (1, "2022-01-06", ":", "3", "40", "Hombre"),
    (2, "2022-01-06", "07:59", "3", "20", "Mujer"),
    (3, "2022-01-06", "8:30", "3", "60", None),
    (4, "2022-01-06", "08:00", "2", "0", "Mujer"),
    (5, "2022-01-06", "25:70", "4", "30", "Hombre"),
    (6, "2022-01-06", "16:00", "4", "117", "Hombre"),
    (7, "2022-01-09", "15:59", "1", "50", "Mujer"),
    (8, "2022-01-09", "15:59", "1", "50", "Mujer"),
    (9, "2022-01-09", "10:00", "X", "33", "Hombre"),
    (10, "2022-01-09", "11:00", "5", "118", "Hombre"),
    (11, "2021-04-30", "12:00", "3", "25", "Mujer"),
]


@pytest.fixture(scope="module")
def tables(spark):
    ts = dt.datetime(2022, 2, 1)
    log = spark.createDataFrame(
        [(i, d, t, _wd(d), tr, a, s, "Urbano", "Zona", H, "Area", "Prov", ts) for i, d, t, tr, a, s in ELEVEN],
        VISIT_LOG_SCHEMA,
    )
    holidays = spark.createDataFrame([(dt.date(2022, 1, 6), "Reyes")], HOLIDAYS_SCHEMA)
    sites = spark.createDataFrame([(H, 40.0, -3.0)], SITES_SCHEMA)
    fallback = spark.createDataFrame([], SITES_SCHEMA)
    return log, holidays, sites, fallback


def test_eleven_visit_shift_summary(tables):
    feats = clean.visit_features(*tables)
    summary = summaries.shift_summary(summaries.enrich_visits(clean.filter_valid_visits(feats)))
    got = {
        (r.visit_date.isoformat(), r.shift): (r.patients, r.triage_seq_sum, round(r.mean_age, 4), r.male_share, r.is_holiday)
        for r in summary.collect()
    }
    assert got == {
        ("2022-01-06", "Día"): (1, 1, 0.0, 0.0, 0),
        ("2022-01-06", "Madrugada"): (3, 6, 40.0, 0.5, 1),
        ("2022-01-06", "Noche"): (2, 2, 73.5, 1.0, 0),
        ("2022-01-09", "Día"): (2, 3, 50.0, 0.0, 1),
    }
    roll = {(r.visit_date.isoformat(), r.shift): r.patients_roll_3 for r in summary.collect()}
    assert roll[("2022-01-06", "Noche")] == pytest.approx(2.0)
    assert roll[("2022-01-09", "Día")] == pytest.approx(7 / 3)


def test_rejected_and_clean_partition_the_log(tables):
    feats = clean.visit_features(*tables)
    kept = {r.visit_id for r in clean.filter_valid_visits(feats).select("visit_id").collect()}
    rejected = {r.visit_id: r.reasons for r in clean.rejected_visits(feats).collect()}
    assert kept.isdisjoint(rejected) and kept | set(rejected) == set(range(1, 12))
    assert rejected == {9: ["triage"], 10: ["age"], 11: ["period"]}


def test_seasons_and_shifts_at_boundaries(spark):
    days = ["2022-03-19", "2022-03-20", "2022-06-20", "2022-06-21", "2022-09-22", "2022-09-23", "2022-12-20", "2022-12-21"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(
        F.col("d"), F.col("d").cast("timestamp_ntz").alias("ts")
    )
    from wardcast.functions.temporal import season_of

    got = [r.s for r in df.select(season_of(F.col("ts")).alias("s")).orderBy("d").collect()]
    assert got == ["Invierno", "Primavera", "Primavera", "Verano", "Verano", "Otoño", "Otoño", "Invierno"]


def _series(spark, n, start="2020-01-01"):
    base = dt.date.fromisoformat(start)
    rows = []
    for i in range(n):
        d = base + dt.timedelta(days=i // 3)
        rows.append((H, d, ["Día", "Madrugada", "Noche"][i % 3], float(i % 7 + 1)))
    return spark.createDataFrame(rows, "hospital string, visit_date date, shift string, patients double")


def test_holdout_cutoff_clamps_to_month_end(spark):
    rows = spark.createDataFrame(
        [(H, dt.date(2023, 5, 31), "Día", 1.0), (H, dt.date(2023, 2, 28), "Día", 1.0), (H, dt.date(2023, 3, 1), "Día", 1.0)],
        "hospital string, visit_date date, shift string, patients double",
    )
    split = {r.visit_date: r.side for r in splits.holdout_split(rows, min_rows=0).collect()}
    assert split[dt.date(2023, 2, 28)] == "train" and split[dt.date(2023, 3, 1)] == "test"


def test_expanding_folds_for_ten_rows(spark):
    rows = _series(spark, 10).withColumn("side", F.lit("train")).withColumn(
        "position", F.row_number().over(__import__("pyspark.sql").sql.Window.orderBy("visit_date", "shift")) - 1
    )
    folds = splits.time_series_folds(rows)
    got = {}
    for r in folds.collect():
        got.setdefault((r.fold, r.role), []).append(r.position)
    assert sorted(got[(0, "train")]) == [0, 1, 2, 3] and sorted(got[(0, "test")]) == [4, 5]
    assert sorted(got[(1, "test")]) == [6, 7] and sorted(got[(2, "train")]) == list(range(8))
    assert sorted(got[(2, "test")]) == [8, 9]


def test_gapped_split_positions(spark):
    rows = _series(spark, 2500)
    parts = splits.gapped_split(rows).groupBy("role").agg(F.min("position").alias("lo"), F.max("position").alias("hi"))
    got = {r.role: (r.lo, r.hi) for r in parts.collect()}
    assert got == {"train": (0, 1451), "test": (1500, 2499)}


def test_mean_baseline_and_errors(spark):
    split = spark.createDataFrame(
        [(H, dt.date(2022, 1, d), "Día", float(p), s) for d, p, s in [(1, 2, "train"), (2, 4, "train"), (3, 6, "train"), (4, 3, "test"), (5, 7, "test")]],
        "hospital string, visit_date date, shift string, patients double, side string",
    )
    preds = splits_preds = __import__("wardcast.operators.forecast", fromlist=["x"]).mean_baseline(split)
    assert {r.predicted for r in preds.collect()} == {4.0}
    err = metrics.forecast_errors(splits_preds.withColumn("model", F.lit("mean"))).collect()[0]
    assert (err.mae, err.mse) == (2.0, 5.0) and err.r2 == pytest.approx(-0.25)


def test_year_over_year_divides_by_later_year(spark):
    grid = spark.createDataFrame([(1, 80, 100, None)], "month int, visits_2021 long, visits_2022 long, visits_2023 long")
    r = counts.year_over_year(grid).collect()[0]
    assert r.pct_2022 == pytest.approx(20.0) and r.pct_2023 is None
    r = counts.year_over_year(grid, denominator="base").collect()[0]
    assert r.pct_2022 == pytest.approx(25.0)
