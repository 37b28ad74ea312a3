"""Shift windows, series eligibility and roster jobs on small hand-worked tables."""

import datetime as dt

from wardcast.operators.quality import null_cooccurrence
from wardcast.operators.rosters import demand_profile, roster_rows, unusual_shifts
from wardcast.operators.splits import eligible_series
from wardcast.operators.windows import shift_counters
from wardcast.plans import forecasting, reports
from wardcast.plans.visits import counted_visits
from wardcast.runtime import deal_rows
from wardcast.sources.tables import Inputs

VISITS = "visit_id long, hospital string, visit_date date, shift string, triage_level int, age int, is_male int"
DAY = dt.date(2022, 3, 1)


def test_visits_without_a_key_get_nulls_or_are_dropped(spark):
    rows = [
        (1, "A", DAY, "Día", 3, 40, 1),
        (2, "A", DAY, "Día", 2, 60, 0),
        (3, None, DAY, "Día", 2, 50, 1),
        (4, "A", None, None, 2, 50, 1),
    ]
    visits = spark.createDataFrame(rows, VISITS)
    found = {r.visit_id: (r.shift_seq, r.triage_seq, r.mean_age, r.male_share) for r in shift_counters(visits).collect()}
    assert found == {1: (1, 1, 50.0, 0.5), 2: (2, 1, 50.0, 0.5), 3: (None,) * 4, 4: (None,) * 4}
    assert {r.visit_id for r in shift_counters(visits, keyed_only=True).collect()} == {1, 2}


def test_visits_without_a_hospital_are_spread_over_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    visits = session.range(400).selectExpr(
        "id as visit_id", "cast(null as string) as hospital", "date'2022-03-01' as visit_date", "'Día' as shift",
        "2 as triage_level", "30 as age", "1 as is_male",
    )
    tasks = shift_counters(visits).selectExpr("spark_partition_id() as task", "shift_seq").distinct().collect()
    assert len(tasks) > 1 and all(r.shift_seq is None for r in tasks)


def test_one_read_of_the_visit_log(spark, data_root, capsys):
    base = f"{data_root}/sf0.001"
    for job in (forecasting.eligible_series, reports.null_cooccurrence):
        job(spark, base).explain()
        plan = capsys.readouterr().out
        assert plan.count("visit_log.parquet") == 1


def test_eligibility_counts_only_complete_rows(spark):
    days = [dt.date(2022, 1, 31) + dt.timedelta(days=30 * k) for k in range(6)]
    rows = [("A", d, 1.0) for d in days] + [("A", dt.date(2023, 1, 1), None), ("B", days[0], None), ("C", days[0], float("nan"))]
    summary = spark.createDataFrame(rows, "hospital string, visit_date date, mean_age double")
    found = {r.hospital: tuple(r)[1:] for r in eligible_series(summary, min_rows=6).collect()}
    assert found["A"] == (6, dt.date(2022, 3, 30), 2, 4, True)
    assert found["B"] == found["C"] == (0, None, 0, 0, False)


def test_null_pairs(spark):
    rows = spark.createDataFrame([(1, None, 1), (None, None, 1), (1, 1, None)], "a int, b int, c int")
    found = [tuple(r) for r in null_cooccurrence(rows, [("a", "b"), ("b", "b")]).collect()]
    assert found == [("a", "b", 1, 2, 1, False), ("b", "b", 2, 2, 0, True)]


def test_surges_and_lulls_of_one_weekday(spark):
    mondays = [dt.date(2022, 1, 3) + dt.timedelta(weeks=k) for k in range(9)]
    patients = [10, 11, 12, 10, 11, 12, 11, 40, 0]
    rows = [("A", d, "Día", n) for d, n in zip(mondays, patients, strict=True)]
    # Shifts of the dropped months and a group of equal counts report nothing.
    rows += [("A", dt.date(2021, 4, 26), "Día", 500)] + [("B", d, "Día", 7) for d in mondays]
    summary = spark.createDataFrame(rows, "hospital string, visit_date date, shift string, patients long")
    profile = {r.hospital: r for r in demand_profile(summary).collect()}
    assert profile["A"].weekday == "LUNES" and profile["A"].shifts == 9
    assert (profile["A"].q25, profile["A"].q50, profile["A"].q75) == (10.0, 11.0, 12.0)
    assert profile["A"].mean * 9 == sum(patients) and profile["B"].std == 0
    found = {(r.hospital, r.visit_date): (r.patients, r.usual, r.low, r.high, r.kind) for r in unusual_shifts(summary).collect()}
    assert found == {("A", mondays[7]): (40, 11.0, 7.0, 15.0, "surge"), ("A", mondays[8]): (0, 11.0, 7.0, 15.0, "lull")}


def test_rosters_start_after_the_dropped_months(spark):
    days = [dt.date(2020, 3, 2), dt.date(2020, 12, 31), dt.date(2021, 1, 1), dt.date(2021, 4, 30), dt.date(2021, 5, 1)]
    summary = spark.createDataFrame([("A", d, "Día", 5) for d in days], "hospital string, visit_date date, shift string, patients long")
    assert [r.visit_date for r in roster_rows(summary).collect()] == [days[4]]
    assert [r.shifts for r in demand_profile(summary).collect()] == [1]


def test_visits_are_dealt_once_into_parts_that_follow_the_log(spark, data_root, capsys):
    base = f"{data_root}/sf0.001"
    log = Inputs(spark, base).visit_log.repartition(3)
    assert deal_rows(log, log, "hospital").rdd.getNumPartitions() == 24
    counted_visits(spark, base).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "REPARTITION_BY_NUM" in plan


def test_newest_records_are_found_in_one_shuffle_of_many_parts(spark, data_root, capsys):
    reports.latest_record_per_visit(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "REPARTITION_BY_NUM" in plan


def test_duplicates_are_found_in_one_shuffle_of_many_parts(spark, data_root, capsys):
    reports.duplicate_rows(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "REPARTITION_BY_NUM" in plan
