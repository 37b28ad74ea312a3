"""As-of matches across silent months, intervals before shifts, and far stations, worked by hand."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wardcast.operators.weather import nearest_station, rain_before_shifts, reconcile_row_count, trailing_rain

AT = dt.datetime


def test_nearest_reading_across_silent_months(spark):
    readings = [(1, AT(2021, 1, 10, 5), 1.0), (1, AT(2021, 9, 1), 2.0), (1, AT(2021, 9, 1, 2), 4.0), (2, AT(2022, 5, 5), 8.0)]
    readings = spark.createDataFrame(readings, "station_id long, obs_ts timestamp_ntz, prcp double")
    anchors = {
        (1, AT(2021, 3, 1)): 1.0,  # 50 days after one reading, 184 before the next
        (1, AT(2021, 8, 25)): 2.0,
        (1, AT(2021, 9, 1, 1)): 2.0,  # equally far from both: the earlier one
        (1, AT(2030, 1, 1)): 4.0,
        (2, AT(2020, 1, 1)): 8.0,
        (3, AT(2021, 1, 1)): None,  # a station without readings
    }
    frame = spark.createDataFrame(list(anchors), "station_id long, anchor_ts timestamp_ntz")
    found = {(r.station_id, r.anchor_ts): r.rain for r in trailing_rain(frame, readings, hours=1).collect()}
    assert found == anchors
    near = trailing_rain(frame, readings, hours=2, tolerance_hours=1).filter("matched > 0").collect()
    assert [(r.anchor_ts, r.matched, r.rain) for r in near] == [(AT(2021, 9, 1, 1), 2, 4.0)]


def test_rain_in_the_hours_before_a_shift(spark):
    hours = [(0, 1.0), (7, 2.0), (8, 4.0), (15, None), (15, 8.0), (16, 16.0), (23, 32.0)]
    rain = spark.createDataFrame([(1, AT(2022, 2, 28, h), p) for h, p in hours], "station_id long, obs_ts timestamp_ntz, prcp double")
    found = {(r.visit_date.isoformat(), r["shift"]): r.rain_before for r in rain_before_shifts(rain).collect()}
    assert found == {("2022-02-28", "Día"): 3.0, ("2022-02-28", "Noche"): 12.0, ("2022-03-01", "Madrugada"): 48.0}


def test_stations_near_far_and_across_the_date_line(spark):
    stations = [(1, 40.0, -3.0, True), (2, 0.0, 179.5, True), (3, 0.1, -178.0, True), (4, 40.0, -3.0, True), (5, 10.0, 10.0, False)]
    stations = spark.createDataFrame(stations, "station_id long, lat double, lon double, has_hourly boolean")
    sites = {(40.01, -3.01): 1, (0.0, -179.9): 2, (-80.0, 100.0): 2, (60.0, -80.0): 1}
    found = nearest_station(spark.createDataFrame(list(sites), "lat double, lon double"), stations)
    assert {(r.lat, r.lon): r.station_id for r in found.collect()} == sites


def test_lost_and_repeated_visits_fail_the_job(spark):
    ids = spark.range(3).withColumnRenamed("id", "visit_id")
    assert reconcile_row_count(ids, ids).first().ok
    for wrong in (ids.filter("visit_id > 0"), ids.unionAll(ids.limit(1)), ids.select((F.col("visit_id") + 1).alias("visit_id"))):
        with pytest.raises(PySparkException):
            reconcile_row_count(ids, wrong).count()
