"""Surges, the hospitals that could relieve them, and holidays, on small made-up series."""

import datetime as dt

import pytest

from wardcast.operators.rosters import holiday_effect, surge_relief

LOADS = "hospital string, visit_date date, shift string, patients long, usual double, low double, high double, lat double, lon double"
DAY = dt.date(2022, 5, 2)


def load(hospital, patients, lat=0.0, lon=0.0, shift="Día"):
    return (hospital, DAY, shift, patients, 10.0, 4.0, 16.0, lat, lon)


def test_nearest_calm_hospital_takes_the_surge(spark):
    rows = [
        load("full", 20),
        load("busy", 11, lon=0.1),  # nearest, but above its usual number
        load("lull", 3, lon=0.2),  # its records may be missing
        load("other shift", 8, lon=0.1, shift="Noche"),
        load("nowhere", 30, lat=None),
        load("tie b", 7, lon=1.0),
        load("tie a", 10, lon=-1.0),
        load("far", 5, lon=2.0),
        load("alone", 17, shift="Madrugada"),
    ]
    found = {r.hospital: (r.excess, r.relief_hospital, r.distance_km, r.room) for r in surge_relief(spark.createDataFrame(rows, LOADS)).collect()}
    # One degree of longitude on the equator is 6371 * pi / 180 km.
    assert found["full"] == (10.0, "tie a", pytest.approx(111.1949, abs=1e-3), 0.0)
    assert found["nowhere"] == (20.0, None, None, None) and found["alone"] == (7.0, None, None, None)
    assert set(found) == {"full", "nowhere", "alone"}


def test_holidays_are_compared_with_ordinary_weeks(spark):
    days = [(DAY + dt.timedelta(days=d), 100 if d == 28 else 10 + d // 7) for d in range(70)]
    summary = spark.createDataFrame([("A", d, s, n) for d, n in days for s in ("Día", "Noche")], "hospital string, visit_date date, shift string, patients long")
    # Made-up holidays: day 28 and, two days later, day 30; day 29 lies beside both.
    names = {DAY + dt.timedelta(days=28): "first", DAY + dt.timedelta(days=30): "second"}
    holidays = spark.createDataFrame(list(names.items()), "holiday date, name string")
    found = {(r.name, r.day_offset): r for r in holiday_effect(summary, holidays).collect()}
    assert set(found) == {(n, o) for n in names.values() for o in (-1, 0, 1)}
    first = found["first", 0]
    # The four Mondays before had 20 to 26 patients, the four after it 30 to 36.
    assert (first.patients, first.ordinary_days, first.usual) == (200, 8, 28.0)
    assert first.change_pct == pytest.approx(100 * 172 / 28)
    assert found["first", 1].visit_date == found["second", -1].visit_date
