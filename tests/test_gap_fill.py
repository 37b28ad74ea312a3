"""The fixed shift summary fills every shift between a hospital's first and last day."""

import datetime as dt

from wardcast.operators.summaries import shift_summary_fixed

CLEAN_SCHEMA = "visit_id long, hospital string, visit_date date, shift string, visit_ts timestamp_ntz, age int, is_male int"
HOLIDAY_SCHEMA = "holiday date, name string"


def _ts(d, h):
    return dt.datetime(d.year, d.month, d.day, h)


def test_gaps_between_and_around_visits_are_filled(spark):
    d1, d3 = dt.date(2022, 3, 1), dt.date(2022, 3, 3)
    rows = [
        # Hospital A: two visits in the day shift of day 1, one early-morning visit on day 3.
        (1, "A", d1, "Día", _ts(d1, 9), 40, 1),
        (2, "A", d1, "Día", _ts(d1, 10), 60, 0),
        (3, "A", d3, "Madrugada", _ts(d3, 2), 30, None),
        # Hospital B: one evening visit only.
        (4, "B", d3, "Noche", _ts(d3, 20), 50, 1),
        # No hospital: left out.
        (5, None, d3, "Noche", _ts(d3, 21), 50, 1),
    ]
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    holidays = spark.createDataFrame([(dt.date(2022, 3, 2), "made-up holiday")], HOLIDAY_SCHEMA)
    out = {(r.hospital, r.visit_date, r.shift): r for r in shift_summary_fixed(clean, holidays).collect()}

    order = ["Madrugada", "Día", "Noche"]
    expected_a = [(d, s) for d in (d1, dt.date(2022, 3, 2), d3) for s in order]
    assert sorted(k for k in out if k[0] == "A") == sorted(("A", d, s) for d, s in expected_a)
    assert sorted(k for k in out if k[0] == "B") == sorted(("B", d3, s) for s in order)
    assert len(out) == 12

    patients_a = [out[("A", d, s)].patients for d, s in expected_a]
    assert patients_a == [0, 2, 0, 0, 0, 0, 1, 0, 0]
    assert out[("A", d1, "Día")].mean_age == 50.0
    assert out[("A", d1, "Día")].male_share == 0.5
    assert out[("A", d1, "Madrugada")].mean_age is None
    assert out[("A", dt.date(2022, 3, 2), "Día")].is_holiday == 1
    assert out[("A", d1, "Día")].is_holiday == 0

    # Rolling means use the shifts before the current one only.
    assert out[("A", d1, "Noche")].prev_roll_3 is None
    assert out[("A", dt.date(2022, 3, 2), "Madrugada")].prev_roll_3 == 2 / 3
    assert out[("A", d3, "Día")].prev_roll_3 == 1 / 3
    assert out[("A", d3, "Noche")].prev_roll_9 is None
