"""A stored shift summary equals a full rebuild after later visits were merged, and changes no more than it must."""

import datetime as dt
from pathlib import Path

from wardcast.plans.incremental import MERGE_COLUMNS, VISIT_SCHEMA, merge_new_visits, merge_shift_summary, read_summary
from wardcast.plans.visits import build_shift_summary


def _rows(summary):
    return {
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in summary.select(*MERGE_COLUMNS).collect()
    }


def test_merged_summary_equals_a_full_rebuild(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    merged = merge_shift_summary(spark, base, store=str(tmp_path))
    assert merged.count() == merged.select("hospital", "visit_date", "shift").distinct().count()
    assert _rows(merged) == _rows(build_shift_summary(spark, base))


def test_only_affected_shifts_change(spark, tmp_path):
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=d) for d in range(90)]
    calendar = (0, "Invierno", 1, "LUNES")
    visits = [(10 * k + h, name, day, "Día", 2, 40, 1, *calendar) for k, day in enumerate(days) for h, name in enumerate(("A", "007", ""))]
    store = str(tmp_path)
    assert merge_new_visits(spark, spark.createDataFrame(visits, VISIT_SCHEMA), store) == 270
    before, files = _rows(read_summary(spark, store)), {p: p.stat().st_mtime_ns for p in Path(store).rglob("*.parquet") if p.is_file()}

    late = spark.createDataFrame([(9999, "A", dt.date(2022, 2, 10), "Día", 1, 60, 0, *calendar)], VISIT_SCHEMA)
    assert merge_new_visits(spark, late, store) == 1
    after = _rows(read_summary(spark, store))
    changed = {(r[0], r[1]) for r in after - before}
    assert changed == {("A", dt.date(2022, 2, 10) + dt.timedelta(days=d)) for d in range(9)}
    assert len(after) == len(before) and {r[0] for r in after} == {"A", "007", ""}
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    new = {p.parent.name for p in set(Path(store).rglob("*.parquet")) - set(files)}
    assert new == {"month=2022-02"}

    everything = set(Path(store).rglob("*"))
    assert merge_new_visits(spark, late, store) == 0
    assert set(Path(store).rglob("*")) == everything
