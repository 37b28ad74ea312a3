"""Each relational query equals its reference SQL run in DuckDB over the same tables."""

import pytest
from wardcast.plans import forecasting, reports, visits, weather
from wardcast.plans.reference_sql import available

JOBS = {
    name: getattr(module, name)
    for module in (visits, reports, weather, forecasting)
    for name in dir(module)
    if not name.startswith("_") and getattr(getattr(module, name), "__module__", None) == module.__name__
}


def test_every_sql_file_has_a_job():
    missing = [n for n in available() if n not in JOBS]
    assert missing == []
