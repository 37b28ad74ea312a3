"""Forecasts of coming shifts on made-up series with a repeated week."""

import datetime as dt
import random

import pytest
from wardcast.sources.versions import latest_version, read_version, write_version


def test_versions_replace_each_other(spark, tmp_path):
    root = str(tmp_path / "table")
    assert latest_version(spark, root) is None
    for n in (3, 0, 2):
        write_version(spark.range(n), root)
        assert read_version(spark, root).count() == n
    assert latest_version(spark, root) == 2
