"""Typing, repair and filtering of raw visit records."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast import labels
from wardcast.functions.temporal import (
    cyclical,
    parse_visit_date,
    repair_time,
    season_of,
    shift_of,
    visit_timestamp,
)
from wardcast.functions.text import encode_binary, parse_decimal
from wardcast.operators.enrich import attach_coordinates, flag_holidays

# Column order of the typed visits table.
VISIT_FEATURE_COLUMNS = [
    "visit_id",
    "visit_date",
    "visit_time",
    "visit_ts",
    "weekday_name",
    "triage_level",
    "age",
    "is_male",
    "is_urban",
    "health_zone",
    "hospital",
    "area",
    "province",
    "hour",
    "day_of_year",
    "month_of_year",
    "year",
    "month",
    "day",
    "year_month",
    "hour_sin",
    "hour_cos",
    "day_sin",
    "day_cos",
    "month_sin",
    "month_cos",
    "is_holiday",
    "season",
    "shift",
    "lat",
    "lon",
]


def coerce_types(raw: DataFrame) -> DataFrame:
    """Parse dates, repair times, build the timestamp and type the numeric fields.

    Triage level and age become doubles (non-numeric text is null), sex and
    origin become the ``is_male`` / ``is_urban`` flags.
    """
    typed = raw.withColumns(
        {
            "visit_date": parse_visit_date(F.col("visit_date")),
            "visit_time": repair_time(F.col("visit_time")),
            "triage_level": parse_decimal(F.col("triage_level")),
            "age": parse_decimal(F.col("age")),
            "is_male": encode_binary(F.col("sex"), labels.SEX_CODES),
            "is_urban": encode_binary(F.col("origin"), labels.ORIGIN_CODES),
        }
    )
    return typed.withColumn("visit_ts", visit_timestamp(F.col("visit_date"), F.col("visit_time")))


def calendar_parts(typed: DataFrame) -> DataFrame:
    """Hour, day of year, month and year-month from the timestamp; year, month, day from the date."""
    ts = F.col("visit_ts")
    d = F.col("visit_date")
    parts = typed.withColumns(
        {
            "hour": F.hour(ts),
            "day_of_year": F.dayofyear(ts),
            "month_of_year": F.month(ts),
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "year_month": F.when(ts.isNotNull(), F.substring(d.cast("string"), 1, 7)),
        }
    )
    hs, hc = cyclical(F.col("hour"), 24)
    ds, dc = cyclical(F.col("day_of_year"), 365)
    ms, mc = cyclical(F.col("month_of_year"), 12)
    return parts.withColumns(
        {
            "hour_sin": hs,
            "hour_cos": hc,
            "day_sin": ds,
            "day_cos": dc,
            "month_sin": ms,
            "month_cos": mc,
            "season": season_of(ts),
            "shift": shift_of(F.col("hour")),
        }
    )


def visit_features(
    visit_log: DataFrame,
    holidays: DataFrame,
    gazetteer: DataFrame,
    fallback: DataFrame,
    holiday_match: str = "timestamp",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Type, repair and enrich every raw visit; no row is dropped.

    Narrow transformations plus broadcast joins to the small side tables, so
    the whole step runs as one stage without a shuffle. ``extra`` raw columns
    (such as ``received_at``) are carried through unchanged.
    """
    typed = calendar_parts(coerce_types(visit_log))
    flagged = flag_holidays(typed, holidays, match=holiday_match)
    located = attach_coordinates(flagged, gazetteer, fallback)
    return located.select(*VISIT_FEATURE_COLUMNS, *extra)


def _within(value: Column, low: float, high: float) -> Column:
    """Whether ``value`` lies between two numbers, naming it only once.

    Filters on typed visits run on the raw text columns, where every mention of
    a typed column parses its text again.
    """
    return F.abs(2 * value - (low + high)) <= high - low


def _in_excluded_period(d: Column) -> Column:
    first, last = (datetime.date.fromisoformat(day) for day in labels.EXCLUDED_PERIOD)
    return _within(F.datediff(d, F.lit(first)), 0, (last - first).days)


def rule_failures(visits: DataFrame) -> Column:
    """Array of the cleaning rules a typed visit fails: 'age', 'triage', 'period'."""
    age_bad = F.coalesce(~F.col("age").between(labels.AGE_MIN, labels.AGE_MAX), F.lit(True))
    triage_bad = F.col("triage_level").isNull()
    period_bad = F.coalesce(_in_excluded_period(F.col("visit_date")), F.lit(False))
    return F.filter(
        F.array(
            F.when(age_bad, F.lit("age")),
            F.when(triage_bad, F.lit("triage")),
            F.when(period_bad, F.lit("period")),
        ),
        lambda x: x.isNotNull(),
    )


def valid_visit(visits: DataFrame | None = None) -> Column:
    """Predicate of the cleaning filter: age in range, triage present, outside the dropped period.

    A null date passes the period rule.
    """
    return (
        _within(F.col("age"), labels.AGE_MIN, labels.AGE_MAX)
        & F.col("triage_level").isNotNull()
        & ~F.coalesce(_in_excluded_period(F.col("visit_date")), F.lit(False))
    )


def filter_valid_visits(features: DataFrame) -> DataFrame:
    """Keep the visits that pass the cleaning rules; triage and age become int (truncated)."""
    return features.filter(valid_visit()).withColumns(
        {
            "triage_level": F.col("triage_level").cast("int"),
            "age": F.col("age").cast("int"),
        }
    )


def rejected_visits(features: DataFrame) -> DataFrame:
    """The typed visits the cleaning filter drops, each with the rules it failed."""
    return features.filter(~F.coalesce(valid_visit(), F.lit(False))).select(
        "visit_id",
        "visit_date",
        "hospital",
        "age",
        "triage_level",
        rule_failures(features).alias("reasons"),
    )
