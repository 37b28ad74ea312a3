"""Date, time, calendar and shift expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardcast import labels

# Year 0 is not a date.
ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
HH_MM = r"^[0-9]{2}:[0-9]{2}\z"
TIME_OF_DAY = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"


def parse_visit_date(c: Column) -> Column:
    """Date text as ``yyyy-MM-dd`` or ``dd/MM/yyyy`` naming a real date, else null.

    A ``dd/MM/yyyy`` text is rearranged to ``yyyy-MM-dd`` and both go through
    Spark's built-in date cast, which rejects impossible days (``2022-02-30``)
    and is much cheaper per row than a pattern-based parser.
    """
    turned = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))
    return F.when(c.rlike(ISO_DATE), c).when(c.rlike(DMY_DATE), turned).try_cast("date")


def repair_time(c: Column) -> Column:
    """Time text: kept if exactly ``HH:MM``, else ``00:00``; null if impossible.

    A missing or malformed time becomes midnight; a well-formed time whose hour
    exceeds 23 or whose minute exceeds 59 becomes null.
    """
    return F.when(c.rlike(TIME_OF_DAY), c).when(c.rlike(HH_MM), F.lit(None)).otherwise(F.lit("00:00"))


def visit_timestamp(date_col: Column, time_col: Column) -> Column:
    """Timestamp (no zone) from a date and an ``HH:MM`` text; null if either is null."""
    return F.when(
        date_col.isNotNull() & time_col.isNotNull(),
        F.make_timestamp_ntz(
            F.year(date_col),
            F.month(date_col),
            F.dayofmonth(date_col),
            F.substring(time_col, 1, 2).cast("int"),
            F.substring(time_col, 4, 2).cast("int"),
            F.lit(0),
        ),
    )


def cyclical(c: Column, period: int) -> tuple[Column, Column]:
    """sin and cos of ``2 * pi * c / period``."""
    angle = F.lit(2 * math.pi) * c / F.lit(period)
    return F.sin(angle), F.cos(angle)


def season_of(ts: Column) -> Column:
    """Season by month and day; null stays null."""
    md = F.month(ts) * 100 + F.dayofmonth(ts)
    expr = F.when(ts.isNull(), F.lit(None).cast("string"))
    for start, name in reversed(labels.SEASON_STARTS):
        expr = expr.when(md >= start, F.lit(name))
    return expr.otherwise(F.lit(labels.SEASON_WINTER))


def shift_of(hour: Column) -> Column:
    """Shift of an hour: [0, 8) early, [8, 16) day, everything else (null too) evening."""
    return (
        F.when(hour < 8, F.lit(labels.SHIFT_EARLY))
        .when(hour < 16, F.lit(labels.SHIFT_DAY))
        .otherwise(F.lit(labels.SHIFT_EVENING))
    )


def is_sunday(c: Column) -> Column:
    """True on Sundays (Spark's ``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(c) == 1


def shift_order(shift: Column) -> Column:
    """0-based time order of a shift within its day (early, day, evening)."""
    return F.array_position(F.array(*[F.lit(s) for s in labels.SHIFTS_CHRONOLOGICAL]), shift) - 1


def shift_timestamp(date_col: Column, shift: Column, anchors: dict[str, int] | None = None) -> Column:
    """Place a shift on a time axis: its date at the shift's anchor hour."""
    anchors = anchors or labels.SHIFT_ANCHOR_HOURS
    hour = None
    for name, h in anchors.items():
        hour = F.when(shift == name, F.lit(h)) if hour is None else hour.when(shift == name, F.lit(h))
    return F.make_timestamp_ntz(
        F.year(date_col), F.month(date_col), F.dayofmonth(date_col), hour, F.lit(0), F.lit(0)
    )


def shift_label(date_col: Column, shift: Column) -> Column:
    """Text key ``yyyy-MM-dd - <shift>``."""
    return F.concat_ws(" - ", F.date_format(date_col, "yyyy-MM-dd"), shift)


def month_name(month: Column) -> Column:
    """Spanish month name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in labels.MONTH_NAMES]), month)
