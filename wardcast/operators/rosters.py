"""Usual patient load by weekday and shift, the shifts and holidays that stray from it, and who could help.

All jobs read the gap-filled shift summary, in which a shift without visits
counts 0 patients. A group holds one row a week of one hospital.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcast import labels
from wardcast.functions.geo import haversine_km

GROUP = ["hospital", "weekday", "shift"]
QUARTILES = [0.25, 0.5, 0.75]
# A count is unusual when it is this many interquartile ranges outside the quartiles.
FENCE = 1.5
# Days before and after a date in which ordinary days are compared with it.
ORDINARY_REACH = 28


def weekday_name(date: Column) -> Column:
    """Name of a date's weekday, whatever the export says."""
    return F.element_at(F.array(*[F.lit(name) for name in labels.WEEKDAY_NAMES]), F.weekday(date) + 1)


def roster_rows(summary: DataFrame) -> DataFrame:
    """Shifts after the period that cleaning drops, whose missing visits would look like quiet shifts.

    The thin tail of visits before that period is left out as well.
    """
    kept = summary.filter(F.col("visit_date") > F.lit(labels.EXCLUDED_PERIOD[1]).cast("date"))
    return kept.select("hospital", "visit_date", "shift", "patients", weekday_name(F.col("visit_date")).alias("weekday"))


def demand_profile(summary: DataFrame) -> DataFrame:
    """Per hospital, weekday and shift: number of shifts, and mean, spread and quartiles of their patients."""
    return (
        roster_rows(summary)
        .groupBy(*GROUP)
        .agg(
            F.count(F.lit(1)).alias("shifts"),
            F.avg("patients").alias("mean"),
            F.stddev_samp("patients").alias("std"),
            F.min("patients").alias("min"),
            *[F.percentile("patients", q).alias(f"q{int(100 * q)}") for q in QUARTILES],
            F.max("patients").alias("max"),
        )
    )


def with_usual_load(summary: DataFrame) -> DataFrame:
    """Roster rows with their group's median (``usual``) and the limits beyond which a count is unusual."""
    group = Window.partitionBy(*GROUP)
    q25, usual, q75 = (F.percentile("patients", q).over(group) for q in QUARTILES)
    rows = roster_rows(summary).withColumns({"_q25": q25, "usual": usual, "_q75": q75})
    reach = (F.col("_q75") - F.col("_q25")) * FENCE
    return rows.withColumns({"low": F.col("_q25") - reach, "high": F.col("_q75") + reach}).drop("_q25", "_q75")


def unusual_shifts(summary: DataFrame) -> DataFrame:
    """Shifts with far more ('surge') or fewer ('lull') patients than usual in their group."""
    kind = F.when(F.col("patients") > F.col("high"), "surge").when(F.col("patients") < F.col("low"), "lull")
    return (
        with_usual_load(summary)
        .select("hospital", "visit_date", "shift", "patients", "usual", "low", "high", kind.alias("kind"))
        .filter(F.col("kind").isNotNull())
    )


def surge_relief(loads: DataFrame) -> DataFrame:
    """The nearest hospital that could have taken patients of each surge, or nulls where there is none.

    ``loads`` has the rows of ``with_usual_load`` with ``lat`` and ``lon``. A
    hospital can help in a shift in which it had no more patients than usual;
    a lull does not count, as its records may be missing. Surges meet only the
    hospitals of their own shift, and each keeps a running minimum of them.
    """
    surges = loads.filter(F.col("patients") > F.col("high")).alias("s")
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    calm = loads.filter(located & F.col("patients").between(F.col("low"), F.col("usual"))).alias("c")
    same_shift = (F.col("s.visit_date") == F.col("c.visit_date")) & (F.col("s.shift") == F.col("c.shift"))
    other = F.col("s.hospital") != F.col("c.hospital")
    distance = haversine_km(F.col("s.lat"), F.col("s.lon"), F.col("c.lat"), F.col("c.lon"))
    relief = F.struct(
        distance.alias("distance_km"),
        F.col("c.hospital").alias("relief_hospital"),
        (F.col("c.usual") - F.col("c.patients")).alias("room"),
    )
    return (
        surges.join(calm, same_shift & other & F.col("s.lat").isNotNull() & F.col("s.lon").isNotNull(), "left")
        .groupBy("s.hospital", "s.visit_date", "s.shift", "s.patients", "s.usual")
        .agg(F.min(relief).alias("_relief"))
        .select(
            "hospital",
            "visit_date",
            "shift",
            "patients",
            (F.col("patients") - F.col("usual")).alias("excess"),
            "_relief.relief_hospital",
            "_relief.distance_km",
            "_relief.room",
        )
    )


def holiday_effect(summary: DataFrame, holidays: DataFrame) -> DataFrame:
    """Patients on holidays and the days beside them, against ordinary days of the same weekday.

    Ordinary days are at most ``ORDINARY_REACH`` days away and neither holidays
    nor next to one. A date beside two holidays has a row for each.
    """
    near = holidays.select("holiday", "name", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("day_offset"))
    near = near.groupBy(F.date_add("holiday", F.col("day_offset")).alias("visit_date")).agg(
        F.collect_list(F.struct("holiday", "name", "day_offset")).alias("_near")
    )
    days = roster_rows(summary).groupBy("hospital", "visit_date", "weekday").agg(F.sum("patients").alias("patients"))
    around = (
        Window.partitionBy("hospital", "weekday")
        .orderBy(F.unix_date("visit_date"))
        .rangeBetween(-ORDINARY_REACH, ORDINARY_REACH)
    )
    ordinary = F.when(F.col("_near").isNull(), F.col("patients"))
    return (
        days.join(near, "visit_date", "left")
        .withColumns({"ordinary_days": F.count(ordinary).over(around), "usual": F.avg(ordinary).over(around)})
        .select("hospital", F.inline("_near"), "visit_date", "patients", "ordinary_days", "usual")
        .withColumn("change_pct", F.try_divide((F.col("patients") - F.col("usual")) * 100, F.col("usual")))
    )
