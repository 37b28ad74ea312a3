"""Shift-level summaries: the forecasting table and its variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast import labels
from wardcast.functions.temporal import is_sunday, season_of, shift_order
from wardcast.operators.windows import SHIFT_KEY, rolling_mean, shift_counters

# Columns that must all be present for a visit to enter the summaries.
SUMMARY_INPUT_COLUMNS = [
    "hospital",
    "visit_date",
    "shift",
    "triage_level",
    "mean_age",
    "male_share",
    "triage_seq",
    "shift_seq",
    "is_holiday",
    "weekday_name",
    "season",
    "month_of_year",
]

SHIFT_SUMMARY_COLUMNS = [
    "hospital",
    "visit_date",
    "shift",
    "mean_age",
    "male_share",
    "triage_seq_sum",
    "patients",
    "is_holiday",
    "season",
    "month_of_year",
    "patients_roll_3",
    "patients_roll_9",
    *labels.WEEKDAY_DUMMY_COLUMNS,
]


def rural_share(visits: DataFrame, by: str = "shift") -> DataFrame:
    """Per ``by`` value over the whole table: rural visits, known origins and their percentage.

    The percentage is rounded half to even at 2 decimals and is null when no
    origin is known.
    """
    return visits.groupBy(by).agg(
        F.count_if(F.col("is_urban") == 0).alias("rural_visits"),
        F.count("is_urban").alias("known_origin"),
    ).withColumn(
        "rural_pct",
        F.rint(F.try_divide(F.col("rural_visits") * 100.0, F.col("known_origin")) * 100) / 100,
    )


def enrich_visits(clean: DataFrame) -> DataFrame:
    """Add shift counters, shift means and the rural share of each shift label.

    The rural share is an aggregate over the three shift labels, so it has at
    most three rows and is broadcast back to every visit.
    """
    counted = shift_counters(clean)
    share = rural_share(clean).select(F.col("shift").alias("_rs_shift"), "rural_pct")
    return counted.join(
        F.broadcast(share), F.col("shift").eqNullSafe(F.col("_rs_shift")), "left"
    ).drop("_rs_shift")


def summary_input(enriched: DataFrame) -> DataFrame:
    """Enriched visits with every summary input column present."""
    return enriched.select(*SUMMARY_INPUT_COLUMNS, "visit_id").na.drop(subset=SUMMARY_INPUT_COLUMNS)


def weekday_dummies(df: DataFrame, col: str = "weekday_name") -> DataFrame:
    """One boolean column per weekday name (exact text), dropping ``col``."""
    return df.withColumns(
        {
            out: F.coalesce(F.col(col) == F.lit(name), F.lit(False))
            for name, out in zip(labels.WEEKDAY_NAMES, labels.WEEKDAY_DUMMY_COLUMNS)
        }
    ).drop(col)


def _series_order(chronological: bool) -> list:
    if chronological:
        return [F.col("visit_date"), shift_order(F.col("shift"))]
    return [F.col("visit_date"), F.col("shift")]


def shift_summary(enriched: DataFrame, shift_order_mode: str = "text") -> DataFrame:
    """One row per hospital, date and shift: the forecasting table.

    ``patients`` is the largest running counter of the shift, means are over
    the kept rows, calendar attributes come from the kept row with the lowest
    triage level, then lowest ``visit_id``. Rolling means of 3 and 9 shifts per
    hospital include the current shift; series order is the date, then the
    shift name as text unless ``shift_order_mode='chronological'``.
    """
    rows = summary_input(enriched)
    pick = F.struct("triage_level", "visit_id")
    grouped = rows.groupBy(*SHIFT_KEY).agg(
        F.avg("mean_age").alias("mean_age"),
        F.avg("male_share").alias("male_share"),
        F.sum("triage_seq").alias("triage_seq_sum"),
        F.max("shift_seq").alias("patients"),
        F.min_by(F.struct("is_holiday", "season", "month_of_year", "weekday_name"), pick).alias("_first"),
    ).select(*SHIFT_KEY, "mean_age", "male_share", "triage_seq_sum", "patients", "_first.*")
    order = _series_order(shift_order_mode == "chronological")
    out = rolling_mean(grouped, "patients", ["hospital"], order, 3, "patients_roll_3")
    out = rolling_mean(out, "patients", ["hospital"], order, 9, "patients_roll_9")
    return weekday_dummies(out).select(*SHIFT_SUMMARY_COLUMNS)


TRIAGE_SUMMARY_COLUMNS = [
    "hospital",
    "visit_date",
    "shift",
    "triage_level",
    "mean_age",
    "male_share",
    "patients",
    "is_holiday",
    "season",
    "month_of_year",
    "patients_roll_3",
    "patients_roll_9",
    *labels.WEEKDAY_DUMMY_COLUMNS,
]


def triage_summary(enriched: DataFrame, measure: str = "counter_sum") -> DataFrame:
    """One row per hospital, date, shift and triage level.

    ``patients`` is the sum of the triage running counters (n visits give
    n(n+1)/2) by default, or the plain row count with ``measure='count'``.
    Rolling means run per hospital and triage level.
    """
    rows = summary_input(enriched)
    if measure == "counter_sum":
        patients = F.sum("triage_seq")
    elif measure == "count":
        patients = F.count(F.lit(1))
    else:
        raise ValueError(f"measure must be 'counter_sum' or 'count', not {measure!r}")
    grouped = rows.groupBy(*SHIFT_KEY, "triage_level").agg(
        F.avg("mean_age").alias("mean_age"),
        F.avg("male_share").alias("male_share"),
        patients.cast("long").alias("patients"),
        F.min_by(F.struct("is_holiday", "season", "month_of_year", "weekday_name"), F.col("visit_id")).alias(
            "_first"
        ),
    ).select(*SHIFT_KEY, "triage_level", "mean_age", "male_share", "patients", "_first.*")
    order = _series_order(False)
    out = rolling_mean(grouped, "patients", ["hospital", "triage_level"], order, 3, "patients_roll_3")
    out = rolling_mean(out, "patients", ["hospital", "triage_level"], order, 9, "patients_roll_9")
    return weekday_dummies(out).select(*TRIAGE_SUMMARY_COLUMNS)


FIXED_SUMMARY_COLUMNS = [
    "hospital",
    "visit_date",
    "shift",
    "patients",
    "mean_age",
    "male_share",
    "is_holiday",
    "season",
    "month_of_year",
    "prev_roll_3",
    "prev_roll_9",
]


def shift_summary_fixed(clean: DataFrame, holidays: DataFrame) -> DataFrame:
    """Shift summary with the known defects of the forecasting table fixed.

    True visit counts, holidays by calendar date, shifts in time order, every
    (date, shift) between a hospital's first and last visit date present (empty
    shifts count 0), and rolling means over the preceding shifts only, so a
    feature never describes the shift it is used to predict.

    Gaps are filled without a calendar spine: each shift with visits gets a
    slot number (3 per day), and each one emits itself and the empty slots up
    to the next shift with visits of its hospital (the first and last shift
    also fill out their own day). The visits are read once, and the rolling
    means reuse the same partitioning by hospital.
    """
    rows = clean.filter(F.col("hospital").isNotNull() & F.col("visit_ts").isNotNull())
    counts = rows.groupBy(*SHIFT_KEY).agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("age").alias("mean_age"),
        F.avg("is_male").alias("male_share"),
    )
    n_shifts = len(labels.SHIFTS_CHRONOLOGICAL)
    slot = F.unix_date(F.col("visit_date")) * n_shifts + shift_order(F.col("shift"))
    series = Window.partitionBy("hospital").orderBy("_slot")
    day_start = F.col("_slot") - F.pmod(F.col("_slot"), F.lit(n_shifts))
    bounded = counts.withColumn("_slot", slot.cast("long")).withColumns(
        {
            "_from": F.when(F.lag("_slot").over(series).isNull(), day_start).otherwise(F.col("_slot")),
            "_to": F.coalesce(F.lead("_slot").over(series) - 1, day_start + (n_shifts - 1)),
        }
    )
    own = F.col("_s") == F.col("_slot")
    slots = bounded.select(
        "hospital",
        F.explode(F.sequence(F.col("_from"), F.col("_to"))).alias("_s"),
        "_slot",
        "patients",
        "mean_age",
        "male_share",
    ).select(
        "hospital",
        F.date_from_unix_date(F.floor(F.col("_s") / n_shifts).cast("int")).alias("visit_date"),
        F.element_at(
            F.array(*[F.lit(s) for s in labels.SHIFTS_CHRONOLOGICAL]), (F.pmod(F.col("_s"), F.lit(n_shifts)) + 1).cast("int")
        ).alias("shift"),
        F.col("_s").alias("_slot"),
        F.when(own, F.col("patients")).otherwise(F.lit(0)).cast("long").alias("patients"),
        F.when(own, F.col("mean_age")).alias("mean_age"),
        F.when(own, F.col("male_share")).alias("male_share"),
    )
    hol = holidays.select(F.col("holiday").alias("_hol"))
    filled = (
        slots.join(hol, F.col("visit_date") == F.col("_hol"), "left")
        .withColumns(
            {
                "is_holiday": F.when(is_sunday(F.col("visit_date")) | F.col("_hol").isNotNull(), 1)
                .otherwise(0)
                .cast("int"),
                "season": season_of(F.col("visit_date")),
                "month_of_year": F.month("visit_date"),
            }
        )
        .drop("_hol")
    )
    order = [F.col("_slot")]
    out = rolling_mean(filled, "patients", ["hospital"], order, 3, "prev_roll_3", exclude_current=True)
    out = rolling_mean(out, "patients", ["hospital"], order, 9, "prev_roll_9", exclude_current=True)
    return out.select(*FIXED_SUMMARY_COLUMNS)


def daily_hospital_totals(summary: DataFrame) -> DataFrame:
    """Patients per hospital and day, with each shift's patients beside the total."""
    s = F.col("shift")
    return summary.groupBy("hospital", "visit_date").agg(
        F.sum("patients").cast("long").alias("patients"),
        F.coalesce(F.sum(F.when(s == labels.SHIFT_EARLY, F.col("patients"))), F.lit(0)).cast("long").alias("madrugada"),
        F.coalesce(F.sum(F.when(s == labels.SHIFT_DAY, F.col("patients"))), F.lit(0)).cast("long").alias("dia"),
        F.coalesce(F.sum(F.when(s == labels.SHIFT_EVENING, F.col("patients"))), F.lit(0)).cast("long").alias("noche"),
        F.count(F.lit(1)).cast("int").alias("shifts"),
    )


def select_series(summary: DataFrame, name: str | None = None, pattern: str | None = None) -> DataFrame:
    """Rows of the hospitals equal to ``name`` or matching ``pattern`` (case ignored)."""
    if (name is None) == (pattern is None):
        raise ValueError("give exactly one of name or pattern")
    if name is not None:
        return summary.filter(F.col("hospital") == F.lit(name))
    return summary.filter(F.col("hospital").rlike("(?iu)" + pattern))


def age_trend(summary: DataFrame, hospital: str | None, size: int = 7) -> DataFrame:
    """A hospital's shift mean age beside its trailing ``size``-shift rolling mean.

    With ``hospital=None`` every hospital present in ``summary`` is reported.
    """
    if hospital is not None:
        summary = summary.filter(F.col("hospital") == F.lit(hospital))
    rows = summary.select("hospital", "visit_date", "shift", "mean_age")
    return rolling_mean(rows, "mean_age", ["hospital"], _series_order(False), size, f"mean_age_roll_{size}")


def series_slices(summary: DataFrame, hospital: str | None, head: int = 100, tail: int = 50) -> DataFrame:
    """First ``head`` and last ``tail`` shifts of a hospital in time order, with positions.

    With ``hospital=None`` every hospital present in ``summary`` is sliced.
    """
    rows = summary if hospital is None else summary.filter(F.col("hospital") == F.lit(hospital))
    order = _series_order(True)
    w = Window.partitionBy("hospital").orderBy(*order)
    n = Window.partitionBy("hospital")
    pos = rows.withColumns(
        {"position": (F.row_number().over(w) - 1).cast("int"), "_n": F.count(F.lit(1)).over(n)}
    )
    cols = ["slice", "position", "hospital", "visit_date", "shift", "patients", "mean_age"]
    heads = pos.filter(F.col("position") < head).withColumn("slice", F.lit("head"))
    tails = pos.filter(F.col("position") >= F.col("_n") - tail).withColumn("slice", F.lit("tail"))
    return heads.select(*cols).unionByName(tails.select(*cols))
