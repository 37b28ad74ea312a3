"""Weather enrichment: nearest hourly station per site and rain around each visit.

Nearest-station search is an equi-join on grid cells whose size grows until the
best candidate is provably the nearest, so no site is paired with every
station. The as-of match of probe times to hourly readings is a union of the
two sides per station and month with two running windows (previous and next
reading).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardcast import labels
from wardcast.functions.geo import EARTH_RADIUS_KM, haversine_km
from wardcast.operators.enrich import attach_coordinates
from wardcast.runtime import cut_lineage, sized_broadcast

# Grid cell sizes in degrees, tried in turn. Each divides a full turn; a cell of
# the last size and its neighbours cover the globe, so every site is resolved.
CELL_SIZES = (1, 4, 15, 60, 180)
# Days of one station's readings and probes that a task merges at a time.
SLICE_DAYS = 30
SHIFT_HOURS = 8


def collapse_repeated_readings(rain: DataFrame) -> DataFrame:
    """One row per (station, hour): copies, sum and max of the non-null readings."""
    return rain.groupBy("station_id", "obs_ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum("prcp").alias("prcp_sum"),
        F.max("prcp").alias("prcp_max"),
    )


def hourly_readings(rain: DataFrame) -> DataFrame:
    """One reading per (station, hour): null counts as 0, repeats keep the largest value."""
    return rain.groupBy("station_id", "obs_ts").agg(F.max(F.coalesce(F.col("prcp"), F.lit(0.0))).alias("prcp"))


def _cells(lat, lon, size: int):
    return F.floor(lat / size).cast("int"), F.floor(lon / size).cast("int")


def _guarantee_km(lat, size: int):
    """Smallest distance from a site to any point outside its cell and the eight around it."""
    across = F.asin(F.cos(F.radians(lat)) * F.lit(math.sin(math.radians(min(size, 90)))))
    return F.lit(EARTH_RADIUS_KM) * F.least(F.lit(math.radians(size)), across)


def nearest_station(sites: DataFrame, stations: DataFrame) -> DataFrame:
    """For each distinct (lat, lon) site: the nearest candidate station and its distance.

    Candidates are stations with hourly data and coordinates. Ties go to the
    lowest station id. Sites with no candidate get nulls. A site looks into nine
    cells of each size until its station is sure; most need the first size only.
    The distinct sites and each size's result are small and checkpointed, since
    the loop would otherwise recompute the sites each time.
    """
    cand = stations.filter(F.col("has_hourly") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cand = cand.select("station_id", F.col("lat").alias("_slat"), F.col("lon").alias("_slon"))
    sites = cut_lineage(sites.select("lat", "lon").distinct())
    pending = sites
    found = sites.sparkSession.createDataFrame([], "lat double, lon double, station_id long, distance_km double")
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    for size in CELL_SIZES:
        if pending.isEmpty():
            break
        turn = 360 // size
        row, column = _cells(F.col("lat"), F.col("lon"), size)
        probe = pending.withColumns({"_row": row, "_column": column}).withColumn("_up", F.explode(around)).withColumn("_right", F.explode(around))
        probe = probe.select("lat", "lon", (F.col("_row") + F.col("_up")).alias("_ci"), F.pmod(F.col("_column") + F.col("_right"), F.lit(turn)).alias("_cj"))
        row, column = _cells(F.col("_slat"), F.col("_slon"), size)
        pairs = probe.join(cand.select("*", row.alias("_ci"), F.pmod(column, F.lit(turn)).alias("_cj")), ["_ci", "_cj"])
        distance = haversine_km(F.col("lat"), F.col("lon"), F.col("_slat"), F.col("_slon"))
        best = pairs.groupBy("lat", "lon").agg(F.min(F.struct(distance.alias("distance_km"), "station_id")).alias("_b"))
        best = best.select("lat", "lon", "_b.station_id", "_b.distance_km")
        sure = cut_lineage(best if size == CELL_SIZES[-1] else best.filter(F.col("distance_km") <= _guarantee_km(F.col("lat"), size)))
        found = found.unionByName(sure)
        pending = cut_lineage(pending.join(sure.select("lat", "lon"), ["lat", "lon"], "left_anti"))
    return sites.join(found, ["lat", "lon"], "left")


def _in_slices(events: DataFrame) -> DataFrame:
    """Number the events' time slices, and repeat in each slice the readings next to it on both sides.

    With those two, every event of a slice finds its previous and next reading
    in the slice, however long the station was silent around it.
    """
    events = events.withColumn("_slice", F.floor(F.unix_date(F.to_date("ts")) / SLICE_DAYS))
    reading = F.when(F.col("_is_obs") == 1, F.struct("ts", "prcp"))
    ends = events.groupBy("station_id", "_slice").agg(F.min(reading).alias("_first"), F.max(reading).alias("_last"))
    by_slice = Window.partitionBy("station_id").orderBy("_slice")  # one row per slice
    before = F.last("_last", ignorenulls=True).over(by_slice.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("_first", ignorenulls=True).over(by_slice.rowsBetween(1, Window.unboundedFollowing))
    beside = ends.select("station_id", "_slice", F.array(before, after).alias("_beside"))
    carried = beside.select("station_id", "_slice", F.explode("_beside").alias("_r")).filter("_r is not null")
    carried = carried.select("station_id", "_slice", "_r.ts", "_r.prcp", F.lit(1).alias("_is_obs"))
    return events.unionByName(carried, allowMissingColumns=True)


def trailing_rain(
    anchors: DataFrame,
    readings: DataFrame,
    hours: int = 8,
    tolerance_hours: float | None = None,
) -> DataFrame:
    """Rain over ``hours`` hourly probes ending at each (station_id, anchor_ts).

    Probe ``k`` sits at ``anchor_ts - k hours``. It takes the station's reading
    nearest in time in either direction (the earlier one on a tie); with
    ``tolerance_hours`` only readings that close count. Returns ``matched``
    (probes that found a reading) and ``rain`` (their sum, null when none).
    ``readings`` must hold one row per (station_id, obs_ts).
    """
    keys = anchors.select("station_id", "anchor_ts").distinct()
    probes = keys.select(
        "station_id", "anchor_ts", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_k")
    ).select(
        "station_id",
        "anchor_ts",
        (F.col("anchor_ts") - F.make_dt_interval(F.lit(0), F.col("_k"))).alias("ts"),
        F.lit(0).alias("_is_obs"),
        F.lit(None).cast("double").alias("prcp"),
    )
    obs = readings.select(
        "station_id",
        F.lit(None).cast("timestamp_ntz").alias("anchor_ts"),
        F.col("obs_ts").alias("ts"),
        F.lit(1).alias("_is_obs"),
        "prcp",
    )
    events = _in_slices(probes.unionByName(obs))
    reading = F.when(F.col("_is_obs") == 1, F.struct(F.col("ts").alias("t"), F.col("prcp").alias("v")))
    up = Window.partitionBy("station_id", "_slice").orderBy(F.col("ts"), F.col("_is_obs").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    down = Window.partitionBy("station_id", "_slice").orderBy(F.col("ts").desc(), F.col("_is_obs").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sides = {"_prev": F.last(reading, ignorenulls=True).over(up), "_next": F.last(reading, ignorenulls=True).over(down)}
    matched = events.withColumns(sides).filter(F.col("_is_obs") == 0)
    d_prev = F.timestamp_diff("MICROSECOND", F.col("_prev.t"), F.col("ts"))
    d_next = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("_next.t"))
    take_prev = F.col("_prev").isNotNull() & (F.col("_next").isNull() | (d_prev <= d_next))
    dist = F.when(take_prev, d_prev).otherwise(d_next)
    value = F.when(take_prev, F.col("_prev.v")).otherwise(F.col("_next.v"))
    picked = matched.select("station_id", "anchor_ts", dist.alias("_d"), value.alias("_v"))
    if tolerance_hours is not None:
        limit = int(tolerance_hours * 3_600_000_000)
        picked = picked.withColumn("_v", F.when(F.col("_d") <= limit, F.col("_v")))
    return picked.groupBy("station_id", "anchor_ts").agg(
        F.count("_v").cast("int").alias("matched"),
        F.sum("_v").alias("rain"),
    )


def hospital_positions(gazetteer: DataFrame, fallback: DataFrame) -> DataFrame:
    """Every (lat, lon) that a visit can get from the hospital tables.

    Visits find the gazetteer by their raw hospital name; those that do not may
    take both coordinates from the fallback list.
    """
    listed = attach_coordinates(gazetteer.select("hospital"), gazetteer, fallback).select("lat", "lon")
    return listed.unionByName(fallback.select("lat", "lon")).filter("lat is not null and lon is not null").distinct()


def visits_with_rain(
    visits: DataFrame,
    sites: DataFrame,
    stations: DataFrame,
    rain: DataFrame,
    anchor: str = "date",
    hours: int = 8,
    tolerance_hours: float | None = None,
) -> DataFrame:
    """Attach the nearest hourly station and the rain of the ``hours`` probes before each visit.

    ``sites`` lists the positions that visits can have.
    ``anchor='date'`` anchors the probes at 00:00 of the visit date;
    ``anchor='timestamp'`` at the visit's own timestamp (null gives null rain).
    Visits without coordinates keep their row with null station and rain.
    """
    site_station = nearest_station(sites, stations).select(
        F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "station_id"
    )
    anchor_col = F.col("visit_date").cast("timestamp_ntz") if anchor == "date" else F.col("visit_ts")
    # One row per distinct site: broadcast it (size checked) rather than
    # shuffling visits by site, which would put a busy hospital in one task.
    located = visits.select("visit_id", "lat", "lon", anchor_col.alias("anchor_ts")).join(
        sized_broadcast(site_station), (F.col("lat") == F.col("_lat")) & (F.col("lon") == F.col("_lon")), "left"
    )
    rain_by_anchor = trailing_rain(
        located.filter(F.col("station_id").isNotNull() & F.col("anchor_ts").isNotNull()),
        hourly_readings(rain),
        hours,
        tolerance_hours,
    )
    return located.join(rain_by_anchor, ["station_id", "anchor_ts"], "left").select(
        "visit_id", "station_id", F.coalesce(F.col("matched"), F.lit(0)).alias("matched"), "rain"
    )


def rain_before_shifts(rain: DataFrame) -> DataFrame:
    """Rain of the eight hours before each shift, per station that reported in them.

    Shifts begin every eight hours, so each reading belongs to the one shift
    that begins next.
    """
    first = F.floor(F.hour("obs_ts") / SHIFT_HOURS).cast("int") + 1
    n_shifts = len(labels.SHIFTS_CHRONOLOGICAL)
    names = F.array(*map(F.lit, labels.SHIFTS_CHRONOLOGICAL))
    date = F.date_add(F.to_date("obs_ts"), F.floor(first / n_shifts).cast("int"))
    rows = hourly_readings(rain).select("station_id", date.alias("visit_date"), names[first % n_shifts].alias("shift"), "prcp")
    return rows.groupBy("station_id", "visit_date", "shift").agg(F.sum("prcp").alias("rain_before"))


def reconcile_row_count(before: DataFrame, after: DataFrame, id_col: str = "visit_id") -> DataFrame:
    """One-row check that ``after`` holds exactly the (unique) ids of ``before``.

    Counts come from one outer join of the ids with the per-id counts of
    ``after``. Evaluating the result fails the job when the check does not
    hold, also if only its rows are counted.
    """
    counts = after.groupBy(id_col).agg(F.count(F.lit(1)).alias("_c"))
    ids = before.select(id_col).withColumn("_in", F.lit(1))
    both = ids.join(counts, id_col, "full_outer")
    row = both.agg(
        F.count("_in").alias("before"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("after"),
        F.count_if(F.col("_in").isNotNull() & F.col("_c").isNull()).alias("missing_ids"),
        F.coalesce(
            F.sum(F.when(F.col("_in").isNull(), F.col("_c")).otherwise(F.col("_c") - 1)), F.lit(0)
        ).cast("long").alias("extra_ids"),
    )
    ok = (F.col("before") == F.col("after")) & (F.col("missing_ids") == 0) & (F.col("extra_ids") == 0)
    # A filter is evaluated whichever columns are read.
    message = F.lit("enrichment changed the visit rows")
    return row.withColumn("ok", ok).filter(F.col("ok") | F.raise_error(message).cast("boolean"))
