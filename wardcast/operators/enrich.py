"""Joins that add coordinates and holiday flags to visits.

The side tables here are small dimensions (hospitals, holidays). The joins are
plain equi-joins: Spark broadcasts a side whose scanned size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle join, so
the size check and the fallback are Spark's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.functions.temporal import is_sunday
from wardcast.functions.text import trim_edges


def attach_coordinates(
    visits: DataFrame, gazetteer: DataFrame, fallback: DataFrame, name_col: str = "hospital"
) -> DataFrame:
    """Add ``lat``/``lon`` for each visit's hospital, then trim the name and fill gaps.

    The gazetteer is matched on the raw name (case and white space count), so a
    padded name finds no row there. The name is then edge-trimmed, and a null
    ``lat`` and a null ``lon`` are each filled from the fallback list by the
    trimmed name. A present value is never replaced.
    """
    sites = gazetteer.select(
        F.col("hospital").alias("_site_name"),
        F.col("lat").alias("_site_lat"),
        F.col("lon").alias("_site_lon"),
    )
    fb = fallback.select(
        F.col("hospital").alias("_fb_name"),
        F.col("lat").alias("_fb_lat"),
        F.col("lon").alias("_fb_lon"),
    )
    with_sites = visits.join(
        sites, F.col(name_col) == F.col("_site_name"), "left"
    ).withColumn(name_col, trim_edges(F.col(name_col)))
    filled = with_sites.join(fb, F.col(name_col) == F.col("_fb_name"), "left")
    return filled.withColumns(
        {
            "lat": F.coalesce(F.col("_site_lat"), F.col("_fb_lat")),
            "lon": F.coalesce(F.col("_site_lon"), F.col("_fb_lon")),
        }
    ).drop("_site_name", "_site_lat", "_site_lon", "_fb_name", "_fb_lat", "_fb_lon")


def flag_holidays(
    visits: DataFrame, holidays: DataFrame, ts_col: str = "visit_ts", match: str = "timestamp"
) -> DataFrame:
    """Add ``is_holiday``: 1 on Sundays or on a listed holiday, else 0 (null too).

    With ``match='timestamp'`` a holiday counts only when the timestamp equals
    00:00 of the holiday date, as the original pipeline compared timestamps with
    midnight dates. ``match='date'`` compares the calendar date instead.
    Holiday dates are unique, so the join keeps one row per visit.
    """
    ts = F.col(ts_col)
    if match == "timestamp":
        key: Column = ts
        hol = holidays.select(F.col("holiday").cast("timestamp_ntz").alias("_hol_key"))
    elif match == "date":
        key = F.to_date(ts)
        hol = holidays.select(F.col("holiday").alias("_hol_key"))
    else:
        raise ValueError(f"match must be 'timestamp' or 'date', not {match!r}")
    joined = visits.join(hol, key == F.col("_hol_key"), "left")
    flag = F.when(is_sunday(ts) | F.col("_hol_key").isNotNull(), 1).otherwise(0).cast("int")
    return joined.withColumn("is_holiday", flag).drop("_hol_key")
