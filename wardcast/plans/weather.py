"""Jobs that join visits to weather stations and hourly rain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators import weather
from wardcast.plans.visits import clean_visits
from wardcast.runtime import new_work_dir
from wardcast.sources.tables import Inputs


def collapse_repeated_readings(spark: SparkSession, base: str) -> DataFrame:
    """Repeated hourly rain readings collapsed to one row per station and hour."""
    return weather.collapse_repeated_readings(Inputs(spark, base).rain_hourly)


def nearest_station(spark: SparkSession, base: str) -> DataFrame:
    """Nearest hourly station of each distinct clean-visit site."""
    visits = clean_visits(spark, base)
    sites = visits.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("lat", "lon")
    return weather.nearest_station(sites, Inputs(spark, base).weather_stations)


def placed_visits(spark: SparkSession, base: str) -> DataFrame:
    """Where and when each clean visit was, stored so that visits are typed once and read several times."""
    placed = clean_visits(spark, base).select("visit_id", "visit_date", "visit_ts", "lat", "lon")
    path = new_work_dir(spark, "placed-visits")
    placed.write.parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def _with_rain(spark: SparkSession, base: str, visits: DataFrame, **options) -> DataFrame:
    inputs = Inputs(spark, base)
    sites = weather.hospital_positions(inputs.hospital_sites, inputs.site_fallbacks)
    return weather.visits_with_rain(visits, sites, inputs.weather_stations, inputs.rain_hourly, **options)


def visits_with_rain(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Rain summed over 8 hourly probes before 00:00 of each clean visit's date, as a written table.

    The job fails if the table lost or repeated a visit.
    """
    visits = placed_visits(spark, base)
    path = path or new_work_dir(spark, "visits-with-rain")
    table = _with_rain(spark, base, visits).select("visit_id", "station_id", F.col("rain").alias("rain_8h"))
    table.write.parquet(path)
    written = spark.read.schema(table.schema).parquet(path)
    weather.reconcile_row_count(visits, written).collect()
    return written


def rain_at_visit_time(spark: SparkSession, base: str) -> DataFrame:
    """Rain over the 8 hours before each visit's own timestamp, readings within 1 hour only."""
    out = _with_rain(spark, base, placed_visits(spark, base), anchor="timestamp", tolerance_hours=1)
    return out.select("visit_id", "station_id", "matched", F.col("rain").alias("rain_8h"))


def reconcile_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Check that attaching rain kept exactly the clean visits; fails the job otherwise."""
    return weather.reconcile_row_count(clean_visits(spark, base), visits_with_rain(spark, base))
