"""Reading the input tables with declared schemas.

The visit log is read with every exported field as nullable text, so that no
value is coerced before the cleaning rules see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Exported text fields of a visit record, in export order.
RAW_TEXT_COLUMNS = [
    "visit_date",
    "visit_time",
    "weekday_name",
    "triage_level",
    "age",
    "sex",
    "origin",
    "health_zone",
    "hospital",
    "area",
    "province",
]

VISIT_LOG_SCHEMA = T.StructType(
    [T.StructField("visit_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("received_at", T.TimestampNTZType())]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("hospital", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("has_hourly", T.BooleanType()),
    ]
)

RAIN_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("obs_ts", T.TimestampNTZType()),
        T.StructField("prcp", T.DoubleType()),
    ]
)

HOLIDAYS_SCHEMA = T.StructType(
    [T.StructField("holiday", T.DateType()), T.StructField("name", T.StringType())]
)

_SCHEMAS = {
    "visit_log": VISIT_LOG_SCHEMA,
    "hospital_sites": SITES_SCHEMA,
    "site_fallbacks": SITES_SCHEMA,
    "weather_stations": STATIONS_SCHEMA,
    "rain_hourly": RAIN_SCHEMA,
    "holiday_dates": HOLIDAYS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(base, name))


class Inputs:
    """The input tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in _SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
