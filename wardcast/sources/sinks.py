"""Writing stage tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier version."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_like(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def partition_report(table: DataFrame, by: str = "year") -> DataFrame:
    """Rows and date range of each partition value (null included)."""
    return table.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("visit_date").alias("min_date"),
        F.max("visit_date").alias("max_date"),
    )


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The token stored in a marker folder, or None when there is none."""
    try:
        rows = spark.read.schema("token string").json(path).collect()
    except Exception:
        return None
    return rows[0]["token"] if rows else None


def write_marker(spark: SparkSession, path: str, token: str) -> None:
    """Store ``token`` in a one-row marker folder, replacing an earlier one."""
    spark.createDataFrame([(token,)], "token string").coalesce(1).write.mode("overwrite").json(path)
