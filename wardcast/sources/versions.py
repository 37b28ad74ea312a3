"""Tables kept as numbered versions under one folder.

A new version is written beside the earlier ones and entered in a log once it is
complete, so a reader never sees half a table and nothing is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version under ``root``, or None."""
    try:
        return spark.read.schema("version int").json(f"{root.rstrip('/')}/log").agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":  # nothing was published yet
            return None
        raise


def _folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version-{version}"


def write_version(table: DataFrame, root: str) -> str:
    """Write ``table`` as the next version under ``root`` and return its folder.

    Of two writers at the same time, the later one fails.
    """
    spark = table.sparkSession
    latest = latest_version(spark, root)
    version = 0 if latest is None else latest + 1
    table.write.parquet(_folder(root, version))
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/log")
    return _folder(root, version)


def read_version(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table under ``root``."""
    latest = latest_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no version of a table under {root}")
    return spark.read.parquet(_folder(root, latest))
