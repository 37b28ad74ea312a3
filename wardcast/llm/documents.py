"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.runtime import new_work_dir, ship_library_code

ship_library_code()


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``labels``, ``embeddings``, ...) of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` to the cluster's shared work folder and read it back.

    It is computed once, later steps read only the columns they need, and a
    lost executor costs nothing that was written.
    """
    path = new_work_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
