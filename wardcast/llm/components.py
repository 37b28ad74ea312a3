"""Connected components of links between ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.documents import stored

# Links that one task may finish; larger graphs are contracted until they fit.
TASK_LINKS = 500_000


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each linked id and the first id of its component, by union-find."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(list(parent), pa.int64()), pa.array([root(x) for x in parent], pa.int64())], ["a", "to"])


def _contract(links: DataFrame, turn: int) -> DataFrame:
    """Move each id to the one of itself and its neighbours that a hash of the turn puts first.

    That leaves at most three quarters of the ids on average, for chains and
    stars alike. An id with very many neighbours is only a key of partial
    minimums here, and of joins that Spark can split.
    """

    def place(end: str) -> F.Column:
        return F.struct(F.xxhash64(end, F.lit(turn)).alias("order"), F.col(end).alias("id"))

    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.groupBy("a").agg(F.min(place("b")).alias("near"))
    return near.select("a", F.least("near", place("a"))["id"].alias("to"))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as columns ``id`` and ``component``.

    ``links`` has two columns of ids in any order; nulls and links of an id with
    itself are ignored.
    """
    a, b = links.columns
    left = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a is not null and b is not null and a > b")
    left = stored(left.distinct(), "links")
    labels, turn = None, 0
    while True:
        last = left.count() <= TASK_LINKS
        turn += 1
        moves = stored(left.coalesce(1).mapInArrow(_finish, "a long, to long") if last else _contract(left, turn), "moves")
        if labels is None:
            labels = moves.toDF("id", "component")
        else:
            labels = labels.join(moves.toDF("component", "to"), "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        if last:
            break
        for end in ("a", "b"):
            left = left.join(moves.toDF(end, "to"), end).drop(end).withColumnRenamed("to", end)
        left = stored(left.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    if turn == 1:
        return labels
    lowest = labels.groupBy("component").agg(F.min("id").alias("lowest"))
    return labels.join(lowest, "component").select("id", F.col("lowest").alias("component"))
