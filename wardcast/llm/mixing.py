"""Interleave sources so that every stretch of the corpus follows target weights.

Each source is cut into blocks of rows. With weight ``w``, its block ``k`` may
start at slot ``k / w`` and is due by slot ``(k + 1) / w``; at every slot the
released block with the earliest deadline goes next. Every source then stays
less than one block away from its share at any slot.

Weights are used as they are, without rounding, so no error adds up over a long
corpus. When a source runs out, the others go on with their weights scaled up,
so no row is dropped or repeated. The driver places the blocks, of which there
are at most about ``PLANNED_BLOCKS``: in a corpus with more rows than so many
blocks of ``BLOCK_ROWS`` hold, all blocks are longer. Planning and the table of
slots that goes to the executors therefore stay small at any size.

The ``MAX_SOURCES`` largest sources are scheduled one by one. The rest share one
schedule entry that weighs as much as all of them, and within it their rows are
sorted by deadlines of their own, which Spark does in bounded groups.

A row without a source counts as source ``""``. Rows with the same id take
their places in any order among themselves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardcast.llm.documents import read_corpus_table

BLOCK_ROWS = 64
STRETCH_BLOCKS = 1000
PLANNED_BLOCKS = 1_000_000
MAX_SOURCES = 2_000
RANK_GROUP_ROWS = 20_000
# A source of weight 0 counts as this, which puts it behind the others.
LEAST_WEIGHT = 1e-9


class Stretch(NamedTuple):
    """The slots of a source's blocks from ``first_block`` on."""

    source: str
    first_block: int
    slots: list[int]


def slot_order(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[str]:
    """Source of every slot, by earliest deadline among released blocks.

    Time runs so that a source of weight ``w`` is owed ``w`` blocks per unit. A
    slot takes the inverse of the weight of all sources that have blocks left.
    """
    left = {s: n for s, n in blocks.items() if n}
    waiting = [(0.0, s, 0) for s in sorted(left)]  # release time, source, block
    heapq.heapify(waiting)
    ready: list[tuple[float, str, int]] = []
    since, slots, rate = 0.0, 0, sum(weights[s] for s in left)
    while left:
        slots += 1
        # The tolerance keeps a block that is due to start exactly now from starting a slot early.
        now = (since + slots / rate) * (1 - 1e-12)
        while waiting and (waiting[0][0] < now or not ready):
            _, s, k = heapq.heappop(waiting)
            heapq.heappush(ready, ((k + 1) / weights[s], s, k))
        _, s, k = heapq.heappop(ready)
        yield s
        if k + 1 < left[s]:
            heapq.heappush(waiting, ((k + 1) / weights[s], s, k + 1))
        else:
            del left[s]
            since, slots, rate = since + slots / rate, 0, sum(weights[x] for x in left)


def plan_mix(blocks: dict[str, int], weights: dict[str, float], length: int = STRETCH_BLOCKS) -> list[Stretch]:
    """Place all blocks of all sources, in stretches of up to ``length`` blocks of one source."""
    slots: dict[str, list[int]] = {s: [] for s in blocks}
    for slot, s in enumerate(slot_order(blocks, weights)):
        slots[s].append(slot)
    return [Stretch(s, k, own[k : k + length]) for s, own in slots.items() for k in range(0, len(own), length)]


def smoothed_weights(rows: Column, power: float = 0.5) -> Column:
    """Targets that lift small sources: each source's row count to a power below one."""
    return F.pow(rows, F.lit(power))


def _ranked(rows: DataFrame, key: str, part: str, order: list[Column], rank: str) -> DataFrame:
    """``rows`` with their place within ``key``, from 0, by ``part`` and then ``order``.

    Rows are ranked in groups of one part, and each group is shifted by the rows before it.
    """
    before = f"{rank}_before"
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(key, part).count().select(key, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    numbered = rows.withColumn(rank, F.row_number().over(Window.partitionBy(key, part).orderBy(*order)) - 1)
    return numbered.join(offsets, [key, part]).withColumn(rank, F.col(rank) + F.col(before)).drop(before, part)


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """All rows and columns of ``docs`` and ``mix``, a struct with each row's place.

    ``mix`` holds ``source_rank`` (from 0 in its source), ``block``, ``slot``
    and ``position``; sorting by ``position`` gives the mixed order. Sources
    beyond the ``MAX_SOURCES`` largest are ranked together. Sources that
    ``weights`` leaves out get the mean weight. By default the weights are
    ``smoothed_weights`` of the row counts.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col(source_column).cast("string"), F.lit(""))
    counts = docs.groupBy(source.alias("source")).count()
    if weights is None:
        aimed = counts.withColumn("target", smoothed_weights(F.col("count")))
    else:
        mean = sum(weights.values()) / len(weights) if weights else 1.0
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, target double")
        aimed = counts.join(F.broadcast(given), "source", "left").withColumn("target", F.coalesce("target", F.lit(mean)))
    aimed = aimed.withColumn("target", F.greatest("target", F.lit(LEAST_WEIGHT)))
    top = aimed.orderBy(F.desc("count"), "source").limit(MAX_SOURCES).collect()
    named, targets = {r["source"]: r["count"] for r in top}, {r["source"]: r["target"] for r in top}
    whole = aimed.agg(F.sum("count").alias("rows"), F.sum("target").alias("target"), F.count("*").alias("sources")).first()
    total = whole["rows"] or 0
    # A name that no source has stands for all sources beyond the largest ones.
    pooled = "other"
    while pooled in named:
        pooled += "+"
    rows = dict(named)
    if whole["sources"] > len(named):
        rows[pooled] = total - sum(named.values())
        targets[pooled] = whole["target"] - sum(targets.values())
    block_rows = max(block_rows, -(-total // PLANNED_BLOCKS))
    plan = plan_mix({s: -(-n // block_rows) for s, n in rows.items()}, targets)

    stretches = spark.createDataFrame(plan, "source string, first_block long, slots array<long>").select(F.struct("*").alias("plan"))

    def column(name: str) -> str:
        while name in docs.columns:
            name += "_"
        return name

    key, part, rank, due = column("mix_source"), column("mix_part"), column("mix_rank"), column("mix_due")
    by_id = [F.xxhash64(id_column), F.col(id_column)]
    in_parts = F.pmod(F.xxhash64(id_column, F.lit("part")), F.lit(max(1, total // RANK_GROUP_ROWS)))
    keyed = docs.withColumn(key, source).withColumn(part, in_parts)
    if pooled not in rows:
        ranked = _ranked(keyed, key, part, by_id, rank)
    else:
        alone = F.col(key).isin(list(named))
        ranked = _ranked(keyed.where(alone), key, part, by_id, rank)
        # A pooled source of weight w has a row due every 1/w units, from a start of its own. At most
        # targets[pooled] rows are due per unit, which bounds the rows of a part.
        start = F.xxhash64(key) / F.lit(2.0**64) + 0.5
        own = aimed.select(F.col("source").alias(key), F.col("target").alias(due))
        others = _ranked(keyed.where(~alone), key, part, by_id, rank).join(own, key)
        others = others.withColumn(due, (F.col(rank) + start) / F.col(due)).drop(rank)
        others = others.withColumn(part, F.floor(F.col(due) * (targets[pooled] / RANK_GROUP_ROWS))).withColumn(key, F.lit(pooled))
        ranked = ranked.unionByName(_ranked(others, key, part, [F.col(due), *by_id], rank).drop(due))
    block = F.floor(F.col(rank) / block_rows)
    same_stretch = F.floor(block / STRETCH_BLOCKS) * STRETCH_BLOCKS == F.col("plan.first_block")
    placed = ranked.join(F.broadcast(stretches), (F.col(key) == F.col("plan.source")) & same_stretch)
    slot = F.get("plan.slots", (block - F.col("plan.first_block")).cast("int"))
    place = F.struct(
        F.col(rank).alias("source_rank"), block.alias("block"), slot.alias("slot"), (slot * block_rows + F.col(rank) % block_rows).alias("position")
    )
    return placed.select(*[F.col(c) for c in docs.columns], place.alias(column("mix")))


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of ``docs`` sorted so that they follow the target weights from start to end."""
    mixed = mix_sources(docs, weights)
    return mixed.orderBy(F.col(mixed.columns[-1])["position"]).select(*docs.columns)


def mixed_sources_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the mixed corpus."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "mix.*")
