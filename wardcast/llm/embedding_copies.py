"""Near-duplicate vectors: binary codes, Hamming tables, exact reranking.

1. Iterative quantisation learns, on a bounded sample, a rotation whose signs
   give balanced codes that keep angles. Every vector is then coded.
2. A code is cut into substrings, one table each. Vectors of one label that
   agree on a substring meet in that table. Substrings grow with the logarithm
   of the number of vectors, so buckets stay small, and as many rotated codes
   are made as ``RECALL`` needs for vectors exactly at the threshold.
3. Vectors that meet are compared by the cosine of the original vectors, in
   double precision.

Codes tell vectors apart best when the vectors' common direction is taken out
first, but that also widens the angle between linked ones. The number of codes
follows from the widened angles, and only as much of the common direction is
taken out as ``MORE_TABLES`` allows.

Equal vectors of a label are folded into one with a count before anything is
compared, so a vector that a third of all rows share costs as much as any
other. Buckets beyond ``BUCKET_ROWS`` are split into blocks that are compared
pair by pair.

Vectors that are null, zero, or hold nulls or non-finite numbers, and vectors
without a label, are linked with nothing. Rows that share an id are one vector
with several links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.components import components
from wardcast.llm.documents import read_corpus_table, stored

FIT_ROWS = 20_000
RECALL = 0.995
SUBSTRING_BITS = (8, 20)
BUCKET_TARGET = 10
BUCKET_ROWS = 2_000
# Times the tables that vectors without a common direction need.
MORE_TABLES = 6


def fit_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Orthogonal matrix that brings the sample's vectors close to the corners of a cube."""
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
    for _ in range(rounds):
        corners = np.sign(sample @ rotation)
        left, _, right = np.linalg.svd(sample.T @ corners)
        rotation = left @ right
    return rotation


def _usable(vector: str) -> F.Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _as_matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)


def _unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def tables_needed(sample: np.ndarray, center: np.ndarray, least: float, bits: int, most: float) -> float:
    """Tables of ``bits`` bits in which linked vectors meet with a chance of ``RECALL``; infinite if over ``most``.

    Linked vectors at the threshold are a fixed distance apart, so the angle
    between them, seen from ``center``, follows from their distance to it.
    """
    away = np.maximum(((sample - center) ** 2).sum(axis=1), 1e-12)
    share = np.arccos(np.clip(1 - (1 - least) / away, -1, 1)) / np.pi
    missed = 1 - (1 - share) ** bits
    enough = lambda tables: not len(missed) or (missed**tables).mean() <= 1 - RECALL
    return next((n for n in range(1, int(most) + 1) if enough(n)), np.inf)


def choose_center(sample: np.ndarray, least: float, bits: int) -> tuple[np.ndarray, int]:
    """What to subtract before coding, and the tables needed then."""
    plain = int(np.ceil(np.log(1 - RECALL) / np.log(1 - (1 - np.arccos(least) / np.pi) ** bits)))
    mean = sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])
    for part in (1.0, 0.75, 0.5, 0.25):
        tables = tables_needed(sample, part * mean, least, bits, MORE_TABLES * plain)
        if tables < np.inf:
            return part * mean, max(plain, int(tables))
    return np.zeros_like(mean), plain


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Linked pairs ``a`` < ``b`` among ``vectors`` (id, label, vector), which are distinct within a label."""
    widths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").collect()
    pairs = [_similar_of_width(vectors.where(F.size("vector") == w["width"]), w["width"], least) for w in widths]
    empty = vectors.sparkSession.createDataFrame([], "a long, b long")
    for found in pairs:
        empty = empty.unionAll(found)
    return empty.distinct()


def _similar_of_width(vectors: DataFrame, width: int, least: float) -> DataFrame:
    chosen = vectors.select("vector", F.xxhash64("id").alias("at")).orderBy("at").limit(FIT_ROWS).toArrow()
    sample = _unit(_as_matrix(chosen.column(0).combine_chunks()))
    bits = int(np.clip(np.log2(1 + vectors.count() / BUCKET_TARGET), *SUBSTRING_BITS))
    per_code = max(1, width // bits)
    longest = -(-width // per_code)
    center, tables = choose_center(sample, least, longest)
    rotations = [fit_rotation(sample - center, seed) for seed in range(int(np.ceil(tables / per_code)))]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            unit = _unit(_as_matrix(batch.column(2)))
            for c, rotation in enumerate(rotations):
                signs = (unit - center) @ rotation > 0
                for t, part in enumerate(np.array_split(signs, per_code, axis=1)):
                    key = part @ (1 << np.arange(part.shape[1], dtype=np.int64))
                    columns = [batch.column(1), pa.array(np.full(len(part), c * per_code + t)), pa.array(key), batch.column(0), batch.column(2)]
                    yield pa.RecordBatch.from_arrays(columns, ["label", "table", "key", "id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(ids: list[int], rows: list) -> pa.RecordBatch:
            order = np.argsort(ids)
            ids = np.array(ids, dtype=np.int64)[order]
            unit = _unit(np.array(rows, dtype=np.float64)[order]) if len(ids) else np.zeros((0, width))
            first, second = [], []
            for x in range(len(ids) - 1):
                near = np.flatnonzero(unit[x + 1 :] @ unit[x] >= least) + x + 1
                first.append(np.full(len(near), ids[x]))
                second.append(ids[near])
            ends = [np.concatenate(e) if e else np.zeros(0, np.int64) for e in (first, second)]
            return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])

        task, ids, rows = None, [], []
        for batch in batches:
            for *key, id_, vector in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != task:
                    yield linked(ids, rows)
                    task, ids, rows = key, [], []
                ids.append(id_)
                rows.append(vector)
        yield linked(ids, rows)

    kind = vectors.schema["vector"].dataType.simpleString()
    label = vectors.schema["label"].dataType.simpleString()
    waiting = vectors.select("id", "label", "vector").mapInArrow(spread, f"label {label}, table long, key long, id long, vector {kind}")
    bucket = ["label", "table", "key"]
    blocks = waiting.groupBy(*bucket).agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = blocks.select(*bucket, F.ceil(F.col("rows") / BUCKET_ROWS).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return (
        waiting.join(blocks, bucket)
        .select(*bucket, "id", "vector", "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .where("blocks = 1 or own != other")
        .select(*bucket, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "vector")
        .repartition(*bucket, "low", "high")
        .sortWithinPartitions(*bucket, "low", "high")
        .mapInArrow(compare, "a long, b long")
    )


def embedding_copies(
    table: DataFrame, least: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """One row per input row: its id, ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable by links, and the row that has
    it as its own id is kept.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & _usable("vector"))
    same = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("head"), F.count("*").alias("rows")), "vectors")
    pairs = stored(similar_vectors(same.select(F.col("head").alias("id"), "label", "vector"), least), "vector-pairs")
    groups = components(pairs)
    sizes = same.select(F.col("head").alias("b"), "rows")
    both = pairs.unionAll(pairs.select("b", "a")).join(sizes, "b").groupBy("a").agg(F.sum("rows").alias("linked"))
    heads = (
        same.join(both.withColumnRenamed("a", "head"), "head", "left")
        .join(groups.withColumnRenamed("id", "head"), "head", "left")
        .select("label", "vector", (F.col("rows") - 1 + F.coalesce("linked", F.lit(0))).alias("links"), F.coalesce("component", "head").alias("component"))
    )
    return rows.join(heads, ["label", "vector"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def embedding_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return embedding_copies(read_corpus_table(spark, folder, "embeddings"))
