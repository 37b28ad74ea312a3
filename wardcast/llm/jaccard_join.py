"""Documents linked by the Jaccard similarity of their word shingles.

1. Texts with the same shingle set form a class; one document stands for it.
2. Each set is sketched by its ``SKETCH_SIZE`` smallest shingle hashes (small
   sets are their own sketch). Two linked sets share at least ``least_shared``
   of them, so they also share one of the first few when sketches are sorted
   from the rarest shingle to the most frequent. Sets that meet there form
   families. A shingle that a third of the corpus has comes last in this order
   and brings nobody together. A sketch can miss a pair that lies exactly at the
   threshold, with a probability under ``MISS_CHANCE``.
3. Within a family all pairs are compared exactly through an index of shingles
   to sets, see ``linked_sets``. Large families are split into blocks, and each
   task compares two of them.
4. Components of the links give every document its group.

Null text counts as empty, and a text without words is linked with nothing.
Rows that share an id are one document: links of any of its texts count.
"""

from __future__ import annotations

import hashlib
import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.components import components
from wardcast.llm.documents import read_corpus_table, stored
from wardcast.llm.packed import shingle_sets

SKETCH_SIZE = 64
MISS_CHANCE = 1e-7
BLOCK_SHINGLES = 2_000_000
REMEMBERED = 8


def least_shared(percent: int, size: int = SKETCH_SIZE, chance: float = MISS_CHANCE) -> int:
    """Shared sketch hashes that linked sets reach but for ``chance``: a lower binomial quantile."""
    p, total = percent / 100, 0.0
    for k in range(size + 1):
        total += math.comb(size, k) * p**k * (1 - p) ** (size - k)
        if total > chance:
            return max(1, k)
    return size


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    sizes = np.maximum(ends - starts, 0)
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes[:-1])]), sizes) + np.arange(sizes.sum())


def linked_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the sets whose Jaccard similarity reaches ``percent``, none between others.

    Only links that join two groups not yet connected are returned.

    The index lists, for each element, the sets that have it by position, in
    order of set size. A set needs only later positions up to the largest size
    that can still be similar, so the lists are entered and left there and the
    rest is skipped. Its overlaps with them are derived from the overlaps
    already computed for the most similar recent set, by adding the lists of
    elements it has more and taking away those it has less.
    """
    n = len(sets)
    if n < 2:
        return
    order = sorted(range(n), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    flat = np.concatenate([sets[i] for i in order])
    _, element = np.unique(flat, return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    index = np.sort(element * n + owner)
    position = index % n
    own = np.split(element, np.cumsum(sizes)[:-1])
    group = np.arange(n)
    recent: deque[tuple[int, int, np.ndarray]] = deque(maxlen=REMEMBERED)

    def overlaps(elements: np.ndarray, first: int, last: int) -> np.ndarray:
        begin = np.searchsorted(index, elements * n + first)
        end = np.searchsorted(index, elements * n + last)
        return np.bincount(position[_ranges(begin, end)] - first, minlength=last - first)

    for x in range(n):
        first, last = x + 1, int(np.searchsorted(sizes, sizes[x] * 100 // percent, side="right"))
        if first >= last or not sizes[x]:
            continue
        best = max(recent, key=lambda r: 2 * r[2][x - r[0]] - sizes[r[0] - 1] if x < r[1] else -n, default=None)
        if best and x < best[1] and sizes[x] + sizes[best[0] - 1] - 2 * best[2][x - best[0]] < sizes[x]:
            start, end, known = best
            theirs, end = own[start - 1], min(end, last)
            counts = np.zeros(last - first, dtype=np.int64)
            if end > first:
                more = np.setdiff1d(own[x], theirs, assume_unique=True)
                less = np.setdiff1d(theirs, own[x], assume_unique=True)
                counts[: end - first] = known[first - start : end - start] + overlaps(more, first, end) - overlaps(less, first, end)
            if last > max(end, first):
                counts[max(end, first) - first :] = overlaps(own[x], max(end, first), last)
        else:
            counts = overlaps(own[x], first, last)
        recent.append((first, last, counts))
        similar = np.flatnonzero(100 * counts >= percent * (sizes[x] + sizes[first:last] - counts)) + first
        _, fresh = np.unique(group[similar], return_index=True)
        for y in similar[fresh]:
            if group[y] != group[x]:
                group[group == group[y]] = group[x]
                yield order[x], order[int(y)]


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per row: id, size of its shingle set, a fingerprint of the set, and its sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, sketches = [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                prints.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                sketches.append(found[:SKETCH_SIZE].view(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(bounds, np.concatenate(sketches) if sketches else np.zeros(0, np.int64))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "print", "sketch"])

    return docs.mapInArrow(sketch, "id long, size long, print binary, sketch array<long>")


def _families(sketches: DataFrame, percent: int) -> DataFrame:
    """Ids that may be linked, with the family in which they will be compared."""
    classes = sketches.where("print is not null and id is not null").groupBy("print").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    postings = classes.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    # A sketch of a small set is the whole set, and so are those of all sets that it can be linked with.
    whole = SKETCH_SIZE * percent // 100
    need = F.when(F.col("size") <= whole, F.ceil(F.col("size") * percent / 100)).otherwise(least_shared(percent))
    meeting = (
        postings.join(shared, "shingle")
        .groupBy("id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("found"))
        .select("id", F.explode(F.slice("found", 1, F.greatest(F.lit(0), F.size("found") - need.cast("int") + 1))).alias("at"))
        .select("id", "at.shingle")
    )
    meeting = stored(meeting, "meetings")
    heads = meeting.groupBy("shingle").agg(F.min("id").alias("head"))
    return components(meeting.join(heads, "shingle").select("id", "head"))


def _family_links(docs: DataFrame, sketches: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links inside the families, enough of them to connect every group."""
    sized = families.join(sketches.groupBy("id").agg(F.max("size").alias("size")), "id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    tasks = (
        families.join(blocks, "component")
        .select("id", "component", "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .where("blocks = 1 or own != other")
        .groupBy("id", "component")
        .agg(F.collect_list(F.struct(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))).alias("tasks"))
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(3), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sets], ["id", "component", "tasks", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            pairs = [(ids[i], ids[j]) for i, j in linked_sets(sets, percent)]
            ends = [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, ["a", "b"])

        task, ids, sets = None, [], []
        for batch in batches:
            for *key, id_, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != task:
                    yield linked(ids, sets)
                    task, ids, sets = key, [], []
                ids.append(id_)
                sets.append(np.frombuffer(shingles, dtype=np.uint64))
        yield linked(ids, sets)

    kind = "struct<low:bigint,high:bigint>"
    return (
        docs.join(tasks, "id")
        .select("id", "component", "tasks", "text")
        .mapInArrow(build, f"id long, component long, tasks array<{kind}>, shingles binary")
        .select("component", F.explode("tasks").alias("task"), "id", "shingles")
        .select("component", "task.low", "task.high", "id", "shingles")
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
        .mapInArrow(compare, "a long, b long")
    )


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent. ``component_id`` is
    the smallest id that links reach, a document's own id included.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(_sketches(texts, width), "sketches")
    families = _families(sketches, percent)
    groups = components(_family_links(texts, sketches, families, width, percent))
    heads = sketches.where("print is not null").groupBy("print").agg(F.min("id").alias("head"))
    found = heads.join(groups.withColumnRenamed("id", "head"), "head", "left")
    found = found.select("print", F.coalesce("component", "head").alias("component_id"))
    return sketches.join(found, "print", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without those linked to a document with a smaller id."""
    gone = near_copies(docs, width, percent, id_column, text_column).where(F.col("component_id") < F.col(id_column))
    return docs.join(gone.select(id_column).distinct(), id_column, "left_anti").select(*docs.columns)


def near_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by at least 85 per cent."""
    return near_copies(read_corpus_table(spark, folder, "documents"), width=4, percent=85)
