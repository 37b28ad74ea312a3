"""Find and remove long strings that occur more than once in a corpus.

Two kinds of passages are looked for: strings of ``length`` bytes that start
anywhere else, which are removed, and sequences of ``words`` words that other
documents have too, which are counted. Words are separated by ASCII white space,
and their A-Z equal a-z.

Every window has an anchor: among the shorter grams inside it, the one whose
hash is smallest. Equal windows have the same anchor at the same place, so only
suffixes that start near equal anchors have to be compared, one bucket of them
at a time.

1. The texts' anchors are found. An anchor is of interest if what follows it, or
   what precedes it, occurs elsewhere too: any repeated window reaches far
   enough to one of the two sides.
2. For these anchors, the hashes of all windows around them are sorted bucket by
   bucket, and windows that occur twice are reported as runs of positions.
3. Each text loses the bytes that its runs cover.

A passage that very many documents share puts no large bucket into one task:
repeats within a chunk of text are settled there and stand for one in the
shuffle, and the windows around a common anchor are dealt by how far they begin
before it, which is the same for equal windows.

Matches never cross documents, overlapping occurrences count, and what is
repeated is judged on the input. Texts that are equal as a whole are compared
once. Null text counts as empty, documents without an id are treated like any
other, and texts may be as long as a string column allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.documents import read_corpus_table, stored
from wardcast.llm.packed import Chunk, RollingHash, mix, text_chunks, word_hashes

LENGTH = 400
PASSAGE_WORDS = 50
BUCKET_RUNS = 5_000  # runs around one anchor that are compared in one piece
BATCH_ROWS = 10_000
MERGED_WINDOWS = 2_000_000  # windows that a task sorts at a time; one bucket may be larger

_PLACE = np.uint64((1 << 31) - 1)
_SALTS = np.array([0, 0xA5A5A5A5A5A5A5A5, 0x3C6EF372FE94F82B, 0x1F83D9ABFB41BD6B], dtype=np.uint64)
_PARTS = 1 << 10  # more than the pieces that a bucket is ever split into


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    if len(x) < width:
        return x[:0]
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, dtype=x.dtype)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(x) - width + 1
    return np.minimum(right[:count], left[width - 1 : width - 1 + count])


class Symbols(NamedTuple):
    """The rows of a chunk as sequences of bytes (kind 0) or words (kind 1), and the window to look for."""

    kind: int
    hashes: RollingHash
    starts: np.ndarray
    ends: np.ndarray
    length: int
    gram: int


def symbols_of(chunk: Chunk, length: int, words: int) -> list[Symbols]:
    codes, bounds = word_hashes(chunk)
    return [
        Symbols(0, RollingHash(chunk.data), chunk.starts, chunk.ends, length, max(1, length * 4 // 25)),
        Symbols(1, RollingHash(codes), bounds.first[:-1], bounds.first[1:], words, max(1, words * 4 // 25)),
    ]


class Anchors:
    """Runs of windows that have the same anchor.

    ``first`` and ``last`` are the first and last window start of each run,
    ``at`` its anchor and ``row`` its row in the chunk.
    """

    def __init__(self, of: Symbols):
        total = int(of.ends[-1]) if len(of.ends) else 0
        starts = np.arange(max(0, total - of.gram + 1))
        grams = of.hashes.ranges(starts, starts + of.gram)
        smallest = sliding_minimum((grams & ~_PLACE) | starts.astype(np.uint64), of.length - of.gram + 1)
        anchor = (smallest & _PLACE).astype(np.int64)
        whole = np.zeros(len(anchor), dtype=bool)
        rows = np.zeros(len(anchor), dtype=np.int64)
        for row in np.flatnonzero(of.ends - of.starts >= of.length):
            whole[of.starts[row] : of.ends[row] - of.length + 1] = True
            rows[of.starts[row] : of.ends[row] - of.length + 1] = row
        fresh = whole.copy()
        fresh[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1] | (rows[1:] != rows[:-1])
        closes = whole.copy()
        closes[:-1] &= fresh[1:] | ~whole[1:]
        self.first, self.last = np.flatnonzero(fresh), np.flatnonzero(closes)
        self.at, self.row = anchor[self.first], rows[self.first]
        self.grams = grams[self.at] ^ _SALTS[2 * of.kind]


def _sides(of: Symbols, found: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what follows and precedes the anchors, and the number of the anchor of each.

    A side that would reach beyond its text is left out.
    """
    reach = of.gram + (of.length - of.gram) // 2
    after, before = found.at + reach, found.at + of.gram - reach
    ahead, back = np.flatnonzero(after <= of.ends[found.row]), np.flatnonzero(before >= of.starts[found.row])
    hashes = [
        of.hashes.ranges(found.at[ahead], after[ahead]) ^ _SALTS[2 * of.kind],
        of.hashes.ranges(before[back], found.at[back] + of.gram) ^ _SALTS[2 * of.kind + 1],
    ]
    return np.concatenate(hashes), np.concatenate([ahead, back])


def _batches(columns: list, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Columns as batches of moderate size, however long the text that they come from."""
    rows = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)
    for start in range(0, len(rows), BATCH_ROWS):
        yield rows.slice(start, BATCH_ROWS)


def _first_rows(keys: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its kind."""
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _repeated_anchors(texts: DataFrame, length: int, words: int) -> DataFrame:
    """Anchors of interest: ``key`` of the text, ``spot`` (twice the place, plus the kind) and ``gram``."""
    names = ["deal", "key", "spot", "gram", "known"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                once = _first_rows(keys[chunk.first : chunk.first + len(chunk.starts)])
                for of in symbols_of(chunk, length, words):
                    found = Anchors(of)
                    side, anchor = _sides(of, found)
                    side, anchor = (x[once[found.row[anchor]]] for x in (side, anchor))
                    row, spot = found.row[anchor], 2 * (found.at[anchor] - of.starts[found.row[anchor]]) + of.kind
                    # Sides that this chunk repeats are known; one of each still meets those of other chunks.
                    _, first, group, times = np.unique(side, return_index=True, return_inverse=True, return_counts=True)
                    known = times[group] > 1
                    alone = known.copy()
                    alone[first] = False
                    key = keys[chunk.first + row]
                    deal = np.where(alone, mix(side ^ mix(key.view(np.uint64) + spot.astype(np.uint64))), side)
                    columns = [deal.view(np.int64), key, spot, found.grams[anchor].view(np.int64), known]
                    yield from _batches(columns, names)

    sides = texts.select("key", "text").mapInArrow(find, "deal long, key long, spot long, gram long, known boolean")

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by side; the last one of a batch is judged with the next batch.
        held = np.zeros((0, 5), dtype=np.int64)
        seen = False  # whether the held row's side is already known to be repeated
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.cast(pa.int64()).to_numpy() for c in batch.columns], axis=1)])
            if not len(rows):
                continue
            same = np.any(rows[1:, 1:3] != rows[:-1, 1:3], axis=1) & (rows[1:, 0] == rows[:-1, 0])
            group = np.cumsum(np.r_[True, rows[1:, 0] != rows[:-1, 0]]) - 1
            hit = np.bincount(group[1:], weights=same, minlength=group[-1] + 1) > 0
            hit |= np.bincount(group, weights=rows[:, 4]) > 0
            hit[0] |= seen
            seen, held = bool(hit[-1]), rows[-1:]
            found = rows[hit[group]]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], names[1:4])

    ordered = sides.repartition("deal").sortWithinPartitions("deal", "key", "spot")
    return ordered.mapInArrow(repeated, "key long, spot long, gram long")


def _pieces(of: Symbols, found: Anchors, use: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of some runs: bucket, run, first start and hashes of each piece.

    A run is cut where the distance from a window's start to the anchor enters
    the next of its anchor's ``parts``.
    """
    sizes = found.last[use] - found.first[use] + 1
    ends = np.cumsum(sizes)
    run = np.repeat(np.arange(len(use)), sizes)
    start = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes) + found.first[use][run]
    part = (found.at[use][run] - start) * parts[run] // (of.length - of.gram + 1)
    cut = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (part[1:] != part[:-1])][: len(run)])
    hashes = of.hashes.ranges(start, start + of.length) ^ _SALTS[2 * of.kind]
    bucket = found.grams[use][run[cut]] ^ mix(part[cut].astype(np.uint64))
    return bucket, use[run[cut]], start[cut], hashes, np.append(cut, len(run))


def twice(hashes: np.ndarray, keys: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Whether each window occurs twice, or for words in two texts."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    edges = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)])
    sizes = np.diff(np.append(edges, len(ranked)))
    several = np.minimum.reduceat(keys[order], edges) != np.maximum.reduceat(keys[order], edges) if len(edges) else sizes > 1
    out = np.zeros(len(hashes), dtype=bool)
    out[order] = np.where(kinds[order] == 1, np.repeat(several, sizes), np.repeat(sizes > 1, sizes))
    return out


def _repeated_runs(texts: DataFrame, length: int, words: int) -> DataFrame:
    """Runs ``spot`` to ``last`` of window starts that occur more than once, per text with ``marks``."""
    names = ["bucket", "key", "spot", "hashes"]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, marks = batch.column(0).to_numpy(), batch.column(2)
            bounds, marks = marks.offsets.to_numpy(), marks.values.to_numpy()
            for chunk in text_chunks(batch.column(1)):
                here = slice(chunk.first, chunk.first + len(chunk.starts) + 1)
                mine = marks[bounds[here][0] : bounds[here][-1]]
                row = np.repeat(np.arange(len(chunk.starts)), np.diff(bounds[here]))
                spot, part = mine // _PARTS, mine % _PARTS
                for of in symbols_of(chunk, length, words):
                    found = Anchors(of)
                    wanted = spot % 2 == of.kind
                    place = spot[wanted] // 2 + of.starts[row[wanted]]
                    order = np.argsort(place)
                    at = np.searchsorted(place[order], found.at)
                    at[at == len(place)] = 0
                    use = np.flatnonzero(place[order][at] == found.at) if len(place) else at[:0]
                    bucket, run, start, hashes, cuts = _pieces(of, found, use, part[wanted][order][at[use]])
                    blobs = pa.Array.from_buffers(pa.binary(), len(run), [None, pa.py_buffer((cuts * 8).astype(np.int32)), pa.py_buffer(hashes)])
                    begin = 2 * (start - of.starts[found.row[run]]) + of.kind
                    yield from _batches([bucket.view(np.int64), keys[chunk.first + found.row[run]], begin, blobs], names)

    def runs(rows: pa.Table) -> pa.RecordBatch:
        key, spot = (rows.column(k).to_numpy() for k in (1, 2))
        blobs = rows.column(3).cast(pa.large_binary()).combine_chunks()
        offsets = np.frombuffer(blobs.buffers()[1], dtype=np.int64)[blobs.offset : blobs.offset + len(blobs) + 1]
        hashes = np.frombuffer(blobs.buffers()[2], dtype=np.uint64)[offsets[0] // 8 : offsets[-1] // 8]
        sizes = np.diff(offsets) // 8
        row = np.repeat(np.arange(len(sizes)), sizes)
        flags = twice(hashes, key[row], spot[row] % 2)
        opens, closes = flags.copy(), flags.copy()
        opens[1:] &= ~flags[:-1] | (row[1:] != row[:-1])
        closes[:-1] &= ~flags[1:] | (row[1:] != row[:-1])
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
        within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        columns = [key[row[opens]], spot[row[opens]] + 2 * within[opens], spot[row[opens]] + 2 * within[closes]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "spot", "last"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Whole buckets are compared, as many at a time as fit.
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column(3).nbytes // 8
            if size < MERGED_WINDOWS:
                continue
            rows = pa.Table.from_batches(held)
            bucket = rows.column(0).to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1]))
            if whole:
                yield runs(_distinct(rows.slice(0, whole)))
            held = pa.Table.from_batches(rows.slice(whole).to_batches()).combine_chunks().to_batches()
            size = sum(b.column(3).nbytes for b in held) // 8
        if sum(map(len, held)):
            yield runs(_distinct(pa.Table.from_batches(held)))

    found = texts.mapInArrow(windows, "bucket long, key long, spot long, hashes binary")
    ordered = found.repartition("bucket").sortWithinPartitions("bucket", "key", "spot")
    return ordered.mapInArrow(compare, "key long, spot long, last long")


def _distinct(rows: pa.Table) -> pa.Table:
    """Sorted rows without repetitions, which rows of the same id and text leave behind."""
    place = np.stack([rows.column(k).to_numpy() for k in range(3)], axis=1)
    return rows.filter(pa.array(np.r_[True, np.any(place[1:] != place[:-1], axis=1)][: len(rows)]))


def _covered(runs: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The stretches covered by windows that start within sorted runs; touching ones are one."""
    out: list[tuple[int, int]] = []
    for first, last in runs:
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last + length))
        else:
            out.append((first, last + length))
    return out


RESULT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("n_passage_words", pa.int64())])


def remove_repeated(
    docs: DataFrame, length: int = LENGTH, words: int = PASSAGE_WORDS, id_column: str = "doc_id", text_column: str = "text", bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """What is left of each document without byte strings that occur elsewhere.

    One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans``, the
    remaining bytes as ``kept``, and ``n_passage_words``, the number of its
    words in sequences of ``words`` words that other documents have too.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text, F.octet_length(text)).alias("key"), text.alias("text"))
    same = texts.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.max(F.octet_length("text")).alias("size"))
    same = stored(same.where(F.col("size") >= min(length, 2 * words - 1)), "texts")
    anchors = stored(_repeated_anchors(texts, length, words), "anchors")
    common = stored(anchors.groupBy("gram").count().where(F.col("count") > bucket_runs), "common-anchors")
    parts = F.least(F.ceil(F.coalesce("count", F.lit(0)) / bucket_runs) + 1, F.lit(_PARTS - 1))
    marks = anchors.join(common, "gram", "left").groupBy("key").agg(F.collect_set((F.col("spot") * _PARTS + parts).cast("long")).alias("marks"))
    heads = marks.join(same.select("key", "id"), "key")
    one_each = texts.withColumnRenamed("id", "own").join(heads, "key").where(F.col("own").eqNullSafe(F.col("id"))).select("key", "text", "marks")
    runs = _repeated_runs(one_each, length, words)
    # Texts with copies are covered as a whole; for words, -1 stands for their number.
    copied = same.where("copies > 1")
    whole = copied.where(F.col("size") >= length).select("key", F.lit(0).cast("long").alias("spot"), (2 * (F.col("size") - length)).cast("long").alias("last"))
    worded = copied.select("key", F.lit(1).cast("long").alias("spot"), F.lit(-1).cast("long").alias("last"))
    spans = stored(runs.unionAll(whole).unionAll(worded), "repeated-runs").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("spot", "last"))).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own, text, found in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                found = [(r["spot"], r["last"]) for r in found or ()]
                gone = _covered([(a // 2, b // 2) for a, b in found if a % 2 == 0], length)
                edges = [0, *(x for span in gone for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                if (1, -1) in found:
                    shared = n if (n := len(text.split())) >= words else 0
                else:
                    shared = sum(b - a for a, b in _covered([(a // 2, b // 2) for a, b in found if a % 2], words))
                out.append((own, len(text), len(text) - len(kept), len(gone), kept, shared))
            columns = zip(*out, strict=True) if out else [[]] * len(RESULT)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT, strict=True)], schema=RESULT)

    result = texts.join(spans, "key", "left").select("id", "text", "runs")
    return result.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary, n_passage_words long").withColumnRenamed("id", id_column)


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also start elsewhere.

    ``n_passage_words`` counts the words in passages of fifty words or more
    that other documents share, however few bytes they have.
    """
    left = remove_repeated(read_corpus_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_passage_words")
