"""Toxicity scores learned with weak supervision.

1. A lexicon is mined from up to ``LABELLED_ROWS`` labelled training documents:
   whole words and word beginnings that are frequent in toxic documents and
   rare in clean ones.
2. Its entries, together with a few writing patterns, act as voters on up to
   ``SAMPLE_ROWS`` of these documents. A generative label model estimates how
   often each voter fires in toxic and in clean documents and how strongly
   voters repeat each other, without trusting any one of them.
3. A linear classifier learns the model's posterior labels from all lexicon
   entries and patterns, and scores every whole text.

Known labels enter the label model as one more voter of fixed accuracy. Only
text decides a score. Null text counts as empty, and a text without any sign of
toxicity gets a score near the classifier's base rate. With no toxic training
label there is no lexicon and every score is low.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.documents import read_corpus_table, stored
from wardcast.llm.packed import LETTERS, LOWER_ASCII, Chunk, RollingHash, text_chunks, words_of

LEXICON_SIZE = 1024
LABELLED_ROWS = 40_000
SAMPLE_ROWS = 20_000
MIN_TOXIC_SHARE = 0.004
MIN_LIFT = 8.0
LABEL_ACCURACY = 0.98
PREFIX_BYTES = (4, 5, 6)
THRESHOLD = 0.3

_PREFIX_SALTS = [np.uint64(0x9E3779B97F4A7C15 * k & (1 << 64) - 1) for k in (1, 3, 5)]
PATTERNS = ("shouting", "exclamations", "masked_word")


def word_signs(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings of a chunk, and the row of each."""
    words = words_of(chunk, LETTERS)
    hashes = RollingHash(LOWER_ASCII[chunk.data])
    signs, rows = [hashes.ranges(words.starts, words.ends)], [words.rows]
    for size, salt in zip(PREFIX_BYTES, _PREFIX_SALTS, strict=True):
        longer = words.ends - words.starts > size
        signs.append(hashes.ranges(words.starts[longer], words.starts[longer] + size) ^ salt)
        rows.append(words.rows[longer])
    return np.concatenate(signs), np.concatenate(rows)


def pattern_signs(chunk: Chunk) -> np.ndarray:
    """For each row and pattern whether the row shows it."""
    data = chunk.data
    upper = (data >= 65) & (data <= 90)
    letter = LETTERS[data]
    mark = data == ord("!")
    doubled = np.zeros(len(data), dtype=bool)
    doubled[1:] = mark[1:] & mark[:-1]
    masked = np.zeros(len(data), dtype=bool)
    star = (data == ord("*")) | (data == ord("@"))
    masked[1:-1] = star[1:-1] & letter[:-2] & letter[2:]

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[chunk.ends] - sums[chunk.starts]

    return np.stack([count(upper) * 2 > np.maximum(count(letter), 20), count(doubled) > 2, count(masked) > 0], axis=1)


class Lookup:
    """Position of hashes in a sorted table, with a bit filter in front of the search."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self._maybe = np.zeros(1 << 16, dtype=bool)
        self._maybe[(table & np.uint64(0xFFFF)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the hashes that the table has, and their positions in it."""
        at = np.flatnonzero(self._maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        if not len(self.table):
            return at[:0], at[:0]
        place = np.minimum(np.searchsorted(self.table, hashes[at]), len(self.table) - 1)
        hit = self.table[place] == hashes[at]
        return at[hit], place[hit]


def lexicon_signs(chunk: Chunk, lexicon: Lookup) -> Iterator[np.ndarray]:
    """For each row the sorted distinct lexicon positions that occur in it, patterns after the words."""
    signs, rows = word_signs(chunk)
    at, place = lexicon.find(signs)
    shown_row, shown = np.nonzero(pattern_signs(chunk))
    rows, place = np.concatenate([rows[at], shown_row]), np.concatenate([place, shown + len(lexicon.table)])
    width = len(lexicon.table) + len(PATTERNS)
    keys = np.unique(rows * width + place)
    bounds = np.searchsorted(keys, np.arange(len(chunk.starts) + 1) * width)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield keys[a:b] % width


def _sign_counts(docs: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """In how many rows of ``docs`` each sign occurs, for all signs or those in ``known``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = None if known is None else Lookup(known)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                signs, rows = word_signs(chunk)
                if lookup:
                    at, _ = lookup.find(signs)
                    signs, rows = signs[at], rows[at]
                order = np.lexsort((signs, rows))
                signs, rows = signs[order], rows[order]
                fresh = np.ones(len(signs), dtype=bool)
                fresh[1:] = (signs[1:] != signs[:-1]) | (rows[1:] != rows[:-1])
                values, counts = np.unique(signs[fresh], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["sign", "rows"])

    return docs.select("text").mapInArrow(count, "sign long, rows long").groupBy("sign").agg(F.sum("rows").alias("rows"))


def _hashes(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toPandas()
    order = np.argsort(table["sign"].to_numpy(np.int64).view(np.uint64))
    return table["sign"].to_numpy(np.int64).view(np.uint64)[order], table["rows"].to_numpy(np.float64)[order]


def mine_lexicon(toxic: DataFrame, clean: DataFrame, size: int = LEXICON_SIZE) -> np.ndarray:
    """Sorted hashes of up to ``size`` signs that mark toxic documents.

    A candidate occurs in at least ``MIN_TOXIC_SHARE`` of the toxic documents,
    which bounds how many there can be.
    """
    n_toxic, n_clean = toxic.count(), clean.count()
    least = max(2.0, MIN_TOXIC_SHARE * n_toxic)
    signs, in_toxic = _hashes(_sign_counts(toxic).where(F.col("rows") >= least))
    in_clean = np.zeros(len(signs))
    if len(signs):
        found, rows = _hashes(_sign_counts(clean, signs))
        in_clean[np.searchsorted(signs, found)] = rows
    share = (in_toxic + 0.1) / (n_toxic + 1)
    lift = share / ((in_clean + 0.5) / (n_clean + 1))
    best = np.flatnonzero(lift >= min(MIN_LIFT, max(2.0, n_clean / 4)))
    best = best[np.argsort(-(share[best] * np.log(lift[best])), kind="stable")][:size]
    return np.sort(signs[best])


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 12) -> np.ndarray:
    """Probability that each row is toxic, from a generative model of its votes.

    ``votes`` is a 0/1 matrix of rows and voters; ``labels`` holds 1, 0, or -1
    for unknown. Given the class, a voter fires with its own two rates. A voter
    that repeats others within a class counts for less, in proportion to how
    much of it the others already say. Silence is evidence only from voters that
    fire on most toxic rows, and where all voters are silent; otherwise a silent
    voter abstains, since insults of one language say nothing about another.
    The share of toxic rows is taken from the known labels.
    """
    silent = votes.sum(axis=1) == 0
    known = labels >= 0
    truth = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    prior = (np.sum(labels == 1) + 1) / (known.sum() + 2)
    belief = np.where(known, truth, prior)
    both_fire = votes.T @ votes
    for _ in range(rounds):
        belief = belief.astype(votes.dtype)
        fires = [(w @ votes + 0.05) / (w.sum() + 1) for w in (1 - belief, belief)]
        # Products of what the class rates leave unexplained, from sums over the rows.
        rates, shares = np.stack(fires), np.stack([1 - belief, belief])
        cross = (shares @ votes).T @ rates
        together = both_fire - cross - cross.T + rates.T @ (shares @ shares.T) @ rates
        spread = np.sqrt(np.maximum(np.diag(together), 1e-9))
        repeats = np.clip(together / np.outer(spread, spread), 0, 1)
        repeats[repeats < 0.2] = 0
        np.fill_diagonal(repeats, 1)
        weight = 1 / repeats.sum(axis=1)
        yes, no = (np.clip(f, 1e-4, 1 - 1e-4) for f in (fires[1], fires[0]))
        quiet = [(w[silent].sum() + 0.5) / (w.sum() + 1) for w in (1 - belief, belief)]
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(yes / no)).astype(votes.dtype) + silent * np.log(quiet[1] / quiet[0])
        expected = weight * np.log((1 - yes) / (1 - no)) * (yes > 0.5)
        expected = expected.astype(votes.dtype)
        odds += expected.sum() - votes @ expected
        odds += np.where(known, np.log(truth / (1 - truth)), 0)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(x: np.ndarray, target: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps.

    Each weight has its own step size, from an upper bound of the curvature, so
    rare signs are learned as fast as frequent ones.
    """
    weights, velocity = np.zeros(x.shape[1] + 1, dtype=np.float32), 0.0
    weights[-1] = np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3))
    active = x.sum(axis=1) + 1
    rate = 1 / (np.append(x.T @ active, active.sum()) / (4 * max(1, len(x))) + penalty)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
        error = (p - target).astype(np.float32)
        slope = np.append(x.T @ error, error.sum()) / max(1, len(x))
        slope[:-1] += penalty * weights[:-1]
        velocity = 0.9 * velocity - rate * slope
        weights = (weights + velocity).astype(np.float32)
    return weights[:-1], float(weights[-1])


class ToxicityModel(NamedTuple):
    """Lexicon hashes, a weight for each of them and for each pattern, and the bias."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic); both hold training rows only.

    The lexicon comes from the ``labelled_rows`` labelled ids with the smallest
    hashes, the label model and the classifier from the first ``sample_rows`` of
    them. A document with several labels is toxic if any of them says so.
    """
    truth = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = truth.withColumn("at", F.xxhash64("doc_id")).orderBy("at").limit(labelled_rows)
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    lexicon = mine_lexicon(labelled.where("toxic = 1"), labelled.where("toxic = 0"))

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(lexicon)
        for batch in batches:
            found = [s.tolist() for chunk in text_chunks(batch.column(0)) for s in lexicon_signs(chunk, lookup)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["signs", "toxic"])

    first = labelled.select("doc_id", "at").orderBy("at").limit(sample_rows).agg(F.max("at")).first()[0]
    sample = labelled.where(F.col("at") <= F.lit(first)).select("text", "toxic").mapInArrow(signs, "signs array<int>, toxic int").toPandas()
    width = len(lexicon) + len(PATTERNS)
    x = np.zeros((len(sample), width), dtype=np.float32)
    for row, found in enumerate(sample["signs"]):
        x[row, found] = 1
    if not len(x):
        return ToxicityModel(lexicon, np.zeros(width, np.float32), -4.0)
    # The label model sees every other known label, so that it has to judge the rest by votes alone.
    shown = np.where(np.arange(len(x)) % 2 == 0, sample["toxic"].to_numpy(), -1)
    belief = posterior_labels(x, shown)
    return ToxicityModel(lexicon, *fit_linear(x, belief))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability that it is toxic."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(model.lexicon)
        for batch in batches:
            odds = [
                model.bias + float(model.weights[found].sum())
                for chunk in text_chunks(batch.column(1))
                for found in lexicon_signs(chunk, lookup)
            ]
            scores = 1 / (1 + np.exp(-np.clip(np.array(odds, dtype=np.float64), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)


def fold_of(id_column: str, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its id as text; a row without an id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds, F.lit(0))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, judged by a model fitted on them."""
    model = fit_toxicity(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(model.lexicon)
        least = np.log(threshold / (1 - threshold))
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            odds = [float(model.weights[s].sum()) for chunk in text_chunks(text) for s in lexicon_signs(chunk, lookup)]
            yield batch.filter(pa.array(np.array(odds, dtype=np.float64) + model.bias < least))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document; a quarter of the documents is held out of all learning."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = fold_of("doc_id", 4) == 2
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
