"""Score whole documents with a recurrent language model over corpus-wide word counts.

Every word of the training documents is counted. Frequent words are classes of
their own, the others share classes by frequency. A word's probability is that
of its class, from a gated recurrent network that reads the document from start
to end, times its share within the class, from the counts.

The network starts from a short training on ``START_DOCUMENTS`` documents. Then
it reads every training document, in ``ROUNDS`` rounds: tasks train copies of it
on their own documents, and the next round starts from the mean of the copies.

The vocabulary is never sent around whole: documents are dealt to blocks, and a
block gets the counts of the words that it has.

Words are runs of characters other than space, tab and line breaks after
lower-casing A-Z, and a document's end counts as one more token. Null text
counts as empty and has just that token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.documents import read_corpus_table, stored
from wardcast.llm.gated_network import Network, refine, sequence_scores, train
from wardcast.llm.packed import text_chunks, word_hashes
from wardcast.llm.toxicity import fold_of

BLOCK_DOCUMENTS = 6000
START_DOCUMENTS = 3000
ROUNDS = 8
COPIES = 256
ROUND_RATE = 0.004
SCORED_AT_ONCE = 2000
OWN_CLASSES = 96
SHARED_CLASSES = 24
END, RARE = 0, 1


class Vocabulary(NamedTuple):
    """Classes of words: 0 is the end, 1 holds words seen once or never, then shared ones, then single words.

    ``bounds`` are the least counts of the shared classes after the first, and
    ``mass`` the tokens of every class.
    """

    single: np.ndarray
    bounds: np.ndarray
    mass: np.ndarray
    documents: int
    tokens: int
    distinct: int
    seen_once: int

    def classes(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        out = np.where(counts <= 1, RARE, 2 + np.searchsorted(self.bounds, counts, side="right"))
        if len(self.single):
            at = np.minimum(np.searchsorted(self.single, words), len(self.single) - 1)
            own = self.single[at] == words
            out[own] = 2 + len(self.bounds) + 1 + at[own]
        return out

    def log_share(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log-probability of each word within its class; unseen words share half of the rare class."""
        share = np.maximum(counts, 1) / np.maximum(self.mass[classes], 1)
        rare = np.where(counts == 1, 0.5 / max(1, self.seen_once), 0.5 / (self.distinct + 1))
        return np.log(np.where(classes == RARE, rare, np.where(classes > 2 + len(self.bounds), 1.0, share)))


def _words(docs: DataFrame) -> DataFrame:
    """Distinct words of every block and how often its training documents have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, train_row = (np.array(batch.column(k)) for k in (0, 1))
            for first in np.flatnonzero(np.r_[True, block[1:] != block[:-1]][: len(block)]):
                part = batch.slice(first, int(np.searchsorted(block, block[first], side="right") - first))
                found = [(h, train_row[first + c.first + w.rows]) for c in text_chunks(part.column(2)) for h, w in [word_hashes(c)]]
                words, place = np.unique(np.concatenate([h for h, _ in found]), return_inverse=True)
                seen = np.bincount(place, weights=np.concatenate([t for _, t in found]), minlength=len(words)).astype(np.int64)
                columns = [np.full(len(words), block[first]), words.view(np.int64), seen]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "word", "seen"])

    ordered = docs.repartition("block").sortWithinPartitions("block").select("block", "train", "text")
    return ordered.mapInArrow(count, "block long, word long, seen long")


def _vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    """Class bounds and totals from the counts of all words."""
    top = counts.where("seen > 1").orderBy(F.desc("seen"), "word").limit(OWN_CLASSES).toPandas()
    single = np.sort(top["word"].to_numpy(np.int64).view(np.uint64))
    # Equal shares of the tokens, from a table of how many words have each count. Different
    # counts add up to the tokens at least, so their number grows with the root of the corpus.
    levels = counts.where("seen > 0").groupBy("seen").agg(F.count("*").alias("words")).toPandas().sort_values("seen")
    seen, words = levels["seen"].to_numpy(np.int64), levels["words"].to_numpy(np.int64)
    tokens = seen * words
    shared = tokens * (seen > 1)
    np.subtract.at(shared, np.searchsorted(seen, top["seen"].to_numpy(np.int64)), top["seen"].to_numpy(np.int64))
    filled = np.cumsum(shared) / max(shared.sum(), 1)
    bounds = np.unique([seen[np.searchsorted(filled, k / SHARED_CLASSES)] for k in range(1, SHARED_CLASSES)]) if shared.sum() else np.zeros(0, np.int64)
    mass = np.zeros(2 + len(bounds) + 1 + len(single))
    np.add.at(mass, 2 + np.searchsorted(bounds, seen, side="right"), shared)
    once = int(words[seen == 1].sum())
    return Vocabulary(single, bounds, mass, documents, int(tokens.sum()) + documents, int(words.sum()) + bool(documents), once)


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint8).astype(np.int64) for x in column.to_pylist()]


def _stream(column: pa.Array) -> np.ndarray:
    """All sequences of classes as one, with an end around each."""
    end = np.full(1, END)
    return np.concatenate([end, *(part for s in _sequences(column) for part in (s, end))])


def _learner(net: Network, rate: float) -> Callable[[pa.Table], pa.Table]:
    """Trains a copy of ``net`` on a group's sequences; returns its weights and how many steps they come from."""

    def learn(rows: pa.Table) -> pa.Table:
        stream = _stream(rows.sort_by([("id", "ascending"), ("classes", "ascending")])["classes"])
        weights = np.concatenate([p.ravel() for p in refine(net, stream, rate)]).astype(np.float32)
        return pa.table({"copy": rows["copy"][:1], "steps": [len(stream) - 1], "weights": pa.array([weights.tobytes()], pa.binary())})

    return learn


def _fit_network(encoded: DataFrame, classes: int) -> Network:
    """Train on all sequences of ``encoded`` (block, id, classes)."""
    start = encoded.orderBy(F.xxhash64("id"), "id").limit(START_DOCUMENTS).select("classes").toArrow()
    net = train(_stream(start.column(0)), classes)
    dealt = encoded.select(F.pmod("block", F.lit(COPIES)).alias("copy"), F.pmod(F.xxhash64("id", F.lit("round")), F.lit(ROUNDS)).alias("round"), "id", "classes")
    for k in range(ROUNDS):
        learn = _learner(net, ROUND_RATE * (1 - k / ROUNDS))
        copies = dealt.where(F.col("round") == k).groupBy("copy").applyInArrow(learn, "copy long, steps long, weights binary").toArrow().sort_by("copy")
        if len(copies):
            weights = np.stack([np.frombuffer(w, np.float32) for w in copies["weights"].to_pylist()])
            mean = np.average(weights, axis=0, weights=copies["steps"].to_numpy()).astype(np.float32)
            parts = np.split(mean, np.cumsum([p.size for p in net])[:-1])
            net = Network(*(part.reshape(p.shape) for part, p in zip(parts, net, strict=True)))
    return net


def score_documents(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``training`` tells which rows the model learns from. ``score`` is the log10
    probability of the whole text; ``base_score`` that of add-one word counts.
    """
    blocks = max(1, -(-docs.count() // BLOCK_DOCUMENTS))
    texts = docs.select(
        F.pmod(F.xxhash64(id_column, F.length(text_column)), F.lit(blocks)).alias("block"),
        F.col(id_column).cast("long").alias("id"),
        training.cast("int").alias("train"),
        F.col(text_column).alias("text"),
    )
    words = stored(_words(texts), "block-words")
    counts = stored(words.groupBy("word").agg(F.sum("seen").alias("seen")), "word-counts")
    vocabulary = _vocabulary(counts, texts.where("train = 1").count())
    answers = (
        words.select("block", "word").distinct().join(counts.where("seen > 0"), "word")
        .groupBy("block").agg(F.collect_list(F.struct("word", "seen")).alias("words"))
        .select("block", F.col("words.word").alias("word"), F.col("words.seen").alias("seen"))
    )
    total, distinct, ends = vocabulary.tokens, vocabulary.distinct, vocabulary.documents

    def encode(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.combine_chunks()
        table = np.zeros(0, np.uint64)
        if len(right):
            table = right["word"].chunk(0).flatten().to_numpy().view(np.uint64)
            order = np.argsort(table)
            table, seen = table[order], right["seen"].chunk(0).flatten().to_numpy()[order]
        sequences, rows = [], [np.zeros((0, 3))]
        for chunk in text_chunks(left["text"].combine_chunks()):
            hashes, words = word_hashes(chunk)
            count = np.zeros(len(hashes), np.int64)
            if len(table):
                at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
                count = np.where(table[at] == hashes, seen[at], 0)
            classes = vocabulary.classes(hashes, count)
            each = np.stack([count > 0, np.log10((count + 1) / (total + distinct + 1)), vocabulary.log_share(classes, count)])
            sums = np.hstack([np.zeros((3, 1)), np.cumsum(each, axis=1)])
            rows.append((sums[:, words.first[1:]] - sums[:, words.first[:-1]]).T)
            sequences += np.split(classes, words.first[1:-1])
        sums = np.concatenate(rows)
        n = np.array([len(s) for s in sequences], dtype=np.int64)
        return pa.table(
            {
                "block": left["block"],
                "id": left["id"],
                "train": left["train"],
                "n_tokens": n + 1,
                "n_known": sums[:, 0].astype(np.int64) + (ends > 0),
                "train_tokens": np.full(len(n), total),
                "base_score": sums[:, 1] + np.log10((ends + 1) / (total + distinct + 1)),
                "share": sums[:, 2],
                "classes": pa.array([s.astype(np.uint8).tobytes() for s in sequences], pa.binary()),
            }
        )

    counted = "id long, n_tokens long, n_known long, train_tokens long, base_score double"
    schema = f"block long, train int, {counted}, share double, classes binary"
    encoded = stored(texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(encode, schema), "word-classes")
    network = _fit_network(encoded.where("train = 1"), len(vocabulary.mass))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), SCORED_AT_ONCE):
                part = batch.slice(first, SCORED_AT_ONCE)
                model = sequence_scores(network, _sequences(part.column(6)), END) + part.column(5).to_numpy()
                yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(model / np.log(10))], [*part.schema.names[:5], "score"])

    scored = encoded.select("id", "n_tokens", "n_known", "train_tokens", "base_score", "share", "classes").mapInArrow(score, f"{counted}, score double")
    return scored.withColumnRenamed("id", id_column)


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of the documents is held out of all learning."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 7) == 2
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
