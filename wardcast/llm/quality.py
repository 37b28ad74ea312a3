"""Document quality from its own text and from the site it comes from.

A logistic classifier, fitted on a bounded labelled sample, reads how a text is
built: symbols, capitals, digits, repeated words and repeated lines. Its
probabilities are then pooled per host and per path within the host. Empirical
Bayes shrinks them: a path with few documents takes the rate of its host, a host
with few documents the global rate, with strengths estimated from how much the
hosts and the paths really differ. A document's final odds are those of its text,
moved by how far its path lies from the global rate.

Null text counts as empty, null hosts and paths as sites of their own, and with
no usable labels every text gets the same evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.llm.documents import read_corpus_table, stored
from wardcast.llm.packed import LETTERS, WHITE_SPACE, Chunk, RollingHash, text_chunks, words_of

LABELLED_ROWS = 20_000
FEATURES = ("letters", "capitals", "digits", "symbol_runs", "bars", "repeated_words", "repeated_lines", "log_bytes", "word_bytes")

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SYMBOL = ~(LETTERS | _DIGIT | WHITE_SPACE)
_NOT_LINE_END = _CODES != 10


def text_features(chunk: Chunk) -> np.ndarray:
    """``FEATURES`` of every row of a chunk."""
    data, rows = chunk.data, len(chunk.starts)
    size = np.maximum(chunk.ends - chunk.starts, 1)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[chunk.ends] - sums[chunk.starts]) / size

    symbols = _SYMBOL[data]
    runs = symbols.copy()
    runs[1:] &= symbols[:-1]
    runs[:1] = False
    hashes = RollingHash(data)
    words, lines = words_of(chunk), words_of(chunk, _NOT_LINE_END)
    word, line = hashes.ranges(words.starts, words.ends), hashes.ranges(lines.starts, lines.ends)
    again = np.flatnonzero((word[1:] == word[:-1]) & (words.rows[1:] == words.rows[:-1]))
    n_words, n_lines = np.diff(words.first), np.diff(lines.first)
    order = np.lexsort((line, lines.rows))
    line, line_rows = line[order], lines.rows[order]
    twice = np.flatnonzero((line[1:] == line[:-1]) & (line_rows[1:] == line_rows[:-1]))
    return np.stack(
        [
            share(LETTERS[data]),
            share(_UPPER[data]),
            share(_DIGIT[data]),
            share(runs),
            share(data == ord("|")),
            np.bincount(words.rows[again], minlength=rows) / np.maximum(n_words, 1),
            np.bincount(line_rows[twice], minlength=rows) / np.maximum(n_lines, 1),
            np.log1p(chunk.ends - chunk.starts) / 10,
            np.minimum(size / np.maximum(n_words, 1), 50) / 50,
        ],
        axis=1,
    )


def _design(features: np.ndarray) -> np.ndarray:
    """Features, their square roots, so that a small share already counts, and a constant."""
    return np.hstack([features, np.sqrt(features), np.ones((len(features), 1))])


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.01) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, x.T @ (p - y) + ridge * weights)
    return weights


def site_weight(evidence: np.ndarray, site_evidence: np.ndarray, quality: np.ndarray, steps: int = 30) -> float:
    """How much of a site's evidence to add to a text's, between none and all, to fit known qualities best.

    A weak pull towards one half decides where there is little to learn from.
    """
    weight = 0.5
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(evidence + weight * site_evidence, -30, 30)))
        slope = site_evidence @ (p - quality) + (weight - 0.5)
        weight = float(np.clip(weight - slope / (site_evidence**2 @ (p * (1 - p)) + 1), 0, 1))
    return weight


def labelled_sample(labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``quality`` of up to ``labelled_rows`` documents; of several labels the lowest counts."""
    truth = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    return truth.orderBy(F.xxhash64("doc_id")).limit(labelled_rows)


def text_evidence(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` (doc_id, host, path, text) with ``evidence``, the log-odds of good quality, for ``text``."""
    chosen = labelled_sample(labels, labelled_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                rows = [pa.array(f) for f in text_features(chunk).T]
                yield pa.RecordBatch.from_arrays([*rows, batch.column(1).slice(chunk.first, len(chunk.starts))], [*FEATURES, "quality"])

    schema = ", ".join(f"{f} double" for f in (*FEATURES, "quality"))
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "quality").mapInArrow(measure, schema).toPandas()
    weights = fit_logistic(_design(sample[list(FEATURES)].to_numpy(float)), sample["quality"].to_numpy(float))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [_design(text_features(chunk)) @ weights for chunk in text_chunks(batch.column(3))]
            evidence = np.clip(np.concatenate(odds), -12, 12) if odds else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(evidence)], ["doc_id", "host", "path", "evidence"])

    return docs.select("doc_id", "host", "path", "text").mapInArrow(judge, "doc_id long, host string, path string, evidence double")


def _strength(groups: DataFrame, rate: str, prior: F.Column) -> float:
    """Documents that a prior is worth: how much rates would vary by chance against how much they do."""
    spread = F.col("n") * (F.col(rate) - prior) ** 2
    chance = prior * (1 - prior)
    row = groups.where("n > 1").agg(F.sum(spread).alias("spread"), F.sum(chance).alias("chance"), F.sum("n").alias("n"), F.count("*").alias("k")).first()
    if not row["k"] or not row["chance"]:
        return 100.0
    between = max((row["spread"] - row["chance"]) / row["n"], 0.0)
    return float(np.clip(row["chance"] / row["k"] / max(between, 1e-9), 1.0, 1e4))


def site_quality(docs: DataFrame, labels: DataFrame, host_column: str = "source", path_column: str = "lang") -> DataFrame:
    """One row per document: ``doc_id``, ``score``, ``kept``, and the rates of its host and path."""
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col(host_column).cast("string").alias("host"), F.col(path_column).cast("string").alias("path"), "text"
    )
    judged = stored(text_evidence(rows, labels), "quality-evidence")
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    paths = stored(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(chance).alias("good")), "quality-paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("raw", F.col("good") / F.col("n"))
    totals = paths.agg(F.sum("good"), F.sum("n")).first()
    overall = float(np.clip(totals[0] / totals[1], 1e-4, 1 - 1e-4)) if totals[1] else 0.5
    weight = _strength(hosts, "raw", F.lit(overall))
    host_rate = (F.col("host_good") + weight * overall) / (F.col("host_n") + weight)
    hosts = hosts.select(F.col("host").alias("site"), F.col("n").alias("host_n"), F.col("good").alias("host_good")).withColumn("host_rate", host_rate)
    nested = paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).withColumn("raw", F.col("good") / F.col("n"))
    path_weight = _strength(nested, "raw", F.col("host_rate"))
    sites = nested.select("site", F.col("path").alias("part"), "host_n", "host_good", F.col("n").alias("path_n"), F.col("good").alias("path_good"))
    joined = judged.join(sites, F.col("host").eqNullSafe(F.col("site")) & F.col("path").eqNullSafe(F.col("part")))
    # A document's own evidence counts once: its site's rates are those of the other documents.
    joined = joined.withColumn("host_rate", (F.col("host_good") - chance + weight * overall) / (F.col("host_n") - 1 + weight))
    joined = joined.withColumn("path_rate", (F.col("path_good") - chance + path_weight * F.col("host_rate")) / (F.col("path_n") - 1 + path_weight))
    here = F.least(F.greatest("path_rate", F.lit(1e-4)), F.lit(1 - 1e-4))
    joined = joined.withColumn("site_evidence", F.log(here / (1 - here)) - float(np.log(overall / (1 - overall))))
    known = joined.join(F.broadcast(labelled_sample(labels)), "doc_id").select("evidence", "site_evidence", "quality").toPandas()
    odds = F.col("evidence") + site_weight(*known.to_numpy(float).T) * F.col("site_evidence")
    score = 1 / (1 + F.exp(-odds))
    return joined.select("doc_id", score.alias("score"), (score >= 0.5).alias("kept"), "host_rate", "path_rate")


def site_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as host and the source's languages as paths."""
    return site_quality(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "labels").select("doc_id", "quality"))
