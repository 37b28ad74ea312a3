"""Language model: counts against brute force, gradients, and held-out gain over word counts."""

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
from pyspark.sql import functions as F

from wardcast.llm import language_model
from wardcast.llm.gated_network import Network, gradients, log_softmax, sequence_scores, _step
from wardcast.llm.language_model import RARE, SHARED_CLASSES, _vocabulary, language_model_report


def small_network(rng):
    return Network(rng.normal(size=(5, 9)), rng.normal(size=(3, 9)), rng.normal(size=(3, 5)), rng.normal(size=5))


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net, symbols, targets = small_network(rng), rng.integers(0, 5, (4, 2)), rng.integers(0, 5, (4, 2))
    state = rng.normal(size=(2, 3))
    _, slope, _ = gradients(net, symbols, targets, state)
    for part, expected in zip(net, slope, strict=True):
        for at in [(0,) * part.ndim, tuple(n - 1 for n in part.shape), tuple(n // 2 for n in part.shape)]:
            part[at] += 1e-5
            up = gradients(net, symbols, targets, state)[0]
            part[at] -= 2e-5
            down = gradients(net, symbols, targets, state)[0]
            part[at] += 1e-5
            assert abs((up - down) / 2e-5 - expected[at]) < 1e-6


def test_lanes_give_each_sequence_its_own_score():
    rng = np.random.default_rng(1)
    net = small_network(rng)
    sequences = [rng.integers(1, 5, n) for n in (0, 3, 70, 1, 12, 40, 5)]
    plain = []
    for s in sequences:
        state, total = np.zeros((1, 3)), 0.0
        for given, target in zip([0, *s], [*s, 0], strict=True):
            state = _step(net, np.array([given]), state)[0]
            total += log_softmax(state @ net.output + net.bias)[0, target]
        plain.append(total)
    assert np.allclose(sequence_scores(net, sequences, 0), plain, atol=1e-3)


def test_counts_and_held_out_gain(spark, data_root):
    base = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    tokens = {i: re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) + [None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    got = language_model_report(spark, base).collect()
    assert len(got) == len(texts)
    for r in got:
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(r.base_score - sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in words)) < 1e-6 * len(words)
    gain = [(r.score - r.base_score) / r.n_tokens for r in got if r.held_out]
    assert np.mean(gain) > 0.1


def test_odd_rows(spark, tmp_path):
    rows = [(1, None, "x"), (2, "", "y"), (None, "a b", None), (1, "word " * 50_000, "z")]
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(r.n_tokens for r in language_model_report(spark, str(tmp_path)).collect()) == [1, 1, 3, 50_001]


def test_shares_of_very_frequent_words_add_up(spark):
    seen = np.array([1, 1, 2, 5] + [1_000_000 + 50_000 * k for k in range(300)])
    counts = spark.createDataFrame(list(enumerate(seen.tolist())), "word long, seen long")
    vocabulary = _vocabulary(counts, 10)
    classes = vocabulary.classes(np.arange(len(seen)).astype(np.uint64), seen)
    sums = np.bincount(classes, weights=np.exp(vocabulary.log_share(classes, seen)))
    assert np.allclose(sums[np.unique(classes[classes != RARE])], 1)
    assert len(vocabulary.bounds) == SHARED_CLASSES - 1


def test_network_learns_from_documents_beyond_the_first_ones(spark, monkeypatch):
    monkeypatch.setattr(language_model, "START_DOCUMENTS", 1)
    rows = [(k, " ".join(["one two three four"] * 100)) for k in range(400)]
    docs = spark.createDataFrame([(1000, "four one three two"), *rows], "doc_id long, text string")
    first = docs.orderBy(F.xxhash64("doc_id"), "doc_id").first().doc_id
    docs = docs.withColumn("text", F.when(F.col("doc_id") == first, "four four").otherwise(F.col("text")))
    scores = [r.score / r.n_tokens for r in language_model.score_documents(docs, F.lit(True)).collect() if r.n_tokens > 100]
    # Four equally frequent words in a fixed order: without it, each costs log10(4) = 0.6.
    assert np.mean(scores) > -0.3
