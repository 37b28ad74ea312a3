"""Toxicity: held-out accuracy on made-up documents, and odd rows."""

import random

import numpy as np
import pytest

from wardcast.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, posterior_labels, score_toxicity

INSULTS = ["grubface", "snotling", "blorkhead"]  # made up for the test


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)
    plain = ["river", "stone", "window", "garden", "letter", "market", "candle", "forest", "Éclair", "über"]
    rows = []
    for i in range(1200):
        words = rng.choices(plain, k=rng.randint(3, 60))
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "ish"])
        rows.append((i, " ".join(words), int(toxic), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_held_out_documents_are_judged_right(corpus):
    train, rest = corpus.where("doc_id % 4 != 2"), corpus.where("doc_id % 4 = 2")
    model = fit_toxicity(train, train.select("doc_id", "toxic"))
    got = score_toxicity(rest, model).join(rest.select("doc_id", "toxic"), "doc_id").collect()
    assert len(got) == 300
    assert np.mean([(r.score >= THRESHOLD) == r.toxic for r in got]) > 0.97


def test_filter_keeps_clean_documents_and_all_columns(spark, corpus):
    odd = spark.createDataFrame([(2, None, None, None), (None, "", 0, "y"), (3, "stone " * 50_000, 0, None), (3, "GRUBFACE", 0, "")], corpus.schema)
    left = drop_toxic(corpus.unionByName(odd), corpus.select("doc_id", "toxic"))
    assert left.columns == corpus.columns
    got = left.collect()
    assert sum(r.toxic == 0 for r in got) >= 955
    assert sum(r.toxic == 1 for r in got) <= 8
    assert sum(r.text is None or r.text == "" for r in got) == 2


def test_without_labels_or_rows(corpus):
    model = fit_toxicity(corpus, corpus.select("doc_id", "toxic").limit(0))
    assert max(r.score for r in score_toxicity(corpus, model).collect()) < THRESHOLD
    assert score_toxicity(corpus.limit(0), model).count() == 0


def test_label_model_finds_the_useless_voter():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.2
    good = [np.where(truth, rng.random(4000) < 0.7, rng.random(4000) < 0.02) for _ in range(4)]
    votes = np.stack([*good, rng.random(4000) < 0.3], axis=1).astype(float)
    labels = np.where(np.arange(4000) < 400, truth.astype(int), -1)
    belief = posterior_labels(votes, labels)
    assert np.mean((belief[400:] > 0.5) == truth[400:]) > 0.95
