"""Embedding links against brute force, with odd vectors."""

import numpy as np
import pytest

from wardcast.llm.embedding_copies import embedding_copies, embedding_copies_report, fit_rotation


def plain(rows, least=0.93):
    unit = {}
    for i, v, label in rows:
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            a = np.array(v, float)
            unit[i] = (label, a / np.linalg.norm(a))
    near = {i: {j for j in unit if j != i and unit[i][0] == unit[j][0] and len(unit[i][1]) == len(unit[j][1]) and unit[i][1] @ unit[j][1] >= least} for i in unit}
    out = []
    for i, _, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            fresh = near.get(todo.pop(), set()) - seen
            seen |= fresh
            todo += fresh
        out.append((i, len(near.get(i, ())), min(seen), min(seen) == i))
    return sorted(out)


def recall(got, expected):
    links = sum(e[1] for e in expected)
    return sum(min(g[1], e[1]) for g, e in zip(got, expected, strict=True)) / links if links else 1.0


def test_links_near_the_threshold(spark, monkeypatch):
    monkeypatch.setattr("wardcast.llm.embedding_copies.BUCKET_ROWS", 20)
    rng = np.random.default_rng(4)
    rows = []
    for k in range(60):
        base = rng.normal(size=32)
        for _ in range(8):
            rows.append((len(rows), (base + rng.normal(size=32) * rng.uniform(0, 0.32)).astype(float).tolist(), k % 3))
    rows += [(900 + k, rows[5][1], rows[5][2]) for k in range(50)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0]]
    rows += [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(1010, rows[5][1], None), (1011, [2.0, 4.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got, expected = sorted(map(tuple, embedding_copies(df).collect())), plain(rows)
    assert all(g[1] <= e[1] for g, e in zip(got, expected, strict=True))
    assert recall(got, expected) > 0.97
    assert embedding_copies(df.limit(0)).count() == 0


def test_links_of_vectors_with_a_common_direction(spark, monkeypatch):
    # Random rotations, since a fitted one would adapt to the few vectors here.
    monkeypatch.setattr("wardcast.llm.embedding_copies.fit_rotation", lambda sample, seed: fit_rotation(sample, seed, 0))
    # Pairs with a cosine of 0.932, nearly all other cosines are close to 0.64.
    rng = np.random.default_rng(7)
    first, second = rng.normal(size=(2, 1000, 256))
    first[:, 0] = second[:, 0] = 0
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    second -= (first * second).sum(axis=1, keepdims=True) * first
    second /= np.linalg.norm(second, axis=1, keepdims=True)
    near = (0.932 - 0.64) / 0.36
    vectors = 0.6 * np.concatenate([first, near * first + np.sqrt(1 - near**2) * second])
    vectors[:, 0] = 0.8
    df = spark.createDataFrame([(k, v, 1) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>, label int")
    links = [r.n_links for r in embedding_copies(df).collect()]
    assert max(links) == 1 and np.mean(links) > 0.98


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_recall_on_tables(spark, data_root, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    got = sorted(map(tuple, embedding_copies_report(spark, f"{data_root}/{tables}").collect()))
    if len({r[0] for r in rows}) == len(rows):
        assert recall(got, plain(rows)) > 0.99
    assert len(got) == len(rows)
