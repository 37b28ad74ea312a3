"""Whitening against NumPy on the same vectors."""

import math

import numpy as np
import pytest

from wardcast.llm.documents import read_corpus_table
from wardcast.llm.whitening import whiten, whitening_report


def plain_whitening(vectors, components=8):
    """Per row its deviation and coordinates, and per component its share of the variance."""
    x = np.floor(np.array(vectors, dtype=np.float64) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    spread, axes = np.linalg.eigh(centred.T @ centred / n)
    spread, axes = spread[::-1], axes[:, ::-1]
    return ((n * x - sums) ** 2).sum(axis=1), (centred @ axes / np.sqrt(np.abs(spread)))[:, :components], (spread / spread.sum())[:components]


def usable(v):
    return v is not None and len(v) and all(c is not None and math.isfinite(c) for c in v)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_numpy(spark, data_root, tables):
    rows = [r for r in read_corpus_table(spark, f"{data_root}/{tables}", "embeddings").collect() if usable(r.embedding)]
    deviation, white, explained = plain_whitening([r.embedding for r in rows])
    found = whitening_report(spark, f"{data_root}/{tables}").collect()
    assert len(found) == 8 * len(rows)
    assert sorted((r.vec_id, r.deviation) for r in found if r.component == 1) == sorted((r.vec_id, int(d)) for r, d in zip(rows, deviation, strict=True))
    assert {r.n for r in found} == {len(rows)}
    assert found[0].identity_error < 1e-8
    for k in range(8):
        mine = np.array([w for _, w in sorted((r.vec_id, r.whitened) for r in found if r.component == k + 1)])
        other = np.array([w for _, w in sorted(zip([r.vec_id for r in rows], white[:, k], strict=True))])
        sign = np.sign(mine @ other)
        assert np.allclose(mine * sign, other, atol=1e-6)
        assert {round(r.explained, 9) for r in found if r.component == k + 1} == {round(explained[k], 9)}


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int, at string, x string, row int"
    good = [(i, [float(i % 3), float(i % 5), 1.0], 0, "a", "b", i) for i in range(30)]
    bad = [(90, None), (91, []), (92, [1.0, None, 1.0]), (93, [float("nan"), 1.0, 1.0]), (94, [float("inf"), 1.0, 1.0]), (95, [1.0, 2.0])]
    rows = spark.createDataFrame(good + good[:1] + [(*b, 0, "a", "b", 0) for b in bad], schema)
    found = whiten(rows).collect()
    assert sorted(r.vec_id for r in found if r.component == 2) == sorted([*range(30), 0])
    assert {r.whitened for r in found if r.component == 3} == {0.0}
    assert whiten(rows.limit(0)).count() == 0
    single = whiten(rows.where("vec_id = 7")).collect()
    assert [(r.n, r.deviation, r.whitened) for r in single] == [(1, 0, 0.0)] * 3
