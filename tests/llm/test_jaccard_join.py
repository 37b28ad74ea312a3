"""Similarity join and components against brute force."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardcast.llm.components import components
from wardcast.llm.jaccard_join import drop_near_copies, linked_sets, near_copies


def groups_of(n, links):
    head = list(range(n))
    for a, b in links:
        x, y = sorted((head[a], head[b]))
        head = [x if h == y else h for h in head]
    return head


def plain_links(sets, percent):
    return [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12)), max_size=14), st.sampled_from([50, 80, 85]))
def test_linked_sets_connect_what_brute_force_connects(sets, percent):
    arrays = [np.array(sorted(s), dtype=np.uint64) for s in sets]
    found = list(linked_sets(arrays, percent))
    assert set(found) <= {p for a, b in plain_links(sets, percent) for p in ((a, b), (b, a))}
    assert groups_of(len(sets), found) == groups_of(len(sets), plain_links(sets, percent))


def plain_components(rows, width, percent):
    """Component of each id by comparing all pairs of word shingle sets."""
    sets = []
    for _, text in rows:
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    head = groups_of(len(rows), plain_links(sets, percent))
    ids = [i for i, _ in rows]
    lowest = {h: min(i for i, g in zip(ids, head, strict=True) if g == h) for h in head}
    return [(i, len(s), lowest[h]) for i, s, h in zip(ids, sets, head, strict=True)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = []
    for family in range(25):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 20, 60, 80, 400]))]
        for _ in range(rng.randint(1, 14)):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 40 + 1)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
            made.append(" ".join(words) if family % 2 else "\t\n".join(words).upper())
    made += [None, "", " \n", "one", "ONE", "one two", "É", "é", "long " * 30_000]
    rng.shuffle(made)
    return list(enumerate(made, 100))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, rows, width, percent, monkeypatch):
    monkeypatch.setattr("wardcast.llm.jaccard_join.BLOCK_SHINGLES", 900)  # some families take several blocks
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    assert sorted(map(tuple, near_copies(docs, width, percent).collect())) == plain_components(rows, width, percent)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string")
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    expected = [i for i, _, c in plain_components(rows, 5, 80) if i == c]
    assert sorted(r.doc_id for r in left.collect()) == expected
    assert drop_near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("task_links", [5, 500_000])
def test_components_of_chains_and_stars(spark, monkeypatch, task_links):
    monkeypatch.setattr("wardcast.llm.components.TASK_LINKS", task_links)
    links = [(i, i + 1) for i in range(40, 60)] + [(99, i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 40 for i in range(40, 61)} | {i: 1 for i in [*range(1, 30), 99]}
