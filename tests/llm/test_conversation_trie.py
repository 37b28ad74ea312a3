"""The conversation trie against a dictionary of prefixes. All chat turns are made up for the test."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from wardcast.llm.conversation_trie import prefix_trie
from wardcast.llm.slot_table import KEY, SlotTable


def plain_trie(turns, ids):
    """Rows of the trie from every prefix of every conversation."""
    paths = {c: [] for c in ids}
    for conv_id, _, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    for c in sorted(paths):
        for depth in range(len(paths[c]) + 1):
            members[tuple(paths[c][:depth])].append(c)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(prefix))
        children = {p for p in below if len(p) == len(prefix) + 1}
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        parent = members[prefix[:-1]][0] if prefix else None
        rows.append((convs[0], len(prefix), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


TURNS = [
    (1, 0, "user", "hello there"), (1, 1, "assistant", "hi"), (1, 2, "user", "bye now ok"),
    (2, 5, "user", "hello there"), (2, 6, "assistant", "hi"),
    (3, 0, "user", "hello there"), (3, 1, "assistant", "what is it"),
    (4, None, "user", "hello there"), (4, 1, "assistant", "hi"),
    (5, 0, None, None), (5, 1, "user", "hello there"),
    (7, 0, "user", "hello there"), (7, 0, "user", "hello there"),
    (8, 0, "assistant", "hello there"), (9, 0, "user:", "x"), (10, 0, "user", ":x"), (11, 0, "user", "é " * 50_000),
]


def run(spark, turns, ids, **options):
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    return sorted(tuple(r) for r in prefix_trie(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long"), **options).collect())


def test_equals_all_prefixes(spark):
    ids = range(1, 13)
    assert run(spark, TURNS, ids) == plain_trie(TURNS, ids)
    assert run(spark, [], []) == []


def test_long_conversations_go_on_in_later_shards(spark):
    turns = [(c, t, "user", f"turn {t if t < 40 + c else -c}") for c in range(6) for t in range(70)]
    turns += [(c, t, "user", "turn 0") for c in range(10, 40) for t in range(3)]
    ids = sorted({c for c, *_ in turns})
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert run(spark, turns, ids, shard_rows=7) == plain_trie(turns, ids)
    finally:
        spark.conf.set(size, before)


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_slots_are_minimal_and_verified(count):
    keys = np.frombuffer(np.random.default_rng(1).bytes(16 * (count + 9)), dtype=KEY)
    table = SlotTable(np.repeat(keys[:count], 2))
    assert sorted(table.find(keys[:count])) == list(range(count))
    assert (table.find(keys[count:]) == -1).all()


@given(st.sets(st.tuples(st.integers(0, 3), st.integers(0, 3))))
def test_close_keys_get_different_slots(pairs):
    keys = np.array(sorted(pairs), dtype=KEY)
    assert sorted(SlotTable(keys).find(keys)) == list(range(len(keys)))
