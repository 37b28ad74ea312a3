"""Mixing: shares at every slot, every row placed once, and odd sources."""

from collections import Counter
from itertools import islice

import pytest
from hypothesis import given
from hypothesis import strategies as st

from wardcast.llm.mixing import in_mixed_order, mix_sources, plan_mix, slot_order

WEIGHTS = st.dictionaries(st.sampled_from("abcdefg"), st.floats(0.01, 10), min_size=1)


@given(WEIGHTS, st.integers(10, 3000))
def test_each_source_stays_within_one_block_of_its_share(weights, slots):
    seen, total = Counter(), sum(weights.values())
    for slot, source in enumerate(islice(slot_order(dict.fromkeys(weights, slots), weights), slots), 1):
        seen[source] += 1
        assert all(abs(seen[s] - slot * w / total) < 1 + 1e-6 for s, w in weights.items())


def test_no_drift_over_a_long_corpus():
    weights = {"large": 5e6**0.5} | {f"s{k}": 526_316**0.5 for k in range(19)}
    seen, total = Counter(islice(slot_order(dict.fromkeys(weights, 10**6), weights), 150_000)), sum(weights.values())
    assert all(abs(seen[s] - 150_000 * w / total) < 1 for s, w in weights.items())


@given(st.dictionaries(st.sampled_from("abcde"), st.integers(0, 300), min_size=1), st.data())
def test_every_block_gets_a_slot_of_its_own(blocks, data):
    weights = {s: data.draw(st.floats(0.1, 5)) for s in blocks}
    slots = []
    for x in plan_mix(blocks, weights, length=20):
        slots += [(slot, x.source, b) for b, slot in enumerate(x.slots, x.first_block)]
    assert sorted(s for s, _, _ in slots) == list(range(sum(blocks.values())))
    assert sorted((s, b) for _, s, b in slots) == sorted((s, b) for s, n in blocks.items() for b in range(n))


@pytest.fixture(scope="module")
def rows(spark):
    made = [(i, "hot" if i % 3 else f"s{i % 7}", "x") for i in range(3000)] + [(5, None, "y"), (None, "hot", None), (5, None, "y")]
    return spark.createDataFrame(made, "doc_id long, source string, mix string")


def test_all_rows_are_placed_once(rows):
    out = mix_sources(rows, {"hot": 1.0, "s0": 1.0}, block_rows=4)
    assert out.columns == ["doc_id", "source", "mix", "mix_"]
    got = out.collect()
    assert Counter(r[:3] for r in got) == Counter(tuple(r) for r in rows.collect())
    assert len({r.mix_.position for r in got}) == len(got)
    assert mix_sources(rows.limit(0)).count() == 0


def test_blocks_grow_with_the_corpus(rows, monkeypatch):
    monkeypatch.setattr("wardcast.llm.mixing.PLANNED_BLOCKS", 50)
    got = mix_sources(rows, block_rows=4).collect()
    assert len({r.mix_.position for r in got}) == len(got)
    assert len({r.mix_.slot for r in got}) <= 50 + 9


def test_order_follows_the_weights(rows):
    got = [r.source for r in in_mixed_order(rows.where("source is not null"), {"hot": 3.0}).collect()]
    start = Counter(got[:640])
    assert set(start) == {"hot", *(f"s{k}" for k in range(7))}
    assert max(start.values()) - min(start.values()) <= 128


def test_pooled_sources_keep_their_weights(spark, monkeypatch):
    monkeypatch.setattr("wardcast.llm.mixing.MAX_SOURCES", 1)
    monkeypatch.setattr("wardcast.llm.mixing.RANK_GROUP_ROWS", 50)
    rows = spark.createDataFrame([(i, "abcd"[i % 4] if i < 4000 else "a") for i in range(4100)], "doc_id long, source string")
    out = mix_sources(rows, {"a": 1.0, "b": 4.0, "c": 2.0, "d": 1.0}, block_rows=4).collect()
    assert sorted(r.doc_id for r in out) == list(range(4100)) and len({r.mix.position for r in out}) == 4100
    start = Counter(r.source for r in sorted(out, key=lambda r: r.mix.position)[:1600])
    assert all(abs(start[s] - n) <= 8 for s, n in {"a": 200, "b": 800, "c": 400, "d": 200}.items())
