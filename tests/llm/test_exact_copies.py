"""Exact deduplication against plain grouping, in Python and in SQL."""

from collections import defaultdict
from hashlib import sha256
from importlib import resources

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import compare, duck_connection
from wardcast.llm import exact_copies as exact_copies_module
from wardcast.llm.exact_copies import RadixTrie, drop_exact_copies, exact_copies, exact_copies_report


@given(st.lists(st.tuples(st.text("ab", max_size=9).map(str.encode), st.none() | st.integers(0, 50))), st.sampled_from(["largest", "smallest"]))
def test_trie_equals_dictionary(rows, keep):
    trie, plain = RadixTrie(keep), defaultdict(list)
    for text, owner in rows:
        trie.insert(text, owner)
        plain[text].append(owner)
    pick = max if keep == "largest" else min
    expected = {t: (pick([i for i in ids if i is not None], default=None), len(ids)) for t, ids in plain.items()}
    assert {t: (o, n) for t, o, n in trie.texts()} == expected


@pytest.mark.parametrize("limit", [0, 40, 1 << 20])
def test_tries_of_one_prefix_are_shared_and_written_out_when_large(monkeypatch, limit):
    monkeypatch.setattr(exact_copies_module, "PREFIX_BYTES", 0)
    monkeypatch.setattr(exact_copies_module, "TRIE_BYTES", limit)
    texts = [f"text {k % 60:02}".encode() for k in range(150)]
    rows = sorted((len(t), sha256(t).digest(), t, k, 1) for k, t in enumerate(texts))
    found = {text: (owner, copies) for _, digest, text, owner, copies in exact_copies_module._fold(rows, "largest") if digest == sha256(text).digest()}
    assert found == {t: (max(k for k, x in enumerate(texts) if x == t), texts.count(t)) for t in texts}


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [(1, "Ab", 1), (2, "aB", 2), (3, None, 3), (4, "", 4), (5, "É", 5), (6, "é", 6), (7, "x" * 200_000, 7), (8, "X" * 200_000, 8), (2, "aB", 2), (None, "ab", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, owner int")


def test_odd_rows(odd_rows):
    found = sorted((tuple(r)[:4] for r in exact_copies(odd_rows).collect()), key=str)
    expected = [(1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (6, 6, 1, True), (7, 8, 2, False), (8, 8, 2, True), (None, 2, 4, False)]
    assert found == sorted(expected, key=str)


def test_one_row_of_each_text_stays(odd_rows):
    left = drop_exact_copies(odd_rows)
    assert left.columns == odd_rows.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 6, 8]
    assert drop_exact_copies(odd_rows.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, tables):
    sql = resources.files("wardcast.llm").joinpath("exact_copies.sql").read_text(encoding="utf-8")
    base = f"{data_root}/{tables}"
    ok, message = compare(exact_copies_report(spark, base), duck_connection(base), sql)
    assert ok, message
