"""Benchmark phrases found in documents, against a search of every window in every text."""

import hashlib
import re

import pytest

from wardcast.llm.contamination import benchmark_matches, contamination_report
from wardcast.llm.documents import read_corpus_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_report(documents, benchmark):
    """Slide every window over every document."""
    windows = {}
    for item_id, text in benchmark:
        found = words(text)
        for at in range(max(1, len(found) - 9)) if found else ():
            windows.setdefault(tuple(found[at : at + 10]), set()).add(str(item_id))
    sizes = sorted({len(w) for w in windows})
    out = []
    for doc_id, text in documents:
        found, hit, ids = words(text), set(), set()
        for size in sizes:
            for at in range(len(found) - size + 1):
                if here := windows.get(tuple(found[at : at + size])):
                    hit.update(range(at, at + size))
                    ids |= here
        out.append((doc_id, len(found), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    return sorted(out)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_search_of_every_window(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    documents, benchmark = (read_corpus_table(spark, folder, name).select(key, "text").collect() for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    expected = plain_report(documents, benchmark)
    assert sum(r[-1] for r in expected) > 3
    assert sorted(tuple(r) for r in contamination_report(spark, folder).collect()) == expected


ITEMS = [
    (1, "one two three four five six seven eight nine ten eleven twelve"),
    (2, "Short É item"),
    (3, "short É ITEM!"),
    (4, None),
    (5, "..."),
    (6, "la la la la la la la la la la la"),
    (7, "a"),
]
DOCUMENTS = [
    (1, "x one, two three four five six seven eight nine ten y"),
    (2, "two three four five six seven eight nine ten twelve eleven"),
    (3, "a SHORT É item, a short é item"),
    (4, None),
    (5, ""),
    (6, "la " * 30_000),
    (7, "one two three four five six and seven eight nine ten eleven"),
    (8, "one two three four five six and seven eight nine ten eleven"),
    (1, "b"),
    (None, "short É item"),
]


def test_odd_rows(spark, tmp_path):
    folder = str(tmp_path)
    documents = spark.createDataFrame([(*d, 0) for d in DOCUMENTS], "doc_id long, text string, item int")
    benchmark = spark.createDataFrame([(*b, 0) for b in ITEMS], "item_id long, text string, term int")
    documents.write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    found = sorted((tuple(r) for r in contamination_report(spark, folder).collect()), key=str)
    assert found == sorted(plain_report([d for d in DOCUMENTS if d[0] is not None], ITEMS) + plain_report([DOCUMENTS[-1]], ITEMS), key=str)
    near = benchmark_matches(documents, benchmark).where("kind = 'near'").select("doc_id").distinct()
    assert {7, 8} <= {r.doc_id for r in near.collect()}
    assert benchmark_matches(documents.limit(0), benchmark).count() == 0
    assert benchmark_matches(documents, benchmark.limit(0)).count() == 0
