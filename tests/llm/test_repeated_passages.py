"""Repeated strings against brute force over all windows."""

import random
from collections import Counter, defaultdict

from wardcast.llm.repeated_passages import remove_repeated


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def plain_words(texts, words):
    """Words inside sequences of ``words`` words that a document shares with another one, A-Z being equal to a-z."""
    data = [(t or "").encode().lower().split() for t in texts]
    owners = defaultdict(set)
    for d, w in enumerate(data):
        for i in range(len(w) - words + 1):
            owners[tuple(w[i : i + words])].add(d)
    out = []
    for w in data:
        hit = {k for i in range(len(w) - words + 1) if len(owners[tuple(w[i : i + words])]) > 1 for k in range(i, i + words)}
        out.append(len(hit))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    make = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [make(n) for n in (50, 51, 52, 60, 80, 200)]
    texts = [None, "", "a" * 49, "a" * 50, "b" * 51, "c" * 700, "abc" * 60]
    for _ in range(150):
        parts = [make(rng.randrange(90)) for _ in range(4)]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            parts.insert(rng.randrange(5), p[rng.randrange(3) : len(p) - rng.randrange(3)])
        texts.append("".join(parts))
    texts += texts[40:44] + [texts[50] + "x", "y" + texts[50]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    for bucket_runs in (5_000, 3):
        rows = sorted(remove_repeated(docs, length=50, words=9, bucket_runs=bucket_runs).collect())
        assert [tuple(r)[1:4] + (bytes(r.kept),) for r in rows] == plain(texts, 50)
        assert [r.n_passage_words for r in rows] == plain_words(texts, 9)
    assert remove_repeated(docs.limit(0)).count() == 0


def test_equals_brute_force_on_whole_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    texts = [r.text for r in sorted(docs.collect(), key=lambda r: r.doc_id)]
    rows = sorted(remove_repeated(docs).collect(), key=lambda r: r.doc_id)
    assert [tuple(r)[1:4] + (bytes(r.kept),) for r in rows] == plain(texts, 400)
    assert [r.n_passage_words for r in rows] == plain_words(texts, 50)


def test_a_passage_in_a_third_of_all_documents(spark):
    rng = random.Random(5)
    shared = " ".join(f"w{rng.randrange(999)}" for _ in range(90))
    own = [" ".join(f"w{rng.randrange(999)}" for _ in range(70)) for _ in range(900)]
    texts = [f"{t} {shared}. {t[:50]}" if i % 3 == 0 else t for i, t in enumerate(own)] + ["é" * 500_000]
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(6)
    got = {r.doc_id or 0: r for r in remove_repeated(docs, bucket_runs=50).collect()}
    expected = plain(texts[:-1], 400)
    assert [(got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) for i in range(900)] == expected
    assert [got[i].n_passage_words for i in range(900)] == plain_words(texts[:-1], 50)
    assert got[900].n_removed == 1_000_000 and got[900].n_passage_words == 0
