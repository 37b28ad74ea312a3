"""The stages in a row, on a small made-up corpus."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(2)
    texts = {i: " ".join(f"word{rng.randrange(900)}" for _ in range(90)) for i in range(300)}
    for i in range(0, 300, 10):
        texts[i] += " grubface"  # made-up insult
    texts[301], texts[302] = texts[1].upper(), texts[2] + " more"
    texts[303], texts[304] = None, ""
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept.append({r.doc_id for r in docs.collect()})
    toxic = set(range(0, 300, 10))
    everything = set(range(300)) | {301, 302, 303, 304}
    assert kept[0] == everything - toxic
    assert kept[1] == kept[0] - {1, 303}
    assert kept[2] == kept[1] - {302}
    assert kept[3] == kept[2]


def test_run_returns_pieces_of_what_is_left(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.select("doc_id").distinct().count() == 304 - 30 - 3
    assert out.where("not decoded").count() == 0
