"""Quality: held-out accuracy on the tables, shrinkage of sparse sites, odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from wardcast.llm.quality import site_quality


def test_held_out_accuracy(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    got = site_quality(docs, labels.where("doc_id % 4 != 2")).join(labels.where("doc_id % 4 = 2"), "doc_id")
    right = got.select(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95


@pytest.fixture(scope="module")
def sites(spark):
    rng = random.Random(1)
    rows = []
    for i in range(2000):
        bad = rng.random() < (0.8 if i % 4 == 0 else 0.05)
        text = " ".join(rng.choices(["stone", "river", "light", "garden"], k=30))
        rows.append((i, text.upper() + " ###" * 9 if bad else text, "poor" if i % 4 == 0 else f"good{i % 3}", "a", 1 - bad))
    rows += [(5000, "stone river", "poor", "tiny", 1), (5001, None, None, None, None), (5002, "", "new", None, None), (5003, "x " * 60_000, "new", "b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")


def test_sparse_paths_take_the_rate_of_their_host(sites):
    got = {r.doc_id: r for r in site_quality(sites.drop("quality"), sites.select("doc_id", "quality")).collect()}
    assert len(got) == sites.count()
    assert got[5000].host_rate < 0.5 < got[1].host_rate
    assert abs(got[5000].path_rate - got[5000].host_rate) < 0.5 * (1 - got[5000].host_rate)
    assert site_quality(sites.limit(0), sites.select("doc_id", "quality").limit(0)).count() == 0
