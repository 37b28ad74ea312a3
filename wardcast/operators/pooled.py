"""One model for all series, trained across the cluster.

Boosted trees learn from the rows of every hospital, so a hospital that has
only just opened is forecast too. Spark's own implementation builds each tree
from per-partition statistics; no task needs the rows of a whole series.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast import labels
from wardcast.operators.one_step import FEATURES, with_history
from wardcast.operators.splits import HOLDOUT_MONTHS
from wardcast.runtime import cut_lineage

TREES = {"maxIter": 30, "maxDepth": 4, "stepSize": 0.1, "maxBins": 64, "minInstancesPerNode": 20, "seed": 42}


def pooled_rows(fixed: DataFrame, first_date: str, months: int = HOLDOUT_MONTHS) -> DataFrame:
    """All shifts from ``first_date`` on with features, and ``side`` by one cutoff for all hospitals.

    Where a hospital has no earlier shifts yet, the training mean of the same
    weekday and shift over all hospitals stands in.
    """
    seen = with_history(fixed.filter(F.col("visit_date") > F.lit(labels.EXCLUDED_PERIOD[1]).cast("date")))
    rows = cut_lineage(seen.filter(F.col("visit_date") >= F.lit(first_date).cast("date")).select("hospital", "visit_date", "shift", "patients", *FEATURES))
    cutoff = rows.agg(F.add_months(F.max("visit_date"), -months)).first()[0]
    rows = rows.withColumn("side", F.when(F.col("visit_date") <= F.lit(cutoff), "train").otherwise("test"))
    means = rows.filter("side = 'train'").groupBy("weekday", "shift").agg(F.avg("patients").alias("_mean"))
    rows = rows.join(F.broadcast(means), ["weekday", "shift"], "left")
    history = ("usual", "last_week", "recent_3", "recent_9")
    return rows.withColumns({c: F.coalesce(c, "_mean", F.lit(0.0)) for c in history}).drop("_mean")


def pooled_forecast(rows: DataFrame) -> DataFrame:
    """Predict the test rows with one model of the training rows of all hospitals.

    The model learns how far a shift is from the usual number of its hospital,
    weekday and name. Without training rows there are no predictions.
    """
    train, test = (rows.filter(F.col("side") == side) for side in ("train", "test"))
    sizes = train.groupBy("hospital").agg(F.count("*").alias("n_train"))
    if sizes.isEmpty():
        return test.limit(0).select("hospital", "visit_date", "shift", F.lit(0).cast("long").alias("n_train"), F.col("patients").alias("actual"), F.lit(0.0).alias("predicted"))
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), GBTRegressor(labelCol="difference", **TREES)]
    model = Pipeline(stages=stages).fit(train.withColumn("difference", F.col("patients") - F.col("usual")))
    return model.transform(test).join(sizes, "hospital", "left").select(
        "hospital",
        "visit_date",
        "shift",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.col("patients").alias("actual"),
        (F.col("usual") + F.col("prediction")).alias("predicted"),
    )
