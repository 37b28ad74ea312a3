"""Whiten embeddings: project them on their principal axes, each scaled to unit variance.

Vectors are first turned into whole numbers, so counts, sums and deviations are
exact. The centred rows form a distributed ``BlockMatrix``. Its transpose times
itself is the scatter matrix, whose size depends on the dimensions alone; only
that comes to the driver, to be decomposed. A second block multiplication
projects all rows on the leading axes.

Rows whose vector is null, empty or holds null or non-finite entries are
dropped, as are those whose length is not the most common one (of equally
common lengths the largest counts). Repeated rows count as often as they occur.
Axes without variance give zeros. A table without usable vectors gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wardcast.llm.documents import read_corpus_table, stored

SCALE, SHIFT = 1024, 100_000  # entry c becomes floor(SCALE * c) + SHIFT
COMPONENTS = 8
BLOCK_ROWS = 1024
NO_VARIANCE = 1e-12  # share of the largest eigenvalue that counts as rounding error


def whole_number_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the usable vectors as whole numbers, with consecutive row numbers ``at``."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(entries, lambda c: F.floor(c * SCALE).cast("long") + SHIFT)
    rows = embeddings.where(usable & (F.size(entries) > 0)).select("vec_id", x.alias("x"))
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    common = lengths.agg(F.max(F.struct("count", "length"))["length"].alias("common"))
    rows = rows.join(F.broadcast(common), F.size("x") == F.col("common")).drop("common")
    # A row's number is its place in its part of the table, after all earlier parts.
    place = F.monotonically_increasing_id()
    rows = stored(rows.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place")), "vectors")
    sizes = rows.groupBy("part").agg(F.count("*").alias("size"))  # one row per part
    earlier = F.sum("size").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("start"))
    return rows.join(F.broadcast(starts), "part").select("vec_id", "x", (F.col("start") + F.col("place")).alias("at"))


def as_blocks(rows: DataFrame, count: int, width: int) -> BlockMatrix:
    """``rows`` with a row number ``at`` and an array ``row`` of ``width`` numbers, as a matrix of blocks."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("at", array_to_vector("row").alias("row")), "row")
    return IndexedRowMatrix(vectors, count, width).toBlockMatrix(BLOCK_ROWS, width)


def product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``, with the shared dimension dealt to ``splits`` tasks.

    The Scala method takes the number of splits, its Python wrapper does not;
    without it all blocks of a tall matrix would meet in one task.
    """
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def covariance(rows: BlockMatrix, count: int) -> np.ndarray:
    """Covariance of a matrix of centred rows, with divisor ``count``."""
    splits = max(1, rows.numRowBlocks // 4)
    return product(rows.transpose(), rows, splits).toLocalMatrix().toArray() / count


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, components numbered from 1 by falling variance.

    - ``n``: number of usable vectors
    - ``deviation``: squared distance from the mean times ``n`` squared, exact
    - ``whitened``: the centred vector's coordinate on the component's axis, over the axis's standard deviation
    - ``explained``: share of the total variance that lies on the axis
    - ``identity_error``: how far the covariance of the whitened vectors is from the identity, at most
    """
    spark = embeddings.sparkSession
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = stored(whole_number_vectors(embeddings), "numbered-vectors")
    entries = vectors.select(F.posexplode("x").alias("axis", "x"))
    sums = [r.total for r in entries.groupBy("axis").agg(F.sum("x").alias("total")).orderBy("axis").collect()]  # one row per dimension
    count = vectors.count()
    if not count:
        return spark.createDataFrame([], schema)

    mean, total = F.array(*(F.lit(s / count) for s in sums)), F.array(*(F.lit(s) for s in sums))
    width = len(sums)
    centred = as_blocks(vectors.select("at", F.zip_with("x", mean, lambda x, m: x - m).alias("row")), count, width)
    spread, axes = np.linalg.eigh(covariance(centred, count))
    explained = spread[::-1] / (spread.sum() or 1)
    used = min(components, width)
    real = explained[:used] > NO_VARIANCE
    scales = np.zeros(used)
    scales[real] = spread[::-1][:used][real] ** -0.5
    whitener = Matrices.dense(width, used, (axes[:, ::-1][:, :used] * scales).ravel(order="F"))
    whitener = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitener)]), width, used)
    projected = product(centred, whitener, 1).toIndexedRowMatrix().rows
    projected = stored(projected.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("at long, row array<double>"), "whitened-vectors")
    error = float(np.abs(covariance(as_blocks(projected, count, used), count) - np.eye(used)).max())

    distance = F.zip_with("x", total, lambda x, s: (x * count - s).cast("decimal(19,0)"))
    deviation = F.aggregate(distance, F.lit(0).cast("decimal(38,0)"), lambda done, d: (done + d * d).cast("decimal(38,0)"))
    shares = F.array(*(F.lit(float(e)) for e in explained[:used]))
    rows = vectors.select("vec_id", "at", deviation.alias("deviation")).join(projected, "at")
    return rows.select("vec_id", "deviation", F.posexplode("row").alias("axis", "whitened")).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("axis")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight leading axes; a deviation beyond 64 bits is null."""
    white = whiten(read_corpus_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
