"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table (rows) that a join may broadcast. Side tables such as
# the hospital gazetteer or the station list stay far below this; a larger
# table is joined by shuffle instead.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a table of
    any size.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if its row count is within ``max_rows``.

    Beyond the bound the frame is returned unmarked and Spark plans a shuffle
    join (or adaptive execution converts it at run time).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local-mode session without either gets a fresh temporary folder;
    a cluster session without the setting is an error, because a machine-local
    folder is not visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="wardcast-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/wardcast/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def deal_rows(df: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into parts whose number grows with ``source``, the table it is made from.

    A split of a compressed table holds millions of rows. Steps that sort or
    group them all would need more memory per task the larger the table is;
    eight parts per split keep it level.
    """
    return df.repartition(8 * source.rdd.getNumPartitions(), *keys)


def ship_library_code() -> None:
    """Send this package's code to Python workers along with each function.

    Grouped-map functions defined here are pickled by value, so executors do
    not need the package installed to run them.
    """
    import wardcast
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(wardcast)
