"""Spark session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job of the library relies on: UTC calendar arithmetic, adaptive
# execution (partition coalescing and skew-join splitting), and no web UI.
# Joins are never broadcast from static size estimates; a side is broadcast
# either after its bytes were measured (functions.joins.bounded_broadcast) or by
# adaptive execution once the side's shuffle output has been measured.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.ui.enabled": "false",
    # Streaming state beyond memory, and sketches of many groups without a sort.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(master: str | None = None, app_name: str = "cohortlab",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes for itself (model files, stream state).

    It is the session's checkpoint folder, which a cluster points at shared
    storage. Only a local session without one gets a fresh temporary folder.
    """
    conf_root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = (sc.getCheckpointDir() if sc is not None else None) or conf_root
    if root:
        return root.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="cohortlab-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, name: str, folders: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table below the work root and return it read back.

    Used where a job reads the same derived rows in several passes: the rows
    are computed once, later passes scan only the columns they need, and the
    written table cuts the lineage a retry would otherwise recompute. Passes that
    filter by the columns ``folders`` read the folders they need only.
    """
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").partitionBy(*folders).parquet(path)
    # A table in folders has no file to take the schema from when it is empty.
    return (spark.read.schema(df.schema) if folders else spark.read).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions than cores.

    A small table in one file with one row group is read by a single task;
    for CPU-heavy per-row work (text parsing) that task would be the whole
    job. A large, well-split input already has enough partitions and is left
    as it is, so this never adds a shuffle at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < cores
    except Exception:
        return df
    return df.repartition(cores) if narrow else df


def even_shares(df: DataFrame, key: str) -> DataFrame:
    """``df`` in as many equal shares as the cluster has cores, dealt out by ``key``.

    For tables that are read in many passes. Partitions cut by size are often one more than
    there are cores, and then the others wait for the last one in every pass.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        return df
    # Dealt out by the key itself, rows already grouped by it would stay in the partitions they have.
    return df.repartition(cores, F.xxhash64(key))
