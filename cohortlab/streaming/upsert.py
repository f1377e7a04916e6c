"""A keyed, versioned table that streaming micro-batches write to idempotently.

The table is a folder of per-batch partitions ``batch_id=<n>``. In micro-batch
``n`` a streaming job writes the newest versions of the keys that the batch holds
to partition ``n``. Re-running batch ``n`` after a failure overwrites its own
partition with the same rows, which together with the checkpoint makes every
batch exactly-once. Readers take the greatest version per key across partitions,
so an older version arriving late never becomes current; ``compact`` folds the
partitions into one snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.curate import latest_per_key

BATCH_COL = "batch_id"


def partition_path(table_path: str, batch_id: int) -> str:
    return f"{table_path}/{BATCH_COL}={batch_id}"


def read_partitions(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """All rows of the table (or of batches before ``before``), or None when nothing was written yet."""
    try:
        df = spark.read.parquet(table_path)
    except AnalysisException:
        return None
    if before is not None:
        df = df.filter(F.col(BATCH_COL) < before)
    return df


def current_versions(spark: SparkSession, table_path: str, keys: Sequence[str], order: Sequence[str],
                     before: int | None = None) -> DataFrame | None:
    """The greatest version per key across the written partitions."""
    df = read_partitions(spark, table_path, before)
    if df is None:
        return None
    return latest_per_key(df.drop(BATCH_COL), keys, order)


def read_upserted(spark: SparkSession, table_path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The table's current rows: one per key, its greatest version."""
    df = current_versions(spark, table_path, keys, order)
    if df is None:
        raise FileNotFoundError(f"no batches written under {table_path}")
    return df


def compact(spark: SparkSession, table_path: str, snapshot_path: str, keys: Sequence[str],
            order: Sequence[str]) -> str:
    """Write the current rows as one snapshot table (readers may then use it instead of the log)."""
    read_upserted(spark, table_path, keys, order).write.mode("overwrite").parquet(snapshot_path)
    return snapshot_path


def run_available(stream: DataFrame, checkpoint: str, handler, name: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop.

    Progress lives in ``checkpoint``; a later call resumes after the last
    committed batch, so stopping and restarting loses and repeats nothing.
    """
    query = stream.writeStream.queryName(name).foreachBatch(handler) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
