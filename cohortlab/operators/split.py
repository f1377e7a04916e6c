"""Reproducible train/test splits.

The keyed split hashes a key, so a row's side depends only on its key: it
survives re-partitioning, retries and re-runs, and needs no sort. Splitting on
a patient key keeps all exams of a patient on one side. ``random_split`` is
Spark's sampled split for tables without a key; even seeded, its result changes
with the input's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.keys import hash_bucket


def keyed_split(df: DataFrame, key: str, seed: int = 42, train_percent: int = 70,
                side_col: str = "side") -> DataFrame:
    """Add ``bucket`` (0..99 from the key's hash) and ``side`` ('train' below ``train_percent``)."""
    bucket = hash_bucket(F.col(key), seed, 100)
    return df.withColumn("bucket", bucket) \
             .withColumn(side_col, F.when(F.col("bucket") < train_percent, F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, weights: Sequence[float], seed: int = 42) -> list[DataFrame]:
    """Spark's sampled split into sides of roughly the given weights."""
    return df.randomSplit(list(weights), seed)


def split_sizes(df: DataFrame, side_col: str = "side", sides: Sequence[str] = ("train", "test")) -> DataFrame:
    """One row per side with its row count, 0 for an empty side, from one aggregation."""
    wide = df.agg(*[F.count_if(F.col(side_col) == s).alias(f"n_{s}") for s in sides])
    rows = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"n_{s}").alias("n")) for s in sides])
    return wide.select(F.inline(rows))
