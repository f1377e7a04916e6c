"""Merging exam deliveries and corrections into the current exam set.

An exam may be delivered several times: exact repeats, late repeats and
corrections with a higher revision. The current version of an exam is its row
with the highest ``revision``, then the latest ``ingested_at``; rows tied on both
are identical, so the choice among them does not matter. The rule is a
per-key maximum, so it gives the same table whatever the order or batching of
the deliveries, and re-applying a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.keys import normalise_site

VERSION_ORDER = ("revision", "ingested_at")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order`` (compared column by column, descending).

    ``row_number() == 1`` over the key lets Spark insert a partial per-key limit
    before the shuffle, so a key with many rows is cut down map-side; columns
    that later steps do not read are pruned below the window.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_version_rank", F.row_number().over(w)) \
             .filter(F.col("_version_rank") == 1).drop("_version_rank")


def current_exams(exams: DataFrame) -> DataFrame:
    """The current exam set: one row per ``exam_id``, its latest revision and delivery."""
    return latest_per_key(exams, ["exam_id"], VERSION_ORDER)


def with_site_norm(df: DataFrame, source: str = "site_code", name: str = "site_norm") -> DataFrame:
    """Add the canonical clinic code next to the code as typed."""
    return df.withColumn(name, normalise_site(F.col(source)))


def curate(exams: DataFrame) -> DataFrame:
    """Curated exams: the current exam set with every column unchanged plus ``site_norm``."""
    cols = exams.columns
    out = with_site_norm(current_exams(exams))
    ordered = cols[:3] + ["site_norm"] + cols[3:]
    return out.select(*ordered)


def merge_deliveries(spark: SparkSession, deliveries: DataFrame, path: str, build: Callable[[DataFrame], DataFrame] = curate,
                     unbuild: Callable[[DataFrame], DataFrame] = lambda table: table.drop("site_norm")) -> DataFrame:
    """Merge exam deliveries into the table at ``path``, by default the curated one, and return the table.

    ``build`` makes the table from deliveries, and ``unbuild`` gives back those that a table still needs.
    The merged table is written beside the one it replaces, as the next ``merge``
    partition, so readers never see half of it; ``curated_table`` reads the newest. Older revisions change nothing, nor do deliveries merged before.
    """
    last = None
    try:
        held = spark.read.parquet(path)
        last = held.agg(F.max("merge")).first()[0]
    except AnalysisException:
        pass
    if last is not None:
        deliveries = unbuild(held.filter(F.col("merge") == last).drop("merge")).unionByName(deliveries)
    merged = f"{path}/merge={0 if last is None else last + 1}"
    build(deliveries).write.mode("overwrite").parquet(merged)
    return spark.read.parquet(merged)


def curated_table(spark: SparkSession, path: str) -> DataFrame:
    """The merged table at ``path`` as its newest merge left it."""
    merges = spark.read.parquet(path)
    return merges.filter(F.col("merge") == merges.agg(F.max("merge")).first()[0]).drop("merge")


def dedupe_exact(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """Every distinct row once with the number of its copies (nulls equal nulls, text exact)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def version_report(exams: DataFrame, compared: Sequence[str]) -> DataFrame:
    """Per exam delivered at least twice: deliveries, revisions, arrival span and whether values changed.

    A value changed when the exam's rows hold more than one distinct tuple of
    ``compared`` columns (nulls count as equal), that is when the least tuple
    differs from the greatest. Deliveries are collapsed per revision
    map-side, so an exam with very many of them never sits in one task as raw rows.
    """
    values = F.struct(*compared)
    per_revision = exams.groupBy("exam_id", "revision").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"),
        F.min(values).alias("_least"), F.max(values).alias("_greatest"))
    out = per_revision.groupBy("exam_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_revisions"),
        F.min("_first").alias("first_ingested"),
        F.max("_last").alias("last_ingested"),
        (~F.min("_least").eqNullSafe(F.max("_greatest"))).alias("changed"),
    )
    return out.filter(F.col("n_rows") >= 2).select(
        "exam_id", F.col("n_rows").cast("bigint").alias("n_rows"), "n_revisions",
        "first_ingested", "last_ingested", "changed")
