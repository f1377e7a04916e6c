"""The versions of every exam over time: which one was current when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(deliveries: DataFrame) -> DataFrame:
    """Every version that was ever an exam's current one, from ``valid_from`` until before ``valid_to`` (null: still current).

    Current is the highest revision delivered by then, its latest delivery first. So a delivery starts a period
    unless a higher revision came before it or with it; copies count once. One shuffle and one sort serve both steps.
    """
    exam = Window.partitionBy("exam_id")
    arrivals = exam.orderBy("ingested_at", F.desc("revision"))
    highest_before = F.max("revision").over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    previous = F.lag("ingested_at").over(arrivals)
    starts = previous.isNull() | ((F.col("ingested_at") != previous) & (F.col("revision") >= highest_before))
    kept = deliveries.withColumn("_starts", starts).filter("_starts").drop("_starts")
    valid_to = F.lead("ingested_at").over(exam.orderBy("ingested_at"))
    rest = [c for c in deliveries.columns if c not in ("exam_id", "ingested_at", "revision")]
    return kept.withColumn("valid_to", valid_to).select(
        "exam_id", F.col("ingested_at").alias("valid_from"), "valid_to", "revision", *rest)


def deliveries_of(history: DataFrame) -> DataFrame:
    """The deliveries behind a history.

    They are all that later merges need: what kept a delivery out of the history keeps it out for good.
    """
    return history.drop("valid_to").withColumnRenamed("valid_from", "ingested_at")


def versions_at(history: DataFrame, moment) -> DataFrame:
    """The versions that were current at ``moment``, one row per exam delivered by then."""
    at = F.lit(moment).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
