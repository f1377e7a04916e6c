"""As-of join: each event with the latest reading its subject already had at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, readings: DataFrame, keys: list[str]) -> DataFrame:
    """``events`` (*keys, item, at) with ``reading``, the latest of ``readings`` at or before ``at``, null if there is none.

    ``readings`` are (*keys, item, at, reading), where ``reading`` is a struct that
    orders those of equal time. A reading of the event's own ``item`` doesn't count, so the
    latest reading of another item is carried along too. Both sides are sorted together once per key: no pair is ever built.
    """
    kind = readings.schema["reading"].dataType
    both = readings.select(*keys, "item", "at", "reading").unionByName(
        events.select(*keys, "item", "at", F.lit(None).cast(kind).alias("reading")))
    # A null reading, that is an event, comes after the readings of its time.
    order = Window.partitionBy(*keys).orderBy("at", F.col("reading").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    entry = F.when(F.col("reading").isNotNull(), F.struct("item", "reading"))
    carried = both.withColumn("_last", F.last(entry, ignorenulls=True).over(before))
    # Where the item changes, the reading before is the latest of another item until it changes again.
    changed = F.col("reading").isNotNull() & (F.col("_last.item") != F.col("item"))
    carried = carried.withColumn("_other", F.last(F.when(changed, F.col("_last")), ignorenulls=True).over(so_far))
    known = F.when(F.col("_last.item") != F.col("item"), F.col("_last.reading")).otherwise(F.col("_other.reading"))
    return carried.where("reading is null").select(*keys, "item", "at", known.alias("reading"))
