"""Profiling: summary statistics, schema listing, null and code-domain reports.

Every report is one aggregation over the table whose partial aggregates
combine map-side; rows are reshaped between long and wide form with
``inline`` and ``pivot``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

STATS = ["count", "mean", "stddev", "min", "max"]


def column_stats(df: DataFrame, cols: Sequence[str], group: str | None = None) -> DataFrame:
    """``([group,] column_name, n, mean, stddev, min, max)`` per column, as DOUBLE statistics.

    Each row fans out to one ``(column_name, value)`` row per column and one
    small aggregate runs per (group, column); this keeps generated code small
    however many columns are profiled, and partial aggregates combine map-side.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                        for c in cols])
    keys = ([F.col(group)] if group else [])
    long = df.select(*keys, F.inline(entries))
    if not group:
        # A null value changes no statistic, but gives a column without rows its own row.
        nothing = df.sparkSession.createDataFrame([(c, None) for c in cols], "column_name string, value double")
        long = long.unionByName(nothing)
    stats = long.groupBy(*keys, "column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return stats


def summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Five rows (count, mean, sample stddev, min, max) with one DOUBLE column per input column.

    Nulls are ignored; the standard deviation is null below two values.
    """
    stats = column_stats(df, cols)
    cells = F.array(*[F.struct(F.lit(name).alias("summary"), F.col(src).cast("double").alias("value"))
                      for name, src in zip(STATS, ["n", "mean", "stddev", "min", "max"])])
    long = stats.select("column_name", F.inline(cells))
    return long.groupBy("summary").pivot("column_name", list(cols)).agg(F.first("value")) \
        .select("summary", *[F.col(c).cast("double").alias(c) for c in cols])


def summary_by_group(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Per group value (null its own group) and column: ``n, mean, stddev, min, max`` as DOUBLE."""
    return column_stats(df, cols, group).select(group, "column_name", "n", "mean", "stddev", "min", "max")


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, nullable)`` of ``df``'s columns; reads no rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def missing_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows, nulls, zeros (numeric columns only, else null) and the null share."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(c in numeric).alias("numeric"),
                                 F.col(c).isNull().alias("is_null"),
                                 (F.coalesce(F.col(c) == 0, F.lit(False)) if c in numeric else F.lit(False))
                                 .alias("is_zero")) for c in cols])
    counts = df.select(F.inline(entries)).groupBy("column_name", "numeric").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_null").alias("n_null"),
        F.count_if("is_zero").alias("zeros"))
    every = df.sparkSession.createDataFrame([(c, c in numeric) for c in cols], "column_name string, numeric boolean")
    counts = every.join(counts.drop("numeric"), "column_name", "left").na.fill(0)
    return counts.select("column_name", "n_rows", "n_null",
                         F.when(F.col("numeric"), F.col("zeros")).alias("n_zero"),
                         F.try_divide(F.col("n_null").cast("double"), F.col("n_rows").cast("double"))
                         .alias("null_share"))


def code_domain(df: DataFrame, domains: Mapping[str, Sequence[int]]) -> DataFrame:
    """Every value seen per coded column with its row count and whether it is a documented code."""
    cols = list(domains)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("code"))
                      for c in cols])
    counts = df.select(F.inline(pairs)).groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("n"))
    documented = None
    for c, codes in domains.items():
        cond = (F.col("column_name") == c) & F.col("code").isin(list(codes))
        documented = cond if documented is None else documented | cond
    return counts.select("column_name", "code", "n", F.coalesce(documented, F.lit(False)).alias("documented"))
