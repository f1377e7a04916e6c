"""Tables behind charts: histograms, weighted scatter points, a pair grid and trends.

Chart data is aggregated in Spark rather than handed to a plotting tool as raw
rows. Equal-width bins need each column's range first. Histograms take it from
a per-value counts table; the pair grid from one global aggregate. Either way
the driver receives one row of minima and maxima per column, which become
literals of the binning pass (no cross join, nothing proportional to the data
on the driver).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.binning import equal_width_bin, usable_double
from cohortlab.functions.pairs import fan_out_pairs, pair_names


def value_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """``{col: (min, max)}`` over usable values (null, NaN and infinities left out), in one pass."""
    aggs = []
    for c in cols:
        v = usable_double(c)
        aggs += [F.min(v).alias(f"mn_{c}"), F.max(v).alias(f"mx_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"mn_{c}"], row[f"mx_{c}"]) for c in cols}


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """``(bin, lo, hi, n)`` for the non-empty equal-width bins of ``col``; no values gives no rows."""
    return histograms(df, [(col, bins)]).drop("column_name")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)``: how often each usable value of each column occurs, in one scan."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), usable_double(c).alias("value")) for c in cols])
    return df.select(F.inline(entries)).filter(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def histograms_from_counts(counts: DataFrame, specs: Sequence[tuple[str, int]]) -> DataFrame:
    """Histograms ``(column_name, bin, lo, hi, n)`` from a ``value_counts`` table.

    The counts table holds one row per distinct value, so its range pass and
    binning pass are cheap however large the table it was counted from.
    """
    ranges = counts.groupBy("column_name").agg(F.min("value").alias("mn"), F.max("value").alias("mx")).collect()
    found = {r.column_name: (r.mn, r.mx) for r in ranges}
    branches = None
    for c, bins in specs:
        if c not in found:
            continue
        mn, mx = found[c]
        b = equal_width_bin(F.col("value"), mn, mx, bins)
        info = F.struct(b.alias("bin"), F.lit(float(mn)).alias("mn"), F.lit(float(mx)).alias("mx"),
                        F.lit(bins).alias("bins"))
        cond = F.col("column_name") == c
        branches = F.when(cond, info) if branches is None else branches.when(cond, info)
    if branches is None:
        return counts.sparkSession.createDataFrame([], "column_name string, bin int, lo double, hi double, n bigint")
    binned = counts.withColumn("_b", branches).filter(F.col("_b").isNotNull()) \
        .groupBy("column_name", "_b.bin", "_b.mn", "_b.mx", "_b.bins").agg(F.sum("n").cast("bigint").alias("n"))
    w = (F.col("mx") - F.col("mn")) / F.col("bins").cast("double")
    return binned.select(
        "column_name", "bin",
        (F.col("mn") + F.col("bin").cast("double") * w).alias("lo"),
        (F.col("mn") + (F.col("bin").cast("double") + F.lit(1.0)) * w).alias("hi"),
        "n")


def histograms(df: DataFrame, specs: Sequence[tuple[str, int]]) -> DataFrame:
    """Several histograms in one long result ``(column_name, bin, lo, hi, n)``.

    Values are counted per distinct value first; ranges and bins then come
    from that small table (see ``histograms_from_counts``). Callers that want
    the counting pass to run only once write the counts table first.
    """
    return histograms_from_counts(value_counts(df, [c for c, _ in specs]), specs)


def scatter(df: DataFrame, x: str, y: str) -> DataFrame:
    """Weighted scatter points: one row per distinct ``(x, y)`` with both present, and its count."""
    return df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(x, y) \
        .agg(F.count(F.lit(1)).alias("n"))


def pair_grid(df: DataFrame, cols: Sequence[str], bins: int = 10,
              ranges: dict | None = None) -> DataFrame:
    """Binned joint counts ``(x_col, y_col, x_bin, y_bin, n)`` for every column pair (x before y).

    Each row fans out to one cell per pair. There are at most ``bins * bins``
    cells a pair, so they are summed map-side and hardly anything is shuffled.
    """
    ranges = ranges or value_ranges(df, cols)
    bins_of = [(equal_width_bin(usable_double(c), ranges[c][0], ranges[c][1], bins)
                if ranges[c][0] is not None else F.lit(None).cast("int")).alias(f"_b{i}")
               for i, c in enumerate(cols)]
    binned = df.select(*bins_of)
    cells = fan_out_pairs(binned, [F.col(n) for n in binned.columns]) \
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull()) \
        .groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    x_col, y_col = pair_names(cols, F.col("pair"))
    return cells.select(x_col.alias("x_col"), y_col.alias("y_col"), F.col("x").alias("x_bin"),
                        F.col("y").alias("y_bin"), F.col("n").cast("bigint").alias("n"))


def trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Per distinct non-null ``x``: row count and mean, min, max of non-null ``y``, ordered by ``x``."""
    return df.filter(F.col(x).isNotNull()).groupBy(x).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).cast("double").alias(f"{y}_mean"),
        F.min(y).alias(f"{y}_min"), F.max(y).alias(f"{y}_max")).orderBy(x)
