"""Statistics over many columns at once: correlations, drift, approximate quantiles and distincts.

Each is a single aggregation (or one per side) whose partial aggregates
combine map-side; sketches (quantile summaries, HyperLogLog) merge the same
way, so a clinic holding a large share of the rows never sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.binning import usable_double
from cohortlab.functions.pairs import fan_out_pairs, pair_names

PSI_FLOOR = 0.0001


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair (x before y) over rows where both are present.

    Null when fewer than two rows or either side has zero variance. Each row
    fans out to one ``(pair, x, y)`` row per pair; the grouped aggregate has
    one small group per pair and combines map-side. It is built from sample
    covariance and pairwise standard deviations, which stay defined where a
    direct correlation would divide by zero.
    """
    fanned = fan_out_pairs(df, [F.col(c).cast("double") for c in cols])
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    stats = fanned.groupBy("pair").agg(
        F.count_if(both).alias("n"), F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    pairs = df.sparkSession.range(1, len(cols) * (len(cols) - 1) // 2 + 1).select(F.col("id").cast("int").alias("pair"))
    stats = pairs.join(stats, "pair", "left").na.fill(0, ["n"])
    x_col, y_col = pair_names(cols, F.col("pair"))
    return stats.select(x_col.alias("x_col"), y_col.alias("y_col"), "n", F.when(
        (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
        F.col("cov") / (F.col("sx") * F.col("sy"))).alias("corr"))


def _clamped_bin(x: Column, mn: float, mx: float, bins: int) -> Column:
    raw = F.least(F.floor((x - F.lit(mn)) * F.lit(float(bins)) / F.lit(mx - mn)), F.lit(bins - 1)) \
        if mx != mn else F.lit(0)
    return F.when(x.isNull(), F.lit(None)).when(x < F.lit(mn), F.lit(0)).when(x > F.lit(mx), F.lit(bins - 1)) \
        .otherwise(raw).cast("int")


def side_value_counts(df: DataFrame, cols: Sequence[str], side: Column) -> DataFrame:
    """``(feature, side, value, n)`` for rows whose ``side`` is 'base' or 'current', in one scan."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), usable_double(c).alias("value")) for c in cols])
    return df.select(side.alias("side"), F.inline(entries)) \
        .filter(F.col("side").isNotNull() & F.col("value").isNotNull()) \
        .groupBy("feature", "side", "value").agg(F.count(F.lit(1)).alias("n"))


def population_stability(counts: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """PSI of each column between its 'base' and 'current' sides, from a ``side_value_counts`` table.

    Bins come from the baseline's range (equal width, maximum in the last bin);
    current values outside it go to the first or last bin. Shares below
    ``PSI_FLOOR`` are raised to it. One row per column with both sides non-empty.
    """
    ranges = counts.filter(F.col("side") == "base").groupBy("feature") \
        .agg(F.min("value").alias("mn"), F.max("value").alias("mx")).collect()
    found = {r.feature: (r.mn, r.mx) for r in ranges}
    branches = None
    for c in cols:
        if c not in found:
            continue
        mn, mx = found[c]
        b = _clamped_bin(F.col("value"), mn, mx, bins)
        branches = F.when(F.col("feature") == c, b) if branches is None else branches.when(F.col("feature") == c, b)
    if branches is None:
        return counts.sparkSession.createDataFrame([], "feature string, n_base bigint, n_current bigint, psi double")
    per_bin = counts.withColumn("bin", branches).filter(F.col("bin").isNotNull()) \
        .groupBy("feature", "bin").agg(F.sum(F.when(F.col("side") == "base", F.col("n"))).alias("nb"),
                                       F.sum(F.when(F.col("side") == "current", F.col("n"))).alias("nc"))
    totals = per_bin.groupBy("feature").agg(F.sum("nb").alias("n_base"), F.sum("nc").alias("n_current")) \
        .filter((F.col("n_base") > 0) & (F.col("n_current") > 0))
    grid = totals.select("feature", "n_base", "n_current",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    shares = grid.join(per_bin, ["feature", "bin"], "left").select(
        "feature", "n_base", "n_current",
        F.greatest(F.coalesce("nb", F.lit(0)) / F.col("n_base"), F.lit(PSI_FLOOR)).alias("b"),
        F.greatest(F.coalesce("nc", F.lit(0)) / F.col("n_current"), F.lit(PSI_FLOOR)).alias("c"))
    return shares.groupBy("feature", "n_base", "n_current").agg(
        F.sum((F.col("c") - F.col("b")) * F.ln(F.col("c") / F.col("b"))).alias("psi")) \
        .select("feature", F.col("n_base").cast("bigint"), F.col("n_current").cast("bigint"), "psi")


def approx_quantiles(df: DataFrame, group: Column, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group and column: exact count and approximate quantiles (rank error about n / accuracy)."""
    long = df.select(group.alias("site"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])))
    q = F.percentile_approx("value", list(probs), accuracy)
    out = long.filter(F.col("value").isNotNull()).groupBy("site", "column_name") \
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("site", "column_name", "n",
                      *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)])


def approx_distinct(df: DataFrame, groups: Sequence[Column], col: str, lg_k: int = 14) -> DataFrame:
    """Per group: exact rows and a HyperLogLog estimate of distinct ``col`` values.

    The sketch keeps a plain list of hashes while a group is small (so small
    groups count exactly) and switches to ``2**lg_k`` registers as it grows
    (relative standard error about ``1.04 / sqrt(2**lg_k)``, under 1% at 14).
    Sketches merge map-side, so the shuffle carries one sketch per group per task.
    """
    counted = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n_exams"),
                                      F.hll_sketch_agg(col, lg_k).alias("_sketch"))
    return counted.withColumn("approx_patients", F.hll_sketch_estimate("_sketch")).drop("_sketch")
