"""Classification metrics computed as Spark aggregations.

One aggregation yields every confusion count, so a scored table is read once
however many metrics are reported. Ratios with a zero denominator are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.joins import bounded_broadcast
from cohortlab.functions.keys import safe_ratio
from cohortlab.session import materialize


def confusion_exprs(label: str, prediction: str, positive=1, negative=0) -> list[Column]:
    y, p = F.col(label), F.col(prediction)
    return [F.count_if((p == positive) & (y == positive)).alias("tp"),
            F.count_if((p == positive) & (y == negative)).alias("fp"),
            F.count_if((p == negative) & (y == negative)).alias("tn"),
            F.count_if((p == negative) & (y == positive)).alias("fn")]


def ratio_columns() -> list[Column]:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return [safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
            safe_ratio(tp, tp + fp).alias("precision"),
            safe_ratio(tp, tp + fn).alias("recall")]


def confusion_counts(df: DataFrame, label: str, prediction: str, group: Sequence[str] = ()) -> DataFrame:
    """TP, FP, TN, FN with class 1 positive (per group when given)."""
    if group:
        return df.groupBy(*group).agg(*confusion_exprs(label, prediction))
    return df.agg(*confusion_exprs(label, prediction))


def metrics_table(counts: DataFrame) -> DataFrame:
    """Long ``(metric, value)`` rows: TP, FP, TN, FN, Precision, Recall, Accuracy."""
    wide = counts.select("*", *ratio_columns())
    names = [("TP", "tp"), ("FP", "fp"), ("TN", "tn"), ("FN", "fn"), ("Precision", "precision"),
             ("Recall", "recall"), ("Accuracy", "accuracy")]
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in names])
    return wide.select(F.inline(rows))


def auc(df: DataFrame, score: str, label: str, group: str, parts: int = 32) -> DataFrame:
    """Exact area under the ROC curve per group: P(score of a positive > a negative), ties half.

    Scores are first collapsed to distinct values with their positive and
    negative counts. Negatives ranked below each value are a prefix sum, split
    into ranges so that no single task sorts a whole group. The ranges are cut at approximate
    quantiles of the distinct values, ``parts * parts`` a group, so they stay
    balanced however the scores cluster. Only the small tables of cuts and of range
    totals are joined to the values. The cuts don't change the result; its numerator is an exact integer.
    """
    y, s = F.col(label), F.col(score)
    values = df.filter(s.isNotNull() & y.isin(0, 1)) \
        .groupBy(group, score).agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    values = materialize(df.sparkSession, values, "distinct-scores")
    steps = [i / (parts * parts) for i in range(1, parts * parts)]
    cuts = values.groupBy(group).agg(F.percentile_approx(score, steps, 10_000).alias("_cuts"))

    def below(cuts: Column) -> Column:
        return F.size(F.filter(cuts, lambda cut: cut < s))

    # First among every parts-th cut, then among those between two of them.
    coarse = below(F.transform(F.sequence(F.lit(parts), F.lit(parts * (parts - 1)), F.lit(parts)),
                               lambda i: F.element_at("_cuts", i)))
    ranged = values.join(bounded_broadcast(cuts), group).withColumn("_coarse", coarse) \
        .withColumn("bucket", F.col("_coarse") * parts + below(F.slice("_cuts", F.col("_coarse") * parts + 1, F.lit(parts)))) \
        .drop("_cuts", "_coarse")
    per_bucket = ranged.groupBy(group, "bucket").agg(F.sum("neg").alias("bucket_neg"))
    before_bucket = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(group, "bucket",
                                F.coalesce(F.sum("bucket_neg").over(before_bucket), F.lit(0)).alias("offset"))
    within = Window.partitionBy(group, "bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("local", F.coalesce(F.sum("neg").over(within), F.lit(0))) \
        .join(offsets, [group, "bucket"])
    big = "decimal(38,0)"
    term = F.col("pos").cast(big) * (F.lit(2).cast(big) * (F.col("offset") + F.col("local")).cast(big)
                                     + F.col("neg").cast(big))
    sums = ranked.groupBy(group).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                     F.sum(term).alias("twice_wins"))
    den = F.lit(2).cast(big) * F.col("n_pos").cast(big) * F.col("n_neg").cast(big)
    return sums.select(group, F.col("n_pos").cast("bigint").alias("n_pos"),
                       F.col("n_neg").cast("bigint").alias("n_neg"),
                       F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                              F.col("twice_wins").cast("double") / den.cast("double")).alias("auc"))


def calibration(df: DataFrame, score: str, label: str, group: str, bins: int = 10) -> DataFrame:
    """Per group and score decile: rows, mean score and observed share of positives."""
    decile = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return df.groupBy(group, decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_prob"),
        safe_ratio(F.count_if(F.col(label) == 1), F.count(F.lit(1))).alias("observed_rate"))


def threshold_sweep(df: DataFrame, score: str, label: str, group: str,
                    thresholds: Sequence[float]) -> DataFrame:
    """Per group and threshold (positive when score >= t): tp, fp, fn, precision, recall.

    Each row fans out to one row per threshold, so every threshold's counts
    come from the same single pass and aggregation.
    """
    s, y, t = F.col(score), F.col(label), F.col("threshold")
    fanned = df.select(group, score, label,
                       F.explode(F.array(*[F.lit(float(v)) for v in thresholds])).alias("threshold"))
    counts = fanned.groupBy(group, "threshold").agg(
        F.count_if((s >= t) & (y == 1)).alias("tp"), F.count_if((s >= t) & (y == 0)).alias("fp"),
        F.count_if((s < t) & (y == 1)).alias("fn"))
    return counts.select(
        group, "threshold", "tp", "fp", "fn",
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


INTERVALS = "{group} bigint, metric string, n bigint, value double, lo double, hi double"


def metric_intervals(df: DataFrame, label: str, prediction: str, group: str, unit: str, seed: int = 42, resamples: int = 4000) -> DataFrame:
    """Accuracy, precision and recall per group with 95% bootstrap intervals over whole ``unit``s (patients, say).

    Units with equal confusion counts are interchangeable, so they are counted first. A resample then draws how
    often each kind of unit occurs, which is as exact as drawing the units and costs the same for any number
    of them. Only the kinds of one group, a small table, meet in one task. The seed alone decides the draws.
    """
    import numpy as np
    import pyarrow as pa

    cells = ["tp", "fp", "tn", "fn"]
    per_unit = df.groupBy(group, unit).agg(*confusion_exprs(label, prediction))
    kinds = per_unit.groupBy(group, *cells).agg(F.count(F.lit(1)).alias("units"))

    def draw(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in cells])
        units, counts = table["units"].to_numpy(), np.stack([table[c].to_numpy() for c in cells])
        name = table[group][0].as_py()
        rng = np.random.default_rng([seed, name % 2**63])
        whole = counts @ units
        drawn = np.concatenate([rng.multinomial(units.sum(), units / units.sum(), 100) @ counts.T for _ in range(-(-resamples // 100))]).T
        rows = []
        for metric, hit, of in (("accuracy", [0, 2], [0, 1, 2, 3]), ("precision", [0], [0, 1]), ("recall", [0], [0, 3])):
            n, all_n = int(whole[of].sum()), drawn[of].sum(0)
            if n:
                shares = drawn[hit].sum(0)[all_n > 0] / all_n[all_n > 0]
                low, high = np.quantile(shares, [0.025, 0.975])
                rows.append((name, metric, n, whole[hit].sum() / n, low, high))
        names = [group, "metric", "n", "value", "lo", "hi"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
        return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    return kinds.groupBy(group).applyInArrow(draw, INTERVALS.format(group=group))
