"""Which circumstances go with an outcome: common combinations, adjusted odds ratios, time until it happens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.keys import safe_ratio
from cohortlab.session import materialize

DAY_MICROS = 86_400_000_000


def frequent_patterns(df: DataFrame, items: Mapping[str, Column], outcome: str, percent: int = 5) -> DataFrame:
    """Every set of items that at least ``percent`` percent of rows have, with its size, support and outcome rate.

    An item is a ``name=value`` of ``items``; nulls are none. Rows with equal items are counted together first. As every part of a
    common set is common, rare items are dropped before sets are formed, so sets multiply only over few distinct rows.
    """
    named = F.array_compact(F.array(*[F.concat(F.lit(f"{name}="), value.cast("string")) for name, value in items.items()]))
    rows = df.groupBy(named.alias("items")).agg(F.count("*").alias("n"), F.count_if(F.col(outcome) == 1).alias("n_disease"))
    rows = materialize(df.sparkSession, rows, "item-rows")
    total = rows.agg(F.sum("n").alias("n"), F.sum("n_disease").alias("n_disease")).first()
    if not total.n:
        total = {"n": 0, "n_disease": 0}
    least = F.col("n") * 100 >= percent * total["n"]
    common = rows.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n")).where(least)
    # At most 100 / percent values of each column are common.
    common = F.array(*[F.lit(r.item) for r in common.collect()]).cast("array<string>")
    kept = rows.groupBy(F.array_intersect("items", common).alias("items")).agg(F.sum("n").alias("n"), F.sum("n_disease").alias("n_disease"))
    none = F.array(F.array().cast("array<string>"))
    sets = F.aggregate("items", none, lambda found, item: F.concat(found, F.transform(found, lambda s: F.array_append(s, item))))
    counted = kept.select(F.explode(sets).alias("set"), "n", "n_disease").where(F.size("set") > 0) \
        .groupBy("set").agg(F.sum("n").alias("n"), F.sum("n_disease").alias("n_disease")).where(least)
    rate = safe_ratio(F.col("n_disease"), F.col("n"))
    return counted.select(
        F.array_join("set", ",").alias("pattern"), F.size("set").alias("n_items"), "n", "n_disease",
        safe_ratio(F.col("n"), F.lit(total["n"])).alias("support"), rate.alias("disease_rate"),
        safe_ratio(rate, safe_ratio(F.lit(total["n_disease"]), F.lit(total["n"]))).alias("lift"))


def adjusted_odds_ratios(df: DataFrame, features: Sequence[str], outcome: str) -> DataFrame:
    """Per feature the odds ratio of one standard deviation more, all other features equal, with its 95% interval.

    The rows must have all values. Ratios come from an unpenalised logistic regression. They are null for a
    feature without variation, and for all when every row has the same outcome.
    """
    spark = df.sparkSession
    df = materialize(spark, df.select(*features, F.col(outcome).cast("double").alias("_outcome")), "regression-rows")
    spread = df.agg(*[F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(c) for c in features], F.min("_outcome").alias("_low"),
                    F.max("_outcome").alias("_high")).first()
    varied = [c for c in features if spread[c] > 0]
    ratios = {}
    if varied and spread["_low"] != spread["_high"]:
        scaled = df.select("_outcome", *[(F.col(c) / F.lit(spread[c])).alias(c) for c in varied])
        rows = VectorAssembler(inputCols=varied, outputCol="_features").transform(scaled)
        model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="_outcome", featuresCol="_features",
                                            tol=1e-10, maxIter=100).fit(rows)
        ratios = {c: (float(b), float(e)) for c, b, e in zip(varied, model.coefficients, model.summary.coefficientStandardErrors)}
    found = [(c, float(spread[c]), *ratios.get(c, (None, None))) for c in features]
    table = spark.createDataFrame(found, "feature string, sd double, b double, se double")
    return table.select("feature", "sd", F.exp("b").alias("odds_ratio"), F.exp(F.col("b") - 1.96 * F.col("se")).alias("lo"),
                        F.exp(F.col("b") + 1.96 * F.col("se")).alias("hi"))


def time_to_outcome(df: DataFrame, subject: str, item: str, at: str, outcome: str, group: Column, name: str) -> DataFrame:
    """Share of subjects still free of the outcome, by full days since their first row and by ``group`` of that row.

    Subjects whose first row has the outcome are left out; others count as at risk until the outcome or their last
    row (Kaplan-Meier). Returns (name, day, n_at_risk, n_ill, share_free) for days with an outcome.
    """
    entry = F.min(F.struct(at, item, F.col(outcome).alias("outcome"), group.alias("band"))).alias("entry")
    subjects = df.groupBy(subject).agg(entry, F.min(F.when(F.col(outcome) == 1, F.col(at))).alias("ill"), F.max(at).alias("last")) \
        .where("entry.outcome = 0")
    end = F.unix_micros(F.coalesce("ill", "last")) - F.unix_micros(F.col(f"entry.{at}"))
    days = subjects.groupBy(F.col("entry.band").alias(name), F.floor(end / F.lit(DAY_MICROS)).cast("int").alias("day")) \
        .agg(F.count("*").alias("n"), F.count("ill").alias("n_ill"))
    later = Window.partitionBy(name).orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    until = Window.partitionBy(name).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.withColumn("n_at_risk", F.sum("n").over(later)).where("n_ill > 0")
    return at_risk.select(name, "day", "n_at_risk", "n_ill", F.product(1 - F.col("n_ill") / F.col("n_at_risk")).over(until).alias("share_free"))
