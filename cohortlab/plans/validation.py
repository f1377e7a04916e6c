"""Choosing a classifier by cross-validation, and testing the tree on the quarters after its training."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions.keys import utc_date
from cohortlab.operators import metrics as M
from cohortlab.operators import model as T
from cohortlab.operators.curate import VERSION_ORDER
from cohortlab.plans.common import exams
from cohortlab.plans.modeling import split_exam_rows
from cohortlab.session import even_shares, fresh_dir, materialize

FOLDS = 5
TEST_SIDE = -1
CANDIDATES = {
    "forest": lambda: RandomForestClassifier(numTrees=20, seed=P.SPLIT_SEED),
    "logistic": lambda: LogisticRegression(),
    "tree_5": lambda: DecisionTreeClassifier(maxDepth=5, seed=P.SPLIT_SEED),
    "tree_8": lambda: DecisionTreeClassifier(maxDepth=8, seed=P.SPLIT_SEED),
}
COUNTS = "tp bigint, fp bigint, tn bigint, fn bigint, accuracy double"


def _ready(spark: SparkSession, model, path: str | None = None):
    """``model`` as read back from ``path``, where it is saved first (by default a new folder below the work root).

    Some models keep a summary of their fit that holds the session. It would travel with the model to the
    executors, which fails once a query of the session was observed; a model that was read has none.
    """
    path = path or fresh_dir(spark, "candidate_model")
    model.write().overwrite().save(path)
    return type(model).load(path)


def _tried(models: dict, rows: DataFrame) -> dict[str, tuple]:
    """Each model's confusion counts and accuracy on rows with ``features`` and ``label``, all from one pass over them."""
    for name, model in models.items():
        rows = model.copy().setPredictionCol(f"{name}_prediction").setProbabilityCol(f"{name}_probability") \
            .setRawPredictionCol(f"{name}_raw").transform(rows)
    predictions = [F.struct(F.lit(name).alias("candidate"), F.col(f"{name}_prediction").alias("prediction")) for name in models]
    counts = M.confusion_counts(rows.select("label", F.inline(F.array(*predictions))), "label", "prediction", ["candidate"])
    found = {r.candidate: (r.tp, r.fp, r.tn, r.fn, r.accuracy) for r in counts.select("*", M.ratio_columns()[0]).collect()}
    return {name: found.get(name, (0, 0, 0, 0, None)) for name in models}


def folded_exams(spark: SparkSession, root: str) -> DataFrame:
    """Each usable exam's ``features`` vector, ``label`` and ``fold`` (``TEST_SIDE`` on the test side), written once.

    Every fit reads its rows several times, so each fold has a folder of its own, in equal shares for all cores.
    """
    usable = even_shares(split_exam_rows(spark, root).filter("usable").select("exam_id", "side", "bucket", *P.MEASURES), "exam_id")
    fold = F.when(F.col("side") == "train", F.col("bucket") % FOLDS).otherwise(TEST_SIDE)
    return materialize(spark, T.assembler(P.FEATURES).transform(usable)
                       .select("features", F.col(P.LABEL).cast("double").alias("label"), fold.alias("fold")), "folded_exams", ["fold"])


def select_classifier(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validate the candidates on the training side; refit, save and test the best one.

    Returns one row per candidate and fold. The refitted model and its confusion counts on
    the test side lie below ``out_dir``.
    """
    out_dir = out_dir or fresh_dir(spark, "select_classifier")
    rows = folded_exams(spark, root)
    train = rows.filter(F.col("fold") != TEST_SIDE)
    sizes = {r.fold: r["count"] for r in train.groupBy("fold").count().collect()}
    tried = {}
    for fold, n_valid in sorted(sizes.items()):
        n_fit = sum(sizes.values()) - n_valid
        if n_fit:
            others = train.filter(F.col("fold") != fold)
            models = {name: _ready(spark, candidate().fit(others)) for name, candidate in CANDIDATES.items()}
            for name, counts in _tried(models, train.filter(F.col("fold") == fold)).items():
                tried[name, fold] = (name, fold, n_fit, n_valid, *counts)
    results = [tried[key] for key in sorted(tried)]
    right = {name: sum(r[4] + r[6] for r in results if r[0] == name) for name in CANDIDATES}
    chosen = min(right, key=lambda name: (-right[name], name))
    if results:
        model = _ready(spark, CANDIDATES[chosen]().fit(train), f"{out_dir}/model")
        counts = _tried({chosen: model}, rows.filter(F.col("fold") == TEST_SIDE))[chosen]
        spark.createDataFrame([(chosen, *counts)], f"candidate string, {COUNTS}") \
            .write.mode("overwrite").parquet(f"{out_dir}/test_counts")
    return spark.createDataFrame([(*r, r[0] == chosen) for r in results],
                                 f"candidate string, fold int, n_fit bigint, n_valid bigint, {COUNTS}, chosen boolean")


def versions_in_time(deliveries: DataFrame) -> DataFrame:
    """Each delivery with the quarters at whose start it was its exam's current version.

    It was for quarters after ``known_after``, by when both exam and arrival were past, up to and including
    ``replaced_after``, when a higher version was known too (null: never). ``latest`` marks the version
    current now. One sort per exam answers this for all quarters.
    """
    quarter, arrived = (F.trunc(utc_date(c), "quarter") for c in ("exam_ts", "ingested_at"))
    order = Window.partitionBy("exam_id").orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    higher = order.rowsBetween(Window.unboundedPreceding, -1)
    return deliveries.withColumn("quarter", quarter) \
        .withColumn("known_after", F.when(arrived.isNotNull() & quarter.isNotNull(), F.greatest(quarter, arrived))) \
        .select("*", F.min("known_after").over(higher).alias("replaced_after"), (F.row_number().over(order) == 1).alias("latest"))


def backtest_tree_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter: a tree fitted on what had arrived before it, tested on the quarter's exams.

    Training takes the versions current at the quarter's start, testing those current now.
    """
    columns = ["exam_id", "revision", "ingested_at", "exam_ts", *P.MEASURES]
    versions = versions_in_time(exams(spark, root).select(*columns))
    versions = materialize(spark, T.usable_rows(versions, P.FEATURES, P.LABEL).select(
        *P.MEASURES, "quarter", "known_after", "replaced_after", "latest"), "dated_versions")
    latest = versions.filter("latest")
    results = []
    for start, n_test in sorted((r.quarter, r["count"]) for r in latest.filter("quarter is not null").groupBy("quarter").count().collect()):
        start_date = F.lit(start)
        train = versions.filter((F.col("known_after") < start_date) & ~F.coalesce(F.col("replaced_after") < start_date, F.lit(False))) \
            .select(*P.MEASURES)
        n_train = train.count()
        if n_train:
            model = T.fit_tree(train, P.FEATURES, P.LABEL, seed=P.SPLIT_SEED, **P.TREE_PARAMS)
            scored = T.score(model, latest.filter(F.col("quarter") == F.lit(start)), P.FEATURES)
            row = M.confusion_counts(scored, P.LABEL, "prediction").select("*", M.ratio_columns()[0]).first()
            results.append((start, n_train, n_test, row.tp, row.fp, row.tn, row.fn, row.accuracy))
    return spark.createDataFrame(results, f"quarter date, n_train bigint, n_test bigint, {COUNTS}")
