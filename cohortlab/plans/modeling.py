"""Split, assemble, train, score and evaluate decision trees on the current exam set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions.keys import normalise_site
from cohortlab.operators import metrics as M
from cohortlab.operators import model as T
from cohortlab.operators import split as S
from cohortlab.operators.predictions import latest_predictions
from cohortlab.plans.common import CURRENT_EXAMS_SQL, current
from cohortlab.session import fresh_dir, materialize
from cohortlab.sources.tables import read_table

_BUCKET_SQL = ("CAST(CAST(concat('0x', substr(md5(concat('{seed}:', CAST({key} AS VARCHAR))), 1, 8)) AS BIGINT) "
               "% 100 AS INTEGER)")
_USABLE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in P.MEASURES)


def _bucket_sql(key: str) -> str:
    return _BUCKET_SQL.format(seed=P.SPLIT_SEED, key=key)


SPLIT_EXAMS_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT exam_id, {_bucket_sql('exam_id')} AS bucket, "
                   f"CASE WHEN {_bucket_sql('exam_id')} < {P.TRAIN_PERCENT} THEN 'train' ELSE 'test' END AS side "
                   "FROM current_exams")
SPLIT_BY_PATIENT_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT exam_id, patient_id, {_bucket_sql('patient_id')} AS bucket, "
                        f"CASE WHEN {_bucket_sql('patient_id')} < {P.TRAIN_PERCENT} THEN 'train' ELSE 'test' END "
                        "AS side FROM current_exams")
SPLIT_SIZES_SQL = (f"WITH {CURRENT_EXAMS_SQL}, u AS (SELECT {_bucket_sql('exam_id')} AS bucket FROM current_exams "
                   f"WHERE {_USABLE_SQL})\nSELECT 'train' AS side, count_if(bucket < {P.TRAIN_PERCENT}) AS n FROM u "
                   f"UNION ALL SELECT 'test', count_if(bucket >= {P.TRAIN_PERCENT}) FROM u")
ASSEMBLE_FEATURES_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}\nSELECT exam_id, [{', '.join(f'CAST({c} AS DOUBLE)' for c in P.FEATURES)}] AS features, "
    f"target AS label, CASE WHEN {_bucket_sql('exam_id')} < {P.TRAIN_PERCENT} THEN 'train' ELSE 'test' END AS side "
    f"FROM current_exams WHERE {_USABLE_SQL}")

_VALUE_SQL = "CASE n.feature " + " ".join(f"WHEN '{c}' THEN CAST(e.{c} AS DOUBLE)" for c in P.FEATURES) + " END"

# Row-by-row traversal of the stored trees, one recursion step per tree level:
# an independent statement of what the compiled expressions must return.
STORED_TREE_SCORES_SQL = (
    f"WITH RECURSIVE {CURRENT_EXAMS_SQL}, e AS (SELECT exam_id, {', '.join(P.FEATURES)} FROM current_exams), "
    "walk(exam_id, model_id, node_id) AS ("
    "SELECT exam_id, unnest((SELECT list(DISTINCT model_id) FROM tree_nodes)) AS model_id, 0 FROM e "
    f"UNION ALL SELECT w.exam_id, w.model_id, CASE WHEN {_VALUE_SQL} IS NULL THEN NULL "
    f"WHEN {_VALUE_SQL} <= n.threshold THEN n.left_id ELSE n.right_id END "
    "FROM walk w JOIN tree_nodes n ON n.model_id = w.model_id AND n.node_id = w.node_id "
    "JOIN e ON e.exam_id = w.exam_id WHERE n.feature IS NOT NULL), "
    "stored_tree_scores AS (SELECT w.exam_id, w.model_id, CAST(n.leaf_class AS DOUBLE) AS prediction FROM walk w "
    "LEFT JOIN tree_nodes n ON n.model_id = w.model_id AND n.node_id = w.node_id "
    "WHERE w.node_id IS NULL OR n.feature IS NULL)")
SCORE_EXAMS_WITH_TREE_SQL = STORED_TREE_SCORES_SQL + "\nSELECT exam_id, model_id, prediction FROM stored_tree_scores"
TREE_VS_DEPLOYED_AGREEMENT_SQL = (
    STORED_TREE_SCORES_SQL + ", deployed AS (SELECT exam_id, model_id, prediction FROM ("
    "SELECT *, row_number() OVER (PARTITION BY exam_id, model_id ORDER BY scored_at DESC, pred_id DESC) AS k "
    "FROM predictions) WHERE k = 1)\n"
    "SELECT t.model_id AS tree_model_id, d.model_id AS deployed_model_id, count(*) AS n, "
    "count_if(t.prediction = d.prediction) AS n_agree, count_if(t.prediction = d.prediction) / count(*) AS agreement "
    "FROM stored_tree_scores t JOIN deployed d ON t.exam_id = d.exam_id "
    "WHERE t.prediction IS NOT NULL AND d.prediction IS NOT NULL GROUP BY 1, 2")


def split_exams(spark: SparkSession, root: str) -> DataFrame:
    """Every current exam on the 70% training or 30% test side, by a hash of its exam_id."""
    return S.keyed_split(current(spark, root).select("exam_id"), "exam_id", P.SPLIT_SEED, P.TRAIN_PERCENT)


def split_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """The 70/30 split keyed by patient, so a patient's exams share a side."""
    return S.keyed_split(current(spark, root).select("exam_id", "patient_id"), "patient_id",
                         P.SPLIT_SEED, P.TRAIN_PERCENT)


def _usable_split(spark: SparkSession, root: str) -> DataFrame:
    usable = T.usable_rows(current(spark, root), P.FEATURES, P.LABEL)
    return S.keyed_split(usable, "exam_id", P.SPLIT_SEED, P.TRAIN_PERCENT)


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Usable training and test rows after the split (0 for an empty side)."""
    return S.split_sizes(_usable_split(spark, root))


def assemble_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each usable exam's 13 features as a numeric array beside its label and side.

    Writes ``features`` and, as ``left_out``, how many exams lack a feature or the label
    below ``out_dir`` (by default a new folder below the work root).
    """
    out_dir = out_dir or fresh_dir(spark, "assemble_features")
    counts = Observation("left_out")
    split_exam_rows(spark, root).observe(counts, *T.left_out_counts(F.col("usable"))).filter("usable").select(
        "exam_id", T.features_array(P.FEATURES).alias("features"), F.col(P.LABEL).alias("label"), "side") \
        .write.mode("overwrite").parquet(f"{out_dir}/features")
    spark.createDataFrame([counts.get], "n_rows bigint, n_usable bigint, n_left_out bigint") \
        .write.mode("overwrite").parquet(f"{out_dir}/left_out")
    return spark.read.parquet(f"{out_dir}/features")


def split_exam_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current exams with features, label, split side and a ``usable`` flag."""
    return S.keyed_split(current(spark, root).select("exam_id", normalise_site("site_code").alias("site"),
                                                     *P.FEATURES, P.LABEL), "exam_id",
                         P.SPLIT_SEED, P.TRAIN_PERCENT) \
        .withColumn("usable", T.usable_filter(P.FEATURES, P.LABEL))


def prepared_exams(spark: SparkSession, root: str) -> DataFrame:
    """The rows of ``split_exam_rows``, written once.

    Training, scoring, split sizes and the left-out count all read this
    table, so deduplication runs once per job and each later pass scans
    only the columns it needs.
    """
    return materialize(spark, split_exam_rows(spark, root), "prepared_exams")


@dataclass
class FittedTree:
    model: DecisionTreeClassificationModel
    path: str


def fit_on(spark: SparkSession, prepared: DataFrame, model_dir: str | None = None) -> FittedTree:
    """Fit the default tree on the usable training side of ``prepared`` and save it."""
    train = prepared.filter(F.col("usable") & (F.col("side") == "train"))
    model = T.fit_tree(train, P.FEATURES, P.LABEL, seed=P.SPLIT_SEED, **P.TREE_PARAMS)
    path = T.save_model(model, model_dir or fresh_dir(spark, "tree_model"))
    return FittedTree(model, path)


def fit_default_tree(spark: SparkSession, root: str, model_dir: str | None = None) -> FittedTree:
    """Fit the default tree on the usable training side and save it under ``model_dir``."""
    return fit_on(spark, prepared_exams(spark, root), model_dir)


def fit_tree(spark: SparkSession, root: str) -> DataFrame:
    """The fitted default tree as node rows, read back from the saved model."""
    fitted = fit_default_tree(spark, root)
    return T.saved_tree_nodes(spark, fitted.path, P.FEATURES)


def _scored_test(prepared: DataFrame, model: DecisionTreeClassificationModel) -> DataFrame:
    test = prepared.filter(F.col("usable") & (F.col("side") == "test"))
    return T.score(model, test, P.FEATURES)


def predicted_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Each usable test-side exam scored by the fitted tree, beside its true label."""
    prepared = prepared_exams(spark, root)
    fitted = fit_on(spark, prepared)
    return _scored_test(prepared, fitted.model).select(
        "exam_id", T.features_array(P.FEATURES).alias("features"),
        "prediction", "prob_pos", F.col(P.LABEL).alias("true_label"))


def tree_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each of the 13 features in the fitted tree, ranked."""
    fitted = fit_default_tree(spark, root)
    return T.importance_rows(spark, fitted.model, P.FEATURES)


def train_and_evaluate(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Fit, score the test side and write metrics, split sizes, left-out counts and the model.

    One aggregation over the prepared exams gives both the left-out count and
    the split sizes (a single row reaches the driver).
    """
    paths = {name: f"{out_dir}/{name}" for name in ("model", "metrics", "split_sizes", "left_out")}
    prepared = prepared_exams(spark, root)
    usable = F.col("usable")
    counts = prepared.agg(
        *T.left_out_counts(usable), F.count_if(usable & (F.col("side") == "train")).alias("n_train"),
        F.count_if(usable & (F.col("side") == "test")).alias("n_test")).first()
    spark.createDataFrame([(counts.n_rows, counts.n_usable, counts.n_left_out)],
                          "n_rows bigint, n_usable bigint, n_left_out bigint") \
        .write.mode("overwrite").parquet(paths["left_out"])
    spark.createDataFrame([("train", counts.n_train), ("test", counts.n_test)], "side string, n bigint") \
        .write.mode("overwrite").parquet(paths["split_sizes"])
    fitted = fit_on(spark, prepared, paths["model"])
    counts = M.confusion_counts(_scored_test(prepared, fitted.model), P.LABEL, "prediction")
    M.metrics_table(counts).write.mode("overwrite").parquet(paths["metrics"])
    return paths


def train_evaluate_tree(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and accuracy of the default tree on the held-out side."""
    paths = train_and_evaluate(spark, root, fresh_dir(spark, "train_evaluate_tree"))
    return spark.read.parquet(paths["metrics"])


def tree_metrics_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Held-out confusion counts and accuracy of the fitted default tree per clinic (null site its own group)."""
    prepared = prepared_exams(spark, root)
    fitted = fit_on(spark, prepared)
    counts = M.confusion_counts(_scored_test(prepared, fitted.model), P.LABEL, "prediction", ["site"])
    return counts.select("site", "tp", "fp", "tn", "fn", M.ratio_columns()[0])


def stored_tree_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every current exam scored by every stored tree: ``(exam_id, model_id, prediction)``."""
    trees = materialize(spark, T.stored_trees(read_table(spark, root, "tree_nodes"), P.FEATURES), "stored_trees")
    return T.score_with_stored_trees(current(spark, root), trees, P.FEATURES, ["exam_id"])


def score_exams_with_tree(spark: SparkSession, root: str) -> DataFrame:
    """Score every current exam with each stored tree, write the scores and return them."""
    path = fresh_dir(spark, "stored_tree_scores")
    stored_tree_scores(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tree_vs_deployed_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each stored tree agrees with each deployed model's latest prediction."""
    trees = stored_tree_scores(spark, root).filter(F.col("prediction").isNotNull()) \
        .select("exam_id", F.col("model_id").alias("tree_model_id"), F.col("prediction").alias("tree_pred"))
    deployed = latest_predictions(read_table(spark, root, "predictions")) \
        .filter(F.col("prediction").isNotNull()) \
        .select("exam_id", F.col("model_id").alias("deployed_model_id"), F.col("prediction").alias("dep_pred"))
    return trees.join(deployed, "exam_id").groupBy("tree_model_id", "deployed_model_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("tree_pred") == F.col("dep_pred")).alias("n_agree")) \
        .withColumn("agreement", F.col("n_agree").cast("double") / F.col("n").cast("double"))
