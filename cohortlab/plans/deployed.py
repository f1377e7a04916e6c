"""Monitoring the deployed models' stored predictions against current labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.keys import normalise_site
from cohortlab.operators import metrics as M
from cohortlab.operators import predictions as D
from cohortlab.plans.common import CURRENT_EXAMS_SQL, current, site_norm_sql
from cohortlab.session import fresh_dir
from cohortlab.sources.tables import read_table

THRESHOLDS = [i / 10 for i in range(1, 10)]

LATEST_PREDICTIONS_SQL = (
    "latest AS (SELECT exam_id, model_id, pred_id, scored_at, prediction, prob_pos, n_scorings FROM ("
    "SELECT *, row_number() OVER (PARTITION BY exam_id, model_id ORDER BY scored_at DESC, pred_id DESC) AS k, "
    "count(*) OVER (PARTITION BY exam_id, model_id) AS n_scorings FROM predictions) WHERE k = 1)")
_LABELLED_CTES = (f"WITH {CURRENT_EXAMS_SQL}, {LATEST_PREDICTIONS_SQL}, "
                  "labelled AS (SELECT l.*, e.target, e.site_code FROM latest l LEFT JOIN current_exams e "
                  "ON l.exam_id = e.exam_id)")
_LABELLED_SQL = _LABELLED_CTES + "\n"

LATEST_PREDICTION_PER_EXAM_SQL = f"WITH {LATEST_PREDICTIONS_SQL}\nSELECT * FROM latest"

EVALUATE_STORED_PREDICTIONS_SQL = _LABELLED_SQL + (
    "SELECT model_id, n, tp, fp, tn, fn, (tp + tn) / nullif(n, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision, "
    "tp / nullif(tp + fn, 0) AS recall FROM (SELECT model_id, "
    "CAST(count_if(target IS NOT NULL AND prediction IS NOT NULL) AS BIGINT) AS n, "
    "CAST(count_if(prediction = 1 AND target = 1) AS BIGINT) AS tp, "
    "CAST(count_if(prediction = 1 AND target = 0) AS BIGINT) AS fp, "
    "CAST(count_if(prediction = 0 AND target = 0) AS BIGINT) AS tn, "
    "CAST(count_if(prediction = 0 AND target = 1) AS BIGINT) AS fn FROM labelled GROUP BY model_id)")

ROC_AUC_STORED_SQL = _LABELLED_CTES + ", " + (
    "v AS (SELECT model_id, prob_pos, count_if(target = 1) AS pos, count_if(target = 0) AS neg FROM labelled "
    "WHERE prob_pos IS NOT NULL AND target IN (0, 1) GROUP BY model_id, prob_pos), "
    "r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY prob_pos "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM v), "
    "a AS (SELECT model_id, sum(pos) AS n_pos, sum(neg) AS n_neg, sum(pos * (2 * below + neg)) AS twice_wins "
    "FROM r GROUP BY model_id)\n"
    "SELECT m.model_id, CAST(coalesce(a.n_pos, 0) AS BIGINT) AS n_pos, CAST(coalesce(a.n_neg, 0) AS BIGINT) AS n_neg, "
    "CASE WHEN a.n_pos > 0 AND a.n_neg > 0 THEN CAST(a.twice_wins AS DOUBLE) / "
    "CAST(2 * a.n_pos * a.n_neg AS DOUBLE) END AS auc "
    "FROM (SELECT DISTINCT model_id FROM predictions) m LEFT JOIN a ON a.model_id = m.model_id")

CALIBRATION_TABLE_SQL = _LABELLED_SQL + (
    "SELECT model_id, CAST(least(floor(prob_pos * 10), 9) AS INTEGER) AS decile, count(*) AS n, "
    "avg(prob_pos) AS mean_prob, count_if(target = 1) / count(*) AS observed_rate FROM labelled "
    "WHERE target IS NOT NULL AND prob_pos IS NOT NULL GROUP BY 1, 2")

THRESHOLD_SWEEP_SQL = _LABELLED_CTES + ", " + (
    "t AS (SELECT model_id, prob_pos, target, unnest([" + ", ".join(f"CAST({t} AS DOUBLE)" for t in THRESHOLDS)
    + "]) AS threshold FROM labelled WHERE target IS NOT NULL AND prob_pos IS NOT NULL), "
    "c AS (SELECT model_id, threshold, CAST(count_if(prob_pos >= threshold AND target = 1) AS BIGINT) AS tp, "
    "CAST(count_if(prob_pos >= threshold AND target = 0) AS BIGINT) AS fp, "
    "CAST(count_if(prob_pos < threshold AND target = 1) AS BIGINT) AS fn FROM t GROUP BY model_id, threshold)\n"
    "SELECT model_id, threshold, tp, fp, fn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall "
    "FROM c")

MODEL_METRICS_BY_SITE_SQL = _LABELLED_SQL + (
    f"SELECT model_id, {site_norm_sql('site_code')} AS site, "
    "CAST(count_if(prediction = 1 AND target = 1) AS BIGINT) AS tp, "
    "CAST(count_if(prediction = 1 AND target = 0) AS BIGINT) AS fp, "
    "CAST(count_if(prediction = 0 AND target = 0) AS BIGINT) AS tn, "
    "CAST(count_if(prediction = 0 AND target = 1) AS BIGINT) AS fn, "
    "count_if(prediction = target) / count(*) AS accuracy FROM labelled "
    "WHERE target IS NOT NULL AND prediction IS NOT NULL GROUP BY 1, 2")

PREDICTION_DRIFT_MONTHLY_SQL = (
    "SELECT model_id, CAST(date_trunc('month', scored_at) AS DATE) AS month, count(*) AS n, "
    "count_if(prediction = 1) / nullif(count(prediction), 0) AS positive_rate, avg(prob_pos) AS mean_prob "
    "FROM predictions GROUP BY 1, 2")

FILTER_TRUE_POSITIVES_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}\nSELECT p.pred_id, p.exam_id, p.model_id FROM predictions p "
    "WHERE p.prediction = 1 AND p.exam_id IN (SELECT exam_id FROM current_exams WHERE target = 1)")


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "predictions")


def _labelled(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    latest = D.latest_predictions(_predictions(spark, root))
    return D.with_labels(latest, current(spark, root), extra)


def _all_models(spark: SparkSession, root: str) -> DataFrame:
    return _predictions(spark, root).select("model_id").distinct()


def latest_prediction_per_exam(spark: SparkSession, root: str) -> DataFrame:
    """Each model's latest stored prediction per exam; writes the collapsed table and returns it."""
    path = fresh_dir(spark, "latest_predictions")
    D.latest_predictions(_predictions(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def evaluate_stored_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall of each deployed model."""
    df = _labelled(spark, root)
    counted = F.col("target").isNotNull() & F.col("prediction").isNotNull()
    counts = df.groupBy("model_id").agg(F.count_if(counted).alias("n"),
                                        *M.confusion_exprs("target", "prediction"))
    return counts.select("model_id", "n", "tp", "fp", "tn", "fn", *M.ratio_columns())


def roc_auc_stored(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of each deployed model's stored probabilities."""
    scores = M.auc(_labelled(spark, root), "prob_pos", "target", "model_id")
    return _all_models(spark, root).join(scores, "model_id", "left").select(
        "model_id", F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"), "auc")


def _counted_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).filter(F.col("target").isNotNull() & F.col("prob_pos").isNotNull())


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    """Per model and probability decile: mean predicted probability against observed disease rate."""
    return M.calibration(_counted_probabilities(spark, root), "prob_pos", "target", "model_id")


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each deployed model at thresholds 0.1 to 0.9."""
    return M.threshold_sweep(_counted_probabilities(spark, root), "prob_pos", "target", "model_id", THRESHOLDS)


def model_metrics_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and accuracy of each deployed model per clinic."""
    df = _labelled(spark, root, ["site_code"]) \
        .filter(F.col("target").isNotNull() & F.col("prediction").isNotNull())
    counts = M.confusion_counts(df, "target", "prediction", ["model_id", normalise_site("site_code").alias("site")])
    return counts.select("model_id", "site", "tp", "fp", "tn", "fn", M.ratio_columns()[0])


def prediction_drift_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per model and month: volume, positive-prediction rate and mean probability."""
    return D.drift(_predictions(spark, root))


def filter_true_positives(spark: SparkSession, root: str) -> DataFrame:
    """Stored predictions of disease for exams currently labelled disease."""
    diseased = current(spark, root).filter(F.col("target") == 1).select("exam_id")
    return _predictions(spark, root).filter(F.col("prediction") == 1) \
        .join(diseased, "exam_id", "left_semi").select("pred_id", "exam_id", "model_id")
