"""What the screening data says about risk and about models in use: patterns, adjusted ratios, follow-up, early warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions.labels import band_preset
from cohortlab.operators import metrics as M
from cohortlab.operators import quality as Q
from cohortlab.operators import risk as R
from cohortlab.operators.asof import latest_before
from cohortlab.operators.predictions import latest_predictions
from cohortlab.plans.clinical import checked_exams
from cohortlab.plans.common import CURRENT_EXAMS_SQL, current
from cohortlab.plans.exploration import _band_sql
from cohortlab.session import fresh_dir, materialize
from cohortlab.sources.tables import read_table

_BAND = _band_sql("age", P.AGE_BANDS)
_PATTERN_ITEMS = ["sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal"]
_ITEMS_SQL = ", ".join([f"'age_band=' || {_BAND}"] + [f"'{c}=' || {c}" for c in _PATTERN_ITEMS])

METRICS_AS_KNOWN_SQL = f"""WITH {CURRENT_EXAMS_SQL},
e AS (SELECT exam_id, patient_id, exam_ts, target FROM current_exams),
s AS (SELECT p.*, e.patient_id FROM predictions p JOIN e USING (exam_id) WHERE prediction IN (0, 1)),
known AS (
  SELECT s.model_id, e.exam_id, any_value(e.target) AS target, arg_max(s.prediction, (s.scored_at, s.pred_id)) AS prediction
  FROM e JOIN s ON s.patient_id = e.patient_id AND s.exam_id <> e.exam_id AND s.scored_at <= e.exam_ts
  WHERE e.target IN (0, 1) GROUP BY 1, 2),
c AS (
  SELECT m.model_id, count(k.exam_id) AS n_known, count_if(k.prediction = 1 AND k.target = 1) AS tp,
         count_if(k.prediction = 1 AND k.target = 0) AS fp, count_if(k.prediction = 0 AND k.target = 0) AS tn,
         count_if(k.prediction = 0 AND k.target = 1) AS fn
  FROM (SELECT DISTINCT model_id FROM predictions) m LEFT JOIN known k USING (model_id) GROUP BY 1)
SELECT model_id, (SELECT count(*) FROM e WHERE target IN (0, 1)) AS n_exams, n_known, tp, fp, tn, fn,
       (tp + tn) / nullif(n_known, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM c"""

RISK_PATTERNS_SQL = f"""WITH {CURRENT_EXAMS_SQL},
e AS (SELECT [{_ITEMS_SQL}] AS items, target FROM current_exams WHERE target IN (0, 1)),
t AS (SELECT count(*) AS n_all, avg(target) AS rate FROM e),
picked AS (
  SELECT list_filter(list_transform(range(9), lambda i: CASE WHEN (m >> i) & 1 = 1 THEN items[i + 1] END), lambda x: x IS NOT NULL) AS s,
         bit_count(m) AS size, target
  FROM e, range(1, 512) r(m)),
p AS (SELECT s, count(*) AS n, sum(target)::BIGINT AS n_disease FROM picked WHERE len(s) = size GROUP BY s)
SELECT array_to_string(s, ',') AS pattern, len(s)::INTEGER AS n_items, n, n_disease, n / n_all AS support,
       n_disease / n AS disease_rate, n_disease / n / nullif(rate, 0) AS lift
FROM p, t WHERE 20 * n >= n_all"""

TIME_TO_DISEASE_SQL = f"""WITH {CURRENT_EXAMS_SQL},
e AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY exam_ts, exam_id) AS k FROM current_exams WHERE target IN (0, 1)),
p AS (
  SELECT patient_id, min(exam_ts) AS entry, min(exam_ts) FILTER (target = 1) AS ill, max(exam_ts) AS last,
         max({_BAND}) FILTER (k = 1) AS age_band, max(target) FILTER (k = 1) AS first_target
  FROM e GROUP BY 1),
d AS (
  SELECT age_band, CAST(floor(epoch_us(coalesce(ill, last) - entry) / 86400000000) AS INTEGER) AS day, ill IS NOT NULL AS fell
  FROM p WHERE first_target = 0),
g AS (SELECT age_band, day, count(*) AS n, count_if(fell) AS n_ill FROM d GROUP BY 1, 2),
r AS (
  SELECT a.age_band, a.day, sum(b.n)::BIGINT AS n_at_risk, any_value(a.n_ill) AS n_ill
  FROM g a JOIN g b ON a.age_band = b.age_band AND b.day >= a.day WHERE a.n_ill > 0 GROUP BY 1, 2)
SELECT age_band, day, n_at_risk, n_ill, product(1 - n_ill / n_at_risk) OVER (PARTITION BY age_band ORDER BY day) AS share_free FROM r"""


def metrics_as_known(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each model judged by the score a patient already had when an exam took place, not by a score of that exam.

    Writes ``known_scores`` below ``out_dir``: every labelled exam with the scores known by then, one for each model.
    """
    path = f"{out_dir or fresh_dir(spark, 'metrics_as_known')}/known_scores"
    exams = materialize(spark, current(spark, root).select("exam_id", "patient_id", "exam_ts", "target"), "exams")
    predictions = read_table(spark, root, "predictions")
    scores = predictions.where("prediction in (0, 1)").join(exams.select("exam_id", "patient_id"), "exam_id").select(
        "patient_id", "model_id", F.col("exam_id").alias("item"), F.col("scored_at").alias("at"), F.struct("pred_id", "prediction").alias("reading"))
    scores = materialize(spark, scores, "scores")
    labelled = exams.where("target in (0, 1)")
    events = labelled.select("patient_id", F.col("exam_id").alias("item"), F.col("exam_ts").alias("at")) \
        .join(scores.select("patient_id", "model_id").distinct(), "patient_id")
    known = latest_before(events, scores, ["patient_id", "model_id"]).where("reading is not null").groupBy(F.col("item").alias("exam_id")) \
        .agg(F.collect_list(F.struct("model_id", "reading.pred_id", "reading.prediction")).alias("known"))
    labelled.join(known, "exam_id", "left").write.mode("overwrite").parquet(path)

    written = spark.read.parquet(path)
    counts = written.select("target", F.inline("known")).groupBy("model_id").agg(*M.confusion_exprs("target", "prediction"))
    models = predictions.select("model_id").distinct().join(counts, "model_id", "left").fillna(0, ["tp", "fp", "tn", "fn"])
    n_known = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return models.select("model_id", F.lit(written.count()).cast("bigint").alias("n_exams"), n_known.alias("n_known"),
                         "tp", "fp", "tn", "fn", *M.ratio_columns())


def metric_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95% intervals of each deployed model's accuracy, precision and recall; exams of one patient are drawn together."""
    exams = current(spark, root).where("target in (0, 1)").select("exam_id", "patient_id", "target")
    counted = latest_predictions(read_table(spark, root, "predictions")).where("prediction in (0, 1)").join(exams, "exam_id")
    return M.metric_intervals(counted, "target", "prediction", "model_id", "patient_id", P.SPLIT_SEED)


def risk_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of risk factors that 5% of labelled exams have, and how much more often it goes with disease."""
    items = {"age_band": band_preset("age", P.AGE_BANDS)} | {c: F.col(c) for c in _PATTERN_ITEMS}
    return R.frequent_patterns(current(spark, root).where("target in (0, 1)"), items, "target", percent=5)


def adjusted_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """Odds ratio of disease per standard deviation of each feature, all others equal, over exams without any violation."""
    return R.adjusted_odds_ratios(Q.clean_exams(checked_exams(spark, root)), P.FEATURES, "target")


def time_to_disease(spark: SparkSession, root: str) -> DataFrame:
    """Share of patients still free of disease by days since their first exam, per age band at that exam."""
    exams = current(spark, root).where("target in (0, 1)")
    return R.time_to_outcome(exams, "patient_id", "exam_id", "exam_ts", "target", band_preset("age", P.AGE_BANDS), "age_band")
