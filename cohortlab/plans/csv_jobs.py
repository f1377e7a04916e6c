"""Exploration and training straight from landed CSV files, and scoring with the saved model.

The files come either as the ``exam_csv_lines`` table or as a folder of CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions.keys import hash_bucket
from cohortlab.functions.labels import decode_preset
from cohortlab.operators import distributions as D
from cohortlab.operators import explore as X
from cohortlab.operators import metrics as M
from cohortlab.operators import model as T
from cohortlab.operators import profile as R
from cohortlab.operators import split as S
from cohortlab.operators.gaps import fill_gaps
from cohortlab.plans.common import CURRENT_EXAMS_SQL, current
from cohortlab.plans.extracts import DECIMAL_COLUMNS, classified_lines, write_ingest
from cohortlab.session import fresh_dir, materialize
from cohortlab.sources.extracts import classify_lines, read_csv_lines

CODEBOOKS = {"sex": P.SEX_FEMALE_FIRST, "cp": P.CHEST_PAIN, "fbs": P.FASTING_SUGAR, "restecg": P.RESTING_ECG,
             "exang": P.EXERCISE_ANGINA, "slope": P.ST_SLOPE}

_PRESENT = {c: f"nullif({c}, 0)" if c in P.ZERO_IS_MISSING else c for c in P.FEATURES}

# The completed exams of score_incomplete_exams, without the tree's prediction.
COMPLETED_EXAMS_SQL = f"""WITH {CURRENT_EXAMS_SQL},
m AS (SELECT {", ".join(f"quantile_disc({v}, 0.5) AS m_{c}" for c, v in _PRESENT.items())} FROM current_exams),
e AS (
  SELECT *, {", ".join(f"arg_max({c}, (exam_ts, exam_id)) FILTER ({v} IS NOT NULL) OVER earlier AS c_{c}" for c, v in _PRESENT.items())}
  FROM current_exams
  WINDOW earlier AS (PARTITION BY patient_id ORDER BY epoch_us(exam_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT exam_id, {", ".join(f"coalesce({v}, c_{c}, m_{c}) AS {c}" for c, v in _PRESENT.items())},
       {" + ".join(f"({v} IS NULL AND c_{c} IS NOT NULL)::INTEGER" for c, v in _PRESENT.items())} AS n_carried,
       {" + ".join(f"({v} IS NULL AND c_{c} IS NULL)::INTEGER" for c, v in _PRESENT.items())} AS n_median
FROM e, m"""


def load_extracts(spark: SparkSession, root: str, csv_folder: str | None, out_dir: str) -> DataFrame:
    """Write typed rows and the quarantine of rejected lines below ``out_dir``; returns the typed rows.

    Reads the CSV files of ``csv_folder`` if given, else the landed lines below ``root``.
    """
    lines = classify_lines(read_csv_lines(spark, csv_folder), P.MEASURES, DECIMAL_COLUMNS) if csv_folder \
        else classified_lines(spark, root)
    write_ingest(spark, lines, f"{out_dir}/exam_measurements", f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/exam_measurements")


def explore_csv_extracts(spark: SparkSession, root: str, csv_folder: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Load CSV files, write every exploration report on them and return the outcome cross-tabs."""
    out_dir = out_dir or fresh_dir(spark, "explore_csv")
    rows = load_extracts(spark, root, csv_folder, out_dir)
    label = F.lit(None).cast("string")
    for column, codebook in CODEBOOKS.items():
        label = F.when(F.col("column_name") == column, decode_preset("code", codebook)).otherwise(label)
    reports = {
        "schema": R.schema_report(spark, rows.select(*P.MEASURES)),
        "row_count": rows.agg(F.count(F.lit(1)).alias("n_rows")),
        "profile": R.summary(rows, P.MEASURES),
        "frequencies": X.frequency_long(rows, [*P.CODED, "age", "target"]),
        "histograms": D.histograms(rows, P.HISTOGRAMS),
        "outcome_crosstabs": X.crosstab_long(rows, [*P.CODED, "age"]).select(
            "column_name", "code", label.alias("label"), "target", decode_preset("target", P.OUTCOME).alias("outcome"), "n"),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/outcome_crosstabs")


def train_on_csv_extracts(spark: SparkSession, root: str, csv_folder: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Load CSV files, fit the default tree on 70% of their labelled lines, save it and test it on the rest.

    A line's side depends on its file and number only. Below ``out_dir`` lie the
    model, the quarantine, split sizes and the number of rows left out for their target.
    """
    out_dir = out_dir or fresh_dir(spark, "train_csv")
    rows = load_extracts(spark, root, csv_folder, out_dir)
    known = F.col(P.LABEL).isin(0, 1)
    bucket = hash_bucket(F.concat_ws(":", "file_name", "line_no"), P.SPLIT_SEED)
    split = materialize(spark, rows.filter(known).withColumn(
        "side", F.when(bucket < P.TRAIN_PERCENT, "train").otherwise("test")), "csv_split")
    rows.agg(F.count_if(~known).alias("n_left_out")).write.mode("overwrite").parquet(f"{out_dir}/left_out")
    S.split_sizes(split).write.mode("overwrite").parquet(f"{out_dir}/split_sizes")
    model = T.fit_tree(split.filter("side = 'train'"), P.FEATURES, P.LABEL, seed=P.SPLIT_SEED, **P.TREE_PARAMS)
    T.save_model(model, f"{out_dir}/model")
    scored = T.score(model, split.filter("side = 'test'"), P.FEATURES)
    M.metrics_table(M.confusion_counts(scored, P.LABEL, "prediction")).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def _saved_model(spark: SparkSession, root: str, model_path: str | None):
    """The tree saved at ``model_path``; without a path one is first trained on the landed CSV files and saved."""
    if model_path is None:
        trained = fresh_dir(spark, "train_csv")
        train_on_csv_extracts(spark, root, out_dir=trained)
        model_path = f"{trained}/model"
    return T.load_model(model_path)


def score_with_saved_model(spark: SparkSession, root: str, model_path: str | None = None,
                           out_path: str | None = None) -> DataFrame:
    """Score every current exam with a saved tree and write the scores; null where a feature is missing.

    Without ``model_path`` a model is first trained on the landed CSV files and
    then loaded from where that run saved it.
    """
    model = _saved_model(spark, root, model_path)
    exams = current(spark, root).select("exam_id", *P.FEATURES)
    complete = T.usable_filter(P.FEATURES, None)
    filled = exams.withColumn("complete", complete).na.fill(0, P.FEATURES)
    scores = T.score(model, filled, P.FEATURES).select(
        "exam_id", F.when(F.col("complete"), (F.col("prob_pos") > 0.5).cast("double")).alias("prediction"),
        F.when(F.col("complete"), F.col("prob_pos")).alias("prob_pos"))
    out_path = out_path or fresh_dir(spark, "saved_model_scores")
    scores.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def score_incomplete_exams(spark: SparkSession, root: str, model_path: str | None = None,
                           out_path: str | None = None) -> DataFrame:
    """Score every current exam with a saved tree, gaps filled from the patient's earlier exams or with the median.

    Writes the completed exams with their scores. A model is trained first if none is given, as for ``score_with_saved_model``.
    """
    model = _saved_model(spark, root, model_path)
    exams = materialize(spark, current(spark, root).select("exam_id", "patient_id", "exam_ts", *P.FEATURES), "exams")
    completed = fill_gaps(exams, P.FEATURES, P.ZERO_IS_MISSING, "patient_id", "exam_id", "exam_ts")
    # A feature that no exam has is still null here; the tree then gets 0 for it.
    inputs = completed.select("exam_id", F.struct(*P.FEATURES, "n_carried", "n_median").alias("completed"),
                              *[F.coalesce(c, F.lit(0)).alias(c) for c in P.FEATURES])
    out_path = out_path or fresh_dir(spark, "completed_exam_scores")
    T.score(model, inputs, P.FEATURES).select("exam_id", "completed.*", (F.col("prob_pos") > 0.5).cast("double").alias("prediction")) \
        .write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
