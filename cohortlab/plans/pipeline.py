"""The scheduled screening report: load, curate, profile, explore, train and evaluate, writing every table.

The current exam set is computed once and written as the curated table;
every later step reads that table back, so the deduplicating shuffle of the
raw deliveries runs once per report and later stages do not carry its
lineage. Each output is a Parquet table below the report folder; the job
returns a manifest of what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions.keys import month_start, normalise_site, safe_ratio
from cohortlab.operators import curate as C
from cohortlab.operators import distributions as D
from cohortlab.operators import explore as X
from cohortlab.operators import metrics as M
from cohortlab.operators import model as T
from cohortlab.operators import predictions as Y
from cohortlab.operators import profile as R
from cohortlab.operators import quality as Q
from cohortlab.operators import split as S
from cohortlab.operators import stats as ST
from cohortlab.plans import extracts as E
from cohortlab.session import fresh_dir
from cohortlab.sources import extracts as XS
from cohortlab.sources.tables import read_table


class Report:
    """Writes named tables below one folder and remembers them for the manifest."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir, self.written = spark, out_dir, []

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        self.written.append(name)
        return self.spark.read.parquet(self.path(name))

    def manifest(self) -> DataFrame:
        rows = [(name, self.path(name), self.spark.read.parquet(self.path(name)).count()) for name in self.written]
        return self.spark.createDataFrame(rows, "table_name string, path string, n_rows bigint")


def run_screening_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run every stage over the tables below ``root`` and write the results below ``out_dir``."""
    report = Report(spark, out_dir)
    raw = read_table(spark, root, "exams")
    sites = read_table(spark, root, "sites")
    registry = read_table(spark, root, "patient_registry")
    predictions = read_table(spark, root, "predictions")

    # Load: landed extracts into typed rows plus quarantine.
    classified = E.classified_lines(spark, root)
    E.write_ingest(spark, classified, report.path("extract_measurements"), report.path("extract_quarantine"))
    report.written += ["extract_measurements", "extract_quarantine"]
    report.write("extract_file_summary", XS.file_summary(classified))

    # Curate once; everything below reads the written table.
    curated = report.write("curated_exams", C.curate(raw))
    report.write("exam_version_report", C.version_report(raw, P.MEASURES + ["site_code", "device", "note"]))

    # Quality.
    checked = report.write("checked_exams", Q.with_broken_rules(curated, sites, registry, P.MEASURES, P.VALID_RANGES))
    report.write("exam_violations", Q.violations(checked))
    report.write("clean_exams", Q.clean_exams(checked))
    report.write("quarantined_exams", Q.quarantined_exams(checked))
    report.write("quarantine_summary", Q.violation_summary(checked))

    # Profiling.
    report.write("profile", R.summary(curated, P.MEASURES))
    report.write("describe_by_outcome", R.summary_by_group(curated, "target", P.FEATURES))
    report.write("missing_values", R.missing_values(curated, P.EXAM_COLUMNS[1:]))
    report.write("code_domains", R.code_domain(curated, P.CODE_DOMAINS))

    # Exploration and chart data.
    report.write("frequencies", X.frequency_long(curated, P.CODED + ["age", "target"]))
    report.write("outcome_crosstabs", X.crosstab_long(curated, P.CODED + ["age"]))
    report.write("age_band_by_sex", X.band_by_label(curated, "age", P.AGE_BANDS, "sex", P.SEX_MALE_FIRST))
    counts = report.write("value_counts", D.value_counts(curated, [c for c, _ in P.HISTOGRAMS]))
    report.write("histograms", D.histograms_from_counts(counts, P.HISTOGRAMS))
    report.write("pair_grid", D.pair_grid(curated, P.MEASURES, 10))
    report.write("feature_correlations", ST.pairwise_correlations(curated, P.MEASURES))
    report.write("site_outcome_rates", Q.site_rates(curated, sites))
    report.write("monthly_prevalence", curated.groupBy(month_start("exam_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_exams"), F.count("target").alias("n_labelled"),
        safe_ratio(F.count_if(F.col("target") == 1), F.count("target")).alias("disease_rate"),
        F.avg("age").alias("mean_age")))

    # Training and evaluation of the default tree.
    usable = T.usable_rows(curated, P.FEATURES, P.LABEL)
    report.write("assembly_left_out", curated.agg(*T.left_out_counts(T.usable_filter(P.FEATURES, P.LABEL))))
    split = S.keyed_split(usable, "exam_id", P.SPLIT_SEED, P.TRAIN_PERCENT)
    report.write("split_sizes", S.split_sizes(split))
    model = T.fit_tree(split.filter(F.col("side") == "train"), P.FEATURES, P.LABEL, seed=P.SPLIT_SEED,
                       **P.TREE_PARAMS)
    T.save_model(model, report.path("tree_model"))
    report.write("tree_nodes", T.saved_tree_nodes(spark, report.path("tree_model"), P.FEATURES))
    report.write("tree_feature_importance", T.importance_rows(spark, model, P.FEATURES))
    scored = report.write("test_predictions", T.score(model, split.filter(F.col("side") == "test"), P.FEATURES)
                          .select("exam_id", "prediction", "prob_pos", F.col(P.LABEL).alias("true_label")))
    report.write("tree_metrics", M.metrics_table(M.confusion_counts(scored, "true_label", "prediction")))

    # Stored trees and deployed models.
    trees = report.write("stored_trees", T.stored_trees(read_table(spark, root, "tree_nodes"), P.FEATURES))
    report.write("stored_tree_scores", T.score_with_stored_trees(curated, trees, P.FEATURES, ["exam_id"]))
    latest = report.write("latest_predictions", Y.latest_predictions(predictions))
    labelled = Y.with_labels(latest, curated, ["site_code"])
    counted = F.col("target").isNotNull() & F.col("prediction").isNotNull()
    report.write("deployed_metrics", labelled.groupBy("model_id").agg(
        F.count_if(counted).alias("n"), *M.confusion_exprs("target", "prediction"))
        .select("model_id", "n", "tp", "fp", "tn", "fn", *M.ratio_columns()))
    report.write("deployed_metrics_by_site", M.confusion_counts(
        labelled.filter(counted), "target", "prediction", ["model_id", normalise_site("site_code").alias("site")]))
    with_prob = labelled.filter(F.col("target").isNotNull() & F.col("prob_pos").isNotNull())
    report.write("deployed_auc", M.auc(with_prob, "prob_pos", "target", "model_id"))
    report.write("deployed_calibration", M.calibration(with_prob, "prob_pos", "target", "model_id"))
    report.write("prediction_drift", Y.drift(predictions))
    return report.manifest()


def screening_report_entry(spark: SparkSession, root: str) -> DataFrame:
    """Run the full screening report into a new folder and return its manifest."""
    return run_screening_report(spark, root, fresh_dir(spark, "screening_report"))
