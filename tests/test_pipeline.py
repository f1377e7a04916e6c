"""The end-to-end screening report writes every table, and its curated table is the current exam set."""

from __future__ import annotations

from cohortlab.plans import pipeline
from cohortlab.plans.common import current


def test_report_writes_every_table(spark, small, tmp_path):
    manifest = {r.table_name: r for r in pipeline.run_screening_report(spark, small, str(tmp_path / "report")).collect()}
    for name in ("curated_exams", "extract_measurements", "exam_violations", "profile", "frequencies",
                 "histograms", "tree_nodes", "tree_metrics", "stored_tree_scores", "deployed_auc"):
        assert name in manifest
    assert manifest["curated_exams"].n_rows == current(spark, small).count()
    metrics = {r.metric: r.value for r in spark.read.parquet(manifest["tree_metrics"].path).collect()}
    test_rows = spark.read.parquet(manifest["test_predictions"].path).count()
    assert metrics["TP"] + metrics["FP"] + metrics["TN"] + metrics["FN"] == test_rows
