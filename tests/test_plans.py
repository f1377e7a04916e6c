"""Physical plan shapes that keep the jobs scalable, and correctness under a hot key."""

from __future__ import annotations

import datetime

import pytest

from cohortlab.operators.curate import current_exams
from cohortlab.plans import charts, clinical, deployed, exploration, profiling, statistics

LAZY = [
    exploration.outcome_by_cp, exploration.frequency_one_scan, exploration.crosstab_one_scan,
    exploration.age_band_by_sex, charts.age_vs_trestbps, charts.age_vs_thalach, charts.preview_exams,
    charts.decode_exam_codes, profiling.profile_exams, profiling.describe_by_outcome, profiling.exam_row_count,
    profiling.missing_value_report, profiling.code_domain_report, profiling.curate_exams,
    profiling.dedupe_exact_rows, profiling.exam_version_report, clinical.site_outcome_rates,
    clinical.monthly_prevalence, clinical.patient_exam_summary, clinical.age_birthdate_mismatch,
    clinical.sex_mismatch_report, clinical.orphan_exams, clinical.late_arrival_report,
    clinical.latest_exam_per_patient, clinical.quarantine_summary, deployed.evaluate_stored_predictions,
    deployed.roc_auc_stored, deployed.calibration_table, deployed.threshold_sweep,
    deployed.model_metrics_by_site, deployed.prediction_drift_monthly, deployed.filter_true_positives,
    statistics.feature_correlations, statistics.approx_measure_quantiles, statistics.approx_distinct_patients,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY, ids=[q.__name__ for q in LAZY])
def test_no_pair_producing_joins_or_python(spark, small, query):
    plan = plan_text(query(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_current_exam_set_limits_each_key_before_the_shuffle(spark, small):
    plan = plan_text(charts.decode_exam_codes(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_projection_and_filters_reach_the_scan(spark, small):
    plan = plan_text(exploration.freq_cp(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "note" not in scan and "site_code" not in scan
    plan = plan_text(deployed.filter_true_positives(spark, small))
    assert "EqualTo(prediction,1.0)" in plan


def test_violations_and_site_totals_are_counted_in_one_pass(spark, small):
    plan = plan_text(clinical.quarantine_summary(spark, small))
    assert plan.count("Generate explode") == 1


def test_values_are_checked_before_exams_move_to_their_patients(spark, small):
    plan = plan_text(clinical.quarantine_summary(spark, small))
    assert plan.index("Join [patient_id") < plan.index("null_age")


def test_aggregates_combine_map_side(spark, small):
    plan = plan_text(exploration.frequency_one_scan(spark, small))
    assert "partial_count" in plan


def test_hot_exam_key_keeps_the_right_version(spark):
    base = datetime.datetime(2024, 1, 1)
    rows = [(1, 1, base + datetime.timedelta(hours=i % 50), 100) for i in range(6000)]
    rows += [(1, 2, base + datetime.timedelta(days=3), 222), (1, 2, base + datetime.timedelta(days=2), 111)]
    rows += [(k, 1, base, k) for k in range(2, 3000)]
    df = spark.createDataFrame(rows, "exam_id long, revision int, ingested_at timestamp, chol int").repartition(8)
    got = {r.exam_id: r.chol for r in current_exams(df).collect()}
    assert len(got) == 2999 and got[1] == 222 and got[2] == 2
