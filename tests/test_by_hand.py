"""Reports on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from cohortlab.operators import curate as C
from cohortlab.operators import distributions as D
from cohortlab.operators import metrics as M
from cohortlab.operators import predictions as Y
from cohortlab.operators import quality as Q
from cohortlab.operators import stats as S

T0 = datetime.datetime(2024, 2, 10, 8)


def after(**delta):
    return T0 + datetime.timedelta(**delta)


def test_late_means_more_than_five_days(spark):
    rows = [("cln101", T0, after(days=5)), ("CLN-101", T0, after(days=5, microseconds=1)), (None, T0, after(hours=3))]
    got = {r.site: (r.n_rows, r.n_late, r.max_delay_hours) for r in
           Q.late_arrivals(spark.createDataFrame(rows, "site_code string, exam_ts timestamp, ingested_at timestamp")).collect()}
    assert got["CLN-101"][:2] == (2, 1) and got["CLN-101"][2] == pytest.approx(120, abs=1e-6) and got[None] == (1, 0, 3.0)


def test_calibration_and_thresholds(spark):
    rows = [(1, 1.0, 1), (1, 0.95, 0), (1, 0.5, 1), (1, 0.0, 0)]
    df = spark.createDataFrame(rows, "m int, p double, y int")
    deciles = {r.decile: (r.n, r.mean_prob, r.observed_rate) for r in M.calibration(df, "p", "y", "m").collect()}
    assert deciles == {9: (2, 0.975, 0.5), 5: (1, 0.5, 1.0), 0: (1, 0.0, 0.0)}
    sweep = {r.threshold: (r.tp, r.fp, r.fn, r.precision, r.recall) for r in M.threshold_sweep(df, "p", "y", "m", [0.5, 0.99]).collect()}
    assert sweep == {0.5: (2, 1, 0, 2 / 3, 1.0), 0.99: (1, 0, 1, 1.0, 0.5)}


def test_auc_of_scores_in_one_narrow_range(spark):
    draw = random.Random(3)
    rows = [(1, draw.choice([draw.random() * 1e-7, 1e-9, 1.0]), int(draw.random() < 0.3)) for _ in range(3000)] + [(2, 0.5, 1)]
    got = {r.m: r.auc for r in M.auc(spark.createDataFrame(rows, "m int, p double, y int"), "p", "y", "m").collect()}
    pos, neg = ([p for m, p, y in rows if m == 1 and y == k] for k in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert got[1] == pytest.approx(wins / len(pos) / len(neg), abs=1e-12) and got[2] is None


def test_versions_of_an_exam(spark):
    rows = [(1, 1, T0, 5, None), (1, 1, after(days=1), 5, None), (2, 1, T0, 5, "a"), (2, 2, after(days=3), 5, None), (3, 1, T0, 1, "b")]
    report = C.version_report(spark.createDataFrame(rows, "exam_id int, revision int, ingested_at timestamp, chol int, note string"),
                              ["chol", "note"])
    assert {r.exam_id: (r.n_rows, r.n_revisions, r.last_ingested, r.changed) for r in report.collect()} == {
        1: (2, 1, after(days=1), False), 2: (2, 2, after(days=3), True)}


def test_latest_rows_and_their_ties(spark):
    exams = spark.createDataFrame([(7, 1, T0), (7, 3, T0), (7, 2, after(days=-1)), (8, 9, T0)], "patient_id int, exam_id int, exam_ts timestamp")
    assert sorted((r.patient_id, r.exam_id) for r in C.latest_per_key(exams, ["patient_id"], ["exam_ts", "exam_id"]).collect()) == [(7, 3), (8, 9)]
    scored = [(1, 5, 1, T0, 0.1, 0.0), (2, 5, 1, T0, 0.9, 1.0), (3, 5, 2, T0, 0.2, 0.0), (0, 5, 1, after(days=-1), 0.3, 0.0)]
    predictions = spark.createDataFrame(scored, "pred_id int, exam_id int, model_id int, scored_at timestamp, prob_pos double, prediction double")
    assert sorted((r.model_id, r.pred_id) for r in Y.latest_predictions(predictions).collect()) == [(1, 2), (2, 3)]


def test_patients_with_and_without_exams(spark):
    exams = spark.createDataFrame([(1, T0, "cln101", None), (1, after(days=2), "CLN-101", 1), (2, T0, None, None)],
                                  "patient_id int, exam_ts timestamp, site_code string, target int")
    registry = spark.createDataFrame([(1,), (3,)], "patient_id int")
    got = {r.patient_id: (r.n_exams, r.n_sites, r.ever_disease, r.registered) for r in Q.patient_summary(exams, registry).collect()}
    assert got == {1: (2, 1, True, True), 2: (1, 0, None, False), 3: (0, 0, None, True)}


def test_rules_and_their_summary(spark):
    exams = spark.createDataFrame([(1, 10, "cln101", 0.5), (2, 10, "CLN-101", None), (3, 11, "CLN-999", -1.0)],
                                  "exam_id int, patient_id int, site_code string, x double")
    sites, registry = spark.createDataFrame([("CLN-101",)], "site_code string"), spark.createDataFrame([(10,)], "patient_id int")
    checked = Q.with_broken_rules(exams, sites, registry, ["x"], {"x": (0, 9)})
    assert sorted(map(tuple, Q.violations(checked).collect()), key=str) == [
        (2, "null_x", None), (3, "range_x", "-1.0"), (3, "unknown_patient", "11"), (3, "unknown_site", "CLN-999")]
    assert [r.exam_id for r in Q.clean_exams(checked).collect()] == [1]
    assert {r.exam_id: r.rules for r in Q.quarantined_exams(checked).collect()} == {
        2: ["null_x"], 3: ["range_x", "unknown_patient", "unknown_site"]}
    summary = {(r.site, r.rule): (r.n_violations, r.n_exams, r.share) for r in Q.violation_summary(checked).collect()}
    assert summary[("CLN-101", "null_x")] == (1, 2, 0.5) and summary[("CLN-999", "range_x")] == (1, 1, 1.0) and len(summary) == 4


def test_summary_of_repeated_and_empty_exams(spark):
    # No clinic code, an empty one, no patient, and an exam that comes twice.
    exams = spark.createDataFrame([(1, 10, None, None), (1, 10, None, None), (2, None, "", 1.0), (3, 10, None, 1.0)],
                                  "exam_id int, patient_id int, site_code string, x double")
    sites, registry = spark.createDataFrame([("CLN-101",)], "site_code string"), spark.createDataFrame([(10,)], "patient_id int")

    def summary(exams):
        checked = Q.with_broken_rules(exams, sites, registry, ["x"], {"x": (0, 9)})
        return {(r.site, r.rule): (r.n_violations, r.n_exams) for r in Q.violation_summary(checked).collect()}

    assert summary(exams) == {(None, "null_x"): (2, 3), (None, "unknown_site"): (3, 3),
                              ("", "unknown_site"): (1, 1), ("", "unknown_patient"): (1, 1)}
    assert summary(exams.limit(0)) == {}


def test_pair_grid_cells(spark):
    rows = [(0, 0, 5), (10, 1, 5), (10, 1, None), (5, 0, 5)]
    cells = D.pair_grid(spark.createDataFrame(rows, "a int, b int, c int"), ["a", "b", "c"], 10).collect()
    assert sorted(tuple(r) for r in cells) == [
        ("a", "b", 0, 0, 1), ("a", "b", 5, 0, 1), ("a", "b", 9, 9, 2), ("a", "c", 0, 0, 1), ("a", "c", 5, 0, 1), ("a", "c", 9, 0, 1),
        ("b", "c", 0, 0, 2), ("b", "c", 9, 0, 1)]


def test_population_stability(spark):
    from pyspark.sql import functions as F

    rows = [("base", float(v)) for v in (0, 0, 10, 10)] + [("current", float(v)) for v in (-3, 10, 10, 99)]
    counts = S.side_value_counts(spark.createDataFrame(rows, "side string, x double"), ["x"], F.col("side"))
    row = S.population_stability(counts, ["x"]).first()
    assert (row.n_base, row.n_current) == (4, 4)
    assert row.psi == pytest.approx((0.25 - 0.5) * math.log(0.25 / 0.5) + (0.75 - 0.5) * math.log(0.75 / 0.5))
