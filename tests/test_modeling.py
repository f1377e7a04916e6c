"""Splits, trees and deployed-model metrics: SQL comparisons and the laws they must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import metrics as M
from cohortlab.operators import model as T
from cohortlab.plans import deployed as Y
from cohortlab.plans import modeling as G

from .conftest import assert_same_rows

CASES = [
    (G.split_exams, G.SPLIT_EXAMS_SQL), (G.split_by_patient, G.SPLIT_BY_PATIENT_SQL),
    (G.split_sizes, G.SPLIT_SIZES_SQL), (G.assemble_features, G.ASSEMBLE_FEATURES_SQL),
    (G.score_exams_with_tree, G.SCORE_EXAMS_WITH_TREE_SQL),
    (G.tree_vs_deployed_agreement, G.TREE_VS_DEPLOYED_AGREEMENT_SQL),
    (Y.latest_prediction_per_exam, Y.LATEST_PREDICTION_PER_EXAM_SQL),
    (Y.evaluate_stored_predictions, Y.EVALUATE_STORED_PREDICTIONS_SQL),
    (Y.roc_auc_stored, Y.ROC_AUC_STORED_SQL), (Y.calibration_table, Y.CALIBRATION_TABLE_SQL),
    (Y.threshold_sweep, Y.THRESHOLD_SWEEP_SQL), (Y.model_metrics_by_site, Y.MODEL_METRICS_BY_SITE_SQL),
    (Y.prediction_drift_monthly, Y.PREDICTION_DRIFT_MONTHLY_SQL),
    (Y.filter_true_positives, Y.FILTER_TRUE_POSITIVES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, odd, query, sql):
    for root in (small, odd):
        assert_same_rows(query(spark, root), sql, root)


def test_confusion_metrics_by_hand(spark):
    rows = [(1.0, 1)] * 3 + [(1.0, 0)] + [(0.0, 0)] * 4 + [(0.0, 1)] * 2
    df = spark.createDataFrame(rows, "prediction double, label int")
    got = {r.metric: r.value for r in M.metrics_table(M.confusion_counts(df, "label", "prediction")).collect()}
    assert got["Accuracy"] == pytest.approx(0.7)
    assert got["Precision"] == pytest.approx(0.75)
    assert got["Recall"] == pytest.approx(0.6)


def test_no_predicted_positive_gives_null_precision(spark):
    df = spark.createDataFrame([(0.0, 0), (0.0, 1)], "prediction double, label int")
    got = {r.metric: r.value for r in M.metrics_table(M.confusion_counts(df, "label", "prediction")).collect()}
    assert got["Precision"] is None and got["Recall"] == 0.0


def test_auc_with_ties_against_brute_force(spark):
    rows = [(1, 0.9, 1), (1, 0.9, 0), (1, 0.1, 0), (1, 0.5, 1), (1, 0.5, 0), (1, 0.2, 1), (2, 0.3, 1)]
    df = spark.createDataFrame(rows, "g int, s double, y int")
    got = {r.g: (r.n_pos, r.n_neg, r.auc) for r in M.auc(df, "s", "y", "g", parts=2).collect()}
    pos = [s for g, s, y in rows if g == 1 and y == 1]
    neg = [s for g, s, y in rows if g == 1 and y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got[1][:2] == (3, 3) and got[1][2] == pytest.approx(brute)
    assert got[2] == (1, 0, None)


def test_split_sides_disjoint_and_complete(spark, small):
    split = G.split_by_patient(spark, small)
    assert split.count() == G.current(spark, small).count()
    assert split.groupBy("patient_id").agg(F.count_distinct("side").alias("k")).filter("k > 1").count() == 0


def test_fitted_tree_laws(spark, small):
    fitted = G.fit_default_tree(spark, small)
    nodes = T.saved_tree_nodes(spark, fitted.path, P.FEATURES).collect()
    by_id = {n.node_id: n for n in nodes}
    train_rows = G.split_sizes(spark, small).filter("side = 'train'").first().n
    assert by_id[0].n_train == train_rows
    for n in nodes:
        if n.feature is not None:
            assert by_id[n.left_id].n_train + by_id[n.right_id].n_train == n.n_train
    reloaded = T.load_model(fitted.path)
    assert reloaded.depth <= 5
    imp = T.importance_rows(spark, reloaded, P.FEATURES).collect()
    assert len(imp) == 13 and sum(r.importance for r in imp) == pytest.approx(1.0)
    assert sorted(r.rank for r in imp) == list(range(1, 14))


def test_predictions_follow_leaf_probability(spark, small):
    out = G.predicted_vs_actual(spark, small)
    bad = out.filter((F.col("prediction") == 1.0) != (F.col("prob_pos") > 0.5)).count()
    assert bad == 0
    assert out.count() == G.split_sizes(spark, small).filter("side = 'test'").first().n


def test_train_evaluate_counts_cover_test_side(spark, small):
    metrics = {r.metric: r.value for r in G.train_evaluate_tree(spark, small).collect()}
    test_rows = G.split_sizes(spark, small).filter("side = 'test'").first().n
    assert metrics["TP"] + metrics["FP"] + metrics["TN"] + metrics["FN"] == test_rows
    assert 0.0 <= metrics["Accuracy"] <= 1.0


def test_auc_with_clustered_scores_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [(1, 0.5 + rng.random() * 1e-4, int(rng.random() < 0.4)) for _ in range(400)]
    rows += [(1, 0.5, 1), (1, 0.5, 0)]
    df = spark.createDataFrame(rows, "g int, s double, y int")
    got = M.auc(df, "s", "y", "g", parts=4).first()
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got.auc == pytest.approx(brute, abs=1e-12)


def test_random_split_keeps_every_row_once(spark):
    from cohortlab.operators.split import random_split

    rows = [(i % 7, i % 3) for i in range(200)] + [(1, 1)] * 5
    df = spark.createDataFrame(rows, "a int, b int")
    train, test = random_split(df, [0.7, 0.3], seed=42)
    both = sorted(tuple(r) for r in train.unionAll(test).collect())
    assert both == sorted(rows)


def test_accuracy_laws_against_majority_class(spark, small):
    prepared = G.prepared_exams(spark, small)
    fitted = G.fit_on(spark, prepared)
    train = prepared.filter(F.col("usable") & (F.col("side") == "train"))
    majority = train.groupBy(P.LABEL).count().orderBy(F.col("count").desc()).first()
    n_train = train.count()
    scored_train = T.score(fitted.model, train, P.FEATURES)
    train_acc = scored_train.filter(F.col("prediction") == F.col(P.LABEL).cast("double")).count() / n_train
    assert train_acc >= majority["count"] / n_train
    test = prepared.filter(F.col("usable") & (F.col("side") == "test"))
    test_share = test.filter(F.col(P.LABEL) == majority[P.LABEL]).count() / test.count()
    metrics = {r.metric: r.value for r in G.train_evaluate_tree(spark, small).collect()}
    assert metrics["Accuracy"] >= test_share - 0.02


def test_assembler_handles_sparse_rows_and_rejects_nulls(spark):
    from pyspark.ml.functions import vector_to_array

    cols = ", ".join(f"{c} double" for c in P.FEATURES)
    zeros = tuple([0.0] * 12 + [3.0])
    with_null = tuple([1.0] * 12 + [None])
    df = spark.createDataFrame([zeros], cols)
    out = T.assembler(P.FEATURES).transform(df).select(vector_to_array("features").alias("a")).first().a
    assert out == list(zeros)
    bad = spark.createDataFrame([with_null], cols)
    with pytest.raises(Exception):
        T.assembler(P.FEATURES).transform(bad).collect()


def test_tree_metrics_by_site_add_up_to_the_overall_counts(spark, small):
    per_site = G.tree_metrics_by_site(spark, small).agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "tn", "fn")]).first()
    overall = {r.metric: r.value for r in G.train_evaluate_tree(spark, small).collect()}
    assert (per_site.tp, per_site.fp, per_site.tn, per_site.fn) == \
        (overall["TP"], overall["FP"], overall["TN"], overall["FN"])


def test_train_and_evaluate_writes_split_reports(spark, small, tmp_path):
    paths = G.train_and_evaluate(spark, small, str(tmp_path / "tree"))
    written = {r.side: r.n for r in spark.read.parquet(paths["split_sizes"]).collect()}
    assert written == {r.side: r.n for r in G.split_sizes(spark, small).collect()}
    left = spark.read.parquet(paths["left_out"]).first()
    assert left.n_rows == left.n_usable + left.n_left_out == G.current(spark, small).count()
    assert T.load_model(paths["model"]).depth <= 5
