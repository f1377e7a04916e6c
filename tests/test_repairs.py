"""Empty inputs, one-sided training data, very large stored trees and repeated merges."""

from __future__ import annotations

import datetime
import itertools

import pytest

from cohortlab import presets as P
from cohortlab.operators import curate as C
from cohortlab.operators import model as T
from cohortlab.operators import quality as Q
from cohortlab.plans import extracts, modeling, profiling, statistics
from cohortlab.session import fresh_dir, materialize

TREE_COLUMNS = "model_id long, node_id int, feature string, threshold double, left_id int, right_id int, leaf_class int"


@pytest.fixture(scope="module")
def no_exams(spark, small):
    root = fresh_dir(spark, "no-exams")
    spark.read.parquet(f"{small}/exams.parquet").limit(0).write.parquet(f"{root}/exams.parquet")
    return root


def test_reports_on_no_exams_keep_their_rows(spark, no_exams):
    counts = profiling.exam_row_count(spark, no_exams).collect()
    assert [tuple(r) for r in counts] == [(0, 0, 0)]
    profile = {r.summary: r for r in profiling.profile_exams(spark, no_exams).collect()}
    assert len(profile) == 5 and profile["count"].age == 0 and profile["mean"].age is None
    missing = profiling.missing_value_report(spark, no_exams).collect()
    assert len(missing) == 21 and {(r.n_rows, r.n_null, r.null_share) for r in missing} == {(0, 0, None)}
    assert {r.n_zero for r in missing if r.column_name in P.MEASURES} == {0}
    pairs = statistics.feature_correlations(spark, no_exams).collect()
    assert len(pairs) == 91 and {(r.n, r["corr"]) for r in pairs} == {(0, None)}


def test_tree_trained_on_one_class(spark):
    rows = spark.createDataFrame([(float(i), 0) for i in range(30)], "x double, y int")
    scored = T.score(T.fit_tree(rows, ["x"], "y"), rows, ["x"]).collect()
    assert {(r.prediction, r.prob_pos) for r in scored} == {(0.0, 0.0)}


def test_deep_and_wide_stored_trees(spark):
    """A chain of 1,500 levels and a complete tree of 131,071 nodes."""
    chain = [n for i in range(1500) for n in
             ((1, 2 * i, "x", float(i), 2 * i + 1, 2 * i + 2, None), (1, 2 * i + 1, None, None, None, None, i % 2))]
    chain.append((1, 3000, None, None, None, None, 1))
    inner = 2**16 - 1
    wide = [(2, 0, "x", 32768.0, 1, 2, None)]
    spans = {0: (0, 65536)}
    for i in range(inner):
        low, high = spans.pop(i)
        middle = (low + high) // 2
        wide.append((2, i, "x", float(middle) - 0.5, 2 * i + 1, 2 * i + 2, None))
        spans[2 * i + 1], spans[2 * i + 2] = (low, middle), (middle, high)
    wide = wide[1:] + [(2, i, None, None, None, None, low % 2) for i, (low, _) in spans.items()]
    nodes = spark.createDataFrame(chain + wide, TREE_COLUMNS)
    values = [0, 1, 2, 777, 1498, 1499, 40001, 65534, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "exam_id long, x int")
    trees = materialize(spark, T.stored_trees(nodes, ["x"]), "trees")
    got = {(r.exam_id, r.model_id): r.prediction for r in T.score_with_stored_trees(rows, trees, ["x"], ["exam_id"]).collect()}
    expected = {(i, 1): None if v is None else float(v % 2 if v < 1500 else 1) for i, v in enumerate(values)}
    expected |= {(i, 2): None if v is None else float(v % 2) for i, v in enumerate(values)}
    assert got == expected


def test_stored_tree_with_an_unknown_column_or_a_missing_node(spark):
    rows = spark.createDataFrame([(1, 5)], "exam_id long, x int")
    broken = spark.createDataFrame([(1, 0, "x", 9.0, 7, 8, None)], TREE_COLUMNS)
    scores = T.score_with_stored_trees(rows, materialize(spark, T.stored_trees(broken, ["x"]), "trees"), ["x"], ["exam_id"])
    assert [r.prediction for r in scores.collect()] == [None]
    with pytest.raises(Exception, match="unknown columns"):
        T.stored_trees(broken, ["y"]).collect()
    nothing = materialize(spark, T.stored_trees(broken.limit(0), ["x"]), "trees")
    assert T.score_with_stored_trees(rows, nothing, ["x"], ["exam_id"]).count() == 0


def test_merging_in_any_order_gives_one_table(spark, small):
    exams = spark.read.parquet(f"{small}/exams.parquet").limit(0)
    at = datetime.datetime(2024, 5, 1)
    versions = [(1, 1, at, 200), (1, 2, at + datetime.timedelta(days=2), 210), (2, 1, at, None), (1, 1, at + datetime.timedelta(days=9), 205)]
    batches = [exams.unionByName(spark.createDataFrame([v], "exam_id long, revision int, ingested_at timestamp, chol int"),
                                 allowMissingColumns=True) for v in versions]
    for order in list(itertools.permutations(range(4)))[::7]:
        path = fresh_dir(spark, "curated")
        for i in [*order, order[0]]:
            table = C.merge_deliveries(spark, batches[i], path)
        assert sorted((r.exam_id, r.revision, r.chol) for r in table.collect()) == [(1, 2, 210), (2, 1, None)]
        assert table.columns == C.curate(exams).columns
        assert sorted(map(tuple, C.curated_table(spark, path).collect())) == sorted(map(tuple, table.collect()))


def test_ingest_again_adds_nothing(spark, small):
    out = fresh_dir(spark, "ingest")
    first = extracts.ingest_exam_extracts(spark, small, out).count()
    assert extracts.ingest_exam_extracts(spark, small, out).count() == first > 0


def test_left_out_exams_are_counted(spark, small):
    out = fresh_dir(spark, "features")
    kept = modeling.assemble_features(spark, small, out).count()
    left = spark.read.parquet(f"{out}/left_out").first()
    assert left.n_usable == kept and left.n_rows == kept + left.n_left_out and left.n_left_out > 0


def test_offending_values_as_decimal_text(spark):
    values = [12345678.9, -0.0005, 10.5, 11.0, 1.0e20, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in rows.select(Q._as_text(rows.v)).collect()] == \
        ["12345678.9", "-0.0005", "10.5", "11.0", "100000000000000000000.0", None]
