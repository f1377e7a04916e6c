"""Correlations and drift against SQL; approximate statistics against exact values within their bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.keys import month_start, normalise_site
from cohortlab.operators import stats as T
from cohortlab.plans import statistics as S

from .conftest import assert_same_rows

CASES = [(S.feature_correlations, S.FEATURE_CORRELATIONS_SQL), (S.feature_drift_psi, S.FEATURE_DRIFT_PSI_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, odd, query, sql):
    for root in (small, odd):
        assert_same_rows(query(spark, root), sql, root)


def test_zero_variance_and_single_row_correlations_are_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (1.0, 3.0, None), (1.0, 4.0, None)], "a double, b double, c double")
    got = {(r.x_col, r.y_col): (r.n, r.corr) for r in T.pairwise_correlations(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (3, None)
    assert got[("b", "c")] == (1, None)


def test_quantiles_within_rank_tolerance(spark, medium):
    cur = S.current(spark, medium)
    approx = {(r.site, r.column_name): r for r in S.approx_measure_quantiles(spark, medium).collect()}
    exact = cur.select(normalise_site("site_code").alias("site"), "chol").filter(F.col("chol").isNotNull()) \
        .groupBy("site").agg(F.sort_array(F.collect_list(F.col("chol").cast("double"))).alias("v")).collect()
    assert exact
    for r in exact:
        got = approx[(r.site, "chol")]
        values, n = r.v, len(r.v)
        assert got.n == n
        for p, q in ((0.5, got.p50), (0.9, got.p90)):
            target = math.ceil(p * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert values[lo - 1] <= q <= values[hi - 1]


def test_distinct_patients_within_five_percent(spark, medium):
    cur = S.current(spark, medium)
    keys = [normalise_site("site_code").alias("site"), month_start("exam_ts").alias("month")]
    exact = {(r.site, r.month): r.k for r in cur.groupBy(*keys).agg(F.count_distinct("patient_id").alias("k")).collect()}
    for r in S.approx_distinct_patients(spark, medium).collect():
        assert abs(r.approx_patients - exact[(r.site, r.month)]) <= 0.05 * exact[(r.site, r.month)]
