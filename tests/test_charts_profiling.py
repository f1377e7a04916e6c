"""Chart data and profiling queries against their SQL statements, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import distributions as D
from cohortlab.operators import profile as R
from cohortlab.plans import charts as V
from cohortlab.plans import profiling as S

from .conftest import assert_same_rows

CASES = [
    (V.hist_age, V.HIST_AGE_SQL), (V.hist_trestbps, V.HIST_TRESTBPS_SQL), (V.hist_chol, V.HIST_CHOL_SQL),
    (V.hist_thalach, V.HIST_THALACH_SQL), (V.hist_oldpeak, V.HIST_OLDPEAK_SQL),
    (V.hist_target, V.HIST_TARGET_SQL), (V.histograms_one_scan, V.HISTOGRAMS_ONE_SCAN_SQL),
    (V.age_vs_trestbps, V.AGE_VS_TRESTBPS_SQL), (V.pair_grid, V.PAIR_GRID_SQL),
    (V.age_vs_thalach, V.AGE_VS_THALACH_SQL), (V.age_thalach_sorted, V.AGE_THALACH_SORTED_SQL),
    (V.select_columns, V.SELECT_COLUMNS_SQL), (V.preview_exams, V.PREVIEW_EXAMS_SQL),
    (V.decode_exam_codes, V.DECODE_EXAM_CODES_SQL), (V.age_band_sex_rows, V.AGE_BAND_SEX_ROWS_SQL),
    (S.profile_exams, S.PROFILE_EXAMS_SQL), (S.describe_by_outcome, S.DESCRIBE_BY_OUTCOME_SQL),
    (S.exam_row_count, S.EXAM_ROW_COUNT_SQL), (S.missing_value_report, S.MISSING_VALUE_REPORT_SQL),
    (S.code_domain_report, S.CODE_DOMAIN_REPORT_SQL), (S.scan_exam_view, S.SCAN_EXAM_VIEW_SQL),
    (S.curate_exams, S.CURATE_EXAMS_SQL), (S.dedupe_exact_rows, S.DEDUPE_EXACT_ROWS_SQL),
    (S.exam_version_report, S.EXAM_VERSION_REPORT_SQL), (S.csv_round_trip, S.CSV_ROUND_TRIP_SQL),
    (S.exam_schema_report, S.EXAM_SCHEMA_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, odd, query, sql):
    for root in (small, odd):
        assert_same_rows(query(spark, root), sql, root)


def test_histogram_edges_nan_constant_and_empty(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,), (float("nan"),)], "x double")
    rows = D.histogram(df, "x", 2).orderBy("bin").collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in rows] == [(0, 0.0, 5.0, 1), (1, 5.0, 10.0, 2)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [(r.bin, r.lo, r.hi, r.n) for r in D.histogram(const, "x", 10).collect()] == [(0, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([], "x double")
    assert D.histogram(empty, "x", 10).count() == 0


def test_summary_of_small_column(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x int")
    rows = {r.summary: r.x for r in R.summary(df, ["x"]).collect()}
    assert rows == {"count": 3.0, "mean": 2.0, "stddev": 1.0, "min": 1.0, "max": 3.0}


def test_schema_report_lists_exam_columns(spark, small):
    rows = S.exam_schema_report(spark, small).orderBy("position").collect()
    assert [r.column_name for r in rows] == P.EXAM_COLUMNS
    assert rows[0].data_type == "bigint" and rows[3].data_type == "timestamp"
    assert all(r.nullable for r in rows)


def test_frequencies_and_bins_sum_to_usable_values(spark, small):
    hist = V.hist_chol(spark, small).agg(F.sum("n")).first()[0]
    total = S.profile_exams(spark, small).filter("summary = 'count'").first()["chol"]
    assert hist == total


def test_sorted_rows_put_null_ages_first(spark, odd):
    rows = V.age_thalach_sorted(spark, odd).collect()
    ages = [r.age for r in rows]
    nulls = sum(a is None for a in ages)
    assert all(a is None for a in ages[:nulls])
    assert ages[nulls:] == sorted(ages[nulls:])


def test_csv_dialect_bom_crlf_and_inference(spark, tmp_path):
    path = tmp_path / "dialect.csv"
    path.write_bytes("\ufeffk,x\r\n1,0\r\n2,2.5\r\n".encode("utf-8"))
    from cohortlab.sources.tables import read_delimited
    df = read_delimited(spark, str(path), header=True, infer_schema=True)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [("k", "int"), ("x", "double")]
    assert [(r.k, r.x) for r in df.orderBy("k").collect()] == [(1, 0.0), (2, 2.5)]


def test_csv_round_trip_types(spark, small):
    df = S.csv_round_trip(spark, small)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types["exam_id"] == "bigint" and types["oldpeak"] == "double" and types["age"] == "int"
