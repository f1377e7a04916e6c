"""Exploration queries against their SQL statements, plus the ordering and null rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import explore
from cohortlab.plans import exploration as X

from .conftest import assert_same_rows

CASES = [
    (X.freq_sex, X.FREQ_SEX_SQL), (X.freq_cp, X.FREQ_CP_SQL), (X.freq_fbs, X.FREQ_FBS_SQL),
    (X.freq_restecg, X.FREQ_RESTECG_SQL), (X.freq_exang, X.FREQ_EXANG_SQL),
    (X.freq_slope, X.FREQ_SLOPE_SQL), (X.freq_ca, X.FREQ_CA_SQL), (X.freq_thal, X.FREQ_THAL_SQL),
    (X.freq_age, X.FREQ_AGE_SQL),
    (X.outcome_by_sex, X.OUTCOME_BY_SEX_SQL), (X.outcome_by_cp, X.OUTCOME_BY_CP_SQL),
    (X.outcome_by_fbs, X.OUTCOME_BY_FBS_SQL), (X.outcome_by_restecg, X.OUTCOME_BY_RESTECG_SQL),
    (X.outcome_by_exang, X.OUTCOME_BY_EXANG_SQL), (X.outcome_by_slope, X.OUTCOME_BY_SLOPE_SQL),
    (X.outcome_by_ca, X.OUTCOME_BY_CA_SQL), (X.outcome_by_thal, X.OUTCOME_BY_THAL_SQL),
    (X.outcome_by_age, X.OUTCOME_BY_AGE_SQL),
    (X.age_band_per_age, X.AGE_BAND_PER_AGE_SQL), (X.age_band_totals, X.AGE_BAND_TOTALS_SQL),
    (X.age_band_by_sex, X.AGE_BAND_BY_SEX_SQL),
    (X.frequency_one_scan, X.FREQUENCY_ONE_SCAN_SQL), (X.crosstab_one_scan, X.CROSSTAB_ONE_SCAN_SQL),
    (X.disease_rate_by_band_sex, X.DISEASE_RATE_BY_BAND_SEX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, odd, query, sql):
    for root in (small, odd):
        assert_same_rows(query(spark, root), sql, root)


def test_null_code_counts_zero_and_catch_all(spark):
    df = spark.createDataFrame([(0,), (1,), (7,), (None,)], "sex int")
    a = {r.sex: (r.label, r.n) for r in explore.frequency(df, "sex", P.SEX_MALE_FIRST).collect()}
    b = {r.sex: (r.label, r.n) for r in explore.frequency(df, "sex", P.SEX_FEMALE_FIRST).collect()}
    assert a == {0: ("Female", 1), 1: ("Male", 1), 7: ("Female", 1), None: ("Female", 0)}
    assert b == {0: ("Female", 1), 1: ("Male", 1), 7: ("Male", 1), None: ("Male", 0)}


def test_codes_sharing_a_label_stay_separate(spark):
    df = spark.createDataFrame([(3,), (4,), (4,)], "cp int")
    rows = explore.frequency(df, "cp", P.CHEST_PAIN, order="code").collect()
    assert [(r.cp, r.label, r.n) for r in rows] == [(3, "Asymptomatic", 1), (4, "Asymptomatic", 2)]


def test_band_edges(spark):
    df = spark.createDataFrame([(28,), (29,), (39,), (40,), (54,), (55,), (None,)], "age int")
    per_age = {r.age: r.age_band for r in explore.band_per_value(df, "age", P.AGE_BANDS).collect()}
    assert per_age == {28: "Elderly Ages", 29: "Young Ages", 39: "Young Ages", 40: "Middle Ages",
                       54: "Middle Ages", 55: "Elderly Ages", None: "Elderly Ages"}
    totals = {r.age_band: r.n for r in explore.band_totals(df, "age", P.AGE_BANDS).collect()}
    assert totals == {"Young Ages": 2, "Middle Ages": 2, "Elderly Ages": 2}


def test_slope_sorted_by_label_not_code(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (2, 0)], "slope int, target int")
    rows = explore.by_outcome(df, "slope", codebook=P.ST_SLOPE, outcome_codebook=P.OUTCOME,
                              order="label").collect()
    assert [r.label for r in rows] == ["Downsloping", "Flat", "Upsloping"]
    rows = explore.by_outcome(df, "slope", codebook=P.ST_SLOPE, order="code").collect()
    assert [r.slope for r in rows] == [0, 1, 2]


def test_one_scan_equals_single_column_queries(spark, small):
    long = X.frequency_one_scan(spark, small).filter(F.col("column_name") == "cp")
    single = X.freq_cp(spark, small)
    assert {r.code: r.n for r in long.collect()} == {r.cp: r.n for r in single.collect()}
