"""Clinic, patient and quality reports against their SQL statements, plus rule edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions.keys import normalise_site
from cohortlab.operators import quality as Q
from cohortlab.plans import clinical as K

from .conftest import assert_same_rows

CASES = [
    (K.site_outcome_rates, K.SITE_OUTCOME_RATES_SQL), (K.monthly_prevalence, K.MONTHLY_PREVALENCE_SQL),
    (K.patient_exam_summary, K.PATIENT_EXAM_SUMMARY_SQL),
    (K.age_birthdate_mismatch, K.AGE_BIRTHDATE_MISMATCH_SQL),
    (K.sex_mismatch_report, K.SEX_MISMATCH_REPORT_SQL), (K.orphan_exams, K.ORPHAN_EXAMS_SQL),
    (K.late_arrival_report, K.LATE_ARRIVAL_REPORT_SQL), (K.top_sites_by_volume, K.TOP_SITES_BY_VOLUME_SQL),
    (K.latest_exam_per_patient, K.LATEST_EXAM_PER_PATIENT_SQL), (K.validate_exams, K.VALIDATE_EXAMS_SQL),
    (K.quarantine_summary, K.QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, odd, query, sql):
    for root in (small, odd):
        assert_same_rows(query(spark, root), sql, root)


def test_site_code_normalisation(spark):
    df = spark.createDataFrame([(" cln108",), ("CLN-108",), ("cln-108 ",), ("CLN108",), (None,), ("X1",)], "s string")
    got = [r[0] for r in df.select(normalise_site("s")).collect()]
    assert got == ["CLN-108", "CLN-108", "CLN-108", "CLN-108", None, "X1"]


def test_full_years_counts_the_birthday(spark):
    df = spark.createDataFrame([(datetime.date(2000, 5, 10), datetime.date(2020, 5, 10)),
                                (datetime.date(2000, 5, 10), datetime.date(2020, 5, 9)),
                                (datetime.date(2000, 2, 29), datetime.date(2021, 2, 28))], "b date, d date")
    assert [r[0] for r in df.select(Q.full_years(F.col("b"), F.col("d"))).collect()] == [20, 19, 20]


def test_registered_sex_normalisation(spark):
    df = spark.createDataFrame([(" M",), ("f ",), ("male",), ("FEMALE",), ("U",), (None,)], "s string")
    got = [r[0] for r in df.select(Q.registered_sex_code(F.col("s"), P.REGISTERED_SEX)).collect()]
    assert got == [1, 0, 1, 0, None, None]


def test_validation_writes_disjoint_clean_and_quarantine(spark, small, tmp_path):
    paths = K.write_validation(spark, K.checked_exams(spark, small), str(tmp_path / "validation"))
    clean = spark.read.parquet(paths["clean_exams"])
    quarantined = spark.read.parquet(paths["quarantined_exams"])
    total = K.current(spark, small).count()
    assert clean.count() + quarantined.count() == total
    assert clean.join(quarantined, "exam_id").count() == 0


def test_calendar_keys_ignore_session_time_zone(spark):
    from cohortlab.functions.keys import month_start, utc_date, utc_year

    # 2024-01-31 23:30 UTC, already 1 February in Tokyo.
    df = spark.range(1).select(F.timestamp_micros(F.lit(1_706_743_800_000_000)).alias("ts"))
    before = df.select(utc_date("ts"), month_start("ts"), utc_year("ts")).first()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(utc_date("ts"), month_start("ts"), utc_year("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(before) == tuple(after) == (datetime.date(2024, 1, 31), datetime.date(2024, 1, 1), 2024)
