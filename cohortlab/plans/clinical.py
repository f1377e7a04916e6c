"""Clinic, patient and data-quality reports over the current exam set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions.keys import month_start, normalise_site, safe_ratio
from cohortlab.operators import quality as Q
from cohortlab.operators.curate import latest_per_key
from cohortlab.plans.common import CURRENT_EXAMS_SQL, current, exams, site_norm_sql
from cohortlab.session import fresh_dir, materialize
from cohortlab.sources.tables import read_table

_SITE = site_norm_sql("site_code")

SITE_OUTCOME_RATES_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}, per_site AS (SELECT {_SITE} AS site, count(*) AS n_exams, "
    "count(target) AS n_labelled, count_if(target = 1) AS n_pos FROM current_exams GROUP BY 1)\n"
    "SELECT s.site_code, s.region, coalesce(p.n_exams, 0) AS n_exams, coalesce(p.n_labelled, 0) AS n_labelled, "
    "p.n_pos / nullif(p.n_labelled, 0) AS disease_rate FROM sites s LEFT JOIN per_site p ON p.site = s.site_code")

MONTHLY_PREVALENCE_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}\nSELECT CAST(date_trunc('month', exam_ts) AS DATE) AS month, count(*) AS n_exams, "
    "count(target) AS n_labelled, count_if(target = 1) / nullif(count(target), 0) AS disease_rate, "
    "avg(age) AS mean_age FROM current_exams GROUP BY 1")

PATIENT_EXAM_SUMMARY_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}, p AS (SELECT patient_id, count(*) AS n_exams, min(exam_ts) AS first_exam, "
    f"max(exam_ts) AS last_exam, count(DISTINCT {_SITE}) AS n_sites, bool_or(target = 1) AS ever_disease "
    "FROM current_exams GROUP BY patient_id)\n"
    "SELECT coalesce(p.patient_id, r.patient_id) AS patient_id, coalesce(p.n_exams, 0) AS n_exams, "
    "p.first_exam, p.last_exam, coalesce(p.n_sites, 0) AS n_sites, p.ever_disease, "
    "r.patient_id IS NOT NULL AS registered FROM p FULL OUTER JOIN patient_registry r ON p.patient_id = r.patient_id")

AGE_BIRTHDATE_MISMATCH_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}, j AS (SELECT e.exam_id, e.patient_id, e.age, "
    "CAST(year(CAST(e.exam_ts AS DATE)) - year(r.birth_date) - CASE WHEN month(CAST(e.exam_ts AS DATE)) < "
    "month(r.birth_date) OR (month(CAST(e.exam_ts AS DATE)) = month(r.birth_date) AND "
    "day(CAST(e.exam_ts AS DATE)) < day(r.birth_date)) THEN 1 ELSE 0 END AS INTEGER) AS implied_age "
    "FROM current_exams e JOIN patient_registry r ON e.patient_id = r.patient_id "
    "WHERE r.birth_date IS NOT NULL AND e.age IS NOT NULL)\n"
    "SELECT exam_id, patient_id, age, implied_age, CAST(age - implied_age AS INTEGER) AS diff FROM j "
    "WHERE abs(age - implied_age) > 1")

SEX_MISMATCH_REPORT_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}, r AS (SELECT patient_id, sex AS reg_sex, CASE lower(trim(sex)) "
    "WHEN 'm' THEN 1 WHEN 'male' THEN 1 WHEN 'f' THEN 0 WHEN 'female' THEN 0 END AS code FROM patient_registry)\n"
    "SELECT e.exam_id, e.patient_id, e.sex AS exam_sex, r.reg_sex FROM current_exams e "
    "JOIN r ON e.patient_id = r.patient_id WHERE r.code IS NOT NULL AND e.sex IN (0, 1) AND e.sex <> r.code")

ORPHAN_EXAMS_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}, f AS (SELECT exam_id, patient_id, {_SITE} AS site_norm, "
    "patient_id NOT IN (SELECT patient_id FROM patient_registry) AS missing_patient FROM current_exams)\n"
    "SELECT exam_id, patient_id, site_norm, missing_patient, "
    "(site_norm IS NULL OR site_norm NOT IN (SELECT site_code FROM sites)) AS missing_site FROM f "
    "WHERE missing_patient OR site_norm IS NULL OR site_norm NOT IN (SELECT site_code FROM sites)")

LATE_ARRIVAL_REPORT_SQL = (
    f"SELECT {_SITE} AS site, CAST(date_trunc('month', exam_ts) AS DATE) AS month, count(*) AS n_rows, "
    "count_if(epoch_us(ingested_at) - epoch_us(exam_ts) > 5 * 86400000000) AS n_late, "
    "max(epoch_us(ingested_at) - epoch_us(exam_ts)) / 3600000000.0 AS max_delay_hours FROM exams GROUP BY 1, 2")

TOP_SITES_BY_VOLUME_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}, c AS (SELECT {_SITE} AS site, count(*) AS n FROM current_exams GROUP BY 1)\n"
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, site ASC NULLS LAST) AS INTEGER) AS rank, site, n "
    "FROM c ORDER BY n DESC, site ASC NULLS LAST LIMIT 10")

LATEST_EXAM_PER_PATIENT_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}\nSELECT patient_id, exam_id, exam_ts, age, chol, trestbps, target FROM ("
    "SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY exam_ts DESC, exam_id DESC) AS k "
    "FROM current_exams) WHERE k = 1")


def _validation_sql() -> str:
    checks = []
    for c in P.MEASURES:
        lo, hi = P.VALID_RANGES[c]
        checks.append(f"SELECT exam_id, {_SITE} AS site, 'null_{c}' AS rule, CAST(NULL AS VARCHAR) AS value_text "
                      f"FROM current_exams WHERE {c} IS NULL")
        checks.append(f"SELECT exam_id, {_SITE} AS site, 'range_{c}' AS rule, CAST({c} AS VARCHAR) AS value_text "
                      f"FROM current_exams WHERE {c} < {lo} OR {c} > {hi}")
    checks.append(f"SELECT exam_id, {_SITE} AS site, 'unknown_site' AS rule, {_SITE} AS value_text "
                  f"FROM current_exams WHERE {_SITE} IS NULL OR {_SITE} NOT IN (SELECT site_code FROM sites)")
    checks.append(f"SELECT exam_id, {_SITE} AS site, 'unknown_patient' AS rule, CAST(patient_id AS VARCHAR) "
                  "AS value_text FROM current_exams WHERE patient_id NOT IN (SELECT patient_id FROM patient_registry)")
    return f"WITH {CURRENT_EXAMS_SQL}, violations AS (\n" + "\nUNION ALL\n".join(checks) + "\n)"


VALIDATE_EXAMS_SQL = _validation_sql() + "\nSELECT exam_id, rule, value_text FROM violations"
QUARANTINE_SUMMARY_SQL = (
    _validation_sql() + f", per_site AS (SELECT {_SITE} AS site, count(*) AS n_exams FROM current_exams GROUP BY 1)\n"
    "SELECT v.site, v.rule, count(*) AS n_violations, p.n_exams, count(*) / p.n_exams AS share "
    "FROM violations v LEFT JOIN per_site p ON v.site IS NOT DISTINCT FROM p.site GROUP BY v.site, v.rule, p.n_exams")


def _sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sites")


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patient_registry")


def site_outcome_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per clinic and region: current exams, labelled exams and disease rate."""
    return Q.site_rates(current(spark, root), _sites(spark, root))


def monthly_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Per exam month: volume, labelled count, disease rate and mean age."""
    return current(spark, root).groupBy(month_start("exam_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_exams"), F.count("target").alias("n_labelled"),
        safe_ratio(F.count_if(F.col("target") == 1), F.count("target")).alias("disease_rate"),
        F.avg("age").alias("mean_age"))


def patient_exam_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: exams, first and last exam, clinics visited, any disease, registered."""
    return Q.patient_summary(current(spark, root), _registry(spark, root))


def age_birthdate_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Exams whose age disagrees by more than a year with the registered birth date."""
    return Q.age_mismatches(current(spark, root), _registry(spark, root))


def sex_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Exams whose sex code contradicts the registered sex."""
    return Q.sex_mismatches(current(spark, root), _registry(spark, root), P.REGISTERED_SEX)


def orphan_exams(spark: SparkSession, root: str) -> DataFrame:
    """Exams with an unregistered patient or an unknown clinic code."""
    return Q.orphans(current(spark, root), _sites(spark, root), _registry(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per clinic and exam month: deliveries, late deliveries (over 5 days) and the largest delay."""
    return Q.late_arrivals(exams(spark, root), days=5)


def top_sites_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` clinics with the most current exams, ranked."""
    counts = current(spark, root).groupBy(normalise_site("site_code").alias("site")) \
        .agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("site").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("site").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "site", "n")


def latest_exam_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's most recent current exam (ties: highest exam_id)."""
    cols = ["patient_id", "exam_id", "exam_ts", "age", "chol", "trestbps", "target"]
    return latest_per_key(current(spark, root).select(*cols), ["patient_id"], ["exam_ts", "exam_id"])


def checked_exams(spark: SparkSession, root: str) -> DataFrame:
    """The current exam set, each exam with the rules it breaks."""
    return Q.with_broken_rules(current(spark, root), _sites(spark, root), _registry(spark, root),
                               P.MEASURES, P.VALID_RANGES)


def write_validation(spark: SparkSession, checked: DataFrame, out_dir: str) -> dict[str, str]:
    """Write violations, clean exams and the quarantine of violating exams below ``out_dir``.

    ``checked`` is read three times, so it should be a written table.
    """
    tables = {"violations": Q.violations(checked), "clean_exams": Q.clean_exams(checked),
              "quarantined_exams": Q.quarantined_exams(checked)}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in tables}


def validate_exams(spark: SparkSession, root: str) -> DataFrame:
    """Every rule violation of every current exam; also writes the clean and quarantined exam tables."""
    checked = materialize(spark, checked_exams(spark, root), "checked_exams")
    paths = write_validation(spark, checked, fresh_dir(spark, "validate_exams"))
    return spark.read.parquet(paths["violations"])


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violations per clinic and rule, with the share of the clinic's exams affected."""
    return Q.violation_summary(checked_exams(spark, root))
