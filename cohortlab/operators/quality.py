"""Data-quality checks of exams against sites, the patient registry and domain rules.

Large tables meet only through shuffle joins on their keys (adaptive execution
splits a skewed key's partition); the fixed clinic list is broadcast after a
bounded row count. Aggregates are computed before joining whenever the join
only annotates per-group results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.joins import bounded_broadcast
from cohortlab.functions.keys import month_start, normalise_site, safe_ratio, utc_date

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def known_sites(sites: DataFrame) -> DataFrame:
    """Distinct canonical site codes, marked for broadcast once their count is checked."""
    return bounded_broadcast(sites.select(F.col("site_code").alias("_known_site")).distinct())


def registered_patients(registry: DataFrame) -> DataFrame:
    return registry.select(F.col("patient_id").alias("_reg_patient")).distinct()


def with_reference_flags(exams: DataFrame, sites: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``site_norm``, ``missing_site`` (null or unknown code) and ``missing_patient``."""
    df = exams.withColumn("site_norm", normalise_site("site_code"))
    df = df.join(known_sites(sites), F.col("site_norm") == F.col("_known_site"), "left") \
           .withColumn("missing_site", F.col("_known_site").isNull()).drop("_known_site")
    df = df.join(registered_patients(registry), F.col("patient_id") == F.col("_reg_patient"), "left")
    return df.withColumn("missing_patient", F.col("_reg_patient").isNull()).drop("_reg_patient")


def orphans(exams: DataFrame, sites: DataFrame, registry: DataFrame) -> DataFrame:
    """Exams whose patient is not registered or whose clinic code matches no site."""
    flagged = with_reference_flags(exams, sites, registry)
    return flagged.filter(F.col("missing_patient") | F.col("missing_site")) \
        .select("exam_id", "patient_id", "site_norm", "missing_patient", "missing_site")


def _as_text(c: Column) -> Column:
    """The value as decimal text; where a plain cast gives an exponent, it is written out."""
    text = c.cast("string")
    plain = F.regexp_replace(c.try_cast("decimal(38,12)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def _broken_value_rules(columns: list[str], ranges: Mapping[str, tuple]) -> Column:
    checks = []
    for c in columns:
        v = F.col(c)
        checks.append(F.when(v.isNull(), F.struct(F.lit(f"null_{c}").alias("rule"),
                                                  F.lit(None).cast("string").alias("value_text"))))
        lo, hi = ranges[c]
        checks.append(F.when(v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))),
                             F.struct(F.lit(f"range_{c}").alias("rule"), _as_text(v).alias("value_text"))))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _broken_reference_rules() -> Column:
    site = F.when(F.col("missing_site"), F.struct(F.lit("unknown_site").alias("rule"), F.col("site_norm").alias("value_text")))
    patient = F.when(F.col("missing_patient"), F.struct(F.lit("unknown_patient").alias("rule"),
                                                        _as_text(F.col("patient_id")).alias("value_text")))
    return F.filter(F.array(site, patient), lambda x: x.isNotNull())


def with_broken_rules(exams: DataFrame, sites: DataFrame, registry: DataFrame,
                      columns: list[str], ranges: Mapping[str, tuple]) -> DataFrame:
    """Every exam with ``site_norm`` and ``broken``, the array of (rule, value_text) it violates.

    Rules: ``null_<col>``, ``range_<col>`` (outside the inclusive range),
    ``unknown_site`` and ``unknown_patient``. Violations, clean exams and the
    quarantine are all read off this one table. Values are checked before the exams
    move to their patients, so readers that need no values move none.
    """
    checked = exams.withColumn("_broken_values", _broken_value_rules(columns, ranges))
    flagged = with_reference_flags(checked, sites, registry)
    return flagged.withColumn("broken", F.concat("_broken_values", _broken_reference_rules())) \
        .drop("_broken_values", "missing_site", "missing_patient")


def violations(checked: DataFrame) -> DataFrame:
    """One row ``(exam_id, rule, value_text)`` per rule an exam breaks."""
    return checked.select("exam_id", F.inline("broken"))


def clean_exams(checked: DataFrame) -> DataFrame:
    """Exams that break no rule."""
    return checked.filter(F.size("broken") == 0).drop("broken")


def quarantined_exams(checked: DataFrame) -> DataFrame:
    """Exams that break a rule, with the sorted list of their rules."""
    rules = F.array_sort(F.transform("broken", lambda b: b["rule"]))
    return checked.filter(F.size("broken") > 0).withColumn("rules", rules).drop("broken")


def violation_summary(checked: DataFrame) -> DataFrame:
    """Per (site, rule): exams breaking it, all exams at the site and the share affected, in one pass.

    Every exam contributes one row per broken rule plus one site-total row
    (rule null); a single aggregation counts both, and a window over the few
    counts of each site puts its total beside them.
    """
    tagged = F.concat(F.array(F.lit(None).cast("string")), F.transform("broken", lambda b: b["rule"]))
    counts = checked.select("site_norm", F.explode(tagged).alias("rule")) \
        .groupBy(F.col("site_norm").alias("site"), "rule").agg(F.count(F.lit(1)).alias("n"))
    total = F.max(F.when(F.col("rule").isNull(), F.col("n"))).over(Window.partitionBy("site"))
    return counts.withColumn("n_exams", total).filter(F.col("rule").isNotNull()).select(
        "site", "rule", F.col("n").alias("n_violations"), "n_exams",
        safe_ratio(F.col("n"), F.col("n_exams")).alias("share"))


def site_rates(exams: DataFrame, sites: DataFrame, outcome: str = "target") -> DataFrame:
    """Per clinic: current exams, labelled exams and disease rate (clinics without exams get zeros)."""
    per_site = exams.groupBy(normalise_site("site_code").alias("site")).agg(
        F.count(F.lit(1)).alias("n_exams"), F.count(outcome).alias("n_labelled"),
        F.count_if(F.col(outcome) == 1).alias("n_pos"))
    return sites.select("site_code", "region").join(
        per_site, F.col("site_code") == F.col("site"), "left").select(
        "site_code", "region", F.coalesce("n_exams", F.lit(0)).cast("bigint").alias("n_exams"),
        F.coalesce("n_labelled", F.lit(0)).cast("bigint").alias("n_labelled"),
        safe_ratio(F.col("n_pos"), F.col("n_labelled")).alias("disease_rate"))


def delay_micros(later: str, earlier: str) -> Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def late_arrivals(exams: DataFrame, days: int = 5) -> DataFrame:
    """Per (site, exam month): deliveries, deliveries more than ``days`` late, largest delay in hours."""
    delay = delay_micros("ingested_at", "exam_ts")
    return exams.groupBy(normalise_site("site_code").alias("site"),
                         month_start("exam_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(days * MICROS_PER_DAY)).alias("n_late"),
        (F.max(delay).cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"))


def registered_sex_code(col: Column, mapping: Mapping[str, int]) -> Column:
    """Registry sex text -> 1/0 code after trim and lower case; anything else null (unknown)."""
    key = F.lower(F.trim(col))
    expr = None
    for text, code in mapping.items():
        expr = F.when(key == text, F.lit(code)) if expr is None else expr.when(key == text, F.lit(code))
    return expr.otherwise(F.lit(None).cast("int"))


def sex_mismatches(exams: DataFrame, registry: DataFrame, mapping: Mapping[str, int]) -> DataFrame:
    """Exams with sex 0/1 that contradicts the patient's known registered sex."""
    reg = registry.select(F.col("patient_id").alias("_pid"), F.col("sex").alias("reg_sex")) \
        .withColumn("_reg_code", registered_sex_code(F.col("reg_sex"), mapping)) \
        .filter(F.col("_reg_code").isNotNull())
    ex = exams.filter(F.col("sex").isin(0, 1)).select("exam_id", "patient_id", F.col("sex").alias("exam_sex"))
    return ex.join(reg, F.col("patient_id") == F.col("_pid")) \
        .filter(F.col("exam_sex") != F.col("_reg_code")) \
        .select("exam_id", "patient_id", "exam_sex", "reg_sex")


def full_years(born: Column, on: Column) -> Column:
    """Completed years from ``born`` to ``on`` (both dates); the birthday itself counts."""
    before_birthday = (F.month(on) < F.month(born)) | \
        ((F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_mismatches(exams: DataFrame, registry: DataFrame, tolerance: int = 1) -> DataFrame:
    """Exams whose recorded age differs by more than ``tolerance`` from the birth-date age."""
    reg = registry.filter(F.col("birth_date").isNotNull()) \
        .select(F.col("patient_id").alias("_pid"), "birth_date")
    ex = exams.filter(F.col("age").isNotNull()).select("exam_id", "patient_id", "age", "exam_ts")
    joined = ex.join(reg, F.col("patient_id") == F.col("_pid")) \
        .withColumn("implied_age", full_years(F.col("birth_date"), utc_date("exam_ts")))
    return joined.withColumn("diff", (F.col("age") - F.col("implied_age")).cast("int")) \
        .filter(F.abs("diff") > tolerance) \
        .select("exam_id", "patient_id", "age", "implied_age", "diff")


def patient_summary(exams: DataFrame, registry: DataFrame, outcome: str = "target") -> DataFrame:
    """Per patient in the exams or the registry: exam count, span, clinics, any disease, registered."""
    per_patient = exams.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_exams"), F.min("exam_ts").alias("first_exam"),
        F.max("exam_ts").alias("last_exam"),
        F.count_distinct(normalise_site("site_code")).alias("n_sites"),
        F.max(F.col(outcome) == 1).alias("ever_disease"))
    reg = registry.select(F.col("patient_id").alias("_pid")).distinct()
    joined = per_patient.join(reg, F.col("patient_id") == F.col("_pid"), "full_outer")
    return joined.select(
        F.coalesce("patient_id", "_pid").alias("patient_id"),
        F.coalesce("n_exams", F.lit(0)).cast("bigint").alias("n_exams"),
        "first_exam", "last_exam",
        F.coalesce("n_sites", F.lit(0)).cast("bigint").alias("n_sites"),
        "ever_disease", F.col("_pid").isNotNull().alias("registered"))
