"""Exploration queries over the current exam set: frequencies, outcome cross-tabs, age bands.

Each function takes ``(spark, root)``, where ``root`` holds the tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab import presets as P
from cohortlab.operators import explore
from cohortlab.plans.common import CURRENT_EXAMS_SQL, current


def _case_sql(col: str, preset: tuple) -> str:
    codebook, default = preset
    branches = " ".join(f"WHEN {col} = {code} THEN '{label}'" for code, label in codebook.items())
    return f"CASE {branches} ELSE '{default}' END"


def _band_sql(col: str, preset: tuple) -> str:
    bands, default = preset
    branches = " ".join(f"WHEN {col} >= {lo} AND {col} < {hi} THEN '{label}'" for lo, hi, label in bands)
    return f"CASE {branches} ELSE '{default}' END"


def _freq_sql(col: str, preset: tuple | None) -> str:
    label = f", {_case_sql(col, preset)} AS label" if preset else ""
    return (f"WITH {CURRENT_EXAMS_SQL}\nSELECT {col}{label}, count({col}) AS n "
            f"FROM current_exams GROUP BY {col}")


def _outcome_sql(col: str, preset: tuple | None) -> str:
    label = f", {_case_sql(col, preset)} AS label" if preset else ""
    return (f"WITH {CURRENT_EXAMS_SQL}\nSELECT {col}, target{label}, "
            f"{_case_sql('target', P.OUTCOME)} AS outcome, count({col}) AS n, count(target) AS n_outcome "
            f"FROM current_exams GROUP BY {col}, target")


FREQ_SEX_SQL = _freq_sql("sex", P.SEX_MALE_FIRST)
FREQ_CP_SQL = _freq_sql("cp", P.CHEST_PAIN)
FREQ_FBS_SQL = _freq_sql("fbs", P.FASTING_SUGAR)
FREQ_RESTECG_SQL = _freq_sql("restecg", P.RESTING_ECG)
FREQ_EXANG_SQL = _freq_sql("exang", P.EXERCISE_ANGINA)
FREQ_SLOPE_SQL = _freq_sql("slope", P.ST_SLOPE)
FREQ_CA_SQL = _freq_sql("ca", None)
FREQ_THAL_SQL = _freq_sql("thal", None)
FREQ_AGE_SQL = _freq_sql("age", None)

OUTCOME_BY_SEX_SQL = _outcome_sql("sex", P.SEX_FEMALE_FIRST)
OUTCOME_BY_CP_SQL = _outcome_sql("cp", P.CHEST_PAIN)
OUTCOME_BY_FBS_SQL = _outcome_sql("fbs", P.FASTING_SUGAR)
OUTCOME_BY_RESTECG_SQL = _outcome_sql("restecg", P.RESTING_ECG)
OUTCOME_BY_EXANG_SQL = _outcome_sql("exang", P.EXERCISE_ANGINA)
OUTCOME_BY_SLOPE_SQL = _outcome_sql("slope", P.ST_SLOPE)
OUTCOME_BY_CA_SQL = _outcome_sql("ca", None)
OUTCOME_BY_THAL_SQL = _outcome_sql("thal", None)
OUTCOME_BY_AGE_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT age, target, count(age) AS n, count(target) AS n_outcome "
                      "FROM current_exams GROUP BY age, target")

AGE_BAND_PER_AGE_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT age, {_band_sql('age', P.AGE_BANDS)} AS age_band, "
                        "count(age) AS n FROM current_exams GROUP BY age")
AGE_BAND_TOTALS_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT {_band_sql('age', P.AGE_BANDS)} AS age_band, "
                       "count(age) AS n FROM current_exams GROUP BY 1")
AGE_BAND_BY_SEX_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT {_band_sql('age', P.AGE_BANDS)} AS age_band, "
                       f"{_case_sql('sex', P.SEX_MALE_FIRST)} AS sex_label, count(*) AS n "
                       "FROM current_exams GROUP BY 1, 2")

DISEASE_RATE_BY_BAND_SEX_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}\nSELECT {_band_sql('age', P.AGE_BANDS)} AS age_band, "
    f"{_case_sql('sex', P.SEX_MALE_FIRST)} AS sex_label, count(*) AS n_exams, count(target) AS n_labelled, "
    "count_if(target = 1) / nullif(count(target), 0) AS disease_rate FROM current_exams GROUP BY 1, 2")

_ONE_SCAN_FREQ_COLS = P.CODED + ["age", "target"]
_ONE_SCAN_XTAB_COLS = P.CODED + ["age"]

FREQUENCY_ONE_SCAN_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS INTEGER) AS code, count({c}) AS n FROM current_exams GROUP BY {c}"
    for c in _ONE_SCAN_FREQ_COLS)
CROSSTAB_ONE_SCAN_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS INTEGER) AS code, target, count({c}) AS n, "
    f"count(target) AS n_outcome FROM current_exams GROUP BY {c}, target"
    for c in _ONE_SCAN_XTAB_COLS)


def freq_sex(spark: SparkSession, root: str) -> DataFrame:
    """Exams per sex code, labelled Male for 1 and Female otherwise."""
    return explore.frequency(current(spark, root), "sex", P.SEX_MALE_FIRST)


def freq_cp(spark: SparkSession, root: str) -> DataFrame:
    """Exams per chest-pain type with its label."""
    return explore.frequency(current(spark, root), "cp", P.CHEST_PAIN)


def freq_fbs(spark: SparkSession, root: str) -> DataFrame:
    """Exams per fasting blood sugar flag with its label."""
    return explore.frequency(current(spark, root), "fbs", P.FASTING_SUGAR)


def freq_restecg(spark: SparkSession, root: str) -> DataFrame:
    """Exams per resting ECG class with its label."""
    return explore.frequency(current(spark, root), "restecg", P.RESTING_ECG)


def freq_exang(spark: SparkSession, root: str) -> DataFrame:
    """Exams per exercise-induced angina flag with its label."""
    return explore.frequency(current(spark, root), "exang", P.EXERCISE_ANGINA)


def freq_slope(spark: SparkSession, root: str) -> DataFrame:
    """Exams per peak ST slope with its label."""
    return explore.frequency(current(spark, root), "slope", P.ST_SLOPE)


def freq_ca(spark: SparkSession, root: str) -> DataFrame:
    """Exams per number of major vessels, in code order."""
    return explore.frequency(current(spark, root), "ca", order="code")


def freq_thal(spark: SparkSession, root: str) -> DataFrame:
    """Exams per thalassemia code, in code order."""
    return explore.frequency(current(spark, root), "thal", order="code")


def freq_age(spark: SparkSession, root: str) -> DataFrame:
    """Exams per exact age, in age order."""
    return explore.frequency(current(spark, root), "age", order="code")


def outcome_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Sex by outcome; here sex 0 is Female and every other code Male."""
    return explore.by_outcome(current(spark, root), "sex", codebook=P.SEX_FEMALE_FIRST,
                              outcome_codebook=P.OUTCOME)


def outcome_by_cp(spark: SparkSession, root: str) -> DataFrame:
    """Chest-pain type by outcome, in code order."""
    return explore.by_outcome(current(spark, root), "cp", codebook=P.CHEST_PAIN,
                              outcome_codebook=P.OUTCOME, order="code")


def outcome_by_fbs(spark: SparkSession, root: str) -> DataFrame:
    """Fasting blood sugar flag by outcome, in code order."""
    return explore.by_outcome(current(spark, root), "fbs", codebook=P.FASTING_SUGAR,
                              outcome_codebook=P.OUTCOME, order="code")


def outcome_by_restecg(spark: SparkSession, root: str) -> DataFrame:
    """Resting ECG class by outcome, in code order."""
    return explore.by_outcome(current(spark, root), "restecg", codebook=P.RESTING_ECG,
                              outcome_codebook=P.OUTCOME, order="code")


def outcome_by_exang(spark: SparkSession, root: str) -> DataFrame:
    """Exercise-induced angina by outcome, in code order."""
    return explore.by_outcome(current(spark, root), "exang", codebook=P.EXERCISE_ANGINA,
                              outcome_codebook=P.OUTCOME, order="code")


def outcome_by_slope(spark: SparkSession, root: str) -> DataFrame:
    """Peak ST slope by outcome, ordered by label (Downsloping, Flat, Upsloping)."""
    return explore.by_outcome(current(spark, root), "slope", codebook=P.ST_SLOPE,
                              outcome_codebook=P.OUTCOME, order="label")


def outcome_by_ca(spark: SparkSession, root: str) -> DataFrame:
    """Number of major vessels by outcome, in code order."""
    return explore.by_outcome(current(spark, root), "ca", outcome_codebook=P.OUTCOME, order="code")


def outcome_by_thal(spark: SparkSession, root: str) -> DataFrame:
    """Thalassemia code by outcome, in code order."""
    return explore.by_outcome(current(spark, root), "thal", outcome_codebook=P.OUTCOME, order="code")


def outcome_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Exact age by raw outcome code."""
    return explore.by_outcome(current(spark, root), "age")


def age_band_per_age(spark: SparkSession, root: str) -> DataFrame:
    """Exams per exact age, each row labelled with the age's band."""
    return explore.band_per_value(current(spark, root), "age", P.AGE_BANDS)


def age_band_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exams per age band."""
    return explore.band_totals(current(spark, root), "age", P.AGE_BANDS)


def age_band_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Exams per age band and sex label."""
    return explore.band_by_label(current(spark, root), "age", P.AGE_BANDS, "sex", P.SEX_MALE_FIRST)


def frequency_one_scan(spark: SparkSession, root: str) -> DataFrame:
    """All code frequencies of the coded columns, age and the label from one scan."""
    return explore.frequency_long(current(spark, root), _ONE_SCAN_FREQ_COLS)


def crosstab_one_scan(spark: SparkSession, root: str) -> DataFrame:
    """All outcome cross-tabs of the coded columns and age from one scan."""
    return explore.crosstab_long(current(spark, root), _ONE_SCAN_XTAB_COLS)


def disease_rate_by_band_sex(spark: SparkSession, root: str) -> DataFrame:
    """Disease rate among labelled current exams per age band and sex label."""
    return explore.outcome_rate_by_band_and_label(current(spark, root), "age", P.AGE_BANDS, "sex",
                                                  P.SEX_MALE_FIRST)
