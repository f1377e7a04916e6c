"""Chart data and row-level views over the current exam set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions.labels import band_preset, decode_preset
from cohortlab.operators import distributions as D
from cohortlab.operators.curate import current_exams
from cohortlab.plans.common import CURRENT_EXAMS_SQL, current, exams
from cohortlab.plans.exploration import _band_sql, _case_sql
from cohortlab.session import materialize


def _hist_sql(col: str, bins: int, name: bool = False) -> str:
    label = f"'{col}' AS column_name, " if name else ""
    return (f"SELECT {label}bin, mn + bin * ((mx - mn) / {bins}) AS lo, "
            f"mn + (bin + 1) * ((mx - mn) / {bins}) AS hi, count(*) AS n FROM ("
            f"SELECT CASE WHEN mx = mn THEN 0 ELSE CAST(least(floor((x - mn) * {bins} / (mx - mn)), {bins - 1}) "
            f"AS INTEGER) END AS bin, mn, mx FROM "
            f"(SELECT CAST({col} AS DOUBLE) AS x, min(CAST({col} AS DOUBLE)) OVER () AS mn, "
            f"max(CAST({col} AS DOUBLE)) OVER () AS mx FROM current_exams) v WHERE x IS NOT NULL"
            f") b GROUP BY bin, mn, mx")


HIST_AGE_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + _hist_sql("age", 10)
HIST_TRESTBPS_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + _hist_sql("trestbps", 10)
HIST_CHOL_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + _hist_sql("chol", 10)
HIST_THALACH_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + _hist_sql("thalach", 10)
HIST_OLDPEAK_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + _hist_sql("oldpeak", 10)
HIST_TARGET_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + _hist_sql("target", 2)
HISTOGRAMS_ONE_SCAN_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + "\nUNION ALL\n".join(
    _hist_sql(c, b, name=True) for c, b in P.HISTOGRAMS)

AGE_VS_TRESTBPS_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT age, trestbps, count(*) AS n FROM current_exams "
                       "WHERE age IS NOT NULL AND trestbps IS NOT NULL GROUP BY age, trestbps")


def _pair_grid_sql(cols: list[str], bins: int) -> str:
    binned = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN mx_{c} = mn_{c} THEN 0 ELSE CAST(least(floor((CAST({c} AS DOUBLE) "
        f"- mn_{c}) * {bins} / (mx_{c} - mn_{c})), {bins - 1}) AS INTEGER) END AS b_{c}" for c in cols)
    ranges = ", ".join(f"min(CAST({c} AS DOUBLE)) OVER () AS mn_{c}, max(CAST({c} AS DOUBLE)) OVER () AS mx_{c}"
                       for c in cols)
    cells = "\nUNION ALL\n".join(
        f"SELECT '{a}' AS x_col, '{b}' AS y_col, b_{a} AS x_bin, b_{b} AS y_bin, count(*) AS n FROM binned "
        f"WHERE b_{a} IS NOT NULL AND b_{b} IS NOT NULL GROUP BY b_{a}, b_{b}"
        for i, a in enumerate(cols) for b in cols[i + 1:])
    return (f"WITH {CURRENT_EXAMS_SQL}, r AS (SELECT *, {ranges} FROM current_exams), "
            f"binned AS (SELECT {binned} FROM r)\n{cells}")


PAIR_GRID_SQL = _pair_grid_sql(P.MEASURES, 10)

AGE_VS_THALACH_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT age, count(*) AS n, avg(thalach) AS thalach_mean, "
                      "min(thalach) AS thalach_min, max(thalach) AS thalach_max FROM current_exams "
                      "WHERE age IS NOT NULL GROUP BY age")
AGE_THALACH_SORTED_SQL = f"WITH {CURRENT_EXAMS_SQL}\nSELECT age, thalach FROM current_exams"
SELECT_COLUMNS_SQL = f"WITH {CURRENT_EXAMS_SQL}\nSELECT age, trestbps FROM current_exams"
PREVIEW_EXAMS_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT exam_id, {', '.join(P.MEASURES)} FROM current_exams "
                     "ORDER BY exam_id LIMIT 20")
DECODE_EXAM_CODES_SQL = (
    f"WITH {CURRENT_EXAMS_SQL}\nSELECT exam_id, {_case_sql('sex', P.SEX_MALE_FIRST)} AS sex_label, "
    f"{_case_sql('cp', P.CHEST_PAIN)} AS cp_label, {_case_sql('fbs', P.FASTING_SUGAR)} AS fbs_label, "
    f"{_case_sql('restecg', P.RESTING_ECG)} AS restecg_label, "
    f"{_case_sql('exang', P.EXERCISE_ANGINA)} AS exang_label, {_case_sql('slope', P.ST_SLOPE)} AS slope_label, "
    f"{_case_sql('target', P.OUTCOME)} AS outcome FROM current_exams")
AGE_BAND_SEX_ROWS_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT exam_id, {_band_sql('age', P.AGE_BANDS)} AS age_band, "
                         f"{_case_sql('sex', P.SEX_MALE_FIRST)} AS sex_label FROM current_exams")


def _histograms(spark: SparkSession, root: str, specs: list[tuple[str, int]]) -> DataFrame:
    counts = materialize(spark, D.value_counts(current(spark, root), [c for c, _ in specs]), "value_counts")
    return D.histograms_from_counts(counts, specs)


def _hist(spark: SparkSession, root: str, col: str, bins: int) -> DataFrame:
    return _histograms(spark, root, [(col, bins)]).drop("column_name")


def hist_age(spark: SparkSession, root: str) -> DataFrame:
    """Age in 10 equal-width bins."""
    return _hist(spark, root, "age", 10)


def hist_trestbps(spark: SparkSession, root: str) -> DataFrame:
    """Resting blood pressure in 10 equal-width bins."""
    return _hist(spark, root, "trestbps", 10)


def hist_chol(spark: SparkSession, root: str) -> DataFrame:
    """Cholesterol in 10 equal-width bins."""
    return _hist(spark, root, "chol", 10)


def hist_thalach(spark: SparkSession, root: str) -> DataFrame:
    """Maximum heart rate in 10 equal-width bins."""
    return _hist(spark, root, "thalach", 10)


def hist_oldpeak(spark: SparkSession, root: str) -> DataFrame:
    """ST depression in 10 equal-width bins."""
    return _hist(spark, root, "oldpeak", 10)


def hist_target(spark: SparkSession, root: str) -> DataFrame:
    """Class balance of the outcome label in 2 bins."""
    return _hist(spark, root, "target", 2)


def histograms_one_scan(spark: SparkSession, root: str) -> DataFrame:
    """The six histograms in one long result: one range pass, one binning pass."""
    return _histograms(spark, root, P.HISTOGRAMS)


def age_vs_trestbps(spark: SparkSession, root: str) -> DataFrame:
    """Weighted scatter points of age against resting blood pressure."""
    return D.scatter(current(spark, root), "age", "trestbps")


def pair_grid(spark: SparkSession, root: str) -> DataFrame:
    """Binned joint counts for every pair of the 14 measure columns (a scatter matrix)."""
    values = materialize(spark, current(spark, root).select(*P.MEASURES), "pair_grid_values")
    return D.pair_grid(values, P.MEASURES, 10)


def age_vs_thalach(spark: SparkSession, root: str) -> DataFrame:
    """Maximum heart rate along age: count, mean, min and max per exact age."""
    return D.trend(current(spark, root), "age", "thalach")


def age_thalach_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Every current exam's (age, thalach), sorted by age with null ages first."""
    return current(spark, root).select("age", "thalach").orderBy(F.col("age").asc_nulls_first())


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """Age and resting blood pressure of every current exam."""
    return current(spark, root).select("age", "trestbps")


def preview_exams(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable preview: the 20 current exams with the smallest exam_id."""
    # Each task passes on its own 20 lowest exams only; a plain distinct would shuffle every exam_id.
    place = F.dense_rank().over(Window.orderBy("exam_id"))
    first = exams(spark, root).select("exam_id", "revision", "ingested_at", *P.MEASURES).withColumn("_place", place).filter(F.col("_place") <= 20)
    return current_exams(first).select("exam_id", *P.MEASURES).orderBy("exam_id")


def decode_exam_codes(spark: SparkSession, root: str) -> DataFrame:
    """Readable labels for the coded columns of every current exam."""
    return current(spark, root).select(
        "exam_id",
        decode_preset("sex", P.SEX_MALE_FIRST).alias("sex_label"),
        decode_preset("cp", P.CHEST_PAIN).alias("cp_label"),
        decode_preset("fbs", P.FASTING_SUGAR).alias("fbs_label"),
        decode_preset("restecg", P.RESTING_ECG).alias("restecg_label"),
        decode_preset("exang", P.EXERCISE_ANGINA).alias("exang_label"),
        decode_preset("slope", P.ST_SLOPE).alias("slope_label"),
        decode_preset("target", P.OUTCOME).alias("outcome"))


def age_band_sex_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each current exam with its age band and sex label, not aggregated."""
    return current(spark, root).select(
        "exam_id", band_preset("age", P.AGE_BANDS).alias("age_band"),
        decode_preset("sex", P.SEX_MALE_FIRST).alias("sex_label"))
