"""Correlations, drift and approximate per-clinic statistics over the current exam set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.functions.keys import month_start, normalise_site, utc_year
from cohortlab.operators import stats as T
from cohortlab.plans.common import CURRENT_EXAMS_SQL, current
from cohortlab.session import materialize

FEATURE_CORRELATIONS_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS x_col, '{b}' AS y_col, count_if({a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count_if({a} IS NOT NULL AND {b} IS NOT NULL) >= 2 AND var_samp(CASE WHEN {b} IS NOT NULL "
    f"THEN {a} END) > 0 AND var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 THEN corr({a}, {b}) END AS corr "
    "FROM current_exams"
    for i, a in enumerate(P.MEASURES) for b in P.MEASURES[i + 1:])


def _psi_sql(bins: int = 10) -> str:
    parts = []
    for c in P.FEATURES:
        parts.append(
            f"SELECT '{c}' AS feature, side, CASE WHEN x < mn THEN 0 WHEN x > mx THEN {bins - 1} WHEN mx = mn THEN 0 "
            f"ELSE CAST(least(floor((x - mn) * {bins} / (mx - mn)), {bins - 1}) AS INTEGER) END AS bin "
            f"FROM (SELECT side, CAST({c} AS DOUBLE) AS x, "
            f"min(CASE WHEN side = 'base' THEN CAST({c} AS DOUBLE) END) OVER () AS mn, "
            f"max(CASE WHEN side = 'base' THEN CAST({c} AS DOUBLE) END) OVER () AS mx FROM sides) v "
            f"WHERE x IS NOT NULL AND mn IS NOT NULL")
    return (
        f"WITH {CURRENT_EXAMS_SQL}, sides AS (SELECT *, CASE year(exam_ts) WHEN 2023 THEN 'base' "
        "WHEN 2025 THEN 'current' END AS side FROM current_exams WHERE year(exam_ts) IN (2023, 2025)), "
        "binned AS (" + " UNION ALL ".join(parts) + "), "
        "totals AS (SELECT feature, count_if(side = 'base') AS n_base, count_if(side = 'current') AS n_current "
        "FROM binned GROUP BY feature HAVING count_if(side = 'base') > 0 AND count_if(side = 'current') > 0), "
        "counts AS (SELECT feature, bin, count_if(side = 'base') AS nb, count_if(side = 'current') AS nc "
        "FROM binned GROUP BY feature, bin), "
        f"grid AS (SELECT t.*, unnest(range({bins})) AS bin FROM totals t), "
        "shares AS (SELECT g.feature, g.n_base, g.n_current, greatest(coalesce(c.nb, 0) / g.n_base, 0.0001) AS b, "
        "greatest(coalesce(c.nc, 0) / g.n_current, 0.0001) AS c FROM grid g LEFT JOIN counts c "
        "ON c.feature = g.feature AND c.bin = g.bin)\n"
        "SELECT feature, CAST(n_base AS BIGINT) AS n_base, CAST(n_current AS BIGINT) AS n_current, "
        "sum((c - b) * ln(c / b)) AS psi FROM shares GROUP BY feature, n_base, n_current")


FEATURE_DRIFT_PSI_SQL = _psi_sql()


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of the 13 features and the label."""
    return T.pairwise_correlations(current(spark, root).select(*P.MEASURES), P.MEASURES)


def feature_drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of each feature, exams of 2023 against exams of 2025."""
    year = utc_year("exam_ts")
    side = F.when(year == 2023, F.lit("base")).when(year == 2025, F.lit("current"))
    df = current(spark, root).filter(year.isin(2023, 2025))
    counts = materialize(spark, T.side_value_counts(df, P.FEATURES, side), "drift_value_counts")
    return T.population_stability(counts, P.FEATURES, bins=10)


def approx_measure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of cholesterol, blood pressure and heart rate per clinic."""
    return T.approx_quantiles(current(spark, root), normalise_site("site_code"),
                              ["chol", "trestbps", "thalach"], [0.5, 0.9])


def approx_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients examined per clinic and month, with exact exam counts."""
    return T.approx_distinct(current(spark, root),
                             [normalise_site("site_code").alias("site"), month_start("exam_ts").alias("month")],
                             "patient_id")
