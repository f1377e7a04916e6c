"""Load-time profiling: schema, counts, summary statistics, nulls, code domains, versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import presets as P
from cohortlab.operators import curate as C
from cohortlab.operators import history as H
from cohortlab.operators import profile as R
from cohortlab.plans.common import CURRENT_EXAMS_SQL, current, exams, site_norm_sql
from cohortlab.session import fresh_dir
from cohortlab.sources.tables import read_delimited, register_view, scan_view

EXAM_VIEW = "exams"

_STAT_SQL = {"count": "CAST(count({c}) AS DOUBLE)", "mean": "avg({c})", "stddev": "stddev_samp({c})",
             "min": "CAST(min({c}) AS DOUBLE)", "max": "CAST(max({c}) AS DOUBLE)"}

PROFILE_EXAMS_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{s}' AS summary, " + ", ".join(f"{e.format(c=c)} AS {c}" for c in P.MEASURES)
    + " FROM current_exams" for s, e in _STAT_SQL.items())

DESCRIBE_BY_OUTCOME_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT target, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM current_exams GROUP BY target"
    for c in P.FEATURES)

EXAM_ROW_COUNT_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT (SELECT count(*) FROM exams) AS n_rows, "
                      "count(*) AS n_exams, count(target) AS n_labelled FROM current_exams")

_NUMERIC = set(P.MEASURES) | {"patient_id", "revision"}
MISSING_VALUE_REPORT_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, CAST(count(*) - count({c}) AS BIGINT) AS n_null, "
    + (f"CAST(count_if({c} = 0) AS BIGINT)" if c in _NUMERIC else "CAST(NULL AS BIGINT)")
    + f" AS n_zero, (count(*) - count({c})) / count(*) AS null_share FROM current_exams"
    for c in P.EXAM_COLUMNS[1:])

CODE_DOMAIN_REPORT_SQL = f"WITH {CURRENT_EXAMS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS INTEGER) AS code, count(*) AS n, "
    f"coalesce({c} IN ({', '.join(str(v) for v in codes)}), false) AS documented FROM current_exams GROUP BY {c}"
    for c, codes in P.CODE_DOMAINS.items())

SCAN_EXAM_VIEW_SQL = "SELECT * FROM exams"

# Spark's simple type names for the column types the exams table uses.
EXAM_SCHEMA_REPORT_SQL = (
    "SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name, CASE column_type "
    "WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' "
    "WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'DATE' THEN 'date' END AS data_type, true AS nullable "
    "FROM (DESCRIBE exams)")

CURATE_EXAMS_SQL = (f"WITH {CURRENT_EXAMS_SQL}\nSELECT exam_id, patient_id, site_code, "
                    f"{site_norm_sql('site_code')} AS site_norm, exam_ts, ingested_at, revision, device, "
                    f"{', '.join(P.MEASURES)}, note FROM current_exams")

DEDUPE_EXACT_ROWS_SQL = ("SELECT exam_id, revision, ingested_at, chol, target, note, count(*) AS n_copies "
                         f"FROM exams GROUP BY {', '.join(P.EXAM_COLUMNS)}")

_VERSION_COMPARED = P.MEASURES + ["site_code", "device", "note"]
EXAM_VERSION_REPORT_SQL = (
    "SELECT exam_id, count(*) AS n_rows, count(DISTINCT revision) AS n_revisions, "
    "min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested, "
    f"count(DISTINCT row({', '.join(_VERSION_COMPARED)})) > 1 AS changed "
    "FROM exams GROUP BY exam_id HAVING count(*) >= 2")

_VALUES = ", ".join(c for c in P.EXAM_COLUMNS if c not in ("exam_id", "ingested_at", "revision"))
EXAM_HISTORY_SQL = f"""WITH v AS (
  SELECT *, max(revision) OVER (PARTITION BY exam_id ORDER BY ingested_at) AS highest,
         row_number() OVER (PARTITION BY exam_id, revision, ingested_at) AS copy
  FROM exams)
SELECT exam_id, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY exam_id ORDER BY ingested_at) AS valid_to,
       revision, {_VALUES}
FROM v WHERE copy = 1 AND revision = highest"""

CSV_ROUND_TRIP_SQL = f"WITH {CURRENT_EXAMS_SQL}\nSELECT exam_id, {', '.join(P.MEASURES)} FROM current_exams"


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the current exams' measures as CSV with a header, then load them back by format name.

    Types come back from inference over the data (integers, one decimal
    column); empty fields read back as nulls.
    """
    path = fresh_dir(spark, "exam_measures_csv")
    current(spark, root).select("exam_id", *P.MEASURES).write.option("header", True).csv(path)
    return read_delimited(spark, path, fmt="csv", header=True, sep=",", infer_schema=True)


def profile_exams(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the 13 features and the label."""
    return R.summary(current(spark, root), P.MEASURES)


def describe_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """The same statistics for each feature, split by outcome label."""
    return R.summary_by_group(current(spark, root), "target", P.FEATURES)


def exam_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the exams table with position, type and nullability."""
    return R.schema_report(spark, exams(spark, root))


def exam_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows, distinct exams and labelled current exams, from one aggregation by exam_id."""
    per_exam = exams(spark, root).groupBy("exam_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max_by("target", F.struct("revision", "ingested_at")).alias("current_target"))
    return per_exam.agg(F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("n_rows"),
                        F.count(F.lit(1)).alias("n_exams"),
                        F.count("current_target").alias("n_labelled"))


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and sentinel zeros per column of the current exam set."""
    return R.missing_values(current(spark, root), P.EXAM_COLUMNS[1:])


def code_domain_report(spark: SparkSession, root: str) -> DataFrame:
    """Every value of the coded columns, flagged when outside the documented codes."""
    return R.code_domain(current(spark, root), P.CODE_DOMAINS)


def scan_exam_view(spark: SparkSession, root: str) -> DataFrame:
    """Register the exams table as a view and read it back in full through SQL."""
    register_view(exams(spark, root), EXAM_VIEW)
    return scan_view(spark, EXAM_VIEW)


def curate_exams(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge all deliveries into the curated exams table at ``table`` and return it.

    By default the table is a new one below the work root.
    """
    return C.merge_deliveries(spark, exams(spark, root), table or fresh_dir(spark, "curated_exams"))


def exam_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge all deliveries into the exam history at ``table`` and return it: each version with its period as the current one.

    ``operators.history.versions_at`` gives the exams as a past report saw them. By default the table is a new one below the work root.
    """
    return C.merge_deliveries(spark, exams(spark, root), table or fresh_dir(spark, "exam_history"), H.version_history, H.deliveries_of)


def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct delivered row once, with its number of copies."""
    out = C.dedupe_exact(exams(spark, root))
    return out.select("exam_id", "revision", "ingested_at", "chol", "target", "note", "n_copies")


def exam_version_report(spark: SparkSession, root: str) -> DataFrame:
    """Exams delivered more than once: deliveries, revisions, arrival span, changed values."""
    return C.version_report(exams(spark, root), _VERSION_COMPARED)
