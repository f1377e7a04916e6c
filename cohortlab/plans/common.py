"""Inputs shared by the query plans, and the SQL text of the current exam set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators.curate import current_exams
from cohortlab.sources.tables import read_table

# The current exam set in plain SQL: per exam_id the row with the highest
# revision, then the latest ingested_at. Reference SQL of each query starts
# with ``WITH <this>``.
CURRENT_EXAMS_SQL = """current_exams AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY revision DESC, ingested_at DESC) AS version_rank
    FROM exams
  ) WHERE version_rank = 1
)"""

# Canonical clinic code in SQL: trim, upper case, hyphen after CLN when missing.
SITE_NORM_SQL = ("CASE WHEN upper(trim({c})) LIKE 'CLN%' AND upper(trim({c})) NOT LIKE 'CLN-%' "
                 "THEN 'CLN-' || substr(upper(trim({c})), 4) ELSE upper(trim({c})) END")


def site_norm_sql(col: str) -> str:
    return SITE_NORM_SQL.format(c=col)


def exams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exams")


def current(spark: SparkSession, root: str) -> DataFrame:
    """The current exam set of the exams table below ``root``."""
    return current_exams(exams(spark, root))
