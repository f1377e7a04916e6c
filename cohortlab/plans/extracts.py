"""Loading landed CSV extract lines into a typed exam-measurement table with a quarantine."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortlab import presets as P
from cohortlab.session import fresh_dir, materialize, spread
from cohortlab.sources import extracts as X
from cohortlab.sources.tables import read_table

DECIMAL_COLUMNS = ["oldpeak"]
LINE_KEY = ["file_name", "line_no"]


def _list_sql(items) -> str:
    return "[" + ", ".join(f"'{c}'" for c in items) + "]"


def _value_sql(c: str) -> str:
    return f"trim(fields[list_position(names, '{c}')])"


def _ok_sql(c: str) -> str:
    v = _value_sql(c)
    if c in DECIMAL_COLUMNS:
        return f"coalesce(regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?'), false)"
    return f"coalesce(regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS INTEGER) IS NOT NULL, false)"


# The loader's rules restated in plain SQL: clean, parse the file's header,
# classify every line, type accepted values by header position.
CLASSIFIED_LINES_SQL = (
    "c AS (SELECT file_name, line_no, line, "
    "CASE WHEN ends_with(b, chr(13)) THEN left(b, length(b) - 1) ELSE b END AS clean FROM ("
    "SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS b "
    "FROM exam_csv_lines)), "
    "h AS (SELECT file_name, list_transform(string_split(clean, ','), lambda x: lower(trim(x))) AS names, "
    f"len(string_split(clean, ',')) = 14 AND list_sort(list_transform(string_split(clean, ','), "
    f"lambda x: lower(trim(x)))) = {_list_sql(sorted(P.MEASURES))} AS header_ok, "
    "starts_with(line, chr(65279)) AS has_bom, ends_with(line, chr(13)) AS crlf FROM c WHERE line_no = 1), "
    "j AS (SELECT c.*, string_split(c.clean, ',') AS fields, coalesce(h.header_ok, false) AS ok, h.names, "
    "h.has_bom, h.crlf, (trim(c.clean) = '' OR starts_with(trim(c.clean), '#') OR "
    f"(len(string_split(c.clean, ',')) = 14 AND list_sort(list_transform(string_split(c.clean, ','), "
    f"lambda x: lower(trim(x)))) = {_list_sql(sorted(P.MEASURES))})) AS skip "
    "FROM c LEFT JOIN h ON c.file_name = h.file_name), "
    "classified AS (SELECT j.*, CASE WHEN NOT ok THEN 'rejected' WHEN line_no = 1 THEN 'header' "
    "WHEN skip THEN 'skipped' WHEN len(fields) <> 14 THEN 'rejected' "
    f"WHEN NOT ({' AND '.join(_ok_sql(c) for c in P.MEASURES)}) THEN 'rejected' ELSE 'accepted' END AS status, "
    "CASE WHEN NOT ok THEN 'bad_header' WHEN line_no = 1 OR skip THEN NULL WHEN len(fields) <> 14 "
    f"THEN 'field_count' WHEN NOT ({' AND '.join(_ok_sql(c) for c in P.MEASURES)}) THEN 'bad_value' END AS reason "
    "FROM j)")

INGEST_EXAM_EXTRACTS_SQL = (
    f"WITH {CLASSIFIED_LINES_SQL}\nSELECT file_name, line_no, "
    + ", ".join(f"CAST({_value_sql(c)} AS {'DOUBLE' if c in DECIMAL_COLUMNS else 'INTEGER'}) AS {c}"
                for c in P.MEASURES)
    + " FROM classified WHERE status = 'accepted'")

CSV_LINE_REJECTS_SQL = (f"WITH {CLASSIFIED_LINES_SQL}\nSELECT file_name, line_no, reason, line FROM classified "
                        "WHERE status = 'rejected'")

CSV_FILE_SUMMARY_SQL = (
    f"WITH {CLASSIFIED_LINES_SQL}\nSELECT file_name, upper(regexp_extract(file_name, '^landing/([^/]+)/', 1)) AS site, "
    "count(*) AS n_lines, count_if(status = 'accepted') AS n_accepted, count_if(status = 'skipped') AS n_skipped, "
    "count_if(status = 'rejected') AS n_rejected, bool_or(ok) AS header_ok, coalesce(bool_or(has_bom), false) "
    "AS has_bom, coalesce(bool_or(crlf), false) AS crlf FROM classified GROUP BY file_name")


def _infer_sql() -> str:
    parts = []
    for i, c in enumerate(P.MEASURES):
        v = _value_sql(c)
        parts.append(
            f"SELECT {i + 1} AS position, '{c}' AS column_name, CASE WHEN count_if({v} <> '') = 0 THEN 'STRING' "
            f"WHEN count_if({v} <> '' AND NOT (regexp_full_match({v}, '[+-]?[0-9]+') AND "
            f"TRY_CAST({v} AS INTEGER) IS NOT NULL)) = 0 THEN 'INT' "
            f"WHEN count_if({v} <> '' AND NOT (regexp_full_match({v}, '[+-]?[0-9]+') AND "
            f"TRY_CAST({v} AS BIGINT) IS NOT NULL)) = 0 THEN 'BIGINT' "
            f"WHEN count_if({v} <> '' AND NOT regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?')) = 0 THEN 'DOUBLE' "
            "ELSE 'STRING' END AS inferred_type FROM data")
    return (f"WITH {CLASSIFIED_LINES_SQL}, data AS (SELECT * FROM classified WHERE ok AND line_no <> 1 "
            "AND status IN ('accepted', 'rejected') AND len(fields) = 14)\n" + "\nUNION ALL\n".join(parts))


INFER_EXTRACT_SCHEMA_SQL = _infer_sql()


def classified_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with its status, reason and typed values."""
    lines = spread(read_table(spark, root, "exam_csv_lines").select("file_name", "line_no", "line"))
    return X.classify_lines(lines, P.MEASURES, DECIMAL_COLUMNS)


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append ``rows`` whose key is not yet in the table at ``path``; re-running adds nothing."""
    existing = _read_if_exists(spark, path)
    if existing is not None:
        rows = rows.join(existing.select(*key), key, "left_anti")
    rows.write.mode("append").parquet(path)


def write_ingest(spark: SparkSession, classified: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write accepted rows to the typed table and rejected lines to the quarantine, idempotently.

    The classified lines are written once for the two tables, so each line is
    parsed once and nothing depends on an executor that may be lost.
    """
    columns = ["file_name", "line_no", "line", "status", "reason", *P.MEASURES]
    kept = materialize(spark, classified.select(*columns), "classified_lines")
    append_new(spark, X.accepted_rows(kept, P.MEASURES), table_path, LINE_KEY)
    append_new(spark, X.rejected_rows(kept), quarantine_path, LINE_KEY)


def ingest_exam_extracts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed exam measurements from the landed extracts; rejected lines go to a quarantine table.

    Both tables lie below ``out_dir``, by default a new folder. Running again over the
    same files and folder adds no rows.
    """
    out = out_dir or fresh_dir(spark, "extract_ingest")
    write_ingest(spark, classified_lines(spark, root), f"{out}/exam_measurements", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/exam_measurements")


def csv_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line the loader rejects, with the reason."""
    return X.rejected_rows(classified_lines(spark, root))


def csv_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: accepted, skipped and rejected lines, header validity, BOM and CRLF use."""
    return X.file_summary(classified_lines(spark, root))


def infer_extract_schema(spark: SparkSession, root: str) -> DataFrame:
    """The type each CSV column would be inferred as from the landed data."""
    return X.infer_types(classified_lines(spark, root), P.MEASURES)
