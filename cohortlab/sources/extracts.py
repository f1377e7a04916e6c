"""Loading landed CSV extract files held as one row per physical line.

Each file is the set of lines sharing ``file_name``, ordered by ``line_no``.
Cleaning drops one leading byte-order mark (U+FEFF) and one trailing carriage
return. Line 1 is the header: split on commas and trimmed, it must name every
expected column exactly once (case ignored, any order), otherwise every line of
the file is rejected. Later lines are skipped when blank, a ``#`` comment or a
repeated valid header; every other line is data and must have exactly one
field per column, each passing its type rule (integers: optional sign and
digits within 32-bit range; decimals: optional sign, digits, optional ``.``
fraction). Values are mapped by the file's own header order.

All work is column expressions plus one join of lines to their file's header
row. The headers are read and written once; that table is broadcast when it measures
less than a fixed number of bytes, otherwise the join shuffles and adaptive execution splits a very large
file's partition, so one huge file never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.joins import bounded_broadcast
from cohortlab.session import materialize

BOM = "\ufeff"
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in a folder: (file_name, line_no, line), numbered from 1 within each file.

    A large file is read in several splits. Lines keep their order within a split, so a
    line's number is its place there plus the lines of the file's earlier splits.
    """
    places = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    places = materialize(spark, places, "csv_lines")
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = places.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return places.join(bounded_broadcast(splits), ["file_name", "split"]) \
        .select("file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def clean_line(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    no_bom = F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.left(no_bom, F.length(no_bom) - 1)).otherwise(no_bom)


def header_names(clean: Column) -> Column:
    """The header's column names: comma-split, trimmed, lower case."""
    return F.transform(F.split(clean, ",", -1), lambda x: F.lower(F.trim(x)))


def valid_header(names: Column, expected: Sequence[str]) -> Column:
    """True when ``names`` holds every expected column exactly once, in any order."""
    return (F.size(names) == len(expected)) & \
        (F.array_sort(names) == F.array(*[F.lit(c) for c in sorted(expected)]))


def _field(fields: Column, positions: Column, index: int) -> Column:
    """Trimmed field at the file's header position of expected column ``index`` (0-based)."""
    pos = F.element_at(positions, index + 1)
    return F.when(pos > 0, F.trim(F.try_element_at(fields, pos)))


def header_positions(names: Column, columns: Sequence[str]) -> Column:
    """For each expected column in order, its 1-based position in the file's header (0 when absent)."""
    return F.array(*[F.array_position(names, F.lit(c)).cast("int") for c in columns])


def _int_ok(v: Column) -> Column:
    return v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull()


def classify_lines(lines: DataFrame, columns: Sequence[str], decimal_columns: Sequence[str],
                   headers: DataFrame | None = None) -> DataFrame:
    """Every line with ``status`` (header, accepted, skipped, rejected), ``reason`` and typed values.

    ``headers`` (one row per file: ``file_name, _positions, header_ok,
    has_bom, crlf``) may come from earlier input, as when a stream's batch holds only
    part of a file; by default it is built from the lines themselves. Each
    field is extracted and checked once, in its own column, and the status,
    reason and typed values read those columns. The trimmed field texts stay
    in the output as ``_v_<column>`` for schema inference.
    """
    cleaned = lines.withColumn("_clean", clean_line(F.col("line")))
    if headers is None:
        headers = materialize(lines.sparkSession, file_headers(cleaned, columns), "file_headers")
    joined = cleaned.join(bounded_broadcast(headers), "file_name", "left")
    trimmed = F.trim(F.col("_clean"))
    # Only a line starting with a letter can be a repeated header; others skip the header check.
    maybe_header = trimmed.rlike("^[A-Za-z]")
    step1 = joined.select(
        "file_name", "line_no", "line", "_positions", "has_bom", "crlf",
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        F.split(F.col("_clean"), ",", -1).alias("_fields"),
        ((trimmed == "") | trimmed.startswith("#") |
         F.coalesce(F.when(maybe_header, valid_header(header_names(F.col("_clean")), columns)),
                    F.lit(False))).alias("_skip"))
    step2 = step1.select("*", F.size("_fields").alias("_n_fields"),
                         *[_field(F.col("_fields"), F.col("_positions"), i).alias(f"_v_{c}")
                           for i, c in enumerate(columns)])
    checks = [(F.col(f"_v_{c}").rlike(DECIMAL_PATTERN) if c in decimal_columns else _int_ok(F.col(f"_v_{c}")))
              for c in columns]
    all_ok = F.lit(True)
    for ok in checks:
        all_ok = all_ok & F.coalesce(ok, F.lit(False))
    step3 = step2.withColumn("_values_ok", all_ok)
    header_ok, is_header, skipped = F.col("header_ok"), F.col("line_no") == 1, F.col("_skip")
    wrong_count = F.col("_n_fields") != len(columns)
    step4 = step3.withColumn(
        "status", F.when(~header_ok, "rejected").when(is_header, "header").when(skipped, "skipped")
        .when(wrong_count, "rejected").when(~F.col("_values_ok"), "rejected").otherwise("accepted")) \
        .withColumn("reason", F.when(~header_ok, "bad_header").when(is_header | skipped, F.lit(None))
                    .when(wrong_count, "field_count").when(~F.col("_values_ok"), "bad_value"))
    accepted = F.col("status") == "accepted"
    typed = [F.when(accepted, F.col(f"_v_{c}").try_cast("double" if c in decimal_columns else "int")).alias(c)
             for c in columns]
    return step4.select("file_name", "line_no", "line", "status", "reason", "header_ok", "has_bom", "crlf",
                        "_n_fields", *[f"_v_{c}" for c in columns], *typed)


def file_headers(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per file from its line 1: parsed names, validity, byte-order mark and CRLF use."""
    first = cleaned.filter(F.col("line_no") == 1)
    names = header_names(F.col("_clean"))
    return first.select(
        "file_name", header_positions(names, columns).alias("_positions"),
        valid_header(names, columns).alias("header_ok"),
        F.col("line").startswith(BOM).alias("has_bom"), F.col("line").endswith("\r").alias("crlf"))


def header_rows(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``file_headers`` straight from raw lines."""
    return file_headers(lines.withColumn("_clean", clean_line(F.col("line"))), columns)


def accepted_rows(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed rows of accepted data lines, keyed by (file_name, line_no)."""
    return classified.filter(F.col("status") == "accepted").select("file_name", "line_no", *columns)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason and original text."""
    return classified.filter(F.col("status") == "rejected").select("file_name", "line_no", "reason", "line")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, accepted, skipped, rejected, header validity, BOM and CRLF on line 1, site folder."""
    s = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(s == "accepted").alias("n_accepted"),
        F.count_if(s == "skipped").alias("n_skipped"), F.count_if(s == "rejected").alias("n_rejected"),
        F.bool_or("header_ok").alias("header_ok"),
        F.coalesce(F.bool_or("has_bom"), F.lit(False)).alias("has_bom"),
        F.coalesce(F.bool_or("crlf"), F.lit(False)).alias("crlf")) \
        .select("file_name", F.upper(F.regexp_extract("file_name", r"^landing/([^/]+)/", 1)).alias("site"),
                "n_lines", "n_accepted", "n_skipped", "n_rejected", "header_ok", "has_bom", "crlf")


def infer_types(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column types as header-plus-inference loading would pick them, from one pass over the lines.

    Data lines of good files with exactly one field per column take part;
    empty fields are ignored. INT if every value is a 32-bit integer, else
    BIGINT if 64-bit, else DOUBLE if every value is a plain decimal, else
    STRING (also for a column with no values).
    """
    data = classified.filter(F.col("header_ok") & (F.col("line_no") != 1)
                             & F.col("status").isin("accepted", "rejected")
                             & (F.col("_n_fields") == len(columns)))
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                 F.col(f"_v_{c}").alias("v")) for i, c in enumerate(columns)])
    v = F.col("v")
    present = v.isNotNull() & (v != "")
    counts = data.select(F.inline(entries)).groupBy("position", "column_name").agg(
        F.count_if(present).alias("n"),
        F.count_if(present & ~(v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull())).alias("not_int"),
        F.count_if(present & ~(v.rlike(INT_PATTERN) & v.try_cast("bigint").isNotNull())).alias("not_long"),
        F.count_if(present & ~v.rlike(DECIMAL_PATTERN)).alias("not_decimal"))
    kind = F.when(F.col("n") == 0, "STRING").when(F.col("not_int") == 0, "INT") \
        .when(F.col("not_long") == 0, "BIGINT").when(F.col("not_decimal") == 0, "DOUBLE").otherwise("STRING")
    found = counts.select("position", "column_name", kind.alias("inferred_type"))
    every = data.sparkSession.createDataFrame([(i + 1, c) for i, c in enumerate(columns)],
                                              "position int, column_name string")
    return every.join(found, ["position", "column_name"], "left").select(
        "position", "column_name", F.coalesce("inferred_type", F.lit("STRING")).alias("inferred_type"))
