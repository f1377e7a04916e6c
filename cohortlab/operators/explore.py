"""Frequencies, outcome cross-tabs and banded counts.

Grouped counts are ``count(column)``, never ``count(*)``: a null code forms its
own group whose count is 0. Codes are grouped first and decoded afterwards, so
two codes that reach the same catch-all label stay two rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.labels import band_preset, decode_preset


def _order(df: DataFrame, order: str | None, code_cols: Sequence[str]) -> DataFrame:
    if order == "code":
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in code_cols])
    if order == "label":
        return df.orderBy(F.col("label").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in code_cols])
    return df


def frequency(df: DataFrame, col: str, codebook: tuple | None = None,
              order: str | None = None) -> DataFrame:
    """One row per distinct code of ``col``: ``(col, [label], n)``.

    ``order`` is ``"code"``, ``"label"`` or ``None`` (unordered).
    """
    grouped = df.groupBy(col).agg(F.count(col).alias("n"))
    cols = [F.col(col)]
    if codebook is not None:
        cols.append(decode_preset(F.col(col), codebook).alias("label"))
    out = grouped.select(*cols, F.col("n"))
    return _order(out, order, [col])


def by_outcome(df: DataFrame, col: str, outcome: str = "target", codebook: tuple | None = None,
               outcome_codebook: tuple | None = None, order: str | None = None) -> DataFrame:
    """Long-form cross-tab of ``col`` against ``outcome``: one row per pair present.

    ``n`` counts non-null ``col`` values and ``n_outcome`` non-null outcomes, so
    they differ only on null groups.
    """
    grouped = df.groupBy(col, outcome).agg(F.count(col).alias("n"), F.count(outcome).alias("n_outcome"))
    cols = [F.col(col), F.col(outcome)]
    if codebook is not None:
        cols.append(decode_preset(F.col(col), codebook).alias("label"))
    if outcome_codebook is not None:
        cols.append(decode_preset(F.col(outcome), outcome_codebook).alias("outcome"))
    out = grouped.select(*cols, "n", "n_outcome")
    return _order(out, order, [col])


def _long_codes(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column): ``(column_name, code, *extra)``, built in one pass."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("code"))
                      for c in cols])
    return df.select(F.inline(pairs), *extra)


def frequency_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All one-way frequencies of ``cols`` in one long result from a single scan.

    Each row fans out to one ``(column_name, code)`` row per column; the partial
    aggregate collapses them map-side, so the shuffle carries at most one row
    per distinct code per task.
    """
    return _long_codes(df, cols).groupBy("column_name", "code") \
        .agg(F.count("code").alias("n"))


def crosstab_long(df: DataFrame, cols: Sequence[str], outcome: str = "target") -> DataFrame:
    """All outcome cross-tabs of ``cols`` in one long result from a single scan."""
    return _long_codes(df, cols, [F.col(outcome).alias("target")]) \
        .groupBy("column_name", "code", "target") \
        .agg(F.count("code").alias("n"), F.count("target").alias("n_outcome"))


def band_per_value(df: DataFrame, col: str, bands: tuple, band_name: str = "age_band") -> DataFrame:
    """One row per distinct value of ``col``, with its band label and ``count(col)``."""
    return df.groupBy(col).agg(F.count(col).alias("n")) \
        .select(F.col(col), band_preset(F.col(col), bands).alias(band_name), "n")


def band_totals(df: DataFrame, col: str, bands: tuple, band_name: str = "age_band") -> DataFrame:
    """One row per band present: ``count(col)`` of the rows in it (null values add 0)."""
    return df.groupBy(band_preset(F.col(col), bands).alias(band_name)).agg(F.count(col).alias("n"))


def band_by_label(df: DataFrame, col: str, bands: tuple, label_col: str, codebook: tuple,
                  band_name: str = "age_band", label_name: str = "sex_label") -> DataFrame:
    """Rows per (band, label) present, nulls included."""
    return df.groupBy(band_preset(F.col(col), bands).alias(band_name),
                      decode_preset(F.col(label_col), codebook).alias(label_name)) \
        .agg(F.count(F.lit(1)).alias("n"))


def outcome_rate_by_band_and_label(df: DataFrame, col: str, bands: tuple, label_col: str, codebook: tuple,
                                   outcome: str = "target", positive: int = 1) -> DataFrame:
    """Per (band, label): rows, rows with a known outcome, and the share of those that are positive."""
    return df.groupBy(band_preset(F.col(col), bands).alias("age_band"),
                      decode_preset(F.col(label_col), codebook).alias("sex_label")).agg(
        F.count(F.lit(1)).alias("n_exams"), F.count(outcome).alias("n_labelled"),
        F.try_divide(F.count_if(F.col(outcome) == positive).cast("double"),
                     F.count(outcome).cast("double")).alias("disease_rate"))
