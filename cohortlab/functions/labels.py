"""Column expressions that turn codes and numeric ranges into readable labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(col: Column | str, codebook: Mapping, default: str | None = None) -> Column:
    """Map codes to labels; the first matching branch wins, anything else (null too) gets ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in codebook.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def decode_preset(col: Column | str, preset: tuple) -> Column:
    """``decode`` with a ``(codebook, default)`` pair from :mod:`cohortlab.presets`."""
    codebook, default = preset
    return decode(col, codebook, default)


def band(col: Column | str, bands: Sequence[tuple], default: str | None = None) -> Column:
    """Map half-open ``[lo, hi)`` ranges to labels; ``None`` leaves an end open."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def band_preset(col: Column | str, preset: tuple) -> Column:
    """``band`` with a ``(bands, default)`` pair from :mod:`cohortlab.presets`."""
    bands, default = preset
    return band(col, bands, default)
