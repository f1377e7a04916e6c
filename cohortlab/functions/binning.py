"""Equal-width binning expressions.

Bin rule, in doubles: ``bin = min(floor((x - mn) * bins / (mx - mn)), bins - 1)``;
when ``mn == mx`` every value falls in bin 0. The maximum lands in the last bin,
which plain ``width_bucket`` would send to an overflow bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_double(col: Column | str) -> Column:
    """The value as DOUBLE, or null when it is null, NaN or infinite."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def equal_width_bin(x: Column, mn, mx, bins: int, clamp: bool = False) -> Column:
    """Bin index of ``x`` (a DOUBLE column) for the range ``[mn, mx]``.

    ``mn``/``mx`` are Python numbers or columns. With ``clamp`` values outside
    the range go to the first or last bin instead of a bin outside ``0..bins-1``.
    """
    mn_c = F.lit(mn).cast("double") if not isinstance(mn, Column) else mn
    mx_c = F.lit(mx).cast("double") if not isinstance(mx, Column) else mx
    raw = F.floor((x - mn_c) * F.lit(float(bins)) / (mx_c - mn_c))
    idx = F.least(raw, F.lit(bins - 1))
    if clamp:
        idx = F.greatest(idx, F.lit(0))
    return F.when(x.isNull(), F.lit(None)).when(mx_c == mn_c, F.lit(0)).otherwise(idx).cast("int")
