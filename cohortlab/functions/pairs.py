"""Fan each row out to one row per unordered column pair, cheaply.

Every row becomes ``pairs = n * (n - 1) / 2`` rows carrying only a pair index
and the two values, looked up by position in one array of the row's values.
This keeps the generated code small however many columns there are, where a
literal array of one struct per pair would grow with the pair count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_positions(n: int) -> tuple[list[int], list[int]]:
    """1-based positions (x, y) of every pair x before y among ``n`` columns, in row-major order."""
    xs = [i + 1 for i in range(n) for _ in range(i + 1, n)]
    ys = [j + 1 for i in range(n) for j in range(i + 1, n)]
    return xs, ys


def fan_out_pairs(df: DataFrame, values: Sequence[Column], keep: Sequence[Column] = ()) -> DataFrame:
    """Rows ``(*keep, pair, x, y)``: ``pair`` is 1-based in row-major order of the value positions."""
    xs, ys = pair_positions(len(values))
    row_values = df.select(*keep, F.array(*values).alias("_values"))
    fanned = row_values.select(*[F.col(c) for c in row_values.columns if c != "_values"], "_values",
                               F.explode(F.sequence(F.lit(1), F.lit(len(xs)))).alias("pair"))
    x_at = F.element_at(F.array(*[F.lit(i) for i in xs]), F.col("pair"))
    y_at = F.element_at(F.array(*[F.lit(j) for j in ys]), F.col("pair"))
    return fanned.select(*[c for c in fanned.columns if c not in ("_values", "pair")], "pair",
                         F.element_at("_values", x_at).alias("x"), F.element_at("_values", y_at).alias("y"))


def pair_names(names: Sequence[str], pair: Column) -> tuple[Column, Column]:
    """(x name, y name) of a pair index made by ``fan_out_pairs`` over columns ``names``."""
    xs, ys = pair_positions(len(names))
    x_names = F.array(*[F.lit(names[i - 1]) for i in xs])
    y_names = F.array(*[F.lit(names[j - 1]) for j in ys])
    return F.element_at(x_names, pair), F.element_at(y_names, pair)
