"""Filling missing measurements from a subject's earlier records, else with the median."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(rows: DataFrame, features: Sequence[str], zero_is_missing: Collection[str], subject: str, item: str, at: str) -> DataFrame:
    """``rows`` with complete ``features``, and how many were carried over (``n_carried``) or set to the median (``n_median``).

    A gap is a null, or a 0 in the columns of ``zero_is_missing``. It takes the subject's latest present value from
    before ``at`` (ties: greatest ``item``), else the lower median of all present values. Filled values
    never fill others. A feature that no row has stays null.
    """
    def present(c: str):
        return F.when(F.col(c) != 0, F.col(c)) if c in zero_is_missing else F.col(c)

    # Exact medians count each distinct value before the shuffle, so they stay small however many rows there are.
    medians = rows.select([present(c).alias(c) for c in features]) \
        .agg(*[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)").alias(c) for c in features]).first()
    earlier = Window.partitionBy(subject).orderBy(F.unix_micros(at)).rangeBetween(Window.unboundedPreceding, -1)
    carried = {c: F.max(F.when(present(c).isNotNull(), F.struct(at, item, F.col(c).alias("value")))).over(earlier) for c in features}
    known = rows.withColumns({f"_carried_{c}": value["value"] for c, value in carried.items()})

    def count(condition):
        return sum((condition(c).cast("int") for c in features), F.lit(0))

    missing = {c: present(c).isNull() for c in features}
    counts = {"n_carried": count(lambda c: missing[c] & F.col(f"_carried_{c}").isNotNull()),
              "n_median": count(lambda c: missing[c] & F.col(f"_carried_{c}").isNull() & F.lit(medians[c] is not None))}
    filled = {c: F.coalesce(present(c), F.col(f"_carried_{c}"), F.lit(medians[c]).cast(rows.schema[c].dataType)) for c in features}
    return known.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in rows.columns],
                        *[value.alias(name) for name, value in counts.items()])
