"""Key and calendar expressions shared by many jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_site(col: Column | str) -> Column:
    """Clinic code as typed -> canonical code: trim, upper case, hyphen after ``CLN`` when missing.

    ``" cln108"`` becomes ``"CLN-108"``; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    up = F.upper(F.trim(c))
    return F.when(up.startswith("CLN") & ~up.startswith("CLN-"),
                  F.concat(F.lit("CLN-"), F.substring(up, 4, 1 << 30))).otherwise(up)


def hash_bucket(key: Column | str, seed: int, modulo: int = 100) -> Column:
    """Reproducible bucket of a key: first 8 hex digits of md5('<seed>:<key>') mod ``modulo``.

    Depends only on the key's decimal text, never on row order or partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (value % F.lit(modulo)).cast("int")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    """The timestamp's UTC calendar year."""
    return F.year(utc_date(ts))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as DOUBLE, null when the denominator is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
