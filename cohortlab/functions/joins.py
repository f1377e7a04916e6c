"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What every executor can hold beside its own work.
BROADCAST_BYTES = 64 * 1024 * 1024


def text_bytes(df: DataFrame) -> int:
    """Size of ``df`` written out as text, summed where its rows are."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def bounded_broadcast(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if it measures ``most`` bytes at most; otherwise the join shuffles."""
    return F.broadcast(df) if text_bytes(df) <= most else df
