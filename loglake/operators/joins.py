"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dictionary (bytes) shipped to every task; above it Spark shuffles both sides.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 32


def size_of(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take in memory, about: their values as text and a fixed part for each row."""
    values = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns]
    return df.agg(F.sum(sum(values, F.lit(ROW_BYTES)).cast("long"))).first()[0] or 0


def broadcast_if_small(small: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``small`` with a broadcast hint when it takes at most ``limit`` bytes.

    The check reads only the (already aggregated) dictionary, so it is cheap;
    a dictionary that outgrows the limit falls back to a shuffle join planned
    by Spark.
    """
    return F.broadcast(small) if size_of(small) <= limit else small


def lookup(df: DataFrame, table: DataFrame, on, how: str = "left", limit: int = BROADCAST_BYTES) -> DataFrame:
    """Left-join a dictionary ``table`` onto ``df``."""
    return df.join(broadcast_if_small(table, limit), on, how)
