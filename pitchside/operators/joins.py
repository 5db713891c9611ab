"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables at or under this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 100_000


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it holds at most ``limit`` rows, else ``df``
    unchanged so the join falls back to a shuffle. Meant for lookup and rule tables."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def lookup(df: DataFrame, table: DataFrame, left_key: str, right_key: str, value: str, alias: str) -> DataFrame:
    """Left join that adds ``table[value]`` as ``alias`` where ``df[left_key] = table[right_key]``
    (``right_key`` must be unique in ``table``)."""
    t = small(table.select(F.col(right_key).alias("_lk"), F.col(value).alias(alias)))
    return df.join(t, df[left_key] == t["_lk"], "left").drop("_lk")
