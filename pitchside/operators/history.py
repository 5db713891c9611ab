"""Latest-version merges and type-2 histories.

Both are expressed as grouped aggregates (``max_by`` over a version order), which aggregate
partially before the shuffle, so a key holding a large share of the rows stays cheap. Merging
a batch into a stored table is the same aggregate over the union of both, which makes the
merge idempotent and independent of batch order and size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, order_by, cols=None) -> DataFrame:
    """One row per ``keys`` (NULLs grouped together): the row with the greatest ``order_by``
    struct. ``cols`` defaults to every column."""
    keys = list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    version = F.struct(*[F.col(c) for c in order_by])
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.max_by(row, version).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def merge_latest(stored: DataFrame | None, batch: DataFrame, keys, order_by) -> DataFrame:
    """Upsert ``batch`` into ``stored``: new keys are inserted, a key takes the newest version
    seen in either, and a batch older than the stored version changes nothing."""
    both = batch if stored is None else stored.select(*batch.columns).unionByName(batch)
    return latest_per_key(both, keys, order_by).select(*batch.columns)


def value_versions(df: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Type-2 versions of ``value`` per ``key``: rows ordered by (``ts``, ``value``); each maximal
    stretch with the same value is one version, valid from its first ``ts`` to the first ``ts``
    of the next version (NULL for the last, which is current)."""
    # One row per key, time and value first: re-landed copies collapse before the window.
    points = df.select(key, ts, value).distinct()
    w = Window.partitionBy(key).orderBy(ts, value)
    starts = (
        points.withColumn("_prev", F.lag(value).over(w))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(value)))
        .select(key, value, F.col(ts).alias("valid_from"))
    )
    w2 = Window.partitionBy(key).orderBy("valid_from", value)
    return starts.withColumn("valid_to", F.lead("valid_from").over(w2)).withColumn(
        "is_current", F.lead(F.lit(True)).over(w2).isNull()
    )
