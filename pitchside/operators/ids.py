"""Gap-free row numbers and surrogate keys that do not depend on partitioning.

``row_number()`` over an unpartitioned window runs in a single task. Instead the rows are
range-partitioned on the order key and sorted within each partition; each row's position in
its partition comes from ``monotonically_increasing_id`` (partition index in the upper bits,
position in the lower 33). The numbered rows are checkpointed to the session's checkpoint
directory: range bounds come from sampling, so a recomputed input could land rows in other
partitions, and the checkpoint makes the counts and the rows read the same materialised
partitions, also after a lost executor. A per-partition count, prefix-summed over the few
partitions, gives each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33


def _order_cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def row_ids(df: DataFrame, name: str, order_by, partitions: int | None = None, group_by=()) -> DataFrame:
    """Add ``name`` = 1..N without gaps, following ``order_by`` (a total order; rows tied on
    every key must be interchangeable). With ``group_by``, numbering restarts at 1 in every
    group; a group larger than a partition is spread over several range partitions, so a hot
    group does not end up in one task."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g) for g in group_by]
    order = groups + _order_cols(order_by)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_ri_id", F.monotonically_increasing_id())
        .withColumn("_ri_part", F.shiftright("_ri_id", _LOW_BITS))
        .withColumn("_ri_pos", F.col("_ri_id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))
        .checkpoint(eager=True)
    )
    keys = ["_ri_part", *group_by]
    # One row per partition and group present in it.
    stats = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ri_n"), F.min("_ri_pos").alias("_ri_first"))
    earlier = Window.partitionBy(*group_by).orderBy("_ri_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_ri_offset", F.coalesce(F.sum("_ri_n").over(earlier), F.lit(0))).drop("_ri_n")
    if not group_by:
        offsets = F.broadcast(offsets)  # bounded by the partition count
    cond = [ranged[k].eqNullSafe(offsets[k]) for k in keys]
    joined = ranged.join(offsets, cond, "inner")
    for k in keys:
        joined = joined.drop(offsets[k])
    return joined.withColumn(
        name, (F.col("_ri_offset") + F.col("_ri_pos") - F.col("_ri_first") + 1).cast("bigint")
    ).drop("_ri_id", "_ri_part", "_ri_pos", "_ri_offset", "_ri_first")


def first_seen(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Distinct values of ``key`` with the smallest ``order_col`` at which each appears."""
    return df.groupBy(key).agg(F.min(order_col).alias("_first"))


# Key tables at or under this many rows are numbered in one small window task.
SMALL_KEYS = 100_000


def number_keys(keys: DataFrame, name: str, order_by) -> DataFrame:
    """Number the rows of a key table 1..k by ``order_by``. Tables checked to hold at most
    ``SMALL_KEYS`` rows are numbered by a window in one task and can be broadcast; larger ones use
    the partitioned numbering."""
    if keys.limit(SMALL_KEYS + 1).count() <= SMALL_KEYS:
        return F.broadcast(keys.withColumn(name, F.row_number().over(Window.orderBy(*_order_cols(order_by))).cast("bigint")))
    return row_ids(keys, name, order_by)


def surrogate_key(df: DataFrame, key: str, name: str, order_col: str, seen: DataFrame | None = None) -> DataFrame:
    """Number the distinct values of ``key`` 1..k by first appearance in ``order_col`` and
    attach the number to every row (NULL keys share one number, joined null-safely). The values
    and their order are read from ``seen``, if given, such as a summary of ``df``."""
    firsts = first_seen(df if seen is None else seen, key, order_col)
    keyed = number_keys(firsts, name, ["_first"]).drop("_first").withColumnRenamed(key, "_k")
    return df.join(keyed, df[key].eqNullSafe(keyed["_k"]), "left").drop("_k")


def first_per_key(df: DataFrame, key: str, order_col: str, cols) -> DataFrame:
    """The values of ``cols`` from the row with the smallest ``order_col`` per ``key``."""
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in cols])
    return df.groupBy(key).agg(F.min(packed).alias("_first")).select(
        key, *[F.col(f"_first.{c}").alias(c) for c in cols]
    )
