"""Average-rank percentile, as ``rank(pct=True)`` computes it.

For each non-null value v: (count below v + (count equal to v + 1) / 2) / non-null count.
Ties share their mean rank, NULL stays NULL, +Infinity ranks above every finite value.
Neither ``percent_rank`` nor ``cume_dist`` has these semantics.

The values are first reduced to one row per distinct value (partial aggregation, so a value
held by a third of all rows costs one map-side counter). The counts below each value are a
prefix sum over the distinct values. When their number is checked to be small (rounded rates
have few), one window task sums them; otherwise they are range-partitioned and checkpointed,
each partition sums its own rows in order, and a per-partition total, prefix-summed over the
few partitions, gives each partition's offset, so no task holds all distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.joins import small


def prefix_counts(counts: DataFrame, value_col: str, n_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``_below``, the sum of ``n_col`` over all rows with a smaller ``value_col``
    (``value_col`` must be unique), and ``_all``, the sum over every row."""
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        counts.repartitionByRange(n, value_col)
        .sortWithinPartitions(value_col)
        .withColumn("_pc_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, so it is broadcast.
    totals = ranged.groupBy("_pc_part").agg(F.sum(n_col).alias("_pc_total"))
    earlier = Window.orderBy("_pc_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = F.broadcast(
        totals.withColumn("_pc_offset", F.coalesce(F.sum("_pc_total").over(earlier), F.lit(0)))
        .withColumn("_all", F.sum("_pc_total").over(everything))
        .drop("_pc_total")
    )
    within = Window.partitionBy("_pc_part").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(offsets, "_pc_part")
        .withColumn("_below", F.col("_pc_offset") + F.coalesce(F.sum(n_col).over(within), F.lit(0)))
        .drop("_pc_part", "_pc_offset")
    )


# Distinct-value tables at or under this many rows are prefix-summed in one small window task.
SMALL_VALUES = 100_000


def small_prefix_counts(counts: DataFrame, value_col: str, n_col: str) -> DataFrame:
    """``prefix_counts`` for a table whose size was checked to be small: one window task."""
    below = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumn("_below", F.coalesce(F.sum(n_col).over(below), F.lit(0))).withColumn(
        "_all", F.sum(n_col).over(everything)
    )


def value_percentiles(df: DataFrame, value_col: str, out_col: str = "percentile") -> DataFrame:
    """One row per distinct non-null ``value_col`` with its average-rank percentile. The
    distinct values are counted first (bounded check); a small table is summed in one window
    task, a larger one over range partitions."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    # Materialised once: the size check and the sums then read the stored counts.
    counts = counts.checkpoint(eager=True)
    if counts.limit(SMALL_VALUES + 1).count() <= SMALL_VALUES:
        # So few rows are broadcast: joined by value, a frequent value's rows would meet in one task.
        summed = F.broadcast(small_prefix_counts(counts, value_col, "_n"))
    else:
        summed = prefix_counts(counts, value_col, "_n")
    return summed.select(
        value_col, ((F.col("_below") + (F.col("_n") + 1) / 2.0) / F.col("_all")).alias(out_col)
    )


def average_percentile(df: DataFrame, value_col: str, out_col: str = "percentile") -> DataFrame:
    """Attach the average-rank percentile of ``value_col`` to every row."""
    pct = value_percentiles(df, value_col, out_col).withColumnRenamed(value_col, "_v")
    return df.join(pct, df[value_col] == pct["_v"], "left").drop("_v")


def percentile_within(df: DataFrame, group: str, value_col: str, out_col: str = "percentile") -> DataFrame:
    """Attach the average-rank percentile of ``value_col`` among the rows of the same ``group``.
    Meant for values with few distinct ones per group, such as rounded rates: those of one group
    are summed in one task, however many rows hold them."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(group, value_col).agg(F.count(F.lit(1)).alias("_n"))
    rows = Window.partitionBy(group)
    below = F.coalesce(F.sum("_n").over(rows.orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = counts.select(
        F.col(group).alias("_g"), F.col(value_col).alias("_v"), ((below + (F.col("_n") + 1) / 2.0) / F.sum("_n").over(rows)).alias(out_col)
    )
    ranked = small(ranked)
    return df.join(ranked, df[group].eqNullSafe(ranked["_g"]) & (df[value_col] == ranked["_v"]), "left").drop("_g", "_v")
