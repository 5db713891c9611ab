"""Integrity checks that return the violating rows instead of raising."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that are NULL or occur more than once, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col(key).isNull() | (F.col("occurrences") > 1))
    )


def orphans(fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """Distinct non-NULL ``fact[fk]`` values with no ``dim[pk]``, with the fact rows holding each.
    The fact side is counted per value first, so the anti join sees one row per value."""
    per_value = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("fact_rows"))
    keys = dim.select(F.col(pk).alias("_pk")).distinct()
    return per_value.join(keys, per_value[fk] == keys["_pk"], "left_anti")
