"""Ordered manual patches ("rule tables") applied by joins.

A rule says: rows whose ``match_column`` value, as text, equals ``match_value`` get
``set_column = set_value``. Rules apply in ``rule_no`` order and a later rule sees the values that
earlier ones wrote. Only rules that match on the column they set can see such a value, so a row's
result is the last of its other rules, followed by the chain of rules that starts at that value.
The chains are worked out on the rule table; the rows are joined with one look-up per match column,
however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.joins import small


def _following(after: str):
    """First rule in the sorted array ``_steps`` behind rule number ``after``."""
    return F.get(F.filter("_steps", lambda s: s["rule_no"] > F.col(after)), F.lit(0))


def _chains(own: DataFrame) -> DataFrame:
    """Per matched value its rules in order, each with the value at the end of its chain."""
    steps = own.groupBy(F.col("match_value").alias("_value")).agg(
        F.array_sort(F.collect_list(F.struct("rule_no", "set_value"))).alias("_steps")
    )
    ends = own.select("match_value", "rule_no", F.col("set_value").alias("end"), F.col("rule_no").alias("at")).checkpoint()
    while True:
        joined = ends.join(steps, F.col("end").cast("string") == F.col("_value"), "left").withColumn("_next", _following("at"))
        if joined.where("_next is not null").isEmpty():
            break
        ends = joined.select(
            "match_value", "rule_no", F.coalesce("_next.set_value", "end").alias("end"), F.coalesce("_next.rule_no", "at").alias("at")
        ).checkpoint()
    return ends.groupBy(F.col("match_value").alias("_value")).agg(F.array_sort(F.collect_list(F.struct("rule_no", "end"))).alias("_steps"))


def apply_rules(df: DataFrame, rules: DataFrame, set_column: str) -> DataFrame:
    """Apply the rules for ``set_column`` in order. A rule on a column that ``df`` lacks is an
    error."""
    mine = rules.where(F.col("set_column") == set_column)
    matched = sorted(r[0] for r in mine.select("match_column").distinct().collect())
    if missing := [c for c in matched if c not in df.columns]:
        raise ValueError(f"rules for {set_column} match on unknown columns: {missing}")
    kind, columns = df.schema[set_column].dataType, df.columns
    hits = []
    for i, column in enumerate(c for c in matched if c != set_column):
        last = mine.where(F.col("match_column") == column).groupBy(F.col("match_value").alias(f"_value{i}")).agg(
            F.max(F.struct("rule_no", "set_value")).alias(f"_hit{i}")
        )
        df = df.join(small(last), df[column].cast("string") == last[f"_value{i}"], "left")
        hits.append(F.col(f"_hit{i}"))
    if hits:
        hit = F.greatest(*hits) if len(hits) > 1 else hits[0]
        df = df.withColumn("_hit", hit).withColumn(set_column, F.when(F.col("_hit").isNotNull(), F.col("_hit.set_value").cast(kind)).otherwise(F.col(set_column)))
    else:
        df = df.withColumn("_hit", F.lit(None).cast("struct<rule_no: bigint>"))
    if set_column in matched:
        chains = _chains(mine.where(F.col("match_column") == set_column))
        df = df.join(small(chains), df[set_column].cast("string") == chains["_value"], "left")
        df = df.withColumn("_from", F.coalesce("_hit.rule_no", F.lit(-(1 << 62)))).withColumn("_next", _following("_from"))
        df = df.withColumn(set_column, F.when(F.col("_next").isNotNull(), F.col("_next.end").cast(kind)).otherwise(F.col(set_column)))
    return df.select(*columns)
