"""Cascading entity match: ordered passes of equi-joins against a roster.

Each pass groups the roster on its own keys into the list of hit roster rows (a list, not a
set: two roster rows with the same code both count). The distinct names of the input are
left-joined to every pass; ``coalesce`` over the pass columns keeps the first pass that hit, and
exploding that list yields one output row per roster row hit, so an ambiguous pass multiplies the
row. Names never hit carry ``match_pass = 0`` and an empty list. The input rows themselves meet
their names' result in a single join, so however many passes there are, they are shuffled at most
once; AQE broadcasts the names while they are few and splits skewed ones otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Pass:
    """One pass: pairs of (input column, roster column); ``null_safe`` input columns match NULL
    to NULL."""

    pairs: tuple[tuple[str, str], ...]
    null_safe: tuple[str, ...] = ()


def _hits(roster: DataFrame, p: Pass, value: str, i: int) -> DataFrame:
    keys = [r for _, r in p.pairs]
    return roster.groupBy(*[F.col(k).alias(f"_k{i}_{j}") for j, k in enumerate(keys)]).agg(
        F.collect_list(value).alias(f"_hit{i}")
    )


def _cond(df: DataFrame, hits: DataFrame, p: Pass, i: int) -> Column:
    cond = None
    for j, (left, _) in enumerate(p.pairs):
        rk = hits[f"_k{i}_{j}"]
        c = df[left].eqNullSafe(rk) if left in p.null_safe else (df[left] == rk)
        cond = c if cond is None else (cond & c)
    return cond


def cascade_tagged(df: DataFrame, roster: DataFrame, passes: list[Pass], value: str) -> DataFrame:
    """Add ``match_pass`` (1-based, 0 when no pass hits) and ``_hits``, the roster values of the
    first hitting pass, to every row of ``df``."""
    keys = list(dict.fromkeys(left for p in passes for left, _ in p.pairs))
    found = _first_hits(df.select(*keys).distinct(), roster, passes, value)
    found = found.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & df[k].eqNullSafe(found[f"_key_{k}"])
    return df.join(found, same).drop(*[f"_key_{k}" for k in keys])


def _first_hits(names: DataFrame, roster: DataFrame, passes: list[Pass], value: str) -> DataFrame:
    out = names
    for i, p in enumerate(passes, start=1):
        hits = _hits(roster, p, value, i)
        out = out.join(hits, _cond(out, hits, p, i), "left").drop(*[f"_k{i}_{j}" for j in range(len(p.pairs))])
    pass_no = F.lit(0)
    for i in range(len(passes), 0, -1):
        pass_no = F.when(F.col(f"_hit{i}").isNotNull(), F.lit(i)).otherwise(pass_no)
    return out.withColumn("match_pass", pass_no).withColumn(
        "_hits",
        F.coalesce(
            *[F.col(f"_hit{i}") for i in range(1, len(passes) + 1)],
            F.array().cast(T.ArrayType(roster.schema[value].dataType)),
        ),
    ).drop(*[f"_hit{i}" for i in range(1, len(passes) + 1)])


def cascade_match(df: DataFrame, roster: DataFrame, passes: list[Pass], value: str, out_col: str) -> DataFrame:
    """One row per roster row hit in the first hitting pass; rows never hit are dropped."""
    return cascade_tagged(df, roster, passes, value).select(
        *[c for c in df.columns], F.explode("_hits").alias(out_col), "match_pass"
    )
