"""Mixing sources to target weights by hierarchical budgets.

The sources form a tree (such as domain, language, source). A token budget flows from the root
down: siblings share it by weight, but none gets more than its subtree can supply in the allowed
epochs. What one sibling cannot supply goes to the others by weight; only what all siblings
together lack stays with the ancestors' other branches. Each leaf then gives whole epochs and,
for the rest, a prefix of its documents in a seeded random order.

Everything is DataFrame functions. Budgets are worked out on one row per tree node. A leaf's
prefix is found from token sums per slice of the random order, and only the slice where the
budget ends is read row by row, so a leaf with a third of all rows needs no single large sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import read
from pitchside.operators.joins import small

SLICES = 1024


def count_words(text: Column) -> Column:
    """Words between blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _equal(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Null-safe equality on ``names``; in ``right`` they carry the prefix ``n_``."""
    out = F.lit(True)
    for name in names:
        out = out & left[name].eqNullSafe(right[f"n_{name}"])
    return out


def _shares(siblings: DataFrame, parent: list[str]) -> DataFrame:
    """``share`` for rows with weight, capacity and the parent's ``budget``: the level at which
    min(capacity, weight * level) adds up to the budget, found in order of capacity to weight."""
    by = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = by.orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).asc_nulls_last(), "name")
    earlier, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0))
    weights = F.sum("weight").over(onwards)
    return (
        siblings.withColumn("_level", F.when((left > 0) & (weights > 0), left / weights))
        .withColumn("_level", F.coalesce(F.max("_level").over(by), F.lit(0.0)))
        .withColumn("share", F.least(F.col("capacity").cast("double"), F.col("weight") * F.col("_level")))
        .drop("_level")
    )


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    weight = F.lit(1.0)
    for name, value in weights.get(level, {}).items():
        weight = F.when(F.col(level).cast("string") == name, F.lit(float(value))).otherwise(weight)
    return weight


def budget_leaves(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, epochs: int) -> DataFrame:
    """Token ``share`` of each leaf: ``leaves`` has one row for each value of ``levels`` and its
    ``tokens``. ``weights[level][name]`` defaults to 1 for names not listed; 0 excludes a node, whose
    leaves then supply nothing to any of its ancestors."""
    excluded = F.lit(False)
    for level in levels:
        excluded = excluded | (_weight(level, weights) <= 0)
    supply = F.when(excluded, F.lit(0)).otherwise(F.col("tokens") * epochs)
    nodes = leaves.withColumns({"supply": supply, "share": F.lit(None).cast("double")})
    for i, level in enumerate(levels):
        parent, path = levels[:i], levels[: i + 1]
        siblings = nodes.groupBy(*path).agg(F.sum("supply").alias("capacity"), F.first("share").alias("budget"))
        siblings = siblings.withColumns({"weight": _weight(level, weights), "name": F.col(level).cast("string"), "budget": F.coalesce("budget", F.lit(float(budget)))})
        shared = _shares(siblings, parent).select(*[F.col(c).alias(f"n_{c}") for c in path], F.col("share").alias("n_share"))
        nodes = nodes.join(shared, _equal(nodes, shared, path)).withColumn("share", F.col("n_share")).drop(
            "n_share", *[f"n_{c}" for c in path]
        )
    return nodes.drop("supply")


def mix_sources(
    df: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str, float]],
    fraction: float,
    epochs: int = 1,
    seed: int = 0,
    identity: tuple[str, ...] = ("doc_id", "text"),
    text: str = "text",
) -> DataFrame:
    """The rows of ``df`` that make up a mixture of ``fraction`` times its words, with ``epoch``.

    A row appears once for each epoch in which it is used, at most ``epochs`` times. In the last
    epoch of a leaf a row is taken while the words before it fall short of the leaf's share.
    Rows equal in ``identity`` have one place in the order and are taken together. Null level
    values form nodes of their own. Rows without words are taken like others and add nothing. All other
    columns stay, whatever their names, except one named ``epoch``."""
    key = F.xxhash64(F.lit(seed), *identity)
    # The row travels as one column, so its columns can't clash with those added here.
    whole_row = F.struct(*[c for c in df.columns if c != "epoch"]).alias("_row")
    rows = df.select(whole_row, *levels, key.alias("_key"), F.pmod(F.shiftright(key, 54), F.lit(SLICES)).alias("_slice"))
    words = count_words(F.col("_row").getField(text))
    sums = rows.groupBy(*levels, "_slice").agg(F.sum(words).alias("tokens")).checkpoint()
    leaves = sums.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shares = budget_leaves(leaves, levels, weights, total * fraction, epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("share") / F.col("tokens") + 1e-9)).otherwise(F.lit(0))
    plan = shares.withColumn("whole", whole).select(
        *[F.col(c).alias(f"n_{c}") for c in levels], "whole", (F.col("share") - F.col("whole") * F.col("tokens")).alias("rest")
    ).checkpoint()

    # The slice of each leaf in which the rest of its share ends, and the words before that slice.
    before = Window.partitionBy(*levels).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sums.withColumn("_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    last = (
        slices.join(plan, _equal(slices, plan, levels))
        .where((F.col("rest") > 0.5) & (F.col("_before") < F.col("rest")) & (F.col("_before") + F.col("tokens") >= F.col("rest") - 0.5))
        .groupBy(*[f"n_{c}" for c in levels]).agg(F.min_by(F.struct("_slice", "_before", "rest"), "_slice").alias("_end"))
        .select(*[f"n_{c}" for c in levels], "_end._before", "_end.rest", F.col("_end._slice").alias("n__slice"))
    )
    inside = rows.select(*levels, "_slice", "_key", words.alias("_words"))
    ending = inside.join(small(last), _equal(inside, last, [*levels, "_slice"]))
    running = Window.partitionBy(*levels).orderBy("_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tied = Window.partitionBy(*levels, "_key")
    cuts = (
        ending.withColumn("_start", F.col("_before") + F.sum("_words").over(running) - F.sum("_words").over(tied))
        .where(F.col("_start") < F.col("rest"))
        .groupBy(*[f"n_{c}" for c in levels], F.col("n__slice").alias("_last")).agg(F.max("_key").alias("_cut"))
        .withColumnsRenamed({f"n_{c}": f"c_{c}" for c in levels})
    )
    same = F.lit(True)
    for c in levels:
        same = same & F.col(f"n_{c}").eqNullSafe(F.col(f"c_{c}"))
    plan = plan.join(cuts, same, "left").drop(*[f"c_{c}" for c in levels]).checkpoint()

    partial = (F.col("_slice") < F.col("_last")) | ((F.col("_slice") == F.col("_last")) & (F.col("_key") <= F.col("_cut")))
    times = F.col("whole") + F.coalesce(partial, F.lit(False)).cast("int")
    used = rows.join(small(plan), _equal(rows, plan, levels)).withColumn("_times", times.cast("int")).where("_times > 0")
    return used.select("_row.*", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))


# Words wanted from each of four domains and from English, in proportion to their siblings.
DOMAIN_WEIGHTS = {"domain": {"0": 4, "1": 3, "2": 2, "3": 1}, "lang": {"en": 3}}


def with_domain(documents: DataFrame) -> DataFrame:
    """The corpus has no domain column: sources fall into four domains by a hash of their name."""
    return documents.withColumn("domain", F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(4)))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """A mixture as large as the corpus: rich domains are trimmed, poor ones repeat up to four
    times. One row per document and epoch used."""
    documents = with_domain(read(spark, root, "documents"))
    mixed = mix_sources(documents, ["domain", "lang", "source"], DOMAIN_WEIGHTS, fraction=1.0, epochs=4)
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", count_words(F.col("text")).alias("n_words"))
