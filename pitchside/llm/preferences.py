"""Preference examples for training on pairs of a chosen and a rejected conversation.

The turns that both conversations share from the start are rendered once, as the prompt. What
follows is rendered for each side as its completion, with the spans that carry loss: the texts
of the assistant's turns, without role marks and without anything a user said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(CLOSE))), "")


def _mask(turns: Column) -> Column:
    """Spans (start, end; code points, end exclusive) of the learned texts in the rendering."""
    empty = F.array().cast("array<struct<start: int, end: int>>")

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_head(turn))
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(CLOSE)).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per ``pair_id`` from ``turns(pair_id, chosen, turn, role, text)``, where
    ``chosen`` tells the side: ``prompt``, ``n_prompt_turns``, ``chosen``, ``chosen_mask``,
    ``rejected``, ``rejected_mask`` and ``differs``.

    Turns are ordered by number. All different rows for one turn of a side are rendered, ordered
    by role and text; they still count as one turn. A null role is rendered as an empty one, and
    so is a null text where the side has no other text for that turn. Rows with a null pair, side or
    turn belong to no conversation. A pair that lacks a side, or whose sides are equal, keeps its
    row, with an empty completion; ``differs`` is false for equal sides. Turns meet as sets before
    a conversation is put together, so repeated rows do not travel."""
    known = turns.where(F.col("pair_id").isNotNull() & F.col("chosen").isNotNull() & F.col("turn").isNotNull())
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), "text")

    def rows(of_side: Column) -> Column:
        found = F.collect_set(F.when(of_side, said))
        texts = F.filter(found, lambda t: t["text"].isNotNull())
        empty = F.transform(found, lambda t: F.struct(t["role"].alias("role"), F.lit("").alias("text")))
        return F.sort_array(F.when(F.size(texts) > 0, texts).otherwise(empty))

    met = known.groupBy("pair_id", "turn").agg(rows(F.col("chosen")).alias("yes"), rows(~F.col("chosen")).alias("no"))
    pairs = met.groupBy("pair_id").agg(F.array_sort(F.collect_list(F.struct("turn", "yes", "no"))).alias("turns"))
    first_apart = F.array_min(F.transform(F.filter("turns", lambda t: t["yes"] != t["no"]), lambda t: t["turn"]))
    pairs = pairs.withColumn("apart", first_apart)

    def side(name: str, common: bool) -> Column:
        def belongs(t: Column) -> Column:
            shared = F.col("apart").isNull() | (t["turn"] < F.col("apart"))
            return (F.size(t[name]) > 0) & (shared if common else ~shared)

        return F.transform(F.filter("turns", belongs), lambda t: t[name])

    parts = pairs.select("pair_id", "apart", side("yes", True).alias("both"), F.flatten(side("yes", False)).alias("yes"), F.flatten(side("no", False)).alias("no"))
    return parts.select(
        "pair_id",
        _render(F.flatten("both")).alias("prompt"),
        F.size("both").alias("n_prompt_turns"),
        _render(F.col("yes")).alias("chosen"),
        _mask(F.col("yes")).alias("chosen_mask"),
        _render(F.col("no")).alias("rejected"),
        _mask(F.col("no")).alias("rejected_mask"),
        F.col("apart").isNotNull().alias("differs"),
    )
