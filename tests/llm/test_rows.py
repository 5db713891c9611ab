"""Search, mixing, sharding and preference formatting on small rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from pitchside.llm import curve_shards
from pitchside.llm.collision_search import nearest_vectors
from pitchside.llm.curve_shards import curve_order, cut_shards, hilbert_index, text_cuts
from pitchside.llm.mixture import mix_sources
from pitchside.llm.preferences import preference_examples


def test_search_recall_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((900, 16)) * rng.uniform(0.5, 2, (900, 1))
    vectors[10] = vectors[11]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, [1.0] * 16), (2004, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = nearest_vectors(table, table.where("vec_id % 20 = 0"), nearest=10).collect()
    hits = 0
    for q in range(0, 900, 20):
        products = vectors @ vectors[q]
        products[q] = -np.inf
        mine = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(abs(r.score - products[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.argsort(-products)[:10].tolist()))
    assert hits >= 0.9 * 450
    assert all(r.query_id < 2000 and r.vec_id < 2000 for r in rows)


def test_search_recall_with_unequal_lengths(spark):
    rng = np.random.default_rng(5)
    even = rng.standard_normal((6000, 64))
    even /= np.linalg.norm(even, axis=1)[:, None]
    one_long = np.ones((6000, 1))
    one_long[100] = 3
    for lengths in (one_long, rng.lognormal(0, 0.1, (6000, 1))):
        vectors = even * lengths
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = {}
        for r in nearest_vectors(table, table.where("vec_id % 100 = 0")).collect():
            found.setdefault(r.query_id, set()).add(r.vec_id)
        products = vectors[::100] @ vectors.T
        products[np.arange(60), np.arange(0, 6000, 100)] = -np.inf
        hits = sum(len(found[100 * i] & set(np.argsort(-p)[:20].tolist())) for i, p in enumerate(products))
        assert hits >= 0.9 * 20 * 60


def test_curve_visits_neighbouring_cells(spark):
    for dims, bits in ((2, 3), (3, 2)):
        side = 1 << bits
        cell = F.array(*[(F.floor(F.col("id") / side**i) % side).cast("int") for i in range(dims)])
        rows = spark.range(side**dims).select(cell.alias("c")).withColumn("at", hilbert_index(F.col("c"), dims, bits)).orderBy("at").collect()
        assert [r["at"] for r in rows] == list(range(side**dims))
        assert {sum(abs(a - b) for a, b in zip(x.c, y.c)) for x, y in zip(rows, rows[1:])} == {1}


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, (i * 7) % 50, None if i % 9 == 0 else i % 5, -1) for i in range(101)]
    df = spark.createDataFrame(rows, "doc_id long, a int, b int, shard int")
    found = cut_shards(df, [F.col("a"), F.col("b")], [F.col("doc_id")], shards=8).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert {len(s) for s in slots.values()} == {12, 13} and len(slots) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert cut_shards(df.limit(0), [F.col("a")], [F.col("doc_id")]).collect() == []


def test_texts_with_a_common_start_lie_in_different_cells(spark, monkeypatch):
    rows = [(i, None if i % 50 == 0 else f"https://example.org/{'hot' if i % 3 == 0 else i % 40:>03}") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string")
    for few in (100_000, 5):
        monkeypatch.setattr(curve_shards, "SMALL_VALUES", few)
        cuts = text_cuts(df, "source", 32)
        assert 20 <= len(set(cuts)) <= 32
        ordered = curve_order(df, [F.col("source")]).groupBy("curve").agg(F.count_distinct("source").alias("n"), F.min("source").alias("low"), F.max("source").alias("high"))
        cells = ordered.orderBy("curve").collect()
        assert len(cells) >= 20 and max(r.n for r in cells) <= 3
        assert all(a.high < b.low for a, b in zip(cells, cells[1:]))


def test_shortages_go_to_siblings_before_ancestors(spark):
    rng = random.Random(3)
    sizes = {("x", "a"): 100, ("x", "b"): 1000, ("y", "a"): 1000, (None, "a"): 50}
    rows = [(10_000 * k + i, *leaf, "one two three four five") for k, (leaf, n) in enumerate(sizes.items()) for i in range(n)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (99_999, "y", "a", None)], "doc_id long, domain string, source string, text string")
    used = mix_sources(df, ["domain", "source"], {"domain": {"x": 2}}, fraction=0.4)
    words = {(r.domain, r.source): r["count"] * 5 for r in used.where("text is not null").groupBy("domain", "source").count().collect()}
    # 4,300 words: 250 are all that the null domain has; x gets two thirds of the rest, of which
    # source a supplies its 500.
    assert words[None, "a"] == 250 and words["x", "a"] == 500
    assert abs(words["x", "b"] - 2200) <= 5 and abs(words["y", "a"] - 1350) <= 5
    again = mix_sources(df, ["domain", "source"], {"domain": {"y": 0}}, fraction=1.5, epochs=3)
    counts = again.groupBy("doc_id").agg(F.count("*").alias("n"), F.count_distinct("epoch").alias("e")).where("n != e or n > 3")
    assert counts.count() == 0 and again.where("domain = 'y'").count() == 0


def test_excluded_sources_take_no_budget_and_columns_stay(spark):
    rows = [(i, "ab"[i % 2], "xy"[i // 2 % 2], "one two", i, -i, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, domain string, source string, text string, whole int, rest int, n_source int")
    mixed = mix_sources(df, ["domain", "source"], {"source": {"x": 0}}, fraction=0.5)
    # Half of the corpus is wanted, and half of it is left out: all the others are needed.
    assert sorted(r.doc_id for r in mixed.collect()) == [i for i in range(2000) if i // 2 % 2]
    assert mixed.columns == [*df.columns, "epoch"] and mixed.where("whole != doc_id or rest != -doc_id or n_source != doc_id").isEmpty()
    uneven = mix_sources(df, ["domain", "source"], {"domain": {"a": 3}, "source": {"x": 0}}, fraction=0.25)
    assert [uneven.where(F.col("domain") == d).count() for d in "ab"] == [375, 125]


def test_shared_turns_become_the_prompt(spark):
    # Invented chat turns.
    turns = [(1, True, 0, "user", "Hi"), (1, False, 0, "user", "Hi"), (1, False, 0, "user", "Hi"), (1, True, 1, "assistant", "Yés."), (1, False, 1, "assistant", "No"),
             (1, False, 2, "user", "Why?"), (2, True, 0, "user", None), (2, False, 0, "user", None), (3, True, 0, "assistant", "alone"), (None, True, 0, "user", "lost")]
    rows = {r.pair_id: r for r in preference_examples(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string")).collect()}
    one = rows[1]
    assert one.prompt == "<|im_start|>user\nHi<|im_end|>\n" and one.n_prompt_turns == 1
    assert [one.chosen[a:b] for a, b in one.chosen_mask] == ["Yés."] and [one.rejected[a:b] for a, b in one.rejected_mask] == ["No"]
    assert "Why?" in one.rejected and not rows[2].differs and rows[2].chosen == ""
    assert rows[3].rejected == "" and rows[3].n_prompt_turns == 0 and len(rows) == 3


def test_all_texts_of_a_turn_are_rendered(spark):
    # Invented chat turns.
    turns = [(1, side, 0, *said) for side in (True, False) for said in (("user", "b"), ("user", "a"), ("user", "a"), ("assistant", None), (None, None))]
    turns += [(1, True, 1, "assistant", "x"), (1, True, 1, "assistant", "y"), (1, False, 1, "assistant", "x"), (1, False, 2, "user", None)]
    (row,) = preference_examples(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string")).collect()
    assert row.prompt == "<|im_start|>user\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n" and row.n_prompt_turns == 1
    assert [row.chosen[a:b] for a, b in row.chosen_mask] == ["x", "y"]
    assert row.rejected == "<|im_start|>assistant\nx<|im_end|>\n<|im_start|>user\n<|im_end|>\n" and row.differs
