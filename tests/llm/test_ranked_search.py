"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from pitchside.llm import ranked_search
from pitchside.llm.ranked_search import add_up, search_documents, share_sums


def _terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def expected(documents, items, best=10):
    """Rows (item, rank, document, score) by loops over all pairs."""
    texts = [(doc, Counter(_terms(text))) for doc, text in documents]
    texts = [(doc, tf, sum(tf.values())) for doc, tf in texts if tf]
    n_all, length = len(texts), sum(n for *_, n in texts)
    holds = Counter(term for _, tf, _ in texts for term in tf)
    out = []
    for item, text in items:
        scores = []
        for doc, tf, n in texts:
            m = 25 + 75 * n * n_all // length
            score = 0
            for term in _terms(text):
                if tf[term]:
                    weight = math.floor(1000 * math.log((2 * n_all + 2) / (2 * holds[term] + 1)))
                    score += weight * (1_000_000_000 * tf[term] // (1000 * tf[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def _found(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


def test_shared_sums_add_up_every_term(spark):
    rng = np.random.default_rng(3)
    common = rng.integers(0, 30, 12)
    items = [np.concatenate([common[: rng.integers(0, 12)], rng.integers(0, 200, rng.integers(1, 30))]).astype(np.uint64) for _ in range(60)]
    items.append(np.full(5000, 7, np.uint64))
    plan = share_sums(items)
    assert len(plan.levels) > 1 and len(plan.nodes) < 0.8 * sum(map(len, items[:-1]))
    value = rng.integers(0, 1 << 40, (len(plan.terms), 4))
    sums = np.zeros((plan.size, 4), np.int64)
    sums[: len(value)] = value
    found = add_up(plan.levels, plan.nodes, plan.first, sums)
    assert (found == [value[np.searchsorted(plan.terms, item)].sum(axis=0) for item in items]).all()


def test_ranks_match_all_pairs(spark, monkeypatch):
    # Invented texts, with ties, repeated terms and odd rows.
    rng = random.Random(4)
    words = [f"w{i}é" for i in range(60)] + ["the"] * 40
    documents = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 40, 200])))) for i in range(300)]
    documents += [(i, documents[7][1].upper().replace("É", "é")) for i in range(300, 330)]
    documents += [(400, None), (401, "..."), (402, "the W1é, " * 3000)]
    items = [(f"i{i}", " ".join(rng.choice(words) for _ in range(rng.randrange(1, 25)))) for i in range(40)]
    items += [("long", "w1é the " * 400), ("none", None), ("other", "unheard of"), ("sign", "?!")]
    docs = spark.createDataFrame([(*d, 0, "x") for d in documents], "doc_id long, text string, score int, n string")
    table = spark.createDataFrame([*items, (None, "the w1é")], "item_id string, text string")
    assert _found(ranked_search.ranked_search(docs, table)) == expected(documents, items)
    monkeypatch.setattr(ranked_search, "PART_TERMS", 500)
    assert _found(ranked_search.ranked_search(docs, table, best=3)) == expected(documents, items, 3)


def test_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_search(docs, items.limit(0)).collect() == []
    assert ranked_search.ranked_search(docs.limit(0), items).collect() == []
    assert _found(ranked_search.ranked_search(docs, items.union(items))) == expected([(1, "a b")], [(1, "a")])


def test_items_of_a_benchmark(spark, sf001):
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert _found(search_documents(spark, sf001)) == expected(documents, items)
