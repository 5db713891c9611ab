"""Resampling against a plain computation of the same sample."""

import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from pitchside.llm.resampling import kth_key, resample, resample_documents


def _runs(text, longest):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(documents, target, percent, longest=1, buckets=10_000, seed=2024):
    """Rows (id, features, weight, score, rank) in order of id, by loops over all texts."""
    corpus, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((corpus, [t for _, t in documents]), (wanted, target)):
        for text in texts:
            for run in _runs(text, longest)[1]:
                counts[zlib.crc32(run) % buckets] += 1
    all_corpus, all_wanted = sum(corpus), sum(wanted)
    rows, enough = [], []
    for doc, text in documents:
        n_words, runs = _runs(text, longest)
        total = 0
        for run in runs:
            s, t = corpus[zlib.crc32(run) % buckets], wanted[zlib.crc32(run) % buckets]
            total += math.floor(1000 * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_wanted + buckets))))
        weight = total // len(runs) if runs else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(runs), weight, score, None])
        if n_words >= 20:
            enough.append(rows[-1])
    enough.sort(key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(enough[: percent * len(enough) // 100], 1):
        row[4] = rank
    return sorted(rows, key=str)


def _found(df):
    return sorted(([r.doc_id, r.n_features, r.weight, r.score, r["rank"]] for r in df.collect()), key=str)


def test_sample_matches_plain_computation(spark):
    # Invented texts.
    rows = [(i, " ".join(f"{'Wé'[: i % 3]}{(i * j) % 37}x" for j in range(i % 60))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, " ?! "), (503, "y" * 5000 + " word" * 30), (None, "w1x " * 25), (504, "A-b " * 4000)]
    target = [("w1x w2x W3X w4x " * 3,), (None,), ("",)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rank int")
    items = spark.createDataFrame(target, "text string")
    for longest, buckets in ((1, 10_000), (3, 50)):
        found = resample(docs, items, percent=30, columns=("doc_id", "rank"), max_run=longest, buckets=buckets)
        assert _found(found) == expected(rows, [t for t, in target], 30, longest, buckets)


def test_repeated_rows_fill_the_sample_exactly(spark):
    rows = [(7, "same words again " * 10)] * 50
    found = resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "text string"), percent=50)
    ranks = [r["rank"] for r in found.collect()]
    assert len(ranks) == 50 and sorted(r for r in ranks if r) == list(range(1, 26))


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).collect() == []
    (row,) = resample(spark.createDataFrame([(1, "word " * 30)], none.schema), none).collect()
    assert row.n_features == 30 and row["rank"] is None


@pytest.mark.parametrize("k", [1, 2, 500, 999, 1000])
def test_selection_finds_any_place(spark, k):
    rows = spark.range(1000).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 10 > 0, F.floor(F.col("id") / 3)).alias("b"))
    ordered = [tuple(r) for r in rows.orderBy("a", "b").collect()]
    assert kth_key(rows, ["a", "b"], k, pivots=3) == ordered[k - 1]
    assert kth_key(rows, ["a", "b"], 1001) is None


def test_documents_of_a_corpus(spark, sf001):
    documents = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    items = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert _found(resample_documents(spark, sf001)) == expected(documents, items, 10)
