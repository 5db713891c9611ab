"""Resampling of documents towards the word statistics of a target collection.

Each document is weighted by how much likelier its words are among target texts than in the corpus.
Runs of words are hashed into buckets; a bucket's gain is the log ratio of its two smoothed
frequencies, in thousandths, and all gains lie in one array, so a document's weight is the mean of the
entries its runs point at. Noise drawn from the document's id turns the weights into a sample without
replacement: the highest sums of weight and noise are drawn, likelier documents more often.

The last score that is still drawn is found by distributed quickselect: random keys of the table serve
as pivots, exact counts of rows before, at and after them narrow the range down to the key sought. Only
the documents drawn are then sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import read
from pitchside.llm.words import ALPHANUMERIC, LOWER, Block, Splitter
from pitchside.operators.ids import row_ids

BUCKETS = 10_000
# Longest run of consecutive words that counts as a feature.
MAX_RUN = 1
# Documents with fewer words are never drawn.
MIN_WORDS = 20
# Percentage of the other documents that is drawn.
PERCENT = 10
SEED = 2024
# Random keys that one pass of the selection compares all remaining rows with.
PIVOTS = 16

# Words longer than this are hashed one by one, the others side by side.
_LONG_WORD = 48


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def extend_crc32(crc: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The crc32 of byte strings with the checksums ``crc``, each followed by ``raw[start:end]``."""
    sizes = ends - starts
    short = np.flatnonzero(sizes <= _LONG_WORD)
    short = short[np.argsort(-sizes[short].astype(np.int8), kind="stable")]
    # Longest first: the words that still have a byte at the present place come first.
    active = np.searchsorted(-sizes[short], -np.arange(_LONG_WORD), side="left")
    state, at = ~crc[short], starts[short]
    for place, n in enumerate(active):
        if not n:
            break
        s = state[:n]
        state[:n] = _CRC[(s ^ raw[at[:n] + place]) & np.uint32(0xFF)] ^ (s >> np.uint32(8))
    out = crc.copy()
    out[short] = ~state
    for i in np.flatnonzero(sizes > _LONG_WORD):
        out[i] = zlib.crc32(raw[starts[i] : ends[i]].tobytes(), int(crc[i]))
    return out


def _features(texts: pa.Array, max_run: int, buckets: int) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
    """Per block of texts: the block, and text and bucket of each run of 1 to ``max_run`` words."""
    for block in Splitter(ALPHANUMERIC).blocks(texts):
        raw = np.append(LOWER[block.raw], np.uint8(0x20))
        space = np.array([len(raw) - 1])
        of_word = block.text_of_word()
        crc = extend_crc32(np.zeros(len(of_word), np.uint32), raw, block.starts, block.ends)
        texts_of, found, last = [of_word], [crc], np.arange(len(of_word))
        for n in range(2, max_run + 1):
            at = block.window_starts(n)
            shorter, gap = crc[np.searchsorted(last, at)], np.repeat(space, len(at))
            crc = extend_crc32(extend_crc32(shorter, raw, gap, gap + 1), raw, block.starts[at + n - 1], block.ends[at + n - 1])
            texts_of.append(of_word[at])
            found.append(crc)
            last = at
        yield block, np.concatenate(texts_of), (np.concatenate(found) % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, max_run: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all ``text`` fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, at in _features(batch.column("text"), max_run, buckets):
                total += np.bincount(at, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # a row per bucket at most
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's frequency in the target and in the corpus, in whole thousandths."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = ((t + 1.0) * (all_corpus + size) / ((s + 1.0) * (all_target + size)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def text_weight(spark: SparkSession, gains: np.ndarray, text: Column, max_run: int = MAX_RUN) -> Column:
    """Struct of a text's ``n_words``, ``n_features`` and ``weight``, the floored mean of its gains."""
    shared = spark.sparkContext.broadcast(gains)  # as long as there are buckets

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, features, weight = (np.zeros(len(texts), np.int64) for _ in range(3))
        for block, of, at in _features(texts, max_run, len(shared.value)):
            part, size = slice(block.low, block.high), block.high - block.low
            words[part], features[part] = block.counts, np.bincount(of, minlength=size)
            total = np.bincount(of, weights=shared.value[at], minlength=size).astype(np.int64)
            weight[part] = total // np.maximum(features[part], 1)
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weight)], names=["n_words", "n_features", "weight"])

    return weigh(text)


def id_noise(doc_id: Column, seed: int) -> Column:
    """Standard Gumbel noise in whole thousandths, fixed by seed and id. A null id counts as empty."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def kth_key(rows: DataFrame, keys: list[str], k: int, pivots: int = PIVOTS) -> tuple | None:
    """The ``k``-th smallest (from 1) of the composite ``keys`` of ``rows``, nulls first; None if
    there are fewer rows. ``rows`` should be stored, since each pass reads them."""
    key = F.struct(*keys)
    types = [rows.schema[name].dataType for name in keys]

    def fixed(values) -> Column:
        return F.struct(*[F.lit(v).cast(t).alias(name) for name, v, t in zip(keys, values, types)])

    left, sought, trial = rows.select(*keys), k, 0
    while True:
        # Random rows: the first by a hash that changes with each pass.
        drawn = left.orderBy(F.xxhash64(*keys, F.lit(trial)), *keys).limit(pivots).distinct().sort(*keys).collect()
        if not drawn:
            return None
        ordered = [tuple(r) for r in drawn]
        counts = left.agg(
            *[F.count_if(key < fixed(p)).alias(f"before{i}") for i, p in enumerate(ordered)],
            *[F.count_if(key == fixed(p)).alias(f"at{i}") for i, p in enumerate(ordered)],
            F.count("*").alias("all"),
        ).first()
        if sought > counts["all"]:
            return None
        low = None
        for i, pivot in enumerate(ordered):
            if sought <= counts[f"before{i}"]:
                left = left.where(key < fixed(pivot))
                break
            if sought <= counts[f"before{i}"] + counts[f"at{i}"]:
                return pivot
            low = i
        if low is not None:
            left = left.where(key > fixed(ordered[low]))
            sought -= counts[f"before{low}"] + counts[f"at{low}"]
        trial += 1


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    columns: tuple[str, ...] = ("doc_id",),
    max_run: int = MAX_RUN,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Every document with ``n_features``, ``weight``, ``score`` and its ``rank`` among those drawn
    (null for the others), beside the chosen ``columns`` of ``documents``; a chosen column named like
    one of the four gives way to it.

    Drawn are ``percent`` of the documents with at least ``min_words`` words, highest scores first,
    ties to the smaller ``doc_id``. Null texts have no words. Rows are judged one by one, so repeated
    rows may all be drawn; a null id counts as the smallest. Without target texts all gains come from
    smoothing alone."""
    spark = documents.sparkSession
    gains = bucket_gains(bucket_counts(documents, max_run, buckets), bucket_counts(target, max_run, buckets))
    results = ("n_features", "weight", "score", "rank")
    kept = [F.col(c) for c in columns if c not in results]
    weighed = documents.select(*kept, F.col("doc_id").alias("_id"), text_weight(spark, gains, F.col("text"), max_run).alias("_w"))
    score = F.col("_w.weight") + id_noise(F.col("_id"), seed)
    scored = weighed.select(
        "*", "_w.n_features", "_w.weight", score.alias("score"), (-score).alias("_order"), (F.col("_w.n_words") >= min_words).alias("_enough")
    ).drop("_w").checkpoint()
    enough = scored.where("_enough")
    wanted = percent * enough.count() // 100
    last = kth_key(enough, ["_order", "_id"], wanted) if wanted else None
    unranked = F.lit(None).cast("long").alias("rank")
    names = [*[c for c in columns if c not in results], *results]
    if last is None:
        return scored.withColumn("rank", unranked).select(*names)
    limit = F.struct(F.lit(last[0]).cast("long").alias("_order"), F.lit(last[1]).cast(scored.schema["_id"].dataType).alias("_id"))
    drawn = F.col("_enough") & (F.struct("_order", "_id") <= limit)
    ranked = row_ids(scored.where(drawn), "rank", ["_order", "_id"])
    # Repeated rows may tie for the last places.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.select(*names).unionByName(scored.where(~drawn).withColumn("rank", unranked).select(*names))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark's items."""
    return resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
