"""Text quality by logistic regression on hashed word n-grams.

Words and runs of signs are hashed singly and in pairs into ``2**BITS`` buckets; a text's
features are its bucket counts over the square root of their number, so a score is one sparse
dot product with the weights. The weights come from follow-the-regularised-leader updates with
per-coordinate step sizes and an L1 term that keeps rare buckets at zero.

Fitting reads a bounded sample of labelled texts (``MAX_EXAMPLES``, spread by a hash of the
id), turns them into features on the executors and runs the sequential updates in one task.
Scoring covers every text whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import read, remainder
from pitchside.llm.words import LETTERS_AND_SIGNS, Splitter

BITS = 18
# Labelled texts used for fitting, about; more change held-out accuracy little.
MAX_EXAMPLES = 8_000
EPOCHS = 3
# A text scoring at least this much counts as good.
THRESHOLD = 0.7

# Step size, its smoothing, and the L1 and L2 terms of the updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1


def _buckets(splitter: Splitter, texts: pa.Array):
    """Per block of texts: (low, high, number of features per text, buckets in text order)."""
    for block in splitter.blocks(texts):
        words = splitter.word_hashes(block)
        pairs = block.window_starts(2)
        of = np.concatenate([block.text_of_word(), block.text_of_word()[pairs]])
        at = np.concatenate([words, splitter.window_hashes(words, pairs, 2)]) >> np.uint64(64 - BITS)
        order = np.argsort(of, kind="stable")
        yield block.low, block.high, np.bincount(of, minlength=block.high - block.low), at[order].astype(np.int32)


def _features(batches):
    splitter = Splitter(LETTERS_AND_SIGNS)
    for batch in batches:
        for low, high, counts, at in _buckets(splitter, batch.column("text")):
            rows = np.split(at, np.cumsum(counts)[:-1])
            part = batch.slice(low, high - low)
            yield pa.RecordBatch.from_arrays(
                [part.column("at"), part.column("good"), pa.array([r.tobytes() for r in rows], pa.binary())],
                names=["at", "good", "buckets"],
            )


class FollowTheLeader:
    """Logistic regression fitted one example at a time. The last weight is the bias."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, at: np.ndarray, x: np.ndarray, good: float) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - good) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / ALPHA * w
        self.n[at] += g * g


def _fit(batches):
    size = 1 << BITS
    examples = []
    for batch in batches:
        for good, buckets in zip(batch.column("good").to_pylist(), batch.column("buckets").to_pylist()):
            at, count = np.unique(np.frombuffer(buckets, np.int32), return_counts=True)
            x = count / np.sqrt(max(count.sum(), 1))
            examples.append((np.append(at, size).astype(np.int32), np.append(x, 1).astype(np.float32), float(good)))
    model = FollowTheLeader(size)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            model.learn(*examples[i])
    yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype(np.float32).tobytes()], pa.binary())], names=["weights"])


def fit_quality(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Weights learned from ``labels(doc_id, quality)`` and the texts of ``documents``.

    Labels that are null or without a text are passed over; rows repeated in either table
    count as often as they occur. Without any labelled text all weights are 0, and every text
    scores 0.5."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, max_examples / max(known.count(), 1))
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = F.broadcast(  # about max_examples rows
        known.where(spread < int(share * (1 << 30))).select("doc_id", (F.col("quality") == 1).cast("double").alias("good"))
    )
    examples = documents.select("doc_id", "text").join(chosen, "doc_id").select(F.xxhash64("doc_id", "text").alias("at"), "good", "text")
    features = examples.mapInArrow(_features, "at long, good double, buckets binary")
    weights = features.repartition(1).sortWithinPartitions("at").mapInArrow(_fit, "weights binary").first()
    return np.frombuffer(weights["weights"], np.float32) if weights else np.zeros((1 << BITS) + 1, np.float32)


def quality_score(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """Probability that a text is good, 0 to 1; null and empty texts get the bias alone."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        out = np.zeros(len(texts))
        for low, high, counts, at in _buckets(Splitter(LETTERS_AND_SIGNS), texts):
            total = np.bincount(np.repeat(np.arange(high - low), counts), weights=w[at], minlength=high - low)
            out[low:high] = total / np.sqrt(np.maximum(counts, 1))
        return pa.array(1 / (1 + np.exp(-np.clip(out + w[-1], -35, 35))))

    return score(text)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out quarter.

    One row per row of ``documents``; a null ``doc_id`` is never held out."""
    documents = read(spark, root, "documents")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    weights = fit_quality(documents, read(spark, root, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(spark, weights, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
