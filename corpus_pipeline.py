"""A training corpus from raw documents, in stages that can be run and resumed one by one.

Texts of low quality go first, so that the costlier stages read less; then near duplicates, test
items of benchmarks, and what exceeds the mixture's target weights. The rest is cut into shards.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.contamination import benchmark_hits, contaminated, without_hits
from pitchside.llm.curve_shards import cut_shards, document_dims
from pitchside.llm.mixture import DOMAIN_WEIGHTS, mix_sources, with_domain
from pitchside.llm.near_duplicates import near_duplicates
from pitchside.llm.quality import THRESHOLD, fit_quality, quality_score
from pitchside.llm.tables import read
from pitchside.sources.sinks import path_exists, read_text, write_text

# Words kept by the mixture. No document repeats, so weights are met as far as sources last.
MIXTURE_SHARE = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from all labels."""
    weights = fit_quality(docs, read(spark, root, "labels"))
    return docs.where(quality_score(spark, weights, F.col("text")) >= THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a notable share of benchmark text, and without the little they have."""
    found = benchmark_hits(spark, read(spark, root, "benchmark"), F.col("text"))
    clean = docs.withColumn("_found", found).where(~contaminated(F.col("_found")))
    cut = clean.withColumn("text", without_hits(F.col("text"), F.col("_found")))
    n_chars = F.when(F.size("_found.spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(*docs.columns)


def keep_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that bring domains and languages to their target weights."""
    mixed = mix_sources(with_domain(docs), ["domain", "lang", "source"], DOMAIN_WEIGHTS, fraction=MIXTURE_SHARE)
    return mixed.select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return cut_shards(docs, document_dims(F.length("text")), [F.col("doc_id"), F.xxhash64("text")])


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixture", keep_mixture),
    ("shards", shard),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The sharded corpus. Each stage's documents are written under ``folder`` before the next stage
    reads them, so a lost executor never sets the job back by more than a stage. A run that was stopped
    continues after its last finished stage when it is given its folder again; by default it gets a new
    one in the session's checkpoint directory."""
    folder = folder or f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        done = f"{folder}/{i}.done"
        if not path_exists(spark, done):
            attempt = f"{i}-{uuid.uuid4().hex}"
            stage(spark, docs, root).write.parquet(f"{folder}/{attempt}")
            write_text(spark, folder, f"{i}.done", attempt)
        docs = spark.read.parquet(f"{folder}/{read_text(spark, done)}")
    return docs
