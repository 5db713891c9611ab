"""Groups of near-duplicate texts by MinHash with sequential Bayesian verification.

A text's set holds its distinct runs of five words. Texts with equal sets are one class with one
representative, and only representatives are compared:

1. Bands of the MinHash signature put similar sets into common buckets.
2. Two signatures in a bucket are compared batch by batch. A pair is dropped as soon as the
   posterior probability that its similarity reaches the limit falls below ``MISS``.
3. Survivors are verified exactly on their full sets.

A bucket can hold a large share of all texts, so it never lists all its pairs. First, blocks of a
bucket propose only links that could connect their members, strongest first; a few members
present in every block tie the blocks together. After these links are verified and followed,
most buckets hold a single group. In the others, members outside the largest group are compared
with all the rest, block by block, so no link between different groups is missed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.groups import whole_groups
from pitchside.llm.tables import read
from pitchside.llm.words import LOWER, NOT_BLANK, Splitter
from pitchside.operators.graph import connected_components

SHINGLE = 5
# Texts are linked at this share of common shingles, in percent.
SIMILAR = 75
# Four hashes in each of 28 bands: a pair at the limit shares no bucket once in 40,000.
BANDS, ROWS = 28, 4
HASHES = BANDS * ROWS
# Hashes compared before the posterior is looked at again, and the accepted chance of a miss.
BATCH = 16
MISS = 1e-4
# Members of a bucket compared in one piece, and about how many of a large bucket are in all.
BLOCK, TIES = 512, 16


def _shingles(splitter: Splitter, texts: pa.Array):
    """Per block of texts: (low, high, text of each shingle, distinct shingles in order)."""
    for block in splitter.blocks(texts):
        words = splitter.word_hashes(block)
        starts = block.window_starts(SHINGLE)
        brief = np.flatnonzero((block.counts > 0) & (block.counts < SHINGLE))
        whole = splitter.window_hashes(words, block.first[brief], block.counts[brief])
        of = np.concatenate([block.text_of_word()[starts], brief])
        values = np.concatenate([splitter.window_hashes(words, starts, SHINGLE), whole])
        order = np.lexsort((values, of))
        of, values = of[order], values[order]
        new = np.ones(len(of), bool)
        new[1:] = (of[1:] != of[:-1]) | (values[1:] != values[:-1])
        yield block.low, block.high, of[new], values[new]


def _sketch(batches):
    """Size of each text's set, a 128-bit sum that names the set, and its signature."""
    splitter = Splitter(NOT_BLANK, LOWER)
    factors = np.random.default_rng(7).integers(0, 1 << 63, HASHES + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for low, high, of, values in _shingles(splitter, batch.column("text")):
            size = np.bincount(of, minlength=high - low)
            filled = np.flatnonzero(size)
            starts = np.searchsorted(of, filled)
            signatures = np.zeros((high - low, HASHES), np.uint32)
            names = np.zeros((high - low, 2), np.uint64)
            if len(filled):
                for i in range(HASHES):
                    signatures[filled, i] = np.minimum.reduceat((values * factors[i]) >> np.uint64(32), starts)
                names[filled, 0] = np.add.reduceat(values, starts)
                names[filled, 1] = np.add.reduceat((values ^ (values >> np.uint64(29))) * factors[-1], starts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(low, high - low),
                    pa.array(size.astype(np.int64)),
                    pa.array([n.tobytes() for n in names], pa.binary()),
                    pa.array([s.tobytes() for s in signatures], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "name", "signature"],
            )


def _sets(batches):
    splitter = Splitter(NOT_BLANK, LOWER)
    for batch in batches:
        for low, high, of, values in _shingles(splitter, batch.column("text")):
            parts = np.split(values, np.searchsorted(of, np.arange(1, high - low)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rep").slice(low, high - low), pa.array([p.tobytes() for p in parts], pa.binary())], names=["rep", "shingles"]
            )


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """True if two sets, as sorted distinct hashes, share SIMILAR percent of their union."""
    if 100 * min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= SIMILAR * (len(both) - common)


def fewest_matches() -> tuple[int, ...]:
    """For each number of batches compared: matches below which a pair is dropped, from a uniform
    prior on the similarity."""
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            density = np.exp(log - log.max())
            if density[s >= SIMILAR / 100].sum() >= MISS * density.sum():
                out.append(m)
                break
    return tuple(out)


def surviving(signatures: np.ndarray, i: np.ndarray, j: np.ndarray, fewest: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs ``i, j`` of signatures that may be similar, and their matches."""
    matches = np.zeros(len(i), np.int32)
    for batch, least in enumerate(fewest):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches += (signatures[i, part] == signatures[j, part]).sum(1)
        stay = matches >= least
        i, j, matches = i[stay], j[stay], matches[stay]
    return i, j, matches


class _Groups:
    """Which of a few items are connected so far."""

    def __init__(self, labels):
        self.up = {label: label for label in labels}

    def find(self, x):
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x

    def join(self, a, b) -> bool:
        a, b = self.find(a), self.find(b)
        self.up[a] = b
        return a != b


def _bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def _signatures(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _propose(batches, fewest: tuple[int, ...]):
    """Links that could connect the members of each block of a bucket, strongest first."""
    for table in whole_groups(batches, "at"):
        reps, signatures = table.column("rep").to_numpy(), _signatures(table.column("signature"))
        bounds = _bounds(table.column("at").to_numpy())
        a, b = [], []
        for low, high in zip(bounds[:-1], bounds[1:]):
            i, j = np.triu_indices(high - low, 1)
            i, j, matches = surviving(signatures, i + low, j + low, fewest)
            groups, left = _Groups(range(low, high)), high - low - 1
            for k in np.argsort(-matches, kind="stable"):
                if not left:
                    break
                if groups.join(int(i[k]), int(j[k])):
                    left -= 1
                    a.append(reps[i[k]])
                    b.append(reps[j[k]])
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b), pa.int64()), pa.array(np.maximum(a, b), pa.int64())], names=["a", "b"])


def _connect(batches, fewest: tuple[int, ...]):
    """Verified links between groups: members outside a bucket's largest group against a block
    of all members."""
    for table in whole_groups(batches, "at"):
        reps, labels = table.column("rep").to_numpy(), table.column("component").to_numpy()
        outside, band = table.column("outside").to_numpy(zero_copy_only=False), table.column("band").to_numpy()
        signatures = _signatures(table.column("signature"))
        sets = table.column("shingles")
        bounds = _bounds(table.column("at").to_numpy())
        a, b = [], []
        for low, high in zip(bounds[:-1], bounds[1:]):
            some, every = np.flatnonzero(outside[low:high]) + low, np.flatnonzero(~outside[low:high]) + low
            i, j = np.repeat(some, len(every)), np.tile(every, len(some))
            apart = labels[i] != labels[j]
            i, j, matches = surviving(signatures, i[apart], j[apart], fewest)
            # A pair is verified in the first band that it shares.
            shared = (signatures[i] == signatures[j]).reshape(-1, BANDS, ROWS).all(2).argmax(1) == band[low]
            i, j, matches = i[shared], j[shared], matches[shared]
            groups = _Groups(labels[low:high].tolist())
            for k in np.argsort(-matches, kind="stable"):
                x, y = int(labels[i[k]]), int(labels[j[k]])
                if groups.find(x) != groups.find(y) and similar(*(np.frombuffer(sets[int(n)].as_py(), np.uint64) for n in (i[k], j[k]))):
                    groups.join(x, y)
                    a.append(reps[i[k]])
                    b.append(reps[j[k]])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


@F.arrow_udf(T.BooleanType())
def _verified(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist())
    return pa.array([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in pairs], pa.bool_())


def _block(name: str, of: Column, size: Column) -> Column:
    """Which block of ``size`` members, more or less, a representative is in."""
    return F.pmod(F.xxhash64("rep", F.lit(name)), F.ceil(of / size)).cast("int")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id that links lead to) and ``kept``
    (true for that one) for each row of ``documents(doc_id, text)``.

    Null and empty texts have no shingles and are linked with nothing. A row with a null id is
    linked with nothing and kept. Rows that repeat an id are judged each by its own text; equal
    rows are all kept or all dropped."""
    fewest = fewest_matches()
    sketches = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, name binary, signature binary"
    ).checkpoint()
    linked = sketches.where("doc_id is not null and n_shingles > 0")
    classes = linked.groupBy("name").agg(F.min("doc_id").alias("rep"))
    reps = linked.join(classes, "name").where("doc_id = rep").groupBy("rep").agg(F.first("signature").alias("signature"))

    # Members of every bucket that holds at least two representatives.
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.struct(b.alias("band"), F.xxhash64(b, F.substring("signature", b * 4 * ROWS + 1, F.lit(4 * ROWS))).alias("bucket")))
    places = reps.select("rep", F.explode(keys).alias("k")).select("rep", "k.*")
    members = places.join(places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket").checkpoint()
    met = members.select("rep").distinct()
    signatures = reps.join(met, "rep").checkpoint()
    texts = documents.select(F.col("doc_id").cast("long").alias("rep"), "text").join(met, "rep")
    sets = texts.mapInArrow(_sets, "rep long, shingles binary").groupBy("rep").agg(F.first("shingles").alias("shingles")).checkpoint()

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    everywhere = (blocks > 1) & (F.pmod(F.xxhash64("rep", F.lit("tie")), F.col("n")) < TIES)
    block = F.explode(F.when(everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(_block("member", F.col("n"), F.lit(BLOCK)))))
    placed = members.select("rep", "bucket", block.alias("block")).select("rep", F.xxhash64("bucket", "block").alias("at"))
    proposed = placed.join(signatures, "rep").repartition("at").sortWithinPartitions("at").mapInArrow(partial(_propose, fewest=fewest), "a long, b long").distinct()
    left, right = (sets.select(F.col("rep").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    links = proposed.join(left, "a").join(right, "b").where(_verified("a_set", "b_set")).select("a", "b").checkpoint()
    groups = connected_components(links, "a", "b").checkpoint()

    # Buckets that still hold several groups.
    labelled = members.where("n > 2").join(groups, F.col("rep") == F.col("node"), "left").withColumn("component", F.coalesce("component", "rep")).drop("node")
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.sum("size").alias("all"), F.max("size").alias("most")).where("all > most")
    open_ = labelled.join(mixed, "bucket")
    strays = F.col("all") - F.col("most")
    stray_blocks, all_blocks = F.ceil(strays / BLOCK).cast("int"), F.ceil(F.col("all") / BLOCK).cast("int")
    outside = open_.where("component != largest").select(
        "rep", "bucket", "band", "component", F.lit(True).alias("outside"), _block("stray", strays, F.lit(BLOCK)).alias("s"), F.explode(F.sequence(F.lit(0), all_blocks - 1)).alias("m")
    )
    every = open_.select(
        "rep", "bucket", "band", "component", F.lit(False).alias("outside"), F.explode(F.sequence(F.lit(0), stray_blocks - 1)).alias("s"), _block("member", F.col("all"), F.lit(BLOCK)).alias("m")
    )
    facing = outside.unionByName(every).select("rep", "band", "component", "outside", F.xxhash64("bucket", "s", "m").alias("at"))
    more = facing.join(signatures, "rep").join(sets, "rep").repartition("at").sortWithinPartitions("at").mapInArrow(partial(_connect, fewest=fewest), "a long, b long").checkpoint()
    # The groups found before enter as they are, each member linked with its smallest.
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(known.unionByName(more), "a", "b")

    named = classes.join(groups, F.col("rep") == F.col("node"), "left").select("name", F.coalesce("component", "rep").alias("_group"))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("_group", "doc_id")).otherwise(F.col("doc_id"))
    return (
        sketches.drop("signature").join(named, "name", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read(spark, root, "documents"))
