"""Approximate nearest neighbours by counting collisions on single projections.

Each random projection keeps its vectors as one sorted array. A query opens a window around its
own projected value in every array; a vector inside the window collides with it there. Vectors
that collide in more than a set share of the projections are candidates, and their exact inner
products decide. While there are too few candidates all windows widen by a factor (virtual
rehashing). Windows are held as bit sets over a block's vectors, so collisions are counted for 64 vectors
at a time.

The largest inner product is a nearest-neighbour search once every vector is given one more
component that brings it to the longest length (Bachrach et al., 2014). A long way up makes near
and far vectors alike, so only vectors of about the same length share a block, and each block is
lifted to its own longest length (Yan et al., 2018).

Vectors and queries are dealt into blocks of bounded size, and each pair of blocks is one piece of
work with its own sorted arrays, so no task holds more than two blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.groups import whole_groups
from pitchside.llm.tables import read

# About how many vectors and queries meet in one piece of work.
VECTORS, QUERIES = 8192, 2048
# The longest vector of a block is at most about this many times as long as the shortest.
SPREAD = 1.1
PROJECTIONS = 64
# Share of the projections in which a candidate collides.
THRESHOLD = 0.75
# Windows widen by this factor until so many vectors, and so large a share of a block, are
# candidates.
WIDEN = 1.2
LEAST_VERIFIED, VERIFIED = 400, 0.12
# Windows start and end at one of so many places of a sorted array.
PIECES = 256
# Queries whose windows are widened side by side.
TOGETHER = 64
NEAREST = 20


def _pack(batches):
    """One row per block and vector length: ids and components, in order of ids."""
    for table in whole_groups(batches, "block"):
        frame = table.select(["block", "vec_id"]).to_pandas()
        vectors = table.column("embedding").combine_chunks()
        length = np.diff(vectors.offsets.to_numpy())
        for (block, size), rows in frame.groupby([frame["block"], length]):
            rows = rows.sort_values("vec_id", kind="stable")
            values = vectors.take(pa.array(rows.index)).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([size], pa.int32()), pa.array([rows["vec_id"].to_numpy(np.int64).tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())],
                names=["block", "size", "ids", "vectors"],
            )


def _by_length(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors with their ``block``, which holds one range of lengths or a part of it, and the
    number of blocks."""
    squares = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    # Sums that leave the range of doubles count as its ends.
    inside = F.least(F.greatest(squares, F.lit(1e-300)), F.lit(1e300))
    ranged = vectors.withColumn("_range", F.round(F.log(inside) / (2 * math.log(SPREAD))).cast("int"))
    places, blocks = [], 0
    for length, rows in sorted(ranged.groupBy("_range").count().collect()):
        parts = -(-rows // VECTORS)
        places.append((length, blocks, parts))
        blocks += parts
    places = vectors.sparkSession.createDataFrame(places, "_range int, _first int, _parts int")
    block = (F.col("_first") + F.pmod(F.xxhash64("vec_id"), F.col("_parts"))).cast("int")
    return ranged.join(F.broadcast(places), "_range").select(*vectors.columns, block.alias("block")), max(1, blocks)


def _packed(dealt: DataFrame) -> DataFrame:
    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(_pack, "block int, size int, ids binary, vectors binary")


def _matrix(raw: bytes, size: int) -> np.ndarray:
    return np.frombuffer(raw, np.float64).reshape(-1, size)


def _at_least(sets, least: int) -> np.ndarray:
    """Bits that are set in ``least`` or more of the bit sets. Counts are kept as one bit set per binary
    digit: three sets of one digit add up to a set of that digit and one of the next."""
    digits: list[list[np.ndarray]] = [[]]

    def add(bits: np.ndarray, at: int) -> None:
        if at == len(digits):
            digits.append([])
        digits[at].append(bits)
        if len(digits[at]) == 3:
            a, b, c = digits[at]
            either = a ^ b
            digits[at] = [either ^ c]
            add((a & b) | (either & c), at + 1)

    for bits in sets:
        add(bits, 0)
    at = 0
    while at < len(digits):
        if len(digits[at]) == 2:
            a, b = digits[at]
            digits[at] = [a ^ b]
            add(a & b, at + 1)
        at += 1
    more, equal = np.zeros_like(digits[0][0]), ~np.zeros_like(digits[0][0])
    for at in reversed(range(max(len(digits), least.bit_length()))):
        digit = digits[at][0] if at < len(digits) else np.zeros_like(more)
        if least >> at & 1:
            equal &= digit
        else:
            more |= equal & digit
            equal &= ~digit
    return more | equal


def candidates(projected: np.ndarray, centres: np.ndarray, half: float, wanted: int):
    """Per query, places of the vectors whose projections collide with its own often enough.
    ``projected`` has a column per projection, ``centres`` those of the queries; ``half`` is half the width
    of the first windows."""
    n, projections = projected.shape
    least = math.ceil(THRESHOLD * projections)
    arrays = np.sort(projected, axis=0).T.copy()
    # A window is a run of small pieces of its array. The vectors in it are those before its end less
    # those before its start, and sets of vectors before each piece are stored as bits.
    piece = -(-n // PIECES)
    rank = np.empty((n, projections), np.int64)
    np.put_along_axis(rank, np.argsort(projected, axis=0, kind="stable"), np.arange(n)[:, None], axis=0)
    before = np.zeros((projections, PIECES + 1, -(-n // 64) * 8), np.uint8)
    for p in range(projections):
        before[p, :, : -(-n // 8)] = np.packbits(rank[:, p] // piece < np.arange(PIECES + 1)[:, None], axis=1, bitorder="little")
    before = before.view(np.uint64)
    for first in range(0, len(centres), TOGETHER):
        waiting = np.arange(first, min(first + TOGETHER, len(centres)))
        found, width, least_width = {}, half, math.inf
        while len(waiting):
            starts, ends = (
                np.stack([np.searchsorted(x, c + at, side) for x, c in zip(arrays, centres[waiting].T)]) for at, side in ((-width, "left"), (width, "right"))
            )
            inside = _at_least((b[-(-high // piece)] ^ b[low // piece] for b, low, high in zip(before, starts, ends)), least)
            done = (np.bitwise_count(inside).sum(axis=1) >= wanted) | ((ends - starts).min(axis=0) == n)
            found |= zip(waiting[done].tolist(), inside[done])
            least_width = min(least_width, width) if done.any() else least_width
            waiting, width = waiting[~done], width * WIDEN
        # The next queries need about the same width: start one step below the least.
        half = max(half, least_width / WIDEN)
        for q in sorted(found):
            yield np.flatnonzero(np.unpackbits(found[q].view(np.uint8), bitorder="little", count=n))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, nearest: int):
    """(query, ids, inner products) of the nearest candidates of each query in one block."""
    n, size = vectors.shape
    directions = np.random.default_rng(size).standard_normal((size + 1, PROJECTIONS))
    squares = (vectors**2).sum(1)
    longest = np.sqrt(squares.max())
    missing = np.sqrt(longest**2 - np.minimum(squares, longest**2))
    projected = vectors @ directions[:-1] + missing[:, None] * directions[-1]
    scaled = queries * (longest / np.sqrt((queries**2).sum(1)))[:, None]
    wanted = min(n, nearest + 1 + max(LEAST_VERIFIED, int(VERIFIED * n)))
    for query_id, query, found in zip(query_ids, queries, candidates(projected, scaled @ directions[:-1], 0.5 * longest, wanted)):
        found = found[ids[found] != query_id]
        if len(found) > nearest:
            # A quick product leaves out those that are behind by more than it can err.
            quick = vectors[found] @ query
            found = found[quick >= np.partition(quick, -nearest)[-nearest] - 1e-9 * longest * np.linalg.norm(query)]
        # Summed row by row, so equal vectors get equal products.
        products = (vectors[found] * query).sum(1)
        best = np.lexsort((ids[found], -products))[:nearest]
        yield query_id, ids[found][best], products[best]


def _search(nearest: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                vectors, queries = _matrix(row["vectors"], row["size"]), _matrix(row["query_vectors"], row["size"])
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                for query_id, found, products in search_block(ids, vectors, query_ids, queries, nearest):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(products)], names=["query_id", "vec_id", "score"]
                    )

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product) of the vectors
    found nearest to each query; both inputs hold ``vec_id`` and ``embedding``.

    Vectors that are null, zero or hold a null or non-finite component take no part, and only
    vectors of equal length are compared. A query is never its own neighbour. Ties go to the
    smaller id; rows that repeat an id each count."""
    def usable(df: DataFrame) -> DataFrame:
        values = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null")
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return values.where(finite & F.exists("embedding", lambda x: x != 0))

    base, asked = usable(vectors), usable(queries)
    dealt, left_blocks = _by_length(base)
    right_blocks = max(1, -(-asked.count() // QUERIES))
    left = _packed(dealt)
    right = _packed(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(right_blocks)).cast("int"))).select(F.col("block").alias("query_block"), "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    # Every pair of blocks meets once, under a key of its own.
    left = left.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1))))
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1))))
    pairs = left.join(right, ["block", "query_block", "size"]).repartition(min(left_blocks * right_blocks, 10_000), "block", "query_block")
    found = pairs.mapInArrow(_search(nearest), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth vector."""
    embeddings = read(spark, root, "embeddings")
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))
