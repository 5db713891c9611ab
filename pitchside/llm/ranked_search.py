"""The best documents for each of many items, ranked by the terms they share.

Scores follow BM25 in whole numbers, so results don't depend on the order of additions. All items are
answered together. Term sets that several items share are mined first: neighbouring entries of the
items' sorted term lists that occur in more than one place become a node of their own, again and again,
which gives a graph whose nodes add up other nodes. For a block of documents, each node's partial sum is
computed once, level by level, and every item adds up the few nodes that are left of its list.

Items are worked through in parts of about ``PART_TERMS`` terms, which bounds what the driver and the
tasks hold however many items there are. For each part, the documents' texts are read once; what is kept
of them are the counts of the part's terms.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.tables import read
from pitchside.llm.words import ALPHANUMERIC, LOWER, Splitter

BEST = 10
# Terms of the items that are worked through together, about.
PART_TERMS = 1 << 18
# Partial sums held at a time in a task, for all nodes of a block of documents.
CELLS = 1 << 20
# Tasks whose best documents are merged first.
TASKS_MERGED = 256


@dataclass
class SharedSums:
    """How to add up terms for many items. The first nodes are the ``terms``, by their hashes; each
    level then lists further nodes as pairs of earlier ones."""

    terms: np.ndarray
    levels: list[np.ndarray]
    nodes: np.ndarray  # what is left to add, item by item
    first: np.ndarray  # place of each item's first node

    @property
    def size(self) -> int:
        return len(self.terms) + sum(map(len, self.levels))


def share_sums(items: list[np.ndarray]) -> SharedSums:
    """Mine the term sets shared among ``items``, non-empty arrays of term hashes with repeats."""
    terms, node, counts = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    item = np.repeat(np.arange(len(items)), [len(i) for i in items])
    # Common terms first, so that terms which occur together stand together.
    order = np.lexsort((node, -counts[node], item))
    node, item = node[order], item[order]
    levels, size = [], len(terms)
    while True:
        pair = np.where(item[:-1] == item[1:], node[:-1] * size + node[1:], -1)
        values, of, often = np.unique(pair, return_inverse=True, return_counts=True)
        # Frequent pairs win over those they overlap with.
        rank = np.empty(len(values), np.int64)
        rank[np.lexsort((values, often))] = np.arange(1, len(values) + 1)
        rank[(values < 0) | (often < 2)] = 0
        weight = rank[of]
        # A repeated term makes a run of equal pairs, of which every second one can be taken.
        starts = np.flatnonzero(np.diff(weight, prepend=-1))
        run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(weight)))
        around = np.concatenate([[0], weight[starts], [0]])
        peak = (around[1:-1] > around[:-2]) & (around[1:-1] > around[2:])
        chosen = np.flatnonzero(peak[run] & ((np.arange(len(weight)) - starts[run]) % 2 == 0))
        if not len(chosen):
            return SharedSums(terms, levels, node, np.searchsorted(item, np.arange(len(items))))
        new, at = np.unique(pair[chosen], return_inverse=True)
        levels.append(np.stack([new // size, new % size], axis=1))
        node[chosen] = size + at
        left = np.ones(len(node), bool)
        left[chosen + 1] = False
        node, item, size = node[left], item[left], size + len(new)


def add_up(levels: list[np.ndarray], nodes: np.ndarray, first: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Totals of all items (rows) for a block of documents (columns). ``sums`` has a row per node, of
    which those of the terms are filled."""
    done = len(sums) - sum(map(len, levels))
    for pairs in levels:
        np.add(sums[pairs[:, 0]], sums[pairs[:, 1]], out=sums[done : done + len(pairs)])
        done += len(pairs)
    return np.add.reduceat(sums[nodes], first, axis=0)


def _item_terms(batches):
    """All terms of each item's text, as hashes."""
    splitter = Splitter(ALPHANUMERIC, LOWER)
    for batch in batches:
        for block in splitter.blocks(batch.column("text")):
            terms = np.split(splitter.word_hashes(block), block.first[1:-1])
            ids = batch.column("item_id").slice(block.low, block.high - block.low)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(block.counts, pa.int64()), pa.array([t.tobytes() for t in terms], pa.binary())], names=["item_id", "n", "terms"]
            )


def _term_counts(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document: the number ``n`` of its terms, which of ``terms`` it holds and how often."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)  # of one part

    def count(batches):
        splitter, wanted = Splitter(ALPHANUMERIC, LOWER), shared.value
        for batch in batches:
            for block in splitter.blocks(batch.column("text")):
                words = splitter.word_hashes(block)
                at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
                hit = np.flatnonzero(wanted[at] == words)
                found, often = np.unique(block.text_of_word()[hit] * len(wanted) + at[hit], return_counts=True)
                bounds = pa.array(np.searchsorted(found, np.arange(block.high - block.low + 1) * len(wanted)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (found % len(wanted), often)]
                ids = batch.column("doc_id").slice(block.low, block.high - block.low)
                yield pa.RecordBatch.from_arrays([ids, pa.array(block.counts, pa.int64()), *lists], names=["doc_id", "n", "at", "often"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, at array<int>, often array<int>")


class _Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, best: int):
        self.best, self.kept, self.waiting = best, [], 0
        self.least = np.ones(items, np.int64)  # scores below this are out

    def add(self, ids: pa.Array, scores: np.ndarray) -> None:
        item, doc = np.nonzero(scores >= self.least[:, None])
        self.kept.append(pa.table({"item": item, "score": scores[item, doc], "doc_id": ids.take(pa.array(doc))}))
        self.waiting += len(item)
        if self.waiting > self.best * len(self.least):
            self.result()

    def result(self) -> pa.Table:
        table = pa.concat_tables(self.kept)
        table = table.take(pc.sort_indices(table, [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
        item = table.column("item").to_numpy()
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.best - 1
        self.least[item[last]] = table.column("score").to_numpy()[last]
        self.kept, self.waiting = [table.filter(pa.array(place < self.best))], 0
        return self.kept[0]


def _search_part(documents: DataFrame, items: pa.Table, item_kind: str, best: int) -> DataFrame:
    """``best`` documents at most from each group of tasks for each of ``items``."""
    spark = documents.sparkSession
    of, at = np.unique(items.column("item_id").to_pylist(), return_inverse=True)
    lists = [np.frombuffer(t, np.uint64) for t in items.column("terms").to_pylist()]
    merged = [np.concatenate([lists[i] for i in rows]) for rows in np.split(np.argsort(at, kind="stable"), np.cumsum(np.bincount(at))[:-1])]
    plan = share_sums(merged)

    counted = _term_counts(documents, plan.terms).checkpoint()
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    n_documents, n_terms = total["documents"], total["terms"] or 1
    weights = np.full(len(plan.terms), math.floor(1000 * math.log(2 * n_documents + 2)), np.int64)
    for term, n in counted.select(F.explode("at").alias("at")).groupBy("at").count().collect():  # terms of one part
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
    shared = spark.sparkContext.broadcast((weights, plan.levels, plan.nodes, plan.first, pa.array(of.tolist(), items.schema.field("item_id").type)))
    size = plan.size

    def search(batches):
        weights, levels, nodes, first, item_ids = shared.value
        found = _Best(len(first), best)
        step = max(1, CELLS // size)
        for batch in batches:
            n = batch.column("n").to_numpy()
            length = 25 + 75 * n * n_documents // n_terms
            at, often = batch.column("at"), batch.column("often")
            bounds = at.offsets.to_numpy()
            at, often = at.values.to_numpy(), often.values.to_numpy().astype(np.int64)
            for low in range(0, len(n), step):
                high = min(low + step, len(n))
                part = slice(bounds[low], bounds[high])
                doc = np.repeat(np.arange(high - low), np.diff(bounds[low : high + 1]))
                sums = np.zeros((size, high - low), np.int64)
                share = 1_000_000_000 * often[part] // (1000 * often[part] + 8 * length[low + doc])
                sums[at[part], doc] = weights[at[part]] * share
                found.add(batch.column("doc_id").slice(low, high - low), add_up(levels, nodes, first, sums))
        if found.kept:
            table = found.result()
            ids = item_ids.take(table.column("item").combine_chunks())
            yield from pa.table({"item_id": ids, "doc_id": table.column("doc_id"), "score": table.column("score")}).to_batches()

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = counted.mapInArrow(search, f"item_id {item_kind}, doc_id {kind}, score long")
    group = Window.partitionBy("item_id", "_tasks").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    tasks = F.floor(F.spark_partition_id() / TASKS_MERGED)
    return rows.withColumn("_tasks", tasks).withColumn("_place", F.row_number().over(group)).where(F.col("_place") <= best).drop("_place", "_tasks")


def ranked_search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, without regard to the case of A-Z. Equal
    scores rank by ``doc_id``, null last; documents without a common term have no score and are never
    returned. Different texts of the same ``item_id`` make up one item; rows without id or terms are passed
    over. Repeated documents rank as often as they occur."""
    terms = items.where(F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    terms = terms.mapInArrow(_item_terms, f"item_id {kind}, n long, terms binary").where("n > 0").checkpoint()
    parts = math.ceil((terms.agg(F.sum("n")).first()[0] or 0) / PART_TERMS)
    of = F.pmod(F.xxhash64("item_id"), F.lit(parts or 1))
    found = [_search_part(documents, terms.where(of == part).toArrow(), kind, best) for part in range(parts)]
    if not found:
        doc_kind = documents.schema["doc_id"].dataType.simpleString()
        return documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {doc_kind}, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each item of the benchmark."""
    return ranked_search(read(spark, root, "documents"), read(spark, root, "benchmark"))
