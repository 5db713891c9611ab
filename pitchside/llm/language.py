"""Language identification by prediction by partial matching.

For each language, the bytes of its texts form a context tree of orders 0 to ``ORDER``. A byte
that was seen after the ``ORDER`` bytes before it is predicted there; otherwise the model pays
for an escape and falls back to one byte less of context, at last to none and to equal chances
(escape method C: as likely as the number of different bytes seen in that context). The trees
are frozen once all texts are counted, so the exact code length of a text is a sum over its
bytes. The language with the shortest code wins.

A tree is stored as rows of byte sequences ("grams"): the last byte is the one predicted, the
bytes before it are its context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import read, remainder
from pitchside.llm.words import BLOCK_BYTES

UNKNOWN = "und"
# Bytes of the longest context.
ORDER = 4
# Code lengths held by all trees together, at four bytes each. Beyond it the rarest grams go first,
# and the bytes they predicted are coded from shorter contexts.
CELLS = 1 << 24


def _grams(texts: pa.Array):
    """The gram of ``ORDER + 1`` bytes ending at each byte, packed with its last byte lowest, in
    blocks of at most ``BLOCK_BYTES``: (index of each text in the block, its first byte there,
    grams). A text starts as if after blanks."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for low in range(int(at[0]), int(at[-1]), BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, int(at[-1]))
        of = np.arange(np.searchsorted(at, low, side="right") - 1, np.searchsorted(at, high))
        of = of[at[of + 1] > at[of]]
        starts = np.maximum(at[of], low) - low
        depth = np.arange(low, high) - np.repeat(at[of], np.diff(np.append(starts, high - low)))
        padded = np.concatenate([np.full(ORDER, 0x20, np.uint8), data[max(low - ORDER, 0) : high]])[low - high - ORDER :]
        grams = np.zeros(high - low, np.int64)
        for back in range(ORDER, -1, -1):
            byte = padded[ORDER - back : ORDER - back + high - low]
            grams = (grams << 8) | np.where(depth >= back, byte, 0x20)
        yield of, starts, grams


def _count(batches):
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for of, starts, grams in _grams(batch.column("text")):
            sizes = np.diff(np.append(starts, len(grams)))
            for lang in set(langs[of]):
                found, n = np.unique(grams[np.repeat(langs[of] == lang, sizes)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)], names=["lang", "gram", "n"])


def _rows(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ContextTrees:
    """Frozen trees of several languages. For each gram length from 1: the sorted grams with the
    bits of their last byte, and the sorted contexts with the bits of an escape, one column per
    language."""

    names: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of_counts(cls, names: list[str], lang: np.ndarray, length: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ContextTrees:
        trees = cls(names, [])
        for size in range(1, ORDER + 2):
            here = length == size
            of, seen, times = lang[here], gram[here], n[here].astype(float)
            grams, row = np.unique(seen, return_inverse=True)
            contexts, above = np.unique(seen >> 8, return_inverse=True)
            kinds, total = np.zeros((2, len(contexts), len(names)))
            np.add.at(kinds, (above, of), 1)
            np.add.at(total, (above, of), times)
            total += kinds
            # A context that a language never had costs it no escape.
            escape = -np.log2(np.where(kinds > 0, kinds / np.maximum(total, 1), 1)).astype(np.float32)
            bits = escape[_rows(contexts, grams >> 8)[0]] + trees.bits(grams)
            bits[row, of] = -np.log2(times / total[above, of])
            trees.levels.append((grams, bits.astype(np.float32), contexts, escape))
        return trees

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each gram in every language."""
        out = np.zeros((len(grams), len(self.names)), np.float32)
        left = np.arange(len(grams))
        for size in range(len(self.levels), 0, -1):
            keys, bits, contexts, escape = self.levels[size - 1]
            mine = grams[left] & ((1 << 8 * size) - 1)
            at, known = _rows(keys, mine)
            out[left[known]] += bits[at[known]]
            left, mine = left[~known], mine[~known]
            at, known = _rows(contexts, mine >> 8)
            out[left[known]] += escape[at[known]]
        out[left] += 8
        return out

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each whole text in every language."""
        out = np.zeros((len(texts), len(self.names)))
        for of, starts, grams in _grams(texts):
            out[of] += np.add.reduceat(self.bits(grams), starts, axis=0, dtype=np.float64)
        return out


def fit_languages(documents: DataFrame, cells: int = CELLS) -> ContextTrees:
    """Context trees from all rows of ``documents(text, lang)`` with a language and a text.

    Every text is counted whole. The trees reach the driver and the workers, so they hold at most
    ``cells`` code lengths: where more grams than that occur, the least frequent ones are left out."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    longest = known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    lengths = F.explode(F.array(*[F.struct(F.lit(i).alias("length"), F.col("gram").bitwiseAND((1 << 8 * i) - 1).alias("gram")) for i in range(1, ORDER + 2)]))
    tree = longest.select("lang", lengths.alias("g"), "n").groupBy("lang", "g.length", "g.gram").agg(F.sum("n").alias("n")).persist()
    # At most 64 levels of frequency for each language.
    sizes = tree.groupBy("lang", F.floor(F.log2("n")).alias("level")).count().toPandas()
    names = sorted(sizes["lang"].unique())
    rarest = 0
    while sizes["count"][sizes["level"] >= rarest].sum() * len(names) > cells:
        rarest += 1
    rows = tree.where(F.col("n") >= 1 << rarest).toArrow().to_pandas()
    tree.unpersist()
    return ContextTrees.of_counts(names, pd.Index(names, dtype=object).get_indexer(rows["lang"]), *(rows[c].to_numpy(np.int64) for c in ("length", "gram", "n")))


def language(spark: SparkSession, trees: ContextTrees, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score``: the language whose tree codes the text in the
    fewest bits (ties to the name that sorts first), and its posterior among the languages
    learned. Texts that are null or without a letter, or no language at all, give 'und' and 0."""
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def identify(texts: pa.Array, letters: pa.Array) -> pa.Array:
        names = shared.value.names
        known = np.array(letters.fill_null(False).to_pylist(), bool) & bool(names)
        if not known.any():
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], names=["lang_pred", "score"])
        bits = shared.value.code_lengths(texts)
        least = bits.min(1, keepdims=True)
        score = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(1)
        found = [names[b] if k else UNKNOWN for b, k in zip(bits.argmin(1), known)]
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.where(known, score, 0.0))], names=["lang_pred", "score"])

    return identify(text, text.rlike(r"\p{L}"))


def identify_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fifth.

    One row per row of ``documents``; a null ``doc_id`` is never held out."""
    documents = read(spark, root, "documents")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    trees = fit_languages(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language(spark, trees, F.col("text")).alias("_found")
    ).select("doc_id", "held_out", "_found.lang_pred", "_found.score")
