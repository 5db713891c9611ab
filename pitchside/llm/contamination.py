"""Benchmark decontamination with a generalised suffix automaton.

The words of all test items form one automaton: a state stands for the word sequences that end
at the same places in the items. Reading a text word by word, the automaton keeps the longest
sequence ending at the current word that also occurs in some item. Once that length reaches the
window (13 words, or a whole shorter item), those words are hits.

Only runs of words that occur in items are read by the automaton; every other word would reset
it. Items are joined into automata of at most ``PART_WORDS`` words each, so one automaton stays
small however many items there are; a larger benchmark is scanned part after part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import read
from pitchside.llm.words import ALPHANUMERIC, LOWER, Splitter

WINDOW = 13
# A text is contaminated once this share of its words is hit.
COVERAGE = 0.05
# Words of items in one automaton: about 100 MB in each worker.
PART_WORDS = 200_000


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items behind each window."""

    def __init__(self, items: list[tuple[object, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
            ends.append(state)
        self.short: dict[int, list] = {}  # state of a whole item below the window -> items
        self.whole: dict[int, list] = {}  # state holding a full window -> items
        for item, words in items:
            if 0 < len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                self.short.setdefault(state, []).append((len(words), item))
                continue
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= window:
                    self.whole.setdefault(self.holding(state, window), []).append(item)
        # For each state, the nearest state on its suffix links (or itself) that ends a short item.
        self.ends_short = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.ends_short[state] = state if state in self.short else self.ends_short[self.link[state]]

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state of its own for the sequences that reach ``target`` from ``state`` and below."""
        twin = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:  # an earlier item has this sequence
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._new(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest match after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        found = self.next[state].get(word)
        return (0, 0) if found is None else (found, length + 1)

    def holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Word spans (start, end) hit in ``words``, sorted and disjoint, and the items found."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = length = 0
        for end, word in enumerate(words, 1):
            state, length = self.step(state, length, word)
            reach = 0
            if length >= self.window:
                reach = length
                items.update(self.whole[self.holding(state, self.window)])
            short = self.ends_short[state]
            while short > 0:
                size, _ = self.short[short][0]
                if size <= length:
                    reach = max(reach, size)
                    items.update(item for _, item in self.short[short])
                short = self.ends_short[self.link[short]]
            if reach:
                start = end - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, items


def _parts(benchmark: DataFrame, window: int) -> list[tuple[np.ndarray, ItemAutomaton, int]]:
    """(hashes of the words of the items, automaton, shortest window) for each part."""
    splitter, parts, items, size = Splitter(ALPHANUMERIC, LOWER), [], [], 0

    def close():
        vocabulary = np.unique(np.concatenate([h for _, h in items]))
        coded = [(item, np.searchsorted(vocabulary, h).tolist()) for item, h in items]
        parts.append((vocabulary, ItemAutomaton(coded, window), min(window, *(len(h) for _, h in items), window)))

    for row in benchmark.where(F.col("item_id").isNotNull()).select("item_id", "text").distinct().toLocalIterator():
        for block in splitter.blocks(pa.array([row["text"]], pa.string())):
            hashes = splitter.word_hashes(block)
            if len(hashes):
                items.append((str(row["item_id"]), hashes))
                size += len(hashes)
        if size >= PART_WORDS:
            close()
            items, size = [], 0
    if items:
        close()
    return parts


FOUND = "struct<n_words long, spans array<struct<start long, end long>>, items array<string>>"


def benchmark_hits(spark: SparkSession, benchmark: DataFrame, text: Column, window: int = WINDOW) -> Column:
    """Struct of ``n_words``, ``spans`` (hit words as start and end, end exclusive, sorted and
    disjoint) and ``items`` (ids, sorted as text) of each text against ``benchmark(item_id,
    text)``.

    Null and empty texts have no words and no hits; items without a word or an id match
    nothing; repeated items count once."""
    found = None
    for part in _parts(benchmark, window) or [(np.empty(0, np.uint64), None, window)]:
        found = _scanner(spark.sparkContext.broadcast(part))(text, found if found is not None else F.lit(None).cast(FOUND))
    return found


def _union(spans):
    out = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scanner(shared):
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        vocabulary, automaton, shortest = shared.value
        splitter = Splitter(ALPHANUMERIC, LOWER)
        n_words = np.zeros(len(texts), np.int64)
        hits = {i: ([(s["start"], s["end"]) for s in e["spans"]], set(e["items"])) for i, e in enumerate(earlier.to_pylist()) if e}
        for block in splitter.blocks(texts):
            n_words[block.low : block.high] = block.counts
            if not len(vocabulary) or not len(block.starts):
                continue
            words = splitter.word_hashes(block)
            code = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = vocabulary[code] == words
            of = block.text_of_word()
            # Runs of known words within one text.
            opens, closes = known.copy(), known.copy()
            opens[1:] &= ~known[:-1] | (of[1:] != of[:-1])
            closes[:-1] &= ~known[1:] | (of[1:] != of[:-1])
            starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            long_enough = ends - starts >= shortest
            for start, end in zip(starts[long_enough], ends[long_enough]):
                spans, items = automaton.scan(code[start:end].tolist())
                if spans:
                    text = int(of[start])
                    shift = int(start - block.first[text])
                    mine = hits.setdefault(block.low + text, ([], set()))
                    mine[0].extend((s + shift, e + shift) for s, e in spans)
                    mine[1].update(items)
        rows = [{"n_words": int(n), "spans": [], "items": []} for n in n_words]
        for i, (spans, items) in hits.items():
            rows[i] |= {"spans": [{"start": s, "end": e} for s, e in _union(spans)], "items": sorted(items)}
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]))

    # Spark would run a deterministic function again for each filter and column that reads its result.
    return scan.asNondeterministic()


def words_hit(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(found: Column, coverage: float = COVERAGE) -> Column:
    """True once any word is hit and hits make up ``coverage`` of the words."""
    hit = words_hit(found)
    return (hit > 0) & (hit * round(1 / coverage) >= found["n_words"])


def without_hits(text: Column, found: Column) -> Column:
    """The text without its hit words and what stands between them; all else stays as it is."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        splitter, out = Splitter(ALPHANUMERIC, LOWER), texts.to_pylist()
        for i, hits in enumerate(spans.to_pylist()):
            if out[i] is None or not hits:
                continue
            (block,) = splitter.blocks(pa.array([out[i]], pa.string()))
            raw, kept, at = block.raw.tobytes(), [], 0
            for span in hits:
                kept.append(raw[at : block.starts[span["start"]]])
                at = block.ends[span["end"] - 1]
            out[i] = b"".join([*kept, raw[at:]]).decode()
        return pa.array(out, pa.string())

    return F.coalesce(cut(F.when(F.size(found["spans"]) > 0, text), found["spans"]), text)


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that occur in test items, 13 in a row or a whole shorter item."""
    found = F.col("_found")
    hits = read(spark, root, "documents").select(
        "doc_id", benchmark_hits(spark, read(spark, root, "benchmark"), F.col("text")).alias("_found")
    )
    return hits.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        words_hit(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        contaminated(found).alias("contaminated"),
        found["spans"].alias("spans"),
    )
