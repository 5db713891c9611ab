"""Removal of passages that repeat anywhere in a corpus, by super-k-mer partitioning.

Every window of ``WINDOW`` consecutive words has a minimiser: the smallest hash among its runs of
``RUN`` words. Neighbouring windows mostly share it, so they travel as one packed string to the
minimiser's bucket, where sorting the windows finds each one's first place exactly.

1. Minimisers are counted over the corpus. One that occurs in a single place cannot belong to a
   repeated window, so only places of the others are shipped.
2. A task ships each distinct packed string once, from its first place; all windows of its later
   places are already known to be repeats. A passage copied into a large share of all documents
   thus sends one row per task to its bucket.
3. A frequent minimiser with changing surroundings (a common line) would still fill one bucket.
   Its windows travel alone, each to the bucket of its own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm.groups import whole_groups
from pitchside.llm.tables import read
from pitchside.llm.words import Block, Splitter

WINDOW = 20
RUN = 6
# Places from which the windows of a minimiser are dealt out one by one.
FREQUENT = 5_000
# Packed strings that a task remembers before it ships them, in bytes.
REMEMBERED_BYTES = 32 << 20

PLACE = "doc long, version long"
SHIPPED = f"bucket long, {PLACE}, start int, end int, words binary"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :])


def _window_minimisers(splitter: Splitter, block: Block) -> tuple[np.ndarray, ...]:
    """Word hashes, hashes of the runs of ``RUN`` words, window starts, minimiser per window."""
    words, starts = splitter.word_hashes(block), block.window_starts(WINDOW)
    if not len(starts):
        return words, np.empty(0, np.int64), starts, np.empty(0, np.int64)
    runs = splitter.window_hashes(words, np.arange(len(words) - RUN + 1), RUN).view(np.int64)
    return words, runs, starts, _slide(runs, WINDOW - RUN + 1, np.minimum)[starts]


def _minimisers(batches):
    """A row for each place of a minimiser: a run that is the smallest in some window."""
    splitter, span = Splitter(), WINDOW - RUN + 1
    for batch in batches:
        for block in splitter.blocks(batch.column("text")):
            _, runs, starts, low = _window_minimisers(splitter, block)
            if not len(starts):
                continue
            padded = np.full(len(runs) + span - 1, np.iinfo(np.int64).min)
            padded[starts + span - 1] = low
            at = np.flatnonzero(runs == _slide(padded, span, np.maximum))
            rows = pa.array(block.low + block.text_of_word()[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs[at]), batch.column("doc").take(rows), batch.column("version").take(rows)], names=["minimiser", "doc", "version"]
            )


class _Parcels:
    """Packed strings to ship, each from its first place seen; later places become marks."""

    def __init__(self):
        self.first: dict[tuple[int, bytes], tuple[int, int, int, int]] = {}
        self.marks: list[tuple[int, int, int, int]] = []
        self.size = 0

    def add(self, bucket: int, words: bytes, place: tuple[int, int, int, int]) -> None:
        known = self.first.setdefault((bucket, words), place)
        if known is place:
            self.size += len(words) + 200
        elif place < known:
            self.marks.append(known)
            self.first[bucket, words] = place
        elif place > known:
            self.marks.append(place)

    def full(self) -> bool:
        return self.size + 100 * len(self.marks) >= REMEMBERED_BYTES

    def batch(self) -> pa.RecordBatch:
        rows = [(bucket, *place, words) for (bucket, words), place in self.first.items()]
        # Marks need no bucket; their place spreads them.
        rows += [(hash(mark), *mark, None) for mark in self.marks]
        columns = list(zip(*rows)) if rows else [()] * 6
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        self.__init__()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["bucket", "doc", "version", "start", "end", "words"])


def _ship(batches):
    splitter, parcels = Splitter(), _Parcels()
    for batch in batches:
        docs, versions = batch.column("doc").to_pylist(), batch.column("version").to_pylist()
        wanted = batch.column("wanted").to_pylist()
        for block in splitter.blocks(batch.column("text")):
            raw = block.raw.tobytes()
            hashes, _, starts, lows = _window_minimisers(splitter, block)
            texts = block.text_of_word()[starts]
            # Neighbouring windows with one minimiser. In text that repeats itself such a stretch
            # can be very long; it is cut so that no packed string grows with it.
            new = np.ones(len(starts), bool)
            new[1:] = (lows[1:] != lows[:-1]) | (texts[1:] != texts[:-1]) | (starts[1:] % 256 == 0)
            new = np.flatnonzero(new)
            counts = np.diff(np.append(new, len(starts)))
            text = -1
            for t, start, count, low in zip(*(x.tolist() for x in (texts[new], starts[new], counts, lows[new]))):
                if t != text:
                    text, offset = t, int(block.first[t])
                    doc, version = docs[block.low + t], versions[block.low + t]
                    frequent = {w["minimiser"]: w["frequent"] for w in wanted[block.low + t]}
                alone = frequent.get(low)
                if alone is None:
                    continue
                if alone:
                    own = splitter.window_hashes(hashes, np.arange(start, start + count), WINDOW).view(np.int64).tolist()
                    pieces = [(own[i], start + i, start + i + WINDOW) for i in range(count)]
                else:
                    pieces = [(low, start, start + count + WINDOW - 1)]
                for bucket, a, b in pieces:
                    words = b" ".join(raw[block.starts[a] : block.ends[b - 1]].split())
                    parcels.add(bucket, words, (doc, version, a - offset, b - offset))
                if parcels.full():
                    yield parcels.batch()
    yield parcels.batch()


def _repeats(batches):
    """Word spans (start, end) of windows that also start earlier."""
    for table in whole_groups(batches, "bucket"):
        out: list[tuple[int, int, int, int]] = []
        windows = []
        for doc, version, start, end, words in zip(*(table.column(c).to_pylist() for c in ("doc", "version", "start", "end", "words"))):
            if words is None:
                out.append((doc, version, start, end))
                continue
            words = words.split(b" ")
            windows += [(b" ".join(words[i : i + WINDOW]), doc, version, start + i) for i in range(len(words) - WINDOW + 1)]
        windows.sort()
        repeated, first = [], (None,)
        for window, *place in windows:
            if window != first[0]:
                first = (window, place)
            elif place != first[1]:
                repeated.append(place)
        repeated.sort()
        for doc, version, start in repeated:
            if out and out[-1][:2] == (doc, version) and out[-1][2] <= start <= out[-1][3]:
                out[-1] = (doc, version, out[-1][2], max(out[-1][3], start + WINDOW))
            else:
                out.append((doc, version, start, start + WINDOW))
        columns = list(zip(*out)) if out else [()] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc", "version", "start", "end"])


@F.arrow_udf(T.StructType().add("kept", "string").add("n_words", "long").add("n_removed", "long"))
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, n_words, n_removed = [], [], []
    for text, cuts in zip(texts.cast(pa.large_binary()), spans.to_pylist()):
        words = (text.as_py() or b"").split()
        parts, at = [], 0
        for cut in sorted((c["start"], c["end"]) for c in cuts or ()):
            if cut[0] > at:
                parts += words[at : cut[0]]
            at = max(at, cut[1])
        parts += words[at:]
        kept.append(b" ".join(parts).decode())
        n_words.append(len(words))
        n_removed.append(len(words) - len(parts))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=["kept", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the words left, joined by blanks), ``n_words`` and ``n_removed`` for
    each row of ``documents(doc_id, text)``.

    A word goes when a window over it also starts earlier: in a smaller ``doc_id``, or further up
    in the same document. A null id comes after all others. Rows equal in id and text are one
    document and keep the same words; those with one id and different texts come in the order of
    the texts' hashes. Texts below ``WINDOW`` words stay whole; null texts have no
    words."""
    last = F.lit((1 << 63) - 1)
    texts = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), F.xxhash64("text").alias("version"), "text")
    places = texts.select("doc", "version", "text").mapInArrow(_minimisers, f"minimiser long, {PLACE}")
    counts = places.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1")
    several = places.join(counts, "minimiser").select("doc", "version", F.struct("minimiser", (F.col("n") >= FREQUENT).alias("frequent")).alias("m"))
    wanted = several.groupBy("doc", "version").agg(F.collect_set("m").alias("wanted"))
    # The same columns as in the last join, so that both use one shuffle of the texts.
    shipped = texts.join(wanted, ["doc", "version"]).select(*texts.columns, "wanted").mapInArrow(_ship, SHIPPED)
    marks = shipped.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeats, f"{PLACE}, start int, end int")
    spans = marks.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, ["doc", "version"], "left").select("doc_id", _without("text", "spans").alias("_left")).select("doc_id", "_left.*")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once repeated passages are gone, as a digest."""
    return remove_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
