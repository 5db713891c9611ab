"""Packing of documents into token sequences of one length, related documents together.

Documents are put in order of the smallest hash among their words, so that copies and texts with common
words come close, and are cut into shards of about ``SHARD_TOKENS`` tokens. Each shard gets an inverted
index with BM25 weights. A document seeds a sequence; the index returns the unused documents most like
it, which fill the sequence in that order. The one that no longer fits whole is cut, and its rest seeds the
next sequence. The last tokens of a task go to sequences whose lengths are powers of two, so that none
needs padding.

The tokenizer works on words, so equal words are tokenised once per Python process and then looked up.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm.tables import read
from pitchside.llm.words import ALPHANUMERIC, LOWER, NOT_BLANK, Block, Splitter

LENGTH = 2048
# Ends every document.
END_ID = 1
# Tokens of the documents that are indexed together, about; a longer document makes a shard of its own.
SHARD_TOKENS = 1 << 21
# The most telling terms of a seed that the index is asked for.
QUERY_TERMS = 24
K1, B = 1.2, 0.75

# Classes of bytes between which a word can be cut without a change to its tokens. Apostrophes and
# non-ASCII bytes (class 4) stay with their neighbours, since what they belong to depends on those.
_CLASS = np.full(256, 2, np.uint8)
_CLASS[0x30:0x3A] = 3
_CLASS[0x41:0x5B] = _CLASS[0x61:0x7B] = 1
_CLASS[0x27] = _CLASS[0x80:] = 4
_CLASS[~NOT_BLANK] = 0
# Texts holding one of these strings are tokenised whole: the tokenizer finds them before it cuts words.
_SPECIAL = r"<\|(startoftext|endoftext)\|>"


class _Chunks(Splitter):
    """Words between blanks, also cut between letters, digits and signs."""

    def _cut(self, low: int, high: int, raw: np.ndarray, bounds: np.ndarray) -> Block:
        block = super()._cut(low, high, raw, bounds)
        kind = _CLASS[raw]
        cuts = np.zeros(len(raw) + 1, bool)
        cuts[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] % 4 > 0) & (kind[:-1] % 4 > 0)
        ends = cuts.copy()
        cuts[block.starts] = ends[block.ends] = True
        starts = np.flatnonzero(cuts)
        return Block(low, high, raw, starts, np.flatnonzero(ends), np.searchsorted(starts, bounds))


class WordIds:
    """Token ids of words, remembered by their hash in a table of fixed size, where a new word takes
    the place of an older one."""

    BITS, MOST_IDS = 22, 1 << 24

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.chunks = _Chunks(NOT_BLANK, LOWER)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(1 << self.BITS, np.uint64)
        self.at, self.n = np.zeros(1 << self.BITS, np.int32), np.zeros(1 << self.BITS, np.int32)
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: np.ndarray, block: Block, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = block.raw.tobytes()
        texts = [raw[a:b] for a, b in zip(block.starts[where].tolist(), block.ends[where].tolist())]
        # Nothing is left to normalise or to cut in a word of plain letters.
        tokenize = self.tokenizer.model.tokenize
        ids = [[t.id for t in tokenize(text.lower().decode())] if text.isalpha() else None for text in texts]
        others = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(others, self._encode([texts[i].decode() for i in others])):
            ids[i] = found
        n = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter((i for word in ids for i in word), np.uint32, int(n.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(len(self.ids), len(flat)), np.uint32)])
        self.ids[self.used : self.used + len(flat)] = flat
        at = (self.used + np.cumsum(n) - n).astype(np.int32)
        self.used += len(flat)
        slot = (words >> np.uint64(64 - self.BITS)).astype(np.int64)
        self.keys[slot], self.at[slot], self.n[slot] = words, at, n
        return at, n

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for a null text."""
        out: list[np.ndarray] = []
        for block in self.chunks.blocks(texts):
            if self.used > self.MOST_IDS:
                self.forget()
            words = self.chunks.word_hashes(block)
            slot = (words >> np.uint64(64 - self.BITS)).astype(np.int64)
            at, n = self.at[slot], self.n[slot]
            new = np.flatnonzero(self.keys[slot] != words)
            if len(new):
                values, where, of = np.unique(words[new], return_index=True, return_inverse=True)
                new_at, new_n = self._learn(values, block, new[where])
                at[new], n[new] = new_at[of], new_n[of]
            ends = np.cumsum(n, dtype=np.int64)
            ids = self.ids[np.repeat(at - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]
            out += np.split(ids, np.concatenate([[0], ends])[block.first[1:-1]])
        for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, _SPECIAL), False)).to_pylist():
            out[i] = np.array(self._encode([texts[i].as_py()])[0], np.uint32)
        return out


def _word_ids(tokenizer: str) -> WordIds:
    # Kept outside this module, which each task may load anew, so that a process learns words once.
    kept = sys.modules.setdefault("_pitchside_word_ids", SimpleNamespace(tokenizer=None, ids=None))
    if kept.tokenizer != tokenizer:
        kept.tokenizer, kept.ids = tokenizer, WordIds(tokenizer)
    return kept.ids


class Neighbours:
    """Inverted index over a shard's documents, given as arrays of token ids."""

    def __init__(self, documents: list[np.ndarray]):
        size = len(documents)
        sizes = np.fromiter(map(len, documents), np.int64, size)
        pairs = np.sort(np.concatenate(documents).astype(np.int64) * size + np.repeat(np.arange(size), sizes))
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        often = np.diff(first, append=len(pairs))
        term, self.document = np.divmod(pairs[first], size)
        self.first = np.searchsorted(term, np.arange(int(term[-1]) + 2 if len(term) else 1))
        holds = np.diff(self.first)
        rarity = np.log1p((size - holds + 0.5) / (holds + 0.5))
        self.weight = rarity[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * sizes[self.document] / max(sizes.mean(), 1)))
        # The same entries by document.
        self.order = np.argsort(self.document.astype(np.min_scalar_type(size)), kind="stable")
        self.term, self.own = term, np.append(0, np.cumsum(np.bincount(self.document, minlength=size)))
        self.used = np.zeros(size, bool)

    def nearest(self, seed: int) -> np.ndarray:
        """Unused documents that share telling terms with ``seed``, most alike first."""
        own = self.order[self.own[seed] : self.own[seed + 1]]
        if len(own) > QUERY_TERMS:
            own = own[np.argpartition(-self.weight[own], QUERY_TERMS)[:QUERY_TERMS]]
        terms = self.term[own]
        starts, sizes = self.first[terms], self.first[terms + 1] - self.first[terms]
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.bincount(self.document[at], self.weight[at], len(self.used))
        scores[self.used] = 0
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def related_order(documents: list[np.ndarray], room: int, length: int) -> Iterator[int]:
    """Order in which documents fill sequences of ``length``, the first of which has ``room`` left."""
    index = Neighbours(documents)
    for seed in np.arange(len(documents)):
        at, alike = None if index.used[seed] else seed, None
        while at is not None:
            index.used[at] = True
            yield int(at)
            size = len(documents[at])
            if size >= room or alike is None:  # what is left of it opens a sequence, or it is the first
                alike = iter(index.nearest(at))
            room = room - size if size < room else length - (size - room) % length
            at = next((d for d in alike if not index.used[d]), None)


class _Sequences:
    """Pieces of documents, dealt into sequences."""

    NAMES = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids")

    def __init__(self, length: int, first_id: int):
        self.length, self.id = length, first_id
        self.room, self.open, self.closed = length, [], []

    def add(self, doc_id, tokens: np.ndarray) -> None:
        start = 0
        while start < len(tokens):
            size = min(self.room, len(tokens) - start)
            self.open.append((doc_id, start, size, tokens))
            self.room, start = self.room - size, start + size
            if not self.room:
                self.close()

    def close(self) -> None:
        offset = 0
        for doc_id, start, size, tokens in self.open:
            self.closed.append((doc_id, start, size, len(tokens), self.id, offset, tokens[start : start + size].tobytes()))
            offset += size
        self.id, self.open, self.room = self.id + 1, [], self.length

    def finish(self) -> None:
        """Deal what is left into sequences whose lengths are powers of two."""
        left, rest = self.length - self.room, self.open
        self.open = []
        for doc_id, start, size, tokens in rest:
            while size:
                if not self.open:
                    self.room = 1 << (left.bit_length() - 1)
                    left -= self.room
                part = min(size, self.room)
                self.open.append((doc_id, start, part, tokens))
                self.room, start, size = self.room - part, start + part, size - part
                if not self.room:
                    self.close()

    def rows(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.closed)) or [[]] * len(schema)
        self.closed = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def smallest_word(text: Column) -> Column:
    """The smallest hash among a text's words; texts with many words in common often agree in it."""

    @F.arrow_udf("long")
    def smallest(texts: pa.Array) -> pa.Array:
        splitter, out = Splitter(ALPHANUMERIC, LOWER), np.zeros(len(texts), np.int64)
        for block in splitter.blocks(texts):
            some = np.flatnonzero(block.counts)
            if len(some):
                out[block.low + some] = np.minimum.reduceat(splitter.word_hashes(block) >> np.uint64(1), block.first[some])
        return pa.array(out)

    return smallest(text)


def pack_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """All tokens of all documents, each followed by ``end_id``, in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer's JSON file. One row per piece of a document: ``doc_id``,
    ``start`` (its tokens before the piece), ``length``, ``doc_tokens`` (all its tokens), ``sequence_id``,
    ``offset`` in the sequence, and ``token_ids`` as unsigned 32-bit little-endian numbers. A null text
    counts as empty and gives the end token alone. Repeated rows are packed as often as they occur; other
    columns are passed over."""
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())  # a few MB
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pack(batches):
        words, schema = _word_ids(shared.value), None
        out = _Sequences(length, TaskContext.get().partitionId() << 33)
        ids, tokens, waiting = [], [], 0

        def deal():
            for at in related_order(tokens, out.room, length):
                out.add(ids[at], tokens[at])
            ids.clear(), tokens.clear()

        for batch in batches:
            if schema is None:
                numbers = [(name, pa.int64()) for name in _Sequences.NAMES[1:-1]]
                schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *numbers, ("token_ids", pa.binary())])
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), words.texts(batch.column("text"))):
                ids.append(doc_id)
                tokens.append(np.append(found, np.uint32(end_id)))
                waiting += len(found) + 1
                if waiting >= shard_tokens:
                    deal()
                    waiting = 0
                    yield out.rows(schema)
        if schema is not None:
            deal()
            out.finish()
            yield out.rows(schema)

    near = [smallest_word(F.col("text")).alias("_near"), F.xxhash64("text").alias("_text")]
    order = ["_near", "doc_id", "_text"]
    dealt = documents.select("doc_id", "text", *near).repartitionByRange(*order).sortWithinPartitions(*order)
    columns = f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    return dealt.select("doc_id", "text").mapInArrow(pack, columns)


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Where each token of the documents went, with a checksum of every piece's tokens."""
    packed = pack_documents(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
