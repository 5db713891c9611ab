"""Words of whole texts as NumPy arrays, cut and hashed straight from Arrow string buffers.

A batch of texts is worked through in blocks of whole texts of about ``BLOCK_BYTES`` bytes (a
longer text makes a block of its own), so memory follows the block and not the batch. Words
are runs of bytes of one class, by a 256-entry table (class 0 separates words); hashes are 64-bit polynomial hashes taken from
one running sum over the block, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Odd multipliers (invertible modulo 2^64) of the byte and the word polynomials.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes inside the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Words between blanks: every byte but the space and the control blanks 0x09-0x0D.
NOT_BLANK = ~byte_table((0x20, 0x20), (0x09, 0x0D))
# Words of digits, small letters (after folding) and all bytes of non-ASCII characters.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Letters and digits apart from other signs: "end!!" is the two words "end" and "!!".
LETTERS_AND_SIGNS = np.where(ALPHANUMERIC, 1, 2 * NOT_BLANK).astype(np.uint8)
# Each byte, with A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


class Polynomial:
    """Hashes of runs ``values[start:end]`` from one running sum; equal runs hash alike
    wherever they start."""

    def __init__(self, base: int):
        self.base = base
        self.inverse = pow(base, -1, 1 << 64)
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(values):
            size = max(2 * len(self.up), len(values) + 1)
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.up[: len(values)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.down[starts])


@dataclass
class Block:
    """The words of consecutive texts ``low .. high-1`` of a batch."""

    low: int
    high: int
    raw: np.ndarray  # bytes of the texts, one after the other
    starts: np.ndarray  # first byte of each word in raw
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.high - self.low), self.counts)

    def window_starts(self, n: int) -> np.ndarray:
        """Words at which ``n`` consecutive words of one text start."""
        at = np.arange(len(self.starts))
        return at[at + n <= np.repeat(self.first[1:], self.counts)]


class Splitter:
    """Cuts texts into words and hashes them. ``word`` gives each byte's class, 0 for bytes
    between words; ``fold`` maps bytes before hashing (``LOWER`` ignores the case of A-Z)."""

    def __init__(self, word: np.ndarray = NOT_BLANK, fold: np.ndarray | None = None, seed: int = 1):
        self.word = word
        values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.values = values if fold is None else values[fold]
        self.bytes, self.grams = Polynomial(_BYTE_BASE), Polynomial(_WORD_BASE)

    def blocks(self, texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
        """Blocks of whole texts, in order; a null text has no words."""
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(at, at[low] + block_bytes, side="right")) - 1)
            yield self._cut(low, high, data[at[low] : at[high]], at[low : high + 1] - at[low])
            low = high

    def _cut(self, low: int, high: int, raw: np.ndarray, bounds: np.ndarray) -> Block:
        kind = self.word[raw]
        inside = kind > 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= kind[1:] != kind[:-1]
        closes[:-1] &= kind[1:] != kind[:-1]
        edges = bounds[:-1][bounds[:-1] < len(raw)]
        opens[edges] = inside[edges]
        edges = bounds[1:][bounds[1:] > 0] - 1
        closes[edges] = inside[edges]
        starts = np.flatnonzero(opens)
        return Block(low, high, raw, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))

    def word_hashes(self, block: Block) -> np.ndarray:
        return self.bytes.runs(self.values[block.raw], block.starts, block.ends)

    def window_hashes(self, words: np.ndarray, starts: np.ndarray, n: int | np.ndarray) -> np.ndarray:
        """Hashes of the ``n`` consecutive words from each of ``starts``."""
        return self.grams.runs(words, starts, starts + n)
