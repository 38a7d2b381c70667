"""Vectorised word scanning of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are found and hashed on the UTF-8 buffer of a
whole group of texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

GROUP_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUE = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
LOWER = np.arange(256)
LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """Words of consecutive texts: byte spans, and ``first[i]:first[i + 1]`` are those of text i.

    ``offsets`` are the places where the texts start, and the end of the last one.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``lower`` treats A-Z as a-z."""
        power, inverse = powers(len(self.data) + 1)
        value = _BYTE_VALUE[LOWER] if lower else _BYTE_VALUE
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(value[self.data] * power[:len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64; kept for the next call."""
    if len(_powers.get("up", ())) < n:
        size = max(n, GROUP_BYTES + 1)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(words: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``k`` consecutive word hashes (across text borders too)."""
    n = max(0, len(words) - k + 1)
    out = np.full(n, k + (seed << 32), dtype=np.uint64)
    for j in range(k):
        out = out * _STEP + words[j:j + n]
    return mix(out)


def window_starts(words: Words, k: int) -> np.ndarray:
    """Indexes of the words at which a window of ``k`` words of one text starts."""
    if not len(words.start):
        return np.zeros(0, dtype=np.int64)
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.start))
    return np.flatnonzero(left >= k)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's offset; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def scan(texts: pa.Array, between: np.ndarray = SPACE) -> Words:
    """Find the words of every text; ``between`` marks the bytes that are in no word."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~between[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def groups(batch: pa.RecordBatch, column: str = "text",
           size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a text is never cut."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    cuts = np.flatnonzero(np.diff(offsets[1:] // size, prepend=-1))
    cuts = np.unique(np.concatenate([[0], cuts, [batch.num_rows]]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(a, b - a)
