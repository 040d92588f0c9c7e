"""Words, word hashes and word n-grams of many texts at once, as numpy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return. The functions run inside Spark tasks, on one Arrow batch at a time, and never hold more
than a few megabytes of text in expanded form.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of consecutive texts; `text` says which text (by position) each word belongs to."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def bounds(self) -> np.ndarray:
        """Position of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and the n + 1 offsets into them. NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Split texts into runs of about `block_bytes`; a longer text forms a run of its own.

    Yields the first and last position (exclusive) of each run and its words.
    """
    data, offsets = utf8_buffers(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last, split(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def split(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = _IS_WORD[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[firsts] = False
    after[firsts[1:] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(offsets, start, side="right") - 1)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes in each span; spans are in order and do not overlap."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES, side="right")))
        low, high = int(start[i]), int(end[j - 1])
        powers, inverses = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = mix((sums[b] - sums[a]) * inverses[np.minimum(a, len(inverses) - 1)] + (b - a).astype(np.uint64))
        i = j
    return out


_cache: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) < n:
        size = max(n, BLOCK_BYTES)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _cache[name] = np.cumprod(steps, dtype=np.uint64)
    return _cache["up"][:n], _cache["down"][: max(n, 1)]


def ngrams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `n` words within a text, and the position of its first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + count]
    at = np.flatnonzero(words.text[:count] == words.text[n - 1 :])
    return mix(total[at]), at
