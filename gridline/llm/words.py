"""Hash the words of whole Arrow columns of text at once.

A word is a run of bytes but ASCII white space, with A-Z lower-cased.  Its hash
is 64 bits wide and the same in every process, so tasks can exchange hashes
instead of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time; memory stays the same for texts of any length.
CHUNK = 1 << 21

_space = np.zeros(256, bool)
_space[[9, 10, 11, 12, 13, 32]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_codes = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)[_lower]
_codes[_space] = 0


def _powers(base: int) -> np.ndarray:
    steps = np.full(CHUNK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_up: list[np.ndarray] = []


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the words of concatenated texts begin; a row's end also ends its last word."""
    first = ~_space[data]
    inner = first[:-1].copy()
    inner[rows[(rows > 0) & (rows < len(data))] - 1] = False
    first[1:] &= ~inner
    return np.flatnonzero(first)


def hashed_stems(texts: pa.Array, length: int) -> np.ndarray:
    """Hashes of the first ``length`` (up to 8) bytes of every word; shorter words keep their own."""
    data, rows = text_bytes(texts)
    starts = word_starts(data, rows)
    ends = np.append(rows[np.searchsorted(rows, starts, "right")], 0)[: len(starts)]
    stem = np.zeros(len(starts), np.uint64)
    going = np.ones(len(starts), bool)
    for k in range(length):
        at = np.minimum(starts + k, len(data) - 1)
        going &= (starts + k < ends) & ~_space[data[at]]
        stem = (stem << np.uint64(8)) | np.where(going, _lower[data[at]], 0).astype(np.uint64)
    return mixed_bits(stem + np.uint64(length << 60))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row (and the end) the index of its first word."""
    data, rows = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    if not _up:
        _up.extend((_powers(BASE), _powers(pow(BASE, -1, 1 << 64))))
    up, down = _up
    starts = word_starts(data, rows)
    sums = np.zeros(len(starts), np.uint64)
    for low in range(0, len(data), CHUNK):
        part = _codes[data[low : low + CHUNK]] * up[: min(CHUNK, len(data) - low)]
        a, b = np.searchsorted(starts, (low, low + len(part)))
        own = starts[a:b] - low
        if a and (not len(own) or own[0]):
            # The chunk begins within or after a word of an earlier one.
            rest = part[: own[0] if len(own) else None].sum(dtype=np.uint64, keepdims=True)
            sums[a - 1 : a] += rest * np.uint64(pow(BASE, int(low - starts[a - 1]), 1 << 64))
        if len(own):
            sums[a:b] = np.add.reduceat(part, own) * down[own]
    return mixed_bits(sums), np.searchsorted(starts, rows)


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text (or one row), so that work arrays stay small.

    Freed Arrow memory goes back to the system after every batch, as a worker
    process outlives its tasks.
    """
    for batch in batches:
        sizes = np.cumsum(np.diff(text_bytes(batch[column])[1]))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()
