"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are taken in slices of about this many bytes, so that the arrays over
# them stay small. A single longer text forms a slice of its own.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD = 2**64


class Words(NamedTuple):
    """One entry per word: its text's row, its byte range and a 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of bounded text size."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offsets where each text begins and ends. Null texts are empty."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(offsets) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


_known: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the texts to come."""
    if "powers" in _known and len(_known["powers"][0]) >= size:
        return _known["powers"]
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, _WORD), np.uint64)
    up[0] = down[0] = 1
    _known["powers"] = np.cumprod(up), np.cumprod(down)
    return _known["powers"]


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given byte values."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern_bytes, np.uint8)] = True
    return table


# Everything but ASCII white space.
NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
# Letters, digits and all characters beyond ASCII.
LETTERS_AND_DIGITS = byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


# A fixed random number for each byte; A-Z get those of a-z.
_CODES = np.random.default_rng(7).integers(1, _WORD - 1, 256, dtype=np.uint64)
_CODES[0x41:0x5B] = _CODES[0x61:0x7B]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: pa.Array, members: np.ndarray = NOT_SPACE) -> Words:
    """Runs of bytes in ``members``, hashed without regard to ASCII case.

    The hash is a polynomial over the bytes, read off running sums, so the cost
    is a few array passes however many words there are.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    inside = members[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    size = 1 << max(21, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up[:len(data)], dtype=np.uint64)])
    hashes = mixed((sums[end] - sums[start]) * down[start])
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(row, start, end, hashes)


def word_hash(word: str) -> int:
    """The hash :func:`words` gives to this word."""
    return int(words(pa.array([word])).hash[0])


def shingles(w: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` words in a row of one text, and the index of their first word."""
    n = len(w.row) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * np.uint64(_BASE) + w.hash[i:i + n]
    whole = np.flatnonzero(w.row[:n] == w.row[k - 1:])
    return mixed(total[whole]), whole
