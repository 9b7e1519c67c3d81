"""Vectorised word splitting and word hashing over Arrow text columns.

Works on the UTF-8 bytes of a whole column at once, so a batch of documents
costs a fixed number of numpy passes and no Python object per word. A word's
hash does not depend on its place in the text: equal words hash alike in every
batch, task and run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROUND_1, _ROUND_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * _ROUND_1
    x = (x ^ (x >> np.uint64(27))) * _ROUND_2
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """One random-looking odd number per byte, A-Z sharing those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER) | np.uint64(1)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_WHITE = np.isin(np.arange(256), list(WHITE_SPACE))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its n+1 document borders; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or borders[-1] == borders[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[borders[0] : borders[-1]]
    return data, borders - borders[0]


def word_borders(data: np.ndarray, borders: np.ndarray, separators: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; no word spans two documents."""
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = borders[(borders > 0) & (borders < len(data))]
    starts[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """A 64-bit hash of every word; with the default byte values, letters A-Z count as a-z."""
    out = np.zeros(len(starts), np.uint64)
    lengths = ends - starts
    filled = np.cumsum(lengths)
    first = 0
    while first < len(starts):
        done = filled[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(filled, done + SLICE_BYTES)))
        out[first:last] = _hash_part(data, starts[first:last], lengths[first:last], values)
        first = last
    return out


def _hash_part(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of byte value times a power of the multiplier for the byte's place in its word."""
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()) + 1, _MULTIPLIER, np.uint64))
    terms = values[data[np.repeat(starts, lengths) + place]] * powers[place]
    return mix(np.add.reduceat(terms, begins) + lengths.astype(np.uint64))


def words(column: pa.Array, separators: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and the n+1 borders of each document's words."""
    data, borders = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(borders), np.int64)
    starts, ends = word_borders(data, borders, separators)
    return hash_words(data, starts, ends), np.searchsorted(starts, borders)


def set_hash(hashes: np.ndarray) -> int:
    """One signed 64-bit hash for a set of hashes, in whatever order."""
    return int(mix(np.array([mix(hashes + _MULTIPLIER).sum(dtype=np.uint64)]) + np.uint64(len(hashes))).view(np.int64)[0])


def shingle_sets(hashes: np.ndarray, borders: np.ndarray, width: int) -> list[np.ndarray]:
    """Each document's distinct shingle hashes, ascending.

    A document with fewer than `width` words has its whole sequence as one
    shingle; one without words has none.
    """
    n = max(len(hashes) - width + 1, 0)
    rolled = np.full(n, width, np.uint64)
    for k in range(width):
        rolled = rolled * _MULTIPLIER + hashes[k : k + n]
    rolled = mix(rolled)
    out = []
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if b - a >= width:
            own = np.sort(rolled[a : b - width + 1])
            out.append(own[np.r_[True, own[1:] != own[:-1]]])
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for h in hashes[a:b]:
                whole = whole * _MULTIPLIER + h
            out.append(mix(whole))
    return out


def row_slices(column: pa.Array, limit: int):
    """Cut the rows into slices of at most `limit` text bytes, a longer text alone.

    Python workers outlive their tasks, so after the last slice Arrow returns the
    memory that it keeps for later use.
    """
    _, borders = text_bytes(column)
    first = 0
    while first < len(borders) - 1:
        last = max(first + 1, int(np.searchsorted(borders, borders[first] + limit, side="right")) - 1)
        yield slice(first, last)
        first = last
    pa.default_memory_pool().release_unused()
