"""Token ids of whole text columns by a public tokenizer file.

These tokenizers never join a character with the white space after it, so a
text's ids are those of its words (each with the white space before it) put
together. Every distinct word goes through the tokenizer once in a Python
worker; its ids are kept for later batches and tasks. Texts of natural language repeat most words, so
this saves most of the work; the ids equal those of encoding the whole text.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa

from obsflow.llm.textbytes import hash_words, mix, text_bytes

#: Distinct words kept per worker before starting afresh; about 30 bytes each.
KEPT_WORDS = 1_500_000

_CASED = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_CONTROL = np.arange(256) < 33
_CONTROL[127] = True
#: Last bytes of the white space beyond ASCII in UTF-8, and the bytes before them.
_WIDE_END = np.isin(np.arange(256), [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F])
_WIDE_BEFORE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


@functools.lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> ColumnTokenizer:
    """The tokenizer of this Python worker, which Spark reuses for many tasks, with the words it has met."""
    return ColumnTokenizer(path)


class ColumnTokenizer:
    """Encodes Arrow text columns and remembers their words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)  # no word comes twice, so the library's own cache only costs time
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order (unsigned 32 bit), and the n+1 borders of each text's ids; a null text has none."""
        data, borders = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(borders), np.int64)
        starts = self._starts(data, borders)
        ends = np.r_[starts[1:], len(data)]
        hashes = hash_words(data, starts, ends, _CASED)
        distinct, first, where = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(data, distinct, starts[first], ends[first])
        at = np.searchsorted(self.known, distinct)[where]
        size = self.size[at]
        total = np.cumsum(size)
        place = np.arange(total[-1]) - np.repeat(total - size, size)
        ids = self.ids[np.repeat(self.begin[at], size) + place]
        return ids, np.r_[0, total][np.searchsorted(starts, borders)]

    @staticmethod
    def _starts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Where a text or a run of white space begins; a run that follows wide or control characters is not cut off."""
        begins = np.zeros(len(data), bool)
        plain = ~_CONTROL[data[:-1]]
        plain[1:] &= ~(_WIDE_END[data[1:-1]] & _WIDE_BEFORE[data[:-2]])
        begins[1:] = _SPACE[data[1:]] & plain
        begins[borders[:-1][borders[:-1] < len(data)]] = True
        return np.flatnonzero(begins)

    def _learn(self, data: np.ndarray, distinct: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.known) > KEPT_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if not len(new):
            return
        sizes, ids = [], []
        raw = data.tobytes()
        for part in np.array_split(new, len(new) // 4096 + 1):
            texts = [raw[a:b].decode() for a, b in zip(starts[part].tolist(), ends[part].tolist())]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32))
        size = np.concatenate(sizes)
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, *ids])
        place = np.searchsorted(self.known, distinct[new])
        self.known = np.insert(self.known, place, distinct[new])
        self.begin = np.insert(self.begin, place, begin)
        self.size = np.insert(self.size, place, size)
