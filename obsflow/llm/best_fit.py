"""Packing tokenised documents into as few sequences as possible.

Only a document longer than a sequence is cut, and all its pieces but the first
fill a sequence each. For the packing it matters only how many pieces there are
of each length, a table no longer than a sequence, whatever the input. It is
worked off in two steps:

* dominance reduction (after Martello and Toth): for a piece, the set of at most
  two others is sought that is no worse than any set that could share its
  sequence. Such a sequence is part of some best packing and is fixed for good;
* best fit: what remains goes, longest first, to the fullest sequence with room.

Each step places whole runs of equal lengths at once. A piece then finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.common import running_total, stored
from obsflow.llm.textbytes import row_slices
from obsflow.llm.tokens import worker_tokenizer

#: Bits of a rank in the key that orders the runs.
RANK_BITS = 44


class Run(NamedTuple):
    """Pieces of one length that are placed alike, `each` of them to a sequence, from `offset` on."""

    size: int
    rank: int
    each: int
    sequence: int
    offset: int


def dominating(counts: np.ndarray, size: int) -> list[int] | None:
    """The lengths that best share a sequence with a piece of `size`, or None when none is provably best.

    `counts` holds the number of pieces by length, up to that of a sequence.
    """
    room = len(counts) - 1 - size
    rest = counts[: room + 1].copy()
    if size <= room:
        rest[size] -= 1
    fits = np.flatnonzero(rest)
    if not len(fits):
        return []
    most = int(fits[-1])
    small = np.repeat(fits[:3], np.minimum(rest[fits[:3]], 3))[:3]
    if most == room or len(small) < 2 or small[0] + small[1] > room:
        return [most]  # it fills the sequence, or only one piece fits at all
    if len(small) == 3 and small.sum() <= room:
        return None
    # For each piece the longest other one that fits beside it.
    partner = fits[np.maximum(np.searchsorted(fits, room - fits, side="right") - 1, 0)]
    lone = (partner == fits) & (rest[fits] < 2)
    partner[lone] = np.where(np.arange(len(fits)) > 0, np.roll(fits, 1), 0)[lone]
    pair = (partner > 0) & (partner + fits <= room)
    if most >= (partner + fits)[pair].max():
        return [most]
    second = int(partner[-1]) if pair[-1] else 0
    return [most, second] if second >= np.minimum(partner, fits)[pair].max() else None


def plan(histogram: dict[int, int], length: int) -> tuple[list[Run], int]:
    """Where the pieces of each length go, and the number of sequences."""
    counts = np.zeros(length + 1, np.int64)
    for size, count in histogram.items():
        counts[size] = count
    ranks, runs, used = np.zeros(length + 1, np.int64), [], 0

    def place(size: int, count: int, each: int, sequence: int, offset: int) -> None:
        runs.append(Run(size, int(ranks[size]), each, sequence, offset))
        ranks[size] += count
        counts[size] -= count

    changed = True
    while changed:
        changed = False
        for size in range(length, 0, -1):
            while counts[size] and (others := dominating(counts, size)) is not None:
                members = Counter([size, *others])
                times = min(int(counts[s]) // n for s, n in members.items())
                offset = 0
                for s, n in members.items():
                    place(s, times * n, n, used, offset)
                    offset += s * n
                used += times
                changed = True

    open_sequences = defaultdict(list)  # free room -> runs of (first sequence, how many)
    for size in range(length, 0, -1):
        for room in range(size, length + 1):
            while counts[size] and (open_sequences[room] or room == length):
                first, free = open_sequences[room].pop() if open_sequences[room] else (used, int(counts[size]))
                each = min(room // size, int(counts[size]))
                filled = min(free, int(counts[size]) // each)
                place(size, filled * each, each, first, length - room)
                open_sequences[room - each * size].append((first, filled))
                if first == used:
                    used += filled
                elif free > filled:
                    open_sequences[room].append((first + filled, free - filled))
    return runs, used


def _cut(tokenizer: str, length: int, end_id: int, keep_ids: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer)
        for batch in batches:
            for rows in row_slices(batch.column("text"), 2 << 20):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids, borders = encoder.encode(part.column("text"))
                doc, piece, start, raw = [], [], [], []
                for i, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range((len(own) - 1) % length + 1, len(own) + 1, length)]
                    for k, (at, end) in enumerate(zip(cuts, cuts[1:])):
                        doc.append(i)
                        piece.append(k)
                        start.append(at)
                        raw.append(own[at:end].tobytes())
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(doc, pa.int64())),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array([len(r) // 4 for r in raw], pa.int64()),
                    "ids_crc32": pa.array(map(zlib.crc32, raw), pa.int64()),
                }
                if keep_ids:
                    columns["ids"] = pa.array(raw, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return pieces


def _place(runs: list[Run]):
    size, rank, each, sequence, offset = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    keys = (size << RANK_BITS) | rank

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, own = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = np.searchsorted(keys, (length << RANK_BITS) | own, side="right") - 1
            turn, place = np.divmod(own - rank[run], each[run])
            found = {"sequence_id": pa.array(sequence[run] + turn), "offset": pa.array(offset[run] + place * length)}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names if c != "rank"} | found)

    return places


def pack_best_fit(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2, keep_ids: bool = True) -> DataFrame:
    """Place the token ids of `docs` (doc_id, text) in as few sequences of `length` as possible.

    `end_id` follows each document. Per piece of a document: doc_id, piece (from
    0), start (its ids before the piece), length, ids_crc32, sequence_id and
    offset, and with `keep_ids` the ids as little-endian unsigned 32-bit integers.
    A null or empty text has its end id alone. Repeated rows are packed one by
    one; an empty table gives no pieces. Other columns are ignored.
    """
    narrow = "doc_id long, piece int, start long, length long, ids_crc32 long"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cut = docs.mapInArrow(_cut(tokenizer, length, end_id, keep_ids), narrow + ", ids binary" * keep_ids)
    pieces = stored(cut.withColumn("piece_id", F.monotonically_increasing_id()), "best-fit")

    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `length` rows
    runs, _ = plan(histogram, length)
    ranked = running_total(pieces.drop("ids"), ["length"], ["piece_id"], F.lit(1).cast("long"), "rank")
    placed = ranked.mapInArrow(_place(runs), narrow + ", piece_id long, sequence_id long, offset long")
    if keep_ids:
        placed = placed.join(pieces.select("piece_id", "ids"), "piece_id")
    return placed.drop("piece_id")
