"""Packing tokenised documents into sequences of a fixed length.

A document longer than a sequence is cut into full ones and a rest. Which
lengths share a sequence is a cutting-stock problem: the histogram of lengths
(one entry per length class, so of a fixed size) goes to a linear program over
patterns of lengths that fit a sequence. A knapsack search adds the pattern
that the program values most until none improves it. The patterns are rounded
down, what remains is packed first-fit, and every document finds its place by
its rank within its length class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.common import running_total, stored
from obsflow.llm.textbytes import row_slices
from obsflow.llm.tokens import worker_tokenizer

#: Lengths are planned in steps of sequence length / CLASSES.
CLASSES = 256
#: Share of sequences by which the linear program may miss its optimum.
TOLERANCE = 1e-3


def _best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Counts of each size in the most valuable pattern that fits (unbounded knapsack)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = sizes <= room
        worth = np.where(fits, best[room - np.minimum(sizes, room)] + values, -1.0)
        top = int(worth.argmax())
        if worth[top] > best[room - 1]:
            best[room], last[room] = worth[top], top
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return counts


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Inverse by elimination in plain array steps; threaded linear algebra can hang in a process that has forked."""
    n = len(matrix)
    both = np.hstack([matrix.astype(float), np.eye(n)])
    for k in range(n):
        top = k + int(np.abs(both[k:, k]).argmax())
        both[[k, top]] = both[[top, k]]
        both[k] /= both[k, k]
        factor = both[:, k].copy()
        factor[k] = 0
        both -= factor[:, None] * both[k]
    return both[:, n:]


def cutting_stock(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns of counts by size) and how often to use each, so that every item has one place.

    The first patterns come from the linear program, rounded down; the others
    hold what the rounding leaves, largest items first.
    """
    patterns = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / np.diag(patterns))
    # Uneven fractions on top keep the program from circling among equal solutions.
    wanted = demand + 0.01 * np.modf(np.arange(1, len(sizes) + 1) * 0.618034)[0] + 0.001
    use = inverse @ wanted
    for turn in range(1, 20 * len(sizes)):
        prices = inverse.sum(axis=0)
        pattern = _best_pattern(prices, sizes, capacity)
        if prices @ pattern <= 1 + TOLERANCE:
            break  # no solution needs fewer than 1 / (1 + TOLERANCE) of these sequences
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        if turn % 100 == 0:
            inverse = _inverse(patterns)
        else:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        use = np.maximum(inverse @ wanted, 0)
    times = np.floor(use + 1e-6).astype(np.int64)
    while (left := demand - patterns @ times).min() < 0:  # a rounding error gave a pattern too many
        times[np.flatnonzero(patterns[left.argmin()] * times)[0]] -= 1
    rest: list[np.ndarray] = []
    room: list[int] = []
    for k in np.argsort(-sizes):
        for _ in range(int(left[k])):
            at = next((i for i, r in enumerate(room) if r >= sizes[k]), len(room))
            if at == len(room):
                rest.append(np.zeros(len(sizes), np.int64))
                room.append(capacity)
            rest[at][k] += 1
            room[at] -= int(sizes[k])
    return np.column_stack([patterns, *rest]), np.r_[times, np.ones(len(rest), np.int64)]


def _places(histogram: dict[int, int]) -> list[tuple[int, int, int, int, int]]:
    """(class, first rank, items, items per sequence, first sequence) of every length class in every pattern."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    patterns, times = cutting_stock(sizes, np.array([histogram[int(s)] for s in sizes]), CLASSES)
    begin = np.r_[0, np.cumsum(times)]
    rank, out = np.zeros(len(sizes), np.int64), []
    for p in np.flatnonzero(times):
        for k in np.flatnonzero(patterns[:, p]):
            each = int(patterns[k, p])
            out.append((int(sizes[k]), int(rank[k]), each * int(times[p]), each, int(begin[p])))
            rank[k] += each * times[p]
    return out


def _cut(tokenizer: str, length: int, end_id: int, id_bytes: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer)
        for batch in batches:
            for rows in row_slices(batch.column("text"), 2 << 20):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids, borders = encoder.encode(part.column("text"))
                if id_bytes and max(end_id, int(ids.max(initial=0))) >> 8 * id_bytes:
                    raise ValueError(f"token ids do not fit in {id_bytes} bytes")
                doc, start, raw, total = [], [], [], []
                for i, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for at in range(0, len(own), length):
                        doc.append(i)
                        start.append(at)
                        raw.append(own[at : at + length].tobytes())
                        total.append(len(own))
                columns = {
                    "doc_id": part.column("doc_id").take(pa.array(doc, pa.int64())),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array([len(r) // 4 for r in raw], pa.int64()),
                    "ids_crc32": pa.array(map(zlib.crc32, raw), pa.int64()),
                    "doc_tokens": pa.array(total, pa.int64()),
                }
                if id_bytes:
                    columns["ids"] = pa.array([np.frombuffer(r, "<u4").astype(f"<u{id_bytes}").tobytes() for r in raw], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2, id_bytes: int = 4) -> DataFrame:
    """Place the token ids of `docs` (doc_id, text) in sequences of at most `length`.

    `end_id` follows each document. Per piece of a document: doc_id, start
    (its ids before the piece), length, ids_crc32, doc_tokens, sequence_id and
    offset, and the ids as little-endian unsigned integers of `id_bytes` bytes (2
    or 4; with 0 they are left out). Two are enough for a vocabulary of up to
    65,536 and halve what is stored and shuffled. A null or empty text has its end id alone. Repeated rows are
    packed one by one; an empty table gives no pieces. `length` must be a
    multiple of the number of length classes.
    """
    spark = docs.sparkSession
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * (id_bytes > 0)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    cut = docs.mapInArrow(_cut(tokenizer, length, end_id, id_bytes), columns)
    size = F.ceil(F.col("length") * CLASSES / length).cast("int")
    pieces = stored(cut.withColumn("piece_id", F.monotonically_increasing_id()).withColumn("size", size), "packing")

    histogram = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}  # at most CLASSES rows
    places = spark.createDataFrame(_places(histogram), "place_size int, first_rank long, items long, each long, first_sequence long")
    ranks = running_total(pieces.select("piece_id", "size", "length"), ["size"], ["piece_id"], F.lit(1), "rank")
    here = (F.col("size") == F.col("place_size")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("items"))
    # The plan has a few rows per length class, whatever the input.
    placed = ranks.join(F.broadcast(places), here).withColumn("sequence_id", F.expr("first_sequence + (rank - first_rank) div each"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "piece_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("piece_id", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(placed, "piece_id").drop("piece_id", "size")
