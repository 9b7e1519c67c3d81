"""Nearest neighbours by inner product through a tree of k-means centres.

An extra coordinate gives all vectors the same length, so the largest inner
product becomes the smallest distance. The tree is fitted to a bounded sample;
every vector is then sorted into a leaf. A query visits leaves best bin first:
a priority queue holds the branches passed over, nearest first. The number of
visits is widened until the known neighbours of some queries, found by brute
force over all rows, lie in the visited leaves often enough.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.common import stored

#: Vectors that the tree is fitted to; all are indexed.
SAMPLE_ROWS = 20_000
BRANCHES, LEAF_ROWS = 16, 80
#: Queries that are answered by brute force to set the number of visits, and the share of their neighbours to reach.
CALIBRATION_QUERIES, RECALL = 200, 0.97
#: Rows of a leaf that meet its queries in one task.
BLOCK_ROWS = 20_000

_FOUND = "query_id long, vec_id long, score double"


class Tree:
    """Nodes hold the centres of their children; a child is another node, or ~leaf."""

    def __init__(self, rows: np.ndarray, seed: int = 1):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self._grow(rows, np.random.default_rng(seed))

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> int:
        at = len(self.centres)
        centres, own = _kmeans(rows, min(BRANCHES, max(len(rows) // LEAF_ROWS, 1)), rng)
        self.centres.append(centres)
        self.children.append([])
        for k in range(len(centres)):
            part = rows[own == k]
            if len(part) > 2 * LEAF_ROWS and len(part) < len(rows) and (part != part[0]).any():
                self.children[at].append(self._grow(part, rng))
            else:
                self.children[at].append(~self.leaves)
                self.leaves += 1
        return at

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that greedy descent reaches."""
        out, work = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while work:
            node, some = work.pop()
            near = _distances(rows[some], self.centres[node]).argmin(axis=1)
            for k, child in enumerate(self.children[node]):
                part = some[near == k]
                if child < 0:
                    out[part] = ~child
                elif len(part):
                    work.append((child, part))
        return out

    def visits(self, query: np.ndarray, limit: int) -> list[int]:
        """The first `limit` leaves in best-bin-first order."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < limit:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(~node)
                continue
            for distance, child in zip(_distances(query[None], self.centres[node])[0].tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))
        return found


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * np.einsum("ij,kj->ik", rows, centres) + (rows**2).sum(axis=1)[:, None]


def _kmeans(rows: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = rows[rng.choice(len(rows), k, replace=False)]
    for _ in range(10):
        own = _distances(rows, centres).argmin(axis=1)
        used = np.unique(own)
        centres = np.stack([rows[own == j].mean(axis=0) for j in used])
    return centres, _distances(rows, centres).argmin(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a coordinate that brings each to the length of the longest."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))])


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's k nearest rows but itself; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors, out = ids[order], vectors[order], []
    for q, query in zip(query_ids.tolist(), queries):
        score = (vectors * query).sum(axis=1)  # the same sum in every block, so equal vectors tie exactly
        score[ids == q] = -np.inf
        if len(score) > k:
            some = np.flatnonzero(score >= np.partition(score, -k)[-k])
        else:
            some = np.arange(len(score))
        some = some[np.argsort(-score[some], kind="stable")][:k]
        some = some[score[some] > -np.inf]
        out.append((np.full(len(some), q), ids[some], score[some]))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared.

    Null and zero vectors, those holding null or non-finite components, rows
    without an id, and vectors of another length than most take no part.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id IS NOT NULL AND size(embedding) > 0")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest rows found for each row whose vec_id `every` divides.

    Nearest is the largest inner product. Rows repeated under one id count one
    by one, but never as their own neighbours. An empty table gives no rows.
    """
    rows = stored(usable_vectors(vectors), "vector-search")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    longest = rows.agg(F.max(length)).first()[0]
    if longest is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    tree = Tree(_levelled(_matrix(sample["embedding"].combine_chunks()), longest))

    queries = rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    leaf_type = "vec_id long, embedding array<double>, leaf long"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaf_of(_levelled(_matrix(batch["embedding"]), longest))))

    placed = stored(rows.mapInArrow(place, leaf_type), "vector-search")
    visits = _calibrated_visits(placed, queries, tree, k)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [tree.visits(np.append(q, 0.0), visits) for q in _matrix(batch["embedding"])]
                again = pa.array(np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]))
                yield batch.take(again).append_column("leaf", pa.array(np.concatenate(leaves).astype(np.int64)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        asked, held = left.combine_chunks(), right.combine_chunks()
        if not asked.num_rows or not held.num_rows:
            return pa.Table.from_batches([_best(np.zeros((0, 1)), np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(0, np.int64), k)])
        matrix = lambda t: _matrix(t["embedding"].combine_chunks())
        return pa.Table.from_batches([_best(matrix(asked), np.asarray(asked["vec_id"]), matrix(held), np.asarray(held["vec_id"]), k)])

    # A full leaf is dealt into blocks, and its queries go to each of them.
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    held = placed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).drop("blocks")
    asked = queries.mapInArrow(route, leaf_type).join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    found = asked.groupBy("leaf", "block").cogroup(held.groupBy("leaf", "block")).applyInArrow(search, _FOUND)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(placed: DataFrame, queries: DataFrame, tree: Tree, k: int) -> int:
    """Leaves to visit so that some queries find RECALL of their true neighbours."""
    some = queries.orderBy(F.xxhash64("vec_id", F.lit(7)), "vec_id").limit(CALIBRATION_QUERIES).toArrow().combine_chunks()
    if not some.num_rows:
        return 1
    wanted, ids = _matrix(some["embedding"].combine_chunks()), np.asarray(some["vec_id"])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _best(wanted, ids, _matrix(batch["embedding"]), np.asarray(batch["vec_id"]), k)

    true = _top(placed.mapInArrow(exact, _FOUND), k).join(placed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
    order = {q: {leaf: i for i, leaf in enumerate(tree.visits(np.append(v, 0.0), tree.leaves))} for q, v in zip(ids.tolist(), wanted)}
    places = np.array([order[r["query_id"]][r["leaf"]] for r in true])
    visits = 1
    while len(places) and (places < visits).mean() < RECALL:
        visits += 1
    return visits
