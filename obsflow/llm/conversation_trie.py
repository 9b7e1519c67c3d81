"""A prefix trie of conversations, built from vertical bitmaps.

A node stands for a sequence of first turns, and its members are the
conversations that start with it. Conversations are split by id into shards of a
fixed size. A shard keeps, for each position and turn, a bitset of the
conversations that have that turn there. Walking depth first, the intersection of
a parent's bitset with such a posting is a child; its set bits count the members,
and those without a further turn form its end list.

Shards meet only in their nodes, each known by a 128-bit hash of its turns, so a
first turn that very many conversations share costs a row per shard. A second
walk adds up the subtrees: each node counts in one shard, that of its smallest
member, and every ancestor of a node is a prefix of that member too.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.common import stored

#: Conversations in a shard, and bits in a bitset.
SHARD = 4096
ROOT = bytes(16)

_NODE = (
    "shard long, node int, parent int, id binary, depth int, bytes long, members long, smallest long, inner boolean, ends array<long>"
)
_SUMS = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


class Trie(NamedTuple):
    """`nodes` has a row per node; `ends` the members without a further turn, ascending, in a row per node and shard."""

    nodes: DataFrame
    ends: DataFrame


def shard_nodes(convs: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of one shard: conversation ids, ascending, and the (hash, bytes) of each one's turns.

    Yields node, parent, id, depth, bytes, members, smallest, inner and ends;
    a parent comes before its children.
    """
    postings = defaultdict(int)
    ended = defaultdict(int)
    for i, own in enumerate(turns):
        bit = 1 << i
        ended[len(own)] |= bit
        for position, (turn, _) in enumerate(own):
            postings[position, turn] |= bit
    waiting = [((1 << len(convs)) - 1, 0, -1, ROOT, 0)]
    node = -1
    while waiting:
        members, depth, parent, key, size = waiting.pop()
        node += 1
        ends = members & ended[depth]
        rest = members ^ ends
        first = (members & -members).bit_length() - 1
        yield node, parent, key, depth, size, members.bit_count(), convs[first], rest != 0, _listed(ends, convs)
        while rest:
            turn, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            waiting.append((child, depth + 1, node, hashlib.blake2b(key + turn, digest_size=16).digest(), size))


def _listed(bits: int, convs: list[int]) -> list[int]:
    out = []
    while bits:
        low = bits & -bits
        out.append(convs[low.bit_length() - 1])
        bits ^= low
    return out


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conv_id, key, bytes) ordered by conversation and turn, as the nodes of each shard."""
    schema = pa.schema([("shard", pa.int64()), ("node", pa.int32()), ("parent", pa.int32()), ("id", pa.binary()), ("depth", pa.int32()),
                        ("bytes", pa.int64()), ("members", pa.int64()), ("smallest", pa.int64()), ("inner", pa.bool_()), ("ends", pa.list_(pa.int64()))])

    def nodes() -> pa.RecordBatch:
        columns = zip(*((convs[0], *node) for node in shard_nodes(convs, turns)))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    convs, turns = [], []
    for batch in batches:
        for conv, key, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "key", "bytes"))):
            if not convs or conv != convs[-1]:
                if len(convs) == SHARD:
                    yield nodes()
                    convs, turns = [], []
                convs.append(conv)
                turns.append([])
            if key is not None:
                turns[-1].append((key, size))
    if convs:
        yield nodes()


def _subtrees(shard: pa.Table) -> pa.Table:
    """What a shard knows of each node, counting only the nodes whose smallest member it holds."""
    shard = shard.sort_by("node")
    parent, depth, members, size, conv, own = (shard.column(c).to_numpy() for c in ("parent", "depth", "n_convs", "bytes", "conv_id", "smallest"))
    inner = shard.column("inner").to_numpy()
    counted = conv == own
    children = np.bincount(parent[1:][counted[1:]], minlength=len(parent)).astype(np.int64)
    leaves, saved = (counted & ~inner).astype(np.int64), np.where(counted, (members - 1) * size, 0)
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[:-1]:
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pa.array(conv[np.maximum(parent, 0)], mask=parent < 0)
    return pa.table({"conv_id": conv, "depth": depth, "parent_conv_id": above, "n_convs": members,
                     "n_children": children, "n_leaves": leaves, "saved_bytes": saved})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The prefix trie of `turns` (conv_id, turn, role, text); a conversation's turns run by `turn`, null first.

    `conversations` (conv_id) may name more conversations, without turns; they
    end at the root. A node is known by its smallest member, conv_id, and its
    depth. It has parent_conv_id (the parent's, null for the root), n_convs
    (members), n_children, n_leaves (childless nodes below it, itself included)
    and saved_bytes: the UTF-8 bytes of text that storing each turn of its subtree
    once saves. A null role or text counts as empty. Turns with equal numbers run
    by a hash of their content; repeated rows are turns of their own. Rows without
    a conv_id are left out, and an empty table has no nodes. A conversation's own
    turns must fit in a task's memory as hashes, 16 bytes each.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.concat_ws(":", F.octet_length(role).cast("string"), role, text)
    keyed = turns.select(F.col("conv_id").cast("long"), "turn", F.unhex(F.md5(content)).alias("key"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    keyed = stored(keyed.where("conv_id is not null"), "conversation-trie")
    ordered = keyed.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "key")
    shards = stored(ordered.select("conv_id", "key", "bytes").mapInArrow(_shards, _NODE), "conversation-trie")

    everywhere = Window.partitionBy("id")  # one row per shard
    merged = shards.select(
        "shard", "node", "parent", "depth", "bytes", "smallest", "ends",
        F.min("smallest").over(everywhere).alias("conv_id"),
        F.sum("members").over(everywhere).alias("n_convs"),
        F.max("inner").over(everywhere).alias("inner"),
    )
    merged = stored(merged, "conversation-trie")
    sums = merged.drop("ends").groupBy("shard").applyInArrow(_subtrees, _SUMS)
    nodes = sums.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")),
    )
    return Trie(nodes, merged.where(F.size("ends") > 0).select("conv_id", "depth", "shard", "ends"))


def end_checksums(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of each node with ends: SHA-256 of their decimal ids, ascending, joined by commas.

    A node's list is read piece by piece, so its length does not matter.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"conv_id": pa.array([at[0]], pa.int64()), "depth": pa.array([at[1]], pa.int32()), "ends_sha256": [digest.hexdigest()]})

        for batch in batches:
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ends"))):
                text = ",".join(map(str, ids)).encode()
                if at == (conv, depth):
                    digest.update(b"," + text)
                else:
                    if at is not None:
                        yield row()
                    at, digest = (conv, depth), hashlib.sha256(text)
        if at is not None:
            yield row()

    ordered = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard")
    return ordered.mapInArrow(checksums, "conv_id long, depth int, ends_sha256 string")
