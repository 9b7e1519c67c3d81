"""Groups of documents whose word shingles overlap, found exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold t. Linked sets of r and s shingles differ in at most
H = (1-t)/(1+t) * (r+s) of them. So if the universe of hashes is cut into more
than H segments, linked sets agree in a whole segment:

1. Sets are dealt into size bands so that linked sets lie in the same or in
   neighbouring bands. For each band a set cuts its hashes into H+1+slack
   segments, and each segment's content gives a signature.
2. At least slack+1 segments of linked sets agree. Each set may therefore leave
   out its `slack` costliest signatures, by the number of sets that hold them;
   the cheapest agreeing one always stays on both sides. That keeps passages
   shared by unrelated documents, and empty segments, from joining them.
3. Sets that share a kept signature form a cluster of candidates. Within a
   cluster the real overlaps are counted and only true links are followed.

Equal sets count once. Nothing is sampled or capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.common import connected_components, stored
from obsflow.llm.textbytes import mix, row_slices, set_hash, shingle_sets, words

#: Shingles of one block of a cluster; two blocks meet in a task.
BLOCK_SHINGLES = 1_000_000
#: Bytes of text whose signatures fill one bucket, which a task holds whole.
BUCKET_BYTES = 8 << 20
#: Bytes of text that a task hashes at once. Its signatures take over ten times as much memory.
SLICE_BYTES = 2 << 20

_SALT = np.uint64(0xD6E8FEB86659FD93)
_HASHED = "bucket long, doc_id long, n_shingles long, set_id long, signatures binary, sets binary, counts binary, spare binary"
_FOUND = "doc_id long, n_shingles long, set_id long, signature long, holders long, spare int"


def band_edges(threshold: int, upto: int) -> list[int]:
    """Smallest set size of each band; sets two bands apart are too unequal in size to link."""
    edges = [1]
    while edges[-1] <= upto:
        edges.append(edges[-1] * 100 // threshold + 1)
    return edges


def segment_counts(threshold: int, next_edge: int) -> tuple[int, int]:
    """Segments and slack for pairs whose smaller set lies in the band that ends before `next_edge`."""
    smaller = next_edge - 1
    differ = (100 - threshold) * (smaller + smaller * 100 // threshold) // (100 + threshold)
    slack = (2 * differ + 4) // 5
    return differ + 1 + slack, slack


def signatures(shingles: np.ndarray, threshold: int, edges: list[int]) -> list[tuple[np.ndarray, int]]:
    """For the set's own band and the one below: the signatures, and how many of them may be left out."""
    out = []
    own = int(np.searchsorted(edges, len(shingles), side="right")) - 1
    for band in range(max(own - 1, 0), own + 1):
        segments, slack = segment_counts(threshold, edges[band + 1])
        if segments == 1 or not len(shingles):
            continue  # only equal sets link
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        used = segment[first]
        salt = mix(np.array([band + 1], np.uint64))
        content = mix(np.add.reduceat(mix(shingles ^ _SALT), first) + mix(used + salt))
        empty = segments - len(first)
        if empty > slack:  # empty segments cost most; those beyond the slack, in hash order, must stay
            blank = np.setdiff1d(np.arange(segments, dtype=np.uint64), used)
            content = np.r_[content, np.sort(mix(mix(blank + salt) + _SALT))[: empty - slack]]
        out.append(((content & ~np.uint64(1)) | np.uint64(band & 1), max(slack - empty, 0)))
    return out


def _hash_documents(width: int, threshold: int, buckets: int):
    """Map step: a row per document, and each slice's signatures packed by bucket.

    Within a slice only the first holder of a signature goes to the signature's
    bucket, with the number of holders; the others travel apart. So a bucket
    gets one entry a slice of even the commonest signature. Document rows only
    pass through, spread by id and set, so copies of one text do not meet.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = band_edges(threshold, 1 << 31)
        for batch in batches:
            for rows in row_slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                sets = shingle_sets(*words(part.column("text")), width)
                set_ids = np.array([set_hash(s) for s in sets], np.int64)
                ids = part.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
                spread = _bucket(mix(mix(ids) + set_ids.view(np.uint64)), buckets)
                yield _rows(bucket=spread, doc_id=part.column("doc_id"), n_shingles=[len(s) for s in sets], set_id=set_ids)
                found = [(sig, i, spare) for i in np.unique(set_ids, return_index=True)[1] for sig, spare in signatures(sets[i], threshold, edges)]
                if not found:
                    continue
                lengths = [len(x[0]) for x in found]
                sig = np.concatenate([x[0] for x in found]).view(np.int64)
                owner = set_ids[np.repeat([x[1] for x in found], lengths)]
                spare = np.repeat(np.array([x[2] for x in found], np.int32), lengths)
                order = np.argsort(sig, kind="stable")
                sig, owner, spare = sig[order], owner[order], spare[order]
                first = np.flatnonzero(np.r_[True, sig[1:] != sig[:-1]])
                count = np.diff(np.r_[first, len(sig)]).astype(np.int32)
                rest = np.ones(len(sig), bool)
                rest[first] = False
                yield from _packed(_bucket(sig[first], buckets), sig[first], owner[first], count, spare[first])
                yield from _packed(_bucket(owner[rest], buckets), sig[rest], owner[rest], np.zeros(rest.sum(), np.int32), spare[rest])

    return hashed


def _bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((values.view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)


def _rows(**columns) -> pa.RecordBatch:
    n = len(columns["bucket"])
    kinds = {"bucket": pa.int64(), "doc_id": pa.int64(), "n_shingles": pa.int64(), "set_id": pa.int64(), "signatures": pa.binary(), "sets": pa.binary(), "counts": pa.binary(), "spare": pa.binary()}
    arrays = [columns[k].cast(t) if isinstance(columns.get(k), pa.Array) else pa.array(columns.get(k, [None] * n), t) for k, t in kinds.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(kinds))


def _packed(bucket, sig, owner, count, spare) -> Iterator[pa.RecordBatch]:
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    if len(used):
        cut = lambda x: [part.tobytes() for part in np.split(x[order], first[1:])]
        yield _rows(bucket=used, signatures=cut(sig), sets=cut(owner), counts=cut(count), spare=cut(spare))


def _shared_signatures(table: pa.Table) -> pa.Table:
    """Reduce step: of a bucket's signatures, those that several sets hold, a row per holder that it knows."""
    is_document = np.asarray(table.column("signatures").is_null())
    packed = table.filter(pa.array(~is_document))
    join = lambda name, kind: np.frombuffer(b"".join(packed.column(name).to_pylist()), kind)
    sig, owner, count, spare = join("signatures", np.int64), join("sets", np.int64), join("counts", np.int32), join("spare", np.int32)
    apart = count == 0
    order = np.flatnonzero(~apart)
    order = order[np.argsort(sig[order], kind="stable")]
    keep, holders = order[:0], np.zeros(0, np.int64)
    if len(order):
        first = np.flatnonzero(np.r_[True, sig[order][1:] != sig[order][:-1]])
        total = np.repeat(np.add.reduceat(count[order].astype(np.int64), first), np.diff(np.r_[first, len(order)]))
        keep, holders = order[total > 1], total[total > 1]
    keep = np.r_[keep, np.flatnonzero(apart)]
    documents = table.filter(pa.array(is_document)).select(["doc_id", "n_shingles", "set_id"])
    nulls = lambda n, t: pa.nulls(n, t)
    d, k = documents.num_rows, len(keep)
    both = lambda a, b, t: pa.chunked_array([*(a.chunks if isinstance(a, pa.ChunkedArray) else [a]), pa.array(b, t) if not isinstance(b, pa.Array) else b], t)
    holders = pa.array(np.r_[holders, np.zeros(k - len(holders), np.int64)], pa.int64(), mask=np.arange(k) >= len(holders))
    return pa.table({
        "doc_id": both(documents["doc_id"], nulls(k, pa.int64()), pa.int64()),
        "n_shingles": both(documents["n_shingles"], nulls(k, pa.int64()), pa.int64()),
        "set_id": both(documents["set_id"], owner[keep], pa.int64()),
        "signature": both(nulls(d, pa.int64()), sig[keep], pa.int64()),
        "holders": both(nulls(d, pa.int64()), holders, pa.int64()),
        "spare": both(nulls(d, pa.int32()), spare[keep], pa.int32()),
    })


def _candidate_edges(found: DataFrame) -> DataFrame:
    """Edges from each set to the smallest one that keeps the same signature."""
    holders = found.where("signature IS NOT NULL")
    counts = holders.where("holders IS NOT NULL").groupBy("signature").agg(F.max("holders").alias("holders"))
    priced = holders.drop("holders").join(counts, "signature")
    # A set has at most a few signatures per shingle, so its list fits a row.
    cost = F.struct("holders", "signature")
    kept = priced.groupBy("set_id", (F.col("signature") % 2 != 0).alias("odd"), "spare").agg(F.collect_set(cost).alias("all"))
    kept = kept.where(F.size("all") > F.col("spare")).select("set_id", F.explode(F.slice(F.sort_array("all"), F.lit(1), F.size("all") - F.col("spare"))).alias("cost"))
    kept = stored(kept.select("set_id", "cost.signature"), "similarity")
    heads = kept.groupBy("signature").agg(F.min("set_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return kept.join(heads, "signature").select("a", F.col("set_id").alias("b")).where("a != b").distinct()


def linked_components(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """For each set the index of the first set in its component under true links.

    Follows links from one set at a time and compares it only with sets not yet
    reached, through lists of the sets that hold each shingle.
    """
    label = np.full(len(sets), -1)
    size = np.array([len(s) for s in sets])
    value = np.concatenate(sets)
    _, code = np.unique(value, return_inverse=True)
    borders = np.r_[0, np.cumsum(size)]
    owner = np.repeat(np.arange(len(sets)), size)
    built, held, begin = 0, owner, None
    for root in range(len(sets)):
        if label[root] >= 0:
            continue
        label[root], queue = root, [root]
        while queue:
            left = int((label < 0).sum())
            if not left:
                break
            if begin is None or left * 2 < built:
                live = label[owner] < 0
                order = np.argsort(code[live], kind="stable")
                held, built = owner[live][order], left
                begin = np.r_[0, np.cumsum(np.bincount(code[live], minlength=int(code.max()) + 1))]
            at = queue.pop()
            own = code[borders[at] : borders[at + 1]]
            n = begin[own + 1] - begin[own]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin[own], n)
            common = np.bincount(held[place], minlength=len(sets))
            near = np.flatnonzero((label < 0) & (common > 0) & (100 * common >= threshold * (size + size[at] - common)))
            label[near] = root
            queue += near.tolist()
    return label


def _verify(width: int, threshold: int):
    def verified(table: pa.Table) -> pa.Table:
        sets, ids, texts = {}, table.column("set_id").to_pylist(), table.column("text").combine_chunks()
        for rows in row_slices(texts, SLICE_BYTES):
            for set_id, found in zip(ids[rows], shingle_sets(*words(texts[rows]), width)):
                if set_hash(found) == set_id:  # else it is another row with this doc_id
                    sets[set_id] = found
        if not sets:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        keys = np.array(sorted(sets), np.int64)
        label = linked_components([sets[k] for k in keys.tolist()], threshold)
        linked = label != np.arange(len(keys))
        return pa.table({"a": keys[label[linked]], "b": keys[linked]})

    return verified


def _grouped(docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """doc_id, n_shingles, set_id and component of every row; the component is one of the sets linked with the row's."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / BUCKET_BYTES) or 1
    hashed = docs.mapInArrow(_hash_documents(width, threshold, buckets), _HASHED)
    found = stored(hashed.groupBy("bucket").applyInArrow(_shared_signatures, _FOUND), "similarity")
    rows = found.where("signature IS NULL").select("doc_id", "n_shingles", "set_id")
    candidates = connected_components(_candidate_edges(found))

    # One text per distinct set, dealt to every pair of its cluster's blocks.
    heads = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    heads = heads.join(candidates.withColumnRenamed("node", "set_id"), "set_id")
    blocks = heads.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    heads = heads.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    heads = heads.select("set_id", F.col("doc_id").alias("head_id"), "component", "own", other)
    texts = docs.join(heads, docs["doc_id"].eqNullSafe(heads["head_id"]))
    pair = ["component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")]
    links = texts.select("set_id", "text", *pair).groupBy("component", "i", "j").applyInArrow(_verify(width, threshold), "a long, b long")
    groups = connected_components(links)

    named = rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    return stored(named, "similarity")

def similar_groups(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (columns doc_id, text; others are ignored).

    Documents link when at least `threshold` percent of their joint distinct
    `width`-word shingles are common to both; A-Z count as a-z. component_id is
    the smallest doc_id that links lead to. A text of fewer words is one
    shingle. Null and blank texts have none and stand alone. Rows with equal
    texts belong together, also those without an id: their doc_id stays null
    and counts only if the whole group has no other. An empty table gives an
    empty result.
    """
    named = _grouped(docs, width, threshold)
    smallest = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _set_ids(width: int):
    def found(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.large_string(), from_pandas=True)
        return pd.Series([set_hash(s) for rows in row_slices(column, SLICE_BYTES) for s in shingle_sets(*words(column[rows]), width)], dtype="int64")

    return F.pandas_udf(found, "long")


def one_per_group(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """`docs` with one document kept of each group of similar ones: that with the smallest doc_id.

    Rows equal in doc_id and text are one document. Different texts under one
    id are judged apart. Rows without an id stay, as do null and blank texts.
    """
    rows = _grouped(docs, width, threshold).where("doc_id IS NOT NULL")
    heads = rows.where("n_shingles > 0").groupBy("component").agg(F.min(F.struct("doc_id", "set_id")).alias("head"))
    heads = heads.select("head.*", F.lit(True).alias("first"))
    stay = F.col("first").isNotNull() | (F.col("n_shingles") == 0)
    texts = stored(rows.join(heads, ["doc_id", "set_id"], "left").groupBy("doc_id", "set_id").agg(F.count("*").alias("n"), F.max(stay).alias("stays")), "similarity")
    ids = stored(texts.groupBy("doc_id").agg(F.sum("n").alias("n"), F.max("stays").alias("stays")), "similarity")
    once = docs.join(ids.where("n > 1 OR NOT stays").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)

    # Only where an id comes more than once must its rows be told apart by text.
    repeated = docs.join(ids.where("n > 1 AND stays").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    repeated = repeated.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"), _set_ids(width)(F.col("text").cast("string")).alias("set_id"))
    repeated = repeated.join(texts.where("stays").select("doc_id", "set_id"), ["doc_id", "set_id"], "left_semi")
    blank = F.when(F.col("set_id") == set_hash(np.zeros(0, np.uint64)), F.col("document.text"))
    repeated = repeated.withColumn("blank", blank).dropDuplicates(["doc_id", "set_id", "blank"])
    return once.unionByName(repeated.select("document.*"))
