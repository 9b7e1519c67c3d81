"""Document probabilities under a hierarchical Pitman-Yor language model.

Every word of the training texts has a restaurant that seats the words that
follow it. All restaurants share a parent, which receives a customer for each
of their tables. Gibbs sweeps draw the seating anew; the probabilities follow
from the mean seating of the later sweeps. All unseen words count as one
unknown word.

Texts are read once and kept as chunks of word numbers in the shared folder.
Most pairs of words occur once: they have one table in every draw and stay in
their chunk. A 32-bit mark of each pair tells which may be held elsewhere; only
those are sent on, as packed arrays. Each word lives in one part, with its
restaurant and its place in the parent. Nothing has the size of the vocabulary
in one place. Files are named by what they hold, so a repeated task finds what
its first attempt found.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.common import fold, stored
from obsflow.llm.textbytes import mix, row_slices, words
from obsflow.session import new_run_dir

#: Tokens after which a chunk of documents is full; a longer text is a chunk alone.
CHUNK_TOKENS = 1_500_000
#: About how many tokens' worth of pairs share a part.
PART_TOKENS = 8_000_000
SWEEPS, AVERAGED = 30, 20
#: Sweeps planned as one job.
JOB_SWEEPS = 5
#: States kept of a part. No sweep of a job overwrites what another one reads, so any of them can be repeated.
KEPT_SWEEPS = JOB_SWEEPS + 1
DISCOUNT, STRENGTH = 0.8, 1.0
SLICE = 4 << 20
#: The token that ends each document; no word hashes to it but by chance. It comes first among sorted words.
END = np.uint64(0)

_MARKS = "part long, chunk long, marks binary"
_SENT = "part long, chunk long, words binary, counts binary, context binary, follower binary, n binary"
_OPENED = "part long, source long, followers binary, tables binary, tokens long, words long"
_TABLES = "part long, source long, tables binary"
_PARENT = "part long, source long, parent binary, sent double, top double"
_ANSWER = "chunk long, part long, total binary, opened binary, parent binary, taken binary, unknown double"
_SCORED = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _keep(path: str, **arrays: np.ndarray) -> None:
    data = io.BytesIO()
    np.savez(data, **arrays)
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rsplit("/", 1)[0])
    with store.open_output_stream(name, compression="zstd") as sink:
        sink.write(data.getvalue())


def _kept(path: str) -> np.lib.npyio.NpzFile:
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name, compression="zstd") as source:
        return np.load(io.BytesIO(source.read()))


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The packed arrays of all rows as one, and their borders."""
    arrays = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return np.concatenate(arrays), np.cumsum([0, *map(len, arrays)])


def _home(word: np.ndarray, parts: int) -> np.ndarray:
    """The part in which a word lives."""
    return ((word >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _cut(folder: str):
    """Store the documents in chunks: sorted distinct words, and each token's place among them."""

    def stored_chunk(tokens: list[np.ndarray], sizes: list[np.ndarray], rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        listed, place = np.unique(np.concatenate(tokens), return_inverse=True)
        ids = pa.chunked_array([r["doc_id"] for r in rows])
        train = np.concatenate([r["train"].to_numpy(zero_copy_only=False) for r in rows])
        chunk = uuid.uuid4().int >> 65
        known = ids.is_valid().to_numpy()
        _keep(f"{folder}/chunk-{chunk}", words=listed, tokens=place.astype(np.uint32), sizes=np.concatenate(sizes), doc_id=ids.fill_null(0).to_numpy(), known=known, train=train)
        return pa.record_batch({"chunk": [chunk], "tokens": [len(place)]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sizes, rows = [], [], []
        for batch in batches:
            for some in row_slices(batch["text"], SLICE):
                part = batch.slice(some.start, some.stop - some.start)
                found, at = words(part["text"])
                tokens.append(np.insert(found, at[1:], END))
                sizes.append(np.diff(at) + 1)
                rows.append(part)
                if sum(map(len, tokens)) >= CHUNK_TOKENS:
                    yield stored_chunk(tokens, sizes, rows)
                    tokens, sizes, rows = [], [], []
        if rows:
            yield stored_chunk(tokens, sizes, rows)

    return cut


class Chunk:
    """A stored chunk and its distinct pairs of neighbouring tokens, by places among its words."""

    def __init__(self, folder: str, chunk: int):
        held = _kept(f"{folder}/chunk-{chunk}")
        self.words, self.sizes, self.doc_id, self.known, self.train = (held[x] for x in ("words", "sizes", "doc_id", "known", "train"))
        self.tokens = held["tokens"].astype(np.int64)
        before = np.r_[0, self.tokens[:-1]]  # a text follows another's end
        self.taught = np.repeat(self.train, self.sizes)
        self.codes = before * len(self.words) + self.tokens
        both = np.sort(self.codes << 1 | self.taught)
        first = np.flatnonzero(np.diff(both >> 1, prepend=-1))
        self.n = np.add.reduceat(both & 1, first)
        self.pairs = both[first] >> 1
        self.context, self.follower = np.divmod(self.pairs, len(self.words))

    def marks(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of the pairs by part and mark, the ordered marks, and the parts' borders."""
        key = mix(mix(self.words[self.context] + np.uint64(1)) + self.words[self.follower])
        key = _home(key, parts).astype(np.uint64) << np.uint64(32) | key & np.uint64(0xFFFFFFFF)
        order = np.argsort(key)
        return order, key[order].astype(np.uint32), np.searchsorted(key[order], np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))


def _packed(ascending: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as their steps, all low bytes first: the high ones are mostly zero and compress well."""
    return np.diff(ascending, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _mark(folder: str, parts: int):
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch["chunk"].to_pylist():
                _, marks, at = Chunk(folder, chunk).marks(parts)
                yield pa.record_batch({"part": np.arange(parts), "chunk": np.full(parts, chunk), "marks": [_packed(marks[a:b]) for a, b in zip(at, at[1:])]})

    return marked


def _shared(key: tuple, table: pa.Table) -> pa.Table:
    """One bit for each mark: whether it occurs more than once."""
    marks = [_unpacked(x) for x in table["marks"].to_pylist()]
    every = np.sort(np.concatenate(marks))
    twice = np.append(np.unique(every[1:][every[1:] == every[:-1]]), np.uint32(0))
    return table.set_column(2, "marks", pa.array([np.packbits(twice[np.searchsorted(twice[:-1], x)] == x).tobytes() for x in marks]))


def _send(folder: str, parts: int):
    """A chunk's words, and its pairs that are repeated or may be held elsewhere, for the parts where they live."""

    def sent(key: tuple, table: pa.Table) -> pa.Table:
        name, table = key[0].as_py(), table.sort_by("part")
        chunk = Chunk(folder, name)
        order, _, at = chunk.marks(parts)
        bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=b - a) for x, a, b in zip(table["marks"].to_pylist(), at, at[1:])]
        asked = chunk.n > 1
        asked[order] |= np.concatenate(bits).astype(bool)
        _keep(f"{folder}/asked-{name}", asked=np.packbits(asked))
        once, size = ~asked & (chunk.n == 1), len(chunk.words)
        counts = np.stack([np.bincount(chunk.tokens, chunk.taught, size), np.bincount(chunk.context[once], minlength=size), np.bincount(chunk.follower[once], minlength=size)]).astype(np.uint32)
        home, rows = _home(chunk.words, parts), []
        for part in range(parts):
            here = home == part
            pairs = np.flatnonzero(asked & here[chunk.context])
            place = (np.cumsum(here) - 1)[chunk.context[pairs]]
            rows.append((part, name, chunk.words[here].tobytes(), counts[:, here].tobytes(), place.astype(np.uint32).tobytes(), chunk.words[chunk.follower[pairs]].tobytes(), chunk.n[pairs].astype(np.uint32).tobytes()))
        return pa.table([pa.array(x) for x in zip(*rows)], names=["part", "chunk", "words", "counts", "context", "follower", "n"])

    return sent


def seat(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of each dish in a restaurant.

    `pull` is (strength + discount * tables) * the parent's probability of the
    dish. The first customer opens a table. Later ones do with a chance that
    falls as seats fill; they are seated in groups that grow with the number
    already seated, so a dish of n customers takes about 8 log n steps.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    live, seated = np.flatnonzero(customers > 1), 1
    total, force, own = customers[live], pull[live], tables[live]
    while len(live):
        group = max(1, seated // 8)
        if group == 1:
            own += rng.random(len(live)) * (force + seated - DISCOUNT * own) < force
        else:
            come = np.minimum(total - seated, group)
            own += rng.binomial(come, np.clip(force / (force + seated + (come - 1) / 2 - DISCOUNT * own), 0, 1))
        seated += group
        tables[live] = own
        stay = total > seated
        live, total, force, own = live[stay], total[stay], force[stay], own[stay]
    return tables


def _tables_sent(part: int, held: dict[str, np.ndarray], tables: np.ndarray) -> pa.Table:
    """The part's tables of each follower, for the part where the follower lives."""
    sums, at = np.bincount(held["follower"], tables, held["at"][-1]).astype(np.int64), held["at"]
    return pa.table({"part": np.arange(len(at) - 1), "source": np.full(len(at) - 1, part), "tables": [sums[a:b].tobytes() for a, b in zip(at, at[1:])]})


def _open(folder: str, parts: int):
    """Store a part's words and restaurants, one table for each follower."""

    def opened(key: tuple, table: pa.Table) -> pa.Table:
        part, table = key[0].as_py(), table.sort_by("chunk")
        every, word_at = _joined(table["words"], np.uint64)
        listed, place = np.unique(every, return_inverse=True)
        counts = np.concatenate([np.frombuffer(x, np.uint32).reshape(3, -1) for x in table["counts"].to_pylist()], axis=1)
        total, single, alone = (np.bincount(place, x, len(listed)).astype(np.int64) for x in counts)
        context, pair_at = _joined(table["context"], np.uint32)
        context = place[context + np.repeat(word_at[:-1], np.diff(pair_at))]
        followers, follower = np.unique(_joined(table["follower"], np.uint64)[0], return_inverse=True)
        order = np.argsort(_home(followers, parts), kind="stable")
        followers, follower = followers[order], np.argsort(order)[follower]
        at = np.searchsorted(_home(followers, parts), np.arange(parts + 1))
        pairs, pair = np.unique(context * max(len(followers), 1) + follower, return_inverse=True)
        context, follower = np.divmod(pairs, max(len(followers), 1))
        n = np.bincount(pair, _joined(table["n"], np.uint32)[0], len(pairs)).astype(np.int64)
        _keep(f"{folder}/words-{part}", words=listed, total=total, single=single, alone=alone)
        _keep(f"{folder}/pairs-{part}", context=context, follower=follower, at=at, n=n)
        _keep(f"{folder}/answers-{part}", chunk=np.asarray(table["chunk"]), word=place.astype(np.uint32), word_at=word_at, pair=pair.astype(np.uint32), pair_at=pair_at)
        tables = np.minimum(n, 1)
        _keep(f"{folder}/seats-{part}-0", now=tables, tables=0 * tables, parent=np.zeros(len(listed)), unknown=np.zeros(1))
        out = _tables_sent(part, {"follower": follower, "at": at}, tables)
        out = out.add_column(2, "followers", pa.array([followers[a:b].tobytes() for a, b in zip(at, at[1:])]))
        here = np.arange(parts) == part
        return out.append_column("tokens", pa.array(here * total.sum())).append_column("words", pa.array(here * (total > 0).sum()))

    return opened


def _link(folder: str):
    """Store where the followers in each part's restaurants stand among this part's words."""

    def linked(key: tuple, table: pa.Table) -> pa.Table:
        part, table = key[0].as_py(), table.sort_by("source")
        followers, at = _joined(table["followers"], np.uint64)
        _keep(f"{folder}/links-{part}", place=np.searchsorted(_kept(f"{folder}/words-{part}")["words"], followers), at=at)
        return table.select(["part", "source", "tables"])

    return linked


def _draw_parent(folder: str, sweep: int, pull: float):
    """Draw the parent's tables of the words that live here, for the parts whose restaurants serve them."""

    def drawn(key: tuple, table: pa.Table) -> pa.Table:
        part, table = key[0].as_py(), table.sort_by("source")
        links, alone = dict(_kept(f"{folder}/links-{part}")), _kept(f"{folder}/words-{part}")["alone"]
        sent = alone + np.bincount(links["place"], _joined(table["tables"], np.int64)[0], len(alone)).astype(np.int64)
        top = seat(sent, np.full(len(sent), pull), np.random.default_rng([0, sweep, part]))
        own = sent - DISCOUNT * top
        _keep(f"{folder}/parent-{part}-{sweep % KEPT_SWEEPS}", own=own)
        back, at, n = own[links["place"]], links["at"], len(table)
        return pa.table({
            "part": table["source"],
            "source": np.full(n, part),
            "parent": [back[a:b].astype(np.float32).tobytes() for a, b in zip(at, at[1:])],
            "sent": np.full(n, float(sent.sum())),
            "top": np.full(n, top.sum()),
        })

    return drawn


def _sweep(folder: str, sweep: int, n_words: int):
    """Draw a part's tables given the parent; the last sweep answers the chunks from the mean seating."""

    def drawn(key: tuple, table: pa.Table) -> pa.Table:
        part, table = key[0].as_py(), table.sort_by("source")
        held, listed = dict(_kept(f"{folder}/pairs-{part}")), _kept(f"{folder}/words-{part}")
        seats = dict(_kept(f"{folder}/seats-{part}-{(sweep - 1) % KEPT_SWEEPS}"))
        scale = 1 / (STRENGTH + np.asarray(table["sent"]).sum())
        base = (STRENGTH + DISCOUNT * np.asarray(table["top"]).sum()) / n_words * scale
        parent = _joined(table["parent"], np.float32)[0] * scale + base
        single = listed["single"]
        opened = lambda tables: single + np.bincount(held["context"], tables, len(single))
        pull = (STRENGTH + DISCOUNT * opened(seats["now"])[held["context"]]) * parent[held["follower"]]
        now = seat(held["n"], pull, np.random.default_rng([1, sweep, part])).astype(np.int64)
        if sweep > SWEEPS - AVERAGED:
            own = _kept(f"{folder}/parent-{part}-{sweep % KEPT_SWEEPS}")["own"]
            seats["tables"] = seats["tables"] + now
            seats["parent"] = seats["parent"] + (own * scale + base) / AVERAGED
            seats["unknown"] = seats["unknown"] + base / AVERAGED
        if sweep < SWEEPS:
            _keep(f"{folder}/seats-{part}-{sweep % KEPT_SWEEPS}", **seats | {"now": now})
            return _tables_sent(part, held, now)
        mean, asked = seats["tables"] / AVERAGED, dict(_kept(f"{folder}/answers-{part}"))
        cut = lambda values, place, at: [values[place[a:b]].tobytes() for a, b in zip(at, at[1:])]
        of_words = lambda values: cut(values, asked["word"], asked["word_at"])
        return pa.table({
            "chunk": asked["chunk"],
            "part": np.full(len(asked["chunk"]), part),
            "total": of_words(listed["total"]),
            "opened": of_words(opened(mean).astype(np.float32)),
            "parent": of_words(seats["parent"].astype(np.float32)),
            "taken": cut((held["n"] - DISCOUNT * mean).astype(np.float32), asked["pair"], asked["pair_at"]),
            "unknown": np.full(len(asked["chunk"]), seats["unknown"][0]),
        })

    return drawn


def _score(folder: str, parts: int, n_train: int, n_words: int):
    """The documents of a chunk, from the answers of all parts."""

    def scored(key: tuple, table: pa.Table) -> pa.Table:
        name, table = key[0].as_py(), table.sort_by("part")
        chunk = Chunk(folder, name)
        home = _home(chunk.words, parts)
        by_part = np.argsort(home, kind="stable")
        total, opened, parent = np.zeros((3, len(home)))
        for values, column, kind in ((total, "total", np.int64), (opened, "opened", np.float32), (parent, "parent", np.float32)):
            values[by_part] = _joined(table[column], kind)[0]
        # Pairs that were not asked for occur once, and here: their customer has a table.
        taken = np.where(chunk.n == 1, 1 - DISCOUNT, 0.0)
        asked = np.flatnonzero(np.unpackbits(_kept(f"{folder}/asked-{name}")["asked"], count=len(taken)))
        taken[asked[np.argsort(home[chunk.context[asked]], kind="stable")]] = _joined(table["taken"], np.float32)[0]

        parent = np.where(total > 0, parent, table["unknown"][0].as_py())
        new = (STRENGTH + DISCOUNT * opened[chunk.context]) * parent[chunk.follower]
        chance = np.log10((taken + new) / (STRENGTH + total[chunk.context]))
        base = np.log10((total + 0.1) / (n_train + 0.1 * (n_words + 1)))
        first = np.cumsum(chunk.sizes) - chunk.sizes
        sums = [np.add.reduceat(x, first) for x in ((total > 0)[chunk.tokens].astype(np.int64), base[chunk.tokens], chance[np.searchsorted(chunk.pairs, chunk.codes)])]
        return pa.table([pa.array(chunk.doc_id, mask=~chunk.known), pa.array(chunk.sizes), *map(pa.array, sums)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return scored


def score_documents(docs: DataFrame, folds: int = 10) -> DataFrame:
    """The log10 probability of every text, learnt from the documents whose fold is not 0.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score (by smoothed word counts alone)
    and score. Unseen words count as one unknown word in both. A null or empty
    text is an end alone. Repeated rows each teach and are each scored. Rows
    without an id are scored but teach nothing. An empty table gives no rows.
    """
    folder = new_run_dir(docs.sparkSession, "language-model")
    learnt = F.coalesce(fold(F.col("doc_id"), folds) != 0, F.lit(False)).alias("train")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).select("doc_id", "text", learnt)
    chunks = stored(docs.mapInArrow(_cut(folder), "chunk long, tokens long"), "language-model")
    n_chunks, tokens = chunks.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    parts = max(1, math.ceil(tokens / PART_TOKENS))

    # Groups are few packed rows but much work, so the number of tasks must not follow from their bytes.
    by_part = lambda df: df.repartition(2 * parts, "part").groupBy("part")
    by_chunk = lambda df: df.repartition(2 * n_chunks + 1, "chunk").groupBy("chunk")
    marks = chunks.repartition(n_chunks + 1).mapInArrow(_mark(folder, parts), _MARKS)
    sent = by_chunk(by_part(marks).applyInArrow(_shared, _MARKS)).applyInArrow(_send(folder, parts), _SENT)
    opened = stored(by_part(sent).applyInArrow(_open(folder, parts), _OPENED), "language-model")
    n_train, n_words = (x or 0 for x in opened.agg(F.sum("tokens"), F.sum("words")).first())

    pull = (STRENGTH + DISCOUNT * n_words) / (n_words + 1)
    state = by_part(opened).applyInArrow(_link(folder), _TABLES)
    for sweep in range(1, SWEEPS + 1):
        parent = by_part(state).applyInArrow(_draw_parent(folder, sweep, pull), _PARENT)
        state = by_part(parent).applyInArrow(_sweep(folder, sweep, n_words + 1), _TABLES if sweep < SWEEPS else _ANSWER)
        if sweep % JOB_SWEEPS == 0 and sweep < SWEEPS:
            state = stored(state, "language-model")
    scored = by_chunk(state).applyInArrow(_score(folder, parts, n_train, n_words), _SCORED)
    held_out = (fold(F.col("doc_id"), folds) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")
