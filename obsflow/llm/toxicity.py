"""Toxic spans by a linear-chain conditional random field.

Only documents are labelled, so the tokens' labels are derived first: over the
different training texts, a word that toxic ones hold far more often than chance
allows marks its places in toxic documents as toxic. The field is trained on short windows of tokens with these labels. To
score a text, the forward-backward algorithm runs over all its tokens; runs of
words without weight are crossed with one matrix power each.

A document's evidence joins the highest marginal of each different word, so that
repeating a word adds none. A logistic curve, fitted to labelled documents, turns
it into the chance that the document is labelled toxic.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.common import fold
from obsflow.llm.textbytes import hash_words, row_slices, text_bytes, word_borders

#: Tokens are runs of letters, digits and apostrophes; all beyond ASCII counts as letters.
SEPARATORS = np.array([not (b >= 128 or chr(b).isalnum() or b == 39) for b in range(256)])
#: Most words that carry a weight, by evidence.
MAX_FEATURES = 4096
#: A word's evidence must be rarer by chance than one in this many.
WORDS_TRIED = 1_000_000
#: About how many labelled documents the words' evidence comes from; their ids are broadcast, some 16 bytes each.
LABELLED_ROWS = 500_000
#: About how many of these the field is fitted to.
SAMPLE_ROWS = 20_000
WINDOW = 16
#: Doubt that even a certain word leaves, so that one word does not outweigh all others.
LEAST_DOUBT = 1e-3
SLICE = 4 << 20

SCORED = "doc_id long, evidence double, score double, spans array<struct<start:long,end:long,probability:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """`words` are ascending hashes; `weights` are theirs for the toxic tag, the first that of all other words.

    `curve` has the offset and slope of the score's log odds by evidence.
    """

    words: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    curve: tuple[float, float] = (-np.inf, 0.0)

    def chance(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * evidence)))

    def step(self, feature: int) -> np.ndarray:
        return np.exp(self.moves) * np.array([1.0, np.exp(self.weights[feature])])

    @functools.cached_property
    def idle(self) -> np.ndarray:
        step = self.step(0)
        return step / np.abs(np.linalg.eigvals(step)).max()

    def marginals(self, places: np.ndarray, features: np.ndarray, length: int) -> np.ndarray:
        """Probability of the toxic tag at `places`, which hold `features`, in a text of `length` tokens."""
        idle = functools.lru_cache(maxsize=None)(lambda n: np.linalg.matrix_power(self.idle, n))
        gaps = np.diff(np.r_[-1, places, length]) - 1
        ahead, state = [], np.array([1.0, 0.0])
        for gap, feature in zip(gaps[:-1].tolist(), features.tolist()):
            state = state @ idle(gap) @ self.step(feature)
            state = state / state.sum()
            ahead.append(state)
        back = idle(int(gaps[-1])) @ np.ones(2)
        out = np.zeros(len(places))
        for j in range(len(places) - 1, -1, -1):
            both = ahead[j] * back
            out[j] = both[1] / both.sum()
            back = idle(int(gaps[j])) @ self.step(int(features[j])) @ back
            back = back / back.sum()
        return out


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, token starts, ends and hashes, and each text's borders in tokens."""
    data, borders = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return data, none, none, none.view(np.uint64), np.zeros(len(borders), np.int64)
    starts, ends = word_borders(data, borders, SEPARATORS)
    return data, starts, ends, hash_words(data, starts, ends), np.searchsorted(starts, borders)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch each word's number of toxic and clean texts; the copies of a text share its one count."""
    for batch in batches:
        for rows in row_slices(batch["text"], SLICE):
            _, _, _, words, borders = _tokens(batch["text"][rows.start : rows.stop])
            if not len(words):
                continue
            toxic = np.asarray(batch["toxic"][rows.start : rows.stop]) == 1
            count = 1 / np.asarray(batch["copies"][rows.start : rows.stop])
            owner = np.repeat(np.arange(len(toxic)), np.diff(borders))
            order = np.lexsort((owner, words))
            word, text = words[order], owner[order]
            new = np.r_[True, (word[1:] != word[:-1]) | (text[1:] != text[:-1])]
            text = text[new]
            held, place = np.unique(word[new], return_inverse=True)
            sums = [np.bincount(place, (count * of)[text], len(held)) for of in (toxic, ~toxic)]
            yield pa.RecordBatch.from_pydict({"word": pa.array(held.view(np.int64)), "toxic": pa.array(sums[0]), "clean": pa.array(sums[1])})


def _windows(words: np.ndarray):
    """One window of feature numbers per text, around its first weighted word if it has one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch["text"], SLICE):
                _, _, _, tokens, borders = _tokens(batch["text"][rows.start : rows.stop])
                features = _features(words, tokens)
                out = []
                for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
                    hits = np.flatnonzero(features[a:b])
                    first = max(a, a + int(hits[0]) - WINDOW // 2) if len(hits) else a
                    out.append(features[first : min(first + WINDOW, b)].tolist())
                yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"][rows.start : rows.stop], "features": pa.array(out, pa.list_(pa.int32()))})

    return cut


def _features(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """1 + the token's place among `words`, or 0."""
    if not len(words):
        return np.zeros(len(tokens), np.int32)
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    return np.where(words[at] == tokens, at + 1, 0).astype(np.int32)


def fit_field(features: np.ndarray, tags: np.ndarray, lengths: np.ndarray, n_features: int, turns: int = 300, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and moves that maximise the penalised likelihood of `tags` (rows of windows), by gradient ascent with momentum."""
    n, width = features.shape
    # Most windows are alike; each distinct one counts as often as it occurs.
    distinct, times = np.unique(np.column_stack([features, tags, lengths]), axis=0, return_counts=True)
    features, tags, lengths = distinct[:, :width], distinct[:, width:-1], distinct[:, -1]
    weights, moves = np.zeros(n_features + 1), np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    scale = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    real = np.arange(width) < lengths[:, None]
    before = np.column_stack([np.zeros(len(times), np.int64), tags[:, :-1]])
    seen = np.bincount(features[real], (tags * times[:, None])[real], n_features + 1)
    moved = np.bincount((before * 2 + tags)[real], np.broadcast_to(times[:, None], tags.shape)[real], 4).reshape(2, 2)
    for turn in range(1, turns + 1):
        emit = np.stack([np.ones(features.shape), np.exp(weights[features])], axis=2)
        step = np.exp(moves)
        ahead, state = np.zeros((*features.shape, 2)), np.tile([1.0, 0.0], (len(times), 1))
        for t in range(width):
            state = np.where(real[:, t, None], (state @ step) * emit[:, t], state)
            state /= state.sum(axis=1, keepdims=True)
            ahead[:, t] = state
        back, gain_w, gain_m = np.ones((len(times), 2)), np.zeros_like(weights), np.zeros_like(moves)
        for t in range(width - 1, -1, -1):
            on = real[:, t]
            previous = ahead[:, t - 1] if t else np.tile([1.0, 0.0], (len(times), 1))
            joint = previous[:, :, None] * step * (emit[:, t] * back)[:, None, :]
            joint *= (times / joint.sum(axis=(1, 2)))[:, None, None]
            gain_w += np.bincount(features[on, t], joint[on, :, 1].sum(axis=1), n_features + 1)
            gain_m += joint[on].sum(axis=0)
            back = np.where(on[:, None], (emit[:, t] * back) @ step.T, back)
            back /= back.sum(axis=1, keepdims=True)
        for k, (value, gain) in enumerate(((weights, (seen - gain_w) / n - ridge * weights), (moves, (moved - gain_m) / n - ridge * moves))):
            speed[k] = 0.9 * speed[k] + 0.1 * gain
            scale[k] = 0.99 * scale[k] + 0.01 * gain**2
            value += 0.1 * (speed[k] / (1 - 0.9**turn)) / np.sqrt(scale[k] / (1 - 0.99**turn) + 1e-12)
    return weights, moves


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Offset and slope of the logistic curve that tells `toxic` from `evidence`, by Newton's method."""
    inputs, curve = np.column_stack([np.ones(len(evidence)), evidence]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ curve))
        slope = inputs.T @ (toxic - chance) - ridge * curve
        (a, b), (_, d) = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(2)
        step = np.array([d * slope[0] - b * slope[1], a * slope[1] - b * slope[0]]) / (a * d - b * b)
        curve += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(max(curve[1], 0))


def _labelled(docs: DataFrame, known: DataFrame, share: float) -> DataFrame:
    """Text and label of about this share of the labelled documents; texts stay where they are read."""
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def train_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> ToxicityModel:
    """Fit the model to the labelled documents whose fold is not 0.

    Rows without text, id or label, or with another label than 0 and 1, teach
    nothing. Without labelled toxic documents no word gets a weight. Beyond
    `LABELLED_ROWS` labelled documents, a draw by the hash of their ids stands for all.
    """
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).where(fold(F.col("doc_id"), folds) != 0)
    total, rate = known.agg(F.count("*"), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
    untaught = ToxicityModel(np.zeros(0, np.uint64), np.zeros(1), np.array([[0.0, -9.0], [0.0, -9.0]]))
    if not 0 < rate < 1:
        return untaught
    train = _labelled(docs, known, LABELLED_ROWS / total)
    # Only hashes are shuffled and broadcast, at most one for two drawn rows.
    train = train.withColumn("hash", F.xxhash64("text"))
    repeated = train.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1")
    train = train.join(F.broadcast(repeated), "hash", "left").select("text", "toxic", F.coalesce("copies", F.lit(1)).alias("copies"))
    found = train.mapInArrow(_evidence, "word long, toxic double, clean double")
    words = found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 0")
    # Log likelihood ratio of the word's own toxic share against the overall one.
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / rate) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - rate))).otherwise(0)
    # Odds, unlike shares, can be a multiple of the overall ones at any rate.
    often = F.col("toxic") * (1 - rate) > 3 * rate * F.col("clean")
    telling = words.where(often).select("word", surprise.alias("surprise")).where(F.col("surprise") > np.log(WORDS_TRIED))
    picked = telling.orderBy(F.desc("surprise"), "word").limit(MAX_FEATURES).collect()
    chosen = np.sort(np.array([r["word"] for r in picked], np.int64).view(np.uint64))

    # An id may have many rows, hence the limit.
    sample = _labelled(docs, known, SAMPLE_ROWS / total)
    windows = sample.mapInArrow(_windows(chosen), "toxic int, features array<int>")
    rows = windows.orderBy(F.xxhash64("toxic", "features"), "features").limit(SAMPLE_ROWS).collect()
    rows = [r for r in rows if r["features"]]
    if not rows:
        return untaught
    features, lengths = np.zeros((len(rows), WINDOW), np.int64), np.array([len(r["features"]) for r in rows])
    for i, r in enumerate(rows):
        features[i, : lengths[i]] = r["features"]
    tags = ((features > 0) & (np.array([r["toxic"] for r in rows]) == 1)[:, None]).astype(np.int64)
    model = ToxicityModel(chosen, *fit_field(features, tags, lengths, len(chosen)))
    # Scored with the label in the id's place, as that is all the curve needs to know of a document.
    judged = _labelled(docs, known, SAMPLE_ROWS / total).select(F.col("toxic").cast("long").alias("doc_id"), "text").mapInArrow(_score(model), SCORED)
    judged = judged.select(F.col("doc_id").alias("toxic"), "evidence")
    judged = judged.orderBy(F.xxhash64("toxic", "evidence"), "evidence").limit(SAMPLE_ROWS).toArrow()
    return replace(model, curve=fit_curve(judged.column("evidence").to_numpy(), judged.column("toxic").to_numpy()))


def _score(model: ToxicityModel):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch["text"], SLICE):
                data, starts, ends, tokens, borders = _tokens(batch["text"][rows.start : rows.stop])
                features = _features(model.words, tokens)
                hits = np.flatnonzero(features)
                cuts = np.searchsorted(hits, borders)
                evidence, spans = np.zeros(len(borders) - 1), [[] for _ in borders[1:]]
                for i in np.flatnonzero(np.diff(cuts)):
                    own = hits[cuts[i] : cuts[i + 1]]
                    toxic = model.marginals(own - borders[i], features[own], int(borders[i + 1] - borders[i]))
                    highest = np.zeros(len(model.weights))
                    np.maximum.at(highest, features[own], toxic)
                    evidence[i] = -np.log(np.maximum(1 - highest, LEAST_DOUBT)).sum()
                    spans[i] = [(k, p) for k, p in zip(own, toxic.tolist()) if p >= 0.5]
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][rows.start : rows.stop], "evidence": evidence, "score": model.chance(evidence), "spans": _offsets(batch["text"][rows.start : rows.stop], data, starts, ends, spans)})

    return scored


def _offsets(column: pa.Array, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, spans: list) -> pa.Array:
    """The spans' tokens as offsets in characters."""
    _, borders = text_bytes(column)
    out = []
    for i, own in enumerate(spans):
        if own:
            seen = np.r_[0, np.cumsum((data[borders[i] : borders[i + 1]] & 0xC0) != 0x80)]
            own = [{"start": int(seen[starts[k] - borders[i]]), "end": int(seen[ends[k] - borders[i]]), "probability": p} for k, p in own]
        out.append(own)
    return pa.array(out, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()})))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, evidence, score and toxic spans of every row; the score is the chance that its label is toxic.

    Null and empty texts have no evidence. A model without toxic examples scores 0.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_score(model), SCORED)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row's score by a model that has not seen the labels of fold 0 of 5, also for null texts and repeated rows."""
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the documents whose score reaches 0.5; rows without an id stay."""
    toxic = score_toxicity(docs, train_toxicity(docs, labels)).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)
