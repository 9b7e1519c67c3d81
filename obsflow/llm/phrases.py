"""Collocations: phrases whose words stand together more often than apart.

Frequent phrases are found by Toivonen's method. A sample of the texts proposes
phrases. One pass over all texts then counts exactly the proposed phrases and
their negative border: every phrase whose shorter parts, without its first and
without its last word, were proposed. If one of the border turns out frequent, the
phrases that it is a part of have not been counted. A second pass counts those,
and with them all that contain a phrase of this second pass, so none is missing
after it. The sample thus decides how much the second pass counts, never the result.

Tasks count phrases by a 64-bit hash. Which phrases are proposed is told by a
bitmap of a bounded size: a wrong hit only has one more phrase counted. The texts
of the frequent phrases are read from the sample, which has nearly all of them; a
last pass over all texts reads the others. All else is joins on them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.common import stored
from obsflow.llm.textbytes import hash_words, mix, row_slices, text_bytes, word_borders

#: Most words in a phrase.
WORDS = 4
#: One text in so many is in the sample.
SAMPLED = 8
#: Bitmap bits per proposed phrase, and the bitmap's bounds (as powers of two; 32 MB at most).
BITS_PER_PHRASE, LEAST_BITS, MOST_BITS = 16, 20, 28
SLICE_BYTES = 2 << 20
#: Parts into which a language's phrases are dealt before they are ranked.
RANKED_PARTS = 64

_BYTES = np.arange(256)
_ENDS_PIECE = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_SEPARATES = _ENDS_PIECE | np.isin(_BYTES, list(b" \t"))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Bitmap:
    """A set of phrase hashes that may also claim a few others."""

    def __init__(self, bits: int, data: np.ndarray | None = None):
        self.bits = bits
        self.data = np.zeros(1 << (bits - 6), np.uint64) if data is None else data

    def has(self, codes: np.ndarray) -> np.ndarray:
        place = (codes >> np.uint64(2)) & np.uint64((1 << self.bits) - 1)
        return (self.data[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) != 0

    def with_codes(self, codes: DataFrame) -> Bitmap:
        """This set and the column `code`; the driver receives the bitmap's words, so at most its fixed size."""
        place = F.expr(f"shiftrightunsigned(code, 2) & {(1 << self.bits) - 1}L")
        words = codes.select(place.alias("place")).groupBy(F.expr("shiftright(place, 6)").alias("word"))
        found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
        data = self.data.copy()
        data[found.column("word").to_numpy()] |= found.column("bits").to_numpy().view(np.uint64)
        return Bitmap(self.bits, data)


class Phrases:
    """The words of a slice of texts, and the hashes of their phrases.

    A hash's last two bits are the phrase's length less one. Equal phrases of
    different languages have different hashes.
    """

    def __init__(self, batch: pa.RecordBatch):
        data, borders = text_bytes(batch.column("text"))
        self.data = _LOWER[data]
        self.starts, self.ends = word_borders(data, borders, _SEPARATES) if len(data) else (np.zeros(0, np.int64),) * 2
        self.row = np.searchsorted(borders, self.starts, side="right") - 1
        self.piece = np.cumsum(_ENDS_PIECE[data])[self.starts] + self.row
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = langs.indices.to_numpy()[self.row]

    def codes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the hash of the phrase from each word on, and whether it lies within a piece."""
        seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs], np.uint64)
        words = hash_words(self.data, self.starts, self.ends) ^ seeds[self.lang] if len(self.starts) else np.zeros(0, np.uint64)
        code = words
        for n in range(min(WORDS, len(words))):
            if n:
                code = mix(code[:-1] * _MULTIPLIER + words[n:])
            yield code & ~np.uint64(3) | np.uint64(n), self.piece[: len(code)] == self.piece[n:]

    def texts(self, first: np.ndarray, words: np.ndarray) -> pa.Array:
        """The phrases of so many `words` from the words `first` on, joined by single spaces."""
        size = self.ends - self.starts + 1
        begins = np.cumsum(size) - size
        joined = self.data[np.minimum(_spread(self.starts, size), len(self.data) - 1)]
        joined[begins + size - 1] = 32
        last = first + words - 1
        length = begins[last] + size[last] - 1 - begins[first]
        borders = np.r_[0, np.cumsum(length)].astype(np.int64)
        found = joined[_spread(begins[first], length)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(borders), pa.py_buffer(found)).cast(pa.string())


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Every place of the ranges that begin at `starts`, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        for rows in row_slices(batch.column("text"), SLICE_BYTES):
            yield Phrases(batch.slice(rows.start, rows.stop - rows.start))


def _count(known: Bitmap, before: Bitmap | None, ahead: bool = False):
    """Counts the phrases whose parts are all in `known` but not all in `before`; single words if that is None.

    With `ahead`, phrases that are counted here also pass as parts of longer ones.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _slices(batches):
            found, shorter, older = [], None, None
            for code, whole in phrases.codes():
                chosen = np.full(len(code), before is None)
                if shorter is not None:
                    chosen = whole & shorter[:-1] & shorter[1:] & ~(older[:-1] & older[1:])
                found.append(code[chosen])
                shorter = known.has(code) | chosen if ahead else known.has(code)
                older = np.zeros(len(code), bool) if before is None else before.has(code)
            if found:
                counted = pa.array(np.concatenate(found).view(np.int64)).value_counts()
                yield pa.RecordBatch.from_arrays([counted.field(0), counted.field(1)], ["code", "n"])

    return counts


def frequent_codes(texts: DataFrame, least: int, proposed: Bitmap, two_passes: bool = False) -> DataFrame:
    """(code, n) of every phrase in `texts` (lang, text) that occurs at least `least` times, with exact counts.

    Each pass adds a word to the phrases that were not `proposed`. `two_passes` counts
    all of these in the second one, which is less work if they are few.
    """
    counted, known, before = [], proposed, None
    while True:
        last = two_passes and before is not None
        counts = texts.mapInArrow(_count(known, before, last), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
        counted.append(stored(counts.where(F.col("n") >= least), "phrases"))
        if last:
            return reduce(DataFrame.unionByName, counted)
        grown = known.with_codes(_parts(counted[-1]))
        if (grown.data == known.data).all():  # every frequent phrase was known, so all that it is a part of are counted
            return reduce(DataFrame.unionByName, counted)
        known, before = grown, known


def _parts(codes: DataFrame) -> DataFrame:
    """The phrases that can be part of a longer one."""
    return codes.where(F.expr(f"code & 3 < {WORDS - 1}"))


def _describe(frequent: Bitmap):
    """Each frequent phrase's text once per task, and each language's number of words (phrase null)."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for phrases in _slices(batches):
            codes, first, length = [], [], []
            for n, (code, whole) in enumerate(phrases.codes()):
                at = np.flatnonzero(whole & frequent.has(code))
                codes.append(code[at])
                first.append(at)
                length.append(np.full(len(at), n + 1))
            if not codes:
                continue
            code, once = np.unique(np.concatenate(codes), return_index=True)
            new = ~np.isin(code, seen, assume_unique=True)
            seen = np.union1d(seen, code[new])
            first, length = np.concatenate(first)[once[new]], np.concatenate(length)[once[new]]
            langs = pa.array(phrases.langs, pa.string())
            words = np.bincount(phrases.lang, minlength=len(langs))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.concat_arrays([langs.take(pa.array(phrases.lang[first])), langs]),
                "phrase": pa.concat_arrays([phrases.texts(first, length), pa.nulls(len(langs), pa.string())]),
                "code": pa.concat_arrays([pa.array(code[new].view(np.int64)), pa.nulls(len(langs), pa.int64())]),
                "words": pa.concat_arrays([pa.nulls(len(first), pa.int64()), pa.array(words, pa.int64())]),
            })

    return texts


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, f) of all phrases of up to four words that occur at least `least` times, and (lang, n), all words.

    Counts are exact, over all of `docs` (text, lang).
    """
    lang, text = (F.coalesce(F.col(c).cast("string"), F.lit(none)).alias(c) for c, none in (("lang", "und"), ("text", "")))
    texts = docs.select(lang, text)
    chosen = F.pmod(F.xxhash64("text", *(c for c in docs.columns if c == "doc_id")), F.lit(SAMPLED)) == 0
    sample = docs.where(chosen).select(lang, text)
    proposals = _parts(frequent_codes(sample, math.ceil(least / SAMPLED / 2), Bitmap(LEAST_BITS)))
    bits = min(MOST_BITS, max(LEAST_BITS, (BITS_PER_PHRASE * proposals.count()).bit_length()))
    counts = frequent_codes(texts, least, Bitmap(bits).with_codes(proposals), two_passes=True)

    columns = "lang string, phrase string, code long, words long"
    sampled = stored(sample.mapInArrow(_describe(Bitmap(bits).with_codes(counts)), columns), "phrases")
    others = counts.join(sampled.select("code").distinct(), "code", "left_anti")
    described = stored(texts.mapInArrow(_describe(Bitmap(bits).with_codes(others)), columns), "phrases")
    named = sampled.union(described).where("code is not null").groupBy("code").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))
    phrases = counts.join(named, "code").select("lang", "phrase", F.col("n").alias("f"))
    totals = described.where("code is null").groupBy("lang").agg(F.sum("words").alias("n"))
    return stored(phrases, "phrases"), totals


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """The strongest phrases of each language in `docs` (text, lang; doc_id, if there, only serves the sampling).

    Letters A-Z count as a-z. Texts are cut at `.,;:!?` and line ends; words lie
    between blanks and tabs, and a phrase has two to four of them within a piece.
    Of phrases that occur at least `least` times, the score is
    floor(2,000,000 a / (l + r)), where a, l and r are the counts of the phrase and
    of its two parts, cut where that is lowest. A phrase inside a longer one with
    at least `absorbed` percent of its count is left out.

    Returns each language's first `top` by score, then count, then phrase: lang,
    rank, phrase, a, l, r, n (all words of the language) and score. A null text is
    empty, a null language is `und`. Repeated rows count each time; an empty table
    has no phrases.
    """
    phrases, totals = frequent_phrases(docs, least)
    words = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    cuts = words.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("array_join(slice(words, 1, k), ' ')"), "right": F.expr("array_join(slice(words, k + 1, size(words)), ' ')")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))  # the product may pass 64 bits
    cuts = cuts.select("lang", "phrase", "a", "k", "l", "r", (F.lit(2_000_000).cast("decimal(7,0)") * a).alias("above"), (l + r).alias("below"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    within = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    longer = words.where(F.size("words") > 2).select("lang", F.explode(within).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    share = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * absorbed
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(share, F.lit(False)))

    # A language's phrases are ranked in parts first, so that the last step sees few of them.
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
