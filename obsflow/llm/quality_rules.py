"""Quality rules on whole texts, with DataFrame functions only.

Beside counts of words, symbols and repetitions, two histograms of each
document are compared with its language's: the shares of character classes and
those of the language's commonest short words. The Jensen-Shannon distance
tells how far a text is from ordinary prose. Short texts have noisy histograms
and are not judged by them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.common import WORD, stored

#: Regular expressions of the character classes; all other characters form one more.
CHARACTER_CLASSES = [r"[\p{L}\p{M}]", r"[\p{N}]", r"[\x20\x09-\x0D]", r"[.,;:!?'\"()-]"]
COMMON_WORDS = 12
#: Longest word that counts as a common one: function words are short.
SHORT = 4
MIN_CHARACTERS, MIN_WORDS = 200, 100
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.3


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two equally long arrays of shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def repeated_words(hashes: Column, ordered: Column) -> Column:
    """Words in windows whose hash comes twice or more.

    `ordered` has the window numbers in the low 26 bits below the top bits of
    their hashes, sorted, so equal windows are neighbours.
    """
    whole = lambda x: F.get(hashes, x.bitwiseAND(F.lit(_PLACE)).cast("int"))
    twice = F.filter(ordered, lambda x, k: F.coalesce(whole(x) == whole(F.get(ordered, k - 1)), F.lit(False)) | F.coalesce(whole(x) == whole(F.get(ordered, k + 1)), F.lit(False)))
    places = F.flatten(F.transform(twice, lambda x: F.array(*(x.bitwiseAND(F.lit(_PLACE)) + d for d in range(3)))))
    return F.size(F.array_distinct(places))


_PLACE = (1 << 26) - 1


def text_measures(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, lang, text) without text but with the counts that the rules need; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text.alias("text")).withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    # Letters make up most of a text; the other classes are counted in what is left.
    rows = rows.withColumn("rest", F.regexp_replace("text", CHARACTER_CLASSES[0] + "+", ""))
    n = F.size("words")
    window = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(*(F.get("words", i + d) for d in range(3))))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda characters: F.length(F.translate("text", characters, ""))
    length = F.length("text")
    others = [(F.length("rest") - F.length(F.regexp_replace("rest", c + "+", ""))).cast("long") for c in CHARACTER_CLASSES[1:]]
    classes = [(length - F.length("rest")).cast("long"), *others]
    rows = rows.select(
        "doc_id", "lang",
        n.cast("long").alias("n_words"),
        without(" \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        (length - without("#*$%&|<>")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(n >= 3, window).alias("hashes"),
        F.array(*classes, length - reduce(Column.__add__, classes)).alias("characters"),
        F.filter(F.transform("words", F.lower), lambda w: F.length(w) <= SHORT).alias("short_words"),
    )
    # Most texts repeat no window; only the others are sorted.
    some = F.size(F.array_distinct("hashes")) < F.size("hashes")
    marked = F.sort_array(F.transform("hashes", lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long"))))
    rows = rows.withColumn("ordered", F.when(some, marked))
    repeated = F.when(F.col("ordered").isNotNull(), repeated_words(F.col("hashes"), F.col("ordered"))).otherwise(0)
    return rows.withColumn("n_repeat_words", repeated.cast("long")).drop("hashes", "ordered")


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))


def judge_texts(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, `base_failed` for too short or repetitive texts, both distances, and `kept`.

    The references are each language's totals over all documents; rows without
    a language have one of their own. A null or empty text has no words and
    fails. Repeated rows are judged one by one; an empty table gives none.
    """
    docs = docs.select("doc_id", F.col("lang").alias("lang"), "text")
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{1,%d}(?![^\x20\x09-\x0D])" % SHORT), F.lit(0)))
    frequent = docs.select("lang", words.alias("word")).groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), F.desc("word")))
    frequent = frequent.where("count > 1").withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    frequent = frequent.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("count", "word")), False).alias("top"))
    frequent = stored(frequent.select(F.col("lang").alias("named"), F.col("top.word").alias("common")), "quality-rules")

    # One row per language.
    rows = text_measures(docs).join(F.broadcast(frequent), F.col("lang").eqNullSafe(F.col("named")), "left").drop("named")
    found = F.transform(F.coalesce("common", F.array().cast("array<string>")), lambda c: F.size(F.filter("short_words", lambda w: w == c)).cast("long"))
    rows = rows.withColumn("found", found).drop("short_words", "common")
    other = F.col("n_words") - F.aggregate("found", F.lit(0).cast("long"), lambda s, x: s + x)
    rows = stored(rows.withColumn("common", F.concat("found", F.array(other))).drop("found"), "quality-rules")

    total = lambda name, n: F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(n))).alias(f"all_{name}")
    references = rows.groupBy(F.col("lang").alias("named")).agg(total("characters", len(CHARACTER_CLASSES) + 1), total("common", COMMON_WORDS + 1))
    rows = rows.join(F.broadcast(references), F.col("lang").eqNullSafe(F.col("named")))
    distance = lambda name: jensen_shannon(_shares(F.col(name)), F.slice(_shares(F.col(f"all_{name}")), F.lit(1), F.size(name)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("character_distance", distance("characters")).withColumn("word_distance", distance("common")).withColumn("base_failed", failed)
    strange = (F.aggregate("characters", F.lit(0).cast("long"), lambda s, x: s + x) >= MIN_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
    strange |= (F.col("n_words") >= MIN_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & ~strange).alias("kept"), "character_distance", "word_distance")
