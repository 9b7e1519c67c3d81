"""Mixing documents of several sources to target weights.

Every source's documents are laid end to end and cut into blocks of equal word
counts. The mix consists of shards with a fixed number of slots. The sources'
draws, fixed in number by the targets, are permuted over all slots, so a shard's
counts by source are a draw without replacement, and each
source's total meets its target to within a block. A source's draws then run
through pseudorandom permutations of its block numbers: every pass takes each
block once, in a new order, before any block comes again.

Everything is a function of the input rows and the seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.common import WORD, running_total, stored

#: Draws that are matched with their sources together, and slots that a task fills.
DRAWS_PER_RANGE = 4096
TASK_SLOTS = 1 << 16
#: A source has at least about this many blocks, so that whole ones can meet its target.
LEAST_BLOCKS = 32
#: Rounds of the pseudorandom permutation.
ROUNDS = 24


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """Where a pseudorandom permutation of 0..size-1 puts `index`.

    In each round a number and its mirror image around a random centre trade
    places, or not, by a hash of the larger of the two.
    """

    def trade(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *seed), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, mirror), turn, *seed) % 2 == 0, mirror).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), index.cast("long"), trade)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, limit: int) -> DataFrame:
    """source, source_no, source_size and target of every source in `sizes` (columns source, size).

    The sources, by code point and null last, weigh `weights`, repeating, and
    split `share` times all words. A target stops at `limit` times its source's
    size; what lies above goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    totals = totals.withColumn("source_no", number - 1).withColumn("weight", weight).withColumn("most", limit * F.col("source_size"))
    # With the sources that reach their limit first in front, each prefix that
    # stops at its limits offers a level per unit of weight; the highest holds.
    reached = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier, onward = reached.rowsBetween(Window.unboundedPreceding, -1), reached.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("most").over(earlier), F.lit(0))
    level = (share * F.sum("source_size").over(everything) - spent) / F.sum("weight").over(onward)
    totals = totals.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    return totals.select("source", "source_no", "source_size", target.alias("target"))


def draw_blocks(targets: DataFrame, shard_slots: int, seed: int) -> DataFrame:
    """shard, slot, source_no, pass_no and block of every slot of the mix."""
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / F.col("block_words"))
    drawn = targets.where("source_size > 0").withColumn("blocks", blocks)
    drawn = drawn.withColumn("draws", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.withColumn("first", F.coalesce(F.sum("draws").over(before), F.lit(0))).where("draws > 0")
    total = drawn.agg(F.coalesce(F.sum("draws"), F.lit(0))).first()[0]
    ranges = F.sequence(F.expr(f"first div {DRAWS_PER_RANGE}"), F.expr(f"(first + draws - 1) div {DRAWS_PER_RANGE}"))
    ranges = drawn.withColumn("range_no", F.explode(ranges))
    slots = spark.range(0, total, numPartitions=total // TASK_SLOTS + 1).withColumn("draw", permuted(F.col("id"), F.lit(max(total, 1)), F.lit(seed)))
    slots = slots.withColumn("range_no", F.expr(f"draw div {DRAWS_PER_RANGE}"))
    slots = slots.join(ranges, "range_no").where("draw >= first AND draw < first + draws").withColumn("draw", F.expr("draw - first"))
    slots = slots.withColumn("pass_no", F.expr("draw div blocks"))
    block = permuted(F.expr("draw % blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), F.col("pass_no"))
    return slots.select(F.expr(f"id div {shard_slots}").alias("shard"), F.expr(f"id % {shard_slots}").alias("slot"), "source_no", "pass_no", block.alias("block"))


def sized(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """`docs` with a row number `row_id`, the count of words `size` of column `text`, and a hash `place`.

    A null text has no words. `place` depends on the row's id and text alone,
    so the mix does not change with the files' layout.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumns({"row_id": F.monotonically_increasing_id(), "size": size, "place": F.xxhash64(doc_id, text)})


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, limit: int = 2, block_words: int = 64, shard_slots: int = 4096, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The sources' targets, and the mix as pieces of documents.

    `sizes` is a stored table with row_id, place, source and size. The pieces have
    shard, slot, pass_no, row_id, first_word and n_words; the pieces of a slot
    make one block of `block_words`, in small sources of fewer words. Rows
    without words, and empty tables, give no pieces.
    """
    length = F.greatest(F.least(F.expr(f"source_size div {LEAST_BLOCKS}"), F.lit(block_words)), F.lit(1))
    targets = stored(source_targets(sizes, weights, share, limit).withColumn("block_words", length), "mixing")
    drawn = draw_blocks(targets, shard_slots, seed)
    named = sizes.where("size > 0").select("row_id", "place", "source", "size")
    laid = running_total(named, ["source"], ["place", "row_id"], F.col("size"), "begin")
    numbers = targets.select(F.col("source").alias("named"), "source_no", "block_words")
    laid = laid.join(numbers, F.col("source").eqNullSafe(F.col("named")))
    blocks = F.explode(F.expr("sequence(begin div block_words, (begin + size - 1) div block_words)"))
    cut = laid.select("source_no", "row_id", "begin", "size", "block_words", blocks.alias("block"))
    first = F.greatest(F.col("block") * F.col("block_words") - F.col("begin"), F.lit(0))
    end = F.least((F.col("block") + 1) * F.col("block_words") - F.col("begin"), F.col("size"))
    cut = cut.select("source_no", "block", "row_id", first.alias("first_word"), (end - first).alias("n_words"))
    return targets, drawn.join(cut, ["source_no", "block"]).drop("source_no", "block")


def words_taken(docs: DataFrame) -> DataFrame:
    """How the mix uses each row of `docs`: doc_id, size, source_size, target and taken (words, repeats counted).

    Rows without text have size 0. Rows without a source form a source of
    their own. Repeated rows are mixed one by one.
    """
    sizes = stored(sized(docs.select("doc_id", "source", "text"), "doc_id", "text").drop("text"), "mixing")
    targets, pieces = mix_sources(sizes)
    taken = pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    named = targets.withColumnRenamed("source", "named")
    rows = sizes.join(taken, "row_id", "left").join(named, F.col("source").eqNullSafe(F.col("named")))
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of `docs`.

    A document comes once for each pass that takes some of its words, with
    these words in their order and the white space before them, and n_chars
    counted anew. Documents without words are in no mix.
    """
    rows = stored(sized(docs.select(F.struct("*").alias("document")), "document.doc_id", "document.text"), "mixing")
    _, pieces = mix_sources(rows.select("row_id", "place", F.col("document.source").alias("source"), "size"))
    pieces = pieces.groupBy("row_id", "pass_no").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("pieces"), F.sum("n_words").alias("taken"))
    spaced = F.regexp_extract_all("document.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    some = rows.join(pieces, "row_id").withColumn("words", F.when(F.col("taken") < F.col("size"), spaced))
    chosen = F.transform("pieces", lambda p: F.array_join(F.slice("words", (p.first_word + 1).cast("int"), p.n_words.cast("int")), ""))
    text = F.when(F.col("words").isNull(), F.col("document.text")).otherwise(F.ltrim(F.array_join(chosen, "")))
    new = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return some.withColumn("mixed", text).select(*(new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns))
