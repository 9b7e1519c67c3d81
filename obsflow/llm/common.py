"""DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

import functools
import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.session import new_run_dir

#: A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet in the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs its unfinished tasks, not the
    steps before, and later reads take only the columns they need.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, parts: int) -> Column:
    """The fold 0..parts-1 of a document, from the crc32 of its id as text; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def running_total(df: DataFrame, group: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add column `name`: the sum of `value` over the group's rows before this one.

    `df` should be a stored table: it is read three times. Rows are dealt by a
    hash of the first column in `order` into about sqrt(rows) buckets; each
    bucket is summed, the bucket sums are accumulated, and rows are accumulated
    within their bucket. No task holds a whole group, however large. The order
    is the same in every run, but is not that of `order`.
    """
    buckets = max(1, math.isqrt(df.count()))
    keys = [*group, "_bucket"]
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(order[0]), F.lit(buckets))).withColumn("_value", value)
    within, before = _earlier(keys, order), _earlier(group, ["_bucket"])
    totals = dealt.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    totals = totals.withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    totals = totals.select(*(F.col(k).alias(f"_t_{k}") for k in keys), "_base")
    same = functools.reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys))
    summed = dealt.withColumn("_own", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return summed.join(totals, same).withColumn(name, F.col("_base") + F.col("_own")).select(*df.columns, name)


def _earlier(group: list[str], order: list[str]):
    return Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in `edges` (columns a, b: long); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each step is a
    map-side combined minimum and a join, so a node with very many neighbours
    is not gathered in a task.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = stored(small.union(least.select("a", "m")).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
