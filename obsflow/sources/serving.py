"""The keyed serving table on plain Parquet: a change log with merge on read.

Layout below ``root``::

    changes/                   rows of each micro-batch, one per key (``sources.batches``)
    merged/<unique>/bucket=<k>/  all changes up to some batch merged, one row per key
    commits/<unique>/          one row per stream: such a folder and the last batch it covers

Reading applies the upsert rule (latest arrival per ``(city, date)``) over the
latest committed merge and the changes after it.  ``merge_changes`` is a batch
job to run now and then, also while the stream runs.  It covers only batches
that the stream has committed: a batch that broke off half-written is left for
its replay.  It commits its own folder only when that is complete, so a merge
that breaks off changes nothing.

A merged table lies in folders by a hash of the city.  ``city_rows`` joins on
that hash too, so Spark reads only the folders that hold a requested city.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow import schema
from obsflow.operators.serving import latest_per_key
from obsflow.sources.batches import BatchTable, path_exists

ROW = T.StructType(list(schema.OBSERVATION.fields) + list(schema.ARRIVAL.fields))
#: Rows of a merged table in one folder, on average; about 100 MB.
BUCKET_ROWS = 1_000_000

_MERGED = T.StructType([*ROW.fields, T.StructField("bucket", T.IntegerType())])
_COMMIT = "folder string, version long, buckets int, stream string, upto long"


def city_bucket(city: Column, buckets: Column | int) -> Column:
    """The folder, of ``buckets`` ones, that holds a city's merged rows."""
    return F.pmod(F.xxhash64(city), F.lit(buckets)).cast("int")


class ServingTable:
    """The keyed table below ``root``, filled by the streaming query with that ``checkpoint`` folder."""

    def __init__(self, root: str, checkpoint: str):
        self.root = root.rstrip("/")
        self.changes = BatchTable(f"{self.root}/changes", checkpoint)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows (already one per key)."""
        self.changes.write(rows.select(*ROW.fieldNames()), batch_id)

    def _commit(self, spark: SparkSession) -> list:
        """The rows of the latest committed merge, one per stream that it covers."""
        if not path_exists(spark, f"{self.root}/commits/*"):
            return []
        commits = spark.read.schema(_COMMIT).parquet(f"{self.root}/commits/*")
        last = commits.agg(F.max(F.struct("version", "folder")).alias("last"))
        return commits.join(F.broadcast(last), F.col("folder") == F.col("last.folder"), "left_semi").collect()

    def _unmerged(self, spark: SparkSession, commit: list) -> DataFrame:
        """The committed changes that the merge does not cover, with their stream and batch."""
        covered = F.lit(False)
        for row in commit:  # one per stream that ever fed the table
            covered |= (F.col("stream") == row["stream"]) & (F.col("batch") <= row["upto"])
        return self.changes.read(spark, ROW).where(~covered)

    def _merged(self, spark: SparkSession, commit: list) -> DataFrame:
        if not commit:
            return spark.createDataFrame([], _MERGED)
        return spark.read.schema(_MERGED).parquet(f"{self.root}/merged/{commit[0]['folder']}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: one row per (city, date), the latest arrival winning."""
        commit = self._commit(spark)
        rows = self._merged(spark, commit).drop("bucket").unionByName(self._unmerged(spark, commit).select(*ROW.fieldNames()))
        return latest_per_key(rows, order=schema.ARRIVAL.fieldNames())

    def city_rows(self, spark: SparkSession, cities: DataFrame) -> DataFrame:
        """The current rows of the given cities (exact text)."""
        commit = self._commit(spark)
        wanted = cities.select("city").distinct()
        merged = self._merged(spark, commit)
        if commit:
            placed = wanted.withColumn("bucket", city_bucket(F.col("city"), commit[0]["buckets"]))
            merged = merged.join(placed, ["bucket", "city"], "left_semi")
        changed = self._unmerged(spark, commit).join(wanted, "city", "left_semi")
        return latest_per_key(merged.select(*ROW.fieldNames()).unionByName(changed.select(*ROW.fieldNames())),
                              order=schema.ARRIVAL.fieldNames())

    def merge_changes(self, spark: SparkSession) -> None:
        """Store the current table and commit it as the start of later reads."""
        commit = self._commit(spark)
        changes = self._unmerged(spark, commit)
        upto = {row["stream"]: row["upto"] for row in commit}
        new = changes.groupBy("stream").agg(F.max("batch").alias("upto"), F.count("*").alias("rows")).collect()
        if not new:
            return
        # Later batches may be committed from here on; the fixed borders keep them out of this merge.
        upto |= {row["stream"]: row["upto"] for row in new}
        covered = F.create_map(*(F.lit(x) for pair in upto.items() for x in pair))
        changes = changes.where(F.col("batch") <= F.element_at(covered, F.col("stream")))
        merged = self._merged(spark, commit)
        buckets = max(1, (merged.count() + sum(row["rows"] for row in new)) // BUCKET_ROWS)
        current = latest_per_key(merged.drop("bucket").unionByName(changes.select(*ROW.fieldNames())),
                                 order=schema.ARRIVAL.fieldNames())
        folder = uuid.uuid4().hex
        (
            current.withColumn("bucket", city_bucket(F.col("city"), buckets))
            .repartition(buckets, "bucket")
            .sortWithinPartitions("bucket", "city", "date")
            .write.partitionBy("bucket")
            .parquet(f"{self.root}/merged/{folder}")
        )
        version = 1 + max((row["version"] for row in commit), default=0)
        rows = [(folder, version, buckets, stream, last) for stream, last in upto.items()]
        spark.createDataFrame(rows, _COMMIT).coalesce(1).write.parquet(f"{self.root}/commits/{folder}")


def write_keyed_store(rows: DataFrame, keyspace: str, table: str) -> None:
    """Append rows to a keyed wide-column store whose primary key is (city, date).

    The store upserts on its key, so this is last-write-wins per key when the
    rows are already reduced to one per key.  Needs the store's Spark connector.
    """
    (
        rows.select(*schema.OBSERVATION_COLUMNS)
        .write.format("org.apache.spark.sql.cassandra")
        .options(keyspace=keyspace, table=table)
        .mode("append")
        .save()
    )
