"""The cursor store: snapshots of the cursor table, committed one at a time.

Layout below ``root``::

    snapshots/<id>-<unique>/   the cursor table (city, next_date TEXT, saved_at)
    commits/<id>-<unique>/     one row naming that folder, written after it is complete

A reader takes the greatest committed id, so the previous snapshot stays the
current one until the new one is completely written.  A snapshot folder left
behind by a failed save is never read and never collides with a later one.
A commit may name the run date and the attempt that produced it, so a
sequence of runs can tell which runs are complete, and the ``seq`` of the
messages published by then, so that the next run need not look for it.  Snapshot tables have the
same layout as an imported cursor table, so one loader serves both.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow import schema
from obsflow.functions.dates import day_text

COMMIT = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("attempt", T.StringType(), True),
        T.StructField("last_seq", T.LongType(), True),
    ]
)


class CursorStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._known: tuple[int, str, int | None] | None = None

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            return (
                spark.read.schema(COMMIT)
                .option("recursiveFileLookup", "true")
                .parquet(f"{self.root}/commits")
            )
        except Exception as exc:  # no commit folder yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def commits(self, spark: SparkSession) -> DataFrame:
        """Every commit so far: ``(snapshot_id, folder, committed_at, run_date, attempt)``."""
        commits = self._commits(spark)
        return commits if commits is not None else spark.createDataFrame([], COMMIT)

    def latest(self, spark: SparkSession) -> tuple[int, str, int | None] | None:
        """The greatest committed snapshot id, its folder and last ``seq``; remembered after this store's own commit."""
        if self._known is not None:
            return self._known
        commits = self._commits(spark)
        if commits is None:
            return None
        row = commits.agg(F.max_by(F.struct("snapshot_id", "folder", "last_seq"), "snapshot_id")).first()
        if row is None or row[0] is None:
            return None
        return tuple(row[0])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current cursor table; empty when nothing was committed."""
        current = self.latest(spark)
        if current is None:
            return spark.createDataFrame([], schema.CURSOR_TEXT)
        return spark.read.schema(schema.CURSOR_TEXT).parquet(f"{self.root}/snapshots/{current[1]}")

    def stage(self, spark: SparkSession, cursors: DataFrame, saved_at: dt.datetime | None = None) -> tuple[int, str]:
        """Write ``(city, next_date DATE)`` as the next snapshot's files; invisible until committed."""
        current = self.latest(spark)
        snapshot = 0 if current is None else current[0] + 1
        folder = f"{snapshot}-{uuid.uuid4().hex}"
        stamp = F.lit(saved_at) if saved_at is not None else F.current_timestamp()
        table = cursors.select(
            "city", day_text("next_date").alias("next_date"), stamp.cast("timestamp").alias("saved_at")
        )
        table.write.mode("errorifexists").parquet(f"{self.root}/snapshots/{folder}")
        return snapshot, folder

    def commit(self, spark: SparkSession, staged: tuple[int, str], run_date: dt.date | None = None,
               attempt: str | None = None, last_seq: int | None = None) -> int:
        """Make a staged snapshot the current one."""
        snapshot, folder = staged
        commit = spark.range(1).select(
            F.lit(snapshot).cast("long").alias("snapshot_id"),
            F.lit(folder).alias("folder"),
            F.current_timestamp().alias("committed_at"),
            F.lit(run_date).cast("date").alias("run_date"),
            F.lit(attempt).cast("string").alias("attempt"),
            F.lit(last_seq).cast("long").alias("last_seq"),
        )
        commit.write.mode("errorifexists").parquet(f"{self.root}/commits/{folder}")
        self._known = (snapshot, folder, last_seq)
        return snapshot

    def save(self, spark: SparkSession, cursors: DataFrame, saved_at: dt.datetime | None = None,
             run_date: dt.date | None = None, attempt: str | None = None) -> int:
        """Write ``(city, next_date DATE)`` as a new snapshot, then commit it."""
        return self.commit(spark, self.stage(spark, cursors, saved_at), run_date, attempt)


def cursors_from_json(spark: SparkSession, path: str) -> DataFrame:
    """Import cursor files holding one JSON object that maps city to ``YYYY-MM-DD`` text.

    Returns ``(city, next_date TEXT)``, ready for the cursor loader.  A
    missing path or a malformed file gives no rows; values stay text, so an
    unreadable day is dropped later by the loader like any other.
    """
    try:
        files = spark.read.text(path, wholetext=True)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "city string, next_date string")
        raise
    pairs = files.select(F.explode(F.from_json("value", "map<string,string>")).alias("city", "next_date"))
    return pairs.select("city", "next_date")
