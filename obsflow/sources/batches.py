"""Rows of a stream's micro-batches, stored so that readers see whole batches only.

Layout below ``root``::

    stream=<id>/batch=<n>/   what micro-batch <n> of that stream wrote

``<id>`` is the id that Spark gives a stream when it creates its checkpoint
folder.  A batch overwrites its own folder, so the replay after a failure
replaces what the failed attempt wrote.  The stream's checkpoint lists a batch as
committed once its writes are done; until then the folder may be half-written,
and readers leave it out.  A stream that starts anew from an empty checkpoint
has a new id, so its batches never take the place of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet table with at least one file."""
    try:
        spark.read.format("parquet").load(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


class StreamProgress:
    """What a streaming query's checkpoint folder says about it."""

    def __init__(self, checkpoint: str):
        self.checkpoint = checkpoint.rstrip("/")
        self._stream: str | None = None

    def stream(self, spark: SparkSession) -> str | None:
        """The stream's id; null before its first start."""
        if self._stream is None:
            self._stream = self._first(spark, "metadata", F.get_json_object(F.decode("content", "UTF-8"), "$.id"))
        return self._stream

    def committed(self, spark: SparkSession) -> int:
        """The last micro-batch whose writes are complete, or -1."""
        number = F.regexp_extract("path", r"/(\d+)$", 1)
        last = self._first(spark, "commits", F.max(F.when(number != "", number.cast("long"))))
        return -1 if last is None else last

    def _first(self, spark: SparkSession, name: str, value: Column):
        try:
            row = spark.read.format("binaryFile").load(f"{self.checkpoint}/{name}").select(value).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return row and row[0]


class BatchTable:
    """A table that one streaming query fills batch by batch; ``checkpoint`` is that query's folder."""

    def __init__(self, root: str, checkpoint: str):
        self.root = root.rstrip("/")
        self.progress = StreamProgress(checkpoint)

    def write(self, rows: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        """Store a micro-batch's rows in place of what an earlier attempt at it wrote."""
        stream = self.progress.stream(rows.sparkSession)
        if stream is None:
            raise RuntimeError(f"{self.progress.checkpoint} is not the checkpoint folder of a started stream")
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.root}/stream={stream}/batch={batch_id}")

    def read(self, spark: SparkSession, columns: T.StructType) -> DataFrame:
        """The rows of whole batches: ``columns``, ``stream`` and ``batch``.

        A batch of an earlier stream counts as it is, since no replay will follow.
        """
        schema = T.StructType([*columns.fields, T.StructField("stream", T.StringType()), T.StructField("batch", T.LongType())])
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], schema)
        whole = (F.col("batch") <= self.progress.committed(spark)) | ~F.col("stream").eqNullSafe(F.lit(self.progress.stream(spark)))
        return spark.read.schema(schema).option("basePath", self.root).parquet(self.root).where(whole)
