"""Stream ingest: the message log into an archive and the keyed serving table.

One parsed stream feeds two independent streaming queries, each with its own
checkpoint, so either can be ahead of the other and each resumes from its own
offsets:

* the archive appends every parsed message, repeats and all-null records
  included, to Parquet;
* the serving sink keeps, per micro-batch, the accepted records (non-empty
  city and a date), reduces them to the last to arrive per (city, date) and
  writes them to the serving table's change log.

There is no watermark: backfills send old days on purpose and a correction
for any day must replace the stored row, however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from obsflow import schema
from obsflow.functions.messages import decode_value
from obsflow.operators.quality import arrival_day
from obsflow.operators.serving import key_guard, latest_per_key
from obsflow.sources.batches import BatchTable
from obsflow.sources.messages import MESSAGE, from_broker, replay_text
from obsflow.sources.serving import ServingTable


#: Stores a micro-batch's rows under its id.
Writer = Callable[[DataFrame, int], None]
#: Most message files in a micro-batch.
FILES_PER_BATCH = 1000
#: What the archive keeps of a message.
ARCHIVED = T.StructType([*schema.OBSERVATION.fields, *schema.ARRIVAL.fields, T.StructField("arrival_month", T.DateType(), True)])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages as records: the 14 observation columns and the place in the order of arrival.

    That place is ``seq`` and what else of ``schema.ARRIVAL`` the messages have.

    The value is parsed once; ``inline`` expands the struct so that a filter
    placed after it does not repeat the parse.  A null, empty or unreadable
    value gives a record whose columns are all null.
    """
    place = [c for c in schema.ARRIVAL.fieldNames() if c in messages.columns]
    flat = messages.select(*place, F.inline(F.array(decode_value(F.col("value")))))
    return flat.select(*schema.OBSERVATION_COLUMNS, *place)


def accepted_latest(records: DataFrame) -> DataFrame:
    """Records the keyed table accepts, one per (city, date): the last to arrive.

    The order is that of the ``schema.ARRIVAL`` columns which the records carry.
    """
    accepted, _ = key_guard(records)
    return latest_per_key(accepted, order=[c for c in schema.ARRIVAL.fieldNames() if c in records.columns])


def by_month(records: DataFrame) -> DataFrame:
    """Records with the UTC month in which their message arrived."""
    return records.withColumn("arrival_month", F.trunc(arrival_day(F.col("timestamp")), "month"))


@dataclass
class IngestPaths:
    archive: str
    serving: str
    checkpoints: str

    def checkpoint(self, sink: str) -> str:
        """The checkpoint folder of a query: 'archive', 'serving' or, for both in one, 'combined'."""
        return f"{self.checkpoints}/{sink}"

    def batch_archive(self) -> BatchTable:
        """The archive as the combined query writes it."""
        return BatchTable(self.archive, self.checkpoint("combined"))


def read_stream(spark: SparkSession, source: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """The message log as a stream from a folder (or glob) of Parquet message files.

    A micro-batch takes at most ``max_files`` files, so its size does not grow
    with the log.
    """
    return spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", str(max_files)).parquet(source)


def read_broker_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """The message log as a stream from a broker topic, from ``starting`` offsets."""
    return from_broker(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )


def start_archive(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every record to Parquet, partitioned by the UTC month the message arrived.

    Arrival-month folders let retention and reprocessing work on whole months
    of the log without reading the rest of it; months rather than days keep a
    replay of a long log from writing a small file per task and day.
    """
    writer = (
        by_month(records)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("arrival_month")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_serving(records: DataFrame, table: ServingTable, checkpoint: str,
                  available_now: bool = True, write: Writer | None = None) -> StreamingQuery:
    """The keyed-table sink.

    ``write`` takes a micro-batch's rows, one per (city, date), and its id; by
    default they go to ``table``.  A keyed store's writer fits here too.
    """
    write = write or table.write_batch

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write(accepted_latest(batch), batch_id)

    writer = records.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_combined(records: DataFrame, archive: BatchTable, table: ServingTable, checkpoint: str,
                   available_now: bool = True, write: Writer | None = None) -> StreamingQuery:
    """One query writing both sinks from each micro-batch, so the log is read and parsed once.

    The batch is persisted for its two writes.  Read the archive through
    ``archive``: it shows a batch once both writes are done, and a replay
    overwrites it, so it stays exactly-once without a file-sink log.
    """

    def both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            archive.write(by_month(batch), batch_id, ("arrival_month",))
            (write or table.write_batch)(accepted_latest(batch), batch_id)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(both).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_ingest(spark: SparkSession, messages: DataFrame, paths: IngestPaths,
               available_now: bool = True, write: Writer | None = None,
               combined: bool = False) -> ServingTable:
    """Start the sinks over one parsed stream and wait; fail when either fails.

    By default the archive and the keyed table are two independent queries
    with their own checkpoints, so either can run ahead of the other.  With
    ``combined`` one query writes both and the log is read once.
    """
    records = decode_messages(messages)
    table = ServingTable(paths.serving, paths.checkpoint("combined" if combined else "serving"))
    if combined:
        queries = [
            start_combined(records, paths.batch_archive(), table, paths.checkpoint("combined"), available_now, write)
        ]
    else:
        queries = [
            start_archive(records, paths.archive, paths.checkpoint("archive"), available_now),
            start_serving(records, table, paths.checkpoint("serving"), available_now, write),
        ]
    # Wait on these queries only (not on every query of the session), and
    # stop the others as soon as one fails.
    try:
        while any(query.isActive for query in queries):
            if any(query.exception() is not None for query in queries):
                break
            waiting = next(query for query in queries if query.isActive)
            try:
                waiting.awaitTermination(1)
            except Exception:
                break
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.id} failed: {error}")
    return table


def read_archive(spark: SparkSession, paths: IngestPaths, combined: bool = False) -> DataFrame:
    """Every archived message as a record with its place in the order of arrival.

    Either kind of archive shows whole micro-batches only: the file sink keeps
    its own list of finished files, the combined query's is in its checkpoint.
    """
    if combined:
        return paths.batch_archive().read(spark, ARCHIVED).select(*ARCHIVED.fieldNames())
    return spark.read.schema(ARCHIVED).parquet(paths.archive)


def follow_log(messages: DataFrame, available_now: bool = False) -> StreamingQuery:
    """Print every message of a stream as text to the console, unparsed."""
    writer = replay_text(messages).writeStream.format("console").option("truncate", "false")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
