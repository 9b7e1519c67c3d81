"""The observation message log: publishing records and reading them back.

Two transports with the same columns:

* a message broker (``format('kafka')``), used when its connector is on the
  classpath;
* a folder of Parquet files holding the broker's columns (``key``, ``value``,
  ``topic``, ``timestamp``, ``seq``), which needs no service.

Published messages are keyed by city, so a broker keeps each city's in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.messages import encode_key, encode_value, record_struct

MESSAGE = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)


def to_messages(records: DataFrame, topic: str) -> DataFrame:
    """Observation records as keyed messages ``(key, value, topic)``."""
    return records.select(
        encode_key(F.col("city")).alias("key"),
        encode_value(record_struct()).alias("value"),
        F.lit(topic).alias("topic"),
    )


def next_seq(spark: SparkSession, folder: str) -> int:
    """One past the greatest ``seq`` in a message folder, or 0 for a new folder; reads the whole folder's column."""
    try:
        top = spark.read.schema(MESSAGE).parquet(folder).agg(F.max("seq")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return 0
        raise
    return 0 if top is None else top + 1


def publish_files(records: DataFrame, folder: str, topic: str, seq: int | None = None) -> int:
    """Append records to a message folder (one writer at a time); returns their ``seq``.

    All messages of one publish share a ``seq``, greater than that of earlier
    ones; ``partition`` and ``offset`` order them within it, as in a broker
    log.  ``timestamp`` is the publish time: when a publish breaks off and is
    tried again under the same ``seq``, the later attempt's messages are the
    newer.  A caller that remembers its last ``seq`` passes the next one;
    without it, the folder's messages are read to find it.
    """
    if seq is None:
        seq = next_seq(records.sparkSession, folder)
    messages = to_messages(records, topic).select(
        F.lit(seq).cast("long").alias("seq"),
        "key",
        "value",
        "topic",
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    messages.write.mode("append").parquet(folder)
    return seq


def publish_broker(records: DataFrame, servers: str, topic: str) -> None:
    """Write records to a broker topic in one batch job (needs the Kafka connector)."""
    (
        to_messages(records, topic)
        .select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def from_broker(messages: DataFrame) -> DataFrame:
    """A broker's columns as the message log's.

    A broker numbers the messages of each partition only, so ``seq`` is null
    and the order of arrival is that of time, partition and offset
    (``schema.ARRIVAL``).  Messages without a key may lie in any partition; of
    two with the same time in different ones, the greater partition's counts as
    the newer, in every run.
    """
    return messages.select(F.lit(None).cast("long").alias("seq"), "key", "value", "topic", "partition", "offset", "timestamp")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """A message folder or file as a batch DataFrame."""
    return spark.read.schema(MESSAGE).parquet(path)


def read_broker(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Every message of a topic from its earliest offset, as a batch DataFrame."""
    return from_broker(
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def replay_text(messages: DataFrame) -> DataFrame:
    """Raw log view: every message value as UTF-8 text, unparsed, with its position."""
    return messages.select("seq", F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))
