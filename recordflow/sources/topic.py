"""The profile topic: batch dumps, file-backed streams and the Kafka source.

A topic row has the columns of Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``).  A
message is identified by ``(topic, partition, offset)``; a re-read segment
repeats rows, so every job first keeps one row per message.  Message order
is ``(timestamp, partition, offset)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.profile import parse_message
from recordflow.specs import PROFILE_FIELDS

MESSAGE_ID = ("topic", "partition", "offset")
MESSAGE_ORDER = ("timestamp", "partition", "offset")

TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
    "`timestamp` TIMESTAMP, timestampType INT"
)


def distinct_messages(topic: DataFrame) -> DataFrame:
    """One row per message; rows repeated by a re-read are copies, so any one is kept."""
    return topic.dropDuplicates(list(MESSAGE_ID))


def classify_messages(messages: DataFrame, keep_value: bool = True) -> DataFrame:
    """Add ``status`` and the eleven profile fields parsed from ``value``.

    The value is parsed in a single projection (one parse per row) into a
    struct that is then expanded.  A filter on the result would be pushed
    below that projection and parse again, so callers that filter persist
    the result first (see :func:`classified_messages` for whole tables).
    """
    other = [c for c in messages.columns if c != "value" or keep_value]
    parsed = messages.select(*other, parse_message(F.col("value")).alias("_parsed"))
    return parsed.select(*other, F.col("_parsed.status").alias("status"),
                         *[F.col(f"_parsed.fields.{f}").alias(f) for f in PROFILE_FIELDS])


def classified_messages(topic: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per message with ``status`` and the parsed fields.

    Values are parsed where they are read, once per row; only then copies are dropped.  So
    the shuffle carries the fields that the caller uses and not the values, unless
    ``keep_value`` asks for them.  Filters on the fields stay above the de-duplicating
    aggregate, instead of being pushed into a filter that would parse every value again.
    """
    columns = [*MESSAGE_ID, "timestamp", *(["value"] if keep_value else [])]
    parsed = topic.select(*columns, parse_message(F.col("value")).alias("_parsed"))
    return distinct_messages(parsed.select(*columns, F.col("_parsed.status").alias("status"),
                                           *[F.col(f"_parsed.fields.{f}").alias(f) for f in PROFILE_FIELDS]))


def parsed_messages(topic: DataFrame, keep_value: bool = False) -> DataFrame:
    """Distinct messages whose value is a JSON object, with their fields as columns."""
    return classified_messages(topic, keep_value).where(F.col("status") == "ok").drop("status")


def stream_path(path: str) -> str:
    """A path a file stream can list: a folder or glob as given, a single file as a glob of itself."""
    if os.path.isfile(path) or path.endswith(".parquet") and not os.path.isdir(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def topic_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The file form of the topic as a stream, read from the earliest file.

    The folder holds Parquet files with the Kafka source's columns; files
    appended later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic from a Kafka cluster, starting at the earliest offset.

    Needs the Spark Kafka connector on the class path.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def append_to_topic_files(messages: DataFrame, path: str) -> None:
    """Append messages (``key``, ``value``) to the file form of the topic."""
    messages.write.mode("append").parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key``/``value`` rows to a Kafka topic (needs the Kafka connector)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
