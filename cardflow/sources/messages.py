"""The message log: reading it as a batch or a stream, and publishing to it.

On a cluster the log is a Kafka topic, read with Spark's Kafka source. Offline, Parquet files
with the same envelope columns stand in for the topic; both paths give the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.schemas import ENVELOPE_SCHEMA

DEFAULT_TOPIC = "card-transactions"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The whole message log as a batch, from envelope Parquet files."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The whole topic as a batch, from the earliest to the latest offsets."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("failOnDataLoss", "false")
            .load())


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of envelope rows from Parquet files arriving under ``path``.

    A file stream delivers every file once, in arrival order; its checkpoint records which
    files were taken, so a restart resumes after them. Missing offsets are never a failure.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from its earliest offsets, skipping offsets lost to retention."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def as_messages(values: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Unkeyed messages (key, value, topic) from a frame with a text ``value`` column."""
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"))


def write_topic(messages: DataFrame, bootstrap_servers: str) -> None:
    """Bulk-write (key, value, topic) rows to Kafka."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .save())


def write_message_files(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write (key, value, topic) rows as message files, the offline stand-in for a topic."""
    messages.write.mode(mode).parquet(path)
