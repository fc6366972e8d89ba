"""Topics as Structured Streaming sources and sinks.

A topic is either a Kafka topic (``KafkaTopic``) or a folder of Parquet files
with the same columns standing in for one (``FolderTopic``). Sources always
start from the earliest record and expose ``topic, partition, offset, key,
value, timestamp`` with key and value as text and the timestamp without a
zone (as the message log stores it). Sinks checkpoint their
progress: the folder sink is Spark's file sink, which commits each
micro-batch exactly once through its metadata log; Kafka is at least once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Stored partition numbers may be 32 or 64 bits wide; both read as bigint.
MESSAGE_SCHEMA = (
    "topic string, partition bigint, offset bigint, key string, value string, timestamp timestamp_ntz"
)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; ``options`` are passed to the connector (for example
    ``{"kafka.bootstrap.servers": "host:9092"}``)."""

    name: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FolderTopic:
    """A folder of message files; ``name`` filters the ``topic`` column when
    given, ``max_files_per_batch`` bounds batches. ``path`` may be a pattern."""

    path: str
    name: str | None = None
    max_files_per_batch: int | None = None


Topic = KafkaTopic | FolderTopic


def kafka_source_options(topic: KafkaTopic) -> dict:
    """Connector options for subscribing to ``topic`` from its earliest
    offset; a missing offset range fails the query rather than skipping."""
    return {**topic.options, "subscribe": topic.name, "startingOffsets": "earliest", "failOnDataLoss": "true"}


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """A streaming DataFrame of the topic's messages from the earliest one."""
    if isinstance(topic, KafkaTopic):
        raw = spark.readStream.format("kafka").options(**kafka_source_options(topic)).load()
        return raw.select(
            "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"), F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if topic.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", topic.max_files_per_batch)
    df = reader.parquet(topic.path).withColumn("partition", F.col("partition").cast("int"))
    if topic.name is not None:
        df = df.where(F.col("topic") == topic.name)
    return df


def read_folder_stream(spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over a folder written by a file sink."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def topic_writer(messages: DataFrame, topic: Topic, checkpoint: str) -> DataStreamWriter:
    """A writer publishing ``messages`` (with ``key`` and ``value`` text
    columns; folder sinks keep every column) to ``topic``."""
    if isinstance(topic, KafkaTopic):
        w = messages.select("key", "value").writeStream.format("kafka").options(**topic.options).option("topic", topic.name)
    else:
        w = messages.writeStream.format("parquet").option("path", topic.path)
    return w.option("checkpointLocation", checkpoint).outputMode("append")


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the
    source's limits make, then stop; resumes from the checkpoint next time."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
