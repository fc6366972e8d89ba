"""Stream stages over the raw order topic.

Every stage is one Structured Streaming query with its own checkpoint under a
work folder, run with ``availableNow`` (process what is there, then stop);
running a stage again on the same work folder resumes where it stopped.

- ``run_clean_stage``: decode and clean each message; cleaned records (with
  their JSON message for the next topic) and quarantined (malformed)
  messages go through one exactly-once file sink.
- ``run_score_stage``: clean, score with a fixed model, write scored records
  through Spark's exactly-once file sink.
- ``run_metrics_stage``: clean, score and keep running error totals in
  Spark's state store; one metrics row per micro-batch, optionally published.
- ``run_history_stage``: keep every scored record that has a target; the
  running MSE and MAE after each are worked out on reading, so they follow
  (partition, offset) whatever order messages arrived in.
- ``run_live_errors_stage``: send every scored record on with the running errors
  of its partition, kept in Spark's state store.

The scoring stages read a topic, or the records that ``run_clean_stage`` left
in a work folder, which saves decoding the topic again.

Tables written per micro-batch are appended with the batch id; a retried
micro-batch appends identical rows, which readers drop, and nothing is ever
deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import path_exists
from ledgerlens.streaming import feed, live_errors, metrics, scoring
from ledgerlens.streaming.topics import (
    FolderTopic,
    KafkaTopic,
    Topic,
    read_folder_stream,
    read_topic,
    run_available,
    topic_writer,
)

SCORED_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp_ntz, row_id bigint, sales double, prediction double"
)


@dataclass(frozen=True)
class StageFolders:
    """Where a set of stream stages keeps its checkpoints and tables."""

    root: str

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def publish_batch(messages: DataFrame, topic: Topic | None, batch_id: int) -> None:
    """Publish one micro-batch of keyed messages: a Kafka batch write, or an
    idempotent per-batch folder write."""
    if topic is None:
        return
    if isinstance(topic, KafkaTopic):
        messages.select("key", "value").write.format("kafka").options(**topic.options).option("topic", topic.name).save()
    else:
        metrics.write_batch(messages, topic.path, batch_id)


RECORDS_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp_ntz, value string, row_id bigint, postal_code double, "
    "sales double, extra map<string,string>, key string, message string, kind string"
)


def run_clean_stage(
    spark: SparkSession, source: Topic, folders: StageFolders, clean_topic: Topic | None = None,
    decode: Callable[[DataFrame], DataFrame] = feed.with_fields,
) -> None:
    """Decode and clean the topic in one pass into Spark's exactly-once file
    sink, partitioned by ``kind`` (clean / quarantine); clean rows carry
    their JSON message, so the records folder doubles as the cleaned-record
    topic. A Kafka ``clean_topic`` is published by a second query. ``decode``
    adds each message's ``_fields``."""
    rows = feed.stage_rows(decode(read_topic(spark, source)))
    writer = (
        rows.writeStream.format("parquet").partitionBy("kind").option("path", folders.table("records"))
        .option("checkpointLocation", folders.checkpoint("clean")).outputMode("append")
    )
    run_available(writer)
    if isinstance(clean_topic, KafkaTopic):
        msgs = rows.where(F.col("kind") == "clean").select("key", F.col("message").alias("value"))
        run_available(topic_writer(msgs, clean_topic, folders.checkpoint("clean-topic")))


def _records(spark: SparkSession, folders: StageFolders, kind: str) -> DataFrame:
    path = folders.table("records")
    if not path_exists(spark, path):
        return spark.createDataFrame([], RECORDS_SCHEMA)
    return spark.read.schema(RECORDS_SCHEMA).parquet(path).where(F.col("kind") == kind)


def message_counts(spark: SparkSession, folders: StageFolders) -> tuple[int, int]:
    """How many messages the clean stage has read so far, and how many of them
    were malformed."""
    clean, malformed = (_records(spark, folders, kind).count() for kind in ("clean", "quarantine"))
    return clean + malformed, malformed


def read_clean(spark: SparkSession, folders: StageFolders) -> DataFrame:
    return _records(spark, folders, "clean").select("partition", "offset", "row_id", "postal_code", "sales", "extra")


def read_messages(spark: SparkSession, folders: StageFolders) -> DataFrame:
    """Every message that the clean stage has read, malformed ones too: ``kind``
    is clean or quarantine."""
    both = [_records(spark, folders, kind) for kind in ("clean", "quarantine")]
    return both[0].unionByName(both[1]).select("partition", "offset", "timestamp", "kind", "row_id", "postal_code", "sales")


def read_quarantine(spark: SparkSession, folders: StageFolders) -> DataFrame:
    return _records(spark, folders, "quarantine").select("partition", "offset", "timestamp", "value")


def read_clean_messages(spark: SparkSession, folders: StageFolders) -> DataFrame:
    """The cleaned-record topic: key, JSON message and source position."""
    return _records(spark, folders, "clean").select("key", F.col("message").alias("value"), "partition", "offset")


def clean_stream(spark: SparkSession, source: Topic | StageFolders) -> DataFrame:
    """Cleaned records as a stream: decoded from a topic, or those that
    ``run_clean_stage`` wrote to a work folder."""
    if isinstance(source, StageFolders):
        return read_folder_stream(spark, source.table("records"), RECORDS_SCHEMA).where(F.col("kind") == "clean")
    return feed.clean_records(feed.with_fields(read_topic(spark, source)))


def scored_stream(spark: SparkSession, source: Topic | StageFolders, model: Transformer | None = None) -> DataFrame:
    cleaned = clean_stream(spark, source)
    return scoring.scored_view(scoring.score(cleaned, model))


def run_score_stage(
    spark: SparkSession, source: Topic | StageFolders, folders: StageFolders, model: Transformer | None = None,
    only_with_target: bool = False,
) -> None:
    scored = scored_stream(spark, source, model)
    if only_with_target:
        scored = scored.where(F.col("sales").isNotNull())
    sink = FolderTopic(folders.table("scored"))
    run_available(topic_writer(scored, sink, folders.checkpoint("score")))


def read_scored(spark: SparkSession, folders: StageFolders) -> DataFrame:
    scored = spark.read.schema(SCORED_SCHEMA).parquet(folders.table("scored"))
    return scored.select("partition", "offset", "row_id", "sales", "prediction")


def run_metrics_stage(
    spark: SparkSession, source: Topic | StageFolders, folders: StageFolders, model: Transformer | None = None,
    metrics_topic: Topic | None = None,
) -> None:
    totals = metrics.error_totals(scored_stream(spark, source, model))
    out_dir = folders.table("metrics")

    def each(batch: DataFrame, batch_id: int) -> None:
        row = metrics.with_means(batch)
        metrics.write_batch(row, out_dir, batch_id)
        msg = row.select(F.lit("1").alias("key"), metrics.metrics_message(row).alias("value"))
        publish_batch(msg, metrics_topic, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(each).option(
        "checkpointLocation", folders.checkpoint("metrics")
    )
    run_available(writer)


def read_metrics(spark: SparkSession, folders: StageFolders) -> DataFrame:
    return metrics.read_batches(spark, folders.table("metrics"), metrics.METRICS_SCHEMA)


def run_history_stage(
    spark: SparkSession, source: Topic | StageFolders, folders: StageFolders, model: Transformer | None = None
) -> None:
    """Append every scored record that has a target to the history table."""
    scored = scored_stream(spark, source, model).where(F.col("sales").isNotNull())
    run_available(topic_writer(scored, FolderTopic(folders.table("history")), folders.checkpoint("history")))


def read_scored_history(spark: SparkSession, folders: StageFolders) -> DataFrame:
    """The records of the history table, without their running errors."""
    return spark.read.schema(SCORED_SCHEMA).parquet(folders.table("history"))


def read_history(spark: SparkSession, folders: StageFolders) -> DataFrame:
    """Every record of the history table with the running errors up to it, in
    (partition, offset) order over all micro-batches and runs."""
    return metrics.running_errors(read_scored_history(spark, folders))


def run_live_errors_stage(
    spark: SparkSession, source: Topic | StageFolders, folders: StageFolders, model: Transformer | None = None
) -> None:
    """Score the stream and send each record on with the running errors of its
    partition, through Spark's exactly-once file sink."""
    live = live_errors.with_running_errors(scored_stream(spark, source, model))
    run_available(topic_writer(live, FolderTopic(folders.table("live")), folders.checkpoint("live")))


def read_live_errors(spark: SparkSession, folders: StageFolders) -> DataFrame:
    return spark.read.schema(f"{live_errors.COLUMNS}, {live_errors.FIGURES}").parquet(folders.table("live"))


VERSIONS_SCHEMA = f"{feed.LINE_SCHEMA}, partition int, offset bigint, timestamp timestamp_ntz, value string, kind string"


def run_versions_stage(spark: SparkSession, source: Topic, folders: StageFolders) -> None:
    """Append every message of a raw order topic as a version of its order line,
    malformed ones apart, through Spark's exactly-once file sink."""
    versions = feed.order_line_versions(read_topic(spark, source))
    writer = versions.writeStream.format("parquet").partitionBy("kind").option("path", folders.table("versions"))
    run_available(writer.option("checkpointLocation", folders.checkpoint("versions")).outputMode("append"))


def read_versions(spark: SparkSession, folders: StageFolders, kind: str = "clean") -> DataFrame:
    """All versions stored so far, or the messages put aside (``quarantine``)."""
    path = folders.table("versions")
    stored = spark.read.schema(VERSIONS_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], VERSIONS_SCHEMA)
    unused = "value" if kind == "clean" else "row_id"
    return stored.where(F.col("kind") == kind).drop("kind", unused)
