"""Watching the model on the topic of cleaned order records: errors per hour,
per attribute and after every message, an alarm when they grow, and a model that
learns from the topic day by day.

``read_clean_topic`` takes up where its last run on the same work folder
stopped; the figures come from all messages stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import new_work_dir
from ledgerlens.plans.feed_jobs import CLEAN_TOPIC
from ledgerlens.sources.tables import ORDER_CLEAN_FEED, order_lines, table_pattern
from ledgerlens.streaming import drift, feed, scoring, stages
from ledgerlens.streaming.topics import FolderTopic, Topic

DIMENSIONS = ("ship_mode", "segment", "state", "category", "sub_category")
FEATURES = ("row_id", "postal_code")


def clean_topic(folder: str) -> FolderTopic:
    """The topic of cleaned records as stored in a folder of tables."""
    return FolderTopic(path=table_pattern(folder, ORDER_CLEAN_FEED), name=CLEAN_TOPIC)


def read_clean_topic(spark: SparkSession, source: Topic, work_folder: str) -> DataFrame:
    """Store what the topic holds beyond the last call on ``work_folder`` and
    return all its messages. Those with sales carry a ``prediction``; malformed
    ones are put aside and keep only their place and timestamp."""
    f = stages.StageFolders(work_folder)
    stages.run_clean_stage(spark, source, f, decode=feed.with_clean_fields)
    predicted = scoring.score(stages.read_messages(spark, f))
    has_sales = F.col("sales").isNotNull()
    return predicted.withColumn("prediction", F.when(has_sales, F.col("prediction"))).withColumn("partition", F.col("partition").cast("long"))


def scored(messages: DataFrame) -> DataFrame:
    return messages.where("prediction IS NOT NULL")


def clean_topic_windowed_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction errors per hour, late messages counted apart."""
    return drift.windowed_errors(read_clean_topic(spark, clean_topic(folder), new_work_dir(spark, "clean-topic-hours")))


def clean_topic_drift_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Running errors, drift and alarm of each partition after every message."""
    return drift.drift(scored(read_clean_topic(spark, clean_topic(folder), new_work_dir(spark, "clean-topic-drift"))))


def follow_clean_topic(spark: SparkSession, source: Topic, work_folder: str) -> DataFrame:
    """Score what the topic holds beyond the last call on ``work_folder``. Returns
    all records scored so far, each with the errors of its partition at the time
    it left the stream."""
    f = stages.StageFolders(work_folder)
    stages.run_clean_stage(spark, source, f, decode=feed.with_clean_fields)
    stages.run_live_errors_stage(spark, f, f)
    return stages.read_live_errors(spark, f)


def clean_topic_live_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Scored records of the cleaned topic with their partition's errors so far."""
    return follow_clean_topic(spark, clean_topic(folder), new_work_dir(spark, "clean-topic-live"))


def clean_topic_error_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction errors by attributes of the order line."""
    messages = read_clean_topic(spark, clean_topic(folder), new_work_dir(spark, "clean-topic-drilldown"))
    return drift.error_drilldown(scored(messages), order_lines(spark, folder), DIMENSIONS)


def learn_from_topic(spark: SparkSession, source: Topic, work_folder: str) -> DataFrame:
    """Predict each day's records by what the days before it have taught. The
    model of every day is saved in the work folder, under the number of messages
    read so far."""
    records = scored(read_clean_topic(spark, source, work_folder))
    models = drift.daily_models(drift.day_sums(records, [*FEATURES, "sales"]), FEATURES)
    models.write.mode("append").parquet(f"{work_folder}/models/read={sum(stages.message_counts(spark, stages.StageFolders(work_folder)))}")
    return drift.learning_errors(records, models, FEATURES)


def clean_topic_learning_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Daily errors of a regressor that learns from the cleaned topic."""
    return learn_from_topic(spark, clean_topic(folder), new_work_dir(spark, "clean-topic-learning"))
