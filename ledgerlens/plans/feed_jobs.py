"""Jobs over the raw order topic (``order_feed``), the topic of cleaned records
(``order_clean_feed``) and the order export as a message source: consuming the
topics, the clean stage and its quarantine, scoring, running metrics and their
history, publishing rows as messages, checking the topic against the export,
and the boosted-tree regressor.

Stream jobs read a topic as a stream from its first message, run each stage to
completion (``availableNow``) in a fresh work folder under the session's
checkpoint folder, and return what the stage wrote. ``monitor_orders`` takes
the work folder from its caller, so a later call takes up where the last one
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import new_work_dir
from ledgerlens.models import regressor
from ledgerlens.operators import evaluation, sampling
from ledgerlens.plans.order_codecs import decode_order_messages
from ledgerlens.sources import json_codec
from ledgerlens.sources.tables import ORDER_CLEAN_FEED, ORDER_FEED, ORDER_LINES, order_feed, order_lines, table_pattern
from ledgerlens.streaming import feed, metrics, stages
from ledgerlens.streaming.drift import latest_of_each
from ledgerlens.streaming.topics import FolderTopic, Topic, read_topic, run_available, topic_writer

RAW_TOPIC = "orders.raw"
CLEAN_TOPIC = "orders.clean"
REPLAY_SEED = 42
HISTORY_COLUMNS = ("partition", "offset", "n", "mse", "mae")


def raw_topic(folder: str) -> FolderTopic:
    """The raw order topic as stored in a folder of tables."""
    return FolderTopic(path=table_pattern(folder, ORDER_FEED), name=RAW_TOPIC)


def _folders(spark: SparkSession, job: str) -> stages.StageFolders:
    return stages.StageFolders(new_work_dir(spark, job))


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the raw topic, consumed as a stream and checkpointed."""
    f = _folders(spark, "topic-source")
    stream = read_topic(spark, raw_topic(folder)).select("partition", "offset", "key", "value", "timestamp")
    run_available(topic_writer(stream, FolderTopic(f.table("consumed")), f.checkpoint("consume")))
    return spark.read.schema("partition int, offset bigint, key string, value string, timestamp timestamp_ntz").parquet(
        f.table("consumed")
    )


def feed_clean_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records of the raw topic (one per well-formed message)."""
    f = _folders(spark, "feed-clean")
    stages.run_clean_stage(spark, raw_topic(folder), f)
    return stages.read_clean(spark, f)


def feed_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages of the raw topic."""
    f = _folders(spark, "feed-quarantine")
    stages.run_clean_stage(spark, raw_topic(folder), f)
    return stages.read_quarantine(spark, f)


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in model predictions for every cleaned record."""
    f = _folders(spark, "feed-score")
    stages.run_score_stage(spark, raw_topic(folder), f)
    return stages.read_scored(spark, f)


def _run_metrics(spark: SparkSession, folder: str, job: str) -> DataFrame:
    f = _folders(spark, job)
    stages.run_metrics_stage(spark, raw_topic(folder), f, metrics_topic=FolderTopic(f.table("metrics_topic")))
    return stages.read_metrics(spark, f)


def _final(series: DataFrame, cols: list[str]) -> DataFrame:
    last = metrics.latest(series, "batch_id", cols)
    return last.select(*[F.coalesce("n", F.lit(0)).cast("long").alias("n") if c == "n" else c for c in cols])


def stream_mse(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean squared error over the whole topic."""
    return _final(_run_metrics(spark, folder, "feed-mse"), ["n", "mse"])


def stream_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean absolute error over the whole topic."""
    return _final(_run_metrics(spark, folder, "feed-mae"), ["n", "mae"])


def stream_metrics_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics published after each micro-batch: batch id, running n,
    MSE and MAE, and the JSON message sent to the metrics topic."""
    f = _folders(spark, "feed-metrics")
    stages.run_metrics_stage(spark, raw_topic(folder), f, metrics_topic=FolderTopic(f.table("metrics_topic")))
    series = stages.read_metrics(spark, f).select("batch_id", "n", "mse", "mae")
    sent = metrics.read_batches(spark, f.table("metrics_topic"), "key string, value string").select(
        "batch_id", F.col("value").alias("message")
    )
    return series.join(sent, "batch_id", "left")


def monitor_orders(spark: SparkSession, source: Topic, work_folder: str) -> DataFrame:
    """Clean what a raw order topic holds beyond the last call on
    ``work_folder`` (with quarantine and a cleaned-record topic), score it and
    carry on the running errors. One row: the messages read by this call, the
    malformed ones among them, and n, mse and mae over all calls."""
    f = stages.StageFolders(work_folder)
    read_before, malformed_before = stages.message_counts(spark, f)
    stages.run_clean_stage(spark, source, f)
    stages.run_metrics_stage(spark, f, f, metrics_topic=FolderTopic(f.table("metrics_topic")))
    read, malformed = stages.message_counts(spark, f)
    errors = _final(stages.read_metrics(spark, f), ["n", "mse", "mae"])
    counts = [F.lit(read - read_before).alias("n_read"), F.lit(malformed - malformed_before).alias("n_malformed")]
    # Kept as it is now: later calls add to the tables it comes from.
    return errors.select(*[c.cast("long") for c in counts], "*").checkpoint()


def order_stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """The final running MSE and MAE of the whole raw topic."""
    return monitor_orders(spark, raw_topic(folder), new_work_dir(spark, "feed-monitor")).select("n", "mse", "mae")


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Running MSE and MAE after every scored message."""
    f = _folders(spark, "feed-history")
    stages.run_history_stage(spark, raw_topic(folder), f)
    return stages.read_history(spark, f).select(*HISTORY_COLUMNS)


def _scored_clean_topic(spark: SparkSession, folder: str, job: str) -> stages.StageFolders:
    """Check the messages of the cleaned topic, put malformed ones aside and
    score the rest."""
    f = _folders(spark, job)
    source = FolderTopic(path=table_pattern(folder, ORDER_CLEAN_FEED), name=CLEAN_TOPIC)
    stages.run_clean_stage(spark, source, f, decode=feed.with_clean_fields)
    stages.run_history_stage(spark, f, f)
    return f


def clean_topic_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for the records of the cleaned topic with the running
    errors after each; the running errors are also published per micro-batch."""
    f = _scored_clean_topic(spark, folder, "clean-topic-scoring")
    stages.run_metrics_stage(spark, f, f, metrics_topic=FolderTopic(f.table("metrics_topic")))
    return stages.read_history(spark, f).select(
        F.col("partition").cast("long").alias("partition"), "offset", "row_id", "sales", "prediction", "n", "mse", "mae"
    )


def clean_topic_daily_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction errors of the cleaned topic per day, which show a worsening
    model before the running means move."""
    f = _scored_clean_topic(spark, folder, "clean-topic-days")
    return metrics.daily_errors(stages.read_scored_history(spark, f))


def order_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per row_id of the export or the raw topic: its rows in the export, its
    messages, and the messages that differ from the exported line.

    Rows and messages are compared by a digest of all their columns and counted
    per digest before they meet, so no wide row is shuffled or joined."""
    lines = order_lines(spark, folder)
    messages = decode_order_messages(order_feed(spark, folder).where(F.col("topic") == RAW_TOPIC), lines.schema)

    def digests(rows: DataFrame, is_row: int) -> DataFrame:
        # Adding 0.0 turns a negative zero into zero.
        values = [(F.col(n) + 0.0).alias(n) if t == "double" else F.col(n) for n, t in lines.dtypes]
        return rows.select("row_id", F.sha2(F.to_json(F.struct(*values)), 256).alias("digest"), F.lit(is_row).alias("is_row"))

    both = digests(lines, 1).unionByName(digests(messages.where("row_id IS NOT NULL"), 0))
    versions = both.groupBy("row_id", "digest").agg(F.sum("is_row").alias("rows"), F.sum(1 - F.col("is_row")).alias("messages"))
    return versions.groupBy("row_id").agg(
        F.sum("rows").alias("n_rows"), F.sum("messages").alias("n_messages"),
        F.sum(F.when(F.col("rows") == 0, F.col("messages")).otherwise(0)).alias("n_differing"),
    )


def update_order_table(spark: SparkSession, source: Topic, work_folder: str) -> DataFrame:
    """Add what a raw order topic holds beyond the last call on ``work_folder``
    to a table of order lines, and return the table: each line once, as in its
    latest message. Malformed messages are put aside in the same folder."""
    f = stages.StageFolders(work_folder)
    stages.run_versions_stage(spark, source, f)
    return latest_of_each(stages.read_versions(spark, f), "row_id").drop("timestamp")


def order_topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines of the raw topic, each in its latest version."""
    return update_order_table(spark, raw_topic(folder), new_work_dir(spark, "order-table"))


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Last running MSE and MAE, rounded to two decimals."""
    return metrics.rounded_latest(_run_metrics(spark, folder, "feed-latest"))


def running_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Batch cumulative MSE and MAE of the stand-in model over order lines
    in row_id order."""
    df = order_lines(spark, folder)
    pred = F.lit(1000) + F.coalesce(F.col("postal_code"), F.lit(0.0)) % 500
    return evaluation.running_errors(df, "row_id", "sales", pred)


RUNNING_ERRORS_SQL = """
SELECT row_number() OVER w AS n, row_id, avg(e * e) OVER w AS mse, avg(abs(e)) OVER w AS mae
FROM (SELECT row_id, sales - (1000 + coalesce(postal_code, 0) % 500) AS e FROM order_lines WHERE sales IS NOT NULL) t
WINDOW w AS (ORDER BY row_id ROWS UNBOUNDED PRECEDING)
"""


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines in seeded random order, numbered from zero."""
    return sampling.shuffle_rows(order_lines(spark, folder), REPLAY_SEED)


def replay_messages(df: DataFrame, seed: int) -> DataFrame:
    """Order lines as raw-topic messages in seeded random order: seq, key '1'
    and the row under its export headers as a JSON string holding a JSON
    object."""
    shuffled = sampling.shuffle_rows(df, seed)
    obj = json_codec.row_json(df.columns, json_codec.ORDER_EXPORT_HEADERS)
    return shuffled.select("seq", F.lit("1").alias("key"), json_codec.wrap_as_json_string(obj).alias("value"))


def order_feed_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every order line once, in seeded random order, to a topic
    folder and return what was published."""
    out = new_work_dir(spark, "order-replay")
    replay_messages(order_lines(spark, folder), REPLAY_SEED).write.parquet(out)
    return spark.read.schema("seq bigint, key string, value string").parquet(out)


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order export as keyed JSON messages into a checkpointed
    folder topic; what the topic holds afterwards."""
    f = _folders(spark, "topic-sink")
    rows = spark.readStream.schema(order_lines(spark, folder).schema).parquet(table_pattern(folder, ORDER_LINES))
    msgs = rows.select(F.lit("1").alias("key"), json_codec.row_json(rows.columns).alias("value"))
    run_available(topic_writer(msgs, FolderTopic(f.table("topic")), f.checkpoint("sink")))
    return spark.read.schema("key string, value string").parquet(f.table("topic"))


def _train_regressor(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    rows = regressor.training_rows(order_lines(spark, folder))
    path = new_work_dir(spark, "sales-regressor")
    regressor.save(regressor.fit(rows), path)
    return path, rows


def regressor_train_save(spark: SparkSession, folder: str) -> DataFrame:
    """Train the sales regressor, save it, reload it and score every row."""
    path, rows = _train_regressor(spark, folder)
    return regressor.predict(regressor.load(path), rows)


def stream_score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the cleaned stream with the saved regressor (loaded once) and
    keep its running metrics."""
    path, _ = _train_regressor(spark, folder)
    model = regressor.load(path)
    f = _folders(spark, "feed-saved-model")
    stages.run_score_stage(spark, raw_topic(folder), f, model=model, only_with_target=True)
    stages.run_metrics_stage(spark, raw_topic(folder), f, model=model, metrics_topic=FolderTopic(f.table("metrics_topic")))
    return stages.read_scored(spark, f)


def stream_scored_history(spark: SparkSession, folder: str) -> DataFrame:
    """Running MSE and MAE after every record scored by the saved boosted-tree
    regressor (trained and saved from the order export, loaded once)."""
    path, _ = _train_regressor(spark, folder)
    model = regressor.load(path)
    f = _folders(spark, "feed-model-history")
    stages.run_history_stage(spark, raw_topic(folder), f, model=model)
    return stages.read_history(spark, f).select(*HISTORY_COLUMNS)
