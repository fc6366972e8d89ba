"""Running error metrics of scored records.

``error_totals`` is a streaming global aggregation: Spark keeps
(n, sum of squared errors, sum of absolute errors) in its state store,
partially aggregated in every task, and checkpoints it with the source
offsets, so a restart resumes instead of recounting. Sums are fixed point
(DECIMAL(38,10)), which makes them independent of how records fall into
micro-batches. Records with a null target are skipped.

Per-micro-batch results are appended with their batch id and nothing is ever
deleted; a retried micro-batch recomputes identical rows, and readers drop
those repeats, so the tables read without duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import path_exists
from ledgerlens.operators.ordering import running_sums

SUM_TYPE = "decimal(38,10)"
# Weight of the partition number in the numeric key that orders
# (partition, offset) for range cutting; offsets stay below it.
_PARTITION_WEIGHT = float(2 ** 62)
METRICS_SCHEMA = "n bigint, sum_sq decimal(38,10), sum_abs decimal(38,10), mse double, mae double"


def errors(scored: DataFrame, target: str = "sales", prediction: str = "prediction") -> DataFrame:
    e = F.col(target).cast("double") - F.col(prediction).cast("double")
    return scored.where(F.col(target).isNotNull()).select(
        (e * e).cast(SUM_TYPE).alias("_sq"), F.abs(e).cast(SUM_TYPE).alias("_ab")
    )


def error_totals(scored: DataFrame, target: str = "sales", prediction: str = "prediction") -> DataFrame:
    """One row (n, sum_sq, sum_abs) over all scored records so far."""
    return errors(scored, target, prediction).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_sq").alias("sum_sq"), F.sum("_ab").alias("sum_abs")
    )


def with_means(totals: DataFrame) -> DataFrame:
    """Add mse and mae (null when n is 0)."""
    n = F.col("n")
    return totals.select(
        n.cast("long").alias("n"),
        F.coalesce("sum_sq", F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE).alias("sum_sq"),
        F.coalesce("sum_abs", F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE).alias("sum_abs"),
        F.when(n > 0, F.col("sum_sq").cast("double") / n).alias("mse"),
        F.when(n > 0, F.col("sum_abs").cast("double") / n).alias("mae"),
    )


def running_errors(scored: DataFrame) -> DataFrame:
    """Scored records with ``n``, their position from 1 in (partition, offset)
    order, and the mean squared and mean absolute error over the first n."""
    e = F.col("sales") - F.col("prediction")
    place = F.col("partition").cast("double") * _PARTITION_WEIGHT + F.col("offset").cast("double")
    summed = running_sums(
        scored.withColumn("_place", place), "_place", [F.col("_place"), F.col("partition"), F.col("offset")],
        {"_sq": (e * e).cast(SUM_TYPE), "_ab": F.abs(e).cast(SUM_TYPE)}, count_col="n",
    )
    means = [(F.col(total).cast("double") / F.col("n")).alias(name) for total, name in (("_sq", "mse"), ("_ab", "mae"))]
    return summed.select(*scored.columns, "n", *means)


def daily_errors(scored: DataFrame) -> DataFrame:
    """Scored records of each day, by their own timestamps, with the errors of
    that day alone."""
    e = F.col("sales") - F.col("prediction")
    days = scored.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum((e * e).cast(SUM_TYPE)).alias("_sq"), F.sum(F.abs(e).cast(SUM_TYPE)).alias("_ab")
    )
    return days.select(
        "day", "n", (F.col("_sq").cast("double") / F.col("n")).alias("mse"), (F.col("_ab").cast("double") / F.col("n")).alias("mae")
    )


def metrics_message(metrics: DataFrame) -> Column:
    """The published metrics message: {"MSE": .., "MAE": .., "n": ..}."""
    return F.to_json(F.struct(F.col("mse").alias("MSE"), F.col("mae").alias("MAE"), F.col("n")), {"ignoreNullFields": "false"})


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append one micro-batch's rows to ``folder`` tagged with ``batch_id``.
    Appending never removes anything; a retry appends the same rows again and
    ``read_batches`` drops them."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(folder)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Everything written by ``write_batch`` with its ``batch_id``, repeats
    from retried micro-batches removed; empty (with the given columns) when
    nothing was written yet."""
    full = f"{schema}, batch_id bigint"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder).dropDuplicates()


def latest(series: DataFrame, order_col: str, cols: list[str]) -> DataFrame:
    """The values of ``cols`` in the row with the largest ``order_col``, as
    one row (null when the series is empty)."""
    last = series.agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_last"))
    return last.select(*[F.col(f"_last.{c}").alias(c) for c in cols])


def rounded_latest(metrics: DataFrame, order_col: str = "batch_id", digits: int = 2) -> DataFrame:
    """Last n, mse and mae, the errors rounded half to even for display."""
    last = latest(metrics, order_col, ["n", "mse", "mae"])
    return last.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.bround("mse", digits).alias("mse"), F.bround("mae", digits).alias("mae"),
    )
