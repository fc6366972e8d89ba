"""Sales forecasts: a regressor trained on the earlier order lines predicts the
later ones, which shows how well it would have forecast them; and each state's
monthly sales are carried on by trend and season."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import new_work_dir, work_root
from ledgerlens.functions.dates import parse_day_first
from ledgerlens.models import regressor
from ledgerlens.operators.reports import money_sum
from ledgerlens.sources.tables import order_lines
from ledgerlens.streaming import metrics

CUTOFF = datetime.date(2018, 1, 1)


def forecast_holdout(orders: DataFrame, cutoff: datetime.date, folder: str) -> DataFrame:
    """Train on the lines ordered before ``cutoff`` and predict the others.

    ``folder`` receives the fitted model, the predictions and their errors (n,
    mse and mae). Copies of a line count once; lines without sales or without a
    valid order date are left out."""
    lines = orders.dropDuplicates(["row_id"]).withColumn("order_date", parse_day_first("order_date"))
    lines = lines.where(F.col("sales").isNotNull() & F.col("order_date").isNotNull())
    regressor.save(regressor.fit_forecast(lines.where(F.col("order_date") < F.lit(cutoff))), f"{folder}/model")
    later = regressor.load(f"{folder}/model").transform(lines.where(F.col("order_date") >= F.lit(cutoff)))
    later.select("row_id", "order_date", "sales", "prediction").write.parquet(f"{folder}/predictions")
    predicted = orders.sparkSession.read.parquet(f"{folder}/predictions")
    metrics.with_means(metrics.error_totals(predicted)).select("n", "mse", "mae").write.parquet(f"{folder}/errors")
    return predicted


def sales_forecast_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted sales of the last year's order lines."""
    return forecast_holdout(order_lines(spark, folder), CUTOFF, new_work_dir(spark, "sales-forecast"))


def season_weights(first: datetime.date, last: datetime.date, ahead: int) -> list[tuple[datetime.date, str, float]]:
    """What each month of a history adds to the forecast of each of the ``ahead``
    months after it, as (month, forecast month, weight).

    A straight line over the months plus an effect for each calendar month,
    fitted with the least squared error, is linear in the history. So one table
    of weights serves every series over the same months."""
    start = 12 * first.year + first.month - 1
    count = 12 * last.year + last.month - start
    months = np.arange(count + ahead)
    design = np.column_stack([months - count / 2, (start + months[:, None]) % 12 == np.arange(12)]).astype(float)
    weights = design[count:] @ np.linalg.pinv(design[:count])
    day = lambda i: datetime.date((start + i) // 12, (start + i) % 12 + 1, 1)
    return [(day(i), f"{day(count + k):%Y-%m}", float(weights[k, i])) for k in range(ahead) for i in range(count)]


def state_forecast(orders: DataFrame, ahead: int = 12) -> DataFrame:
    """Each state's sales in the ``ahead`` months after the last order month, by
    trend and season. Copies of a line count once. A history of under 13 months
    has no season to tell from a trend and gives no rows."""
    lines = orders.dropDuplicates(["row_id"]).withColumn("month", F.trunc(parse_day_first("order_date"), "month"))
    totals = lines.where("state IS NOT NULL AND month IS NOT NULL").groupBy("state", "month").agg(money_sum("sales").alias("total")).checkpoint()
    first, last = totals.agg(F.min("month"), F.max("month")).first()
    long_enough = first and 12 * (last.year - first.year) + last.month - first.month >= 12
    weights = orders.sparkSession.createDataFrame(season_weights(first, last, ahead) if long_enough else [], "month date, order_month string, weight double")
    # The weights have a row for each month and forecast month.
    forecast = F.sum(F.col("total").cast("double") * F.col("weight")).alias("forecast")
    return totals.join(F.broadcast(weights), "month").groupBy("state", "order_month").agg(forecast)


def state_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales of every state for the year after the export ends."""
    work_root(spark)
    return state_forecast(order_lines(spark, folder))
