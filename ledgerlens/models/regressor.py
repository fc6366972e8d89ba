"""Boosted-tree regression of order-line sales.

The stream's model sees what the clean stage leaves of an order line: row_id
and postal_code (nulls as 0); the target is sales. Null-filling and
assembly are pipeline stages, so the saved ``PipelineModel`` scores raw
cleaned records, batch or stream, exactly as it was trained.

The forecast model sees whole order lines and learns from what kind of product
was sold to whom and how; nulls and kinds that training never met count as
none of the known ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.models.features import one_hot_encoder, string_indexer, training_table

SEED = 42
FEATURES = ("row_id", "postal_code")
TARGET = "sales"
FORECAST_CATEGORIES = ("category", "sub_category", "segment", "ship_mode", "region")

_FILL = "SELECT *, coalesce(CAST(row_id AS double), 0D) AS _f_row_id, coalesce(CAST(postal_code AS double), 0D) AS _f_postal_code FROM __THIS__"


def training_rows(orders: DataFrame) -> DataFrame:
    """row_id, postal_code and sales of lines with a sales value, each row_id
    once (repeated export rows are exact copies)."""
    return orders.select(*FEATURES, TARGET).where(F.col(TARGET).isNotNull()).dropDuplicates(["row_id"])


def regressor_pipeline(seed: int = SEED) -> Pipeline:
    return Pipeline(stages=[
        SQLTransformer(statement=_FILL),
        VectorAssembler(inputCols=["_f_row_id", "_f_postal_code"], outputCol="_features"),
        GBTRegressor(featuresCol="_features", labelCol=TARGET, predictionCol="prediction", seed=seed),
    ])


def fit(rows: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit on prepared rows."""
    return regressor_pipeline(seed).fit(training_table(rows))


def fit_forecast(lines: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit the forecast model on order lines with sales."""
    pipeline = Pipeline(stages=[
        string_indexer(FORECAST_CATEGORIES),
        one_hot_encoder(FORECAST_CATEGORIES),
        VectorAssembler(inputCols=[f"{c}_encoded" for c in FORECAST_CATEGORIES], outputCol="_features"),
        GBTRegressor(featuresCol="_features", labelCol=TARGET, predictionCol="prediction", seed=seed),
    ])
    return pipeline.fit(training_table(lines.select(*FORECAST_CATEGORIES, TARGET)))


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """row_id, sales and prediction for each row."""
    return model.transform(rows).select("row_id", TARGET, "prediction")
