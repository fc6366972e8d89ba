"""Scoring cleaned order records with a fixed model.

Any fitted ``Transformer`` whose input columns the records carry can score
them; ``standin_model`` is the fixed formula used when no trained regressor
is available: ``prediction = 1000 + (postal_code mod 500)``, a missing
postal code counting as 0. Nothing is learned while scoring, and the sequence
(partition, offset) is never a model input.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STANDIN_STATEMENT = "SELECT *, 1000 + coalesce(postal_code, 0) % 500 AS prediction FROM __THIS__"


def standin_model() -> SQLTransformer:
    return SQLTransformer(statement=STANDIN_STATEMENT)


def score(records: DataFrame, model: Transformer | None = None) -> DataFrame:
    """Records with a ``prediction`` column; works on streams."""
    model = model or standin_model()
    return model.transform(records)


def scored_view(scored: DataFrame) -> DataFrame:
    """Position, timestamp, row_id, sales and prediction of scored records."""
    return scored.select(
        "partition", "offset", "timestamp", "row_id", "sales", F.col("prediction").cast("double").alias("prediction")
    )
