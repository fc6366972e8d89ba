"""Risks that can be read as rates.

A forest's probabilities rank patients well but are no rates. Each record is
scored by a forest that has not seen it, and the scores are then mapped to the
non-decreasing function with the least squared error to the labels.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.models import features, forest
from ledgerlens.operators.ordering import seeded_hash32

HALVES = 2
LABEL, KEY = features.PATIENT_LABEL, features.PATIENT_KEY


def half(seed: int):
    return seeded_hash32(seed, F.col(KEY)) % HALVES


def has_label(df: DataFrame) -> bool:
    return not features.clean_patients(df).isEmpty()


def fit_calibrated(df: DataFrame, folder: str, seed: int = forest.SEED) -> None:
    """Fit a forest with its encoders on each half of the labelled records of
    the raw patient table, and the calibration on all of them, each scored by
    the other half's forest. Everything is saved in ``folder``."""
    for part in range(HALVES):
        others = df.where(half(seed) != part)
        # With all labels in one half, its records can only be scored by a forest that knows them.
        forest.fit_risk_model(others if has_label(others) else df, seed).write().save(f"{folder}/forest-{part}")
    known = scores(df, folder, seed).where(F.col(LABEL).isNotNull()).select(F.col(LABEL).cast("double").alias("label"), "probability")
    fitted = IsotonicRegression(featuresCol="probability", labelCol="label", predictionCol="risk").fit(known)
    fitted.write().save(f"{folder}/calibration")


def scores(df: DataFrame, folder: str, seed: int = forest.SEED) -> DataFrame:
    """Key, usable label and probability of every record, by the saved forest
    that did not learn from its half."""
    parts = [forest.risks(PipelineModel.load(f"{folder}/forest-{part}"), df.where(half(seed) == part)) for part in range(HALVES)]
    return parts[0].unionByName(parts[1]).select(KEY, LABEL, "probability")


def calibrated_risks(df: DataFrame, folder: str, seed: int = forest.SEED) -> DataFrame:
    """``scores`` with ``risk``, the calibrated probability. Between two labelled
    records the risk rises in a straight line."""
    return IsotonicRegressionModel.load(f"{folder}/calibration").transform(scores(df, folder, seed))
