"""Random-forest classification of the patient file.

The forest uses MLlib's defaults made explicit (20 trees, depth 5, 32 bins,
gini impurity) and a fixed seed. The classifier job prepares the table, splits
it by a seeded key hash, fits the category encoders on training rows only
(unseen test levels fall into the zero slot), trains, and scores held-out rows
with the exact ROC AUC.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.models import features
from ledgerlens.operators.evaluation import roc_auc
from ledgerlens.operators.sampling import train_test_split

NUM_TREES = 20
MAX_DEPTH = 5
MAX_BINS = 32
SEED = 42


def forest(label: str = features.PATIENT_LABEL, seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=NUM_TREES, maxDepth=MAX_DEPTH,
        maxBins=MAX_BINS, impurity="gini", seed=seed,
    )


def fit_forest(train: DataFrame, label: str = features.PATIENT_LABEL, seed: int = SEED) -> RandomForestClassificationModel:
    """Fit on rows holding ``features`` and ``label``."""
    return forest(label, seed).fit(features.training_table(train.select("features", label)))


def predictions(model: RandomForestClassificationModel, rows: DataFrame, key: str = features.PATIENT_KEY,
                label: str = features.PATIENT_LABEL) -> DataFrame:
    """key, label, raw vote totals, class probabilities and predicted class."""
    out = model.transform(rows)
    return out.select(
        key, label,
        vector_to_array("rawPrediction").alias("raw"),
        vector_to_array("probability").alias("probability"),
        F.col("prediction"),
    )


def positive_score(model: RandomForestClassificationModel, rows: DataFrame, label: str = features.PATIENT_LABEL) -> DataFrame:
    out = model.transform(rows)
    return out.select(label, vector_to_array("probability")[1].alias("_score"))


def split_training_table(df: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The prepared, assembled patient table split 70/30 by record hash."""
    prepared, _ = features.prepare_training_table(df)
    assembled = features.assembler(prepared).transform(prepared)
    return train_test_split(assembled, features.PATIENT_KEY, seed)


def classify(df: DataFrame, seed: int = SEED) -> DataFrame:
    """End to end on the raw (all-text) patient table: one row with n_train,
    n_test and the hold-out roc_auc."""
    clean = features.clean_patients(df)
    train_raw, test_raw = train_test_split(clean, features.PATIENT_KEY, seed)
    work_root(df.sparkSession)
    train_raw = train_raw.checkpoint(eager=True)
    cats = features.PATIENT_CATEGORIES
    prep = Pipeline(stages=[features.string_indexer(cats), features.one_hot_encoder(cats)]).fit(train_raw)
    train = features.apply_category_encoding(prep, train_raw, cats)
    test = features.apply_category_encoding(prep, test_raw, cats)
    asm = features.assembler(train)
    model = fit_forest(asm.transform(train), seed=seed)
    auc = roc_auc(positive_score(model, asm.transform(test)), features.PATIENT_LABEL, "_score")
    n_train = train_raw.count()
    n_test = test_raw.count()
    return auc.select(
        F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test"),
        F.col("auc").alias("roc_auc"),
    )


def fit_risk_model(df: DataFrame, seed: int = SEED) -> PipelineModel:
    """Category encoders and forest as one model, fitted on every record of the
    raw patient table that has a usable label."""
    cats = features.PATIENT_CATEGORIES
    inputs = [*features.PATIENT_INTS, *features.PATIENT_FLOATS, *[f"{c}_encoded" for c in cats]]
    stages = [
        features.string_indexer(cats), features.one_hot_encoder(cats),
        VectorAssembler(inputCols=inputs, outputCol="features"), forest(seed=seed),
    ]
    return Pipeline(stages=stages).fit(features.training_table(features.clean_patients(df)))


def risks(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Every record of the raw patient table with its usable label (else null),
    its probability of diabetes and whether that is above one half."""
    scored = model.transform(features.typed_patients(df))
    label, probability = F.col(features.PATIENT_LABEL), vector_to_array("probability")[1]
    return scored.select(
        features.PATIENT_KEY, F.when(label.isin(0, 1), label).alias(features.PATIENT_LABEL),
        probability.alias("probability"), (probability > 0.5).cast("int").alias("prediction"),
    )


def save_model(model: RandomForestClassificationModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)

