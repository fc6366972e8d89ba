"""Feature preparation with MLlib estimators.

Category columns are indexed by descending frequency (ties by value in binary
order, the most frequent gets 0; a null or unseen value gets index k, one past
the last level) and one-hot encoded into length-k vectors that leave out that
last slot, so null is all zeros. Fitted encoders are ``PipelineModel``s that
can be saved and applied to other data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.operators.columns import cast_columns, feature_names, fill_numeric_nulls, keep_labeled

# The patient file: text columns cast to ints and floats, two categories, the
# label and the key.
PATIENT_INTS = ("age", "hypertension", "heart_disease", "blood_glucose_level")
PATIENT_FLOATS = ("bmi", "HbA1c_level")
PATIENT_CATEGORIES = ("gender", "smoking_history")
PATIENT_LABEL = "diabetes"
PATIENT_KEY = "record_id"

#: Rows that one task of a fit holds. Trees keep some hundred bytes for each.
TASK_ROWS = 1 << 18


def training_table(rows: DataFrame) -> DataFrame:
    """Training rows for a fit's many passes: one materialised copy with a cut
    lineage, partitioned by adaptive execution. Parts that would hold more than
    ``TASK_ROWS`` rows on average are dealt into more, as trees need several
    times the space that adaptive execution sees."""
    work_root(rows.sparkSession)
    kept = rows.checkpoint()
    parts = -(-kept.count() // TASK_ROWS)
    return kept.repartition(parts) if parts > kept.rdd.getNumPartitions() else kept


def string_indexer(cols: Sequence[str]) -> StringIndexer:
    return StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}_index" for c in cols],
        stringOrderType="frequencyDesc", handleInvalid="keep",
    )


def one_hot_encoder(cols: Sequence[str], suffix: str = "_encoded") -> OneHotEncoder:
    # The indexer's metadata already counts the null/unseen slot, so dropping
    # the last category leaves k slots and maps that slot to all zeros.
    return OneHotEncoder(
        inputCols=[f"{c}_index" for c in cols], outputCols=[f"{c}{suffix}" for c in cols],
        dropLast=True, handleInvalid="error",
    )


def string_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<c>_index`` (double) for each category column."""
    return string_indexer(cols).fit(df).transform(df)


def one_hot(indexed: DataFrame, cols: Sequence[str], suffix: str = "_vec") -> DataFrame:
    """Add ``<c><suffix>`` one-hot vectors from ``<c>_index`` columns made by
    ``string_index``."""
    return one_hot_encoder(cols, suffix).fit(indexed).transform(indexed)


def fit_category_encoding(df: DataFrame, cols: Sequence[str]) -> PipelineModel:
    """Fit indexing plus one-hot encoding of ``cols`` on ``df``."""
    return Pipeline(stages=[string_indexer(cols), one_hot_encoder(cols)]).fit(df)


def apply_category_encoding(model: PipelineModel, df: DataFrame, cols: Sequence[str], as_arrays: bool = False) -> DataFrame:
    """Replace each category column by ``<c>_encoded``; other columns keep
    their order, the encoded ones follow."""
    out = model.transform(df)
    keep = [c for c in df.columns if c not in set(cols)]
    enc = [
        (vector_to_array(F.col(f"{c}_encoded")) if as_arrays else F.col(f"{c}_encoded")).alias(f"{c}_encoded")
        for c in cols
    ]
    return out.select(*keep, *enc)


def encode_categoricals(df: DataFrame, cols: Sequence[str], as_arrays: bool = False) -> tuple[DataFrame, PipelineModel]:
    """Fit and apply category encoding; returns the table and the fitted model."""
    model = fit_category_encoding(df, cols)
    return apply_category_encoding(model, df, cols, as_arrays), model


def typed_patients(df: DataFrame) -> DataFrame:
    """Patient rows with numbers cast from text and null numeric features
    zero-filled (never the label). Category columns are left as text."""
    typed = cast_columns(df, ints=(*PATIENT_INTS, PATIENT_LABEL), floats=PATIENT_FLOATS)
    return fill_numeric_nulls(typed, 0, exclude=(PATIENT_LABEL, PATIENT_KEY))


def clean_patients(df: DataFrame) -> DataFrame:
    """``typed_patients`` whose label is 0 or 1."""
    return keep_labeled(typed_patients(df), PATIENT_LABEL, allowed=(0, 1))


def prepare_training_table(df: DataFrame, as_arrays: bool = False) -> tuple[DataFrame, PipelineModel]:
    """Clean the patient file and encode its categories over the kept rows."""
    return encode_categoricals(clean_patients(df), PATIENT_CATEGORIES, as_arrays)


def assembler(df: DataFrame, label: str = PATIENT_LABEL, exclude: Sequence[str] = (PATIENT_KEY,)) -> VectorAssembler:
    """Concatenate every column but the label and keys, in table order."""
    return VectorAssembler(inputCols=feature_names(df, label, exclude), outputCol="features")


def assemble_features(df: DataFrame, label: str = PATIENT_LABEL, key: str = PATIENT_KEY) -> DataFrame:
    """key, label and the feature vector."""
    return assembler(df, label, (key,)).transform(df).select(key, label, "features")
