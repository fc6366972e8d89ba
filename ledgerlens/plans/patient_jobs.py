"""Jobs over the patient screening file (``patient_records``, every field
text): casts, label checks, summaries, encoding, the 70/30 split and the
random-forest classifier.

``*_SQL`` constants state results in DuckDB SQL over a view named
``patient_records``; the test suite compares them with the jobs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import new_work_dir
from ledgerlens.functions.numbers import text_to_double, text_to_int
from ledgerlens.models import calibration, features, forest
from ledgerlens.operators import columns, evaluation, quantiles, sampling
from ledgerlens.sources.tables import patient_records

SEED = 42
MEASURES = ("age", "bmi", "HbA1c_level", "blood_glucose_level")

# Number text in DuckDB SQL: the same literal shape the jobs accept.
_NUM = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
_INT = f"TRY_CAST(trunc({_NUM}) AS INTEGER)"
_FLOAT = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') THEN TRY_CAST(trim({c}) AS FLOAT) END"


def cast_integers(spark: SparkSession, folder: str) -> DataFrame:
    """age, hypertension, heart_disease, blood_glucose_level and diabetes as
    32-bit ints."""
    cols = (*features.PATIENT_INTS, features.PATIENT_LABEL)
    return patient_records(spark, folder).select("record_id", *[text_to_int(c).alias(c) for c in cols])


CAST_INTEGERS_SQL = f"""
SELECT record_id, {_INT.format(c='age')} AS age, {_INT.format(c='hypertension')} AS hypertension,
       {_INT.format(c='heart_disease')} AS heart_disease, {_INT.format(c='blood_glucose_level')} AS blood_glucose_level,
       {_INT.format(c='diabetes')} AS diabetes
FROM patient_records
"""


def cast_floats(spark: SparkSession, folder: str) -> DataFrame:
    """bmi and HbA1c_level as 32-bit floats."""
    df = columns.cast_columns(patient_records(spark, folder), floats=features.PATIENT_FLOATS)
    return df.select("record_id", *features.PATIENT_FLOATS)


CAST_FLOATS_SQL = f"""
SELECT record_id, {_FLOAT.format(c='bmi')} AS bmi, {_FLOAT.format(c='HbA1c_level')} AS HbA1c_level FROM patient_records
"""


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Typed patient columns with numeric nulls replaced by 0; text kept."""
    typed = columns.cast_columns(patient_records(spark, folder), ints=features.PATIENT_INTS, floats=features.PATIENT_FLOATS)
    return columns.fill_numeric_nulls(typed, 0, exclude=(features.PATIENT_KEY,))


FILL_NULLS_SQL = f"""
SELECT record_id, gender, coalesce({_INT.format(c='age')}, 0) AS age,
       coalesce({_INT.format(c='hypertension')}, 0) AS hypertension,
       coalesce({_INT.format(c='heart_disease')}, 0) AS heart_disease, smoking_history,
       coalesce({_FLOAT.format(c='bmi')}, 0) AS bmi, coalesce({_FLOAT.format(c='HbA1c_level')}, 0) AS HbA1c_level,
       coalesce({_INT.format(c='blood_glucose_level')}, 0) AS blood_glucose_level, diabetes
FROM patient_records
"""


def filter_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose label casts to an integer, label as that int."""
    return columns.keep_labeled(patient_records(spark, folder), features.PATIENT_LABEL)


FILTER_LABELED_SQL = f"""
SELECT * REPLACE ({_INT.format(c='diabetes')} AS diabetes) FROM patient_records
WHERE {_INT.format(c='diabetes')} IS NOT NULL
"""


def features_and_target(spark: SparkSession, folder: str) -> DataFrame:
    """diabetes first, then every other column but record_id."""
    return columns.features_and_target(patient_records(spark, folder), features.PATIENT_LABEL, (features.PATIENT_KEY,))


FEATURES_AND_TARGET_SQL = """
SELECT diabetes, gender, age, hypertension, heart_disease, smoking_history, bmi, HbA1c_level, blood_glucose_level
FROM patient_records
"""


def patient_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per label outcome: '0', '1', 'other' and 'unusable'."""
    lab = text_to_int(features.PATIENT_LABEL)
    outcome = (
        F.when(lab.isNull(), "unusable").when(lab == 0, "0").when(lab == 1, "1").otherwise("other")
    )
    return patient_records(spark, folder).groupBy(outcome.alias("label")).agg(F.count(F.lit(1)).alias("count"))


PATIENT_LABEL_COUNTS_SQL = f"""
SELECT CASE WHEN d IS NULL THEN 'unusable' WHEN d = 0 THEN '0' WHEN d = 1 THEN '1' ELSE 'other' END AS label,
       count(*) AS count
FROM (SELECT {_INT.format(c='diabetes')} AS d FROM patient_records) t GROUP BY 1
"""


def _measures(df: DataFrame) -> DataFrame:
    return df.select(*[text_to_double(c).alias(c) for c in MEASURES])


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each measure."""
    return quantiles.describe(_measures(patient_records(spark, folder)), MEASURES)


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT {_NUM.format(c=c)} AS v FROM patient_records) t"""
    for c in MEASURES
)


def approx_describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """As ``describe_columns`` with sketch quartiles."""
    return quantiles.describe(_measures(patient_records(spark, folder)), MEASURES, approximate=True)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's part, 'train' (about 70%) or 'test', by seeded hash."""
    return patient_records(spark, folder).select(
        "record_id", sampling.split_label("record_id", SEED, 0.7).alias("split")
    )


TRAIN_TEST_SPLIT_SQL = f"""
SELECT record_id,
       CASE WHEN CAST(concat('0x', substr(md5(concat('{SEED}:', CAST(record_id AS VARCHAR))), 1, 8)) AS BIGINT)
                 < {int(round(0.7 * (1 << 32)))} THEN 'train' ELSE 'test' END AS split
FROM patient_records
"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of HbA1c_level as a score for the diabetes label."""
    df = patient_records(spark, folder).select(
        text_to_int("diabetes").alias("diabetes"), text_to_double("HbA1c_level").alias("score")
    )
    return evaluation.roc_auc(df, "diabetes", "score")


ROC_AUC_SQL = f"""
WITH t AS (
  SELECT {_INT.format(c='diabetes')} AS y, {_NUM.format(c='HbA1c_level')} AS s FROM patient_records
), v AS (SELECT y, s FROM t WHERE y IN (0, 1) AND s IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg FROM v),
r AS (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS rk FROM v)
SELECT n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN
         (SELECT sum(rk) FROM r WHERE y = 1) - n_pos * (n_pos + 1) / 2.0 END / nullif(n_pos * n_neg, 0) AS auc
FROM c
"""


def string_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency indices of gender and smoking history."""
    out = features.string_index(patient_records(spark, folder), features.PATIENT_CATEGORIES)
    return out.select("record_id", "gender_index", "smoking_history_index")


def _index_sql(c: str) -> str:
    return f"""(SELECT v, row_number() OVER (ORDER BY n DESC, v) - 1 AS i FROM
      (SELECT {c} AS v, count(*) AS n FROM patient_records WHERE {c} IS NOT NULL GROUP BY 1))"""


STRING_INDEX_SQL = f"""
SELECT p.record_id,
       CAST(coalesce(g.i, (SELECT count(DISTINCT gender) FROM patient_records)) AS DOUBLE) AS gender_index,
       CAST(coalesce(s.i, (SELECT count(DISTINCT smoking_history) FROM patient_records)) AS DOUBLE) AS smoking_history_index
FROM patient_records p
LEFT JOIN {_index_sql('gender')} g ON p.gender = g.v
LEFT JOIN {_index_sql('smoking_history')} s ON p.smoking_history = s.v
"""


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot vectors (as arrays) of the category indices."""
    cats = features.PATIENT_CATEGORIES
    indexed = features.string_index(patient_records(spark, folder), cats)
    out = features.one_hot(indexed, cats, suffix="_vec")
    from pyspark.ml.functions import vector_to_array

    return out.select("record_id", *[vector_to_array(f"{c}_vec").alias(f"{c}_vec") for c in cats])


def encode_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Patient rows with gender and smoking history one-hot encoded."""
    out, _model = features.encode_categoricals(patient_records(spark, folder), features.PATIENT_CATEGORIES, as_arrays=True)
    return out


def prepare_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, labelled, zero-filled and encoded patient table."""
    out, _model = features.prepare_training_table(patient_records(spark, folder), as_arrays=True)
    return out


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """record_id, diabetes and the assembled feature vector as an array."""
    from pyspark.ml.functions import vector_to_array

    prepared, _ = features.prepare_training_table(patient_records(spark, folder))
    out = features.assemble_features(prepared)
    return out.select("record_id", "diabetes", vector_to_array("features").alias("features"))


def _fit(spark: SparkSession, folder: str):
    train, test = forest.split_training_table(patient_records(spark, folder), SEED)
    model = forest.fit_forest(train, seed=SEED)
    return model, train, test


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Train the forest on the training part, save it, and describe it."""
    model, train, _ = _fit(spark, folder)
    forest.save_model(model, new_work_dir(spark, "patient-forest"))
    auc = evaluation.roc_auc(forest.positive_score(model, train), features.PATIENT_LABEL, "_score")
    return auc.select(
        F.lit(model.getNumTrees).cast("int").alias("num_trees"),
        F.lit(model.numFeatures).cast("int").alias("num_features"),
        F.col("auc").alias("train_auc"),
    )


def forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Raw votes, probabilities and class for held-out records."""
    model, _, test = _fit(spark, folder)
    return forest.predictions(model, test)


def patient_diabetes_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare, split, train and report hold-out ROC AUC."""
    return forest.classify(patient_records(spark, folder), SEED)


def patient_risk_register(spark: SparkSession, folder: str) -> DataFrame:
    """The risk of diabetes of every patient record, unlabelled ones included,
    by a model trained on all labelled ones, saved and loaded again."""
    df = patient_records(spark, folder)
    path = new_work_dir(spark, "patient-risk-model")
    forest.fit_risk_model(df, SEED).write().save(path)
    return forest.risks(PipelineModel.load(path), df)


def patient_calibrated_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The risk of diabetes of every patient record as a rate, by forests that
    have not seen the record and a calibration, all saved and loaded again."""
    df = patient_records(spark, folder)
    if not calibration.has_label(df):
        nothing = F.lit(None).cast("double")
        return df.select(features.PATIENT_KEY, F.lit(None).cast("int").alias(features.PATIENT_LABEL), nothing.alias("probability"), nothing.alias("risk"))
    path = new_work_dir(spark, "patient-calibrated-risk")
    calibration.fit_calibrated(df, path, SEED)
    return calibration.calibrated_risks(df, path, SEED)
