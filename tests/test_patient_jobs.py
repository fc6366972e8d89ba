"""Patient jobs: SQL comparisons where the result is fixed, laws otherwise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, odd_dir, rows_of_duckdb
from ledgerlens.operators.evaluation import roc_auc
from ledgerlens.plans import patient_jobs as q

CASES = [
    (q.cast_integers, q.CAST_INTEGERS_SQL),
    (q.cast_floats, q.CAST_FLOATS_SQL),
    (q.fill_nulls, q.FILL_NULLS_SQL),
    (q.filter_labeled, q.FILTER_LABELED_SQL),
    (q.features_and_target, q.FEATURES_AND_TARGET_SQL),
    (q.patient_label_counts, q.PATIENT_LABEL_COUNTS_SQL),
    (q.describe_columns, q.DESCRIBE_COLUMNS_SQL),
    (q.train_test_split, q.TRAIN_TEST_SPLIT_SQL),
    (q.roc_auc, q.ROC_AUC_SQL),
    (q.string_index, q.STRING_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, folder), folder, sql)


def test_casts_on_edge_text(spark):
    from ledgerlens.functions.numbers import text_to_float, text_to_int

    vals = ["54.9", "-0.9", "1e2", "5.40e+01", " 7 ", "NaN", "3000000000", "unknown", "", None, "1d", "Infinity"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(text_to_int("s")).collect()]
    assert got == [54, 0, 100, 54, 7, None, None, None, None, None, None, None]
    fl = [r[0] for r in df.select(text_to_float("s")).collect()]
    assert fl[0] == pytest.approx(54.9) and fl[5] is None and fl[11] is None


def test_auc_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    r = roc_auc(df, "y", "s").first()
    assert (r["n_pos"], r["n_neg"], r["auc"]) == (2, 2, 0.875)
    empty = roc_auc(df.where("y = 1"), "y", "s").first()
    assert empty["auc"] is None and empty["n_neg"] == 0


def test_one_hot_lengths_and_null_zeros(spark):
    folder = odd_dir()
    k = {c: rows_of_duckdb(folder, f"SELECT count(DISTINCT {c}) FROM patient_records")[0][0]
         for c in ("gender", "smoking_history")}
    idx = {r["record_id"]: r for r in q.string_index(spark, folder).collect()}
    for r in q.one_hot(spark, folder).collect():
        for c in ("gender", "smoking_history"):
            vec = r[f"{c}_vec"]
            assert len(vec) == k[c]
            i = int(idx[r["record_id"]][f"{c}_index"])
            assert vec == [1.0 if j == i else 0.0 for j in range(k[c])]


def test_encode_and_prepare_shapes(spark):
    folder = odd_dir()
    enc = q.encode_categoricals(spark, folder)
    assert enc.columns[-2:] == ["gender_encoded", "smoking_history_encoded"]
    assert "gender" not in enc.columns and "gender_index" not in enc.columns
    prep = q.prepare_training_table(spark, folder)
    assert prep.columns == ["record_id", "age", "hypertension", "heart_disease", "bmi", "HbA1c_level",
                            "blood_glucose_level", "diabetes", "gender_encoded", "smoking_history_encoded"]
    labels = {r[0] for r in prep.select("diabetes").distinct().collect()}
    assert labels <= {0, 1}
    assert prep.where(F.col("bmi").isNull() | F.col("age").isNull()).count() == 0
    feats = q.assemble_features(spark, folder)
    lengths = {r[0] for r in feats.select(F.size("features")).distinct().collect()}
    assert len(lengths) == 1


def test_split_share_and_disjoint(spark):
    folder = data_dir("sf0.01")
    df = q.train_test_split(spark, folder)
    n = df.count()
    assert df.select("record_id").distinct().count() == n
    share = df.where("split = 'train'").count() / n
    assert abs(share - 0.7) <= 0.02


def test_forest_and_classifier(spark):
    folder = data_dir("sf0.01")
    fit = q.forest_fit(spark, folder).first()
    assert fit["num_trees"] == 20 and fit["train_auc"] >= 0.85
    pred = q.forest_predict(spark, folder)
    for r in pred.limit(200).collect():
        assert abs(sum(r["probability"]) - 1) < 1e-9
        assert abs(sum(r["raw"]) - 20) < 1e-6
        assert r["prediction"] == (1.0 if r["probability"][1] > r["probability"][0] else 0.0)
    res = q.patient_diabetes_classifier(spark, folder).first()
    kept = rows_of_duckdb(folder, "SELECT count(*) FROM patient_records WHERE TRY_CAST(trunc(TRY_CAST(trim(diabetes) AS DOUBLE)) AS INTEGER) IN (0, 1)")[0][0]
    assert res["n_train"] + res["n_test"] == kept
    assert abs(res["n_train"] / kept - 0.7) <= 0.02
    assert res["roc_auc"] >= 0.85


def test_approx_describe_ranks(spark):
    folder = odd_dir()
    exact = {r["column"]: r for r in q.describe_columns(spark, folder).collect()}
    for r in q.approx_describe_columns(spark, folder).collect():
        e = exact[r["column"]]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        assert r["mean"] == pytest.approx(e["mean"]) and r["std"] == pytest.approx(e["std"])
        col = r["column"]
        sql = f"SELECT {q._NUM.format(c=col)} FROM patient_records"
        vals = sorted(v for (v,) in rows_of_duckdb(folder, sql) if v is not None)
        n = len(vals)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            below = sum(1 for v in vals if v < r[name])
            at_most = sum(1 for v in vals if v <= r[name])
            assert below - 0.01 * n <= p * n <= at_most + 0.01 * n, (col, name)
