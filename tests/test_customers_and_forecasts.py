"""Retention, rules, state forecasts and calibrated risks against brute force."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same_rows, data_dir, odd_dir
from ledgerlens.models import features
from ledgerlens.operators.evaluation import roc_auc
from ledgerlens.plans import customer_jobs, patient_jobs
from ledgerlens.plans.order_forecast import state_forecast, state_sales_forecast


def test_retention_matches_sql(spark):
    for folder in (odd_dir(), data_dir()):
        assert_same_rows(customer_jobs.customer_cohort_retention(spark, folder), folder, customer_jobs.CUSTOMER_COHORT_RETENTION_SQL)


def rules_by_hand(orders, one_in):
    counts = defaultdict(int)
    for items in orders:
        for size in range(1, len(items) + 1):
            for some in combinations(sorted(items), size):
                counts[some] += 1
    rules = {}
    for items, n in counts.items():
        if len(items) > 1 and n * one_in >= len(orders):
            for last in items:
                first = tuple(i for i in items if i != last)
                confidence = n / counts[first]
                rules[first, last] = n, confidence, confidence / (counts[(last,)] / len(orders))
    return rules


def test_rules_match_brute_force(spark):
    rows = [("1", "A"), ("1", "B"), ("2", "A"), ("2", "B"), ("2", "B"), ("3", "A"), ("4", "C"), (None, "C"), ("5", None)]
    small = spark.createDataFrame(rows, "order_id string, sub_category string")
    lines = pd.read_parquet(os.path.join(odd_dir(), "order_lines.parquet")).dropna(subset=["order_id", "sub_category"])
    lines = lines[lines["order_id"].map(lambda o: hash(o) and int(re.sub(r"\D", "", o)) % 3 == 0)]
    large = spark.createDataFrame(lines[["order_id", "sub_category"]])
    for df, one_in in ((small, 1000), (large, 50)):
        orders = [set(g) for _, g in df.dropna().toPandas().groupby("order_id")["sub_category"] if len(set(g)) < 12]
        if df is large:
            kept = df.dropna().toPandas().groupby("order_id")["sub_category"].nunique()
            df = df.where(df["order_id"].isin(kept[kept < 12].index.tolist()))
        got = {(tuple(r.antecedent), r.consequent): r[2:] for r in customer_jobs.bought_together(df, support_one_in=one_in).collect()}
        want = rules_by_hand(orders, one_in)
        assert got.keys() == want.keys() and len(got) > 1
        for key in want:
            assert got[key] == pytest.approx(want[key]), key
    assert customer_jobs.bought_together(small.limit(0)).count() == 0


def test_forecast_matches_least_squares(spark):
    lines = pd.read_parquet(os.path.join(odd_dir(), "order_lines.parquet")).drop_duplicates("row_id").dropna(subset=["state", "order_date"])
    lines = lines[lines["order_date"].str.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}")]
    lines["month"] = pd.to_datetime(lines["order_date"], format="%d/%m/%Y", errors="coerce").dt.to_period("M")
    lines = lines.dropna(subset=["month"])
    months = pd.period_range(lines["month"].min(), lines["month"].max(), freq="M")
    later = pd.period_range(months[-1] + 1, periods=12, freq="M")
    design = lambda ms, start: np.array([[start + i, *(m.month == k for k in range(1, 13))] for i, m in enumerate(ms)], float)
    got = {(r.state, r.order_month): r.forecast for r in state_sales_forecast(spark, odd_dir()).collect()}
    totals = lines.groupby(["state", "month"])["sales"].sum().unstack().reindex(columns=months).fillna(0)
    assert len(got) == 12 * len(totals)
    for state, history in totals.iterrows():
        fitted = np.linalg.lstsq(design(months, 0), history.to_numpy(), rcond=None)[0]
        want = design(later, len(months)) @ fitted
        assert [got[state, str(m)] for m in later] == pytest.approx(want, rel=1e-6, abs=1e-5)


def test_short_histories_have_no_forecast(spark):
    rows = [(i, f"1/{i}/2017", "S", 1.0 * i) for i in range(1, 13)]
    schema = "row_id long, order_date string, state string, sales double"
    assert state_forecast(spark.createDataFrame(rows, schema)).count() == 0
    assert state_forecast(spark.createDataFrame([], schema)).count() == 0
    rows.append((13, "1/1/2018", "S", 13.0))
    found = state_forecast(spark.createDataFrame(rows, schema)).orderBy("order_month").collect()
    assert [r.forecast for r in found] == pytest.approx(range(14, 26))


def test_calibrated_risk_is_a_rate(spark):
    found = patient_jobs.patient_calibrated_risk(spark, data_dir()).toPandas()
    assert len(found) == spark.read.parquet(os.path.join(data_dir(), "patient_records.parquet")).count()
    known = found.dropna(subset=[features.PATIENT_LABEL]).sort_values("probability")
    assert (known["risk"].diff().dropna() >= 0).all()
    blocks = known.groupby("risk")[features.PATIENT_LABEL].mean()
    assert blocks.to_numpy() == pytest.approx(blocks.index.to_numpy())
    # Whatever lies between two labelled records has a risk between theirs.
    every = found.sort_values(["probability", "risk"])
    assert (every["risk"].diff().dropna() >= -1e-12).all()
    auc = roc_auc(spark.createDataFrame(known[[features.PATIENT_LABEL, "probability"]]), features.PATIENT_LABEL, "probability").first()
    assert auc["auc"] >= 0.85
    error = lambda column: ((known[column] - known[features.PATIENT_LABEL]) ** 2).mean()
    assert error("risk") < error("probability")


def test_no_labels_give_no_risk(spark, tmp_path):
    path = os.path.join(odd_dir(), "patient_records.parquet")
    spark.read.parquet(path).limit(5).selectExpr("* except (diabetes)", "'n/a' AS diabetes").write.parquet(f"{tmp_path}/patient_records.parquet")
    rows = patient_jobs.patient_calibrated_risk(spark, str(tmp_path)).collect()
    assert len(rows) == 5 and {tuple(r[1:]) for r in rows} == {(None, None, None)}
