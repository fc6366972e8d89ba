"""Jobs over the cleaned topic, the check of the raw topic against the export,
the sales forecast and the patient risk register."""

from __future__ import annotations

import datetime
import json
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import data_dir, odd_dir
from ledgerlens.models import features, forest, regressor
from ledgerlens.operators.evaluation import roc_auc
from ledgerlens.plans import feed_jobs, order_forecast, patient_jobs
from ledgerlens.sources.json_codec import object_fields
from ledgerlens.sources.tables import order_lines, patient_records
from ledgerlens.streaming import stages
from ledgerlens.streaming.topics import MESSAGE_SCHEMA, FolderTopic


def _record(value):
    try:
        record = json.loads(value or "")
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def test_clean_topic_errors_follow_partition_and_offset(spark):
    feed = pd.read_parquet(os.path.join(odd_dir(), "order_clean_feed.parquet")).sort_values(["partition", "offset"])
    want, squares, sizes, days = {}, 0.0, 0.0, {}
    for m in feed.itertuples(index=False):
        record = _record(m.value)
        if record is None or record.get("sales") is None:
            continue
        prediction = 1000 + math.fmod(record.get("postal_code") or 0, 500)
        error = record["sales"] - prediction
        squares, sizes = squares + error * error, sizes + abs(error)
        n = len(want) + 1
        want[m.partition, m.offset] = (record.get("row_id"), n, squares / n, sizes / n)
        days.setdefault(m.timestamp.date(), []).append(error)
    got = {(r["partition"], r["offset"]): r for r in feed_jobs.clean_topic_scoring(spark, odd_dir()).collect()}
    assert set(got) == set(want)
    for place, (row_id, n, mse, mae) in want.items():
        r = got[place]
        assert (r["row_id"], r["n"]) == (row_id, n)
        assert r["mse"] == pytest.approx(mse) and r["mae"] == pytest.approx(mae)
    daily = {r["day"]: r for r in feed_jobs.clean_topic_daily_errors(spark, odd_dir()).collect()}
    assert set(daily) == set(days)
    for day, errors in days.items():
        assert daily[day]["n"] == len(errors)
        assert daily[day]["mse"] == pytest.approx(sum(e * e for e in errors) / len(errors))
        assert daily[day]["mae"] == pytest.approx(sum(abs(e) for e in errors) / len(errors))


def _message(partition, offset, value):
    return ("orders.raw", partition, offset, "1", value, datetime.datetime(2026, 2, 3))


def test_history_orders_messages_over_partitions_and_batches(spark):
    """Messages made up for the test, the later partition arriving first."""
    topic = tempfile.mkdtemp(prefix="topic-")
    batches = [[(1, 0, 5.0), (1, 1, 7.0)], [(0, 0, 1.0), (1, 2, 9.0)], [(0, 1, 3.0)]]
    folders = stages.StageFolders(tempfile.mkdtemp(prefix="history-"))
    for batch in batches:
        rows = [_message(p, o, json.dumps({"Sales": s})) for p, o, s in batch]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        stages.run_history_stage(spark, FolderTopic(topic), folders)
    history = stages.read_history(spark, folders).orderBy("n").collect()
    assert [(r["partition"], r["offset"], r["n"]) for r in history] == [(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 1, 4), (1, 2, 5)]
    assert history[1]["mae"] == pytest.approx(998.0) and history[4]["mae"] == pytest.approx(995.0)


def test_monitor_takes_up_where_it_stopped(spark):
    """Messages made up for the test; one of them is cut off."""
    topic, work = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="monitor-")
    runs = []
    for rows in ([_message(0, 0, '{"Sales": 1000}'), _message(0, 1, '{"Sales')], [_message(0, 2, '{"Sales": 1010}')], []):
        if rows:
            spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
        runs.append(feed_jobs.monitor_orders(spark, FolderTopic(topic), work))
    assert [tuple(r.first()) for r in runs] == [(2, 1, 1, 0.0, 0.0), (1, 0, 2, 50.0, 5.0), (0, 0, 2, 50.0, 5.0)]
    assert stages.read_clean(spark, stages.StageFolders(work)).count() == 2


def test_numbers_keep_their_spelling(spark):
    """JSON texts made up for the test."""
    cases = {
        '{"a": 1.50, "b": 12345678.9, "c": -2E+3}': {"a": "1.50", "b": "12345678.9", "c": "-2E+3"},
        '{"a": "x\\": 1.50,", "b": "7"}': {"a": 'x": 1.50,', "b": "7"},
        '{"a": null, "b": true, "c": 7}': {"a": None, "b": "true", "c": "7"},
        '{"a": [1, 2], "b": {"c": 3}}': {"a": "[1,2]", "b": '{"c":3}'},
        '{"a": 1, "a": 2.0}': {"a": "2.0"},
        "{}": {},
        '{"a": 01}': None, '{"a": 1.2.3}': None, '{"a": 1} 2': None, '{"a": 1': None, "5": None, "": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string").select("text", object_fields(F.col("text")).alias("fields"))
    assert {r["text"]: r["fields"] for r in df.collect()} == cases


def test_reconciliation_counts_missing_repeated_and_altered_messages(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    lines = order_lines(spark, odd_dir()).dropDuplicates(["row_id"]).orderBy("row_id").limit(4).collect()
    df = spark.createDataFrame([*lines, lines[0]], order_lines(spark, odd_dir()).schema)
    df.write.parquet(f"{folder}/order_lines.parquet")
    ids = [r["row_id"] for r in lines]
    altered = df.where(F.col("row_id") == ids[1]).withColumn("sales", F.coalesce("sales", F.lit(0.0)) + 1)
    unknown = df.where(F.col("row_id") == ids[2]).withColumn("row_id", F.lit(-1).cast("long"))
    sent = df.where(F.col("row_id").isin(ids[:2])).unionByName(altered).unionByName(unknown)
    messages = feed_jobs.replay_messages(sent, 1).select(
        F.lit("orders.raw").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"), "key", "value")
    messages.write.parquet(f"{folder}/order_feed.parquet")
    got = {r[0]: tuple(r)[1:] for r in feed_jobs.order_feed_reconciliation(spark, folder).collect()}
    assert got == {-1: (0, 1, 1), ids[0]: (2, 2, 0), ids[1]: (1, 2, 1), ids[2]: (1, 0, 0), ids[3]: (1, 0, 0)}


def test_forecast_beats_the_mean_and_ignores_later_sales(spark):
    lines = order_lines(spark, data_dir())
    folder = tempfile.mkdtemp(prefix="forecast-")
    predicted = order_forecast.forecast_holdout(lines, order_forecast.CUTOFF, f"{folder}/a")
    errors = spark.read.parquet(f"{folder}/a/errors").first()
    assert errors["n"] == predicted.count() and predicted.where("order_date < '2018-01-01'").count() == 0
    later = F.col("order_date").endswith("2018")
    mean = lines.where(~later).agg(F.avg("sales")).first()[0]
    assert errors["mse"] < predicted.agg(F.avg((F.col("sales") - mean) ** 2)).first()[0]
    changed = lines.withColumn("sales", F.when(later, F.col("sales") * 3 + 1).otherwise(F.col("sales")))
    again = order_forecast.forecast_holdout(changed, order_forecast.CUTOFF, f"{folder}/b")
    assert predicted.join(again.select("row_id", F.col("prediction").alias("p")), "row_id").where("abs(prediction - p) > 1e-6").count() == 0


def test_no_training_task_holds_too_many_rows(spark, monkeypatch):
    monkeypatch.setattr(features, "TASK_ROWS", 100, raising=False)
    monkeypatch.setattr(regressor.Pipeline, "fit", lambda self, rows: rows)
    lines = order_lines(spark, data_dir()).where("sales IS NOT NULL").limit(1000).coalesce(1)
    rows = regressor.fit_forecast(lines)
    assert rows.count() == 1000 and rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 200


def test_risk_register_covers_every_record(spark):
    patients = patient_records(spark, data_dir())
    got = patient_jobs.patient_risk_register(spark, data_dir())
    assert got.count() == patients.count() and got.where("probability NOT BETWEEN 0 AND 1 OR probability IS NULL").count() == 0
    assert roc_auc(got, "diabetes", "probability").first()["auc"] >= 0.85
    model = forest.fit_risk_model(patients)
    path = tempfile.mkdtemp(prefix="risk-") + "/model"
    model.write().save(path)
    before, after = forest.risks(model, patients), forest.risks(PipelineModel.load(path), patients)
    assert before.exceptAll(after).count() == 0
