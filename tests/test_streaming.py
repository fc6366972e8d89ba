"""Stream stages over the raw order topic: results against a plain-Python
decoding of the same messages, independence from micro-batch sizes, and
resumption after a stop."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pandas as pd
import pytest

from conftest import data_dir, odd_dir
from ledgerlens.plans import feed_jobs
from ledgerlens.streaming import stages
from ledgerlens.streaming.topics import FolderTopic

DENY = {
    "ship_mode", "segment", "country", "city", "state", "region", "category", "sub-category", "product_name",
    "order_id", "order_date", "ship_date", "customer_id", "product_id", "customer_name", "unnamed:_0", "unnamed:_0.1",
}


def _decode(value):
    """Reference decoding in plain Python: a JSON string holding an object,
    or a plain object; anything else is malformed (None)."""
    if value is None or value.strip() == "":
        return None
    try:
        v = json.loads(value)
    except ValueError:
        return None
    if isinstance(v, str):
        try:
            v = json.loads(v)
        except ValueError:
            return None
    if not isinstance(v, dict):
        return None
    return {k.lower().replace(" ", "_"): x for k, x in v.items()}


def _expected(folder):
    feed = pd.read_parquet(os.path.join(folder, "order_feed.parquet"))
    feed = feed[feed["topic"] == "orders.raw"].sort_values(["partition", "offset"])
    clean, bad = [], []
    for r in feed.itertuples(index=False):
        f = _decode(r.value)
        if f is None:
            bad.append((r.partition, r.offset))
            continue
        clean.append((r.partition, r.offset, f))
    return clean, bad


def _brute_metrics(clean):
    n, sq, ab = 0, 0.0, 0.0
    hist = []
    for p, o, f in clean:
        s = f.get("sales")
        if s is None:
            continue
        pc = f.get("postal_code")
        pred = 1000 + math.fmod(float(pc), 500) if pc is not None else 1000.0
        e = float(s) - pred
        n += 1
        sq += e * e
        ab += abs(e)
        hist.append((p, o, n, sq / n, ab / n))
    return hist


@pytest.fixture(scope="module")
def odd_expected():
    return _expected(odd_dir())


def test_clean_and_quarantine_partition_the_topic(spark, odd_expected):
    clean, bad = odd_expected
    got_clean = feed_jobs.feed_clean_stage(spark, odd_dir()).collect()
    got_bad = feed_jobs.feed_malformed_messages(spark, odd_dir()).collect()
    assert sorted((r["partition"], r["offset"]) for r in got_clean) == [(p, o) for p, o, _ in clean]
    assert sorted((r["partition"], r["offset"]) for r in got_bad) == bad
    by_pos = {(p, o): f for p, o, f in clean}
    for r in got_clean:
        f = by_pos[(r["partition"], r["offset"])]
        assert r["row_id"] == f.get("row_id")
        assert r["sales"] == (None if f.get("sales") is None else pytest.approx(float(f["sales"])))
        extra = {k for k in f if k not in DENY and k not in ("row_id", "postal_code", "sales")}
        assert set(r["extra"] or {}) == extra


def test_metrics_and_history_match_brute_force(spark, odd_expected):
    hist = _brute_metrics(odd_expected[0])
    mon = feed_jobs.order_stream_monitor(spark, odd_dir()).first()
    assert mon["n"] == len(hist)
    assert mon["mse"] == pytest.approx(hist[-1][3], rel=1e-12)
    assert mon["mae"] == pytest.approx(hist[-1][4], rel=1e-12)
    got = sorted(feed_jobs.metric_history(spark, odd_dir()).collect(), key=lambda r: r["n"])
    assert [r["n"] for r in got] == list(range(1, len(hist) + 1))
    for g, w in zip(got, hist):
        assert (g["partition"], g["offset"]) == (w[0], w[1])
        assert g["mse"] == pytest.approx(w[3], rel=1e-9) and g["mae"] == pytest.approx(w[4], rel=1e-9)
    latest = feed_jobs.latest_metrics(spark, odd_dir()).first()
    assert latest["mse"] == round(hist[-1][3], 2) and latest["n"] == len(hist)


def _split_feed(spark, folder, parts):
    """Copy the raw topic into a new folder as several files, one per range
    of offsets, so a file stream sees several micro-batches."""
    feed = spark.read.parquet(os.path.join(folder, "order_feed.parquet"))
    out = tempfile.mkdtemp(prefix="feed-parts-")
    n = feed.count()
    step = n // parts + 1
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"part{i}")
        feed.where(f"offset >= {i * step} AND offset < {(i + 1) * step}").coalesce(1).write.parquet(p)
        paths.append(p)
    return out, paths


def _install(paths, topic_dir, upto):
    import shutil

    os.makedirs(topic_dir, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                dst = os.path.join(topic_dir, f"batch{i}-{name}")
                if not os.path.exists(dst):
                    shutil.copy(os.path.join(p, name), dst)


def test_restart_resumes_without_recount(spark, odd_expected):
    hist = _brute_metrics(odd_expected[0])
    _, paths = _split_feed(spark, odd_dir(), 4)
    topic_dir = tempfile.mkdtemp(prefix="feed-topic-")
    source = FolderTopic(path=topic_dir, name="orders.raw", max_files_per_batch=1)
    folders = stages.StageFolders(tempfile.mkdtemp(prefix="feed-work-"))
    _install(paths, topic_dir, 2)
    stages.run_metrics_stage(spark, source, folders)
    stages.run_history_stage(spark, source, folders)
    stages.run_clean_stage(spark, source, folders)
    first = stages.read_metrics(spark, folders).orderBy("batch_id").collect()
    assert len(first) == 2
    _install(paths, topic_dir, 4)
    stages.run_metrics_stage(spark, source, folders)
    stages.run_history_stage(spark, source, folders)
    stages.run_clean_stage(spark, source, folders)
    series = stages.read_metrics(spark, folders).orderBy("batch_id").collect()
    assert len(series) == 4 and [r["n"] for r in series] == sorted(r["n"] for r in series)
    assert series[-1]["n"] == len(hist)
    assert series[-1]["mse"] == pytest.approx(hist[-1][3], rel=1e-12)
    h = stages.read_history(spark, folders).orderBy("n").collect()
    assert [r["n"] for r in h] == list(range(1, len(hist) + 1))
    assert h[-1]["mae"] == pytest.approx(hist[-1][4], rel=1e-9)
    clean = stages.read_clean(spark, folders).count()
    bad = stages.read_quarantine(spark, folders).count()
    assert clean + bad == spark.read.parquet(os.path.join(odd_dir(), "order_feed.parquet")).count()


def test_topic_source_and_sink_exactly_once(spark):
    folder = data_dir("sf0.01")
    src = feed_jobs.topic_source(spark, folder)
    feed = spark.read.parquet(os.path.join(folder, "order_feed.parquet"))
    assert src.count() == feed.count()
    assert src.select("partition", "offset").distinct().count() == feed.count()
    sink = feed_jobs.topic_sink(spark, folder)
    lines = spark.read.parquet(os.path.join(folder, "order_lines.parquet"))
    assert sink.count() == lines.count()
    assert sink.where("key <> '1'").count() == 0


def test_scores_and_saved_model(spark):
    folder = odd_dir()
    scored = feed_jobs.stream_score(spark, folder).collect()
    for r in scored[:200]:
        assert r["prediction"] >= 1000 and r["prediction"] < 1500
    reg = feed_jobs.regressor_train_save(spark, folder)
    rows = reg.collect()
    ids = [r["row_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert all(math.isfinite(r["prediction"]) for r in rows)
    mean = sum(r["sales"] for r in rows) / len(rows)
    mse = sum((r["sales"] - r["prediction"]) ** 2 for r in rows) / len(rows)
    base = sum((r["sales"] - mean) ** 2 for r in rows) / len(rows)
    assert mse <= base
    saved = feed_jobs.stream_score_saved_model(spark, folder).collect()
    assert all(r["sales"] is not None for r in saved)


def test_clean_messages_topic(spark):
    folders = stages.StageFolders(tempfile.mkdtemp(prefix="feed-msgs-"))
    stages.run_clean_stage(spark, feed_jobs.raw_topic(odd_dir()), folders)
    msgs = stages.read_clean_messages(spark, folders).collect()
    clean = {(r["partition"], r["offset"]): r for r in stages.read_clean(spark, folders).collect()}
    assert len(msgs) == len(clean)
    for m in msgs[:300]:
        obj = json.loads(m["value"])
        c = clean[(m["partition"], m["offset"])]
        assert m["key"] == "1" and obj["row_id"] == c["row_id"] and obj["sales"] == c["sales"]
        assert set(obj) == {"row_id", "postal_code", "sales", "extra"}


def test_retried_batch_leaves_no_duplicates(spark):
    from ledgerlens.streaming import metrics

    folder = os.path.join(tempfile.mkdtemp(prefix="batches-"), "t")
    rows = spark.createDataFrame([(0, 1, 1.0), (0, 2, 2.0)], "partition int, offset bigint, x double")
    metrics.write_batch(rows, folder, 0)
    metrics.write_batch(rows.limit(1), folder, 1)
    metrics.write_batch(rows.limit(1), folder, 1)  # the same micro-batch, retried
    got = metrics.read_batches(spark, folder, "partition int, offset bigint, x double").collect()
    assert sorted((r["batch_id"], r["offset"]) for r in got) == [(0, 1), (0, 2), (1, 1)]


def test_kafka_source_starts_at_earliest():
    from ledgerlens.streaming.topics import KafkaTopic, kafka_source_options

    opts = kafka_source_options(KafkaTopic("orders.raw", {"kafka.bootstrap.servers": "broker:9092"}))
    assert opts["subscribe"] == "orders.raw" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092" and opts["failOnDataLoss"] == "true"


def test_metrics_message_per_batch(spark):
    rows = feed_jobs.stream_metrics_per_batch(spark, odd_dir()).collect()
    assert rows
    for r in rows:
        msg = json.loads(r["message"])
        assert msg["n"] == r["n"] and msg["MSE"] == pytest.approx(r["mse"]) and msg["MAE"] == pytest.approx(r["mae"])


def test_scored_history_with_saved_model(spark):
    h = sorted(feed_jobs.stream_scored_history(spark, odd_dir()).collect(), key=lambda r: r["n"])
    scored = {(r["partition"], r["offset"]): (r["sales"], r["prediction"])
              for r in feed_jobs.stream_score_saved_model(spark, odd_dir()).collect()}
    assert [r["n"] for r in h] == list(range(1, len(scored) + 1))
    sq = sum((s - p) ** 2 for s, p in scored.values())
    assert h[-1]["mse"] == pytest.approx(sq / len(scored), rel=1e-6)


def test_messages_unchanged_under_another_time_zone(spark):
    folder = odd_dir()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = feed_jobs.topic_source(spark, folder)
        table = spark.read.parquet(os.path.join(folder, "order_feed.parquet")).select(*got.columns)
        assert got.exceptAll(table).count() == 0 and table.exceptAll(got).count() == 0
        bad = feed_jobs.feed_malformed_messages(spark, folder)
        joined = bad.join(table, ["partition", "offset"]).where(
            (bad["timestamp"] != table["timestamp"]) | ~bad["value"].eqNullSafe(table["value"]))
        assert joined.count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
