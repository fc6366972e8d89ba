"""Figures on the cleaned topic against plain loops, whatever the micro-batches,
and the table of order lines kept from the raw topic."""

from __future__ import annotations

import datetime
import json
import math
import os
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from conftest import odd_dir
from ledgerlens.config import new_work_dir
from ledgerlens.plans import clean_topic_jobs as jobs
from ledgerlens.plans import feed_jobs
from ledgerlens.sources.json_codec import object_fields
from ledgerlens.streaming import drift, stages
from ledgerlens.streaming.topics import MESSAGE_SCHEMA, FolderTopic


def _messages():
    """The cleaned topic in order, with the decoded object or None."""
    feed = pd.read_parquet(os.path.join(odd_dir(), "order_clean_feed.parquet")).sort_values(["partition", "offset"])
    rows = []
    for r in feed.itertuples(index=False):
        try:
            value = json.loads(r.value) if r.value else None
        except ValueError:
            value = None
        rows.append((r.partition, r.offset, r.timestamp.to_pydatetime(), value if isinstance(value, dict) else None))
    return rows


def _error(value):
    code = value.get("postal_code")
    return 1000 + math.fmod(code or 0.0, 500) - value["sales"]


MESSAGES = _messages()
SCORED = [m for m in MESSAGES if m[3] and m[3].get("sales") is not None]


def _means(errors):
    n = len(errors)
    return (sum(e * e for e in errors) / n, sum(map(abs, errors)) / n) if n else (None, None)


def _same(got, want):
    assert got.keys() == want.keys()
    missing = lambda values: [math.nan if v is None else v for v in values]
    for key, values in want.items():
        assert missing(got[key]) == pytest.approx(missing(values), rel=1e-6, abs=1e-6, nan_ok=True), key


def test_errors_per_hour_match_a_loop(spark):
    hours, late, highest = defaultdict(list), defaultdict(int), {}
    for partition, _, at, value in MESSAGES:
        key = at.date(), at.hour
        if value and value.get("sales") is not None:
            if at < highest.get(partition, at) - datetime.timedelta(hours=1):
                late[key] += 1
            else:
                hours[key].append(_error(value))
        highest[partition] = max(at, highest.get(partition, at))
    want = {k: (len(hours[k]), *_means(hours[k]), late[k]) for k in hours.keys() | late.keys()}
    assert any(late.values())
    rows = jobs.clean_topic_windowed_errors(spark, odd_dir()).collect()
    _same({(r.day, r.hour): (r.n, r.mse, r.mae, r.n_late) for r in rows}, want)


def test_drift_matches_a_loop(spark):
    want, state = {}, {}
    for partition, offset, _, value in SCORED:
        n, square, total, risen = state.get(partition, (0, 0.0, 0.0, 0.0))
        e = _error(value)
        n, square, total = n + 1, square + e * e, total + abs(e)
        risen = max(0.0, risen + abs(e) - 1.1 * total / n)
        state[partition] = n, square, total, risen
        want[partition, offset] = n, square / n, total / n, risen, risen > 50 * total / n
    rows = jobs.clean_topic_drift_alarm(spark, odd_dir()).collect()
    _same({(r.partition, r.offset): r[2:] for r in rows}, want)


def test_alarm_goes_off(spark):
    rows = [(0, i, 0.0, float(1 + 1000 * (i > 500))) for i in range(700)] + [(1, 0, 0.0, 1.0), (1, 1, 0.0, 1.0), (1, 2, 0.0, 4.0)]
    found = drift.drift(spark.createDataFrame(rows, "partition long, offset long, sales double, prediction double").repartition(5)).collect()
    assert [round(r.drift, 6) for r in sorted(found) if r.partition == 1] == [0, 0, 1.8]
    assert any(r.alarm for r in found) and not any(r.alarm for r in found if r.offset <= 500)


def test_drilldown_counts_each_line_once(spark):
    latest = {}
    for partition, offset, at, value in SCORED:
        if value.get("row_id") is not None:
            latest[value["row_id"]] = max(latest.get(value["row_id"], (at, -1, -1, 0)), (at, partition, offset, _error(value)))
    lines = pd.read_parquet(os.path.join(odd_dir(), "order_lines.parquet")).drop_duplicates("row_id").set_index("row_id")
    errors = defaultdict(list)
    for row_id, (*_, e) in latest.items():
        for d in jobs.DIMENSIONS:
            value = lines.at[row_id, d] if row_id in lines.index else None
            errors[d, None if pd.isna(value) else value].append(e)
    want = {k: (len(v), *_means(v), sum(v) / len(v)) for k, v in errors.items()}
    rows = jobs.clean_topic_error_drilldown(spark, odd_dir()).collect()
    _same({(r.dimension, r.value): r[2:] for r in rows}, want)


def test_learning_goes_on_after_a_restart(spark):
    topic, work = new_work_dir(spark, "topic"), new_work_dir(spark, "learning")
    feed = spark.read.parquet(os.path.join(odd_dir(), "order_clean_feed.parquet"))
    for part in ("offset % 3 = 1", "offset % 3 <> 1"):
        feed.where(part).repartition(3).write.mode("append").parquet(topic)
        rows = jobs.learn_from_topic(spark, FolderTopic(topic, name="orders.clean", max_files_per_batch=1), work).collect()
    days = defaultdict(list)
    for _, _, at, value in SCORED:
        days[at.date()].append((value.get("row_id") or 0, value.get("postal_code") or 0, value["sales"]))
    want, known = {}, np.zeros((0, 3))
    for day in sorted(days):
        new, errors = np.array(days[day], float), (None, None)
        if len(known):
            centre = known.mean(axis=0)
            slopes = np.linalg.lstsq((known - centre)[:, :2], (known - centre)[:, 2], rcond=None)[0]
            errors = _means(list((new - centre)[:, :2] @ slopes - (new - centre)[:, 2]))
        want[day] = len(known), len(new), *errors
        known = np.concatenate((known, new))
    _same({r.day: r[1:] for r in rows}, want)
    assert spark.read.parquet(f"{work}/models").select("read").distinct().count() == 2


def test_each_record_carries_the_errors_so_far_also_after_a_restart(spark):
    topic, work = new_work_dir(spark, "topic"), new_work_dir(spark, "live")
    feed = spark.read.parquet(os.path.join(odd_dir(), "order_clean_feed.parquet"))
    for part in ("offset % 3 = 1", "offset % 3 <> 1"):
        feed.where(part).repartition(3).write.mode("append").parquet(topic)
        rows = jobs.follow_clean_topic(spark, FolderTopic(topic, name="orders.clean", max_files_per_batch=1), work).collect()
        if "<>" not in part:
            before = {(r.partition, r.offset): r for r in rows}
    errors = {(partition, offset): _error(value) for partition, offset, _, value in SCORED}
    assert sorted((r.partition, r.offset) for r in rows) == sorted(errors)
    assert 0 < len(before) < len(rows)
    # What has left the stream stays as it was.
    assert all(before.get((r.partition, r.offset), r) == r for r in rows)
    so_far = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.partition, r.n)):
        so_far[r.partition].append(errors[r.partition, r.offset])
        assert r.n == len(so_far[r.partition])
        assert (r.mse, r.mae) == pytest.approx(_means(so_far[r.partition]))


def test_equally_good_functions_give_the_mean():
    sums = lambda rows: ([Fraction(sum(c)) for c in zip(*rows)], [[Fraction(sum(a * b for a, b in zip(c, d))) for d in zip(*rows)] for c in zip(*rows)])
    assert drift.least_squares(3, *sums([(1, 2, 5), (2, 4, 6), (3, 6, 10)])) == [7.0, 0.0, 0.0]
    rows = [(1, 0, 3), (0, 1, 4), (2, 5, 16), (7, 1, 11)]
    design = np.array([(1, *r[:2]) for r in rows])
    assert drift.least_squares(4, *sums(rows)) == pytest.approx(np.linalg.lstsq(design, [r[2] for r in rows], rcond=None)[0])


def _line(number, **fields):
    return json.dumps({"Row ID": number, "Sales": 5.0} | {k.replace("_", " "): v for k, v in fields.items()})


def test_order_table_keeps_the_latest_version(spark):
    """Made-up messages: versions out of order, wrong types and broken text."""
    at = lambda hour: datetime.datetime(2026, 2, 3, hour)
    first = [(0, 0, _line(1, City="old"), at(5)), (0, 1, json.dumps(_line(2.0, Sales="7", City=9)), at(5)), (0, 2, '{"Row ID": 3', at(5)), (1, 0, _line(1, City="late"), at(4))]
    second = [(1, 1, _line(1, CITY="new"), at(5)), (1, 2, _line(None), at(5)), (1, 3, _line(4, Postal_Code=1e4, Extra=[1]), at(5))]
    topic, work = new_work_dir(spark, "topic"), new_work_dir(spark, "order-table")
    for part in (first, second):
        rows = [("orders.raw", p, o, "1", v, t) for p, o, v, t in part]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(2).write.mode("append").parquet(topic)
        table = feed_jobs.update_order_table(spark, FolderTopic(topic, name="orders.raw", max_files_per_batch=1), work)
    found = {r.row_id: (r.city, r.sales, r.postal_code, r.partition, r.offset) for r in table.collect()}
    assert found == {1: ("new", 5.0, None, 1, 1), 2: (None, None, None, 0, 1), 4: (None, 5.0, 10000.0, 1, 3)}
    assert [r.value for r in stages.read_versions(spark, stages.StageFolders(work), "quarantine").collect()] == ['{"Row ID": 3']


def test_numbers_stay_as_written_at_any_depth(spark):
    text = '{"a": 1.50, "b": {"c": 2.50, "s": "3.50", "l": [-0.10, 1e2]}, "d": 3.50, "e": "4.50", "f": [1.0]}'
    fields = spark.createDataFrame([(text,)], "t string").select(object_fields("t")).first()[0]
    assert fields == {"a": "1.50", "b": '{"c":2.50,"s":"3.50","l":[-0.10,1e2]}', "d": "3.50", "e": "4.50", "f": "[1.0]"}
