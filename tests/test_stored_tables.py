"""Stream jobs over tables stored as several files, and messages that only
look like JSON objects. The messages are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.config import new_work_dir
from ledgerlens.functions.names import normalize_key
from ledgerlens.plans import feed_jobs, order_reports
from ledgerlens.sources.json_codec import decode_fields


@pytest.fixture(scope="module")
def split_tables(spark):
    folder = new_work_dir(spark, "split-tables")
    for name in ("order_feed", "order_lines"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    feed_jobs.topic_source, feed_jobs.topic_sink, feed_jobs.feed_clean_stage, feed_jobs.feed_malformed_messages,
    feed_jobs.stream_score, feed_jobs.order_stream_monitor,
])
def test_one_file_or_several(spark, split_tables, job):
    one, several = job(spark, data_dir("sf0.001")), job(spark, split_tables)
    text = lambda df: sorted(df.select(F.to_json(F.struct("*"))).toPandas().iloc[:, 0])
    assert text(one) == text(several) and one.count() > 0


def test_only_whole_objects_decode(spark):
    cases = {
        '{"Sales": 1, "SALES": 2, "a b": null}': {"sales": "2", "a_b": None}, '"{\\"A\\": \\"x\\"}"': {"a": "x"},
        '{"a": 1} xyz': None, '{"a": 1}, {"b": 2}': None, '{"a": ': None, "[1]": None, "": None, "{}": {},
    }
    df = spark.createDataFrame([(c,) for c in cases], "value string")
    got = {r[0]: r[1] for r in df.select("value", decode_fields(F.col("value"), normalize_key)).collect()}
    assert got == cases


def test_yearly_pivot_adds_up_to_the_long_table(spark):
    from ledgerlens.operators.reports import period_category_pivot
    from ledgerlens.sources.tables import order_lines

    wide = period_category_pivot(order_lines(spark, data_dir()), "order_date", "category", "sales", ["Electronics"], "year")
    long = order_reports.yearly_sales_by_category(spark, data_dir()).where("category = 'Electronics'").collect()
    assert {r[0]: r[1] for r in wide.collect()} == {r[0]: r["total_sales"] for r in long}
