"""Small hand-built inputs for the report, summary and encoding operators,
with their expected values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_day_first
from ledgerlens.models import features
from ledgerlens.operators import encoding, quantiles, reports


def test_day_first_dates(spark):
    df = spark.createDataFrame([("3/4/2017",), ("03/04/2017",), ("31/02/2017",), ("2016-07-14",), ("TBD",), ("",), (None,), ("1/13/2018",)], "d string")
    got = [r[0] for r in df.select(parse_day_first("d")).collect()]
    assert [str(x) if x else None for x in got] == ["2017-04-03", "2017-04-03", None, None, None, None, None, None]


def test_pivot_keeps_absent_cells_null(spark):
    rows = [("05/01/2017", "A", 1.0), ("06/01/2017", "A", 2.0), ("01/03/2017", "B", 5.0), ("02/03/2017", None, 9.0),
            ("07/03/2017", "B", None)]
    df = spark.createDataFrame(rows, "order_date string, category string, sales double")
    got = {r["order_month"]: (r["A"], r["B"]) for r in reports.period_category_pivot(df, "order_date", "category", "sales", ["A", "B"]).collect()}
    assert got == {"2017-01": (3.0, None), "2017-03": (None, 5.0)}
    monthly = {(r[0], r[1]): r[2] for r in reports.sales_by_period(df, "order_date", "category", "sales").collect()}
    assert monthly == {("2017-01", "A"): 3.0, ("2017-03", "B"): 5.0}


def test_top_k_share_example(spark):
    df = spark.createDataFrame([("A", 50.0), ("B", 30.0), ("C", 30.0), (None, 99.0)], "state string, sales double")
    got = [(r["rank"], r["state"], r["share_pct"]) for r in reports.top_k_share(df, "state", "sales", 2).orderBy("rank").collect()]
    assert got == [(1, "A", 62.5), (2, "B", 37.5)]
    counts = {r["category"]: (r["count"], r["rank"]) for r in reports.value_counts(
        spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), (" c",)], "category string"), "category").collect()}
    assert counts == {"c": (2, 1), " c": (1, 2), "a": (1, 3), "b": (1, 4)}


def test_describe_example(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 13, 14]
    df = spark.createDataFrame([(float(v), None) for v in vals], "x double, y double")
    rows = {r["column"]: r for r in quantiles.describe(df, ["x", "y"]).collect()}
    x = rows["x"]
    assert x["count"] == 9 and round(x["mean"], 4) == 6.1111 and round(x["std"], 4) == 4.5947
    assert (x["min"], x["q25"], x["q50"], x["q75"], x["max"]) == (1, 3, 5, 7, 14)
    assert rows["y"]["count"] == 0 and rows["y"]["mean"] is None and rows["y"]["q50"] is None
    single = quantiles.describe(spark.createDataFrame([(2.0,)], "z double"), ["z"]).first()
    assert single["std"] is None and single["q25"] == 2.0


def test_string_index_and_one_hot_example(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "c"), (5, None)], "id int, k string")
    idx = features.string_index(df, ["k"])
    got = {r["id"]: r["k_index"] for r in idx.collect()}
    assert got == {1: 2.0, 2: 1.0, 3: 0.0, 4: 0.0, 5: 3.0}
    from pyspark.ml.functions import vector_to_array

    vec = features.one_hot(idx, ["k"], "_vec").select("id", vector_to_array("k_vec").alias("v"))
    got = {r["id"]: r["v"] for r in vec.collect()}
    assert got[3] == [1.0, 0.0, 0.0] and got[2] == [0.0, 1.0, 0.0] and got[1] == [0.0, 0.0, 1.0] and got[5] == [0.0, 0.0, 0.0]


def test_dummy_encode_example(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3), (None, 4)], "k string, n int")
    out = encoding.dummy_encode(df)
    assert out.columns == ["n", "k_b", "k_c"]
    got = {r["n"]: (r["k_b"], r["k_c"]) for r in out.collect()}
    assert got == {1: (1, 0), 2: (0, 0), 3: (0, 1), 4: (0, 0)}
    cased = spark.createDataFrame([("A",), ("B",), ("b",)], "k string")
    assert encoding.dummy_encode(cased).columns == ["k_B", "k_b_2"]


def test_table_shape_and_counts(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("y", None)], "c string, v int")
    assert tuple(reports.table_shape(df).first()) == (3, 2)
    assert reports.count_distinct(df, "c").first()["n"] == 2
    per = {r["column"]: r["n_distinct"] for r in reports.distinct_per_column(df).collect()}
    assert per == {"c": 2, "v": 1}
    assert reports.approx_count_distinct(df, "c").first()["n"] == 2
    assert reports.head_rows(df.withColumn("i", F.monotonically_increasing_id()), "i", 2).count() == 2
