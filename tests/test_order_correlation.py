"""Dummy encoding and correlation against brute-force pandas results on the
same rows (pairwise-complete Pearson, NaN for constant columns)."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from conftest import data_dir, odd_dir, rows_of_duckdb
from ledgerlens.operators.correlation import correlation_matrix
from ledgerlens.operators.encoding import dummy_columns
from ledgerlens.plans import order_correlation as q
from ledgerlens.plans.order_outliers import IQR_FILTER_SQL
from ledgerlens.sources.tables import order_lines


@pytest.mark.parametrize("folder", [odd_dir()], ids=["odd"])
def test_dummy_levels_match_distinct_values(spark, folder):
    """One column per level but the first, holding as many ones as the level
    has rows. A level that differs from an earlier one only in case has a number
    behind its name, so no two names are equal when case is ignored."""
    enc = q.dummy_encode(spark, folder)
    assert len({c.lower() for c in enc.columns}) == len(enc.columns)
    ones = enc.toPandas().sum()
    for c in q.TEXT_COLUMNS:
        counts = rows_of_duckdb(folder, f"SELECT {c}, count(*) FROM ({IQR_FILTER_SQL}) WHERE {c} IS NOT NULL GROUP BY 1")
        levels = sorted(counts, key=lambda r: r[0].encode())[1:]
        names = [x for x in enc.columns if x.startswith(c + "_")]
        assert len(names) == len(levels), c
        earlier = set()
        for name, (level, count) in zip(names, levels):
            plain = f"{c}_{level}"
            assert name.rstrip("0123456789") == plain + "_" if plain.lower() in earlier else name == plain
            assert ones[name] == count, name
            earlier.add(plain.lower())
    assert enc.count() == rows_of_duckdb(folder, f"SELECT count(*) FROM ({IQR_FILTER_SQL})")[0][0]


def _pandas_corr(pdf: pd.DataFrame) -> dict:
    c = pdf.astype(float).corr(method="pearson", min_periods=2)
    return {(a, b): c.loc[a, b] for a in c.index for b in c.columns}


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_correlation_matches_pandas(spark, folder):
    enc = q.dummy_encode(spark, folder)
    pdf = enc.toPandas()
    # The matrix names a dummy by its column and level alone.
    pdf.columns = dummy_columns(q.correlation_input(order_lines(spark, folder)), q.TEXT_COLUMNS)[1]
    want = _pandas_corr(pdf)
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in q.correlation_matrix(spark, folder).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        if w is None or (isinstance(w, float) and math.isnan(w)):
            assert g is None, key
        else:
            assert g is not None and abs(g - w) < 1e-9, (key, g, w)
            assert got[(key[1], key[0])] == pytest.approx(g, abs=1e-12)


def test_correlation_edge_example(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 5.0), (2.0, 4.0, 2.0, 5.0), (3.0, 6.0, 1.0, 5.0)], "x double, y double, z double, c double")
    got = {(r[0], r[1]): r[2] for r in correlation_matrix(df).collect()}
    assert got[("x", "y")] == pytest.approx(1.0) and got[("x", "z")] == pytest.approx(-1.0)
    assert all(got[(a, "c")] is None and got[("c", a)] is None for a in "xyzc")
    pos = {(r[0], r[1]): r[2] for r in q.correlation.positive_only(correlation_matrix(df)).collect()}
    assert pos[("x", "z")] is None and pos[("x", "x")] == 1.0


def test_correlation_nulls_pairwise(spark):
    rows = [(1.0, 1.0), (2.0, None), (3.0, 2.0), (4.0, 4.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    got = {(r[0], r[1]): r[2] for r in correlation_matrix(df).collect()}
    pdf = pd.DataFrame(rows, columns=["x", "y"]).astype(float)
    assert got[("x", "y")] == pytest.approx(pdf.corr().loc["x", "y"])


def test_text_columns_equal_their_dummies(spark):
    """Nulls, a number without values, a text column with one value, an empty
    string and names that differ only in case."""
    rows = [("a", "x", 1.0, None), ("b", "x", 2.0, None), (None, None, 4.0, None), ("", "x", None, None), ("B", "x", 3.0, None), ("b", "x", 9.0, None)]
    df = spark.createDataFrame(rows, "t string, one string, v double, none double")
    got = {(r[0], r[1]): r[2] for r in correlation_matrix(df, ["t", "one"]).collect()}
    dummies = pd.DataFrame({f"t_{v}": [float(r[0] == v) for r in rows] for v in ("B", "a", "b")})
    want = _pandas_corr(dummies.assign(v=[r[2] for r in rows], none=float("nan")))
    assert got.keys() == want.keys()
    assert all(g is None if math.isnan(want[k]) else g == pytest.approx(want[k]) for k, g in got.items())


@pytest.mark.parametrize("job,matrix", [
    (q.describe_correlations, q.correlation_matrix), (q.describe_positive_correlations, q.positive_correlations),
], ids=["all", "positive"])
def test_describe_correlations_matches_pandas(spark, job, matrix):
    cells = matrix(spark, odd_dir()).toPandas()
    want = cells.astype({"corr": float}).groupby("col_b")["corr"].describe()
    got = job(spark, odd_dir()).toPandas().set_index("column").astype(float)
    assert set(got.index) == set(want.index)
    for ours, theirs in zip(got.columns, want.columns, strict=True):
        assert got[ours].to_numpy() == pytest.approx(want.loc[got.index, theirs].to_numpy(), abs=1e-9, nan_ok=True), ours
