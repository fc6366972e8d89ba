"""Outlier and profile jobs against SQL, plus the approximate variants
against their error bounds."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, odd_dir, rows_of_duckdb
from ledgerlens.plans import order_outliers as q

CASES = [
    (q.iqr_fences, q.IQR_FENCES_SQL),
    (q.iqr_filter, q.IQR_FILTER_SQL),
    (q.box_stats, q.BOX_STATS_SQL),
    (q.box_stats_after_filter, q.BOX_STATS_AFTER_FILTER_SQL),
    (q.box_stats_by_state, q.BOX_STATS_BY_STATE_SQL),
    (q.outlier_removal_summary, q.OUTLIER_REMOVAL_SUMMARY_SQL),
    (q.histogram, q.HISTOGRAM_SQL),
    (q.distinct_per_column, q.DISTINCT_PER_COLUMN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, folder), folder, sql)


def test_approx_distinct_within_bounds(spark):
    folder = odd_dir()
    exact = dict(rows_of_duckdb(folder, q.DISTINCT_PER_COLUMN_SQL))
    got = dict((r["column"], r["n_distinct"]) for r in q.approx_distinct_per_column(spark, folder).collect())
    assert set(got) == set(exact)
    for c, n in exact.items():
        if n <= 100:
            assert got[c] == n, c
        else:
            assert abs(got[c] - n) <= 0.1 * n, c
    city = rows_of_duckdb(folder, "SELECT count(DISTINCT city) FROM order_lines")[0][0]
    assert q.approx_count_distinct(spark, folder).first()["n"] == city


def _ranks_within(values, v, p, tol):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    n = len(values)
    return below - tol * n <= p * n <= at_most + tol * n


def test_approx_fences_and_box_stats_ranks(spark):
    folder = odd_dir()
    vals = [r[0] for r in rows_of_duckdb(folder, "SELECT sales FROM order_lines WHERE sales IS NOT NULL")]
    f = q.approx_iqr_fences(spark, folder).first()
    assert f["q1"] in vals and f["q3"] in vals
    assert _ranks_within(vals, f["q1"], 0.25, 0.01) and _ranks_within(vals, f["q3"], 0.75, 0.01)
    assert f["lo"] == pytest.approx(f["q1"] - 1.5 * (f["q3"] - f["q1"]))
    by_cat = {}
    for c, s in rows_of_duckdb(folder, "SELECT category, sales FROM order_lines WHERE sales IS NOT NULL AND category IS NOT NULL"):
        by_cat.setdefault(c, []).append(s)
    for r in q.approx_box_stats(spark, folder).collect():
        vs = sorted(by_cat[r["category"]])
        assert r["n"] == len(vs)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _ranks_within(vs, r[name], p, 0.01)
        lo = r["q1"] - 1.5 * (r["q3"] - r["q1"])
        hi = r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert r["n_outliers"] == sum(1 for v in vs if v < lo or v > hi)
        assert r["whisker_low"] == min(min(v for v in vs if v >= lo), r["q1"])
