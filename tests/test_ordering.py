"""Exact positions, running sums, shuffles and splits: brute-force checks on
small built tables with a hot group, ties and nulls, and independence from
partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.evaluation import running_errors
from ledgerlens.operators.ordering import POS, SIZE, running_counts, running_sums, with_positions
from ledgerlens.operators.quantiles import box_stats, exact_quantiles, histogram, iqr_fences, iqr_filter
from ledgerlens.operators.sampling import shuffle_rows, train_test_split


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        v = None if i % 97 == 0 else float(rnd.randint(0, 200))  # many ties
        rows.append((i, g, v))
    return rows


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_positions_are_exact_under_skew(spark, parts):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(parts)
    got = with_positions(df, [F.col("v").asc_nulls_first(), F.col("id").asc()], ["g"], num_partitions=parts + 2).collect()
    by_group = {}
    for i, g, v in rows:
        by_group.setdefault(g, []).append((v is not None, v if v is not None else 0.0, i))
    want = {}
    for g, items in by_group.items():
        for pos, (_, _, i) in enumerate(sorted(items)):
            want[i] = (pos, len(items))
    assert len(got) == len(rows)
    for r in got:
        assert (r[POS], r[SIZE]) == want[r["id"]]


def _interp(vals, p):
    vals = sorted(vals)
    h = p * (len(vals) - 1)
    lo, hi = int(h // 1), -int(-h // 1)
    return vals[lo] + (h - lo) * (vals[hi] - vals[lo])


def test_exact_quantiles_and_box_stats_brute_force(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    q = {r["g"]: r for r in exact_quantiles(df, "v", (0.25, 0.5, 0.75), ["g"]).collect()}
    groups = {}
    for _, g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(q) == set(groups)
    for g, vs in groups.items():
        assert q[g]["n"] == len(vs)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert q[g][name] == pytest.approx(_interp(vs, p))
    ex = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 5, 6, 7, 13, 14)], "v double").withColumn("g", F.lit("x"))
    b = box_stats(ex, "g", "v").first()
    assert (b["q1"], b["median"], b["q3"], b["whisker_low"], b["whisker_high"], b["n_outliers"]) == (3, 5, 7, 1, 13, 1)
    f = iqr_fences(ex, "v").first()
    assert (f["lo"], f["hi"]) == (-3, 13)
    assert sorted(r["v"] for r in iqr_filter(ex, "v").collect()) == [1, 2, 3, 4, 5, 6, 7, 13]
    f2 = iqr_fences(spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "v double"), "v").first()
    assert (f2["q1"], f2["q3"]) == (1.75, 5.25)
    empty = iqr_fences(spark.createDataFrame([(None,)], "v double"), "v").first()
    assert empty["q1"] is None and empty["lo"] is None


def test_histogram_example(spark):
    ex = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 5, 6, 7, 13, 14)], "v double")
    h = sorted(histogram(ex, "v", 4).collect())
    assert [r["count"] for r in h] == [4, 3, 0, 2]
    assert [r["lo"] for r in h] == [1, 4.25, 7.5, 10.75] and h[-1]["hi"] == 14
    const = histogram(spark.createDataFrame([(5.0,), (5.0,)], "v double"), "v", 2).collect()
    assert sorted((r["lo"], r["hi"], r["count"]) for r in const) == [(4.5, 5.0, 0), (5.0, 5.5, 2)]


@pytest.mark.parametrize("parts", [1, 7])
def test_running_sums_and_errors(spark, parts):
    rnd = random.Random(3)
    rows = [(i // 2 * 2, float(rnd.randint(1, 9))) for i in range(2000)]  # adjacent equal keys
    df = spark.createDataFrame(rows, "k long, x double").repartition(parts)
    got = running_sums(df, "k", [F.col("k").asc()], {"s": F.col("x")}, count_col="c", rows_per_range=150).collect()
    totals = {}
    acc = 0.0
    for k, x in sorted(rows):
        acc += x
        totals[k] = acc
    assert sorted(r["c"] for r in got) == list(range(1, 2001))
    # Rows tied on the key may be summed in any order among themselves, so
    # compare the running sum at the last row of each key.
    last = {}
    for r in got:
        if r["c"] > last.get(r["k"], (0, 0))[0]:
            last[r["k"]] = (r["c"], r["s"])
    assert all(last[k][1] == pytest.approx(v) for k, v in totals.items())
    ex = spark.createDataFrame([(1, 10.0, 9.0), (2, 20.0, 23.0), (3, 30.0, 30.0), (4, 40.0, 36.0), (5, None, 1.0), (6, 50.0, 52.0)],
                               "seq long, t double, p double")
    e = sorted(running_errors(ex, "seq", "t", "p").collect())
    assert [r["n"] for r in e] == [1, 2, 3, 4, 5]
    assert [round(r["mse"], 4) for r in e] == [1, 5, 3.3333, 6.5, 6]
    assert [round(r["mae"], 4) for r in e] == [1, 2, 1.3333, 2, 2]


def test_shuffle_rows_properties(spark):
    rows = [(i % 50, f"v{i % 7}") for i in range(500)]  # many repeated rows
    a = spark.createDataFrame(rows, "k long, s string").repartition(1)
    b = spark.createDataFrame(rows, "k long, s string").repartition(9)
    sa = shuffle_rows(a, 42).collect()
    sb = shuffle_rows(b, 42).collect()
    assert sorted(r["seq"] for r in sa) == list(range(500))
    assert [tuple(r) for r in sorted(sa)] == [tuple(r) for r in sorted(sb)]
    assert sorted((r["k"], r["s"]) for r in sa) == sorted(rows)
    other = [tuple(r) for r in sorted(shuffle_rows(a, 7).collect())]
    assert other != [tuple(r) for r in sorted(sa)]


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(5000)], "id long, x long")
    tr, te = train_test_split(df.repartition(5), "id", 42)
    tr2, _ = train_test_split(df.repartition(2), "id", 42)
    t, s = {r[0] for r in tr.collect()}, {r[0] for r in te.collect()}
    assert not t & s and len(t | s) == 5000
    assert abs(len(t) / 5000 - 0.7) < 0.02
    assert t == {r[0] for r in tr2.collect()}


def test_exact_quantiles_survive_a_poor_sketch(spark, monkeypatch):
    """With a deliberately coarse sketch the brackets miss their targets; the
    widened bands must still give exact quantiles."""
    from ledgerlens.operators import quantiles

    monkeypatch.setattr(quantiles, "BRACKET_ACCURACY", 10)
    monkeypatch.setattr(quantiles, "BRACKET_WIDTH", 0)
    rows = _skewed_rows(1500, seed=11)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    q = {r["g"]: r for r in quantiles.exact_quantiles(df, "v", (0.25, 0.5, 0.75), ["g"]).collect()}
    groups = {}
    for _, g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert q[g][name] == pytest.approx(_interp(vs, p))
    whole = quantiles.exact_quantiles(df, "v", (0.1, 0.9)).first()
    allv = [v for _, _, v in rows if v is not None]
    assert whole["q10"] == pytest.approx(_interp(allv, 0.1)) and whole["q90"] == pytest.approx(_interp(allv, 0.9))


def test_a_value_in_half_the_rows_is_counted_before_ranking(spark, monkeypatch):
    """However often a value occurs, ranking sees it once per group."""
    from ledgerlens.operators import quantiles

    ranked = []

    def watch(counts, *args):
        ranked.append(counts.count())
        return running_counts(counts, *args)

    monkeypatch.setattr(quantiles, "running_counts", watch)
    df = spark.range(40_000, numPartitions=8).selectExpr("if(id % 2 = 0, 7.0D, id / 10) AS v")
    q = exact_quantiles(df, "v").first()
    values = [7.0 if i % 2 == 0 else i / 10 for i in range(40_000)]
    assert [q["q25"], q["q50"], q["q75"]] == [pytest.approx(_interp(values, p)) for p in (0.25, 0.5, 0.75)]
    assert max(ranked) < 200
