"""Quantiles, IQR fences, outlier filtering, box-plot figures, histograms and
column summaries.

Exact quantiles are linearly interpolated between order statistics at
position p(n-1). A sketch brackets each target position in a narrow band of
values; only the distinct values of the bands are ranked exactly
(``ordering.running_counts``), so neither a group nor the table is ever
buffered in one task (Spark's ``percentile`` keeps every value of a group in
one aggregation buffer) and no pass shuffles the whole column. Approximate variants use ``percentile_approx``
sketches, which merge map-side and return values that occur in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import new_work_dir
from ledgerlens.operators.ordering import UPTO, running_counts

QUARTILES = (0.25, 0.5, 0.75)
APPROX_ACCURACY = 10_000


def _qname(p: float) -> str:
    return f"q{round(p * 100):02d}"


# Relative accuracy of the sketches that bracket exact quantiles, and the
# half-width of each bracket in multiples of the sketch's rank error.
BRACKET_ACCURACY = 10_000
BRACKET_WIDTH = 4
# Ends of a band that holds every value.
WHOLE_GROUP = (("_low", float("-inf")), ("_high", float("nan")))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float] = QUARTILES,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Interpolated quantiles of the non-null values of ``value_col``.

    Returns ``group_by`` columns, ``n`` and one column per probability named
    ``q25``, ``q50``, ... With groups, groups without values give no row;
    without groups there is always one row (quantiles null when n is 0).

    A mergeable sketch per group brackets each target position in a narrow band
    of values. One partially aggregated pass then counts the rows of every
    value inside a band and of each gap between bands, and the running counts
    tell which value holds the position. Small groups are counted whole. A large
    one whose bands miss a position is counted again with all its values, so the
    result is always exact."""
    values = df.where(F.col(value_col).isNotNull()).select(*group_by, F.col(value_col).cast("double").alias("_v"))
    eps = BRACKET_WIDTH / BRACKET_ACCURACY
    fractions = [f for p in probs for f in (max(0.0, p - eps), min(1.0, p + eps))]
    sketch = F.percentile_approx("_v", fractions, BRACKET_ACCURACY)
    # In a small group a band would be narrower than one rank, so all its values
    # are counted. NaN sorts above every number.
    small = F.col("n") <= BRACKET_ACCURACY
    edges = [
        F.when(small, F.lit(end)).otherwise(F.col("_edges")[2 * i + at]).alias(f"{side}{i}")
        for i in range(len(probs)) for at, (side, end) in enumerate(WHOLE_GROUP)
    ]
    # Sketches depend on merge order, so every later step reads one copy.
    bands = _stored(values.groupBy(*group_by).agg(F.count("_v").alias("n"), sketch.alias("_edges")).select(*group_by, "n", *edges))
    while True:
        found = _stored(_quantiles_in_bands(values, bands, probs, group_by))
        if found.where("_missed").isEmpty():
            return found.drop("_missed")
        edges = [
            F.when(F.col("_missed"), F.lit(end)).otherwise(F.col(f"{side}{i}")).alias(f"{side}{i}")
            for i in range(len(probs)) for side, end in WHOLE_GROUP
        ]
        bands = _stored(_join_groups(bands, found.select(*group_by, "_missed"), group_by).select(*group_by, "n", *edges))


def _quantiles_in_bands(values: DataFrame, bands: DataFrame, probs: Sequence[float], groups: Sequence[str]) -> DataFrame:
    """Quantiles per group, and whether one of them lies outside the bands."""
    v = F.col("_v")
    inside, below = F.lit(False), [F.lit(float("-inf"))]
    for i in range(len(probs)):
        inside = inside | v.between(F.col(f"_low{i}"), F.col(f"_high{i}"))
        below.append(F.when(F.col(f"_high{i}") < v, F.col(f"_high{i}")))
    # Values between bands count together, right after the band below them.
    placed = _join_groups(values, bands, groups).select(
        *groups, "n", F.when(inside, v).otherwise(F.greatest(*below)).alias("_at"), (~inside).alias("_gap")
    )
    counts = placed.groupBy(*groups, "n", "_at", "_gap").agg(F.count(F.lit(1)).alias("_rows"))
    upto = running_counts(counts, "_rows", ["_at", "_gap"], groups)
    aggs, quantiles, missed = [F.max("n").alias("n")], [], F.lit(False)
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("n") - 1)
        for side, position in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            here = (position < F.col(UPTO)) & (position >= F.col(UPTO) - F.col("_rows"))
            aggs.append(F.max(F.when(here, F.struct("_gap", "_at"))).alias(f"_{side}{i}"))
            missed = missed | F.col(f"_{side}{i}._gap")
        lo, hi = F.col(f"_lo{i}._at"), F.col(f"_hi{i}._at")
        quantiles.append(F.when(lo == hi, lo).otherwise(lo + (h - F.floor(h)) * (hi - lo)).alias(_qname(p)))
    return upto.groupBy(*groups).agg(*aggs).select(
        *groups, F.coalesce("n", F.lit(0)).cast("long").alias("n"), *quantiles, F.coalesce(missed, F.lit(False)).alias("_missed")
    )


def _stored(per_group: DataFrame) -> DataFrame:
    """Write a table with one row per group and read it back: Spark then knows
    its size and broadcasts it by itself when it is small."""
    spark = per_group.sparkSession
    path = new_work_dir(spark, "quantiles")
    per_group.write.parquet(path)
    return spark.read.schema(per_group.schema).parquet(path)


def _join_groups(rows: DataFrame, per_group: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add the columns of ``per_group``, nulls matching nulls. Without groups it
    has exactly one row, which is broadcast."""
    if not groups:
        return rows.crossJoin(F.broadcast(per_group))
    renamed = per_group.withColumnsRenamed({g: f"_k_{g}" for g in groups})
    cond = [rows[g].eqNullSafe(renamed[f"_k_{g}"]) for g in groups]
    return rows.join(renamed, cond).drop(*[f"_k_{g}" for g in groups])


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float] = QUARTILES,
    group_by: Sequence[str] = (),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """As ``exact_quantiles`` but from mergeable sketches: each quantile is a
    value of the column whose rank is within n/accuracy of p*n."""
    v = F.col(value_col).cast("double")
    base = df.where(F.col(value_col).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.percentile_approx(v, list(probs), accuracy).alias("_qs")]
    # Without groups a global aggregate: exactly one row, even with no values.
    agg = base.groupBy(*group_by).agg(*aggs) if group_by else base.agg(*aggs)
    return agg.select(*group_by, "n", *[F.col("_qs")[i].alias(_qname(p)) for i, p in enumerate(probs)])


def fences_from_quartiles(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def iqr_fences(df: DataFrame, value_col: str, approximate: bool = False) -> DataFrame:
    """One row: q1, q3, iqr, lo and hi (fences 1.5 IQR beyond the quartiles);
    all null when the column has no values."""
    qf = approx_quantiles if approximate else exact_quantiles
    q = qf(df, value_col, (0.25, 0.75))
    lo, hi = fences_from_quartiles(F.col("q25"), F.col("q75"))
    return q.select(
        F.col("q25").alias("q1"), F.col("q75").alias("q3"), (F.col("q75") - F.col("q25")).alias("iqr"),
        lo.alias("lo"), hi.alias("hi"),
    )


def fence_values(df: DataFrame, value_col: str, approximate: bool = False) -> tuple[float | None, float | None]:
    """The table-wide (lo, hi) fences as two numbers (None when the column
    has no values)."""
    row = iqr_fences(df, value_col, approximate).select("lo", "hi").first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def iqr_filter(df: DataFrame, value_col: str, fences: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Rows whose value lies within the table-wide fences, both ends
    inclusive; null values drop out.

    The fences are computed once (two numbers) and applied as literals, so
    the filter reaches the Parquet scan and every later pass over the kept
    rows is a plain pruned scan instead of a recomputation of the quartiles."""
    lo, hi = fences if fences is not None else fence_values(df, value_col)
    if lo is None or hi is None:
        return df.where(F.lit(False))
    return df.where(F.col(value_col).between(F.lit(lo), F.lit(hi)))


def box_stats(df: DataFrame, group_col: str, value_col: str, approximate: bool = False) -> DataFrame:
    """Box-plot figures per non-null group: n, q1, median, q3, whiskers and
    outlier count against the group's own 1.5 IQR fences.

    whisker_low is the smallest value at or above the lower fence but not
    above q1; whisker_high the largest at or below the upper fence but not
    below q3."""
    base = df.where(F.col(group_col).isNotNull() & F.col(value_col).isNotNull()).select(
        group_col, F.col(value_col).cast("double").alias("_v")
    )
    qf = approx_quantiles if approximate else exact_quantiles
    q = qf(base, "_v", QUARTILES, [group_col]).select(
        group_col, "n", F.col("q25").alias("q1"), F.col("q50").alias("median"), F.col("q75").alias("q3")
    )
    lo, hi = fences_from_quartiles(F.col("q1"), F.col("q3"))
    # One row per group joined back to the values (broadcast by adaptive
    # execution when small); the quartile table is computed once.
    joined = base.join(q.withColumn("_lo", lo).withColumn("_hi", hi), group_col)
    tails = joined.groupBy(group_col, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("_wl"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("_wh"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("n_outliers"),
    )
    return tails.select(
        group_col, "n", "q1", "median", "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def histogram(df: DataFrame, value_col: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max of the non-null
    values (min - 0.5 and max + 0.5 when they are equal). Bin i covers
    [lo_i, hi_i); the last bin also holds the maximum. Empty bins are kept;
    no rows when there are no values.

    The range is one aggregation pass (two numbers); binning is then a
    partially aggregated group-by on the bin number."""
    spark = df.sparkSession
    vals = df.select(F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    rng = vals.agg(F.min("_v").alias("mn"), F.max("_v").alias("mx")).first()
    if rng is None or rng["mn"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, count bigint")
    a, b = rng["mn"], rng["mx"]
    if a == b:
        a, b = a - 0.5, b + 0.5
    lo_lit, hi_lit = F.lit(a), F.lit(b)

    def edge(i: Column) -> Column:
        return F.when(i >= bins, hi_lit).otherwise(lo_lit + i * (hi_lit - lo_lit) / bins)

    guess = F.least(F.floor((F.col("_v") - lo_lit) / (hi_lit - lo_lit) * bins), F.lit(bins - 1)).cast("int")
    g = F.col("_g")
    # Settle values that rounding put one bin off their edges.
    fixed = F.when(F.col("_v") < edge(g), g - 1).when((g < bins - 1) & (F.col("_v") >= edge(g + 1)), g + 1).otherwise(g)
    counts = vals.withColumn("_g", guess).select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    grid = grid.select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"))
    return grid.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def describe_long(long: DataFrame, group_col: str, value_col: str, groups: Sequence[str] | None = None,
                  approximate: bool = False) -> DataFrame:
    """Per group of a long (group, value) table: count, mean, std (sample,
    null below two values), min, q25, q50, q75 and max of the non-null
    values. ``groups`` lists groups to report even without values (all null,
    count 0), in that order."""
    vals = long.where(F.col(value_col).isNotNull()).select(group_col, F.col(value_col).cast("double").alias("value"))
    moments = vals.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    qf = approx_quantiles if approximate else exact_quantiles
    qs = qf(vals, "value", QUARTILES, [group_col]).drop("n")
    if groups is not None:
        names = long.sparkSession.createDataFrame([(g, i) for i, g in enumerate(groups)], f"{group_col} string, _i int")
        out = names.join(moments, group_col, "left").join(qs, group_col, "left")
    else:
        out = moments.join(qs, group_col, "left").withColumn("_i", F.lit(0))
    return out.orderBy("_i").select(
        F.col(group_col).alias("column"), F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max",
    )


def describe(df: DataFrame, cols: Sequence[str], approximate: bool = False) -> DataFrame:
    """One row per column: count, mean, std (sample), min, q25, q50, q75 and
    max of its non-null values, all null when count is 0.

    Columns are unpivoted to (column, value) so one distributed pass serves
    every column; quantiles are exact unless ``approximate``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]))
    long = df.select(pairs.alias("p")).select("p.column", "p.value")
    return describe_long(long, "column", "value", list(cols), approximate)
