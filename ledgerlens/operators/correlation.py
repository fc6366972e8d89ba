"""Pearson correlation of every pair of columns, over the rows where both are
non-null (pairwise-complete).

Text columns enter as 0/1 columns, one per value but the smallest. They are
never built: a row has one item for each of its columns, and every batch of rows
adds up counts, sums and products for each pair of items that occur together.
What a 0/1 column does in all other rows follows from the totals, so neither
the row nor the plan grows with the number of values, and no list of values
leaves the executors.

A pair gets null when fewer than two rows have both values or either column
is constant on them (so the diagonal of a constant column is null too).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ship_by_value, work_root

ship_by_value(__name__)


def pair_sums(df: DataFrame, text: Sequence[int], means: Sequence[float]) -> DataFrame:
    """Figures for each pair of items that occur in one row of ``df``, whose
    columns are called ``c0``, ``c1`` and so on.

    An item is a column's number (``a``, ``b`` with a <= b) and its value
    (``a_level``, ``b_level``; empty for numbers). ``n`` is the number of rows,
    ``sa``, ``qa``, ``lo_a``, ``hi_a`` are sum, sum of squares and extremes of
    a's number less its mean (1 for text), and ``sab`` sums the products. Each
    batch of rows is added up where it lies; only the sums are merged."""
    count, text, means = len(df.columns), set(text), list(means)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = []
            for i in range(count):
                column = batch[f"c{i}"]
                if i in text:
                    columns.append((np.ones(len(batch)), *pd.factorize(column)))
                else:
                    number = column.to_numpy("float64", na_value=np.nan) - means[i]
                    columns.append((number, np.where(np.isnan(number), -1, 0), np.array([""], object)))
            sums = []
            for a, (x, a_code, a_levels) in enumerate(columns):
                for b, (y, b_code, b_levels) in enumerate(columns[a:], a):
                    both = np.flatnonzero((a_code >= 0) & (b_code >= 0))
                    found, at = np.unique(a_code[both] * len(b_levels) + b_code[both], return_inverse=True)
                    if len(found):
                        levels = {"a": a, "a_level": a_levels[found // len(b_levels)], "b": b, "b_level": b_levels[found % len(b_levels)]}
                        sums.append(pd.DataFrame(levels | item_sums(at, x[both], y[both])))
            if sums:
                yield pd.concat(sums, ignore_index=True)

    typed = df.select(*[F.col(f"c{i}").cast("string" if i in text else "double") for i in range(count)])
    totals = ("n", "sab", "sa", "qa", "sb", "qb")
    figures = ", ".join(f"{name} double" for name in (*totals[1:], "lo_a", "hi_a", "lo_b", "hi_b"))
    return typed.mapInPandas(add_up, f"a int, a_level string, b int, b_level string, n long, {figures}").groupBy("a", "a_level", "b", "b_level").agg(
        *[F.sum(name).alias(name) for name in totals], *[f(name).alias(name) for f, name in ((F.min, "lo_a"), (F.max, "hi_a"), (F.min, "lo_b"), (F.max, "hi_b"))]
    )


def item_sums(at: np.ndarray, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """The figures of ``pair_sums`` for the rows of each pair, numbered ``at``."""
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    x, y = x[order], y[order]
    added = {"n": np.ones(len(x), np.int64), "sab": x * y, "sa": x, "qa": x * x, "sb": y, "qb": y * y}
    ends = {"lo_a": np.minimum.reduceat(x, starts), "hi_a": np.maximum.reduceat(x, starts), "lo_b": np.minimum.reduceat(y, starts), "hi_b": np.maximum.reduceat(y, starts)}
    return {name: np.add.reduceat(values, starts) for name, values in added.items()} | ends


def matrix_columns(sums: DataFrame, names: Sequence[str], text: Sequence[int]) -> DataFrame:
    """The columns of the matrix with their totals: all numbers, and every
    value of a text column but its smallest in binary order."""
    totals = sums.where("a = b").select(
        F.col("a").alias("col"), F.col("a_level").alias("level"), "n", F.col("sa").alias("s"), F.col("qa").alias("q"),
        F.col("lo_a").alias("lo"), F.col("hi_a").alias("hi"),
    )
    spark = sums.sparkSession
    known = spark.createDataFrame([(i, name, i not in text) for i, name in enumerate(names)], "col int, name string, number boolean")
    smallest = totals.groupBy("col").agg(F.min("level").alias("smallest"))
    # A number without any value still has its row and column.
    found = known.join(totals, "col", "left").join(smallest, "col", "left").where("number or level > smallest")
    return found.select(
        "col", F.coalesce("level", F.lit("")).alias("level"), "number",
        F.when(F.col("number"), F.col("name")).otherwise(F.concat("name", F.lit("_"), "level")).alias("name"),
        F.coalesce("n", F.lit(0)).alias("n"), "s", "q", "lo", "hi",
    )


def coefficient(rows: int) -> Column:
    """Pearson's coefficient of the columns ``left`` and ``right``, given their
    totals, the figures of their pair and the number of rows of the table."""
    left, right = (lambda f: F.col(f"left.{f}")), (lambda f: F.col(f"right.{f}"))
    numbers = left("number") & right("number")
    together = F.coalesce("n", F.lit(0))
    n = F.when(numbers, together).when(left("number"), left("n")).when(right("number"), right("n")).otherwise(F.lit(rows))

    def side(me, other, end: str) -> tuple[Column, Column, Column]:
        """Sum, sum of squares and whether the column varies in these rows."""
        ones = F.when(other("number"), together).otherwise(me("n"))
        own = lambda pair, single, dummy: F.when(numbers, F.col(pair)).when(me("number"), me(single)).otherwise(dummy)
        varies = F.when(numbers, F.col(f"lo_{end}") < F.col(f"hi_{end}")).when(me("number"), me("lo") < me("hi"))
        return own(f"s{end}", "s", ones), own(f"q{end}", "q", ones), varies.otherwise((ones > 0) & (ones < n))

    (sa, qa, a_varies), (sb, qb, b_varies) = side(left, right, "a"), side(right, left, "b")
    spread_a, spread_b = n * qa - sa * sa, n * qb - sb * sb
    r = (n * F.coalesce("sab", F.lit(0.0)) - sa * sb) / F.sqrt(spread_a * spread_b)
    same = (left("col") == right("col")) & (left("level") == right("level"))
    bounded = F.when(same, 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return F.when((n >= 2) & a_varies & b_varies & (spread_a > 0) & (spread_b > 0), bounded)


def correlation_matrix(df: DataFrame, text: Sequence[str] = ()) -> DataFrame:
    """Rows (col_a, col_b, corr) for every ordered pair of columns, diagonal
    included.

    The columns named in ``text`` give one 0/1 column ``<column>_<value>`` per
    non-null value as stored, except the smallest; all others are numbers.
    Columns are told apart by position, so names that differ only in case stay
    apart. The result has a row for every pair by nature; everything before it
    is as large as the pairs of values that occur together."""
    work_root(df.sparkSession)
    names = df.columns
    places = [i for i, c in enumerate(names) if c in set(text)]
    values = df.toDF(*[f"c{i}" for i in range(len(names))])
    # Numbers are centred on their means, so that sums keep their precision.
    mean = lambda i: F.lit(0.0) if i in places else F.avg(F.nullif(F.col(f"c{i}").cast("double"), F.lit(float("nan"))))
    rows, *means = values.agg(F.count(F.lit(1)), *[mean(i).alias(f"m{i}") for i in range(len(names))]).first()
    sums = pair_sums(values, places, [m or 0.0 for m in means]).checkpoint()
    columns = matrix_columns(sums, names, places).checkpoint()
    left, right = columns.select(F.struct("*").alias("left")), columns.select(F.struct("*").alias("right"))
    # Each pair is worked out once and given in both orders, which keeps the matrix symmetric.
    half = left.crossJoin(right).where(F.struct("left.col", "left.level") <= F.struct("right.col", "right.level"))
    keys = {"a": "left.col", "a_level": "left.level", "b": "right.col", "b_level": "right.level"}
    found = half.withColumns({k: F.col(c) for k, c in keys.items()}).join(sums, list(keys), "left").select(
        F.col("left.name").alias("x"), F.col("right.name").alias("y"), coefficient(rows).alias("corr"),
        ((F.col("a") == F.col("b")) & (F.col("a_level") == F.col("b_level"))).alias("same"),
    )
    order = lambda a, b: F.struct(F.col(a).alias("col_a"), F.col(b).alias("col_b"))
    both = F.when(F.col("same"), F.array(order("x", "y"))).otherwise(F.array(order("x", "y"), order("y", "x")))
    return found.select(F.inline(both), "corr")


def positive_only(matrix: DataFrame) -> DataFrame:
    """The matrix with cells not above zero blanked; every pair kept."""
    return matrix.select("col_a", "col_b", F.when(F.col("corr") > 0, F.col("corr")).alias("corr"))
