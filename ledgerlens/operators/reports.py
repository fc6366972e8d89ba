"""Profile and period reports over a table: value counts, distinct counts,
shape, sums per period and category, wide pivots, sums per key and top-k.

Group keys are taken exactly as stored (no case or space folding) and null
keys are left out. Money is summed in fixed point (``money_sum``), so totals
do not depend on the order Spark happens to add rows in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_text, parse_day_first, year_text
from ledgerlens.operators.ordering import UPTO, running_counts

# Decimal places money amounts are summed at; the order export stores sales
# with at most four.
MONEY_SCALE = 4


def money_sum(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of an amount column as a double: 0 when every value is null.

    Values are summed as DECIMAL(28, scale) and converted at the end, so the
    result is the correctly rounded total whatever the partitioning."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c.cast(f"decimal(28,{scale})")), F.lit(0)).cast("double")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value of ``col``, with ``rank`` 1.. by count
    descending, ties by value ascending.

    The rank is a running count over ranges of (count, value), so millions of
    values are ranked without a single-task sort, even if all occur once."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    keyed = counts.select(col, "count", (-F.col("count")).alias("_neg"), F.lit(1).alias("_one"))
    ranked = running_counts(keyed, "_one", ["_neg", col])
    return ranked.select(col, "count", F.col(UPTO).cast("int").alias("rank"))


def count_distinct(df: DataFrame, col: str) -> DataFrame:
    """Exact number of distinct non-null values of ``col`` as one row ``n``."""
    return df.agg(F.count_distinct(F.col(col)).alias("n"))


def _long_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value) pairs with each value as text; types whose text form
    is injective (numbers, dates, strings) keep distinctness."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    )
    return df.select(pairs.alias("p")).select("p.column", "p.value")


def distinct_per_column(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column: rows (column, n_distinct).

    Values are unpivoted to (column, value) and de-duplicated with one
    partially aggregated shuffle, so a column's hot value is collapsed on the
    map side before anything moves."""
    cols = list(cols or df.columns)
    pairs = _long_text(df.select(*cols), cols).where(F.col("value").isNotNull()).distinct()
    found = pairs.groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(F.broadcast(found), "column", "left").select(
        "column", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (every row, repeats included) and n_cols."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols")
    )


def sales_by_period(
    df: DataFrame,
    date_col: str,
    category_col: str,
    amount_col: str,
    period: str = "month",
) -> DataFrame:
    """Total of ``amount_col`` per calendar period of a day-first date column
    and category. Rows with an unparsable date or null category are left out;
    a pair whose amounts are all null totals 0."""
    if period not in ("month", "year"):
        raise ValueError("period must be 'month' or 'year'")
    label = f"order_{period}" if date_col == "order_date" else f"{date_col}_{period}"
    d = parse_day_first(F.col(date_col))
    bucket = month_text(d) if period == "month" else year_text(d)
    rows = df.select(bucket.alias(label), F.col(category_col), F.col(amount_col)).where(
        F.col(label).isNotNull() & F.col(category_col).isNotNull()
    )
    return rows.groupBy(label, category_col).agg(money_sum(amount_col).alias("total_sales"))


def period_category_pivot(
    df: DataFrame,
    date_col: str,
    category_col: str,
    amount_col: str,
    categories: Sequence[str],
    period: str = "month",
) -> DataFrame:
    """Totals per month or year laid out wide, one column per listed category
    (matched exactly). A period appears when it has a row with a parsed date
    and a listed category; a cell without rows is null. The first column is
    ``order_month`` or ``order_year``."""
    d, label = parse_day_first(F.col(date_col)), f"order_{period}"
    text = {"month": month_text, "year": year_text}[period](d)
    rows = df.select(text.alias(label), F.col(category_col), F.col(amount_col)).where(
        F.col(label).isNotNull() & F.col(category_col).isin(list(categories))
    )
    return rows.groupBy(label).pivot(category_col, list(categories)).agg(money_sum(amount_col))


def sales_by_key(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Total of ``amount_col`` per non-null ``key`` (0 when all null)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(money_sum(amount_col).alias("total_sales"))


def top_k(df: DataFrame, key: str, amount_col: str, k: int = 30) -> DataFrame:
    """The k keys with the largest totals, descending, ties by key ascending,
    with 1-based ``rank``. Spark plans the limit as a per-partition top-k
    (TakeOrderedAndProject), so only k rows per task move."""
    totals = sales_by_key(df, key, amount_col)
    best = totals.orderBy(F.col("total_sales").desc(), F.col(key).asc()).limit(k)
    # Ranking the at most k surviving rows.
    w = Window.orderBy(F.col("total_sales").desc(), F.col(key).asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), key, "total_sales")


def top_k_share(df: DataFrame, key: str, amount_col: str, k: int = 30) -> DataFrame:
    """The top-k keys with each one's percentage of the top-k subtotal (not of
    the grand total); null when that subtotal is 0."""
    best = top_k(df, key, amount_col, k)
    subtotal = F.sum("total_sales").over(Window.partitionBy())
    return best.select(
        "rank", key, "total_sales", (F.try_divide(F.col("total_sales"), F.nullif(subtotal, F.lit(0.0))) * 100).alias("share_pct")
    )


def head_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The first n rows by ``order_col`` ascending, all columns unchanged."""
    return df.orderBy(F.col(order_col).asc_nulls_last()).limit(n)


# Base-2 logarithm of the entries a distinct-count sketch keeps: counts below
# it are exact, larger ones within a few percent.
SKETCH_SIZE = 12


def approx_distinct_per_column(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Estimated distinct non-null values per column: (column, n_distinct).

    Values are unpivoted to (column, value-as-text) and one theta sketch per
    column estimates its distinct count (sketches merge map-side)."""
    cols = list(cols or df.columns)
    # An empty sketch keeps the row of a column that is all null.
    long = _long_text(df.select(*[F.col(f"`{c}`") for c in cols]), cols)
    found = long.groupBy("column").agg(F.theta_sketch_estimate(F.theta_sketch_agg("value", SKETCH_SIZE)).alias("n"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(found, "column", "left").select("column", F.coalesce("n", F.lit(0)).cast("long").alias("n_distinct"))


def approx_count_distinct(df: DataFrame, col: str) -> DataFrame:
    """Estimated distinct non-null values of ``col`` as one row ``n``; exact
    when there are few."""
    return approx_distinct_per_column(df, [col]).select("n_distinct").withColumnRenamed("n_distinct", "n")
