"""Exploratory reports over the retail order-line export (``order_lines``):
profiles, period and state reports, date handling and column selection.

Each ``*_SQL`` constant states the same result in portable SQL over a view
named ``order_lines``; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_text, parse_day_first, year_text
from ledgerlens.operators import columns, reports
from ledgerlens.sources.tables import order_lines

# Product categories of the shop, as stored by the export.
CATEGORIES = ("Electronics", "Furnishings", "Stationery")
TOP_STATES = 30

# Day-first date text to a date, in DuckDB SQL.
_DAY_FIRST = (
    "CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
    "THEN try_strptime({c}, '%d/%m/%Y')::DATE END"
)
_MONEY = "CAST(coalesce(sum(CAST(sales AS DECIMAL(28,4))), 0) AS DOUBLE)"


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per calendar month of the order date and category."""
    return reports.sales_by_period(order_lines(spark, folder), "order_date", "category", "sales", "month")


MONTHLY_SALES_BY_CATEGORY_SQL = f"""
SELECT strftime(d, '%Y-%m') AS order_month, category, {_MONEY} AS total_sales
FROM (SELECT {_DAY_FIRST.format(c='order_date')} AS d, category, sales FROM order_lines) t
WHERE d IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
"""


def yearly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per calendar year of the order date and category."""
    return reports.sales_by_period(order_lines(spark, folder), "order_date", "category", "sales", "year")


YEARLY_SALES_BY_CATEGORY_SQL = f"""
SELECT strftime(d, '%Y') AS order_year, category, {_MONEY} AS total_sales
FROM (SELECT {_DAY_FIRST.format(c='order_date')} AS d, category, sales FROM order_lines) t
WHERE d IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
"""


def period_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, one column per shop category."""
    return reports.period_category_pivot(order_lines(spark, folder), "order_date", "category", "sales", CATEGORIES)


PERIOD_CATEGORY_PIVOT_SQL = f"""
WITH t AS (
  SELECT strftime({_DAY_FIRST.format(c='order_date')}, '%Y-%m') AS order_month, category, sales
  FROM order_lines WHERE category IN ('Electronics', 'Furnishings', 'Stationery')
), g AS (
  SELECT order_month, category, {_MONEY} AS s FROM t WHERE order_month IS NOT NULL GROUP BY 1, 2
)
SELECT order_month,
       max(CASE WHEN category = 'Electronics' THEN s END) AS Electronics,
       max(CASE WHEN category = 'Furnishings' THEN s END) AS Furnishings,
       max(CASE WHEN category = 'Stationery' THEN s END) AS Stationery
FROM g GROUP BY 1
"""


def yearly_category_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales, one column per shop category."""
    return reports.period_category_pivot(order_lines(spark, folder), "order_date", "category", "sales", CATEGORIES, "year")


YEARLY_CATEGORY_PIVOT_SQL = PERIOD_CATEGORY_PIVOT_SQL.replace("order_month", "order_year").replace("'%Y-%m'", "'%Y'")


def sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per state."""
    return reports.sales_by_key(order_lines(spark, folder), "state", "sales")


SALES_BY_STATE_SQL = f"""
SELECT state, {_MONEY} AS total_sales FROM order_lines WHERE state IS NOT NULL GROUP BY 1
"""


def top_k_states(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 states with the largest sales."""
    return reports.top_k(order_lines(spark, folder), "state", "sales", TOP_STATES)


TOP_K_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, state) AS INTEGER) AS rank, state, total_sales
FROM ({SALES_BY_STATE_SQL}) s
ORDER BY total_sales DESC, state LIMIT {TOP_STATES}
"""


def top_k_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each top-30 state's percentage of the top-30 subtotal."""
    return reports.top_k_share(order_lines(spark, folder), "state", "sales", TOP_STATES)


TOP_K_SHARE_SQL = f"""
SELECT rank, state, total_sales,
       total_sales / nullif(sum(total_sales) OVER (), 0) * 100 AS share_pct
FROM ({TOP_K_STATES_SQL}) t
"""


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines per product category, largest first."""
    return reports.value_counts(order_lines(spark, folder), "category")


VALUE_COUNTS_SQL = """
SELECT category, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank
FROM order_lines WHERE category IS NOT NULL GROUP BY category
"""


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct cities."""
    return reports.count_distinct(order_lines(spark, folder), "city")


COUNT_DISTINCT_SQL = "SELECT count(DISTINCT city) AS n FROM order_lines"


def report_columns(df: DataFrame) -> DataFrame:
    """The order table without the columns the report never uses."""
    return columns.drop_columns(df, columns.REPORT_UNUSED_COLUMNS)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines without identifiers, names, postal code, city and region."""
    return report_columns(order_lines(spark, folder))


DROP_COLUMNS_SQL = """
SELECT order_date, ship_date, ship_mode, segment, state, category, sub_category, sales, unnamed_0
FROM order_lines
"""


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns left after the unused columns are dropped."""
    return reports.table_shape(report_columns(order_lines(spark, folder)))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(9 AS INTEGER) AS n_cols FROM order_lines"


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five order lines by row number."""
    return reports.head_rows(order_lines(spark, folder), "row_id", 5)


HEAD_ROWS_SQL = "SELECT * FROM order_lines ORDER BY row_id LIMIT 5"


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order and ship dates parsed day-first; bad values null."""
    df = order_lines(spark, folder)
    return df.select(
        "row_id",
        parse_day_first("order_date").alias("order_date"),
        parse_day_first("ship_date").alias("ship_date"),
    )


PARSE_DATES_SQL = f"""
SELECT row_id, {_DAY_FIRST.format(c='order_date')} AS order_date, {_DAY_FIRST.format(c='ship_date')} AS ship_date
FROM order_lines
"""


def parse_dates_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As ``parse_dates`` but fails on the first bad non-null date."""
    from ledgerlens.functions.dates import parse_day_first_strict

    df = order_lines(spark, folder)
    return df.select(
        "row_id",
        parse_day_first_strict("order_date", "order_date").alias("order_date"),
        parse_day_first_strict("ship_date", "ship_date").alias("ship_date"),
    )


def date_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Year-month and year text of each order date."""
    d = parse_day_first("order_date")
    return order_lines(spark, folder).select(
        "row_id", month_text(d).alias("order_month"), year_text(d).alias("order_year")
    )


DATE_PERIODS_SQL = f"""
SELECT row_id, strftime(d, '%Y-%m') AS order_month, strftime(d, '%Y') AS order_year
FROM (SELECT row_id, {_DAY_FIRST.format(c='order_date')} AS d FROM order_lines) t
"""


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Integer year and month of each order date."""
    d = parse_day_first("order_date")
    return order_lines(spark, folder).select(
        "row_id", F.year(d).alias("year_order"), F.month(d).alias("month_order")
    )


DATE_PARTS_SQL = f"""
SELECT row_id, CAST(year(d) AS INTEGER) AS year_order, CAST(month(d) AS INTEGER) AS month_order
FROM (SELECT row_id, {_DAY_FIRST.format(c='order_date')} AS d FROM order_lines) t
"""
