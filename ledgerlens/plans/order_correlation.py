"""Encoding and correlation of the outlier-free order table, and the whole
exploratory report.

The correlation input is the rows kept by the sales fences, with ship_mode,
segment, state, category and sub_category as 0/1 dummies (each level but the
first in binary order), sales, unnamed_0, and the year and month of the
parsed order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.functions.dates import parse_day_first
from ledgerlens.operators import correlation, encoding, quantiles, reports
from ledgerlens.plans import order_reports
from ledgerlens.plans.order_outliers import outlier_free_profile_table
from ledgerlens.sources.tables import order_lines

TEXT_COLUMNS = ("ship_mode", "segment", "state", "category", "sub_category")
NUMERIC_COLUMNS = ("sales", "unnamed_0")


def correlation_input(df: DataFrame, fences: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Outlier-free rows with the text columns, numbers and date parts.
    ``fences`` saves computing the sales fences again."""
    kept = quantiles.iqr_filter(df, "sales", fences)
    d = parse_day_first("order_date")
    return kept.select(*TEXT_COLUMNS, *NUMERIC_COLUMNS, F.year(d).alias("year_order"), F.month(d).alias("month_order"))


def dummy_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation input with every text column as 0/1 dummies."""
    return encoding.dummy_encode(correlation_input(order_lines(spark, folder)), list(TEXT_COLUMNS))


def encoded_correlation(df: DataFrame) -> DataFrame:
    """Correlation of the numeric and dummy columns of a correlation input."""
    return correlation.correlation_matrix(df, TEXT_COLUMNS)


def _matrix(spark: SparkSession, folder: str) -> DataFrame:
    return encoded_correlation(correlation_input(order_lines(spark, folder)))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric and dummy columns."""
    return _matrix(spark, folder)


def positive_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation matrix with cells not above zero blanked."""
    return correlation.positive_only(_matrix(spark, folder))


def stored_matrix(df: DataFrame, fences: tuple[float | None, float | None] | None = None) -> DataFrame:
    """The correlation matrix of order lines, written once. It has k*k rows for
    k columns; all that read it share this copy."""
    work_root(df.sparkSession)
    return encoded_correlation(correlation_input(df, fences)).checkpoint()


def describe_matrix(fixed: DataFrame) -> DataFrame:
    """Summary statistics of each column of a stored matrix."""
    cols = [r[0] for r in fixed.select("col_b").distinct().collect()]
    return quantiles.describe_long(fixed, "col_b", "corr", sorted(cols))


def describe_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of each column of the correlation matrix."""
    return describe_matrix(stored_matrix(order_lines(spark, folder)))


def describe_positive_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of each column after non-positive cells are blanked."""
    return describe_matrix(correlation.positive_only(stored_matrix(order_lines(spark, folder))))


def _metric_rows(df: DataFrame, section: str, item_col: str | None, metrics: list[str]) -> DataFrame:
    item = F.col(item_col).cast("string") if item_col else F.lit(None).cast("string")
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    return df.select(F.lit(section).alias("section"), item.alias("item"), pairs.alias("p")).select(
        "section", "item", "p.metric", "p.value"
    )


def exploration_report(df: DataFrame) -> DataFrame:
    """The exploratory report as one long table (section, item, metric,
    value): profile, category counts, distinct cities, monthly and yearly
    sales, state totals and top-30 shares, sales fences and outliers per
    category, distinct values of the outlier-free table, and the strongest
    correlations of each encoded column."""
    profile = reports.table_shape(order_reports.report_columns(df))
    fences = quantiles.fence_values(df, "sales")
    parts = [
        _metric_rows(profile, "shape", None, ["n_rows", "n_cols"]),
        _metric_rows(reports.value_counts(df, "category"), "category_counts", "category", ["count", "rank"]),
        _metric_rows(reports.count_distinct(df, "city"), "distinct_cities", None, ["n"]),
        _metric_rows(reports.sales_by_period(df, "order_date", "category", "sales", "month")
                     .select(F.concat_ws(" ", "order_month", "category").alias("k"), "total_sales"),
                     "monthly_sales", "k", ["total_sales"]),
        _metric_rows(reports.sales_by_period(df, "order_date", "category", "sales", "year")
                     .select(F.concat_ws(" ", "order_year", "category").alias("k"), "total_sales"),
                     "yearly_sales", "k", ["total_sales"]),
        _metric_rows(reports.sales_by_key(df, "state", "sales"), "state_sales", "state", ["total_sales"]),
        _metric_rows(reports.top_k_share(df, "state", "sales", 30), "top_state_share", "state", ["rank", "share_pct"]),
        _metric_rows(quantiles.iqr_fences(df, "sales"), "sales_fences", None, ["q1", "q3", "iqr", "lo", "hi"]),
        _metric_rows(quantiles.box_stats(df, "category", "sales"), "box_all_rows", "category",
                     ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]),
        _metric_rows(quantiles.box_stats(quantiles.iqr_filter(df, "sales", fences), "category", "sales"), "box_outlier_free",
                     "category", ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]),
        _metric_rows(reports.distinct_per_column(outlier_free_profile_table(df, fences)), "distinct_outlier_free", "column",
                     ["n_distinct"]),
    ]
    matrix = encoded_correlation(correlation_input(df, fences))
    strongest = (
        matrix.where((F.col("col_a") != F.col("col_b")) & F.col("corr").isNotNull())
        .groupBy("col_a").agg(F.max(F.struct(F.abs("corr").alias("size"), "col_b", "corr")).alias("best"))
        .select(F.concat_ws(" ~ ", "col_a", "best.col_b").alias("k"), "best.corr")
    )
    parts.append(_metric_rows(strongest, "strongest_correlation", "k", ["corr"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploratory report over the order export."""
    return exploration_report(order_lines(spark, folder))
