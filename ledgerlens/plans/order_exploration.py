"""The exploratory sales report in one long table, so that figures of
different shape can be stored, compared and watched together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import correlation
from ledgerlens.plans import order_correlation, order_outliers, order_reports
from ledgerlens.sources.tables import order_lines

SECTIONS = (
    order_reports.value_counts,
    order_reports.count_distinct,
    order_reports.table_shape,
    order_reports.monthly_sales_by_category,
    order_reports.yearly_sales_by_category,
    order_reports.top_k_share,
    order_outliers.box_stats,
    order_outliers.iqr_fences,
    order_outliers.box_stats_after_filter,
    order_outliers.distinct_per_column,
    order_correlation.describe_correlations,
    order_correlation.describe_positive_correlations,
)


def long_figures(df: DataFrame, section: str) -> DataFrame:
    """One row per row and numeric column of ``df``: ``section``, ``item`` (the
    row's text columns joined by '|'), ``metric`` (the column's name) and
    ``value``, which may be null."""
    text = [c for c, kind in df.dtypes if kind == "string"]
    figures = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in text])
    return df.select(F.lit(section).alias("section"), F.concat_ws("|", *text).alias("item"), F.inline(figures))


def exploration_report_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Every figure of the exploratory report, in sections named after the
    jobs that compute them. The sales fences and the correlation matrix are
    computed once for all sections."""
    lines, fences = order_lines(spark, folder), order_outliers.iqr_fences(spark, folder)
    limits = tuple(fences.select("lo", "hi").first())
    matrix = order_correlation.stored_matrix(lines, limits)
    shared = {
        order_outliers.iqr_fences: fences,
        order_outliers.box_stats_after_filter: order_outliers.box_stats_after_filter(spark, folder, limits),
        order_outliers.distinct_per_column: order_outliers.distinct_per_column(spark, folder, limits),
        order_correlation.describe_correlations: order_correlation.describe_matrix(matrix),
        order_correlation.describe_positive_correlations: order_correlation.describe_matrix(correlation.positive_only(matrix)),
    }
    sections = [(job.__name__, shared[job] if job in shared else job(spark, folder)) for job in SECTIONS]
    return reduce(DataFrame.unionByName, [long_figures(df, name) for name, df in sections])
