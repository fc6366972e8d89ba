"""Sales outliers in the order export: IQR fences, the outlier-free table,
per-category box-plot figures, a sales histogram and distinct-value profiles
of the outlier-free table.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view
named ``order_lines``; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_text, parse_day_first, year_text
from ledgerlens.operators import quantiles, reports
from ledgerlens.plans.order_reports import report_columns
from ledgerlens.sources.tables import order_lines

HISTOGRAM_BINS = 30


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolated sales quartiles, IQR and 1.5 IQR fences."""
    return quantiles.iqr_fences(order_lines(spark, folder), "sales")


IQR_FENCES_SQL = """
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
FROM (SELECT quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3 FROM order_lines) q
"""


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based sales quartiles and fences, for very large inputs."""
    return quantiles.iqr_fences(order_lines(spark, folder), "sales", approximate=True)


def iqr_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose sales lies within the table-wide fences."""
    return quantiles.iqr_filter(order_lines(spark, folder), "sales")


_FENCES = "(SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM (SELECT quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3 FROM order_lines))"

IQR_FILTER_SQL = f"""
SELECT o.* FROM order_lines o, {_FENCES} f WHERE o.sales BETWEEN f.lo AND f.hi
"""


def _box_sql(source: str, key: str = "category") -> str:
    return f"""
WITH src AS ({source}),
q AS (
  SELECT {key}, count(*) AS n, quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.5) AS median,
         quantile_cont(sales, 0.75) AS q3
  FROM src WHERE {key} IS NOT NULL AND sales IS NOT NULL GROUP BY {key}
)
SELECT q.{key}, q.n, q.q1, q.median, q.q3,
       least(min(CASE WHEN s.sales >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.sales END), q.q1) AS whisker_low,
       greatest(max(CASE WHEN s.sales <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.sales END), q.q3) AS whisker_high,
       count(*) FILTER (WHERE s.sales < q.q1 - 1.5 * (q.q3 - q.q1) OR s.sales > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN src s ON s.{key} = q.{key} AND s.sales IS NOT NULL
GROUP BY q.{key}, q.n, q.q1, q.median, q.q3
"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category box-plot figures of sales over all rows."""
    return quantiles.box_stats(order_lines(spark, folder), "category", "sales")


BOX_STATS_SQL = _box_sql("SELECT category, sales FROM order_lines")


def box_stats_after_filter(spark: SparkSession, folder: str, fences: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Per-category box-plot figures after table-wide outliers are removed.
    ``fences`` saves computing the sales fences again."""
    kept = quantiles.iqr_filter(order_lines(spark, folder), "sales", fences)
    return quantiles.box_stats(kept, "category", "sales")


BOX_STATS_AFTER_FILTER_SQL = _box_sql(f"SELECT category, sales FROM ({IQR_FILTER_SQL})")


def box_stats_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state box-plot figures of sales over all rows; the top state holds
    a fifth of the lines."""
    return quantiles.box_stats(order_lines(spark, folder), "state", "sales")


BOX_STATS_BY_STATE_SQL = _box_sql("SELECT state, sales FROM order_lines", "state")


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category box-plot figures with sketch quartiles."""
    return quantiles.box_stats(order_lines(spark, folder), "category", "sales", approximate=True)


def outlier_removal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: rows kept and dropped by the table-wide fences."""
    df = order_lines(spark, folder)
    lo, hi = quantiles.fence_values(df, "sales")
    kept = F.col("sales").between(F.lit(lo).cast("double"), F.lit(hi).cast("double"))
    out = (
        df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(kept).alias("n_kept"),
            F.count_if(F.col("sales").isNull()).alias("n_null_sales"),
            reports.money_sum(F.when(kept, F.col("sales"))).alias("kept_sales"),
        )
    )
    return out.select(
        "category", "n_rows", "n_kept", "n_null_sales",
        (F.col("n_rows") - F.col("n_kept") - F.col("n_null_sales")).alias("n_dropped"), "kept_sales",
    )


OUTLIER_REMOVAL_SUMMARY_SQL = f"""
SELECT category, count(*) AS n_rows,
       count(*) FILTER (WHERE sales BETWEEN f.lo AND f.hi) AS n_kept,
       count(*) FILTER (WHERE sales IS NULL) AS n_null_sales,
       count(*) - count(*) FILTER (WHERE sales BETWEEN f.lo AND f.hi) - count(*) FILTER (WHERE sales IS NULL) AS n_dropped,
       CAST(coalesce(sum(CASE WHEN sales BETWEEN f.lo AND f.hi THEN CAST(sales AS DECIMAL(28,4)) END), 0) AS DOUBLE) AS kept_sales
FROM order_lines, {_FENCES} f WHERE category IS NOT NULL GROUP BY category
"""


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sales counts in 30 equal-width bins."""
    return quantiles.histogram(order_lines(spark, folder), "sales", HISTOGRAM_BINS)


HISTOGRAM_SQL = f"""
WITH r AS (
  SELECT CASE WHEN min(sales) = max(sales) THEN min(sales) - 0.5 ELSE min(sales) END AS a,
         CASE WHEN min(sales) = max(sales) THEN max(sales) + 0.5 ELSE max(sales) END AS b
  FROM order_lines HAVING count(sales) > 0
), bins AS (
  SELECT CAST(i AS INTEGER) AS bin, a + i * (b - a) / {HISTOGRAM_BINS} AS lo,
         CASE WHEN i + 1 >= {HISTOGRAM_BINS} THEN b ELSE a + (i + 1) * (b - a) / {HISTOGRAM_BINS} END AS hi
  FROM r, range({HISTOGRAM_BINS}) t(i)
)
SELECT bin, lo, hi,
       (SELECT count(*) FROM order_lines o WHERE o.sales >= lo AND (o.sales < hi OR (bin = {HISTOGRAM_BINS - 1} AND o.sales <= hi))) AS count
FROM bins
"""


def outlier_free_profile_table(df: DataFrame, fences: tuple[float | None, float | None] | None = None) -> DataFrame:
    """The outlier-free order table with the report's columns, dates parsed
    and order_month / order_year added. ``fences`` saves computing the sales
    fences again."""
    kept = report_columns(quantiles.iqr_filter(df, "sales", fences))
    od = parse_day_first("order_date")
    return kept.select(
        od.alias("order_date"), parse_day_first("ship_date").alias("ship_date"),
        "ship_mode", "segment", "state", "category", "sub_category", "sales", "unnamed_0",
        month_text(od).alias("order_month"), year_text(od).alias("order_year"),
    )


def distinct_per_column(spark: SparkSession, folder: str, fences: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Exact distinct values per column of the outlier-free table. ``fences``
    saves computing the sales fences again."""
    return reports.distinct_per_column(outlier_free_profile_table(order_lines(spark, folder), fences))


_PROFILE = f"""
SELECT CASE WHEN regexp_full_match(order_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS od,
       CASE WHEN regexp_full_match(ship_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS sd,
       ship_mode, segment, state, category, sub_category, sales, unnamed_0
FROM ({IQR_FILTER_SQL})
"""

DISTINCT_PER_COLUMN_SQL = f"""
WITH p AS ({_PROFILE})
SELECT 'order_date' AS column, count(DISTINCT od) AS n_distinct FROM p
UNION ALL SELECT 'ship_date', count(DISTINCT sd) FROM p
UNION ALL SELECT 'ship_mode', count(DISTINCT ship_mode) FROM p
UNION ALL SELECT 'segment', count(DISTINCT segment) FROM p
UNION ALL SELECT 'state', count(DISTINCT state) FROM p
UNION ALL SELECT 'category', count(DISTINCT category) FROM p
UNION ALL SELECT 'sub_category', count(DISTINCT sub_category) FROM p
UNION ALL SELECT 'sales', count(DISTINCT sales) FROM p
UNION ALL SELECT 'unnamed_0', count(DISTINCT unnamed_0) FROM p
UNION ALL SELECT 'order_month', count(DISTINCT strftime(od, '%Y-%m')) FROM p
UNION ALL SELECT 'order_year', count(DISTINCT strftime(od, '%Y')) FROM p
"""


def approx_distinct_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per column of the outlier-free table."""
    return reports.approx_distinct_per_column(outlier_free_profile_table(order_lines(spark, folder)))


def approx_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct cities."""
    return reports.approx_count_distinct(order_lines(spark, folder), "city")
