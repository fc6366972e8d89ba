"""Physical-plan properties that matter on large inputs: scans read only the
columns a job needs, the outlier fences reach the Parquet scan as pushed
filters, and exact quantiles never shuffle the whole column."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.operators import quantiles
from ledgerlens.plans import order_outliers, order_reports
from ledgerlens.sources.tables import order_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_report_reads_three_columns(spark):
    plan = _plan(order_reports.monthly_sales_by_category(spark, data_dir()))
    assert "ReadSchema: struct<order_date:string,category:string,sales:double>" in plan


def test_outlier_filter_is_pushed_to_the_scan(spark):
    plan = _plan(order_outliers.iqr_filter(spark, data_dir()))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(sales), GreaterThanOrEqual(sales," in scan
    assert "LessThanOrEqual(sales," in scan
    assert "Exchange" not in plan


def test_quantile_bands_meet_the_column_without_shuffling_it(spark):
    df = order_lines(spark, data_dir()).select("category", F.col("sales").alias("_v")).where("_v IS NOT NULL")
    for groups in ([], ["category"]):
        bands = quantiles._stored(df.groupBy(*groups).agg(F.max("_v").alias("high")))
        plan = _plan(quantiles._join_groups(df, bands, groups))
        assert "Broadcast" in plan and "Exchange hashpartitioning" not in plan


def test_ungrouped_quantiles_need_no_cartesian_product(spark):
    df = order_lines(spark, data_dir()).select(F.col("sales").alias("_v"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        one_row = quantiles._stored(df.agg(F.max("_v").alias("high")))
        assert "CartesianProduct" not in _plan(quantiles._join_groups(df, one_row, []))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
