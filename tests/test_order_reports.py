"""Order reports against their SQL statements, at sf0.01 and on the odd
tables (nulls, repeated rows, case variants, bad dates)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, odd_dir
from ledgerlens.operators import reports
from ledgerlens.plans import order_reports as q

CASES = [
    (q.monthly_sales_by_category, q.MONTHLY_SALES_BY_CATEGORY_SQL),
    (q.yearly_sales_by_category, q.YEARLY_SALES_BY_CATEGORY_SQL),
    (q.period_category_pivot, q.PERIOD_CATEGORY_PIVOT_SQL),
    (q.yearly_category_pivot, q.YEARLY_CATEGORY_PIVOT_SQL),
    (q.sales_by_state, q.SALES_BY_STATE_SQL),
    (q.top_k_states, q.TOP_K_STATES_SQL),
    (q.top_k_share, q.TOP_K_SHARE_SQL),
    (q.value_counts, q.VALUE_COUNTS_SQL),
    (q.count_distinct, q.COUNT_DISTINCT_SQL),
    (q.drop_columns, q.DROP_COLUMNS_SQL),
    (q.table_shape, q.TABLE_SHAPE_SQL),
    (q.head_rows, q.HEAD_ROWS_SQL),
    (q.parse_dates, q.PARSE_DATES_SQL),
    (q.date_periods, q.DATE_PERIODS_SQL),
    (q.date_parts, q.DATE_PARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, folder), folder, sql)


def test_values_of_equal_count_are_ranked_in_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        once = spark.range(20_000).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("v"))
        ranked = reports.value_counts(once, "v").withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranked["task"].value_counts().max() < 10_000
    assert (ranked["v"].astype(int) + 1 == ranked["rank"]).all()


def test_strict_dates_fail_on_bad_value(spark):
    with pytest.raises(Exception):
        q.parse_dates_strict(spark, odd_dir()).collect()
