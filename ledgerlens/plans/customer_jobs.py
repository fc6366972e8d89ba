"""What customers do over time and what they buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.functions.dates import month_text, parse_day_first
from ledgerlens.sources.tables import order_lines

#: A rule's groups occur together in one of so many orders at least.
SUPPORT_ONE_IN = 1000


def cohort_retention(orders: DataFrame) -> DataFrame:
    """For the customers of each month of first orders, how many order in that
    and each later month, and their share of all of them."""
    month = F.trunc(parse_day_first("order_date"), "month").alias("month")
    active = orders.select("customer_id", month).where("customer_id IS NOT NULL AND month IS NOT NULL").distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    counts = active.join(first, "customer_id").groupBy("cohort", since).agg(F.count(F.lit(1)).alias("n_customers"))
    # Every customer of a cohort orders in its first month.
    size = F.max("n_customers").over(Window.partitionBy("cohort"))
    return counts.select(month_text("cohort").alias("cohort_month"), "months_since", "n_customers", (F.col("n_customers") / size).alias("share"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', try_strptime(order_date, '%d/%m/%Y'))::DATE AS month
    FROM order_lines WHERE customer_id IS NOT NULL AND regexp_full_match(order_date, '\\d{1,2}/\\d{1,2}/\\d{4}')
), first AS (SELECT customer_id, min(month) AS cohort FROM active WHERE month IS NOT NULL GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM first GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, datediff('month', cohort, month)::INT AS months_since,
    count(*) AS n_customers, count(*) / any_value(size) AS share
FROM active JOIN first USING (customer_id) JOIN sizes USING (cohort) WHERE month IS NOT NULL GROUP BY cohort, month
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers come back, by month of their first order."""
    return cohort_retention(order_lines(spark, folder))


def bought_together(orders: DataFrame, group: str = "sub_category", support_one_in: int = SUPPORT_ONE_IN) -> DataFrame:
    """Rules from product groups to another one that the same orders hold, found
    with a frequent-pattern tree. An order is its set of groups; rules count
    whose groups occur together in one of ``support_one_in`` orders or more."""
    work_root(orders.sparkSession)
    named = orders.where(F.col("order_id").isNotNull() & F.col(group).isNotNull())
    baskets = named.groupBy("order_id").agg(F.collect_set(group).alias("items")).select("items").checkpoint()
    total = baskets.count()
    schema = "antecedent array<string>, consequent string, n_orders long, confidence double, lift double"
    if not total:
        return orders.sparkSession.createDataFrame([], schema)
    # Half an order below the least count, so that rounding can't raise it.
    least = -(-total // support_one_in) - 0.5
    model = FPGrowth(itemsCol="items", minSupport=least / total, minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("n_orders"), "confidence", "lift",
    )


def bought_together_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which product groups are bought together in one order."""
    return bought_together(order_lines(spark, folder))
