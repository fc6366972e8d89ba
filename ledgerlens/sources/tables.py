"""Named Parquet tables in a folder.

The jobs read four tables: ``order_lines`` (the retail order-line export),
``order_feed`` (the raw message topic replaying order lines),
``order_clean_feed`` (the topic of cleaned order records) and
``patient_records`` (the patient screening file, all text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
ORDER_FEED = "order_feed"
ORDER_CLEAN_FEED = "order_clean_feed"
PATIENT_RECORDS = "patient_records"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_pattern(folder: str, name: str) -> str:
    """A path pattern that matches table ``name`` alone. File streams read a
    folder or a pattern, not a single file, and this reads a table stored as
    one file or as a folder of many alike."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_LINES)


def order_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_FEED)


def patient_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PATIENT_RECORDS)
