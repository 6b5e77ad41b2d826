"""Readers for the delivered input tables.

Every input is one Parquet dataset per table below a base folder.  Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters into the
Parquet scan, so callers should select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_CUSTOMERS = "shop_customers"
SHOP_ORDERS = "shop_orders"
SHOP_ORDER_LINES = "shop_order_lines"
LANDING_LINES = "landing_lines"
RUN_EVENTS = "run_events"
EVENT_FEED = "event_feed"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether ``path`` exists (as a folder, if asked) on the file system it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(place) and (not folder or system.getFileStatus(place).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in folder ``path``; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [found.getPath().getName() for found in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)]


def shop_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SHOP_CUSTOMERS)


def shop_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SHOP_ORDERS)


def shop_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SHOP_ORDER_LINES)


def landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LANDING_LINES)


def run_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RUN_EVENTS)


def event_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EVENT_FEED)
