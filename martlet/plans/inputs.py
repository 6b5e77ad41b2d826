"""Frames most jobs start from: current-state merges and the clean fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.operators import current, fact
from martlet.sources import tables


def customers_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current.customers_current(tables.shop_customers(spark, base_dir))


def orders_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current.orders_current(tables.shop_orders(spark, base_dir))


def order_lines_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return current.order_lines_dedup(tables.shop_order_lines(spark, base_dir))


def clean_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order fact over current orders, distinct lines, current customers."""
    return fact.customer_orders_clean(customers_current(spark, base_dir),
                                      orders_current(spark, base_dir),
                                      order_lines_dedup(spark, base_dir))
