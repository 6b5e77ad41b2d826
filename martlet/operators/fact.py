"""The order fact: one row per order with its customer, amount and units.

Two builds are offered:

* :func:`customer_orders` reproduces the warehouse model over raw staging
  tables exactly, including its behaviour on repeated deliveries (a repeated
  order row doubles its totals; customer versions multiply fact rows).
* :func:`customer_orders_clean` builds the same fact from the current-state
  merges, so repeated deliveries change nothing and each order appears once.

Both aggregate order lines per ``order_id`` *before* joining, which shrinks the
largest input to one row per order ahead of the shuffle join.  Partial sums per
order are exact: a group's total is the sum of per-order partial sums, and a
null partial (no line with both factors) adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.exprs import line_amount

FACT_COLUMNS = [
    "order_id", "customer_id", "customer_name", "customer_email", "order_date",
    "order_status", "total_order_amount", "total_items_count",
]


def _line_totals(lines: DataFrame) -> DataFrame:
    """Per order_id: sum of price x quantity and sum of quantity."""
    return lines.groupBy("order_id").agg(
        F.sum(line_amount("price", "quantity")).alias("amount"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("line_rows"),
    )


def customer_orders(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order fact over raw staging tables, as the warehouse model defines it.

    Lines inner-join order rows on ``order_id``; pairs are grouped by
    (order_id, customer_id, order_date, status) with nulls grouped together;
    the groups left-join customer rows, so the customer columns (including
    ``customer_id``) come from the customer side and are null without a match.
    ``order_id`` is that of the lines.
    """
    per_order = _line_totals(lines.select("order_id", "price", "quantity"))
    details = (
        per_order.join(orders.select("order_id", "customer_id", "order_date", "status"), "order_id", "inner")
        .groupBy("order_id", "customer_id", "order_date", "status")
        .agg(F.sum("amount").alias("total_order_amount"),
             F.sum("units").alias("total_items_count"))
    )
    c = customers.select(
        F.col("customer_id").alias("c_customer_id"),
        F.col("customer_name").alias("c_customer_name"),
        F.col("email").alias("c_email"),
    )
    joined = details.join(c, details["customer_id"] == c["c_customer_id"], "left")
    return joined.select(
        "order_id",
        F.col("c_customer_id").alias("customer_id"),
        F.col("c_customer_name").alias("customer_name"),
        F.col("c_email").alias("customer_email"),
        "order_date",
        F.col("status").alias("order_status"),
        "total_order_amount",
        "total_items_count",
    )


def customer_orders_clean(customers_cur: DataFrame, orders_cur: DataFrame,
                          lines_dedup: DataFrame) -> DataFrame:
    """Order fact from current orders, distinct lines and current customers.

    One row per current order with at least one line.  ``customer_id`` is the
    order's own; name and email come from the current customer row, if any.
    """
    per_order = _line_totals(lines_dedup.select("order_id", "price", "quantity"))
    o = orders_cur.select("order_id", "customer_id", "order_date", "status_clean")
    c = customers_cur.select(
        F.col("customer_id").alias("c_customer_id"),
        F.col("customer_name").alias("customer_name"),
        F.col("email").alias("customer_email"),
    )
    joined = o.join(per_order, "order_id", "inner")
    with_customer = joined.join(c, joined["customer_id"] == c["c_customer_id"], "left")
    return with_customer.select(
        "order_id", "customer_id", "customer_name", "customer_email", "order_date",
        F.col("status_clean").alias("order_status"),
        F.col("amount").alias("total_order_amount"),
        F.col("units").alias("total_items_count"),
        F.col("line_rows").alias("line_count"),
    )
