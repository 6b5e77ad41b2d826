"""Current-state merges of raw deliveries.

Each delivery table can hold several versions of a key and exact repeats.
The merges below keep one current row per key.  They are written as a single
hash aggregation per key (``max``/``min`` of a struct ordered by the version
columns) rather than a window with ``row_number``: the aggregate combines
partially on the map side, so a key with millions of deliveries never has to
be sorted or held in one task.  Because ``max``/``min`` are commutative and
associative the result does not depend on delivery order or batching, which
is what lets the streaming upserts reuse the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.exprs import status_clean

CUSTOMER_VERSION = ["ingested_at", "customer_name", "email", "signup_date"]
ORDER_VERSION = ["ingested_at", "status", "customer_id", "order_date"]
LINE_VERSION = ["ingested_at", "price", "quantity", "order_id", "product_id"]


def customers_current(customers: DataFrame) -> DataFrame:
    """One row per customer_id: the newest delivery wins.

    Ties on ``ingested_at`` go to the greatest (name, email, signup_date),
    nulls lowest.  ``versions`` counts distinct rows of the customer and
    ``first_ingested_at`` is its earliest delivery.
    """
    distinct_rows = customers.select("customer_id", *CUSTOMER_VERSION).dropDuplicates()
    merged = distinct_rows.groupBy("customer_id").agg(
        F.max(F.struct(*CUSTOMER_VERSION)).alias("v"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    return merged.select(
        "customer_id", "v.customer_name", "v.email", "v.signup_date", "v.ingested_at",
        "versions", "first_ingested_at")


def orders_current(orders: DataFrame) -> DataFrame:
    """One row per order_id: the newest delivery's values, with a cleaned status.

    Ties on ``ingested_at`` go to the greatest status (code-point order, nulls
    lowest).  ``deliveries`` counts every row of the order, repeats included.
    """
    merged = orders.groupBy("order_id").agg(
        F.max(F.struct(*ORDER_VERSION)).alias("v"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return merged.select(
        "order_id", "v.customer_id", "v.order_date", "v.status",
        status_clean("v.status").alias("status_clean"), "v.ingested_at", "deliveries")


def order_lines_dedup(lines: DataFrame) -> DataFrame:
    """One row per item_id; ``copies`` counts its deliveries.

    Copies of a line should be identical; if they differ the earliest delivery
    wins, then the least price, then the least quantity (nulls first).
    """
    merged = lines.groupBy("item_id").agg(
        F.min(F.struct(*LINE_VERSION)).alias("v"),
        F.count(F.lit(1)).alias("copies"),
    )
    return merged.select(
        "item_id", "v.order_id", "v.product_id", "v.price", "v.quantity", "v.ingested_at",
        "copies")
