"""Data-quality checks and exception reports over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.exprs import (
    MICROS_PER_HOUR, date_midnight_micros, month_start,
)
from martlet.functions.text import email_is_valid, normalize_email
from martlet.operators.current import ORDER_VERSION

STANDARD_STATUSES = ("completed", "returned", "pending", "cancelled")


def _repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs in more than one row (one-row frame)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0))
                       .alias("failing_rows"))


def _checks(table: str, totals: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot one row of counters into (table_name, check_name, failing_rows)."""
    stacked = totals.select(
        F.lit(table).alias("table_name"), "total_rows",
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"),
                                     F.col(n).cast("long").alias("failing_rows"))
                            for n in names])).alias("c"))
    return stacked.select("table_name", "c.check_name", "c.failing_rows",
                          F.col("total_rows").cast("long"))


def staging_quality_report(customers: DataFrame, orders: DataFrame,
                           lines: DataFrame) -> DataFrame:
    """Rows failing each fixed check on the three sales tables (15 rows)."""
    email = normalize_email("email")
    c_counts = customers.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("email").isNull()).alias("null_email"),
        F.count_if(F.col("email").isNotNull() & ~email_is_valid(email)).alias("invalid_email"),
        F.count_if(F.col("customer_name").isNull()).alias("null_name"),
    )
    c_counts = c_counts.withColumn(
        "repeated_key", _repeated_key_rows(customers, "customer_id").select("failing_rows").scalar())

    known_customers = customers.select("customer_id").distinct() \
        .withColumn("_known", F.lit(True))
    o = orders.join(known_customers, "customer_id", "left")
    status_ok = F.col("status").isin(*STANDARD_STATUSES)
    o_counts = o.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("_known").isNull())
        .alias("unknown_customer"),
        F.count_if(F.col("order_date").isNull()).alias("null_date"),
        F.count_if(F.col("status").isNull() | ~status_ok).alias("nonstandard_status"),
    )
    o_counts = o_counts.withColumn(
        "repeated_key", _repeated_key_rows(orders, "order_id").select("failing_rows").scalar())

    known_orders = orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    li = lines.join(known_orders, "order_id", "left")
    l_counts = li.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_known").isNull()).alias("unknown_order"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price") <= 0).alias("nonpositive_price"),
        F.count_if(F.col("quantity").isNull()).alias("null_quantity"),
        F.count_if(F.col("quantity") <= 0).alias("nonpositive_quantity"),
    )
    l_counts = l_counts.withColumn(
        "repeated_key", _repeated_key_rows(lines, "item_id").select("failing_rows").scalar())

    return (_checks("shop_customers", c_counts,
                    ["repeated_key", "null_email", "invalid_email", "null_name"])
            .unionByName(_checks("shop_orders", o_counts,
                                 ["repeated_key", "null_customer", "unknown_customer",
                                  "null_date", "nonstandard_status"]))
            .unionByName(_checks("shop_order_lines", l_counts,
                                 ["repeated_key", "unknown_order", "null_price",
                                  "nonpositive_price", "null_quantity",
                                  "nonpositive_quantity"])))


def price_anomalies(lines_dedup: DataFrame) -> DataFrame:
    """Lines with a missing, non-positive, sub-cent or far-from-list price.

    ``list_price`` is the lower median of a product's positive prices with at
    most two decimals.  It is found from (product, price) counts, which
    combine on the map side, so a product holding a large share of all lines
    is never gathered into one task.
    """
    price = F.col("price")
    cents = price * 100
    sub_cent = F.abs(cents - F.round(cents)) > 1e-6
    eligible = lines_dedup.where(price.isNotNull() & (price > 0) & ~sub_cent)
    counts = eligible.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("product_id").orderBy("price") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("product_id")
    cum = counts.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(total))
    list_price = (cum.where(F.col("cum") >= F.ceil(F.col("n") / 2))
                  .groupBy("product_id").agg(F.min("price").alias("list_price")))
    joined = lines_dedup.join(list_price, "product_id", "left")
    lp = F.col("list_price")
    reason = (F.when(price.isNull(), "null_price")
              .when(price < 0, "negative_price")
              .when(price == 0, "zero_price")
              .when(sub_cent, "sub_cent_price")
              .when(lp.isNotNull() & (F.abs(price - lp) > 0.5 * lp), "far_from_list"))
    flagged = joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.select("item_id", "order_id", "product_id", "price", "list_price", "reason")


def orphan_order_lines(lines_dedup: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines whose order_id appears in no order delivery."""
    return lines_dedup.join(orders.select("order_id"), "order_id", "left_anti").select(
        "item_id", "order_id", "product_id", "price", "quantity", "ingested_at")


def orders_without_lines(orders_cur: DataFrame, lines: DataFrame) -> DataFrame:
    """Current orders with no line delivery at all."""
    return orders_cur.join(lines.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "status_clean", "ingested_at")


def orders_unknown_customer(orders_cur: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders whose customer is null or has no customer delivery."""
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    joined = orders_cur.join(known, "customer_id", "left")
    reason = (F.when(F.col("customer_id").isNull(), "null_customer")
              .when(F.col("_known").isNull(), "unknown_customer"))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("order_id", "customer_id", "reason", "order_date", "status_clean"))


def late_arriving_orders(orders: DataFrame, threshold_hours: float = 72) -> DataFrame:
    """Orders first delivered more than ``threshold_hours`` after midnight UTC
    of their (current) order date, with the month a refresh must revisit."""
    per_order = orders.groupBy("order_id").agg(
        F.max(F.struct(*ORDER_VERSION)).alias("v"),
        F.min("ingested_at").alias("first_ingested_at"))
    current = per_order.select("order_id", F.col("v.order_date").alias("order_date"),
                               "first_ingested_at").where(F.col("order_date").isNotNull())
    lateness = (F.unix_micros("first_ingested_at") - date_midnight_micros("order_date")) \
        / F.lit(float(MICROS_PER_HOUR))
    out = current.withColumn("lateness_hours", lateness) \
        .where(F.col("lateness_hours") > threshold_hours)
    return out.select("order_id", "order_date", "first_ingested_at", "lateness_hours",
                      month_start("order_date").alias("order_month"))
