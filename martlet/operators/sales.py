"""Sales reports over the clean order fact and completed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.exprs import line_amount, month_start, sum_or_zero
from martlet.operators.marts import completed_lines
from martlet.operators.ordering import global_position, with_total_count

KNOWN_STATUSES = ("completed", "returned", "pending", "cancelled")


def top_products_daily(orders_cur: DataFrame, lines_dedup: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest revenue on each order date.

    Revenue ties and null revenue rank by product_id; each date's candidates
    are its products, so a window per date sorts at most the product catalog.
    """
    lines = completed_lines(orders_cur, lines_dedup).where(F.col("order_date").isNotNull())
    per_product = lines.groupBy("order_date", "product_id").agg(
        F.sum(line_amount()).alias("revenue"), F.sum("quantity").alias("units"))
    w = Window.partitionBy("order_date").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "order_date", F.col("rank").cast("int"), "product_id", "revenue", "units")


def monthly_sales_rollup(clean_fact: DataFrame) -> DataFrame:
    """Orders, revenue, units and customers by month and status, with month
    subtotals and a grand total (one ``ROLLUP``)."""
    base = (clean_fact.where(F.col("order_date").isNotNull())
            .select(month_start("order_date").alias("order_month"),
                    F.coalesce("order_status", F.lit("unknown")).alias("status"),
                    "total_order_amount", "total_items_count", "customer_id"))
    rolled = base.rollup("order_month", "status").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_amount").alias("revenue"),
        F.sum("total_items_count").alias("items"),
        F.count_distinct("customer_id").alias("customers"),
    )
    level = (F.when(F.col("_gid") == 0, "month_status").when(F.col("_gid") == 1, "month")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "order_month", "status", "orders", "revenue",
                         "items", "customers")


def daily_sales_rolling_7d(clean_fact: DataFrame) -> DataFrame:
    """Completed revenue and orders per calendar day with trailing 7-day sums.

    Each day's totals are fanned out to the seven days they count towards and
    summed there, so the trailing window is an ordinary distributed
    aggregation instead of a single ordered window.
    """
    done = clean_fact.where((F.col("order_status") == "completed")
                            & F.col("order_date").isNotNull())
    daily = done.groupBy("order_date").agg(
        sum_or_zero("total_order_amount").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("orders"))
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    fanned = daily.select(
        F.explode(F.sequence("order_date", F.date_add("order_date", 6))).alias("order_date"),
        "revenue", "orders")
    trailing = fanned.groupBy("order_date").agg(
        F.sum("revenue").alias("revenue_7d"), F.sum("orders").alias("orders_7d"))
    out = (calendar.join(daily, "order_date", "left").join(trailing, "order_date", "left"))
    return out.select(
        "order_date",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue_7d", F.lit(0.0)).alias("revenue_7d"),
        F.coalesce("orders_7d", F.lit(0)).cast("long").alias("orders_7d"),
        F.when(F.col("orders_7d") > 0, F.col("revenue_7d") / F.col("orders_7d"))
        .alias("avg_order_value_7d"),
    )


def daily_sales_by_status(clean_fact: DataFrame) -> DataFrame:
    """Per order date, orders and revenue of each status side by side."""
    base = clean_fact.where(F.col("order_date").isNotNull())
    status = F.col("order_status")
    aggs = []
    for s in KNOWN_STATUSES:
        hit = status == s
        aggs.append(F.count_if(hit).alias(f"{s}_orders"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("total_order_amount"))), F.lit(0.0))
                    .alias(f"{s}_revenue"))
    other = status.isNull() | ~status.isin(*KNOWN_STATUSES)
    aggs.append(F.count_if(other).alias("other_orders"))
    aggs.append(F.coalesce(F.sum(F.when(other, F.col("total_order_amount"))), F.lit(0.0))
                .alias("other_revenue"))
    aggs.append(F.count(F.lit(1)).alias("all_orders"))
    return base.groupBy("order_date").agg(*aggs)


def customer_completed_revenue(clean_fact: DataFrame) -> DataFrame:
    """Completed revenue per known customer (0 when every amount is null)."""
    return (clean_fact.where((F.col("order_status") == "completed")
                             & F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(sum_or_zero("total_order_amount").cast("double").alias("revenue")))


def revenue_pareto(clean_fact: DataFrame) -> DataFrame:
    """Customers by completed revenue, with cumulative revenue share."""
    revenue = customer_completed_revenue(clean_fact)
    ranked = global_position(revenue, [F.col("revenue").desc(), F.col("customer_id").asc()],
                             position="rank", running_sum_of="revenue",
                             running_sum="cumulative_revenue")
    totals = revenue.agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("total"))
    with_totals = ranked.withColumn("n", totals.select("n").scalar()) \
        .withColumn("total", totals.select("total").scalar())
    return with_totals.select(
        "customer_id", "revenue", F.col("rank").cast("long"), "cumulative_revenue",
        F.when(F.col("total") != 0, F.col("cumulative_revenue") / F.col("total"))
        .alias("cumulative_share"),
        (F.col("rank") / F.col("n")).alias("customer_share"))


def customer_spend_deciles(clean_fact: DataFrame) -> DataFrame:
    """Spend decile 1 (lowest) to 10 per customer by completed revenue."""
    revenue = customer_completed_revenue(clean_fact)
    ranked = with_total_count(global_position(
        revenue, [F.col("revenue").asc(), F.col("customer_id").asc()], position="i"))
    decile = (F.floor((F.col("i") - 1) * 10 / F.col("n")) + 1).cast("int")
    return ranked.select("customer_id", "revenue", decile.alias("decile"))


def repeat_purchase_rate_by_product(orders_cur: DataFrame, lines_dedup: DataFrame) -> DataFrame:
    """Per product, buyers and the share who bought it on two or more days."""
    lines = completed_lines(orders_cur, lines_dedup, ("customer_id", "order_date")) \
        .where(F.col("customer_id").isNotNull())
    per_buyer = lines.groupBy("product_id", "customer_id").agg(
        F.count_distinct("order_date").alias("days"))
    out = per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("days") >= 2).alias("repeat_buyers"))
    return out.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
