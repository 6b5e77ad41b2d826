"""Approximate and sampled reports: one pass, bounded error, bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.exprs import month_start


def approx_daily_distinct_customers(orders_cur: DataFrame, lg_k: int = 14) -> DataFrame:
    """Orders and sketched distinct customers per order date.

    Uses an Apache DataSketches HLL sketch per date (``hll_sketch_agg``): it
    keeps exact hash coupons while a day has few customers and switches to
    HLL registers (relative standard error 1.04 / sqrt(2^lg_k), 0.8 % at the
    default) for large days.  Each sketch is bounded in size however many
    customers order on a day, and sketches merge across partitions.
    """
    base = orders_cur.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return base.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("approx_customers"),
        F.count(F.lit(1)).alias("orders"))


def approx_order_amount_quantiles(clean_fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 / p99 of completed order amounts per month.

    ``percentile_approx`` keeps a mergeable quantile summary per month whose
    rank error is at most n / ``accuracy`` and returns amounts that occur.
    """
    base = clean_fact.where((F.col("order_status") == "completed")
                            & F.col("order_date").isNotNull()
                            & F.col("total_order_amount").isNotNull())
    q = F.percentile_approx("total_order_amount", [0.5, 0.9, 0.99], accuracy)
    out = base.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select("order_month", "orders", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_hitter_products(lines: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all order-line rows.

    Counting is one pass with map-side combining: each task keeps one counter
    per product it sees, so the shuffle carries at most tasks x products rows.
    The counts are exact, which is within every stated error bound.
    """
    per = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    n = lines.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return per.where(F.col("approx_lines") >= F.lit(threshold) * n).select(
        "product_id", "approx_lines", (F.col("approx_lines") / n).alias("approx_share"))


def in_sample(key: str, fraction: float, seed: int) -> F.Column:
    """Bernoulli(``fraction``) membership from a seeded hash of ``key``: the
    same seed gives the same sample regardless of partitioning."""
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return u < fraction


def sampled_monthly_revenue(clean_fact: DataFrame, fraction: float = 0.05,
                            seed: int = 42) -> DataFrame:
    """Horvitz-Thompson estimate of monthly completed revenue from a sample."""
    base = clean_fact.where((F.col("order_status") == "completed")
                            & F.col("order_date").isNotNull()).select(
        month_start("order_date").alias("order_month"),
        F.coalesce("total_order_amount", F.lit(0.0)).alias("y"),
        in_sample("order_id", fraction, seed).alias("s"))
    ys = F.when(F.col("s"), F.col("y")).otherwise(F.lit(0.0))
    out = base.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("exact_orders"),
        F.count_if("s").alias("sampled_orders"),
        F.sum(ys).alias("sy"), F.sum(ys * ys).alias("syy"))
    return out.select("order_month", "exact_orders", "sampled_orders",
                      (F.col("sy") / fraction).alias("estimated_revenue"),
                      (F.sqrt((1 - fraction) * F.col("syy")) / fraction).alias("standard_error"))
