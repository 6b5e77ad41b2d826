"""Runnable sales jobs: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the delivered tables (``shop_customers``, ``shop_orders``,
``shop_order_lines``).  Jobs that publish a table write it atomically and
return the stored table; the others return their (lazy) result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import rfm
from martlet.operators import approx, baskets, churn, predict
from martlet.operators import customers as cust
from martlet.operators import marts, order_audit, periods, quality, sales
from martlet.operators.fact import customer_orders as raw_customer_orders
from martlet.operators.history import customer_history, daily_revenue_restatement
from martlet.plans.inputs import clean_fact, customers_current, order_lines_dedup, orders_current
from martlet.sources import tables, warehouse


# ---------------------------------------------------------------- current state

def customers_current_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per customer, newest delivery winning; stored as dw.customers_current."""
    return spark.table(warehouse.write_table(customers_current(spark, base_dir), "customers_current", "dw"))


def customer_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each customer with its period; stored as dw.customer_history."""
    history = customer_history(tables.shop_customers(spark, base_dir))
    return spark.table(warehouse.write_table(history, "customer_history", "dw"))


def orders_current_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per order with a cleaned status; stored as dw.orders_current."""
    return spark.table(warehouse.write_table(orders_current(spark, base_dir), "orders_current", "dw"))


def order_lines_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines without repeated deliveries."""
    return order_lines_dedup(spark, base_dir)


def customer_orders_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean order fact, stored as dw.customer_orders_clean."""
    name = warehouse.write_table(clean_fact(spark, base_dir), "customer_orders_clean", "dw")
    return spark.table(name)


# ---------------------------------------------------------------- product and daily

def product_sales_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product completed revenue, units and orders; stored as dm.product_sales_summary."""
    mart = marts.product_sales_summary(orders_current(spark, base_dir),
                                       order_lines_dedup(spark, base_dir))
    return spark.table(warehouse.write_table(mart, "product_sales_summary", "dm"))


def top_products_daily_job(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return sales.top_products_daily(orders_current(spark, base_dir),
                                    order_lines_dedup(spark, base_dir), k)


def monthly_sales_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.monthly_sales_rollup(clean_fact(spark, base_dir))


def daily_sales_rolling_7d_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.daily_sales_rolling_7d(clean_fact(spark, base_dir))


def daily_sales_by_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.daily_sales_by_status(clean_fact(spark, base_dir))


def daily_revenue_restatement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's completed revenue as first reported, some days later, and now."""
    return daily_revenue_restatement(tables.shop_orders(spark, base_dir), tables.shop_order_lines(spark, base_dir))


def revenue_pareto_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.revenue_pareto(clean_fact(spark, base_dir))


def customer_spend_deciles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.customer_spend_deciles(clean_fact(spark, base_dir))


def repeat_purchase_rate_by_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.repeat_purchase_rate_by_product(orders_current(spark, base_dir),
                                                 order_lines_dedup(spark, base_dir))


# ---------------------------------------------------------------- quality

def staging_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.staging_quality_report(tables.shop_customers(spark, base_dir),
                                          tables.shop_orders(spark, base_dir),
                                          tables.shop_order_lines(spark, base_dir))


def price_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.price_anomalies(order_lines_dedup(spark, base_dir))


def orphan_order_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_order_lines(order_lines_dedup(spark, base_dir),
                                      tables.shop_orders(spark, base_dir))


def orders_without_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orders_without_lines(orders_current(spark, base_dir),
                                        tables.shop_order_lines(spark, base_dir))


def orders_unknown_customer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orders_unknown_customer(orders_current(spark, base_dir),
                                           tables.shop_customers(spark, base_dir))


def late_arriving_orders_job(spark: SparkSession, base_dir: str,
                             threshold_hours: float = 72) -> DataFrame:
    return quality.late_arriving_orders(tables.shop_orders(spark, base_dir), threshold_hours)


# ---------------------------------------------------------------- customers

def customer_email_normalize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.customer_email_normalize(customers_current(spark, base_dir))


def shared_email_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.shared_email_customers(
        cust.customer_email_normalize(customers_current(spark, base_dir)))


def customer_top_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.customer_top_product(orders_current(spark, base_dir),
                                     order_lines_dedup(spark, base_dir))


def customer_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.customer_profile_from(customers_current(spark, base_dir),
                                      orders_current(spark, base_dir),
                                      order_lines_dedup(spark, base_dir),
                                      clean_fact(spark, base_dir))


def customer_order_intervals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.customer_order_intervals(clean_fact(spark, base_dir))


def customer_cohort_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.customer_cohort_retention(clean_fact(spark, base_dir))


def signup_to_first_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.signup_to_first_order(customers_current(spark, base_dir),
                                      clean_fact(spark, base_dir))


def customer_identity_resolution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts grouped into persons by the emails that they ever shared."""
    return cust.customer_identity_resolution(tables.shop_customers(spark, base_dir))


def customer_period_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers gained, kept and lost each month, from stored daily sketches.

    The sketches, a row for each day, lie in one folder in partitions of a month; a
    run replaces only the months that it computes.
    """
    path = warehouse.partition_folder(spark, "dm", "daily_customers", "current")
    days = periods.daily_customers(orders_current(spark, base_dir)).withColumn("month", F.trunc("order_date", "month"))
    warehouse.overwrite_partitions(days.repartition("month"), path, ["month"])
    known = tables.shop_orders(spark, base_dir).select("order_date").distinct()
    return periods.monthly_changes(spark.read.schema(days.schema).parquet(path).join(known, "order_date", "left_semi"))


def customer_orders_as_ordered_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean fact with customers' names and emails of the time."""
    return order_audit.customer_orders_as_ordered(
        clean_fact(spark, base_dir), customer_history(tables.shop_customers(spark, base_dir)))


def order_status_transitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How orders move between statuses, and how fast."""
    return order_audit.order_status_transitions(tables.shop_orders(spark, base_dir))


def order_fact_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that count differently in the raw and the clean fact, and why."""
    return order_audit.order_fact_reconciliation(
        _raw_fact(spark, base_dir), clean_fact(spark, base_dir), tables.shop_customers(spark, base_dir),
        tables.shop_orders(spark, base_dir), tables.shop_order_lines(spark, base_dir))


# ---------------------------------------------------------------- RFM views

def _raw_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_customer_orders(tables.shop_customers(spark, base_dir),
                               tables.shop_orders(spark, base_dir),
                               tables.shop_order_lines(spark, base_dir))


def rfm_segment_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment summary of the RFM mart with its default parameters."""
    return cust.rfm_segment_summary(marts.customer_rfm_analysis(_raw_fact(spark, base_dir)))


def rfm_quintile_scores_job(spark: SparkSession, base_dir: str,
                            as_of: str = rfm.DEFAULT_AS_OF) -> DataFrame:
    return cust.rfm_quintile_scores(clean_fact(spark, base_dir), as_of)


def rfm_monthly_snapshots_job(spark: SparkSession, base_dir: str,
                              month_end: str | None = None) -> DataFrame:
    """Month-end RFM snapshots, stored one partition per snapshot date.

    All runs share one folder.  With ``month_end`` only that month is computed and
    replaced; the other partitions stay as they were.  Returns the months that the
    deliveries span.
    """
    fact = clean_fact(spark, base_dir)
    snapshots = cust.rfm_monthly_snapshots(fact)
    path = warehouse.partition_folder(spark, "dm", "rfm_monthly_snapshots", "current")
    chosen = snapshots.where(F.col("snapshot_date") == F.lit(month_end).cast("date")) if month_end else snapshots
    warehouse.overwrite_partitions(chosen, path, ["snapshot_date"])
    span = fact.where("customer_id is not null").agg(
        F.last_day(F.min("order_date")).alias("first"), F.last_day(F.max("order_date")).alias("last")).first()
    return (spark.read.schema(snapshots.schema).parquet(path).select(*snapshots.columns)
            .where(F.col("snapshot_date").between(F.lit(span["first"]), F.lit(span["last"]))))


def rfm_segment_migration_job(spark: SparkSession, base_dir: str,
                              from_date: str = "2024-12-31",
                              to_date: str = "2025-12-31") -> DataFrame:
    snapshots = cust.rfm_monthly_snapshots(clean_fact(spark, base_dir))
    return cust.rfm_segment_migration(snapshots, from_date, to_date)


# ---------------------------------------------------------------- baskets and sketches

def _baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.baskets(orders_current(spark, base_dir), order_lines_dedup(spark, base_dir))


def product_pair_cooccurrence_job(spark: SparkSession, base_dir: str,
                                  min_orders: int = 3) -> DataFrame:
    return baskets.product_pair_cooccurrence(_baskets(spark, base_dir), min_orders)


def association_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.association_rules(_baskets(spark, base_dir))


def frequent_itemsets_job(spark: SparkSession, base_dir: str,
                          min_support: float = 0.002) -> DataFrame:
    return baskets.frequent_itemsets(_baskets(spark, base_dir), min_support)


def similar_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cp = baskets.customer_product_sets(orders_current(spark, base_dir),
                                       order_lines_dedup(spark, base_dir))
    return baskets.similar_customers(cp)


def approx_daily_distinct_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_customers(orders_current(spark, base_dir))


def approx_order_amount_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_order_amount_quantiles(clean_fact(spark, base_dir))


def approx_heavy_hitter_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_products(tables.shop_order_lines(spark, base_dir))


def sampled_monthly_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.sampled_monthly_revenue(clean_fact(spark, base_dir))


def churn_propensity_job(spark: SparkSession, base_dir: str,
                         as_of: str = "2025-06-30") -> DataFrame:
    """Churn probability per active customer with a 30 % hold-out flag."""
    return churn.churn_propensity(clean_fact(spark, base_dir), as_of)


def customer_behaviour_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict.customer_behaviour_clusters(clean_fact(spark, base_dir))


def product_recommendations_job(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    cur, lines = orders_current(spark, base_dir), order_lines_dedup(spark, base_dir)
    owned = baskets.customer_product_sets(cur, lines, min_products=1)
    return predict.product_recommendations(baskets.baskets(cur, lines), owned, k)


def customer_lifetime_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict.customer_lifetime_value(clean_fact(spark, base_dir))


def daily_demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = marts.completed_lines(orders_current(spark, base_dir),
                                  order_lines_dedup(spark, base_dir))
    return predict.daily_demand_forecast(lines)
