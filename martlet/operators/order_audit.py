"""How orders changed over their deliveries, and why two builds of the order fact differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.exprs import MICROS_PER_DAY, date_midnight_micros, hours_between, status_clean
from martlet.operators.ordering import global_position


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """How often orders go from one status to another, and the median hours it takes.

    Statuses count as cleaned; of deliveries at the same time the greatest counts.  Deliveries that
    repeat a status extend its stay.  Medians come from places in one distributed
    sort, so a common transition isn't gathered in a task.
    """
    at = (orders.where("status IS NOT NULL").groupBy("order_id", "ingested_at")
          .agg(F.max(status_clean()).alias("to_status")))
    by_time = Window.partitionBy("order_id").orderBy("ingested_at")
    stays = (at.withColumn("from_status", F.lag("to_status").over(by_time))
             .where("from_status IS NULL OR from_status <> to_status"))
    kind = ["from_status", "to_status"]
    steps = stays.withColumn("hours", hours_between(F.lag("ingested_at").over(by_time), "ingested_at")) \
        .where("from_status IS NOT NULL")
    placed = global_position(steps, [F.col(c) for c in (*kind, "hours", "order_id", "ingested_at")], position="place")
    counts = placed.groupBy(*kind).agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"),
                                       F.min("place").alias("first"))
    middle = F.array_distinct(F.array(*(F.col("first") + F.floor((F.col("transitions") - k) / 2) for k in (1, 0))))
    medians = (counts.select(F.explode(middle).alias("place")).join(placed, "place")
               .groupBy(*kind).agg(F.avg("hours").alias("median_hours")))
    return counts.drop("first").join(medians, kind)


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that several rows have."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(key)


def order_fact_reconciliation(raw_fact: DataFrame, clean_fact: DataFrame, customers: DataFrame, orders: DataFrame,
                              lines: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Orders whose completed revenue differs between the raw and the clean fact, with the reasons."""
    total = lambda fact, name: fact.where("order_status = 'completed'").groupBy("order_id").agg(
        F.sum("total_order_amount").alias(name))
    zero = lambda name: F.coalesce(name, F.lit(0.0))
    differing = (total(raw_fact, "reference_revenue").join(total(clean_fact, "clean_revenue"), "order_id", "full")
                 .select("order_id", *(zero(c).alias(c) for c in ("reference_revenue", "clean_revenue")))
                 .withColumn("difference", F.col("reference_revenue") - F.col("clean_revenue"))
                 .where(F.abs("difference") > tolerance))
    unclean = (status_clean() == "completed") & (F.col("status") != "completed")
    of_orders = (orders.join(_repeated(customers, "customer_id").withColumn("again", F.lit(True)), "customer_id", "left")
                 .groupBy("order_id").agg((F.count(F.lit(1)) > 1).alias("repeated_order"),
                                          F.bool_or(F.coalesce("again", F.lit(False))).alias("repeated_customer"),
                                          F.bool_or(F.coalesce(unclean, F.lit(False))).alias("unclean_status")))
    of_lines = (lines.join(_repeated(lines, "item_id"), "item_id", "left_semi").select("order_id").distinct()
                .withColumn("repeated_line", F.lit(True)))
    reasons = ("repeated_order", "repeated_line", "repeated_customer", "unclean_status")
    return (differing.join(of_orders, "order_id", "left").join(of_lines, "order_id", "left")
            .select(*differing.columns, *(F.coalesce(c, F.lit(False)).alias(c) for c in reasons)))


def customer_orders_as_ordered(clean_fact: DataFrame, history: DataFrame) -> DataFrame:
    """The clean fact with each customer's name and email as they were at the end of the order's date.

    Orders older than a customer's first version take that one, and those without a date
    the current one.  ``changed_since`` tells whether name or email are different now.
    """
    versions = history.groupBy("customer_id").agg(F.array_sort(F.collect_list(
        F.struct("version", "valid_from", "customer_name", "email"))).alias("versions"))
    ends = date_midnight_micros("order_date") + MICROS_PER_DAY
    then = F.filter("versions", lambda v: F.coalesce(F.unix_micros(v["valid_from"]) < ends, F.lit(True)))
    fact = clean_fact.select("order_id", "customer_id", "order_date", "total_order_amount")
    found = (fact.join(versions, "customer_id", "left").withColumn("now", F.try_element_at("versions", F.lit(-1)))
             .withColumn("then", F.coalesce(F.try_element_at(then, F.lit(-1)), F.col("versions")[0])))
    same: Column = F.col("then.customer_name").eqNullSafe(F.col("now.customer_name")) \
        & F.col("then.email").eqNullSafe(F.col("now.email"))
    return found.select("order_id", "customer_id", "order_date", F.col("then.version").alias("customer_version"),
                        "then.customer_name", F.col("then.email").alias("customer_email"),
                        F.when(F.col("then").isNotNull(), ~same).alias("changed_since"), "total_order_amount")
