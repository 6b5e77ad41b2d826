"""Distinct customers of any period from one small sketch for each day.

A theta sketch of a day's customers can be united with those of other days and
intersected with those of another period, so gained, kept and lost customers follow from
stored sketches; no order is read again.  Sketches are exact up to about
16,000 customers and err by about 1 % beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.exprs import month_start

#: Binary logarithm of the entries that a sketch keeps.
ENTRIES = 14


def daily_customers(orders_cur: DataFrame) -> DataFrame:
    """(order_date, customers): a sketch of the customers who ordered on each day."""
    return (orders_cur.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
            .groupBy("order_date").agg(F.theta_sketch_agg("customer_id", ENTRIES).alias("customers")))


def monthly_changes(days: DataFrame) -> DataFrame:
    """Customers of each month, and who of them came, stayed and went against the month before."""
    months = days.groupBy(month_start("order_date").alias("month")).agg(
        F.theta_union_agg("customers", ENTRIES).alias("now"))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("now").alias("before"))
    found = months.join(before, "month", "left")
    size = F.theta_sketch_estimate
    none = F.lit(0).cast("long")
    return found.select(
        "month", size("now").alias("customers"),
        F.coalesce(size(F.theta_difference("now", "before")), size("now")).alias("gained"),
        F.coalesce(size(F.theta_intersection("now", "before")), none).alias("kept"),
        F.coalesce(size(F.theta_difference("before", "now")), none).alias("lost"))
