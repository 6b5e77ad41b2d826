"""Histories of delivered rows: which values were valid when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.exprs import MICROS_PER_DAY, date_midnight_micros, line_amount, status_clean, utc_date
from martlet.operators.current import order_lines_dedup, orders_current

CUSTOMER_VALUES = ["customer_name", "email", "signup_date"]


def customer_history(customers: DataFrame) -> DataFrame:
    """Every version of each customer with the period in which it was valid.

    Of deliveries at the same time the greatest values count, nulls lowest.  A
    delivery that repeats the values before it starts no version, so repeated or
    reordered deliveries change nothing.  ``changed_columns`` is empty for the first
    version, and the last one has no ``valid_to``.
    """
    at = customers.groupBy("customer_id", "ingested_at").agg(F.max(F.struct(*CUSTOMER_VALUES)).alias("now"))
    by_time = Window.partitionBy("customer_id").orderBy("ingested_at")
    versions = (at.withColumn("before", F.lag("now").over(by_time))
                .where(F.col("before").isNull() | (F.col("now") != F.col("before"))))
    changed = F.filter(F.array(*[
        F.when(F.col("before").isNotNull() & ~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c))
        for c in CUSTOMER_VALUES]), lambda c: c.isNotNull())
    until = F.lead("ingested_at").over(by_time)
    return versions.select(
        "customer_id", F.row_number().over(by_time).alias("version"), "now.*",
        F.col("ingested_at").alias("valid_from"), until.alias("valid_to"),
        until.isNull().alias("is_current"), changed.alias("changed_columns"))


def daily_revenue_restatement(orders: DataFrame, lines: DataFrame,
                              days_after: Sequence[int] = (1, 7, 30, 90)) -> DataFrame:
    """Completed orders and revenue of each day as known some days later, and as known now.

    A report made ``days_after`` a day sees only what was delivered before that day's
    midnight (UTC): orders with the status and date that they had then, and the lines that had
    come in.  Each version of an order knows how long it was the newest, so all reports
    come from one pass instead of a rebuild for each.
    """
    at = orders.groupBy("order_id", "ingested_at").agg(F.max(F.struct("status", "customer_id", "order_date")).alias("now"))
    until = F.lead("ingested_at").over(Window.partitionBy("order_id").orderBy("ingested_at"))
    versions = at.select("order_id", "now.order_date", "now.status", F.unix_micros("ingested_at").alias("since"),
                         F.unix_micros(until).alias("until"))
    # A report without a number of days is today's: nothing is later than its limit.
    days = F.explode(F.array(*map(F.lit, days_after), F.lit(None)))
    limit = F.coalesce(date_midnight_micros("order_date") + F.col("days_after") * MICROS_PER_DAY, F.lit(2**63 - 1))
    reports = (versions.where((status_clean() == "completed") & F.col("order_date").isNotNull())
               .withColumn("days_after", days).withColumn("limit", limit)
               .where("since < limit AND coalesce(until >= limit, true)").select("order_id", "order_date", "days_after", "limit"))
    amounts = order_lines_dedup(lines).select("order_id", line_amount().alias("amount"),
                                              F.unix_micros("ingested_at").alias("delivered"))
    per_day = (reports.join(amounts, "order_id").where("delivered < limit")
               .groupBy("order_id", "order_date", "days_after").agg(F.sum("amount").alias("amount"))
               .groupBy("order_date", "days_after").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")))
    named = lambda kind: (F.col("orders").alias(f"{kind}_orders"), F.col("revenue").alias(f"{kind}_revenue"))
    return (orders.where("order_date IS NOT NULL").select("order_date").distinct()
            .withColumn("days_after", F.explode(F.array(*map(F.lit, days_after))))
            .join(per_day.select("order_date", "days_after", *named("reported")), ["order_date", "days_after"], "left")
            .join(per_day.where("days_after IS NULL").select("order_date", *named("final")), "order_date", "left")
            .select("order_date", "days_after", *(F.coalesce(c, F.lit(0).cast(kind)).alias(c) for c, kind in (
                ("reported_orders", "long"), ("reported_revenue", "double"), ("final_orders", "long"), ("final_revenue", "double")))))


def orders_by_quarter(orders: DataFrame) -> DataFrame:
    """Each order as ``orders_current`` has it at the end of every quarter (UTC) in which it was delivered.

    ``since`` is the first day of that quarter, and ``until`` that of the order's next one, null
    for its last.  The current orders at the end of any quarter are the rows that span it.
    """
    quarter = F.trunc(utc_date("ingested_at"), "quarter").alias("since")
    ends = orders_current(orders.withColumn("order_id", F.struct("order_id", quarter)))
    by_time = Window.partitionBy("order_id").orderBy("since")
    return (ends.select("order_id.*", *ends.columns[1:])
            .withColumns({"deliveries": F.sum("deliveries").over(by_time), "until": F.lead("since").over(by_time)}))


def table_changes(old: DataFrame | None, new: DataFrame, key: str) -> DataFrame:
    """One row: how many rows ``new`` has, and how many it adds, changes and removes against ``old``.

    Rows are matched by ``key``, which both hold once; nulls are equal.  Without ``old``, all is added.
    """
    packed = lambda rows, name: rows.select(F.col(key).alias(name), F.struct(*new.columns).alias(f"{name}_row"))
    old = new.limit(0) if old is None else old
    both = packed(old, "old").join(packed(new, "new"), F.col("old").eqNullSafe(F.col("new")), "full")
    was, stays = F.col("old_row").isNotNull(), F.col("new_row").isNotNull()
    return both.agg(F.count_if(stays).alias("rows_total"), F.count_if(~was).alias("rows_added"),
                    F.count_if(was & stays & (F.col("old_row") != F.col("new_row"))).alias("rows_changed"),
                    F.count_if(~stays).alias("rows_removed"))
