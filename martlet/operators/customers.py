"""Customer-level analytics: identity clean-up, purchase behaviour, RFM views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import rfm
from martlet.functions.exprs import line_amount, month_start, sum_or_zero
from martlet.functions.text import email_domain, email_is_valid, normalize_email, normalize_name
from martlet.lineage.graph import connected_components
from martlet.operators.marts import completed_lines
from martlet.operators.ordering import global_position, ntile_of_position, with_total_count
from martlet.operators.sales import customer_spend_deciles
from martlet.session import stored


def customer_email_normalize(customers_cur: DataFrame) -> DataFrame:
    """Canonical email and name per current customer, validity and domain."""
    e = normalize_email("email")
    out = customers_cur.select("customer_id", e.alias("email_normalized"), "customer_name")
    return out.select(
        "customer_id", "email_normalized",
        email_is_valid("email_normalized").alias("email_valid"),
        email_domain("email_normalized").alias("email_domain"),
        normalize_name("customer_name").alias("name_normalized"))


def shared_email_customers(normalized: DataFrame) -> DataFrame:
    """Valid normalized emails used by two or more customers, with the ids."""
    valid = normalized.where(F.col("email_valid"))
    per_email = valid.groupBy("email_normalized").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
    return per_email.where(F.col("customers") >= 2)


def customer_identity_resolution(customers: DataFrame) -> DataFrame:
    """The person behind each account: accounts that ever shared an email, directly or through others.

    ``customers`` holds all deliveries, old versions included.  Each email links its accounts
    to the least of them, so one that thousands share gives a link for each, not for each two.
    """
    emails = (customers.select("customer_id", normalize_email("email").alias("email"))
              .where(email_is_valid("email")).distinct())
    least = emails.groupBy("email").agg(F.min("customer_id").alias("dst"))
    links = emails.join(least, "email").where("customer_id <> dst").select(F.col("customer_id").alias("src"), "dst").distinct()
    linked = connected_components(links).select(F.col("node").alias("customer_id"), F.col("label").alias("person"))
    persons = stored(customers.select("customer_id").distinct().join(linked, "customer_id", "left")
                     .select("customer_id", F.coalesce("person", "customer_id").alias("person_id")))
    return persons.join(persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")), "person_id") \
        .select("customer_id", "person_id", "accounts")


def customer_top_product(orders_cur: DataFrame, lines_dedup: DataFrame) -> DataFrame:
    """Each customer's product with the most completed units (then revenue,
    then least product_id), chosen by one min-of-struct aggregate."""
    lines = completed_lines(orders_cur, lines_dedup, ("customer_id",)) \
        .where(F.col("customer_id").isNotNull())
    per_product = lines.groupBy("customer_id", "product_id").agg(
        sum_or_zero(F.coalesce("quantity", F.lit(0))).cast("long").alias("units"),
        F.coalesce(F.sum(line_amount()), F.lit(0.0)).alias("revenue"))
    best = per_product.groupBy("customer_id").agg(F.min(F.struct(
        (-F.col("units")).alias("neg_units"), (-F.col("revenue")).alias("neg_revenue"),
        F.col("product_id").alias("product_id"))).alias("b"))
    return best.select("customer_id", "b.product_id", (-F.col("b.neg_units")).alias("units"),
                       (-F.col("b.neg_revenue") + F.lit(0.0)).alias("revenue"))


def customer_profile(customers_cur: DataFrame, clean_fact: DataFrame,
                     top_product: DataFrame, deciles: DataFrame) -> DataFrame:
    """One wide row per current customer."""
    ident = customer_email_normalize(customers_cur).select(
        "customer_id", "name_normalized", "email_normalized")
    history = clean_fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(F.when(F.col("order_status") == "completed", F.col("total_order_amount")))
        .alias("completed_revenue"))
    out = (ident.join(history, "customer_id", "left")
           .join(top_product.select("customer_id", F.col("product_id").alias("top_product_id")),
                 "customer_id", "left")
           .join(deciles.select("customer_id", F.col("decile").alias("spend_decile")),
                 "customer_id", "left"))
    return out.select(
        "customer_id", "name_normalized", "email_normalized",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "first_order_date", "last_order_date",
        F.coalesce("completed_revenue", F.lit(0.0)).alias("completed_revenue"),
        "top_product_id", "spend_decile")


def customer_profile_from(customers_cur: DataFrame, orders_cur: DataFrame,
                          lines_dedup: DataFrame, clean_fact: DataFrame) -> DataFrame:
    return customer_profile(customers_cur, clean_fact,
                            customer_top_product(orders_cur, lines_dedup),
                            customer_spend_deciles(clean_fact))


def _completed_dated(clean_fact: DataFrame) -> DataFrame:
    return clean_fact.where((F.col("order_status") == "completed")
                            & F.col("customer_id").isNotNull()
                            & F.col("order_date").isNotNull())


def customer_order_intervals(clean_fact: DataFrame) -> DataFrame:
    """Gaps in days between each customer's consecutive purchase dates.

    The window per customer runs over distinct dates, so its size is bounded by
    the calendar, not by how many orders a (shared) account places.
    """
    dates = _completed_dated(clean_fact).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = dates.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    out = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_dates"),
        F.min("gap").alias("min_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.percentile("gap", 0.5).alias("median_gap_days"))
    return out.where(F.col("order_dates") >= 2).select(
        "customer_id", "order_dates", F.col("min_gap_days").cast("int"),
        F.col("max_gap_days").cast("int"),
        (F.datediff("last", "first") / (F.col("order_dates") - 1)).alias("mean_gap_days"),
        F.col("median_gap_days").cast("double"))


def customer_cohort_retention(clean_fact: DataFrame) -> DataFrame:
    """Monthly retention of cohorts by month of first completed order."""
    months = _completed_dated(clean_fact).select(
        "customer_id", month_start("order_date").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohorts, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    active_counts = active.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    latest = months.agg(F.max("month").alias("m")).select("m").scalar()
    grid = sizes.withColumn("months_since", F.explode(F.sequence(
        F.lit(0), F.months_between(latest, "cohort_month").cast("int"))))
    out = grid.join(active_counts, ["cohort_month", "months_since"], "left")
    return out.select(
        "cohort_month", F.col("months_since").cast("int"), "cohort_customers",
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_customers"))
        .alias("retention"))


def signup_to_first_order(customers_cur: DataFrame, clean_fact: DataFrame) -> DataFrame:
    """Days from signup to first order, and orders within 30 days of signup.

    Orders are first counted per (customer, date) so the join to customers
    carries one row per active day, not one per order.
    """
    per_day = (clean_fact.where(F.col("order_date").isNotNull()
                                & F.col("customer_id").isNotNull())
               .groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n")))
    signed = customers_cur.where(F.col("signup_date").isNotNull()) \
        .select("customer_id", "signup_date")
    joined = per_day.join(signed, "customer_id")
    within = (F.col("order_date") >= F.col("signup_date")) & \
        (F.col("order_date") <= F.date_add("signup_date", 30))
    out = joined.groupBy("customer_id", "signup_date").agg(
        F.min("order_date").alias("first_order_date"),
        F.coalesce(F.sum(F.when(within, F.col("n"))), F.lit(0)).alias("orders_first_30d"))
    return out.select("customer_id", "signup_date", "first_order_date",
                      F.datediff("first_order_date", "signup_date").alias("days_to_first_order"),
                      F.col("orders_first_30d").cast("long"))


# ---------------------------------------------------------------- RFM views

def rfm_segment_summary(rfm_mart: DataFrame) -> DataFrame:
    """Size, spend, recency and frequency per segment of the RFM mart."""
    per_segment = rfm_mart.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_monetary_amount").alias("total_monetary_amount"),
        F.avg("recency_days").alias("average_recency_days"),
        F.avg("purchase_frequency").alias("average_frequency"))
    total = rfm_mart.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return per_segment.withColumn("share_of_customers", F.col("customers") / total)


def rfm_quintile_scores(clean_fact: DataFrame, as_of: str = rfm.DEFAULT_AS_OF) -> DataFrame:
    """Quintile scores 1-5 on recency, frequency and spend per customer."""
    base = clean_fact.where(F.col("customer_id").isNotNull())
    metrics = base.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_date").alias("frequency"),
        sum_or_zero("total_order_amount").cast("double").alias("monetary"))
    metrics = with_total_count(metrics)
    r = global_position(metrics, [F.col("recency_days").desc_nulls_first(),
                                  F.col("customer_id").asc()], position="r_pos")
    f = global_position(metrics.select("customer_id", "frequency"),
                        [F.col("frequency").asc(), F.col("customer_id").asc()], position="f_pos")
    m = global_position(metrics.select("customer_id", "monetary"),
                        [F.col("monetary").asc(), F.col("customer_id").asc()], position="m_pos")
    joined = r.join(f.select("customer_id", "f_pos"), "customer_id") \
        .join(m.select("customer_id", "m_pos"), "customer_id")
    scored = joined.select(
        "customer_id", "recency_days", "frequency", "monetary",
        ntile_of_position("r_pos", "n", 5).alias("r_score"),
        ntile_of_position("f_pos", "n", 5).alias("f_score"),
        ntile_of_position("m_pos", "n", 5).alias("m_score"))
    return scored.withColumn("rfm_cell", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"),
        F.col("m_score").cast("string")))


def rfm_monthly_snapshots(clean_fact: DataFrame,
                          thresholds: rfm.RfmThresholds = rfm.DEFAULT_THRESHOLDS) -> DataFrame:
    """RFM metrics and segment of every customer at each month end.

    Orders are first reduced to one row per (customer, month); each customer
    is then expanded over the months from its first order to the last month
    of the data, and running sums per customer (a window over at most the
    number of months) give the metrics as of each month end.
    """
    base = clean_fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_month = base.groupBy("customer_id", month_start("order_date").alias("month")).agg(
        F.count_distinct("order_date").alias("dates"),
        F.sum("total_order_amount").alias("amount"),
        F.max("order_date").alias("latest"))
    last_month = base.agg(F.max(month_start("order_date")).alias("m")).select("m").scalar()
    firsts = per_month.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    grid = firsts.select("customer_id", F.explode(F.sequence(
        "first_month", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = grid.join(per_month, ["customer_id", "month"], "left")
    w = Window.partitionBy("customer_id").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = filled.select(
        "customer_id", F.last_day("month").alias("snapshot_date"),
        F.sum(F.coalesce("dates", F.lit(0))).over(w).alias("purchase_frequency"),
        F.coalesce(F.sum("amount").over(w), F.lit(0.0)).alias("total_monetary_amount"),
        F.max("latest").over(w).alias("latest"))
    out = running.withColumn("recency_days", F.datediff("snapshot_date", "latest"))
    out = out.withColumn("total_rfm_score", rfm.total_score(
        "recency_days", "purchase_frequency", "total_monetary_amount", thresholds))
    return out.select(
        "snapshot_date", "customer_id", F.col("recency_days").cast("int"),
        F.col("purchase_frequency").cast("long"), "total_monetary_amount", "total_rfm_score",
        rfm.segment("total_rfm_score", thresholds).alias("customer_segment"))


def rfm_segment_migration(snapshots: DataFrame, from_date: str = "2024-12-31",
                          to_date: str = "2025-12-31") -> DataFrame:
    """Customers moving between segments from one month end to another."""
    to_rows = snapshots.where(F.col("snapshot_date") == F.lit(to_date).cast("date")) \
        .select("customer_id", F.col("customer_segment").alias("to_segment"))
    from_rows = snapshots.where(F.col("snapshot_date") == F.lit(from_date).cast("date")) \
        .select("customer_id", F.col("customer_segment").alias("from_segment"))
    moved = to_rows.join(from_rows, "customer_id", "left") \
        .withColumn("from_segment", F.coalesce("from_segment", F.lit("New")))
    counts = moved.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"))
    # At most (segments + 1) x segments rows: the per-source total is a tiny window.
    per_from = Window.partitionBy("from_segment")
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(per_from))
