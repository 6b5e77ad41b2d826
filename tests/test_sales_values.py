"""Sales and customer jobs over a small made-up shop, against answers worked out by hand.

It holds a repeated line, a status and an e-mail address to clean, a late order, an
order without a date and one without a customer, and null and negative prices.
"""

from __future__ import annotations

import datetime as dt

import pytest

from martlet.plans import sales

CUSTOMERS = [
    (1, "Ada", "Ada@X.io ", "2025-01-01", "2025-01-01"),
    (1, "Ada", "Ada@X.io ", "2025-01-01", "2025-01-02"),
    (1, "Ada L", "Ada@X.io ", "2025-01-01", "2025-01-03"),
    (2, "Bo", "ada@x.io", "2025-01-10", "2025-01-10"),
    (3, "Cy", None, None, "2025-01-01"),
]
ORDERS = [
    (10, 1, "2025-01-05", "pending", "2025-01-05 12:00:00"),
    (10, 1, "2025-01-05", " Completed", "2025-01-06"),
    (11, 2, "2025-01-05", "completed", "2025-01-05"),
    (12, 1, "2025-01-07", "completed", "2025-01-20"),
    (13, None, "2025-01-07", "completed", "2025-01-07"),
    (14, 3, "2025-01-07", "returned", "2025-01-07"),
    (15, 2, None, "completed", "2025-01-08"),
]
LINES = [
    (1, 10, "a", 10.0, 2, "2025-01-05"), (1, 10, "a", 10.0, 2, "2025-01-05"),
    (2, 10, "b", 5.0, 4, "2025-01-05"), (3, 11, "a", 10.0, 2, "2025-01-05"),
    (4, 11, "c", None, 1, "2025-01-05"), (5, 12, "a", 10.0, 1, "2025-01-20"),
    (6, 13, "b", 5.0, 3, "2025-01-07"), (7, 14, "a", 10.0, 9, "2025-01-07"),
    (8, 15, "c", -3.0, 2, "2025-01-08"),
]


def jan(day: int) -> dt.date:
    return dt.date(2025, 1, day)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, rows, columns, dates in (
            ("shop_customers", CUSTOMERS, "customer_id long, customer_name string, email string, "
                                          "signup_date string, ingested_at string", "signup_date"),
            ("shop_orders", ORDERS, "order_id long, customer_id long, order_date string, status string, "
                                    "ingested_at string", "order_date"),
            ("shop_order_lines", LINES, "item_id long, order_id long, product_id string, price double, "
                                        "quantity int, ingested_at string", None)):
        frame = spark.createDataFrame(rows, columns)
        frame = frame.withColumn("ingested_at", frame.ingested_at.cast("timestamp"))
        if dates:
            frame = frame.withColumn(dates, frame[dates].cast("date"))
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    sales.top_products_daily_job: [
        (jan(5), 1, "a", 40.0, 4), (jan(5), 2, "b", 20.0, 4), (jan(5), 3, "c", None, 1),
        (jan(7), 1, "b", 15.0, 3), (jan(7), 2, "a", 10.0, 1)],
    sales.daily_sales_rolling_7d_job: [
        (jan(5), 60.0, 2, 60.0, 2, 30.0), (jan(6), 0.0, 0, 60.0, 2, 30.0), (jan(7), 25.0, 2, 85.0, 4, 21.25)],
    sales.daily_sales_by_status_job: [
        (jan(5), 2, 60.0, 0, 0.0, 0, 0.0, 0, 0.0, 0, 0.0, 2),
        (jan(7), 2, 25.0, 1, 90.0, 0, 0.0, 0, 0.0, 0, 0.0, 3)],
    sales.monthly_sales_rollup_job: [
        ("month", jan(1), None, 5, 175.0, 22, 3), ("month_status", jan(1), "completed", 4, 85.0, 13, 2),
        ("month_status", jan(1), "returned", 1, 90.0, 9, 1), ("total", None, None, 5, 175.0, 22, 3)],
    sales.revenue_pareto_job: [(1, 50.0, 1, 50.0, 0.78125, 0.5), (2, 14.0, 2, 64.0, 1.0, 1.0)],
    sales.customer_spend_deciles_job: [(1, 50.0, 6), (2, 14.0, 1)],
    sales.repeat_purchase_rate_by_product_job: [("a", 2, 1, 0.5), ("b", 1, 0, 0.0), ("c", 1, 0, 0.0)],
    sales.late_arriving_orders_job: [(12, jan(7), dt.datetime(2025, 1, 20), 312.0, jan(1))],
    sales.price_anomalies_job: [
        (4, 11, "c", None, None, "null_price"), (8, 15, "c", -3.0, None, "negative_price")],
    sales.customer_top_product_job: [(1, "b", 4, 20.0), (2, "c", 3, -6.0)],
    sales.shared_email_customers_job: [("ada@x.io", 2, [1, 2])],
    sales.customer_order_intervals_job: [(1, 2, 2, 2, 2.0, 2.0)],
    sales.signup_to_first_order_job: [(1, jan(1), jan(5), 4, 2), (2, jan(10), jan(5), -5, 0)],
    sales.customer_history_job: [
        (1, 1, "Ada", "Ada@X.io ", jan(1), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3), False, []),
        (1, 2, "Ada L", "Ada@X.io ", jan(1), dt.datetime(2025, 1, 3), None, True, ["customer_name"]),
        (2, 1, "Bo", "ada@x.io", jan(10), dt.datetime(2025, 1, 10), None, True, []),
        (3, 1, "Cy", None, None, dt.datetime(2025, 1, 1), None, True, [])],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_values(spark, shop, job):
    assert sorted((tuple(r) for r in job(spark, shop).collect()), key=str) == sorted(EXPECTED[job], key=str)


def test_current_tables_are_stored_and_a_rerun_changes_nothing(spark, shop):
    for job, table, size in ((sales.customers_current_job, "dw.customers_current", 3),
                             (sales.orders_current_job, "dw.orders_current", 6)):
        first = sorted(job(spark, shop).collect(), key=str)
        job(spark, shop)
        assert sorted(spark.table(table).collect(), key=str) == first and len(first) == size


def test_a_month_recomputed_alone_leaves_the_others(spark, shop, sf_small):
    every = sales.rfm_monthly_snapshots_job(spark, sf_small)
    months = {r.snapshot_date: r["count"] for r in every.groupBy("snapshot_date").count().collect()}
    small = sales.rfm_monthly_snapshots_job(spark, shop, month_end="2025-01-31").collect()
    assert {(r.customer_id, r.recency_days, r.purchase_frequency, r.total_monetary_amount) for r in small} \
        == {(1, 24, 2, 50.0), (2, 26, 1, 20.0), (3, 24, 1, 90.0)}
    sales.rfm_monthly_snapshots_job(spark, sf_small, month_end="2025-01-31")
    again = sales.rfm_monthly_snapshots_job(spark, sf_small, month_end="2025-01-31")
    assert {r.snapshot_date: r["count"] for r in again.groupBy("snapshot_date").count().collect()} == months
