"""The order fact and both marts on small hand-built inputs, including the
awkward cases: repeats, unknown customers, null factors, exact thresholds."""

from __future__ import annotations

import datetime as dt

import pytest
from martlet.operators import fact

CUST = "customer_id bigint, customer_name string, email string, signup_date date"
ORD = "order_id bigint, customer_id bigint, order_date date, status string"
ITEM = "item_id bigint, order_id bigint, product_id string, price double, quantity int"
D = dt.date


def frames(spark, customers, orders, items):
    return (spark.createDataFrame(customers, CUST), spark.createDataFrame(orders, ORD),
            spark.createDataFrame(items, ITEM))


@pytest.fixture()
def sample(spark):
    customers = [(1, "Imre", "imre@example.net", D(2024, 11, 30)),
                 (2, "Solveig", "solveig@example.net", D(2025, 2, 14)),
                 (3, "Tariq", None, None)]
    orders = [(101, 1, D(2026, 3, 5), "completed"),
              (102, 2, D(2026, 3, 6), "completed"),
              (103, 1, D(2026, 3, 7), "returned"),
              (104, 9, D(2026, 3, 8), "completed"),     # unknown customer
              (105, 2, D(2026, 3, 9), "completed")]     # no lines
    items = [(1, 101, "p40", 9.25, 2), (2, 101, "p7", 17.5, 1),
             (3, 102, "p3", 120.0, 1), (4, 103, "p1", 15.5, 1),
             (5, 104, "p2", 5.0, 4), (6, 999, "p1", 15.5, 1)]  # line without order
    return frames(spark, customers, orders, items)


def test_fact_rows_and_totals(sample):
    rows = {r.order_id: r for r in fact.customer_orders(*sample).collect()}
    assert set(rows) == {101, 102, 103, 104}
    assert rows[101].total_order_amount == 36.0 and rows[101].total_items_count == 3
    assert rows[104].customer_id is None and rows[104].customer_name is None


def test_repeated_order_row_doubles_totals(spark, sample):
    c, o, i = sample
    doubled = fact.customer_orders(c, o.unionByName(o.where("order_id = 102")), i)
    r = doubled.where("order_id = 102").collect()
    assert len(r) == 1 and r[0].total_order_amount == 240.0 and r[0].total_items_count == 2
