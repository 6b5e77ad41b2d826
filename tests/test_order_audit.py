"""Orders over their deliveries, persons behind accounts and periods compared, worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from martlet.operators import current, customers, history, order_audit, periods
from martlet.operators.fact import customer_orders, customer_orders_clean
from martlet.plans import sales

D = dt.date
CUSTOMERS = "customer_id long, customer_name string, email string, signup_date date, ingested_at timestamp"
ORDERS = "order_id long, customer_id long, order_date date, status string, ingested_at timestamp"
LINES = "item_id long, order_id long, product_id string, price double, quantity int, ingested_at timestamp"


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def test_status_steps_and_their_median_length(spark):
    rows = [(1, "pending", at(1)), (1, " Pending ", at(2)), (1, "completed", at(3)), (1, "completed", at(3)),
            (2, "pending", at(1)), (2, "completed", at(1, 10)), (2, "returned", at(4)), (2, None, at(5)),
            (3, "cancelled", at(1)), (3, "pending", at(1)), (3, "completed", at(1, 4)), (3, "pending", at(2)),
            (3, "completed", at(2, 6)), (4, "completed", at(1))]
    orders = spark.createDataFrame([(o, 1, None, s, t) for o, s, t in rows], ORDERS)
    found = {(r.from_status, r.to_status): (r.transitions, r.orders, r.median_hours)
             for r in order_audit.order_status_transitions(orders).collect()}
    assert found == {("pending", "completed"): (4, 3, 8.0), ("completed", "returned"): (1, 1, 62.0),
                     ("completed", "pending"): (1, 1, 20.0)}


def test_differing_orders_say_why(spark):
    people = spark.createDataFrame([(1, "A", "a@x.io", None, at(1)), (2, "B", "b@x.io", None, at(1)), (2, "B2", "b@x.io", None, at(2))], CUSTOMERS)
    orders = spark.createDataFrame([(10, 1, D(2025, 3, 1), "completed", at(1)), (11, 2, D(2025, 3, 1), "completed", at(1)),
                                    (12, 1, D(2025, 3, 1), " Completed", at(1)), (13, 1, D(2025, 3, 1), "completed", at(1)),
                                    (13, 1, D(2025, 3, 1), "returned", at(2)), (14, 1, D(2025, 3, 1), "completed", at(1))], ORDERS)
    lines = spark.createDataFrame([(i, o, "p", 10.0, 1, at(1)) for i, o in ((1, 10), (2, 11), (3, 12), (4, 13), (5, 14), (5, 14))], LINES)
    clean = customer_orders_clean(current.customers_current(people), current.orders_current(orders), current.order_lines_dedup(lines))
    found = order_audit.order_fact_reconciliation(customer_orders(people, orders, lines), clean, people, orders, lines)
    assert {r.order_id: tuple(r)[1:] for r in found.collect()} == {
        11: (20.0, 10.0, 10.0, False, False, True, False), 12: (0.0, 10.0, -10.0, False, False, False, True),
        13: (10.0, 0.0, 10.0, True, False, False, False), 14: (20.0, 10.0, 10.0, False, True, False, False)}


def test_every_differing_order_has_a_reason(spark, sf_small):
    found = sales.order_fact_reconciliation_job(spark, sf_small)
    assert found.count() > 0
    assert found.where("NOT (repeated_order OR repeated_line OR repeated_customer OR unclean_status)").count() == 0


def test_orders_keep_the_customer_of_their_time(spark):
    people = spark.createDataFrame([(1, "Old", "a@x.io", None, at(5)), (1, "New", "a@x.io", None, at(10))], CUSTOMERS)
    fact = spark.createDataFrame([(1, 1, D(2025, 3, 1), 1.0), (2, 1, D(2025, 3, 9), 1.0), (3, 1, D(2025, 3, 10), 1.0),
                                  (4, 1, None, 1.0), (5, 7, D(2025, 3, 9), 1.0)],
                                 "order_id long, customer_id long, order_date date, total_order_amount double")
    found = order_audit.customer_orders_as_ordered(fact, history.customer_history(people.union(people))).collect()
    assert {r.order_id: (r.customer_version, r.customer_name, r.changed_since) for r in found} == {
        1: (1, "Old", True), 2: (1, "Old", True), 3: (2, "New", False), 4: (2, "New", False), 5: (None, None, None)}


def test_accounts_that_ever_shared_an_email_are_one_person(spark):
    chain = [(i, f"user{i}@x.io") for i in range(1, 9)] + [(i + 1, f" USER{i}@x.io ") for i in range(1, 8)]
    shared = [(i, "desk@shop.example") for i in range(100, 2100)]
    alone = [(50, None), (51, None), (52, "no-address"), (53, "no-address"), (54, "own@x.io"), (54, "own@x.io")]
    people = spark.createDataFrame([(i, "N", email, None, at(1)) for i, email in chain + shared + alone], CUSTOMERS)
    found = {r.customer_id: (r.person_id, r.accounts) for r in customers.customer_identity_resolution(people).collect()}
    assert found == {i: (1, 8) for i in range(1, 9)} | {i: (100, 2000) for i in range(100, 2100)} \
        | {i: (i, 1) for i in range(50, 55)}


def test_customers_gained_kept_and_lost(spark):
    draw = random.Random(4)
    rows = [(draw.randint(1, 30_000), D(2025, month, draw.randint(1, 28))) for month in (1, 2, 4) for _ in range(40_000)]
    orders = spark.createDataFrame(rows + [(None, D(2025, 1, 1)), (1, None)], "customer_id long, order_date date")
    found = {r.month.month: tuple(r)[1:] for r in periods.monthly_changes(periods.daily_customers(orders)).collect()}
    by_month = {m: {c for c, d in rows if d.month == m} for m in range(0, 5)}
    assert set(found) == {1, 2, 4}
    for month, figures in found.items():
        now, before = by_month[month], by_month[month - 1]
        for figure, exact in zip(figures, (now, now - before, now & before, before - now)):
            assert abs(figure - len(exact)) <= 0.03 * len(now | before)


def test_changes_between_two_tables(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, None)], "id long, v string")
    new = spark.createDataFrame([(1, "a"), (2, None), (3, None), (5, "e")], "id long, v string")
    assert tuple(history.table_changes(old, new, "id").first()) == (4, 1, 1, 1)
    assert tuple(history.table_changes(None, new, "id").first()) == (4, 4, 0, 0)
