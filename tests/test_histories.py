"""Runs traced to their sources, lineage edges over time and restated revenue, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from martlet.lineage import graph, provenance
from martlet.operators.history import daily_revenue_restatement
from tests.test_lineage import ev


def run(run_id, job, begun, ended, inputs, outputs):
    """The START and COMPLETE events of one run; without a start if ``begun`` is None."""
    start = [] if begun is None else [ev(f"s-{run_id}", run_id, "START", begun, job, inputs, outputs)]
    return start + [ev(f"c-{run_id}", run_id, "COMPLETE", ended, job, inputs, outputs, 1)]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_open_stretches_are_the_current_edges(spark, folder, request):
    stored = spark.read.parquet(f"{request.getfixturevalue(folder)}/run_events.parquet")
    edge = ["src_namespace", "src_name", "dst_namespace", "dst_name", "job_namespace", "job_name"]
    current = graph.table_lineage(stored).select(*edge)
    still = provenance.lineage_edge_history(stored).where("removed_at IS NULL").select(*edge)
    assert sorted(map(tuple, still.collect())) == sorted(map(tuple, current.collect()))


DAY = dt.date(2025, 3, 1)


def restated(spark, orders, lines):
    """Reports after 1 and 7 days, by order date and days."""
    at = lambda days: dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=days)
    orders = spark.createDataFrame([(o, 1, date, status, at(d)) for o, date, status, d in orders],
                                   "order_id long, customer_id long, order_date date, status string, ingested_at timestamp")
    lines = spark.createDataFrame([(i, o, "p", price, 1, at(d)) for i, o, price, d in lines],
                                  "item_id long, order_id long, product_id string, price double, quantity int, ingested_at timestamp")
    found = daily_revenue_restatement(orders.union(orders), lines.union(lines), (1, 7)).collect()
    return {(r.order_date.day, r.days_after): tuple(r)[2:] for r in found}


def test_late_orders_and_lines_raise_a_day(spark):
    orders = [(1, DAY, "completed", 0), (2, DAY, " Completed", 3), (3, DAY, "completed", 0)]
    lines = [(10, 1, 5.0, 0), (11, 1, 7.0, 20), (12, 2, 100.0, 3)]  # order 3 has none
    assert restated(spark, orders, lines) == {(1, 1): (1, 5.0, 2, 112.0), (1, 7): (2, 105.0, 2, 112.0)}


def test_a_return_and_a_changed_date_take_orders_off_a_day(spark):
    orders = [(1, DAY, "completed", 0), (1, DAY, "returned", 4), (2, DAY, "completed", 0),
              (2, dt.date(2025, 3, 2), "completed", 10), (3, None, "completed", 0)]
    lines = [(10, 1, 5.0, 0), (11, 2, None, 0), (12, 3, 9.0, 0)]
    assert restated(spark, orders, lines) == {(1, 1): (2, 5.0, 0, 0.0), (1, 7): (1, 0.0, 0, 0.0),
                                              (2, 1): (0, 0.0, 1, 0.0), (2, 7): (0, 0.0, 1, 0.0)}
