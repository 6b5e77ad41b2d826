"""Alerts for runs that stay open: when they are raised, closed and withdrawn."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import tempfile

import pytest

from martlet.streaming.stuck_runs import merge_open_run_state, open_run_state, streaming_stuck_run_alerts_job, stuck_run_alerts
from martlet.streaming.upsert import KeyedState

DAY = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def _delivery(seq: int, received: float, run: str, kind: str, happened: float) -> tuple:
    event = {"run_id": run, "event_type": kind, "event_time": _at(happened).isoformat(), "job_namespace": "shop",
             "job_name": f"job of {run}", "inputs": [], "outputs": [], "column_map": []}
    return seq, _at(received), json.dumps(event)


# Made up for the test: each run shows one way to end, or not to.
FEED = [
    _delivery(1, 0, "in time", "START", 0), _delivery(2, 6, "in time", "COMPLETE", 5),
    _delivery(3, 0, "late", "START", 0), _delivery(4, 7, "late", "FAIL", 7), _delivery(5, 8, "late", "FAIL", 7),
    _delivery(6, 1, "never", "START", 0), _delivery(7, 2, "never", "START", 0),
    _delivery(8, 9, "heard of late", "START", 1), _delivery(9, 9, "heard of late", "COMPLETE", 2),
    _delivery(10, 5, "not due yet", "START", 4),
    _delivery(11, 3, "no start", "FAIL", 3),
    (12, _at(9.5), "{ cut off"),
]
ALERTS = {("late", _at(6), _at(7)), ("never", _at(6), None)}


def _found(alerts) -> set:
    utc = lambda x: x and x.astimezone(dt.timezone.utc)
    return {(r.run_id, utc(r.due_at), utc(r.closed_at)) for r in alerts.collect()}


@pytest.mark.parametrize("order", [FEED, FEED[::-1], FEED[1::2] + FEED[::2] + FEED[:4]])
def test_alerts_do_not_depend_on_how_the_feed_is_cut(spark, order):
    sink = KeyedState(tempfile.mkdtemp(prefix="open-runs-") + "/state", open_run_state, merge_open_run_state)
    for number, part in enumerate(itertools.batched(order, 5)):
        sink(spark.createDataFrame(list(part), "feed_seq long, received_at timestamp, payload string"), number)
    assert _found(stuck_run_alerts(sink.read(spark))) == ALERTS


def test_an_invalid_delivery_makes_alerts_fall_due(spark):
    state = lambda rows: open_run_state(spark.createDataFrame(rows, "feed_seq long, received_at timestamp, payload string"))
    assert _found(stuck_run_alerts(state(FEED[5:7]))) == set()
    assert _found(stuck_run_alerts(state([*FEED[5:7], FEED[-1]]))) == {("never", _at(6), None)}


def test_a_restart_raises_no_second_alert_and_withdraws_disproved_ones(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    for rows, expected in ((FEED, ALERTS), (FEED[5:7], ALERTS),
                           ([_delivery(13, 5, "never", "COMPLETE", 5)], ALERTS - {("never", _at(6), None)})):
        spark.createDataFrame(rows, "feed_seq long, received_at timestamp, payload string") \
            .write.mode("append").parquet(f"{root}/event_feed.parquet")
        assert _found(streaming_stuck_run_alerts_job(spark, root, f"{root}/state")) == expected
