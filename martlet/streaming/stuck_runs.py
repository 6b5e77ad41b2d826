"""Alerts for runs that are still open long after they started.

The state holds one row per run: its first START delivery and its first end, both by
time of receipt.  The feed's own clock is the latest receipt of any delivery, so a run's
alert falls due as soon as anything later arrives, whether or not the run is heard of
again.  All parts of the state are minima and maxima: redelivered events, the order of
the feed and restarts change nothing, and an alert is withdrawn when a delivery that is
read later shows that the run had ended in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.lineage.parse import parse_events
from martlet.session import run_folder
from martlet.sources import tables
from martlet.streaming.intake import run_stream
from martlet.streaming.upsert import KeyedState

MAX_OPEN_HOURS = 6


def open_run_state(batch: DataFrame) -> DataFrame:
    """What a batch tells of each run; invalid deliveries only move the clock, under a null run."""
    events = parse_events(batch.select("feed_seq", "received_at", "payload"))
    start = F.struct("received_at", "feed_seq", "event_time", "job_namespace", "job_name")
    return events.groupBy("run_id").agg(
        F.min(F.when(F.col("event_type") == "START", start)).alias("start"),
        F.min(F.when(F.col("event_type").isin("COMPLETE", "FAIL"), F.col("received_at"))).alias("ended_at"),
        F.max("received_at").alias("heard_at"))


def merge_open_run_state(states: DataFrame) -> DataFrame:
    return states.groupBy("run_id").agg(F.min("start").alias("start"), F.min("ended_at").alias("ended_at"),
                                        F.max("heard_at").alias("heard_at"))


def stuck_run_alerts(state: DataFrame, max_open_hours: int = MAX_OPEN_HOURS) -> DataFrame:
    """One row per run that had no end by ``due_at``, once the feed has gone past that time.

    A run is due ``max_open_hours`` after its start, or when its start is received, if
    that is later.  ``closed_at`` is when its end was received after all.
    """
    due = F.greatest(F.col("start.event_time") + F.make_dt_interval(hours=F.lit(max_open_hours)), "start.received_at")
    now = state.agg(F.max("heard_at")).scalar()
    return (state.where(F.col("start").isNotNull()).withColumn("due_at", due)
            .where((F.col("due_at") < now) & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("due_at"))))
            .select("run_id", "start.job_namespace", "start.job_name", F.col("start.event_time").alias("started_at"),
                    "due_at", F.col("ended_at").alias("closed_at")))


def streaming_stuck_run_alerts_job(spark: SparkSession, base_dir: str, state_path: str | None = None) -> DataFrame:
    """Alerts for runs open for over six hours, from the raw event feed read as a stream."""
    sink = KeyedState(state_path or run_folder(spark, "state", "open_runs"), open_run_state, merge_open_run_state)
    run_stream(spark, base_dir, tables.EVENT_FEED, sink, "stuck_run_alerts")
    return stuck_run_alerts(sink.read(spark))
