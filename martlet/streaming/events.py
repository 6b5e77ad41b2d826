"""Append the collector's raw events to the run-event table as a stream.

Two file-sink streams read the same feed: valid events go to the event table,
malformed deliveries to a quarantine table.  The file sink commits each
micro-batch's files in its own metadata log together with the source offsets,
so a restart from the checkpoint neither loses nor repeats a delivery.  No
per-run state is kept: late and redelivered events are stored as they come
and the batch lineage jobs resolve them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.lineage.parse import PARSED_COLUMNS, parse_events
from martlet.session import run_folder
from martlet.sources import tables
from martlet.streaming.intake import read_table_stream


@dataclass(frozen=True)
class EventStreamPaths:
    events: str
    quarantine: str
    checkpoints: str


def default_paths(spark: SparkSession) -> EventStreamPaths:
    root = run_folder(spark, "streams", "lineage_event_stream")
    return EventStreamPaths(f"{root}/events", f"{root}/quarantine", f"{root}/checkpoints")


def start_event_stream(spark: SparkSession, base_dir: str, paths: EventStreamPaths,
                       max_files_per_trigger: int | None = None):
    """Start both sinks with ``availableNow``; returns the two queries."""
    feed = read_table_stream(spark, base_dir, tables.EVENT_FEED, max_files_per_trigger)
    parsed = parse_events(feed.select("feed_seq", "received_at", "payload"))
    valid = parsed.where(F.col("corrupt_record").isNull()).select("feed_seq", *PARSED_COLUMNS)
    invalid = parsed.where(F.col("corrupt_record").isNotNull()) \
        .select("feed_seq", "received_at", "payload")
    q1 = (valid.writeStream.format("parquet").option("path", paths.events)
          .option("checkpointLocation", f"{paths.checkpoints}/events")
          .trigger(availableNow=True).start())
    q2 = (invalid.writeStream.format("parquet").option("path", paths.quarantine)
          .option("checkpointLocation", f"{paths.checkpoints}/quarantine")
          .trigger(availableNow=True).start())
    return q1, q2


def lineage_event_stream_job(spark: SparkSession, base_dir: str,
                             paths: EventStreamPaths | None = None) -> DataFrame:
    """Stream the raw feed into the event table; return the stored events."""
    paths = paths or default_paths(spark)
    for q in start_event_stream(spark, base_dir, paths):
        q.awaitTermination()
    return spark.read.parquet(paths.events).select("feed_seq", *PARSED_COLUMNS)
