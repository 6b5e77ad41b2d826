"""Runnable lineage jobs over the run-event table: ``job(spark, base_dir)``.

``base_dir`` holds ``run_events`` (and ``event_feed`` for the parser).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.lineage import graph, parse, provenance, runs
from martlet.sources import tables, warehouse


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.run_events(spark, base_dir)


def job_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.job_runs(_events(spark, base_dir))


def job_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.job_summary(runs.job_runs(_events(spark, base_dir)))


def run_duration_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.run_duration_stats(runs.job_runs(_events(spark, base_dir)))


def job_failure_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.job_failure_daily(runs.job_runs(_events(spark, base_dir)))


def stuck_runs_job(spark: SparkSession, base_dir: str, max_open_hours: float = 6) -> DataFrame:
    events = _events(spark, base_dir)
    return runs.stuck_runs(events, runs.job_runs(events), max_open_hours)


def row_count_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.row_count_anomalies(runs.job_runs(_events(spark, base_dir)))


def run_events_compact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run events without repeats, stored as lineage.run_events_compact
    partitioned by event date (swapped in once complete).

    Rows are gathered by date before the write.  Otherwise every task holds some rows of
    each date, and writes a small file for each.
    """
    compacted = runs.compact_events(_events(spark, base_dir))
    name = warehouse.write_table(compacted.hint("rebalance", F.col("event_date")), "run_events_compact",
                                 "lineage", partition_by=["event_date"])
    return spark.table(name).select(*compacted.columns)


def dataset_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.dataset_catalog(_events(spark, base_dir))


def table_lineage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.table_lineage(_events(spark, base_dir))


def table_lineage_closure_job(spark: SparkSession, base_dir: str,
                              direction: str = "downstream") -> DataFrame:
    return graph.table_lineage_closure(_events(spark, base_dir), direction)


def lineage_edge_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each lineage edge of a job appeared and disappeared."""
    return provenance.lineage_edge_history(_events(spark, base_dir))


def run_provenance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All earlier runs that each completed run's data came from."""
    return provenance.run_provenance(_events(spark, base_dir))


def run_delay_chain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which earlier runs held each completed run up."""
    return provenance.run_delay_chain(_events(spark, base_dir))


def column_lineage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.column_lineage(_events(spark, base_dir))


def column_origins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.column_origins(_events(spark, base_dir))


def column_impact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.column_impact(_events(spark, base_dir))


def schema_drift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.schema_drift(_events(spark, base_dir))


def failed_run_impact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    events = _events(spark, base_dir)
    return graph.failed_run_impact(events, runs.job_summary(runs.job_runs(events)))


def stale_datasets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.stale_datasets(_events(spark, base_dir))


def lineage_cycles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.lineage_cycles(_events(spark, base_dir))


def lineage_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.lineage_components(_events(spark, base_dir))


def job_schedule_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.job_schedule_levels(_events(spark, base_dir))


def dangling_datasets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.dangling_datasets(_events(spark, base_dir))


def lineage_event_parse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse.lineage_event_parse(tables.event_feed(spark, base_dir))
