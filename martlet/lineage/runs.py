"""Run histories computed from the run-event table.

Every aggregate here is idempotent (min, max, any), so repeated deliveries of
an event and the order events are stored in never change a result, and no
separate de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.exprs import seconds_between, hours_between, utc_date
from martlet.operators.ordering import global_position


def job_runs(events: DataFrame) -> DataFrame:
    """One row per run: start, end, final state, rows written, duration."""
    et = F.col("event_type")
    is_start = et == "START"
    is_complete = et == "COMPLETE"
    is_end = et.isin("COMPLETE", "FAIL")
    runs = events.groupBy("run_id").agg(
        F.min("job_namespace").alias("job_namespace"),
        F.min("job_name").alias("job_name"),
        F.min(F.when(is_start, F.col("event_time"))).alias("started_at"),
        F.max(F.when(is_end, F.col("event_time"))).alias("ended_at"),
        F.bool_or(is_complete).alias("_complete"),
        F.bool_or(et == "FAIL").alias("_fail"),
        F.max_by(F.when(is_complete, F.col("row_count")),
                 F.when(is_complete, F.struct("event_time", "row_count"))).alias("row_count"),
    )
    state = F.when(F.col("_complete"), "COMPLETE").when(F.col("_fail"), "FAIL") \
        .otherwise("RUNNING")
    return runs.select(
        "run_id", "job_namespace", "job_name", "started_at", "ended_at", state.alias("state"),
        "row_count", seconds_between("started_at", "ended_at").alias("duration_seconds"))


def job_summary(runs: DataFrame) -> DataFrame:
    """Per job: run counts by state and the latest run's state and time."""
    st = F.col("state")
    out = runs.groupBy("job_namespace", "job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(st == "COMPLETE").alias("completed"),
        F.count_if(st == "FAIL").alias("failed"),
        F.count_if(st == "RUNNING").alias("running"),
        F.max(F.struct("started_at", "run_id", "state")).alias("last"),
        F.max(F.when(st == "COMPLETE", F.col("ended_at"))).alias("last_completed_at"),
    )
    return out.select("job_namespace", "job_name", "runs", "completed", "failed", "running",
                      F.col("last.run_id").alias("last_run_id"),
                      F.col("last.state").alias("last_state"),
                      F.col("last.started_at").alias("last_started_at"),
                      "last_completed_at")


def _nearest_rank_at(ranked: DataFrame, keys: list[str], q: float, name: str) -> DataFrame:
    target = ranked.groupBy(*keys).agg(
        (F.min("pos") + F.ceil(F.count(F.lit(1)) * F.lit(q)) - 1).alias("pos"))
    return target.join(ranked.select("pos", "value"), "pos").select(
        *keys, F.col("value").alias(name))


def run_duration_stats(runs: DataFrame) -> DataFrame:
    """Per job over completed runs: count, min, mean, nearest-rank p50/p95, max.

    Durations are globally sorted by (job, duration); each job's nearest-rank
    positions are then looked up by position, so even a job holding most runs
    is never sorted inside a single task.
    """
    keys = ["job_namespace", "job_name"]
    done = runs.where((F.col("state") == "COMPLETE") & F.col("duration_seconds").isNotNull()) \
        .select(*keys, "run_id", F.col("duration_seconds").alias("value"))
    basic = done.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"), F.min("value").alias("min_seconds"),
        F.avg("value").alias("mean_seconds"), F.max("value").alias("max_seconds"))
    ranked = global_position(done, [F.col(k) for k in keys] + [F.col("value"), F.col("run_id")],
                             position="pos")
    p50 = _nearest_rank_at(ranked, keys, 0.5, "p50_seconds")
    p95 = _nearest_rank_at(ranked, keys, 0.95, "p95_seconds")
    out = basic.join(p50, keys).join(p95, keys)
    return out.select(*keys, "runs", "min_seconds", "mean_seconds", "p50_seconds",
                      "p95_seconds", "max_seconds")


def job_failure_daily(runs: DataFrame) -> DataFrame:
    """Runs and failure rate per job and UTC start date."""
    st = F.col("state")
    out = (runs.where(F.col("started_at").isNotNull())
           .groupBy("job_namespace", "job_name", utc_date("started_at").alias("run_date"))
           .agg(F.count(F.lit(1)).alias("runs"),
                F.count_if(st == "COMPLETE").alias("completed"),
                F.count_if(st == "FAIL").alias("failed"),
                F.count_if(st == "RUNNING").alias("running")))
    return out.withColumn("failure_rate", F.col("failed") / F.col("runs"))


def stuck_runs(events: DataFrame, runs: DataFrame, max_open_hours: float = 6) -> DataFrame:
    """Running runs open longer than ``max_open_hours`` at the latest event time."""
    now = events.agg(F.max("event_time").alias("now")).select("now").scalar()
    open_runs = runs.where((F.col("state") == "RUNNING") & F.col("started_at").isNotNull()) \
        .withColumn("open_hours", hours_between(F.col("started_at"), now))
    return open_runs.where(F.col("open_hours") > max_open_hours).select(
        "run_id", "job_namespace", "job_name", "started_at", "open_hours")


def previous_in_order(df: DataFrame, keys: list[str], order: list[str],
                      carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Attach each row's predecessor within ``keys`` in ``order``.

    A distributed lag: rows get a global position in (keys, order) and join
    the row one position earlier; it is the predecessor when its keys match.
    A key holding most of the rows is still spread over many tasks.
    """
    ranked = global_position(df, [F.col(c) for c in keys + order], position="_pos")
    prev = ranked.select((F.col("_pos") + 1).alias("_pos"),
                         *[F.col(k).alias(f"_pk_{k}") for k in keys],
                         *[F.col(c).alias(f"{prefix}{c}") for c in carry])
    joined = ranked.join(prev, "_pos", "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"_pk_{k}").eqNullSafe(F.col(k))
    for c in carry:
        joined = joined.withColumn(f"{prefix}{c}", F.when(same, F.col(f"{prefix}{c}")))
    joined = joined.withColumn("_has_prev", F.coalesce(same, F.lit(False)))
    return joined.drop("_pos", *[f"_pk_{k}" for k in keys])


def row_count_anomalies(runs: DataFrame, drop_ratio: float = 0.5) -> DataFrame:
    """Completed runs writing under ``drop_ratio`` of the job's previous run."""
    keys = ["job_namespace", "job_name"]
    done = runs.where((F.col("state") == "COMPLETE") & F.col("row_count").isNotNull()
                      & F.col("ended_at").isNotNull()) \
        .select(*keys, "run_id", "ended_at", "row_count")
    with_prev = previous_in_order(done, keys, ["ended_at", "run_id"], ["row_count"])
    prev = F.col("prev_row_count")
    hit = with_prev.where(F.col("_has_prev") & (prev > 0)
                          & (F.col("row_count") < prev * drop_ratio))
    return hit.select("run_id", *keys, "ended_at", "row_count",
                      prev.alias("previous_row_count"),
                      (F.col("row_count") / prev).alias("ratio"))


def compact_events(events: DataFrame) -> DataFrame:
    """One row per event_id (least event_time, then event_type, on conflict),
    with its UTC event date."""
    cols = [c for c in events.columns]
    one = events.groupBy("event_id").agg(
        F.min_by(F.struct(*cols), F.struct("event_time", "event_type")).alias("e"))
    return one.select("e.*").withColumn("event_date", utc_date("event_time"))
