"""Which earlier runs each run's data came from, and when lineage edges came and went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.exprs import seconds_between, utc_date
from martlet.lineage.graph import JOB
from martlet.lineage.runs import job_runs
from martlet.operators.ordering import global_position
from martlet.session import stored

#: What a run wrote is ordered by its end, then by its id.
WRITTEN = "struct<at: timestamp, run_id: string>"


def completed_runs(events: DataFrame) -> DataFrame:
    """(run_id, job, started_at, completed_at, inputs, outputs) of each completed run.

    A run that reported completion repeatedly counts as in its latest report.
    """
    last = events.where(F.col("event_type") == "COMPLETE").groupBy("run_id").agg(F.max_by(
        F.struct(F.col("event_time").alias("completed_at"), "inputs", "outputs"),
        F.struct("event_time", "event_id")).alias("last"))
    return job_runs(events).select("run_id", *JOB, "started_at").join(last, "run_id").select(
        "run_id", *JOB, "started_at", "last.*")


def _datasets(column: str) -> Column:
    """The distinct (namespace, name) of a list of datasets, one per row."""
    return F.explode(F.array_distinct(F.transform(column, lambda d: F.struct(d["namespace"], d["name"]))))


def last_before(written: DataFrame, reads: DataFrame) -> DataFrame:
    """``reads`` with ``found``: the greatest ``written`` of their dataset below ``limit``, if any.

    Rows meet by dataset and day; what was last written on earlier days is carried in.
    So a task holds a day of a dataset, however often the dataset is used.
    """
    both = written.select("dataset", "written", F.col("written").alias("place")).unionByName(
        reads.withColumn("place", F.col("limit")), allowMissingColumns=True).withColumn("day", utc_date("place.at"))
    days = both.groupBy("dataset", "day").agg(F.max("written").alias("last"))
    earlier = days.select("dataset", "day", F.max("last").over(
        Window.partitionBy("dataset").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    # A read at the very place of a write comes first, so it doesn't see that write.
    today = Window.partitionBy("dataset", "day").orderBy("place", F.col("written").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("today", F.max("written").over(today)).where(F.col("limit").isNotNull())
            .join(earlier, ["dataset", "day"])
            .select(*reads.columns, F.coalesce("today", "earlier").alias("found")))


def run_parents(runs: DataFrame) -> DataFrame:
    """(run_id, parent): for each input of a run, the run that had last written it when the run began.

    ``runs`` is as from ``completed_runs``.  Ends at the same time go by the greater run id.  A run
    isn't its own parent, even if its clock says that it ended before it began; a run
    without a start has none.
    """
    own = F.struct(F.col("completed_at").alias("at"), "run_id").cast(WRITTEN)
    written = runs.select(_datasets("outputs").alias("dataset"), own.alias("written"))
    start = F.struct(F.col("started_at").alias("at"), F.lit("").alias("run_id")).cast(WRITTEN)
    reads = runs.where("started_at IS NOT NULL").select(
        "run_id", own.alias("own"), start.alias("limit"), _datasets("inputs").alias("dataset"))
    found = stored(last_before(written, reads))
    itself = F.col("found.run_id") == F.col("run_id")
    before_own = last_before(written, found.where(itself).drop("found").withColumn("limit", F.col("own")))
    return (found.where(~itself).unionByName(before_own.where("found IS NOT NULL"))
            .select("run_id", F.col("found.run_id").alias("parent")).distinct())


def all_ancestors(parents: DataFrame) -> DataFrame:
    """(run_id, source, depth): every run reached over ``parents``, with the fewest steps.

    Each round doubles the length of the paths known, so a chain of a thousand
    runs takes ten rounds.
    """
    known = stored(parents.where("run_id <> parent").select("run_id", F.col("parent").alias("source"), F.lit(1).alias("depth")))
    reach = 1
    while True:
        # A shortest path of up to twice the length begins with one of the full length.
        longer = (known.where(F.col("depth") == reach).select("run_id", F.col("source").alias("via"))
                  .join(known.select(F.col("run_id").alias("via"), "source", "depth"), "via")
                  .where("run_id <> source").groupBy("run_id", "source").agg((F.min("depth") + reach).alias("depth")))
        new = stored(longer.join(known, ["run_id", "source"], "left_anti"))
        if new.isEmpty():
            return known
        known, reach = stored(known.unionByName(new)), reach * 2


def run_provenance(events: DataFrame) -> DataFrame:
    """Every completed run with all earlier runs whose output its data came from.

    ``depth`` is the fewest steps from run to source; ``source_is_origin`` marks sources
    that themselves read nothing written by a known run.
    """
    runs = stored(completed_runs(events))
    parents = stored(run_parents(runs))
    jobs = runs.select(F.col("run_id").alias("source"), *(F.col(c).alias(f"source_{c}") for c in JOB))
    derived = parents.select(F.col("run_id").alias("source")).distinct().withColumn("derived", F.lit(True))
    return (all_ancestors(parents).join(jobs, "source").join(derived, "source", "left")
            .select("run_id", F.col("source").alias("source_run_id"), *(f"source_{c}" for c in JOB), "depth",
                    F.col("derived").isNull().alias("source_is_origin")))


def run_delay_chain(events: DataFrame) -> DataFrame:
    """For each run, the chain of inputs that arrived last, back to the first load.

    From a run the chain goes to the parent that ended last, and on from there until a
    run has no parent or its parent is in the chain already.  Shows how long the chain
    took, how long its runs worked, and its slowest run.
    """
    runs = stored(completed_runs(events).select(
        "run_id", *JOB, "started_at", "completed_at", seconds_between("started_at", "completed_at").alias("seconds")))
    ends = runs.select(F.col("run_id").alias("parent"), F.col("completed_at").alias("at"))
    latest = (run_parents(completed_runs(events)).join(ends, "parent").groupBy("run_id")
              .agg(F.max(F.struct("at", "parent"))["parent"].alias("parent")))
    chains = all_ancestors(latest)
    members = chains.unionByName(chains.select("run_id", F.col("run_id").alias("source"), F.lit(0).alias("depth")).distinct())
    facts = runs.select(F.col("run_id").alias("source"), "job_name", "started_at", "seconds")
    found = members.join(facts, "source").groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("chain_runs"), F.max(F.struct("depth", "source", "started_at")).alias("first"),
        F.sum("seconds").alias("working_seconds"),
        F.max(F.when(F.col("seconds").isNotNull(), F.struct("seconds", "source", "job_name"))).alias("slowest"))
    return found.join(runs.drop("started_at", "seconds"), "run_id").select(
        "run_id", *JOB, "chain_runs", F.col("first.source").alias("first_run_id"),
        seconds_between("first.started_at", "completed_at").alias("elapsed_seconds"), "working_seconds",
        F.col("slowest.source").alias("slowest_run_id"), F.col("slowest.job_name").alias("slowest_job_name"))


def lineage_edge_history(events: DataFrame) -> DataFrame:
    """When each dataset-to-dataset edge of a job was present, one row per unbroken stretch.

    Each completed run is compared with the job's runs right before and after it, found by
    their place in one distributed sort.  Rows arise only where an edge appears or
    disappears; runs in between leave none.
    """
    pairs = F.array_distinct(F.flatten(F.transform("inputs", lambda i: F.transform("outputs", lambda o: F.struct(
        i["namespace"].alias("src_namespace"), i["name"].alias("src_name"),
        o["namespace"].alias("dst_namespace"), o["name"].alias("dst_name"))))))
    done = (events.where(F.col("event_type") == "COMPLETE").dropDuplicates(["event_id"])
            .select(*JOB, "event_time", "run_id", "event_id", pairs.alias("edges")))
    placed = stored(global_position(done, [F.col(c) for c in (*JOB, "event_time", "run_id", "event_id")], position="place")
                    .select(F.struct(*JOB).alias("job"), "event_time", "edges", "place"))
    none = F.array().cast(placed.schema["edges"].dataType)

    def beside(step: int, name: str) -> DataFrame:
        """What the job's event ``step`` places away holds."""
        return placed.select((F.col("place") - step).alias("place"), "job", F.struct("event_time", "edges").alias(name))

    near = (placed.join(beside(-1, "before"), ["job", "place"], "left").join(beside(1, "after"), ["job", "place"], "left"))
    by_edge = Window.partitionBy("job", "edge").orderBy("place")

    def changes(other: str, *columns: Column) -> DataFrame:
        """The edges of each event that the ``other`` one beside it lacks, numbered in time order."""
        lacking = F.array_except("edges", F.coalesce(f"{other}.edges", none))
        return (near.select("job", "place", F.explode(lacking).alias("edge"), *columns)
                .withColumn("stretch", F.row_number().over(by_edge)))

    began = changes("before", F.col("event_time").alias("first_seen")).withColumnRenamed("place", "first")
    ended = changes("after", F.col("event_time").alias("last_seen"), F.col("after.event_time").alias("removed_at"))
    return began.join(ended, ["job", "edge", "stretch"]).select(
        "edge.*", "job.*", "stretch", "first_seen", "last_seen",
        (F.col("place") - F.col("first") + 1).alias("events"), "removed_at")
