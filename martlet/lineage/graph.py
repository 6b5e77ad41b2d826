"""Dataset and column lineage graphs, and traversals over them.

The current graph comes from each job's latest COMPLETE event, ordered by
(event_time, run_id).  Traversals are breadth-first joins: each round joins
the frontier to the edges, drops pairs already reached (anti-join), and
checkpoints the new frontier to the shared checkpoint folder so the plan stays
short however deep the graph is.  The first round that reaches a pair is its
shortest depth; the loop ends when a round adds nothing, so cycles terminate.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.exprs import seconds_between
from martlet.session import checkpoint_root, stored

JOB = ["job_namespace", "job_name"]
#: Rounds of a traversal that are kept as separate results before they are merged.
_PARTS = 16


def _node(ns: str, name: str) -> F.Column:
    return F.struct(F.col(ns).alias("namespace"), F.col(name).alias("name"))


def latest_complete(events: DataFrame) -> DataFrame:
    """Per job, the inputs, outputs and column map of its latest COMPLETE event."""
    done = events.where(F.col("event_type") == "COMPLETE")
    latest = done.groupBy(*JOB).agg(F.max_by(
        F.struct("event_time", "run_id", "inputs", "outputs", "column_map"),
        F.struct("event_time", "run_id")).alias("e"))
    return latest.select(*JOB, "e.event_time", "e.run_id", "e.inputs", "e.outputs",
                         "e.column_map")


def table_lineage(events: DataFrame) -> DataFrame:
    """Current (input dataset -> output dataset, job) edges."""
    latest = latest_complete(events)
    pairs = (latest.select(*JOB, F.explode("inputs").alias("i"), "outputs")
             .select(*JOB, "i", F.explode("outputs").alias("o")))
    return pairs.select(
        F.col("i.namespace").alias("src_namespace"), F.col("i.name").alias("src_name"),
        F.col("o.namespace").alias("dst_namespace"), F.col("o.name").alias("dst_name"),
        *JOB).distinct()


def column_lineage(events: DataFrame) -> DataFrame:
    """Current column-to-column edges from the latest complete column maps."""
    latest = latest_complete(events)
    return latest.select(F.inline("column_map")).distinct()


def dataset_edges(events: DataFrame) -> DataFrame:
    """Distinct (src, dst) dataset edges as node structs, jobs ignored."""
    e = table_lineage(events)
    return e.select(_node("src_namespace", "src_name").alias("src"),
                    _node("dst_namespace", "dst_name").alias("dst")).distinct()


def column_edges(events: DataFrame) -> DataFrame:
    """Distinct (src, dst) column edges as node structs."""
    e = column_lineage(events)
    src = F.struct(F.col("src_namespace").alias("namespace"),
                   F.col("src_dataset").alias("dataset"), F.col("src_column").alias("column"))
    dst = F.struct(F.col("dst_namespace").alias("namespace"),
                   F.col("dst_dataset").alias("dataset"), F.col("dst_column").alias("column"))
    return e.select(src.alias("src"), dst.alias("dst")).distinct()


def reverse(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def bfs(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Shortest depths from each origin's seed nodes.

    ``edges``: (src, dst); ``seeds``: (origin, node) at depth 0.  Returns
    (origin, node, depth) for every node reachable from an origin's seeds,
    seeds included at depth 0.  Rounds go on until one reaches nothing new, so
    there is no depth limit.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.where(F.col("src") != F.col("dst")).checkpoint(eager=True)
    frontier = seeds.select("origin", "node").distinct() \
        .withColumn("depth", F.lit(0)).checkpoint(eager=True)
    reached = [frontier]
    depth = 0
    while True:
        depth += 1
        step = (frontier.join(edges, frontier["node"] == edges["src"])
                .select("origin", F.col("dst").alias("node")).distinct())
        visited = reduce(DataFrame.unionByName, (r.select("origin", "node") for r in reached))
        new = step.join(visited, ["origin", "node"], "left_anti") \
            .withColumn("depth", F.lit(depth)).checkpoint(eager=True)
        if new.isEmpty():
            break
        frontier = new
        reached.append(new)
        if len(reached) == _PARTS:  # one part again, so that plans stay short
            reached = [reduce(DataFrame.unionByName, reached).checkpoint(eager=True)]
    return reduce(DataFrame.unionByName, reached)


def closure(edges: DataFrame, direction: str = "downstream") -> DataFrame:
    """(from, to, depth) for every ordered pair of distinct nodes joined by a
    path, at its shortest length; upstream follows edges backwards."""
    if direction not in ("downstream", "upstream"):
        raise ValueError("direction must be 'downstream' or 'upstream'")
    g = edges if direction == "downstream" else reverse(edges)
    seeds = g.select(F.col("src").alias("origin"), F.col("src").alias("node")).distinct()
    reached = bfs(g, seeds)
    return reached.where(F.col("depth") > 0).select(
        F.col("origin").alias("from"), F.col("node").alias("to"), "depth")


def table_lineage_closure(events: DataFrame, direction: str = "downstream") -> DataFrame:
    c = closure(dataset_edges(events), direction)
    return c.select(F.col("from.namespace").alias("from_namespace"),
                    F.col("from.name").alias("from_name"),
                    F.col("to.namespace").alias("to_namespace"),
                    F.col("to.name").alias("to_name"),
                    F.col("depth").cast("int"))


def column_origins(events: DataFrame) -> DataFrame:
    """Each derived column with every root column it comes from, shortest depth.

    The search starts from the roots (columns that are the destination of no
    edge) and walks downstream, so only root-to-column pairs are explored.
    """
    e = column_edges(events)
    roots = e.select(F.col("src").alias("node")).distinct() \
        .join(e.select(F.col("dst").alias("node")).distinct(), "node", "left_anti")
    reached = bfs(e, roots.select(F.col("node").alias("origin"), "node"))
    r = reached.where(F.col("depth") > 0)
    return r.select(F.col("node.namespace").alias("namespace"),
                    F.col("node.dataset").alias("dataset"),
                    F.col("node.column").alias("column_name"),
                    F.col("origin.namespace").alias("origin_namespace"),
                    F.col("origin.dataset").alias("origin_dataset"),
                    F.col("origin.column").alias("origin_column"),
                    F.col("depth").cast("int"))


def column_impact(events: DataFrame) -> DataFrame:
    """Every column downstream of each source column, shortest depth."""
    c = closure(column_edges(events), "downstream")
    return c.select(F.col("from.namespace").alias("src_namespace"),
                    F.col("from.dataset").alias("src_dataset"),
                    F.col("from.column").alias("src_column"),
                    F.col("to.namespace").alias("impacted_namespace"),
                    F.col("to.dataset").alias("impacted_dataset"),
                    F.col("to.column").alias("impacted_column"),
                    F.col("depth").cast("int"))


def between_cycles(edges: DataFrame) -> DataFrame:
    """The ``edges`` left once nodes without an input or without an output are
    taken out, again and again: those on cycles and on paths from one to another."""
    edges, before = stored(edges), None
    while (left := edges.count()) != before:
        before = left
        inner = edges.select(F.col("src").alias("node")).intersect(edges.select(F.col("dst").alias("node")))
        edges = stored(edges.join(inner.withColumnRenamed("node", "src"), "src", "left_semi")
                       .join(inner.withColumnRenamed("node", "dst"), "dst", "left_semi"))
    return edges


def lineage_cycles(events: DataFrame) -> DataFrame:
    """Datasets on a cycle, grouped by strongly connected group.

    Only what lies between cycles is searched, so an acyclic graph of any size
    costs no closure.
    """
    edges = between_cycles(dataset_edges(events))
    c = closure(edges, "downstream").select("from", "to")
    back = c.select(F.col("to").alias("from"), F.col("from").alias("to"))
    mutual = c.join(back, ["from", "to"])
    self_loops = edges.where(F.col("src") == F.col("dst")) \
        .select(F.col("src").alias("from"), F.col("src").alias("to"))
    members = mutual.unionByName(self_loops) \
        .unionByName(mutual.select("from", F.col("from").alias("to"))).distinct()
    groups = members.groupBy("from").agg(F.min("to").alias("g"),
                                         F.count(F.lit(1)).alias("group_size"))
    return groups.select(F.col("from.namespace").alias("namespace"),
                         F.col("from.name").alias("name"),
                         F.col("g.namespace").alias("group_namespace"),
                         F.col("g.name").alias("group_name"), "group_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label the least node of its undirected component.

    Each round every node takes the least label among itself and its neighbours
    (an aggregation that combines on the map side, so high-degree nodes are
    cheap), and then that label's own label; so labels travel ever farther, and
    long chains take few rounds.  It stops when no label changes.
    """
    def farther(labels: DataFrame) -> DataFrame:
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("farther"))
        return stored(labels.join(jump, "label").withColumn("label", F.col("farther")).drop("farther"))

    und = stored(edges.select("src", "dst").unionByName(reverse(edges)).distinct())
    labels = farther(stored(und.groupBy(F.col("src").alias("node")).agg(F.min(F.least("src", "dst")).alias("label"))))
    while True:
        offered = und.join(labels.withColumnRenamed("node", "src"), "src") \
            .select(F.col("dst").alias("node"), "label", F.lit(None).cast("boolean").alias("own"))
        new = farther(stored(labels.withColumn("own", F.lit(True)).unionByName(offered).groupBy("node").agg(
            F.min("label").alias("label"), F.max(F.when(F.col("own"), F.col("label"))).alias("old"))))
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            return labels


def lineage_components(events: DataFrame) -> DataFrame:
    edges = dataset_edges(events)
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    edge_counts = edges.join(labels.withColumnRenamed("node", "src"), "src") \
        .groupBy("label").agg(F.count(F.lit(1)).alias("component_edges"))
    out = labels.join(sizes, "label").join(edge_counts, "label", "left")
    return out.select(F.col("node.namespace").alias("namespace"),
                      F.col("node.name").alias("name"),
                      F.col("label.namespace").alias("component_namespace"),
                      F.col("label.name").alias("component_name"),
                      "component_size",
                      F.coalesce("component_edges", F.lit(0)).cast("long")
                      .alias("component_edges"))


def job_dependencies(events: DataFrame) -> DataFrame:
    """(job, upstream job) pairs: a dataset written by the upstream job is read
    by the job, both taken from their latest complete events."""
    latest = latest_complete(events)
    job = F.struct(*[F.col(c) for c in JOB])
    writes = latest.select(job.alias("upstream"),
                           F.explode("outputs").alias("d")) \
        .select("upstream", _node("d.namespace", "d.name").alias("ds"))
    reads = latest.select(job.alias("job"), F.explode("inputs").alias("d")) \
        .select("job", _node("d.namespace", "d.name").alias("ds"))
    deps = reads.join(writes, "ds").where(F.col("job") != F.col("upstream"))
    return deps.select("job", "upstream").distinct()


def job_schedule_levels(events: DataFrame) -> DataFrame:
    """Dependency level per job; null on or downstream of a dependency cycle.

    Level k is assigned in round k to jobs whose every upstream job already
    has a level; rounds stop when none is assigned.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    job = F.struct(*[F.col(c) for c in JOB])
    jobs = latest_complete(events).select(job.alias("job")).distinct().checkpoint(eager=True)
    deps = job_dependencies(events).checkpoint(eager=True)
    n_up = deps.groupBy("job").agg(F.count(F.lit(1)).alias("upstream_jobs"))
    level = jobs.join(n_up, "job", "left_anti").withColumn("level", F.lit(0)) \
        .checkpoint(eager=True)
    assigned = level
    for k in count(1):
        ready = (deps.join(assigned.select(F.col("job").alias("upstream"), "level"), "upstream")
                 .groupBy("job").agg(F.count(F.lit(1)).alias("done"), F.max("level").alias("m"))
                 .join(n_up, "job")
                 .where(F.col("done") == F.col("upstream_jobs"))
                 .join(assigned.select("job"), "job", "left_anti")
                 .select("job", F.lit(k).alias("level"))).checkpoint(eager=True)
        if ready.isEmpty():
            break
        assigned = assigned.unionByName(ready).checkpoint(eager=True)
    out = jobs.join(assigned, "job", "left").join(n_up, "job", "left")
    return out.select(F.col("job.job_namespace").alias("job_namespace"),
                      F.col("job.job_name").alias("job_name"),
                      F.col("level").cast("int"),
                      F.coalesce("upstream_jobs", F.lit(0)).cast("long").alias("upstream_jobs"))


def dangling_datasets(events: DataFrame) -> DataFrame:
    """Sources (only read) and sinks (only written) of the current graph."""
    e = table_lineage(events)
    job = F.struct(*[F.col(c) for c in JOB])
    ends = e.select(_node("src_namespace", "src_name").alias("ds"), F.lit(True).alias("is_in"),
                    F.lit(False).alias("is_out"), job.alias("job")) \
        .unionByName(e.select(_node("dst_namespace", "dst_name").alias("ds"),
                              F.lit(False).alias("is_in"), F.lit(True).alias("is_out"),
                              job.alias("job")))
    per = ends.groupBy("ds").agg(F.bool_or("is_in").alias("i"), F.bool_or("is_out").alias("o"),
                                 F.count_distinct("job").alias("jobs"))
    role = F.when(F.col("i") & ~F.col("o"), "source").when(F.col("o") & ~F.col("i"), "sink")
    return per.withColumn("role", role).where(F.col("role").isNotNull()).select(
        F.col("ds.namespace").alias("namespace"), F.col("ds.name").alias("name"),
        "role", "jobs")


def stale_datasets(events: DataFrame) -> DataFrame:
    """Datasets last written before a direct upstream dataset changed."""
    done = events.where(F.col("event_type") == "COMPLETE")
    written = done.select("event_time", F.explode("outputs").alias("o")) \
        .groupBy(_node("o.namespace", "o.name").alias("ds")) \
        .agg(F.max("event_time").alias("written_at"))
    edges = dataset_edges(events)
    up = written.select(F.col("ds").alias("src"), F.col("written_at").alias("up_at"))
    down = written.select(F.col("ds").alias("dst"), "written_at")
    cand = edges.join(down, "dst").join(up, "src").where(F.col("up_at") > F.col("written_at"))
    best = cand.groupBy("dst", "written_at").agg(F.min(F.struct(
        (-F.unix_micros("up_at")).alias("k"), F.col("src").alias("src"),
        F.col("up_at").alias("up_at"))).alias("b"))
    return best.select(
        F.col("dst.namespace").alias("namespace"), F.col("dst.name").alias("name"),
        "written_at",
        F.col("b.src.namespace").alias("newest_upstream_namespace"),
        F.col("b.src.name").alias("newest_upstream_name"),
        F.col("b.up_at").alias("newest_upstream_written_at"),
        seconds_between("written_at", "b.up_at").alias("lag_seconds"))


def failed_run_impact(events: DataFrame, summary: DataFrame) -> DataFrame:
    """Datasets downstream of the outputs of jobs whose last run failed or hangs."""
    bad = summary.where(F.col("last_state").isin("FAIL", "RUNNING")) \
        .select(*JOB, "last_run_id", "last_state")
    listed = events.select("run_id", "event_type", F.explode("outputs").alias("o")) \
        .select("run_id", F.when(F.col("event_type") == "START", 0).otherwise(1).alias("pref"),
                _node("o.namespace", "o.name").alias("ds"))
    best = listed.groupBy("run_id").agg(F.min("pref").alias("best"))
    outputs = listed.join(best, "run_id").where(F.col("pref") == F.col("best")) \
        .select("run_id", "ds").distinct()
    seeds = bad.join(outputs, bad["last_run_id"] == outputs["run_id"]) \
        .select(F.struct(*JOB, "last_run_id", "last_state").alias("origin"),
                F.col("ds").alias("node"))
    reached = bfs(dataset_edges(events), seeds)
    return reached.select(
        F.col("origin.job_namespace").alias("job_namespace"),
        F.col("origin.job_name").alias("job_name"),
        F.col("origin.last_run_id").alias("last_run_id"),
        F.col("origin.last_state").alias("last_state"),
        F.col("node.namespace").alias("affected_namespace"),
        F.col("node.name").alias("affected_name"),
        F.col("depth").cast("int"))


def dataset_catalog(events: DataFrame) -> DataFrame:
    """Latest known fields of every dataset seen in a COMPLETE event."""
    done = events.where(F.col("event_type") == "COMPLETE")
    def listing(arr: str, tag: int) -> DataFrame:
        exploded = done.select("event_time", "run_id", "job_namespace", "job_name",
                               F.posexplode(arr).alias("pos", "d"))
        return exploded.select("event_time", "run_id", "job_namespace", "job_name",
                               F.lit(tag).alias("tag"), "pos", "d.namespace", "d.name",
                               "d.fields")

    rows = listing("outputs", 0).unionByName(listing("inputs", 1))
    best = rows.groupBy("namespace", "name").agg(F.max_by(
        F.struct("event_time", "job_namespace", "job_name", "fields"),
        F.struct("event_time", "run_id", (-F.col("tag")).alias("t"),
                 (-F.col("pos")).alias("p"))).alias("b"))
    return best.select(
        "namespace", "name",
        F.posexplode("b.fields").alias("position", "f"), "b.event_time",
        F.concat_ws("/", "b.job_namespace", "b.job_name").alias("seen_in_job")).select(
        "namespace", "name", F.col("position").cast("int"),
        F.col("f.name").alias("field_name"), F.col("f.type").alias("field_type"),
        F.col("event_time").alias("last_seen_at"), "seen_in_job")


def schema_drift(events: DataFrame) -> DataFrame:
    """Field additions, removals and type changes between successive listings
    of each dataset in COMPLETE events (outputs listing preferred)."""
    from martlet.lineage.runs import previous_in_order

    done = events.where(F.col("event_type") == "COMPLETE")

    def listing(arr: str, tag: int) -> DataFrame:
        exploded = done.select("event_time", "run_id", "job_namespace", "job_name",
                               F.posexplode(arr).alias("pos", "d"))
        return exploded.select("event_time", "run_id", "job_namespace", "job_name",
                               F.lit(tag).alias("tag"), "pos", "d.namespace", "d.name",
                               "d.fields")

    rows = listing("outputs", 0).unionByName(listing("inputs", 1))
    per_event = rows.groupBy("namespace", "name", "event_time", "run_id").agg(
        F.min(F.struct("tag", "pos", "job_namespace", "job_name", "fields")).alias("l"))
    flat = per_event.select("namespace", "name", "event_time", "run_id",
                            F.concat_ws("/", "l.job_namespace", "l.job_name").alias("job"),
                            F.col("l.fields").alias("fields"))
    with_prev = previous_in_order(flat, ["namespace", "name"], ["event_time", "run_id"],
                                  ["fields"])
    new_names = F.transform("fields", lambda f: f["name"])
    old_names = F.transform("prev_fields", lambda f: f["name"])
    retyped = F.transform(F.filter("fields", lambda f: F.exists(
        "prev_fields", lambda o: (o["name"] == f["name"]) & (o["type"] != f["type"]))),
        lambda f: f["name"])
    diff = with_prev.where(F.col("_has_prev")).select(
        "namespace", "name", F.col("event_time").alias("changed_at"), "run_id", "job",
        F.array_sort(F.array_except(new_names, old_names)).alias("added"),
        F.array_sort(F.array_except(old_names, new_names)).alias("removed"),
        F.array_sort(F.array_distinct(retyped)).alias("retyped"))
    return diff.where((F.size("added") > 0) | (F.size("removed") > 0) | (F.size("retyped") > 0))
