"""Streaming intake jobs: keep current-state tables up to date from deliveries.

Each job reads a delivery table as a file stream, reduces every micro-batch to
mergeable per-key state and adds it to a keyed state table
(:class:`martlet.streaming.upsert.KeyedState`).  Because the merges are
max/min/sum/union, late and out-of-order deliveries are applied whenever they
arrive and nothing is dropped for lateness; the final table equals the batch
merge over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.exprs import MICROS_PER_HOUR, line_amount, seconds_between, status_clean
from martlet.lineage.parse import parse_events
from martlet.operators.current import CUSTOMER_VERSION, ORDER_VERSION
from martlet.session import run_folder
from martlet.sources import tables
from martlet.streaming.upsert import KeyedState


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of input table ``name`` below ``base_dir``.

    A table stored as a folder is watched for new part files.  Otherwise the
    stream watches ``base_dir`` and picks the table's files by name.
    """
    path = tables.table_path(base_dir, name)
    reader = spark.readStream.schema(tables.read_table(spark, base_dir, name).schema)
    if tables.path_exists(spark, path, folder=True):
        base_dir = path
    else:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(base_dir)


def run_stream(spark: SparkSession, base_dir: str, table: str, sink: KeyedState,
               name: str, checkpoint: str | None = None) -> None:
    """Drive a table's file stream through ``sink`` until all available input is done.

    The checkpoint lies beside the sink's state, so a later run with the same
    state goes on where the last one stopped.
    """
    stream = read_table_stream(spark, base_dir, table)
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint or f"{sink.path}_{name}_progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- orders

def order_state(batch: DataFrame) -> DataFrame:
    return batch.groupBy("order_id").agg(F.max(F.struct(*ORDER_VERSION)).alias("v"),
                                         F.count(F.lit(1)).alias("deliveries"))


def merge_order_state(states: DataFrame) -> DataFrame:
    return states.groupBy("order_id").agg(F.max("v").alias("v"),
                                          F.sum("deliveries").alias("deliveries"))


def orders_from_state(state: DataFrame) -> DataFrame:
    return state.select("order_id", "v.customer_id", "v.order_date", "v.status",
                        status_clean("v.status").alias("status_clean"), "v.ingested_at",
                        F.col("deliveries").cast("long"))


def streaming_order_intake_job(spark: SparkSession, base_dir: str,
                               state_path: str | None = None) -> DataFrame:
    """Current orders maintained from the order deliveries read as a stream."""
    sink = KeyedState(state_path or run_folder(spark, "state", "current_orders"),
                      order_state, merge_order_state)
    run_stream(spark, base_dir, tables.SHOP_ORDERS, sink, "order_intake")
    return orders_from_state(sink.read(spark))


# ---------------------------------------------------------------- customers

def customer_state(batch: DataFrame) -> DataFrame:
    rows = batch.select("customer_id", F.struct(*CUSTOMER_VERSION).alias("row"))
    return rows.groupBy("customer_id").agg(
        F.max("row").alias("v"), F.collect_set("row").alias("rows"),
        F.min("row.ingested_at").alias("first_ingested_at"))


def merge_customer_state(states: DataFrame) -> DataFrame:
    return states.groupBy("customer_id").agg(
        F.max("v").alias("v"), F.array_distinct(F.flatten(F.collect_set("rows"))).alias("rows"),
        F.min("first_ingested_at").alias("first_ingested_at"))


def customers_from_state(state: DataFrame) -> DataFrame:
    return state.select("customer_id", "v.customer_name", "v.email", "v.signup_date",
                        "v.ingested_at", F.size("rows").cast("long").alias("versions"),
                        "first_ingested_at")


def streaming_customer_upsert_job(spark: SparkSession, base_dir: str,
                                  state_path: str | None = None) -> DataFrame:
    """Current customers maintained from customer deliveries read as a stream.

    A customer's distinct versions are kept as a set in its state row (a
    customer has few versions), so exact repeats never count twice.
    """
    sink = KeyedState(state_path or run_folder(spark, "state", "current_customers"),
                      customer_state, merge_customer_state)
    run_stream(spark, base_dir, tables.SHOP_CUSTOMERS, sink,
               "customer_upsert")
    return customers_from_state(sink.read(spark))


# ---------------------------------------------------------------- order lines

def line_state(batch: DataFrame) -> DataFrame:
    return merge_line_state(batch.select(
        "item_id", F.struct("ingested_at", "product_id", "price", "quantity").alias("first")))


def merge_line_state(states: DataFrame) -> DataFrame:
    return states.groupBy("item_id").agg(F.min("first").alias("first"))


def hourly_from_line_state(state: DataFrame) -> DataFrame:
    """Hourly (UTC) lines, units and revenue per product from each line's
    earliest delivery."""
    hour = F.floor(F.unix_micros("first.ingested_at") / F.lit(MICROS_PER_HOUR))
    start = F.timestamp_micros(hour * F.lit(MICROS_PER_HOUR))
    per = state.select(start.alias("window_start"), "first.product_id", "first.price",
                       "first.quantity")
    out = per.groupBy("window_start", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(line_amount()), F.lit(0.0)).alias("revenue"))
    return out.select("window_start",
                      (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "product_id", "lines", "units", "revenue")


def streaming_hourly_product_sales_job(spark: SparkSession, base_dir: str,
                                       state_path: str | None = None) -> DataFrame:
    """Hourly product sales from order lines read as a stream.

    Each line id is kept once with its earliest delivery, so a repeated line
    never counts twice and a late line lands in its own hour.
    """
    sink = KeyedState(state_path or run_folder(spark, "state", "line_first_delivery"),
                      line_state, merge_line_state)
    run_stream(spark, base_dir, tables.SHOP_ORDER_LINES, sink,
               "hourly_product_sales")
    return hourly_from_line_state(sink.read(spark))


# ---------------------------------------------------------------- run events

def run_state(batch: DataFrame) -> DataFrame:
    events = parse_events(batch.select("feed_seq", "received_at", "payload")) \
        .where(F.col("corrupt_record").isNull())
    et = F.col("event_type")
    complete = et == "COMPLETE"
    return events.groupBy("run_id").agg(
        F.min("job_namespace").alias("job_namespace"), F.min("job_name").alias("job_name"),
        F.min(F.when(et == "START", F.col("event_time"))).alias("started_at"),
        F.max(F.when(et.isin("COMPLETE", "FAIL"), F.col("event_time"))).alias("ended_at"),
        F.bool_or(complete).alias("complete"), F.bool_or(et == "FAIL").alias("fail"),
        F.max(F.when(complete, F.struct("event_time", "row_count"))).alias("last_complete"))


def merge_run_state(states: DataFrame) -> DataFrame:
    return states.groupBy("run_id").agg(
        F.min("job_namespace").alias("job_namespace"), F.min("job_name").alias("job_name"),
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.bool_or("complete").alias("complete"), F.bool_or("fail").alias("fail"),
        F.max("last_complete").alias("last_complete"))


def runs_from_state(state: DataFrame) -> DataFrame:
    st = F.when(F.col("complete"), "COMPLETE").when(F.col("fail"), "FAIL").otherwise("RUNNING")
    return state.select("run_id", "job_namespace", "job_name", "started_at", "ended_at",
                        st.alias("state"), F.col("last_complete.row_count").alias("row_count"),
                        seconds_between("started_at", "ended_at").alias("duration_seconds"))


def streaming_run_state_job(spark: SparkSession, base_dir: str,
                            state_path: str | None = None) -> DataFrame:
    """Live run states from the raw event feed read as a stream."""
    sink = KeyedState(state_path or run_folder(spark, "state", "run_state"),
                      run_state, merge_run_state)
    run_stream(spark, base_dir, tables.EVENT_FEED, sink, "run_state")
    return runs_from_state(sink.read(spark))


def alert_state(batch: DataFrame) -> DataFrame:
    events = parse_events(batch.select("feed_seq", "received_at", "payload")) \
        .where(F.col("corrupt_record").isNull() & (F.col("event_type") == "FAIL"))
    return events.groupBy("run_id").agg(
        F.min(F.struct("event_time", "job_namespace", "job_name")).alias("first_fail"),
        F.min("received_at").alias("first_received_at"))


def merge_alert_state(states: DataFrame) -> DataFrame:
    return states.groupBy("run_id").agg(F.min("first_fail").alias("first_fail"),
                                        F.min("first_received_at").alias("first_received_at"))


def streaming_failed_run_alerts_job(spark: SparkSession, base_dir: str,
                                    state_path: str | None = None) -> DataFrame:
    """One alert per failed run from FAIL events on the raw feed.

    Alerts are keyed by run_id, so a redelivered FAIL event updates nothing
    and raises no second alert, also across restarts.
    """
    sink = KeyedState(state_path or run_folder(spark, "state", "failed_run_alerts"),
                      alert_state, merge_alert_state)
    run_stream(spark, base_dir, tables.EVENT_FEED, sink, "failed_run_alerts")
    s = sink.read(spark)
    return s.select("run_id", "first_fail.job_namespace", "first_fail.job_name",
                    F.col("first_fail.event_time").alias("failed_at"), "first_received_at")
