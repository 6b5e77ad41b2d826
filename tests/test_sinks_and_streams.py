"""Atomic table replacement, tracked writes, and streams that equal batch and
survive restarts."""

from __future__ import annotations

import os
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from martlet.operators import current
from martlet.sources import tables, warehouse
from martlet.streaming import intake
from martlet.streaming.upsert import KeyedState
from tests.frames import spark_rows


def test_layer_name_trimmed_and_second_write_replaces(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    assert warehouse.write_table(a, "t_replace", " layer_a ") == "layer_a.t_replace"
    warehouse.write_table(b, "t_replace", "layer_a")
    assert [r.x for r in spark.table("layer_a.t_replace").collect()] == [3]


def test_order_stream_equals_batch_and_restart_adds_nothing(spark, sf_small):
    state = tempfile.mkdtemp(prefix="orders-state-")
    ckpt = tempfile.mkdtemp(prefix="orders-ckpt-")
    sink = KeyedState(os.path.join(state, "t"), intake.order_state, intake.merge_order_state)
    intake.run_stream(spark, sf_small, tables.SHOP_ORDERS, sink, "t", checkpoint=ckpt)
    first = spark_rows(intake.orders_from_state(sink.read(spark)))
    intake.run_stream(spark, sf_small, tables.SHOP_ORDERS, sink, "t", checkpoint=ckpt)
    again = spark_rows(intake.orders_from_state(sink.read(spark)))
    batch = spark_rows(current.orders_current(tables.shop_orders(spark, sf_small)))
    assert first == again == batch


def test_replayed_batch_is_a_no_op(spark, sf_small):
    state = tempfile.mkdtemp(prefix="replay-")
    sink = KeyedState(os.path.join(state, "t"), intake.order_state, intake.merge_order_state)
    orders = tables.shop_orders(spark, sf_small)
    part1 = orders.where(F.col("order_id") % 2 == 0)
    part2 = orders.where(F.col("order_id") % 2 == 1)
    sink(part1, 0)
    sink(part2, 1)
    sink(part2, 1)
    got = spark_rows(intake.orders_from_state(sink.read(spark)))
    assert got == spark_rows(current.orders_current(orders))


def test_a_second_run_takes_only_new_files_of_a_folder_table(spark, sf_small):
    root = tempfile.mkdtemp(prefix="resume-")
    orders = tables.shop_orders(spark, sf_small)
    for part in (0, 1):
        orders.where(F.col("order_id") % 2 == part).write.mode("append").parquet(f"{root}/shop_orders.parquet")
        got = spark_rows(intake.streaming_order_intake_job(spark, root, state_path=f"{root}/state"))
        assert got == spark_rows(current.orders_current(tables.shop_orders(spark, root)))


def test_a_batch_that_was_cut_off_is_replayed_whole(spark, sf_small):
    state = tempfile.mkdtemp(prefix="cut-off-")
    orders = tables.shop_orders(spark, sf_small)
    parts = [orders.where(F.col("order_id") % 7 == part) for part in range(7)]

    def fail(states):
        return intake.merge_order_state(states).withColumn("deliveries", F.raise_error("stopped").cast("long"))

    for number, part in enumerate(parts):
        sink = KeyedState(f"{state}/t", intake.order_state, intake.merge_order_state, merge_every=3)
        with pytest.raises(Exception, match="stopped"):
            KeyedState(sink.path, intake.order_state, fail, merge_every=3)(part, number)
        if number:  # what was there before is whole
            before = reduce(DataFrame.union, parts[:number])
            assert spark_rows(intake.orders_from_state(sink.read(spark))) == spark_rows(current.orders_current(before))
        sink(part, number)
        sink(part, number)
    assert spark_rows(intake.orders_from_state(sink.read(spark))) == spark_rows(current.orders_current(orders))


def test_versions_of_a_table_stay_readable(spark):
    first = spark.createDataFrame([(1, "007"), (2, "1")], "x int, part string")
    second = spark.createDataFrame([(3, "a", 0.5)], "x int, part string, y double")
    bad = second.withColumn("x", F.raise_error("stopped").cast("int"))
    warehouse.write_table(first, "t_versions", "layer_c", ["part"])
    reader = spark.table("layer_c.t_versions")
    warehouse.write_table(second, "t_versions", "layer_c", ["part"])
    with pytest.raises(Exception, match="stopped"):
        warehouse.write_table(bad, "t_versions", "layer_c", ["part"])
    assert [r.asDict() for r in spark.table("layer_c.t_versions").collect()] == [{"x": 3, "y": 0.5, "part": "a"}]
    assert warehouse.table_versions(spark, "t_versions", "layer_c") == [1, 2]
    old = warehouse.read_version(spark, "t_versions", 1, "layer_c")
    assert sorted(map(tuple, old.collect())) == sorted(map(tuple, reader.collect())) == [(1, "007"), (2, "1")]
