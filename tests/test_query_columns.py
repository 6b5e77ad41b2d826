"""Column mappings read from queries, on small frames and on the warehouse models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from martlet.lineage.query_columns import column_sources


@pytest.fixture(scope="module")
def sales(spark):
    frame = spark.createDataFrame([(1, "p", 2.0, 3, "x")], "id long, product string, price double, units int, note string")
    return frame.alias("src.sales")


def mapping(query):
    return {name: {column for _, column in found} for name, found in column_sources(query, ["src.sales"]).items()}


def test_values_count_and_conditions_of_a_case_too(sales):
    steps = sales.where("note = 'x'").withColumn("amount", F.col("price") * F.col("units"))
    renamed = steps.withColumnRenamed("amount", "value").groupBy("product").agg(
        F.sum("value").alias("total"), F.count_distinct("id").alias("sales"), F.count(F.lit(1)).alias("rows"))
    assert mapping(renamed) == {"product": {"product"}, "total": {"price", "units"}, "sales": {"id"}, "rows": set()}
    flagged = sales.select(F.when(F.col("note") == "x", F.col("price")).otherwise(0).alias("paid"))
    assert mapping(flagged) == {"paid": {"note", "price"}}


def test_a_changed_expression_changes_the_mapping(sales):
    assert mapping(sales.selectExpr("price AS a")) == {"a": {"price"}}
    assert mapping(sales.selectExpr("price * length(note) AS a")) == {"a": {"price", "note"}}


def test_joins_unions_windows_and_subqueries(spark, sales):
    both = sales.alias("l").join(sales.alias("r"), F.col("l.id") == F.col("r.units")).selectExpr("l.note", "r.price AS cost")
    assert mapping(both) == {"note": {"note"}, "cost": {"price"}}
    assert mapping(sales.select("product").union(sales.select("note"))) == {"product": {"product", "note"}}
    sales.createOrReplaceTempView("sales_view")
    query = spark.sql("""
        WITH totals AS (SELECT product, sum(price) AS total FROM sales_view GROUP BY product)
        SELECT row_number() OVER (ORDER BY product) AS place, sum(total) OVER (PARTITION BY product) AS spread,
               (SELECT max(units) FROM sales_view) AS most, part
        FROM totals LATERAL VIEW explode(split(product, '-')) AS part""")
    assert mapping(query) == {"place": set(), "spread": {"price"}, "most": {"units"}, "part": {"product"}}
    rolled = sales.rollup("product").agg(F.sum("units").alias("units"))
    assert mapping(rolled) == {"product": {"product"}, "units": {"units"}}


def test_python_steps_may_use_any_column_they_get(sales):
    made = sales.select("id", "note").mapInPandas(lambda frames: frames, "a long, b string")
    assert mapping(made) == {"a": {"id", "note"}, "b": {"id", "note"}}
