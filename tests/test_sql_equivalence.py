"""Each query with a SQL statement of its result returns the same rows as DuckDB
running that SQL over the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from martlet.plans import lineage, sales
from tests.frames import assert_same_rows, pandas_rows, spark_rows

PKG = Path(__file__).resolve().parent.parent / "martlet"
TABLES = ["shop_customers", "shop_orders", "shop_order_lines", "run_events"]

CASES = {
    "customers_current": (sales.customers_current_job, "operators/sql/customers_current.sql"),
    "orders_current": (sales.orders_current_job, "operators/sql/orders_current.sql"),
    "order_lines_dedup": (sales.order_lines_dedup_job, "operators/sql/order_lines_dedup.sql"),
    "product_sales_summary": (sales.product_sales_summary_job,
                              "operators/sql/product_sales_summary.sql"),
    "customer_orders_clean": (sales.customer_orders_clean_job,
                              "operators/sql/customer_orders_clean.sql"),
    "orphan_order_lines": (sales.orphan_order_lines_job, "operators/sql/orphan_order_lines.sql"),
    "orders_without_lines": (sales.orders_without_lines_job,
                             "operators/sql/orders_without_lines.sql"),
    "orders_unknown_customer": (sales.orders_unknown_customer_job,
                                "operators/sql/orders_unknown_customer.sql"),
    "job_runs": (lineage.job_runs_job, "lineage/sql/job_runs.sql"),
    "job_summary": (lineage.job_summary_job, "lineage/sql/job_summary.sql"),
    "table_lineage": (lineage.table_lineage_job, "lineage/sql/table_lineage.sql"),
    "column_lineage": (lineage.column_lineage_job, "lineage/sql/column_lineage.sql"),
    "table_lineage_closure": (lineage.table_lineage_closure_job,
                              "lineage/sql/table_lineage_closure.sql"),
}


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    job, sql_file = CASES[name]
    actual = job(spark, base)
    expected = duck(base, (PKG / sql_file).read_text())
    cols = actual.columns
    assert list(expected.columns) == cols
    assert_same_rows(spark_rows(actual, cols), pandas_rows(expected, cols))
