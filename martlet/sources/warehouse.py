"""Warehouse tables: layered, atomically replaced, readable while rebuilt.

A table is stored as Parquet in a fresh folder below the session's warehouse for each
version, and each version is a catalog table of its own.  The table's name is a view of
the newest one.  A new version is written whole before the view switches to it, in one
catalog step, so readers never see a half-written table and a failed write changes
nothing.  Older versions stay readable by number; removing them is a retention
task for the operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martlet.session import unique_suffix, warehouse_root


def layer_name(spark: SparkSession, layer: str | None) -> str:
    """Normalise a layer name: trimmed, no prefix; none means the current one."""
    if layer is None or not layer.strip():
        return spark.catalog.currentDatabase()
    return layer.strip()


def ensure_layer(spark: SparkSession, layer: str | None) -> str:
    """Create the layer (a catalog namespace) when absent; return its name."""
    name = layer_name(spark, layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def qualified(layer: str, name: str) -> str:
    return f"`{layer}`.`{name}`"


def table_exists(spark: SparkSession, layer: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{layer}.{name}")


def _register(spark: SparkSession, layer: str, name: str, location: str, schema: StructType,
              partition_by: Sequence[str] = ()) -> None:
    """Enter the files at ``location`` as table ``layer.name``."""
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {qualified(layer, name)} ({columns}) USING parquet {parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {qualified(layer, name)} RECOVER PARTITIONS")


def _version_name(name: str, version: int | str) -> str:
    return f"{name}__v{version}"


def table_versions(spark: SparkSession, name: str, layer: str | None = None) -> list[int]:
    """Numbers of the complete versions of a table, oldest first."""
    start = _version_name(name, "").lower()
    found = spark.sql(f"SHOW TABLES IN `{layer_name(spark, layer)}` LIKE '{start}*'").collect()
    numbers = (row["tableName"].removeprefix(start) for row in found)
    return sorted(int(n) for n in numbers if n.isdigit())


def read_version(spark: SparkSession, name: str, version: int, layer: str | None = None) -> DataFrame:
    """The table as it was written the ``version``-th time."""
    return spark.table(f"{layer_name(spark, layer)}.{_version_name(name, version)}")


def write_table(df: DataFrame, name: str, layer: str | None = None,
                partition_by: Sequence[str] | None = None) -> str:
    """Replace table ``layer.name`` with ``df``; return the qualified name.

    The rows are written to a new folder and entered as the next version first.  Then
    ``layer.name``, a view of the newest version, is pointed to it.  That is one
    catalog step, whatever the columns and partitions, so readers see the old table or
    the new one, and a write that fails anywhere changes nothing.
    """
    spark = df.sparkSession
    db = ensure_layer(spark, layer)
    location = f"{warehouse_root(spark)}/{db}.db/{name}/v_{unique_suffix()}"
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    version = _version_name(name, max(table_versions(spark, name, db), default=0) + 1)
    _register(spark, db, version, location, df.schema, partition_by or ())
    if table_exists(spark, db, name) and spark.catalog.getTable(f"{db}.{name}").tableType != "VIEW":
        # Written before tables had versions, or appended to.
        spark.sql(f"ALTER TABLE {qualified(db, name)} RENAME TO {qualified(db, _version_name(name, 'unnumbered'))}")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(db, name)} AS SELECT * FROM {qualified(db, version)}")
    return f"{db}.{name}"


def append_table(df: DataFrame, name: str, layer: str | None = None) -> str:
    """Append ``df`` to table ``layer.name`` (created on first use).

    Appends commit file by file through Spark's output committer; each append
    is all or nothing.
    """
    spark = df.sparkSession
    db = ensure_layer(spark, layer)
    if table_exists(spark, db, name):
        location = table_location(spark, db, name)
        df.write.format("parquet").mode("append").save(location)
        spark.catalog.refreshTable(f"{db}.{name}")
    else:
        location = f"{warehouse_root(spark)}/{db}.db/{name}/log_{unique_suffix()}"
        df.write.format("parquet").mode("errorifexists").save(location)
        _register(spark, db, name, location, df.schema)
    return f"{db}.{name}"


def table_location(spark: SparkSession, layer: str, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(layer, name)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    raise ValueError(f"table {layer}.{name} has no location")


def read_warehouse_table(spark: SparkSession, full_name: str) -> DataFrame:
    return spark.table(full_name)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> None:
    """Print the first ``n`` rows (ordered when ``order_by`` is given)."""
    (df.orderBy(*order_by) if order_by else df).show(n, truncate=False)


def partition_folder(spark: SparkSession, layer: str, name: str, version: str | None = None) -> str:
    """The folder of partitions of ``layer.name`` called ``version``, or else a new one."""
    return f"{warehouse_root(spark)}/{layer_name(spark, layer)}.db/{name}/parts_{version or unique_suffix()}"


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` below ``path`` partitioned by ``partition_by``, replacing only
    the partitions present in ``df`` (dynamic partition overwrite); other
    partitions are left as they were."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
