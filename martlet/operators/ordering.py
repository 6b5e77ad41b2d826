"""Global ranks and running sums without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
Here the rows are range-partitioned by a distributed sort instead; each sorted
partition numbers its rows as they come and gets its row count and value total
(one small row per partition), prefix offsets are computed over those few rows,
and every row then adds its partition's offset.  The sorted rows are checkpointed to
the shared checkpoint folder first, so both passes see the same partition
boundaries and lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.session import checkpoint_root

_PART, _ID = "_sorted_part", "_sorted_id"
#: A generated id holds the row's place in its partition in the lower bits.
_PLACE_BITS = 33


def global_position(df: DataFrame, order: Sequence[Column], *,
                    position: str = "position", running_sum_of: str | None = None,
                    running_sum: str = "running_sum") -> DataFrame:
    """Add 1-based ``position`` in the total order ``order`` (a strict order).

    With ``running_sum_of``, also add the inclusive running sum of that column
    in the same order.  ``order`` must be total (end with a unique key) for the
    positions to be deterministic.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn(_ID, F.monotonically_increasing_id())
                   .withColumn(_PART, F.shiftright(_ID, _PLACE_BITS))
                   .checkpoint(eager=True))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if running_sum_of:
        aggs.append(F.sum(running_sum_of).alias("_total"))
    per_part = sorted_rows.groupBy(_PART).agg(*aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_rows_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    if running_sum_of:
        offsets = offsets.withColumn(
            "_sum_before", F.coalesce(F.sum("_total").over(before), F.lit(0.0)))
    offsets = offsets.drop("_rows", "_total")
    # One row per sorted partition: bounded by the partition count.
    joined = sorted_rows.join(F.broadcast(offsets), _PART)
    place = F.col(_ID).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    out = joined.withColumn(position, F.col("_rows_before") + place + 1)
    if running_sum_of:
        running = Window.partitionBy(_PART).orderBy(_ID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(
            running_sum, F.col("_sum_before") + F.sum(running_sum_of).over(running))
        out = out.drop("_sum_before")
    return out.drop(_PART, _ID, "_rows_before")


def ntile_of_position(position: str | Column, n: str | Column, groups: int) -> Column:
    """Group 1..groups of a 1-based position when n rows are cut into
    consecutive groups, the first ``n mod groups`` holding one extra row."""
    i = F.col(position) if isinstance(position, str) else position
    total = F.col(n) if isinstance(n, str) else n
    q = F.floor(total / groups)
    r = total - q * groups
    big = r * (q + 1)
    return F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor((i - 1 - big) / q) + 1).cast("int")


def scalar(one_row: DataFrame, column: str) -> Column:
    """A one-row aggregate as a column value (an uncorrelated scalar subquery,
    evaluated once and inlined, so no join is planned)."""
    return one_row.select(column).scalar()


def with_total_count(df: DataFrame, name: str = "n") -> DataFrame:
    """Attach the frame's row count as a column."""
    return df.withColumn(name, scalar(df.agg(F.count(F.lit(1)).alias(name)), name))
