"""A keyed state table for ``foreachBatch`` that a crash at any point leaves right.

Each micro-batch is reduced to one mergeable state row per key and written to a folder
of its own, so a batch costs what it holds, whatever the table's size.  Readers merge
the folders.  A replayed batch (Structured Streaming replays the same offsets under the
same number) replaces its own folder; one that was cut off lacks Spark's success mark and
isn't read.  Now and then all folders so far are merged into a new one.  Old folders are left
in place, as a reader may still be using them.

The merge must be commutative and associative over state rows (min, max, sums of
counts, set unions), so the result does not depend on arrival order or on how
the input is cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martlet.sources.tables import folder_names, path_exists

_BATCH, _MERGED = "batch-", "merged-"


class KeyedState:
    """``foreachBatch`` callback maintaining the state rows below ``path``.

    ``to_state(batch)`` turns raw rows into state rows; ``merge(states)`` combines
    state rows into one per key.  After every ``merge_every`` batches they are merged.
    """

    def __init__(self, path: str, to_state: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame], merge_every: int = 16):
        self.path = path
        self.to_state = to_state
        self.merge = merge
        self.merge_every = merge_every

    def _complete(self, spark: SparkSession) -> dict[str, list[int]]:
        """The numbers of the completely written folders of each kind, rising."""
        found: dict[str, list[int]] = {_BATCH: [], _MERGED: []}
        for name in folder_names(spark, self.path):
            kind = next((k for k in found if name.startswith(k)), None)
            if kind and path_exists(spark, f"{self.path}/{name}/_SUCCESS"):
                found[kind].append(int(name.removeprefix(kind)))
        return {kind: sorted(numbers) for kind, numbers in found.items()}

    def _parts(self, spark: SparkSession) -> list[str]:
        """The newest merged folder and the batches after it."""
        found = self._complete(spark)
        merged = found[_MERGED][-1:]
        return [f"{_MERGED}{n}" for n in merged] + [f"{_BATCH}{n}" for n in found[_BATCH] if n > max(merged, default=-1)]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id <= max(self._complete(spark)[_MERGED], default=-1):
            return  # replayed, and merged already
        self.merge(self.to_state(batch)).write.mode("overwrite").parquet(f"{self.path}/{_BATCH}{batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            self.read(spark).write.mode("overwrite").parquet(f"{self.path}/{_MERGED}{batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """One state row per key."""
        return self.merge(reduce(DataFrame.unionByName, (
            spark.read.parquet(f"{self.path}/{part}") for part in self._parts(spark))))
