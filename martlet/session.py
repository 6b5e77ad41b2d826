"""Spark session helpers and the storage locations jobs derive from the session."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a batch job wants regardless of scale.  Shuffle partition counts are
# left to the deployment (and to adaptive coalescing at runtime).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "martlet", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the session's warehouse (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is used and
    registered as the context's checkpoint directory, so ``checkpoint()`` and
    streaming checkpoints land on the same shared storage as the tables.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            return current.get().rstrip("/")
        root = f"{warehouse_root(spark)}/_checkpoints"
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def unique_suffix() -> str:
    """Sortable, collision-free suffix for folders a run creates."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}_{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, kind: str, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{kind}/{name}/{unique_suffix()}"


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written below the checkpoint root and read again.

    For loops: a checkpointed frame passes its constraints on to the next plan, and
    they multiply from round to round; a stored one starts afresh.
    """
    path = run_folder(frame.sparkSession, "steps", "frame")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
