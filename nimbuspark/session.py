"""Session settings for the warehouse jobs.

The defaults are the ones a cluster run wants: adaptive execution (runtime
coalescing and skew splitting of shuffles), UTC as the session time zone so
that nothing depends on the machine's clock, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Stream state (one row per key, kept for late rows) lives in RocksDB on
    # local disk rather than in executor memory, and is checkpointed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "nimbuspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Default location of the stored warehouse: a folder in the session's
    SQL warehouse directory, which a cluster points at shared storage."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/weather"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream state.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when the session names
    none (a local test) is one set up under the warehouse directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def join_path(*parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as ``s3a://``."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
