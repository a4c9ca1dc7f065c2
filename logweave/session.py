"""Spark session settings and the shared working folder.

Jobs that write intermediate or output files (stream checkpoints, changelog
sinks, exported text, catalog table locations) put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on storage
every executor can reach; the jobs never fall back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings recommended for every job: adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions;
# UTC keeps day boundaries and window alignment independent of the host;
# stream state (de-duplication keys, open windows, running counts) lives in
# RocksDB off the JVM heap, and only changed keys are checkpointed per batch.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All RocksDB instances of an executor share one bounded memory pool.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "logweave",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the SparkContext's checkpoint
    directory.  When neither is set, a folder under the SQL warehouse
    (``spark.sql.warehouse.dir``, which a cluster keeps on shared storage)
    is named as the SparkContext's checkpoint directory and used.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        value = f"{warehouse}/_logweave_checkpoints"
        spark.sparkContext.setCheckpointDir(value)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The path does not exist yet; each call returns a new one, so a run never
    overwrites the output of another run.
    """
    return f"{checkpoint_dir(spark)}/logweave/{name}-{uuid.uuid4().hex[:12]}"
