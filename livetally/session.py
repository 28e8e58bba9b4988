"""Session helpers: building a session and locating the shared scratch folder.

Jobs that cut lineage, keep streaming checkpoints or write intermediate tables put them
under the folder named by ``spark.checkpoint.dir``. On a cluster that folder must be a
shared file system (HDFS, S3, ...); the session decides it, never the library.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "livetally",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, UI off.

    ``master`` is only for local runs; on a cluster leave it None so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local
    session without either gets a fresh folder of its own, as tests do.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="livetally-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the scratch root, unique per call."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the scratch root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root(spark) + "/rdd")


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
RESERVE_DISK_CONF = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed to the
    shared folder) unless the session already names a state store other than the default
    in-memory one. A query that resumes keeps the store it was started with.

    A job has a store for each stateful step and shuffle partition. Unless the session says
    otherwise, they don't reserve disk ahead of what they hold."""
    if spark.conf.get(STATE_STORE_CONF, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    if spark.conf.get(RESERVE_DISK_CONF, None) is None:
        spark.conf.set(RESERVE_DISK_CONF, "false")
