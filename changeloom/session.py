"""Session settings and shared scratch locations.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``. On a cluster that setting points at shared storage;
only when it is unset (a laptop, a test) does :func:`work_root` pick a local
folder and record it in the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Streaming state on each executor's disk instead of in its heap. A micro-batch saves only
#: its changes to the checkpoint; whole snapshots follow now and then in the background.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: A cluster that has no executors yet reports this many cores.
UNKNOWN_CORES = 2
#: For streams that start before a cluster has given them their executors.
LEAST_STATE_PARTITIONS = 8


def build_session(master: str | None = None, app_name: str = "changeloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes: UTC
    session time zone and adaptive execution with skew-join splitting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Source times are epoch values in UTC; date and hour boundaries must be too."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_disk_state(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB: it grows with the
    keys and message ids seen, and must not be bounded by executor memory."""
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)


@contextmanager
def stream_state(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state on disk, in one partition per core.

    A stream keeps the number of partitions that it starts with, and every micro-batch
    opens and commits the state of each, however few rows it brings. So the number
    follows the cores, not the shuffles of large batch jobs, which get theirs back. One
    more than the cores would make every micro-batch wait for a second round of tasks."""
    ensure_disk_state(spark)
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), cores if cores > UNKNOWN_CORES else LEAST_STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a local temporary folder is used, and registered, only when neither is set and
    the session runs in one process. A cluster needs a folder that all can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="changeloom-")
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below :func:`work_root` for one run; writers create it."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
