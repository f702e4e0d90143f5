"""Spark session settings and the shared working folder of the jobs.

Jobs that keep state (the case store, streaming checkpoints, materialised
intermediates) write under the folder the cluster names in
``spark.checkpoint.dir``. It must be shared storage that every executor and
the driver can reach; a machine-local folder would lose state with its
machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the audit relies on or benefits from. Adaptive execution picks
# broadcast or shuffled joins from measured sizes, splits skewed partitions of
# joins and coalesces small shuffle partitions. Stream state (latest status
# per unit, latest reading per step key) grows with the number of keys, so it
# is kept in RocksDB on local disk rather than on the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "repairlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line use)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this, a query's shuffle files are deleted when it ends, not when the driver collects its garbage.

    For steps that each write a checkpoint: nobody reads their shuffles again, and together they take several
    times the disk space of the largest one. A frame that is to run more than once belongs outside.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """A stable folder under the checkpoint root for ``purpose`` over input ``source``.

    The same purpose and input always map to the same folder, so a repeated
    job finds its earlier state (and replaces it where the job says so).
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/repairlens/{purpose}/{digest}"
