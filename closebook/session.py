"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job in this library is written for.  AQE re-plans joins and
# aggregations at runtime: it coalesces small shuffle partitions, splits skewed
# join partitions (a hot case number or job code) and turns a join into a
# broadcast only once the measured size of a side is below the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Keeps what streams remember on local disk, with changes in the checkpoint, instead of in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "closebook") -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    The master and the number of shuffle partitions stay as the cluster or the caller
    has set them unless they are given here.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Use one session setting for the jobs that run inside the block; the caller's own comes back after it."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession):
    """Delete the shuffle files of each job inside the block as soon as it ends, not when the driver collects garbage.

    For code that runs many jobs and keeps what it needs of them in checkpoints: a shuffle
    writes files for every task, however few rows it has, and these add up.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with reliable checkpoints in this folder so
    that a lost executor never forces a recomputation from the first
    iteration.  When the setting is absent and Spark runs in local mode a fresh
    private folder is taken; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    folder = tempfile.mkdtemp(prefix="closebook-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder name in the shared checkpoint folder, for a job that was given no place to write to."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
