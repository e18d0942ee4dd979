"""Spark session configuration and the shared working directory for jobs."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults that the jobs are designed for. Values set by the cluster or the user take precedence.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Processing is CPU-intensive per byte, so even a small shuffle should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A response with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams never drop late rows, so state is long-lived and should be stored on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Additional settings for sessions created by this library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Errors already include their SQL expression; recording Python call sites only slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up unreferenced checkpoints; long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single query plan generates more classes than the default cache holds, and streams rerun that plan.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("evenkeel").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply each of ``DEFAULT_SETTINGS`` that is not already set on the session."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of the block, unless it is already set."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder that
    lasts as long as the process.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if shared_dir is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="evenkeel-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir
