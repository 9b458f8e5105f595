"""Spark session tuning. These settings only affect performance: every job also runs on a default session."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TUNING_CONF = {
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a skewed partition
    # from the AQE partition splitting that partitioned writes rely on.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative and streaming jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Creating a file costs far more than a task does, so even a small partitioned write should use all cores.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Shuffle files are otherwise only removed after driver garbage collection, so they accumulate in iterative jobs.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Without its native library, Hadoop spawns a process for each local file that it creates or renames.
# These settings make spawning cheaper and disable checksum files, which would double the file count.
_LOCAL_FILESYSTEM_CONF = {
    "spark.driver.extraJavaOptions": (
        "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block, without overriding any the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def cluster_session(app_name: str) -> SparkSession:
    """Get or create a session on the master passed to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=TUNING_CONF).getOrCreate()


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("hoplake")
    return builder.config(
        map={**TUNING_CONF, **_LOCAL_FILESYSTEM_CONF, **local_conf, **(settings or {})}
    ).getOrCreate()
