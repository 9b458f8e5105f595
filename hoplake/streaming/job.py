"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from hoplake.paths import StorePath
from hoplake.session import is_local, session_defaults

# Use RocksDB on a cluster, where state outgrows Spark's default on-heap state store.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Starting a query temporarily sets defaults on the shared session; concurrent starts must not reset each other's.
_QUERY_START_LOCK = Lock()


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return STATE_ON_DISK
    # Spark never coalesces state partitions, and each of the default 200 writes files in every micro-batch.
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


class StreamJob(ABC):
    """A streaming query with a ``foreachBatch`` sink. A new instance on the same ``root`` resumes its checkpoint."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    @abstractmethod
    def plan(self, stream: DataFrame) -> DataFrame:
        """Build the streaming transformation. Aggregations emit only the groups updated in each micro-batch."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark replays a batch after a failure."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.plan(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        with _QUERY_START_LOCK, session_defaults(
            self.spark, _stream_defaults(self.spark)
        ):
            return (
                writer.option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def files_taken_up(self) -> DataFrame:
        """Return the ``path`` of every file in the checkpoint's source log. Assumes a single file source."""
        source_log = StorePath(self.spark, f"{self.root}/checkpoint/sources/0")
        return (
            self.spark.read.schema("path string")
            .json([str(source_log)] if source_log.exists() else [])
            .dropna()
        )


def track_arrivals(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key, adding an ``is_new`` flag for keys first seen in the current micro-batch.

    This replaces a streaming ``dropDuplicates``, which would send every duplicate of a hot key to
    one task. Partial aggregation combines duplicates before the shuffle. ``current_timestamp`` is
    fixed per batch and checkpointed, so a replayed batch flags the same keys as new.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(*aggregates, is_new)
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several writes, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
