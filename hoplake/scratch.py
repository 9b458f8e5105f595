"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet. That cuts the lineage, survives the loss of any executor, and tells
the planner their true size before it considers a broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hoplake.paths import OwnedFolder, StorePath
from hoplake.session import is_local


def _get_scratch_root(spark: SparkSession) -> StorePath:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return StorePath(spark, checkpoint_dir)
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return StorePath(spark, tempfile.gettempdir())


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = OwnedFolder(_get_scratch_root(spark), f"hoplake-{label}")
    folder.discard_at_exit()
    return str(folder)


def _write_and_reopen(rows: DataFrame, folder: str, spark: SparkSession) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the rows as Parquet and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    return _write_and_reopen(rows, create_scratch_folder(spark, "stage"), spark)


def stage_with_metrics(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage the rows and compute the named aggregates over them in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage the rows and count them in the same pass."""
    staged_df, metrics = stage_with_metrics(rows, row_count=count("*"))
    return staged_df, metrics["row_count"]


@contextmanager
def staged_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage the rows for the duration of a ``with`` block, so long-running jobs do not accumulate files.

    The staged copy is read through ``spark`` rather than the DataFrame's own session, because the
    micro-batches of a stateful stream use a session with adaptive query execution disabled.
    """
    folder = OwnedFolder(_get_scratch_root(spark), "hoplake-stage")
    try:
        yield _write_and_reopen(rows, str(folder), spark)
    finally:
        folder.discard()
