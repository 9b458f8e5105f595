"""Replay a stored table through a streaming job in arrival order, for backfills and testing."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from hoplake.functions.dates import to_epoch_micros
from hoplake.scratch import create_scratch_folder
from hoplake.streaming.job import StreamJob


def split_deliveries(
    df: DataFrame, arrival_column: str, num_deliveries: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_deliveries`` consecutive arrival-time ranges with roughly equal row counts."""
    arrival_micros = to_epoch_micros(arrival_column)
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = df.select(arrival_micros.alias("moment")).approxQuantile(
        "moment", probabilities, 0.01
    )
    delivery_index = reduce(
        add,
        (when(arrival_micros > bound, 1).otherwise(0) for bound in boundaries),
        lit(0),
    )
    return [df.filter(delivery_index == i) for i in range(num_deliveries)]


def replay(
    job: StreamJob, df: DataFrame, arrival_column: str, num_deliveries: int = 2
) -> None:
    """Write ``df`` as successive Parquet deliveries, running the job to completion after each one."""
    spark = df.sparkSession
    source_dir = create_scratch_folder(spark, "inbox")
    for delivery_df in split_deliveries(df, arrival_column, num_deliveries):
        delivery_df.write.mode("append").parquet(source_dir)
        job.catch_up(spark.readStream.schema(df.schema).parquet(source_dir))
