"""The input tables of a data folder, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
