"""Deduplication and top-N selection by key.

Each operator reduces a key's rows within every input partition before the shuffle, so even a hot key
with a third of the table sends only a few rows per partition to its task. Keys are compared
exactly, and null is treated as a regular key value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, first, struct


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key. Nulls rank lowest."""
    descending = [desc_nulls_last(name) for name in order_by]
    return top_per_key(rows, keys, descending, 1, "_rank").drop("_rank")


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary, intact row per key, and add the key's original row count as ``copies``."""
    deduplicated = rows.groupBy(*keys).agg(
        first(struct("*")).alias("_row"), count("*").alias("copies")
    )
    return deduplicated.select("_row.*", "copies")
