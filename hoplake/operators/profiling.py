"""String column profiling: exact statistics, and a cheap approximate search for frequent values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    spark_partition_id,
    trim,
    when,
)

from hoplake.operators.counting import count_by, most_frequent, total

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row, null, empty, padded and distinct counts, maximum length and most frequent value."""
    values = df.unpivot([], list(columns), "field_name", "value")
    # Zero-count placeholders ensure one output row per column even if the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None).cast("string"), lit(0)
    )
    value_counts = count_by(values, ["field_name", "value"], "rows").union(placeholders)
    value = col("value")

    def count_where(condition: Column) -> Column:
        return total(when(condition, col("rows")))

    return value_counts.groupBy("field_name").agg(
        total("rows").alias("row_count"),
        count_where(value.isNull()).alias("null_count"),
        count_where(value == "").alias("empty_count"),
        count_where(value != trim(value)).alias("padded_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent("value", "rows").alias("top_value"),
        F.max(when(value.isNotNull(), col("rows")).otherwise(0)).alias("top_count"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's values, including null, that occur in at least a ``min_support`` fraction of rows.

    A single pass builds a frequent-items sketch per column, and only sketches are shuffled. They are
    sized to keep the error in ``approx_rows`` under a fifth of the threshold, so filtering at three
    quarters of the threshold keeps every value that reaches it and none below half of it.
    """
    max_items_tracked = lit(math.ceil(20 / min_support))
    top_k = lit(math.ceil(2 / min_support))
    sketches = [
        call_function("approx_top_k_accumulate", col(name), max_items_tracked).alias(
            name
        )
        for name in columns
    ]
    merged = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    return (
        df.groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(count("*").alias("_rows"), *sketches)
        .unpivot("_rows", list(columns), "field_name", "sketch")
        .groupBy("field_name")
        .agg(
            F.sum("_rows").alias("_rows"),
            call_function("approx_top_k_estimate", merged, top_k).alias("top"),
        )
        .select(
            "_rows", "field_name", inline("top").alias("field_value", "approx_rows")
        )
        .filter(col("approx_rows") >= 0.75 * min_support * col("_rows"))
        .drop("_rows")
    )
