"""Null-safe joins, and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from hoplake.functions.logic import all_of, draw
from hoplake.operators.counting import count_by

# A key with several times this many rows is split into salt buckets of about this size.
ROWS_PER_SALT_BUCKET = 10_000

# The list of hot keys is broadcast, so its size is capped. Any key left out of the list
# holds at most about 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

_TYPICAL_ROW_BYTES = 100
_SMALL_SCAN_BYTES = 32 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_one_salt_bucket(df: DataFrame, rows_per_piece: int) -> bool:
    """Return whether the planner's size estimate is too small for any key to be worth splitting."""
    return _estimated_bytes(df) < rows_per_piece * _TYPICAL_ROW_BYTES


def repartition_small_input(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition an input that is expensive to process but too small for its scan to use the whole cluster."""
    if _estimated_bytes(df) >= _SMALL_SCAN_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within the auto-broadcast threshold, so that Spark joins it without a shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        equal_null(key, right_key) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame | None:
    """Return a broadcast DataFrame of keys that fill several salt buckets, or None if a small sample finds none.

    ``_key_hash`` is the key's ``xxhash64``, and ``_sampled`` estimates how many buckets it fills.
    """
    sample = df.filter(draw([*keys, *salt_cols], rows_per_piece, seed=1) == 0)
    frequent_keys = count_by(
        sample, [xxhash64(*keys).alias("_key_hash")], "_sampled"
    ).filter(col("_sampled") > 1)
    hot_keys = frequent_keys.orderBy(desc("_sampled")).limit(MAX_HOT_KEYS).toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join many facts per key to a few lookup rows per key, salting hot keys to spread them across tasks.

    This eagerly runs a job on a small sample of ``facts`` to find hot keys, so ``facts`` should be
    cheap to read twice. A hot key's facts are hashed into salt buckets by ``salt_cols``, which
    should distinguish them, and its lookup rows are replicated to each bucket. The result always
    equals that of ``null_safe_join``, regardless of the sample. Sampling is skipped when Spark
    broadcasts the lookup, because the facts are then not shuffled.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted {how} join would repeat unmatched lookup rows")
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"the keys {keys} must have the same types on both sides, or they would hash apart"
        )
    if fits_one_salt_bucket(facts, rows_per_piece) or _is_broadcastable(lookup):
        return null_safe_join(facts, lookup, keys, how)

    hot_keys = find_hot_keys(facts, keys, salt_cols, rows_per_piece)
    if hot_keys is None:
        return null_safe_join(facts, lookup, keys, how)

    key_hash = xxhash64(*keys).alias("_key_hash")
    facts, lookup = (
        side.select("*", key_hash).join(hot_keys, "_key_hash", "left")
        for side in (facts, lookup)
    )
    num_buckets = least(
        coalesce("_sampled", lit(1)), lit(4 * get_shuffle_partitions(facts))
    ).cast("int")
    salted_facts = facts.withColumn("_piece", draw(salt_cols, num_buckets))
    replicated_lookup = lookup.withColumn(
        "_piece", explode(sequence(lit(0), num_buckets - 1))
    )
    return null_safe_join(salted_facts, replicated_lookup, [*keys, "_piece"], how).drop(
        "_key_hash", "_sampled", "_piece"
    )
