"""Change detection between two snapshots of a keyed table, and incremental updates to its counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnotnull, posexplode, struct

from hoplake.functions.logic import is_distinct_from
from hoplake.operators.counting import total


def find_changed_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *,
    deletes: bool
) -> DataFrame:
    """Return the keys whose ``columns`` differ, with ``old`` and ``new`` structs (null for a missing side).

    If ``deletes`` is true, ``new_df`` is a full snapshot and keys missing from it are treated as deleted.
    Otherwise it holds only upserts, and missing keys are treated as unchanged.
    """
    before = old_df.select(*keys, struct(*columns).alias("old"))
    after = new_df.select(*keys, struct(*columns).alias("new"))
    return before.join(after, list(keys), "full" if deletes else "right").filter(
        is_distinct_from("old", "new")
    )


def get_changed_counts(
    counts: DataFrame, changes: DataFrame, count_col: str
) -> DataFrame:
    """Return the output of ``apply_count_deltas`` for only the groups that gained or lost rows."""
    return apply_count_deltas(counts, changes, count_col).filter(
        col("gained") + col("lost") > 0
    )


def apply_count_deltas(
    counts: DataFrame, changes: DataFrame, count_col: str
) -> DataFrame:
    """Update the stored ``counts`` for rows that moved from an ``old`` group to a ``new`` group.

    Returns every group with ``old_total``, ``gained``, ``lost`` and the updated ``count_col``, which may be 0.
    """
    dimensions = changes.schema["new"].dataType.names
    totals = (
        counts.select(*dimensions, col(count_col).alias("old_total"))
        .unionByName(_moves_to_deltas(changes), allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(*(total(name).alias(name) for name in ("old_total", "gained", "lost")))
    )
    return totals.withColumn(count_col, col("old_total") + col("gained") - col("lost"))


def _moves_to_deltas(changes: DataFrame) -> DataFrame:
    exploded = changes.select(posexplode(array("old", "new")).alias("gained", "group"))
    return exploded.filter(isnotnull("group")).select(
        "group.*", "gained", (1 - col("gained")).alias("lost")
    )
