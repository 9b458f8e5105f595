"""Skew-resistant window operations over the ordered rows of each key.

A window partitioned by a key sorts all of that key's rows in one task. These operators first split
long sequences into slices at sampled boundaries and partition the window by key and slice. A slice
needs very little from its neighbours: the row that follows it, and the running total before it.
Sampling runs eagerly when the operator is called and only affects how the work is partitioned.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hoplake.functions.logic import any_of, is_distinct_from
from hoplake.operators.counting import count_by
from hoplake.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    fits_one_salt_bucket,
    null_safe_join,
)
from hoplake.scratch import stage, stage_with_metrics

# Slice boundaries and per-slice totals are broadcast, so their number is capped. Beyond the cap,
# slices exceed the requested size, growing to about 1 / MAX_CUTS of the rows.
MAX_CUTS = 250_000

# A row with only a few duplicates may appear this many times in the sample by chance.
_MAX_COPIES_BY_CHANCE = 3

_SLICE_COLUMNS = ("_slice", "_is_sliced", "_opens_slice")


def with_next_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Add ``next``, a struct of the following row's non-key columns, or null for a key's last row.

    Rows are deduplicated on ``keys`` and ``order_by``.
    """
    return _lead_across_slices(rows, keys, order_by, rows_per_slice).drop(
        *_SLICE_COLUMNS
    )


def with_approx_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Add a best-effort lag and lead of ``value`` as ``before`` and ``after``.

    This is cheaper than ``with_next_row`` and keeps all rows, but the lag or lead is null at slice boundaries.
    """
    rows = _slice(rows, keys, order_by, rows_per_slice)
    slice_window = _slice_window(rows, keys).orderBy(*order_by)
    neighbours = {
        "before": lag(value).over(slice_window),
        "after": lead(value).over(slice_window),
    }
    return rows.withColumns(neighbours).drop(*_SLICE_COLUMNS)


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    ends_session: Column,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Split each key's rows into consecutive sessions, numbered from 1 in ``spell_no``.

    ``ends_session`` compares a row with its ``next`` (see ``with_next_row``) and is true if the next row
    starts a new session. The result also has ``next`` and ``ends_spell``, true for a session's last row.
    """
    with_lead = _lead_across_slices(rows, keys, order_by, rows_per_slice)
    flagged = with_lead.withColumn(
        "ends_spell", isnull("next") | coalesce(ends_session, lit(False))
    )
    end_flag = col("ends_spell").cast("bigint")
    with_totals = _with_running_total(flagged, keys, order_by, end_flag)
    return with_totals.withColumn("spell_no", col("_running") - end_flag + 1).drop(
        "_running", "_total"
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, Fraction],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute each named quantile per key: the smallest value whose cumulative fraction reaches its probability.

    Nulls are ignored; ``value_count`` is the number of non-null values.
    """
    sliced = _slice(
        rows.filter(isnotnull(value)).select(*keys, value),
        keys,
        [value],
        rows_per_slice,
    )
    cumulative_counts = _with_running_total(
        count_by(sliced, sliced.columns, "_rows"), keys, [value], col("_rows")
    )

    def quantile(probability: Fraction) -> Column:
        is_reached = (
            col("_running") * probability.denominator
            >= col("_total") * probability.numerator
        )
        return F.min(when(is_reached, col(value)))

    quantiles = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        *quantiles, F.max("_total").alias("value_count")
    )


def take_first_rows(rows: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows in sort order. Unlike ``limit``, this does not move them to one partition."""
    position_cols = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    numbered = stage(rows.orderBy(*order_by).withColumns(position_cols))
    for _, first_id, partition_size in sorted(
        numbered.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
    ):
        if count <= partition_size:
            return numbered.filter(col("_place") < first_id + count).drop(
                *position_cols
            )
        count -= partition_size
    return numbered.drop(*position_cols)


def _choose_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return sorted boundaries (``_cuts``) and the maximum duplicate count (``_copies``) per repeatedly sampled key."""
    sort_cols = [*keys, *order_by]
    return (
        count_by(
            rows.select(*sort_cols).sample(1 / rows_per_slice, seed=0),
            sort_cols,
            "_copies",
        )
        .orderBy(desc("_copies"), xxhash64(*sort_cols))
        .limit(MAX_CUTS)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct(*order_by))).alias("_cuts"),
            F.max("_copies").alias("_copies"),
        )
        .filter((array_size("_cuts") > 1) | (col("_copies") > _MAX_COPIES_BY_CHANCE))
    )


def _slice(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_slice: int,
    thin_copies: bool = False,
) -> DataFrame:
    """Add ``_slice``, the number of the key's boundaries at or before the row. No-op if no key needs slicing.

    Duplicate rows always fall in the same slice. With ``thin_copies``, they are removed first at the
    cost of an extra shuffle, but only if the sample shows a heavily duplicated row.
    """
    if fits_one_salt_bucket(rows, rows_per_slice):
        return rows
    boundaries = _choose_slice_boundaries(rows, keys, order_by, rows_per_slice)
    boundaries, max_counts = stage_with_metrics(
        boundaries, cuts=F.max(array_size("_cuts")), copies=F.max("_copies")
    )
    if not max_counts["cuts"]:
        return rows
    if thin_copies and max_counts["copies"] > _MAX_COPIES_BY_CHANCE:
        rows = rows.distinct()

    slice_index = col("_slice")
    sort_key = struct(*order_by)
    sliced = null_safe_join(
        rows, broadcast(boundaries.drop("_copies")), keys, "left"
    ).withColumn("_slice", lit(0))
    # A binary search, unrolled so that it stays in generated code and never copies the array.
    for step in (
        2**power for power in reversed(range(max_counts["cuts"].bit_length()))
    ):
        reaches_boundary = get("_cuts", slice_index + (step - 1)) <= sort_key
        sliced = sliced.withColumn(
            "_slice", slice_index + when(reaches_boundary, step).otherwise(0)
        )
    flags = {
        "_is_sliced": isnotnull("_cuts"),
        "_opens_slice": get("_cuts", slice_index - 1).eqNullSafe(sort_key),
    }
    return sliced.withColumns(flags).drop("_cuts")


def _has_slices(rows: DataFrame) -> bool:
    return "_slice" in rows.columns


def _slice_window(rows: DataFrame, keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys, "_slice")
        if _has_slices(rows)
        else Window.partitionBy(*keys)
    )


def _lead_across_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Add ``next``, temporarily copying each slice's first row into the previous slice so that ``lead`` sees it."""
    payload = struct(*(name for name in rows.columns if name not in keys))
    rows = _slice(rows, keys, order_by, rows_per_slice, thin_copies=True).withColumn(
        "_lent", lit(0)
    )
    if _has_slices(rows):
        slice_offsets = when(col("_opens_slice"), lit([0, 1])).otherwise(lit([0]))
        rows = rows.withColumn("_lent", explode(slice_offsets)).withColumn(
            "_slice", expr("_slice - _lent")
        )
    next_row = lead(payload).over(_slice_window(rows, keys).orderBy(*order_by))
    is_last_duplicate = isnull("next") | any_of(
        is_distinct_from(name, f"next.{name}") for name in order_by
    )
    return (
        rows.withColumn("next", next_row)
        .filter((col("_lent") == 0) & is_last_duplicate)
        .drop("_lent")
    )


def _with_running_total(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each key's cumulative sum of ``weight`` as ``_running`` and its overall sum as ``_total``."""
    slice_window = _slice_window(rows, keys)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_local_totals = rows.withColumns(
        {
            "_running": F.sum(weight).over(running_window),
            "_total": F.sum(weight).over(slice_window),
        }
    )
    if not _has_slices(rows):
        return with_local_totals

    key_window = Window.partitionBy(*keys)
    slice_totals = (
        rows.filter("_is_sliced")
        .groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .withColumn(
            "_before",
            F.sum("_weight").over(key_window.orderBy("_slice")) - col("_weight"),
        )
        .withColumn("_overall", F.sum("_weight").over(key_window))
    )
    # Both branches read the same columns, including ``_is_sliced``, so Spark shuffles the rows only once.
    totals = {
        "_running": expr("if(_is_sliced, _before + _running, _running)"),
        "_total": expr("if(_is_sliced, _overall, _total)"),
    }
    joined = null_safe_join(
        with_local_totals, broadcast(slice_totals), [*keys, "_slice"], "left"
    )
    return joined.withColumns(totals).drop(
        "_weight", "_before", "_overall", *_SLICE_COLUMNS
    )
