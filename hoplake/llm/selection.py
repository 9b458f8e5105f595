"""Training data selection: folds, id filters, text deduplication and bounded sampling."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    equal_null,
    lit,
    xxhash64,
)

from hoplake.functions.logic import hash_fraction
from hoplake.operators.counting import count_by
from hoplake.scratch import stage_with_count

MAX_BROADCAST_IDS = 1_000_000
MAX_CLASSES = 4096


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return equal_null(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds, lit(fold)
    )


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``. A small id list is broadcast to avoid shuffling the texts."""
    ids = ids.select("doc_id")
    return docs.join(
        broadcast(ids) if ids.count() <= max_broadcast else ids.distinct(),
        "doc_id",
        "left_semi",
    )


def deduplicate_texts(
    docs: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return distinct ``text`` values. If few hashes repeat, broadcast them and shuffle only the matching texts."""
    texts = docs.select("text")
    text_hash = xxhash64("text")
    hash_counts = count_by(texts.select(text_hash.alias("hash")), ["hash"], "copies")
    duplicate_hashes, n_duplicate_hashes = stage_with_count(
        hash_counts.filter(col("copies") > 1).select("hash")
    )
    if n_duplicate_hashes > max_broadcast:
        return texts.distinct()
    unique_texts, candidates = (
        texts.join(broadcast(duplicate_hashes), text_hash == col("hash"), how)
        for how in ("anti", "semi")
    )
    return unique_texts.union(candidates.distinct())


def count_by_label(df: DataFrame) -> dict:
    """Return the row count for each ``label``."""
    class_counts = dict(
        count_by(df, ["label"], "size")
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"the labels have more than {MAX_CLASSES} values, which are too many to be classes"
        )
    return class_counts


def balanced_sample(
    df: DataFrame, class_counts: dict, key_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows, balanced across labels as evenly as ``class_counts`` allows.

    Sampling uses a hash of ``key_columns``, so it is deterministic. The added ``turn`` column approximates
    a row's rank within its label, so the rows up to any ``turn`` value also form a balanced sample.
    """
    if not class_counts:
        return df.withColumn("turn", lit(0.0))
    class_count = create_map(
        *(lit(value) for entry in class_counts.items() for value in entry)
    )[col("label")]
    ranked = df.withColumn("turn", hash_fraction(key_columns) * class_count)
    # Without this pre-filter, every partition would send its own top rows to the global sort.
    candidates = ranked.filter(
        col("turn") < _compute_class_quota(class_counts.values(), 2 * max_rows)
    )
    return candidates.orderBy("turn", "label").limit(max_rows)


def _compute_class_quota(class_counts: Collection[int], row_budget: int) -> float:
    """Return the per-class row limit, redistributing the unused quota of small classes to the others."""
    for n_allocated, class_count in enumerate(sorted(class_counts)):
        quota = row_budget / (len(class_counts) - n_allocated)
        if class_count > quota:
            return quota
        row_budget -= class_count
    return math.inf
