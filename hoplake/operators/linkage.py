"""Unsupervised learning of match rules for record linkage.

Fits the Fellegi-Sunter model by expectation maximisation. Its only input is the number of pairs
with each *agreement pattern*: the set of fields on which a pair agrees, encoded as a bit mask.
These counts are derived from group sizes, so every pair in a block is counted without being
materialised.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    getbit,
    isnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from hoplake.operators.counting import count_by

_EM_ITERATIONS = 200


def count_patterns(
    df: DataFrame, blocking_keys: Sequence[str], fields: Sequence[str]
) -> np.ndarray:
    """Count the within-block pairs that agree on exactly each pattern's fields. Nulls never match."""
    patterns = range(2 ** len(fields))
    pattern = col("pattern")
    null_mask = sum(
        isnull(name).cast("int") * 2**bit for bit, name in enumerate(fields)
    )
    masked_fields = [
        when(getbit(pattern, lit(bit)) == 1, col(name))
        for bit, name in enumerate(fields)
    ]
    hashes = [xxhash64(name).alias(name) for name in fields]
    candidates = (
        df.select(
            xxhash64(*blocking_keys).alias("block"), *hashes, null_mask.alias("missing")
        )
        .withColumn("pattern", explode(sequence(lit(0), lit(patterns[-1]))))
        .filter(pattern.bitwiseAND(col("missing")) == 0)
    )
    groups = count_by(candidates, [pattern, xxhash64("block", *masked_fields)], "size")
    size = col("size").cast("decimal(18, 0)")
    ordered_pair_counts = dict(
        groups.filter("size > 1")
        .groupBy("pattern")
        .agg(F.sum(size * (size - 1)))
        .collect()
    )

    # Each pair is counted under every subset of its pattern. Apply inclusion-exclusion to get exact counts.
    pair_counts = [int(ordered_pair_counts.get(mask, 0)) // 2 for mask in patterns]
    for bit in range(len(fields)):
        pair_counts = [
            pair_counts[mask] - (0 if mask >> bit & 1 else pair_counts[mask | 1 << bit])
            for mask in patterns
        ]
    return np.array(pair_counts, dtype=float).clip(min=0)


def estimate_match_probabilities(pattern_counts: np.ndarray) -> np.ndarray:
    """Estimate the match probability of each agreement pattern."""
    masks = np.arange(len(pattern_counts))
    agreements = (masks[:, None] >> np.arange(int(masks[-1]).bit_length()) & 1).astype(
        bool
    )

    def estimate_counts(pair_counts: np.ndarray) -> np.ndarray:
        """Return one class's expected pair count per pattern, assuming that fields agree independently."""
        rates = (pair_counts @ agreements + 0.5) / (pair_counts.sum() + 1)
        return (pair_counts.sum() + 0.5) * np.where(agreements, rates, 1 - rates).prod(
            axis=1
        )

    match_probs = (agreements.mean(axis=1) >= 0.5).astype(float)
    for _ in range(_EM_ITERATIONS):
        matches = estimate_counts(pattern_counts * match_probs)
        non_matches = estimate_counts(pattern_counts * (1 - match_probs))
        match_probs = matches / (matches + non_matches)
    return match_probs


def learn_rules(
    df: DataFrame,
    blocking_keys: Sequence[str],
    fields: Sequence[str],
    min_probability: float,
) -> list[frozenset[str]]:
    """Return the field sets of observed patterns whose match probability is at least ``min_probability``."""
    counts = count_patterns(df, blocking_keys, fields)
    match_patterns = np.flatnonzero(
        (estimate_match_probabilities(counts) >= min_probability) & (counts > 0)
    )
    return [
        frozenset(name for bit, name in enumerate(fields) if mask >> bit & 1)
        for mask in match_patterns
    ]
