"""An exact edit-distance self-join that uses blocking to avoid all-pairs comparison in large groups.

Each text is indexed in a *block* by its group and length, and probes the few blocks that could hold
a match of equal or shorter length. Most blocks are small and are searched directly.

Only texts in oversized blocks are split into k + 1 segments, since that multiplies the rows to
shuffle. A text at most k edits away contains one of them unchanged, at nearly the same position (Li,
Deng, Wang and Feng, "Pass-Join", 2011). These texts are therefore re-indexed, in one block per segment.

A common segment, such as "brewingcompany", produces another oversized block. Its texts are within k
edits only if they still are after removing that segment and the block's common prefix and suffix.
The remainders are split the same way until no block is oversized. A name shared by all branches of
a chain is thus removed in one step, regardless of its length.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_count,
    call_function,
    col,
    concat,
    equal_null,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from hoplake.operators.counting import count_by
from hoplake.operators.joins import salted_join
from hoplake.scratch import stage, stage_with_count

# Blocks with more indexed texts than this are split further instead of being searched.
BLOCK_SIZE = 512


def find_similar_text_pairs(
    texts: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_edits: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find all pairs of distinct texts with equal ``keys`` that are at most ``max_edits`` edits apart.

    ``texts`` must contain each text only once per key. The result has the keys, ``text_a``,
    ``text_b`` (the greater of the two) and ``edits``, the Levenshtein distance in code points.
    """
    # Entries reference their text by ID. Staging materialises the IDs so that they stay stable.
    text_id = monotonically_increasing_id().alias("number")
    texts = stage(
        texts.select(
            text_id,
            struct(*keys).alias("keys"),
            col(text_col).alias("text"),
            _parity_fingerprint(text_col),
        )
    )
    # ``is_filed`` marks index entries. A probe entry's ``surplus`` is how much longer it is than the texts it targets.
    entry_types = [
        (True, 0),
        *((False, length_diff) for length_diff in range(max_edits + 1)),
    ]
    entries = texts.withColumnRenamed("text", "rest").select(
        "*", inline(_literal_struct_array(entry_types, "is_filed", "surplus"))
    )
    entries = entries.withColumn("block", xxhash64("keys", _indexed_length())).drop(
        "keys"
    )

    candidates = []
    while True:
        splittable = entries.filter(col("is_filed") & (length("rest") > max_edits))
        block_counts = count_by(splittable, ["block"], "texts")
        oversized_blocks, oversized_count = stage_with_count(
            block_counts.filter(col("texts") > block_size).select("block")
        )
        if not oversized_count:
            candidates.append(_find_candidate_pairs(entries, max_edits))
            return _verify_candidate_pairs(
                reduce(DataFrame.union, candidates).distinct(), texts, max_edits
            )
        candidates.append(
            _find_candidate_pairs(
                salted_join(
                    entries, oversized_blocks, ["block"], ["number"], "left_anti"
                ),
                max_edits,
            )
        )
        entries_to_split = stage(
            salted_join(entries, oversized_blocks, ["block"], ["number"], "left_semi")
        )
        entries = _explode_segments(
            stage(_trim_common_affixes(entries_to_split)), max_edits
        )


def _literal_struct_array(rows: Sequence[tuple], *names: str) -> Column:
    return array(
        *(
            struct(*(lit(value).alias(name) for value, name in zip(row, names)))
            for row in rows
        )
    )


def _parity_fingerprint(text_col: str) -> Column:
    """Build a cheap 64-bit prefilter in which each character flips one bit. An edit changes at most two bits."""

    def flip_bit(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.ascii(character))
        )

    return aggregate(split(text_col, ""), lit(0).cast("bigint"), flip_bit).alias(
        "parities"
    )


def _indexed_length() -> Column:
    return length("rest") - col("surplus")


def _explode_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode entries by segment and shift, removing the segment from ``rest`` and hashing it into ``block``.

    If two texts match, some segment ``n`` is unchanged with exactly ``n`` edits before it. That
    limits its shift to ``n`` from the left, and to the remaining edits from the right.
    """
    num_segments = max_edits + 1
    segment_shifts = [
        (segment_no, shift)
        for segment_no in range(num_segments)
        for shift in range(-segment_no, segment_no + 1)
    ]
    segment_no = col("segment_no")
    shift = col("shift")
    remainder = col("rest")
    start, end = (
        floor(boundary * _indexed_length() / num_segments).cast("int") + shift
        for boundary in (segment_no, segment_no + 1)
    )
    within_right_bound = F.abs(col("surplus") - shift) <= max_edits - segment_no
    return (
        entries.select(
            "*", inline(_literal_struct_array(segment_shifts, "segment_no", "shift"))
        )
        .filter(when(col("is_filed"), shift == 0).otherwise(within_right_bound))
        .filter((_indexed_length() >= 0) & (start >= 0) & (end <= length(remainder)))
        .withColumns(
            {
                "block": xxhash64(
                    "block", segment_no, substr(remainder, start + 1, end - start)
                ),
                "rest": concat(left(remainder, start), substr(remainder, end + 1)),
            }
        )
        .drop("segment_no", "shift")
    )


def _common_prefix_length(texts: Column) -> Column:
    """Aggregate texts to the length of their common prefix. Only the minimum and maximum need comparing."""
    is_equal = zip_with(
        split(F.min(texts), ""), split(F.max(texts), ""), lambda a, b: equal_null(a, b)
    )
    return least(
        array_position(array_append(is_equal, False), False) - 1, F.min(length(texts))
    ).cast("int")


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix from ``rest``. Edit distances are unaffected."""
    remainder = col("rest")
    prefix_length = col("head")
    affix_lengths = entries.groupBy("block").agg(
        _common_prefix_length(remainder).alias("head"),
        least(
            _common_prefix_length(reverse(remainder)),
            F.min(length(remainder)) - _common_prefix_length(remainder),
        ).alias("tail"),
    )
    trimmed = substr(
        remainder, prefix_length + 1, length(remainder) - prefix_length - col("tail")
    )
    return (
        salted_join(entries, affix_lengths, ["block"], ["number"])
        .withColumn("rest", trimmed)
        .drop("head", "tail")
    )


def _find_candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return IDs ``a`` and ``b`` of same-block probe and index entries whose remainders are within ``max_edits``."""
    probes = entries.filter(~col("is_filed")).select(
        "block", "number", "rest", "parities", "surplus"
    )
    indexed = entries.filter("is_filed").select("block", "number", "rest", "parities")
    indexed = indexed.toDF("block", "other", "other_rest", "other_parities")
    passes_prefilter = (
        bit_count(col("parities").bitwiseXOR(col("other_parities"))) <= 2 * max_edits
    )
    # Texts of equal length match in both directions, so keep only one of the two pairs.
    is_canonical_pair = (col("surplus") > 0) | (col("other") < col("number"))
    return (
        salted_join(probes, indexed, ["block"], ["number"])
        .filter(
            passes_prefilter
            & is_canonical_pair
            & (levenshtein("rest", "other_rest", max_edits) >= 0)
        )
        .select(col("number").alias("a"), col("other").alias("b"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Join candidate pairs back to their full texts and keep those within ``max_edits``."""
    texts = texts.drop("parities")
    joined = pairs.join(texts.toDF("a", "keys", "text"), "a").join(
        texts.toDF("b", "other_keys", "other"), "b"
    )
    sorted_pair = least("text", "other").alias("text_a"), greatest(
        "text", "other"
    ).alias("text_b")
    return (
        joined.filter(col("keys") == col("other_keys"))
        .withColumn("edits", levenshtein("text", "other", max_edits))
        .filter(col("edits") > 0)
        .select("keys.*", *sorted_pair, "edits")
    )
