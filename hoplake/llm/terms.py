"""Corpus-wide term counts and per-text sums of term values.

Term frequencies are heavily skewed: a few terms make up half of any corpus. The most common terms, up
to a fixed byte budget, are therefore broadcast and joined map-side. Only the remaining terms are shuffled,
and since each is rare, partitions stay balanced. The result does not depend on where the cutoff falls.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from hoplake.llm.arrays import mix_hash64, lengths_to_offsets, offsets_to_row_indices
from hoplake.llm.batches import (
    map_batches,
    map_texts,
    iter_text_slices,
    get_utf8_buffers,
    sanitise_text,
)
from hoplake.scratch import stage

BROADCAST_BYTES = 16 << 20

# Larger than the default slice size, because each slice scans the common terms that overflow the hash table.
_SLICE_BYTES = 6 << 20
_ENTRY_OVERHEAD_BYTES = 12
_SLOTS_PER_TERM = 3
_INLINE_TERM_BYTES = 15
_HEAD_MASKS = np.array(
    [256 ** min(length, 8) - 1 for length in range(_INLINE_TERM_BYTES + 2)], np.uint64
)
_TAIL_MASKS = np.pad(_HEAD_MASKS, (8, 0))
_CACHED_TERMS = 1 << 14
_PARTIAL_SUMS_SCHEMA = "n_terms long, n_found long, total double, rest array<struct<term: string, frequency: long>>"

type Splitter = Callable[[pa.Array], pa.LargeListArray]


@dataclass
class CommonTermLookup:
    """Distinct terms and their values, indexed by a hash table that is built once per process."""

    terms: pa.Array
    values: pa.Array

    def entries(self, terms: pa.Array) -> np.ndarray:
        """Return each term's index in the common terms, or -1. Hash matches are verified by comparing bytes."""
        indices = np.full(len(terms), -1, np.int32)
        if not len(self.terms):
            return indices
        hash_table, packed_terms, overflow_indices, overflow_terms = self._slots
        for batch_slice, heads, tails, slots in _iter_encoded_term_batches(
            terms, len(hash_table)
        ):
            candidates = hash_table.take(slots)
            stored_heads, stored_tails = packed_terms.take(candidates, axis=0).T
            indices[batch_slice] += (
                (heads == stored_heads) & (tails == stored_tails) & _fits_inline(tails)
            ) * (candidates + 1)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = np.append(overflow_indices, -1)[
            _find_term_indices(terms.take(misses), overflow_terms)
        ]
        return indices

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """The hash table, each term's packed head and tail, and the indices and strings of the overflow terms."""
        hash_table = np.zeros(_SLOTS_PER_TERM * len(self.terms), np.int32)
        packed_terms = np.empty((len(self.terms), 2), np.uint64)
        is_overflow = np.ones(len(self.terms), bool)
        for batch_slice, heads, tails, slots in _iter_encoded_term_batches(
            self.terms, len(hash_table)
        ):
            hash_table[slots], packed_terms[batch_slice] = np.arange(
                batch_slice.start, batch_slice.stop
            ), np.column_stack((heads, tails))
        for batch_slice, _, tails, slots in _iter_encoded_term_batches(
            self.terms, len(hash_table)
        ):
            is_overflow[batch_slice] = (
                hash_table[slots] != np.arange(batch_slice.start, batch_slice.stop)
            ) | ~_fits_inline(tails)
        return (
            hash_table,
            packed_terms,
            np.flatnonzero(is_overflow),
            self.terms.filter(pa.array(is_overflow)),
        )


def count_terms(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``term``, pre-aggregating in each task before the shuffle."""

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch[0], _SLICE_BYTES):
                terms, counts = pc.value_counts(splitter(texts).values).flatten()
                yield pa.record_batch(
                    {"term": terms.cast(batch[0].type), "occurrences": counts}
                )

    partial_counts = map_batches(
        docs.select(sanitise_text().alias("text")),
        count_batch_terms,
        "term string, occurrences long",
    )
    return partial_counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def sum_over_terms(
    docs: DataFrame,
    passthrough_cols: list[Column | str],
    splitter: Splitter,
    term_table: DataFrame,
    broadcast_bytes: int,
) -> DataFrame:
    """Join each text's term frequencies to a materialised table of ``term``, ``occurrences`` and ``value``.

    Returns one row per row of ``docs``: the passthrough columns, ``n_terms``, ``n_found`` (how many of
    those terms are in the table) and ``total``, the sum of their values.
    """
    is_common = _build_common_term_filter(term_table, broadcast_bytes)
    lookup = (
        term_table.filter(is_common)
        .select("term", col("value").cast("double"))
        .toArrow()
    )
    lookup = CommonTermLookup(*(column.combine_chunks() for column in lookup.columns))
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)
    sums = map_texts(
        "text",
        lambda texts: _sum_common_terms(splitter(texts), broadcast_lookup.value),
        _PARTIAL_SUMS_SCHEMA,
        _SLICE_BYTES,
    )
    docs_with_sums = docs.select(
        struct(*passthrough_cols).alias("carried"), sums.alias("sums")
    )
    # IDs may be duplicated or null, so add a surrogate key and stage the result to keep that key stable.
    partial_sums = stage(
        docs_with_sums.select(
            monotonically_increasing_id().alias("row"), "carried", "sums.*"
        )
    )
    broadcast_lookup.destroy()

    rare_terms = partial_sums.select("row", inline("rest")).join(
        term_table.filter(~is_common), "term"
    )
    rare_sums = rare_terms.groupBy("row").agg(
        F.sum("frequency").alias("rare_found"),
        F.sum(col("frequency") * col("value")).alias("rare_total"),
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        "carried.*",
        "n_terms",
        (col("n_found") + zeroifnull("rare_found")).alias("n_found"),
        (col("total") + zeroifnull("rare_total")).alias("total"),
    )


def _build_common_term_filter(term_table: DataFrame, broadcast_bytes: int) -> Column:
    """Build a predicate selecting the most common terms that together fit in ``broadcast_bytes``."""
    # Log-scale bucketing yields at most 256 buckets, however large the counts are.
    bucket = floor(4 * log2("occurrences"))
    size_bytes = F.sum(octet_length("term") + _ENTRY_OVERHEAD_BYTES)
    for bucket_id, bucket_bytes in sorted(
        term_table.groupBy(bucket).agg(size_bytes).collect(), reverse=True
    ):
        broadcast_bytes -= bucket_bytes
        if broadcast_bytes < 0:
            return bucket > bucket_id
    return lit(True)


def _sum_common_terms(
    terms: pa.LargeListArray, lookup: CommonTermLookup
) -> pa.StructArray:
    """Return each text's sums over common terms and the frequencies of its remaining terms."""
    offsets = terms.offsets.to_numpy()
    row_indices = offsets_to_row_indices(offsets)
    term_indices = lookup.entries(terms.values)
    is_found = term_indices >= 0
    misses = np.flatnonzero(term_indices < 0)
    n_found = np.diff(offsets) - np.bincount(row_indices[misses], minlength=len(terms))
    total = np.bincount(
        row_indices[is_found],
        lookup.values.to_numpy(zero_copy_only=False).take(term_indices[is_found]),
        len(terms),
    )

    encoded_misses = terms.values.take(misses).dictionary_encode()
    row_term_pairs, frequencies = np.unique(
        row_indices[misses] << 32 | encoded_misses.indices.to_numpy(),
        return_counts=True,
    )
    rare_terms = encoded_misses.dictionary.take(row_term_pairs & 0xFFFFFFFF).cast(
        pa.string()
    )
    rare_counts_per_text = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_term_pairs >> 32, minlength=len(terms))),
        pa.StructArray.from_arrays([rare_terms, frequencies], ["term", "frequency"]),
    )
    fields = {
        "n_terms": np.diff(offsets),
        "n_found": n_found,
        "total": total.astype(np.float64),
        "rest": rare_counts_per_text,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_encoded_term_batches(
    terms: pa.Array, n_slots: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches sized for the CPU cache, with each term's head, tail and hash slot.

    The head packs a term's first eight bytes, and the tail packs the next seven plus its length, capped at 16.
    """
    data, offsets = get_utf8_buffers(terms)
    byte_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    for batch_start in range(0, len(terms), _CACHED_TERMS):
        batch_slice = slice(batch_start, min(batch_start + _CACHED_TERMS, len(terms)))
        starts = offsets[batch_slice]
        lengths = np.minimum(offsets[1:][batch_slice] - starts, _INLINE_TERM_BYTES + 1)
        heads = byte_windows[starts] & _HEAD_MASKS.take(lengths)
        tails = (
            byte_windows[8:][starts] & _TAIL_MASKS.take(lengths)
        ) << 8 | lengths.view(np.uint64)
        yield batch_slice, heads, tails, (
            (mix_hash64(mix_hash64(heads) + tails) >> 32) * n_slots >> 32
        ).view(np.int64)


def _fits_inline(tails: np.ndarray) -> np.ndarray:
    """Return a mask of the terms that fit entirely in their head and tail."""
    return tails.astype(np.uint8) <= _INLINE_TERM_BYTES


def _find_term_indices(terms: pa.Array, common_terms: pa.Array) -> np.ndarray:
    """Return each term's index in ``common_terms``, or -1, using a full scan of ``common_terms``."""
    encoded = terms.dictionary_encode()
    dictionary_indices = (
        pc.index_in(common_terms, encoded.dictionary.cast(common_terms.type))
        .fill_null(-1)
        .to_numpy()
    )
    matches = np.flatnonzero(dictionary_indices >= 0)
    term_indices = np.full(len(encoded.dictionary), -1, np.int32)
    term_indices[dictionary_indices[matches]] = matches
    return term_indices[encoded.indices.to_numpy()]
