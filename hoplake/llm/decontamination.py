"""Detect and remove training documents that contain verbatim or lightly edited benchmark passages.

Texts are compared word by word, ignoring case and punctuation. Each document is scanned with sliding
windows of roughly an item's length. Windows that share a CGK key with an item are candidates, verified
by the exact edit distance between the full item and the surrounding text. Item keys are broadcast in
blocks of bounded size, so documents are not shuffled and only matches are written.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length

from hoplake.functions.logic import draw
from hoplake.llm.arrays import find_matching_indices, mix_hash64, lengths_to_offsets
from hoplake.llm.batches import map_texts, sanitise_text
from hoplake.llm.cgk import find_closest_passage, hash_with_recall
from hoplake.llm.words import Words, hash_words
from hoplake.operators.counting import total
from hoplake.scratch import stage, stage_with_metrics

# Longer items are split into consecutive parts; at least one part has no more than the average number of edits.
_MAX_WINDOW_SIZE = 64

_WINDOWS_PER_BATCH = 8192
_BIGRAM_HASH_BITS = 20
_KEY_BYTES_PER_CHARACTER = 20
_KEY_BYTES_PER_ITEM = 500
_MATCH_ARROW_TYPE = pa.struct(
    dict.fromkeys(("item_id", "start", "end", "distance"), pa.int64())
)
_MATCHES_SCHEMA = "array<struct<item_id: long, start: long, end: long, distance: long>>"


@dataclass(frozen=True)
class LeakSearchSettings:
    """Match threshold, target recall and broadcast size for leak detection.

    A passage may differ from an item by ``max_edit_rate`` insertions, deletions and substitutions
    per word of the item, rounded down. Exact matches are always found, and ``recall`` is the minimum
    detection rate for passages at the edit limit. ``block_bytes`` is the approximate size of one
    broadcast; each additional block of items requires another pass over the documents.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.98
    block_bytes: int = 128 << 20

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_rate <= 1 / 3 and 0 < self.recall < 1):
            raise ValueError(
                "the edit rate must be from 0 to a third, and the recall between 0 and 1"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the ``start`` and ``end`` of the closest passage in code
    points, and its edit ``distance`` in words. Ties go to the first passage. Texts are searched in
    full. Texts and items that are null, empty or have no words never match, and null ids are
    preserved. Duplicate documents are each reported, while duplicate items are deduplicated. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    match_dfs = [
        docs.select("doc_id", inline(matches))
        for matches in _matches_by_block(benchmark, settings)
    ]
    return reduce(DataFrame.union, match_dfs)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Drop rows whose text has a ``find_leaks`` match, preserving all columns. Ids do not affect the result."""
    for block, matches in enumerate(_matches_by_block(benchmark, settings)):
        docs = (stage(docs) if block else docs).filter(F.size(matches) == 0)
    return docs


def _matches_by_block(
    benchmark: DataFrame, settings: LeakSearchSettings
) -> Iterator[Column]:
    """Broadcast an index for each block of items and yield a column of each text's matches against it."""
    distinct_df = benchmark.select(
        col("item_id").cast("long"), sanitise_text().alias("text")
    ).distinct()
    index_bytes = (
        length("text").cast("long") * _KEY_BYTES_PER_CHARACTER + _KEY_BYTES_PER_ITEM
    )
    items_df, metrics = stage_with_metrics(distinct_df, index_bytes=total(index_bytes))
    n_blocks = max(1, ceil(metrics["index_bytes"] / settings.block_bytes))
    for block in range(n_blocks):
        table = items_df.filter(draw(["item_id", "text"], n_blocks) == block).toArrow()
        index = BenchmarkIndex(
            table["item_id"].to_pylist(), table["text"].combine_chunks(), settings
        )
        broadcast = benchmark.sparkSession.sparkContext.broadcast(index)
        yield map_texts(
            "text",
            lambda texts, broadcast=broadcast: broadcast.value.matches(texts),
            _MATCHES_SCHEMA,
        )


class BenchmarkIndex:
    """An LSH index over a block of benchmark items, with one key table per window size."""

    def __init__(
        self, item_ids: list[int | None], texts: pa.Array, settings: LeakSearchSettings
    ) -> None:
        words = hash_words(texts)
        self.item_ids = item_ids
        self.items = [
            words.hashes[start:stop]
            for start, stop in zip(words.offsets, words.offsets[1:])
        ]
        self.max_edits = [
            int(settings.max_edit_rate * len(item) + 1e-9) for item in self.items
        ]

        parts_by_size = defaultdict(list)
        for item_idx, (item, edits) in enumerate(zip(self.items, self.max_edits)):
            n_parts = ceil(len(item) / _MAX_WINDOW_SIZE)
            for part in range(n_parts):
                size = _window_size(len(item) // n_parts)
                parts_by_size[size].append(
                    (item_idx, item[part * size : (part + 1) * size], edits // n_parts)
                )
        self.tables = [
            _WindowIndex(*map(np.array, zip(*parts)), settings.recall)
            for parts in parts_by_size.values()
        ]

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's closest passage for every item it matches."""
        words = hash_words(texts)
        bigrams = _hash_bigrams(words.hashes)
        candidates = defaultdict(list)
        for table in self.tables:
            for text_idx, item_idx, start in table.candidates(words, bigrams):
                candidates[text_idx, item_idx].append(start)

        results = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in candidates.items():
            distance, span_start, span_stop = min(
                self._passages_around(starts, words, text_idx, item_idx)
            )
            if distance <= self.max_edits[item_idx]:
                results[text_idx].append(
                    (
                        self.item_ids[item_idx],
                        *words.code_points(text_idx, span_start, span_stop),
                        distance,
                    )
                )
        return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))

    def _passages_around(
        self, starts: list[int], words: Words, text_idx: int, item_idx: int
    ) -> Iterator[tuple[int, int, int]]:
        """Cluster nearby candidate windows and yield the closest passage in the text around each cluster."""
        max_span = len(self.items[item_idx]) + self.max_edits[item_idx]
        starts = np.sort(starts)
        for cluster in np.split(
            starts, 1 + np.flatnonzero(np.diff(starts) > 3 * max_span)
        ):
            low = max(words.offsets[text_idx], cluster[0] - max_span)
            high = min(words.offsets[text_idx + 1], cluster[-1] + 2 * max_span)
            distance, start, stop = find_closest_passage(
                self.items[item_idx], words.hashes[low:high]
            )
            yield distance, low + start, low + stop


def _window_size(n_words: int) -> int:
    """Round down to three significant bits so that items of similar length share a window size."""
    shift = max(n_words.bit_length() - 3, 0)
    return n_words >> shift << shift


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    """Return a truncated hash of each bigram along the last axis."""
    return (
        mix_hash64(hashes[..., :-1] * np.uint64(3) + hashes[..., 1:])
        >> np.uint64(64 - _BIGRAM_HASH_BITS)
    ).view(np.int64)


class _WindowIndex:
    """Sorted LSH keys for item windows of a single size."""

    def __init__(
        self,
        item_indices: np.ndarray,
        windows: np.ndarray,
        edits: np.ndarray,
        recall: float,
    ) -> None:
        self.size = windows.shape[1]
        max_edits = int(edits.max())
        self.family = hash_with_recall(self.size, max_edits, recall)
        keys = self.family.keys(windows)
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.items = item_indices[order // keys.shape[1]].astype(np.int32)

        # An edit changes at most two bigrams, so windows with too few known bigrams can be pruned before embedding.
        self.least_known_pairs = self.size - 1 - 2 * max_edits
        self.is_known_pair = np.zeros(1 << _BIGRAM_HASH_BITS, bool)
        self.is_known_pair[_hash_bigrams(windows)] = True

    def candidates(
        self, words: Words, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, start word index) for each window that shares a key with an item."""
        all_starts, all_text_indices = self._possible_windows(words, bigrams)
        for offset in range(0, len(all_starts), _WINDOWS_PER_BATCH):
            starts, text_indices = (
                values[offset : offset + _WINDOWS_PER_BATCH]
                for values in (all_starts, all_text_indices)
            )
            positions = starts[:, None] + np.arange(self.size)
            windows = words.hashes.take(positions, mode="clip") * (
                positions < words.offsets[text_indices + 1, None]
            )

            # Deduplicate before embedding, since repetitive texts produce many identical windows.
            window_hashes = windows @ mix_hash64(
                np.arange(1, self.size + 1, dtype=np.uint64)
            )
            order = np.argsort(window_hashes)
            unique_hashes, first_indices = np.unique(
                window_hashes[order], return_index=True
            )
            keys = self.family.keys(windows[order[first_indices]])
            probe_indices, key_indices = find_matching_indices(keys.ravel(), self.keys)
            hits = np.unique(
                probe_indices // keys.shape[1] << 32 | self.items[key_indices]
            )
            hit_indices, window_indices = find_matching_indices(
                unique_hashes[hits >> 32], window_hashes[order]
            )
            yield from zip(
                text_indices[order[window_indices]].tolist(),
                (hits[hit_indices] & 0xFFFFFFFF).tolist(),
                starts[order[window_indices]].tolist(),
            )

    def _possible_windows(
        self, words: Words, bigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word indices and text indices of the windows that pass the bigram prefilter."""
        prefix_sums = lengths_to_offsets(
            np.pad(self.is_known_pair[bigrams], (0, self.size))
        )
        n_words = len(words.hashes)
        known_counts = prefix_sums[self.size - 1 :][:n_words] - prefix_sums[:n_words]
        starts = np.flatnonzero(known_counts >= self.least_known_pairs)
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        last_indices = (
            np.minimum(starts + self.size, words.offsets[text_indices + 1]) - 1
        )
        passes_within_text = (
            prefix_sums[last_indices] - prefix_sums[starts] >= self.least_known_pairs
        )
        return starts[passes_within_text], text_indices[passes_within_text]
