"""A hashed maximum-entropy model for next-word prediction, with a class-factored softmax.

    P(word | history) = P(class | history) * P(slot | class, history) * P(word | class, slot, history)

Each factor consists of softmaxes whose logits are the unigram log probabilities plus one weight row
per word-level n-gram and skip-gram feature of the history. Features are hashed to the rows of one
fixed-size table (Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models",
2011; Goodman, "Classes for Fast Maximum Entropy Training", 2001).

A (class, slot) pair is a *cell*. The most frequent words each have a singleton cell. Other words are
hashed to shared cells by prefix and suffix, and a hierarchical softmax selects among them. It has a
leaf for every training word in the cell and one for all unseen words. The cost per token is therefore
logarithmic in the vocabulary size, and probabilities sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoplake.llm.arrays import accumulate_rows, aligned_empty, mix_hash64, expand_counts
from hoplake.llm.batches import get_utf8_buffers

# The number of classes, and of slots per class.
WIDTH = 32
NUM_CELLS = WIDTH * WIDTH

# The first cell holds the end-of-text token, which also pads the context before the start of a text.
END = 0
NUM_SINGLETON_CELLS = NUM_CELLS // 2 - 1

# Lookback distances of each feature template: bigram, trigram and one-word skip bigram.
TEMPLATES = ((1,), (1, 2), (2,))

# These features use only the cells of the context words, so they stay informative after a rare or unseen word.
CELL_TEMPLATES = ((1,), (2,))

# A word's key has its cell in the high bits and a hash in the low bits.
_CELL_BITS = (NUM_CELLS - 1).bit_length()
HASH_BITS = 64 - _CELL_BITS

_CONTEXT_LENGTH = max(map(max, TEMPLATES + CELL_TEMPLATES))
_EVENTS_PER_BATCH = 1024
_BUFFER_SHAPE = (2, _EVENTS_PER_BATCH, WIDTH)
_ONES = np.ones(WIDTH, np.float32)
_CUMSUM_MATRIX = np.triu(_ONES)
_BYTE_PAIR_HASHES = (
    mix_hash64(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(WIDTH)
).astype(np.int32)

# Small enough that exp() of the summed feature weights cannot overflow float32.
_MAX_WEIGHT = 12.0

# Upper bound on the rounding error of one update to a weight within that limit.
_ROUNDING = 2.0**-18
_CLIPPED_ROWS = 2000


def assign_word_cells(words: pa.Array, top_words: pa.Array) -> np.ndarray:
    """Return the cell of each non-empty word. Words in ``top_words`` get singleton cells."""
    data, offsets = get_utf8_buffers(words)
    first, last = offsets[:-1], offsets[1:] - 1

    def hash_byte_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
        return _BYTE_PAIR_HASHES[data[high].astype(np.int64) << 8 | data[low]]

    shared_class = (WIDTH + hash_byte_pairs(first, np.minimum(first + 1, last))) // 2
    shared_cell = shared_class * WIDTH + hash_byte_pairs(
        np.maximum(last - 1, first), last
    )
    rank = pc.index_in(words, top_words).fill_null(-1).to_numpy()
    return np.where(rank >= 0, END + 1 + rank, shared_cell)


def compute_word_keys(words: pa.Array, top_words: pa.Array) -> np.ndarray:
    """Return a 64-bit key for each non-empty word: its cell, followed by a hash of all its bytes."""
    data, offsets = get_utf8_buffers(words)
    _, byte_positions = expand_counts(np.diff(offsets))
    hashes = np.add.reduceat(
        mix_hash64(((byte_positions + 1) << 8 | data).view(np.uint64)), offsets[:-1]
    )
    return (
        assign_word_cells(words, top_words).astype(np.uint64) << HASH_BITS
        | hashes >> _CELL_BITS
    )


@dataclass(frozen=True)
class WordTree:
    """A hierarchical softmax over the vocabulary. A *branch* is ``softmax * WIDTH + outcome``.

    A *listed* word takes about 12 bytes. A *rare* word also has a leaf but takes less than half a
    byte, because its key is not stored. Instead, the caller supplies its ``place``: the offset of its
    leaf, counted backwards in branches from the cell's unseen-word leaf.

    Attributes:
        keys: Sorted keys of the end-of-text token and all listed words.
        leaves: The leaf branch of each key.
        unseen: The leaf branch for unseen words in each cell.
        parents: The parent branch of each softmax. The first softmax is the root, and selects the class.
        shares: Unigram log probabilities of outcomes. Adjacent softmaxes with equal counts share a row.
        share_rows: The row of ``shares`` for each softmax.
    """

    keys: np.ndarray
    leaves: np.ndarray
    unseen: np.ndarray
    parents: np.ndarray
    shares: np.ndarray
    share_rows: np.ndarray

    @classmethod
    def grow(
        cls,
        keys: np.ndarray,
        occurrences: np.ndarray,
        n_texts: int,
        rare_counts: Sequence[tuple[int, int, int]] = (),
    ) -> WordTree:
        """Build the tree from the training words, adding one pseudocount per word and one per cell.

        ``rare_counts`` holds (cell, occurrences, number of rare words) tuples. Rare words must be less
        frequent than any listed word. A cell's leaves are sorted by descending count and then by key.
        """
        keys = np.append(keys, np.uint64(END))
        counts = np.append(occurrences + 1, n_texts)[keys.argsort()]
        keys.sort()
        cell_offsets = [
            *np.searchsorted(keys, np.arange(NUM_CELLS, dtype=np.uint64) << HASH_BITS),
            len(keys),
        ]
        rare_counts = np.asarray(rare_counts, np.int64).reshape(-1, 3)
        rare_counts = rare_counts[np.lexsort((-rare_counts[:, 1], rare_counts[:, 0]))]
        rare_by_cell = np.split(
            rare_counts[:, 1:],
            np.searchsorted(rare_counts[:, 0], np.arange(1, NUM_CELLS)),
        )

        unseen = WIDTH + np.arange(NUM_CELLS)
        cell_counts = np.ones(NUM_CELLS, np.int64)
        leaves = np.repeat(unseen.astype(np.uint32), np.diff(cell_offsets))
        parents = [np.arange(-1, WIDTH)]
        priors = []
        is_new = [np.ones(1 + WIDTH, bool)]
        next_branch = WIDTH + NUM_CELLS
        for cell, (start, stop) in enumerate(pairwise(cell_offsets)):
            ranked = start + np.argsort(-counts[start:stop], kind="stable")
            rare_occurrences, n_rare = rare_by_cell[cell].T
            leaf_counts = np.concatenate(
                (counts[ranked], np.repeat(rare_occurrences + 1, n_rare), [1])
            )
            cell_counts[cell] = leaf_counts.sum()
            if cell <= NUM_SINGLETON_CELLS or len(leaf_counts) == 1:
                continue
            subtree = _build_complete_tree(leaf_counts)
            first_leaf = next_branch + len(subtree) - 1
            leaves[ranked], unseen[cell] = (
                first_leaf + np.arange(len(ranked)),
                first_leaf + len(leaf_counts) - 1,
            )
            parents.append(np.append(WIDTH + cell, np.arange(next_branch, first_leaf)))
            is_new.append(np.append(True, (subtree[1:] != subtree[:-1]).any(axis=1)))
            priors.append(_log_probabilities(subtree[is_new[-1]]))
            next_branch += subtree.size

        counts_by_class = cell_counts.reshape(WIDTH, WIDTH)
        top_priors = _log_probabilities(
            np.vstack((counts_by_class.sum(axis=1), counts_by_class))
        )
        prior_rows = np.cumsum(np.concatenate(is_new), dtype=np.int32) - 1
        return cls(
            keys,
            leaves,
            unseen,
            np.concatenate(parents),
            np.vstack((top_priors, *priors)),
            prior_rows,
        )

    @property
    def priors(self) -> np.ndarray:
        """The unigram log probabilities of outcomes, expanded to one row per softmax."""
        return self.shares[self.share_rows]

    def lists(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that are listed in the tree."""
        distinct, inverse = np.unique(keys, return_inverse=True)
        return (
            self.keys[np.searchsorted(self.keys, distinct, "right") - 1] == distinct
        )[inverse]

    def paths(
        self,
        keys: np.ndarray,
        rare: pa.StructArray | None = None,
        key_indices: np.ndarray | slice = slice(None),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each position in ``keys[key_indices]`` with every branch on its key's path.

        ``rare`` holds the ``key`` and ``place`` of each rare word among the keys. Duplicates are allowed.
        """
        distinct, inverse = np.unique(keys, return_inverse=True)
        positions = np.searchsorted(self.keys, distinct, "right") - 1
        leaves = np.where(
            self.keys[positions] == distinct,
            self.leaves[positions],
            self.unseen[distinct >> HASH_BITS],
        )
        if rare is not None:
            rare_keys = rare.field("key").to_numpy().view(np.uint64)
            leaf_offsets = rare.field("place").to_numpy()
            leaves[np.searchsorted(distinct, rare_keys)] = (
                self.unseen[rare_keys >> HASH_BITS] - leaf_offsets
            )
        leaves = leaves[inverse][key_indices]
        tokens = [np.arange(len(leaves))]
        branches = [leaves]
        while len(non_root := np.flatnonzero(branches[-1] >= WIDTH)):
            tokens.append(tokens[-1].take(non_root))
            branches.append(self.parents.take(branches[-1].take(non_root) // WIDTH))
        return np.concatenate(tokens), np.concatenate(branches)


def _build_complete_tree(leaf_counts: np.ndarray) -> np.ndarray:
    """Return the subtree counts for each softmax's outcomes, in level order. The first leaves are the shallowest."""
    n_internal = -((1 - len(leaf_counts)) // (WIDTH - 1))
    nodes = np.zeros(1 + n_internal * WIDTH, np.int64)
    nodes[n_internal : n_internal + len(leaf_counts)] = leaf_counts
    children = nodes[1:].reshape(n_internal, WIDTH)
    while nodes[0] < leaf_counts.sum():
        nodes[:n_internal] = children.sum(axis=1)
    return children


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = counts / counts.sum(axis=1, keepdims=True)
    return np.log(probs, out=np.full_like(probs, -np.inf), where=counts > 0).astype(
        np.float32
    )


@dataclass
class Events:
    """The softmax decisions for a set of texts, one per branch on each token's path through the tree."""

    contexts: np.ndarray
    tokens: np.ndarray
    softmaxes: np.ndarray
    share_rows: np.ndarray
    outcomes: np.ndarray

    def batches(self, table_rows: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield event slices whose working arrays fit in a core's cache, with each feature's weight row index."""
        for start in range(0, len(self.outcomes), _EVENTS_PER_BATCH):
            batch = slice(start, start + _EVENTS_PER_BATCH)
            rows = self.contexts.take(self.tokens[batch], axis=1)
            rows += self.softmaxes[batch]
            rows &= table_rows - 1
            yield batch, rows


@dataclass(frozen=True)
class MaxentModel:
    """An in-process model: the words with singleton cells, the word tree and the weight table.

    If the tree has rare words, pass those that occur in the texts as ``rare``, as for ``WordTree.paths``.
    """

    commonest: pa.Array
    tree: WordTree
    weights: np.ndarray

    def events(
        self, words: pa.LargeListArray, rare: pa.StructArray | None = None
    ) -> Events:
        """Build events for each text's words and end-of-text token. Each distinct word is looked up and hashed once."""
        encoded = words.values.dictionary_encode()
        keys = np.append(
            compute_word_keys(encoded.dictionary, self.commonest), np.uint64(END)
        )
        end = len(encoded.dictionary)
        key_indices = np.insert(
            encoded.indices.to_numpy(), words.offsets.to_numpy()[1:], end
        ).astype(np.int64)

        # Lookback stops at the previous end-of-text token, so context never crosses a text boundary.
        lagged = [key_indices]
        for distance in range(1, _CONTEXT_LENGTH + 1):
            shifted = np.insert(lagged[-1][:-1], 0, end)
            lagged.append(
                shifted if distance == 1 else np.where(lagged[-1] == end, end, shifted)
            )
        features = [(keys, template) for template in TEMPLATES]
        features += [(keys >> HASH_BITS, template) for template in CELL_TEMPLATES]
        contexts = np.empty((len(features), len(key_indices)), np.uint64)
        for feature, (values, (first_lag, *other_lags)) in enumerate(features):
            contexts[feature] = mix_hash64((1 + feature) * NUM_CELLS + values).take(
                lagged[first_lag]
            )
            for lag in other_lags:
                contexts[feature] = mix_hash64(
                    contexts[feature] + values.take(lagged[lag])
                )

        tokens, branches = self.tree.paths(keys, rare, key_indices)
        softmaxes = branches // WIDTH
        outcomes = branches - softmaxes * WIDTH
        return Events(
            contexts.view(np.int64),
            tokens,
            softmaxes,
            self.tree.share_rows.take(softmaxes),
            outcomes,
        )

    def token_gains(
        self, words: pa.LargeListArray, rare: pa.StructArray | None = None
    ) -> np.ndarray:
        """Return the log-probability gain over the unigram model, in nats, for each word and end-of-text token."""
        events = self.events(words, rare)
        probs = np.empty(len(events.outcomes), np.float32)
        buffer = aligned_empty(_BUFFER_SHAPE, np.float32)
        for batch, rows in events.batches(len(self.weights)):
            odds = self._odds(events.share_rows[batch], rows, buffer)
            observed_odds = odds.take(
                np.arange(0, odds.size, WIDTH) + events.outcomes[batch]
            )
            probs[batch] = observed_odds / (odds @ _ONES)
        priors = self.tree.shares.take(
            events.share_rows * np.int64(WIDTH) + events.outcomes
        )
        return np.bincount(events.tokens, np.log(probs) - priors)

    def gains(
        self, words: pa.LargeListArray, rare: pa.StructArray | None = None
    ) -> np.ndarray:
        """Return the sum of ``token_gains`` for each text."""
        text_starts = words.offsets.to_numpy()[:-1] + np.arange(len(words))
        return np.add.reduceat(
            self.token_gains(words, rare), text_starts, dtype=np.float64
        )

    def learn(
        self,
        slices: Iterable[tuple[pa.LargeListArray, pa.StructArray | None]],
        visits: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Train on (words, rare words) slices, updating the weights and per-row ``visits`` counts in place.

        All weights are within bounds after each slice. The step size per visit is bounded, so a row
        is only clipped again once it has had enough visits to reach a bound.
        """
        clip_thresholds = np.full(len(visits), -1)
        for words, rare in slices:
            self._descend(self.events(words, rare), visits, learning_rate)
            rows_to_clip = np.flatnonzero(visits > clip_thresholds)
            for rows in np.split(
                rows_to_clip, range(_CLIPPED_ROWS, len(rows_to_clip), _CLIPPED_ROWS)
            ):
                max_step = learning_rate / np.sqrt(visits[rows] + 1) + _ROUNDING
                clip_thresholds[rows] = visits[rows] + (
                    self._clip(rows) / max_step
                ).astype(np.int64)

    def _clip(self, rows: np.ndarray) -> np.ndarray:
        """Clip the given weight rows in place and return each row's distance to the nearest bound."""
        headroom = _MAX_WEIGHT - np.abs(
            self.weights.take(rows, axis=0).T, order="C"
        ).max(axis=0)
        out_of_bounds = rows[headroom < 0]
        self.weights[out_of_bounds] = self.weights[out_of_bounds].clip(
            -_MAX_WEIGHT, _MAX_WEIGHT
        )
        return np.maximum(headroom, 0)

    def _descend(
        self, events: Events, visits: np.ndarray, learning_rate: float
    ) -> None:
        """Run mini-batch stochastic gradient descent over the events.

        The gradient raises the observed outcome and lowers every outcome by its probability. Sampling one
        outcome from the model gives an unbiased estimate of the second term and keeps the update sparse.
        A row's step size decays with the square root of its visit count. A batch never moves a row by more
        than its mean gradient, so a text that repeats one word cannot destabilise it.
        """
        uniforms = np.random.default_rng(visits.sum()).random(
            len(events.outcomes), np.float32
        )
        weights = self.weights.ravel()
        buffer = aligned_empty(_BUFFER_SHAPE, np.float32)
        for batch, feature_rows in events.batches(len(self.weights)):
            odds = self._odds(events.share_rows[batch], feature_rows, buffer)
            sampled = _sample_outcomes(odds, uniforms[batch], buffer[1, : len(odds)])

            rows = feature_rows.ravel()
            row_offsets = feature_rows * WIDTH
            before = visits.take(rows)
            np.add.at(visits, rows, 1)
            after = visits.take(rows)
            steps = np.minimum(
                learning_rate / np.sqrt(after.astype(np.float32)),
                1 / (after - before).astype(np.float32),
            )
            np.add.at(weights, (row_offsets + events.outcomes[batch]).ravel(), steps)
            np.subtract.at(
                weights, (row_offsets + sampled.astype(np.int64)).ravel(), steps
            )

    def _odds(
        self, prior_rows: np.ndarray, feature_rows: np.ndarray, buffer: np.ndarray
    ) -> np.ndarray:
        """Return each event's unnormalised outcome probabilities, written to the first half of ``buffer``."""
        logits, scratch = buffer[:, : len(prior_rows)]
        self.tree.shares.take(prior_rows, axis=0, out=logits, mode="clip")
        accumulate_rows(logits, self.weights, feature_rows, scratch)
        return np.exp(logits, out=logits)


def _sample_outcomes(
    odds: np.ndarray, uniforms: np.ndarray, cumulative_odds: np.ndarray
) -> np.ndarray:
    """Draw one outcome per event by inverse transform sampling on the cumulative odds."""
    # BLAS multiplies half-batch matrices without copying, but copies larger ones first.
    for half in slice(_EVENTS_PER_BATCH // 2), slice(_EVENTS_PER_BATCH // 2, None):
        np.matmul(odds[half], _CUMSUM_MATRIX, out=cumulative_odds[half])
    below_threshold = cumulative_odds < (uniforms * cumulative_odds[:, -1])[:, None]
    return np.bitwise_count(np.packbits(below_threshold).view(f"u{WIDTH // 8}"))
