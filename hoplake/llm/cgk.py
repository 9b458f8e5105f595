"""Locality-sensitive hashing for the edit distance between sequences of symbols.

The embedding of Chakraborty, Goldenberg and Koucký ("Streaming Algorithms for Embedding and
Computing Edit Distance in the Low Distance Regime", 2016) is a random walk over a sequence. Each step
emits the current symbol, and a random bit derived from the step and the symbol decides whether to
advance. Two walks diverge after an edit until they resynchronise, then emit the same output. A small
edit distance thus maps to a small Hamming distance, and sampled positions form a hash key that
similar sequences are likely to share.

Symbols are unsigned 64-bit hashes; 0 is padding.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

_KEYS_PER_WALK = 4
_POSITIONS_PER_KEY = 4
_TRIALS = 400
_WALKS_PER_ATTEMPT = 8
_SYMBOLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CgkHasher:
    """An LSH family for fixed-length sequences: independent random walks, each with several position samples."""

    coins: np.ndarray
    places: np.ndarray
    salts: np.ndarray

    @classmethod
    def draw(cls, length: int, n_walks: int, rng: np.random.Generator) -> CgkHasher:
        """Sample random walks of ``2 * length`` steps, the expected number needed to traverse a sequence."""
        shape = (n_walks, _KEYS_PER_WALK, _POSITIONS_PER_KEY)
        return cls(
            _random_odd_integers(rng, (n_walks, 2 * length)),
            rng.integers(0, 2 * length, shape),
            _random_odd_integers(rng, shape),
        )

    def __add__(self, other: CgkHasher) -> CgkHasher:
        return CgkHasher(
            *(
                np.concatenate(pair)
                for pair in zip(vars(self).values(), vars(other).values())
            )
        )

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of the sequences, indexed by (step, walk, row)."""
        n_walks, n_steps = self.coins.shape
        padded = np.pad(sequences, ((0, 0), (0, 1)))
        positions = np.tile(np.arange(len(padded)) * padded.shape[1], (n_walks, 1))
        embeddings = np.empty((n_steps, n_walks, len(padded)), np.uint64)
        for step, symbols in enumerate(embeddings):
            padded.take(positions, out=symbols, mode="clip")
            # The advance bit is always 0 for padding, so a walk stops at the end of its row.
            positions += (symbols * self.coins[:, step, None]).view(np.int64) < 0
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys for each sequence."""
        walk_indices = np.arange(len(self.coins))[:, None, None]
        batch_size = max(1, _SYMBOLS_PER_BATCH // self.coins.size)
        keys = np.empty((len(sequences), len(walk_indices) * _KEYS_PER_WALK), np.uint64)
        for start in range(0, len(sequences), batch_size):
            row_slice = slice(start, start + batch_size)
            sampled = self.embed(sequences[row_slice])[self.places, walk_indices]
            keys[row_slice] = (
                (sampled * self.salts[..., None])
                .sum(axis=2)
                .reshape(keys.shape[1], -1)
                .T
            )
        return keys


@cache
def hash_with_recall(length: int, edits: int, recall: float) -> CgkHasher:
    """Build a hasher with enough walks to reach the target ``recall`` on sequences with ``edits`` random edits.

    Recall is estimated by simulation because the embedding's worst-case bounds would require far more walks.
    """
    rng = np.random.default_rng([length, edits])
    originals = _random_odd_integers(rng, (_TRIALS, length))
    edited = np.array(
        [_apply_random_edits(original, edits, rng) for original in originals]
    )
    hasher = CgkHasher.draw(length, 0, rng)
    while len(originals) > (1 - recall) * _TRIALS:
        extra_hasher = CgkHasher.draw(length, _WALKS_PER_ATTEMPT, rng)
        unmatched = ~(extra_hasher.keys(originals) == extra_hasher.keys(edited)).any(
            axis=1
        )
        hasher, originals, edited = (
            hasher + extra_hasher,
            originals[unmatched],
            edited[unmatched],
        )
    return hasher


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...] | int
) -> np.ndarray:
    return rng.integers(0, 2**64, shape, np.uint64) | np.uint64(1)


def _apply_random_edits(
    sequence: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then truncate or randomly pad to the original length."""
    symbols = sequence.tolist()
    new_symbols = _random_odd_integers(rng, 2 * edits).tolist()
    positions = sorted(rng.permutation(len(sequence))[:edits].tolist(), reverse=True)
    for position, edit_type in zip(positions, rng.integers(0, 3, edits).tolist()):
        n_removed, n_added = ((1, 1), (0, 1), (1, 0))[edit_type]
        symbols[position : position + n_removed] = [new_symbols.pop()] * n_added
    return np.array((symbols + new_symbols)[: len(sequence)], np.uint64)


def find_closest_passage(
    pattern: np.ndarray, symbols: np.ndarray
) -> tuple[int, int, int]:
    """Return ``(distance, start, stop)`` for the span of ``symbols`` with the minimum edit distance to ``pattern``.

    Ties are broken by earliest end position, then by longest span.
    """
    # Each dynamic programming cell packs the distance into the high bits and the span start into the low bits.
    edit_cost = 1 << 32
    row = np.arange(len(symbols) + 1)
    insertion_costs = row * edit_cost
    for symbol in pattern:
        previous_row = row
        row = previous_row + edit_cost
        np.minimum(
            row[1:],
            np.where(symbols == symbol, previous_row[:-1], row[:-1]),
            out=row[1:],
        )
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    stop = int(np.argmin(row >> 32))
    distance, start = divmod(int(row[stop]), edit_cost)
    return distance, start, stop
