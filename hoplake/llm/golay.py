"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word lies within 3 bits of exactly one of 4,096 codewords. Decoding
a word and its 23 neighbours gives one or six codewords, and two words that differ in at most two
bits share one of them, because they share a neighbour (Berkovich and El-Qawasmeh, "Reversing the
Error-Correction Scheme for a Fault-Tolerant Indexing", 2000).

A fingerprint is split into three segments. If two fingerprints are within Hamming distance 3, either

* one segment is equal and the next, wrapping around, differs in at most two bits; or
* each segment differs in exactly one bit.

Each case has its own key family, so there are no false negatives. Every key constrains at least 33
bits, which keeps collisions between unrelated fingerprints rare even among billions.
"""

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from hoplake.llm.arrays import lengths_to_offsets

MAX_DISTANCE = 3

# The generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS = 23, 11
_MAX_NEARBY_CODEWORDS = 6

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _build_flip_mask_table() -> np.ndarray:
    """Build each syndrome's XOR masks to nearby codewords. The nearest comes first and is repeated as padding."""
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    corrections = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    neighbour_masks = error_patterns[: 1 + _WORD_BITS]
    flip_masks = (
        neighbour_masks
        ^ corrections[
            np.arange(len(corrections))[:, None] ^ _compute_syndromes(neighbour_masks)
        ]
    )
    return np.array(
        [
            [*dict.fromkeys(masks), *[masks[0]] * _MAX_NEARBY_CODEWORDS][
                :_MAX_NEARBY_CODEWORDS
            ]
            for masks in flip_masks.tolist()
        ]
    )


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return six 12-bit codeword indices per word, nearest first, and a mask of the non-padding entries."""
    indices = (
        words[:, None] ^ _build_flip_mask_table()[_compute_syndromes(words)]
    ) >> _CHECK_BITS
    return indices, (indices != indices[:, :1]) | (
        np.arange(_MAX_NEARBY_CODEWORDS) == 0
    )


def fuzzy_keys(fingerprints: pa.Array) -> pa.ListArray:
    """Return each fingerprint's keys, 47 on average. Fingerprints within ``MAX_DISTANCE`` bits share at least one."""
    values = fingerprints.to_numpy()
    segments = [values >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS]
    nearby_codewords = [find_nearby_codewords(segment) for segment in segments]

    families = []
    for family_id, segment in enumerate(segments):
        indices, is_valid = nearby_codewords[(family_id + 1) % len(segments)]
        families.append((family_id << 36 | segment[:, None] << 12 | indices, is_valid))

    # Of two words one bit apart, one has odd parity. Only that word needs to emit its neighbours' codewords.
    keys = np.full((len(values), 1), len(segments))
    key_mask = np.ones((len(values), 1), bool)
    for segment, (indices, is_valid) in zip(segments, nearby_codewords):
        should_emit = is_valid & (
            (np.bitwise_count(segment)[:, None] % 2 == 1)
            | (np.arange(_MAX_NEARBY_CODEWORDS) == 0)
        )
        keys = (keys[:, :, None] << 12 | indices[:, None, :]).reshape(len(values), -1)
        key_mask = (key_mask[:, :, None] & should_emit[:, None, :]).reshape(
            len(values), -1
        )
    families.append((keys, key_mask))

    keys, key_mask = (np.hstack(parts) for parts in zip(*families))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(key_mask.sum(axis=1)), keys[key_mask]
    )
