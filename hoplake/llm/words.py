"""64-bit word hashing that ignores case and surrounding punctuation."""

import sys
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hoplake.llm.arrays import mix_hash64, lengths_to_offsets
from hoplake.llm.batches import SLICE_BYTES, get_utf8_buffers

# Any odd number works, because every odd number is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15

# Flags code points from scripts written without spaces; each is treated as a separate word.
_STANDALONE_FLAG = 1 << 30


class Words(NamedTuple):
    """Word hashes and positions for a batch of texts; the words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def code_points(
        self, text_index: int, start_word: int, stop_word: int
    ) -> tuple[int, int]:
        """Return the start and end code point offsets of a word range within its text."""
        return int(self.starts[start_word] - self.text_starts[text_index]), int(
            self.ends[stop_word - 1] - self.text_starts[text_index]
        )


def hash_words(texts: pa.Array) -> Words:
    """Hash every case-folded run of letters, marks and digits in each text. Hashes are never 0."""
    code_points = np.frombuffer(
        str(get_utf8_buffers(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    casefolded = _build_case_folding_table().take(code_points)

    is_word_char = casefolded > 0
    continues_word = np.zeros(len(casefolded) + 1, bool)
    is_joinable = is_word_char & (casefolded < _STANDALONE_FLAG)
    continues_word[1:-1] = is_joinable[:-1] & is_joinable[1:]
    continues_word[text_starts] = False
    starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
    ends = 1 + np.flatnonzero(is_word_char & ~continues_word[1:])

    # One polynomial hash covers all texts. Dividing a word's segment by its starting power makes it position-independent.
    powers, inverses = _compute_hash_powers(
        (max(len(casefolded), SLICE_BYTES) - 1).bit_length()
    )
    prefix_hashes = np.cumsum(casefolded * powers[: len(casefolded)])
    hashes = mix_hash64(
        np.diff(prefix_hashes[ends - 1], prepend=np.uint64(0)) * inverses[starts]
    ) | np.uint64(1)
    return Words(
        hashes, np.searchsorted(starts, text_starts), starts, ends, text_starts
    )


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its case-folded form, or 0 for non-word characters."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(characters), np.uint32)
    for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", characters):
        table[match.start() : match.end()] = [
            ord(character.casefold()[0]) for character in match[0]
        ]
    for match in regex.finditer(r"[\p{Han}\p{Hiragana}\p{Katakana}]+", characters):
        table[match.start() : match.end()] |= _STANDALONE_FLAG
    return table


@lru_cache(maxsize=1)
def _compute_hash_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
