"""Pretrained tokenizers, with pre-tokenisation so that each distinct word is encoded only once.

In the supported vocabularies, no token spans a word and the whitespace after it. A text can therefore
be split into pre-tokens at those boundaries, and concatenating their tokens gives the text's tokens.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from hoplake.llm.batches import get_utf8_buffers

# The regex that byte-level BPE uses to split text before merging; rank files do not store it.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The character that SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_MULTIBYTE_SPACES = [
    c.encode()
    for c in map(chr, range(0x80, 0x3001))
    if c.isspace() or c == _SPACE_MARKER
]
_MULTIBYTE_SPACE_LEAD_BYTES = np.unique([space[0] for space in _MULTIBYTE_SPACES])
_MULTIBYTE_SPACE_SUFFIXES = np.unique(
    [int.from_bytes(space[-2:]) for space in _MULTIBYTE_SPACES]
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialised to executors with the tasks that use it."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

        Supports Hugging Face ``.json`` files, SentencePiece ``.model`` files and ``.tiktoken`` rank files.
        Raises ``ValueError`` if the vocabulary's tokens could cross pre-token boundaries.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LOADERS:
            raise ValueError(f"{path} is none of {', '.join(_LOADERS)}")
        vocabulary = cls(path.suffix, path.read_bytes())
        _load_vocabulary(vocabulary)
        return vocabulary

    def pre_tokens(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into pre-tokens."""
        if self.suffix == ".model":
            # SentencePiece prepends a space to every non-empty text.
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        data, offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[_find_safe_splits(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        flat_pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, offsets), flat_pre_tokens
        )

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode each pre-token to token IDs with the underlying library, without BOS or EOS tokens."""
        return _load_vocabulary(self).encode(pre_tokens)

    def token_texts(self) -> list[str]:
        """Return the decoded text of each token ID, with U+FFFD for partial characters."""
        return _load_vocabulary(self).token_texts()


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets between a word and a space or newline, and after a single newline between words.

    Splits are skipped where the adjacent character might be other whitespace; skipping a split is always safe.
    """
    space, newline = ord(" "), ord("\n")
    splits = 1 + np.flatnonzero(
        ((data[1:] == space) | (data[1:] == newline)) & (data[:-1] > space)
    )
    last_two_bytes = data[splits - 2].astype(np.int32) << 8 | data[splits - 1]
    splits = splits[~np.isin(last_two_bytes, _MULTIBYTE_SPACE_SUFFIXES, kind="table")]
    line_starts = 1 + splits[(data[splits] == newline) & (splits + 1 < len(data))]
    return np.concatenate(
        (
            splits,
            line_starts[
                (data[line_starts] > space)
                & ~np.isin(data[line_starts], _MULTIBYTE_SPACE_LEAD_BYTES)
            ],
        )
    )


class _Tokenizer(NamedTuple):
    encode: Callable[[list[str]], list[list[int]]]
    token_texts: Callable[[], list[str]]


def _load_tokenizers(content: bytes) -> _Tokenizer:
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_split = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if not (
        uses_byte_level_split
        and not pre_tokenizer["add_prefix_space"]
        or config["model"].get("end_of_word_suffix")
    ):
        raise ValueError(
            "only BPE with the usual byte-level split or with word ends can be applied word by word"
        )
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return _Tokenizer(
        lambda texts: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        lambda: [
            tokenizer.decode([token_id])
            for token_id in range(tokenizer.get_vocab_size())
        ],
    )


def _load_sentencepiece(content: bytes) -> _Tokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    crosses_word_boundaries = any(
        "\n" in piece or _SPACE_MARKER in piece.lstrip(_SPACE_MARKER)
        for piece in pieces
    )
    probe = " ﬁ  a\n"
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARKER)
    if crosses_word_boundaries or not preserves_text or "<0x0A>" not in pieces:
        raise ValueError(
            "only models that keep the text as it is and fall back to bytes can be applied word by word"
        )

    # A newline never merges with other pieces, so prepending one separates the model's dummy prefix from the pre-token.
    prefix_length = len(model.encode("\n"))
    return _Tokenizer(
        lambda texts: [
            ids[prefix_length:]
            for ids in model.encode([f"\n{text}" for text in texts], num_threads=1)
        ],
        lambda: [
            piece.replace(_SPACE_MARKER, " ").replace("<0x0A>", "\n")
            for piece in pieces
        ],
    )


def _load_tiktoken(content: bytes) -> _Tokenizer:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return _Tokenizer(
        lambda texts: [encoding.encode_ordinary(text) for text in texts],
        lambda: [
            token.decode(errors="replace") for token in sorted(ranks, key=ranks.get)
        ],
    )


_LOADERS = {
    ".json": _load_tokenizers,
    ".model": _load_sentencepiece,
    ".tiktoken": _load_tiktoken,
}


@cache
def _load_vocabulary(vocabulary: Vocabulary) -> _Tokenizer:
    # Each task has one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _LOADERS[vocabulary.suffix](vocabulary.content)
