"""Cached tokenisation of full texts, several times faster than calling the tokenizer directly.

Nearly all pre-tokens in a text have been seen before. Each worker caches their token IDs in size-bounded
Arrow arrays, so only cache misses are converted to Python objects and passed to the tokenizer.
"""

from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoplake.llm.vocabulary import Vocabulary

MAX_CACHE_BYTES = 40 << 20

_TOKEN_IDS_ARROW_TYPE = pa.large_list(pa.uint32())

# The tokenizer's result objects are large, so encode in small batches to limit memory use.
_PRE_TOKENS_PER_CALL = 100


class CachingTokenizer:
    """Tokenizer with a pre-token cache that resets to the current batch when it exceeds ``memory_bytes``."""

    def __init__(
        self, vocabulary: Vocabulary, memory_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self.vocabulary = vocabulary
        self.memory_bytes = memory_bytes
        self._pre_tokens = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_ARROW_TYPE)

    def tokenise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the per-text offsets into them."""
        pre_tokens = self.vocabulary.pre_tokens(texts)
        encoded = pre_tokens.values.dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[pre_tokens.offsets.to_numpy()],
        )

    def _ids_of(self, distinct_pre_tokens: pa.Array) -> pa.LargeListArray:
        # Build the hash table from the small input batch rather than the much larger cache.
        input_indices = (
            pc.index_in(self._pre_tokens, distinct_pre_tokens).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pre_tokens), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        cache_misses = distinct_pre_tokens.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(cache_misses))
        batches = map(
            list,
            batched(cache_misses.to_numpy(zero_copy_only=False), _PRE_TOKENS_PER_CALL),
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(self.vocabulary.encode(batch), _TOKEN_IDS_ARROW_TYPE)
                    for batch in batches
                ),
            ]
        )
        self._pre_tokens = pa.concat_arrays([self._pre_tokens, cache_misses])

        ids = self._ids.take(cache_indices)
        if self._pre_tokens.nbytes + self._ids.nbytes > self.memory_bytes:
            self._pre_tokens, self._ids = distinct_pre_tokens, ids
        return ids


@cache
def worker_tokenizer(vocabulary: Vocabulary) -> CachingTokenizer:
    """Return the per-process tokenizer for a vocabulary, so its cache is reused across tasks."""
    return CachingTokenizer(vocabulary)
