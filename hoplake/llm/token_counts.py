"""Per-document token counts, computed without tokenising whole documents.

A corpus has far fewer distinct words than total words. Each distinct pre-token is tokenised once, and a
document's count is the sum of frequency times token count over its pre-tokens. Token IDs are never stored.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from hoplake.llm.batches import map_texts, sanitise_text
from hoplake.llm.terms import BROADCAST_BYTES, count_terms, sum_over_terms
from hoplake.llm.vocabulary import Vocabulary
from hoplake.scratch import stage


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, matching the tokenizer library's count for each full text.

    BOS and EOS tokens are not counted. Each input row yields one output row, including duplicates and null
    IDs, so empty input yields no rows. A null text is treated as empty, with zero bytes and tokens. Other
    columns are ignored. ``broadcast_bytes`` limits how much of the token count table is sent to each executor.
    """

    def get_token_counts(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(map(len, vocabulary.encode(pre_tokens.to_pylist())), pa.int64())

    pre_tokens = count_terms(docs, vocabulary.pre_tokens)
    token_counts = stage(
        pre_tokens.withColumn("value", map_texts("term", get_token_counts, "long"))
    )
    n_bytes = octet_length(sanitise_text()).cast("long").alias("n_bytes")
    sums = sum_over_terms(
        docs, ["doc_id", n_bytes], vocabulary.pre_tokens, token_counts, broadcast_bytes
    )
    return sums.select("doc_id", "n_bytes", col("total").cast("long").alias("n_tokens"))
