"""Pack documents, in order, into fixed-length token sequences.

The documents form one token stream. Dynamic programming splits it into windows that minimise padding
plus the penalties for splitting inside documents. For parallelism, the stream is first partitioned at
document boundaries into runs of roughly equal byte size, at the cost of one short window per run.
Texts are shuffled once and tokenised once.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    least,
    lit,
    lpad,
    octet_length,
    posexplode,
    repeat,
    unhex,
    when,
    xxhash64,
)

from hoplake.functions.logic import hash_fraction
from hoplake.llm.arrays import lengths_to_offsets, expand_counts
from hoplake.llm.batches import map_batches, map_values, iter_text_slices, sanitise_text
from hoplake.llm.token_ids import worker_tokenizer
from hoplake.llm.vocabulary import Vocabulary
from hoplake.scratch import stage_with_count

RUN_BYTES = 8 << 20

# Run boundaries are broadcast, so their number is capped; a larger corpus gets longer runs.
MAX_RUNS = 50_000

_SAMPLES_PER_RUN = 8
_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 3 << 20
_TOKENS_PER_BATCH = 2 << 20

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


@dataclass(frozen=True)
class PackingRules:
    """The sequence length, end-of-document token id and split penalties, measured in padding tokens.

    Splitting between documents has no penalty. A sentence may be split every ``stride`` tokens,
    so that no sentence is too long to pack.
    """

    length: int
    end_id: int
    sentence_penalty: int = 24
    mid_sentence_penalty: int = 96
    stride: int = 64


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the minimum-cost splits for windows of at most ``length``, including the first and last position.

    ``positions`` must be ascending. A window from i to j gives a total cost of
    ``cost[i] + length - (position[j] - position[i]) + penalty[j]``, so the best start i is the one in
    range that minimises ``cost[i] + position[i]``. A monotonic queue tracks that minimum, giving
    linear time. Ties go to the earliest start.
    """
    backpointers = [0] * len(positions)
    starts = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while starts[0][1] < position - length:
            starts.popleft()
        best, _, backpointers[index] = starts[0]
        cost_plus_position = best + length + penalties[index]
        while starts[-1][0] > cost_plus_position:
            starts.pop()
        starts.append((cost_plus_position, position, index))

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(backpointers[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    rules: PackingRules,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Each token is in exactly one piece.

    ``start`` and ``length`` locate the piece within its document's ``doc_tokens``, ``offset`` locates it
    in its sequence, and ``token_ids`` holds its ids as little-endian 32-bit integers. ``sequence_id``
    increases in document order, may have gaps, and does not depend on the input partitioning.

    Documents are sorted by id, nulls first, and then by a hash of the text. Duplicate rows are each
    packed. A null or empty text yields only the end id, and a long one spans multiple sequences. Other
    columns are ignored, and empty input gives no pieces.
    """
    keyed = docs.select(
        col("doc_id").cast("long"), sanitise_text().alias("text")
    ).withColumn("key", _sort_key())
    bounds = _sample_run_boundaries(keyed, run_bytes)
    bounds_bc = docs.sparkSession.sparkContext.broadcast(bounds)
    key_counts = Counter()
    tagged = keyed.withColumn(
        "run",
        map_values(
            "key", lambda keys: _assign_runs(keys, bounds_bc.value, key_counts), "int"
        ),
    )
    sorted_docs = (
        tagged.repartitionById(len(bounds) + 1, "run")
        .sortWithinPartitions("key")
        .drop("key")
    )
    return map_batches(
        sorted_docs,
        lambda batches: _pack_run(batches, vocabulary, rules),
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and padded ``token_ids``.

    Sequences whose token count is a power of two are left unpadded; all others are padded to ``length``.
    """
    concatenated_ids = expr(
        "listagg(token_ids) WITHIN GROUP (ORDER BY `offset`)"
    ).alias("token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids
    )
    n_pads = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(length - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), n_pads)
    )
    return sequences.withColumn("token_ids", concat("token_ids", padding))


def _sort_key() -> Column:
    """Build a string key that sorts documents by id, nulls first, and then by text hash."""

    def to_sortable_hex(number: Column) -> Column:
        return lpad(F.hex(number.bitwiseXOR(-(2**63))), 16, "0")

    return concat(
        coalesce(to_sortable_hex(col("doc_id")), lit("-")),
        to_sortable_hex(xxhash64("text")),
    )


def _sample_run_boundaries(keyed: DataFrame, run_bytes: int) -> list[str]:
    """Return the keys at which runs begin, chosen from a sample of keys weighted by byte size.

    Sampling is hash-based, so it is deterministic. A heavily duplicated key is sampled many times
    and can therefore become several boundaries.
    """
    weights = keyed.groupBy("key").agg(
        F.sum(octet_length("text") + 1).alias("bytes"), count("*").alias("rows")
    )
    n_draws = least(
        "rows",
        floor(col("bytes") * _SAMPLES_PER_RUN / run_bytes + hash_fraction(["key"])),
    )
    samples, n_samples = stage_with_count(
        weights.select(posexplode(array_repeat("key", n_draws.cast("int"))))
    )
    fraction = MAX_RUNS * _SAMPLES_PER_RUN / max(n_samples, 1)
    keys = (
        samples.filter(hash_fraction(["col", "pos"]) < fraction)
        .select("col")
        .toArrow()["col"]
        .to_pylist()
    )
    return sorted(keys)[_SAMPLES_PER_RUN::_SAMPLES_PER_RUN]


def _assign_runs(
    keys: pa.Array, bounds: list[str], key_counts: Counter[str]
) -> pa.Array:
    """Return the run of each key. Duplicates whose key matches several boundaries are assigned round-robin.

    ``key_counts`` tracks them across the whole task, so run sizes do not depend on row order.
    """
    runs = []
    for key in keys.to_pylist():
        run = bisect_right(bounds, key)
        if (n_candidate_runs := run - bisect_left(bounds, key)) > 1:
            key_counts[key] += 1
            run -= key_counts[key] % n_candidate_runs
        runs.append(run)
    return pa.array(runs, pa.int32())


def _pack_run(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, rules: PackingRules
) -> Iterator[pa.RecordBatch]:
    n_sequences = 0
    for run, doc_ids, documents in _iter_tokenised_batches(
        batches, vocabulary, rules.end_id
    ):
        ids, doc_offsets = np.concatenate(documents), lengths_to_offsets(
            [len(document) for document in documents]
        )
        positions, penalties = _find_candidate_splits(
            ids, doc_offsets, vocabulary, rules
        )
        window_offsets = np.array(
            find_optimal_splits(positions.tolist(), penalties.tolist(), rules.length)
        )

        edges = np.union1d(window_offsets, doc_offsets)
        doc, window = (
            np.searchsorted(offsets, edges[:-1], "right") - 1
            for offsets in (doc_offsets, window_offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()).take(doc),
                "start": edges[:-1] - doc_offsets[doc],
                "length": np.diff(edges),
                "doc_tokens": np.diff(doc_offsets)[doc],
                "sequence_id": (run << 32) + n_sequences + window,
                "offset": edges[:-1] - window_offsets[window],
                "token_ids": pa.array(
                    [piece.tobytes() for piece in np.split(ids, edges[1:-1])],
                    pa.binary(),
                ),
            }
        )
        n_sequences += len(window_offsets) - 1


def _iter_tokenised_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[tuple[int, list[int | None], list[np.ndarray]]]:
    """Yield (run number, document ids, token arrays), batched by token count to limit memory use."""
    doc_ids, documents, n_tokens = [], [], 0
    for batch in batches:
        run = batch["run"][0].as_py()
        slices = iter_text_slices(batch["text"], _SLICE_BYTES)
        tokenised = (
            tokens
            for texts in slices
            for tokens in _tokenise(texts, vocabulary, end_id)
        )
        for doc_id, tokens in zip(batch["doc_id"].to_pylist(), tokenised):
            doc_ids.append(doc_id)
            documents.append(tokens)
            n_tokens += len(tokens)
            if n_tokens >= _TOKENS_PER_BATCH:
                yield run, doc_ids, documents
                doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield run, doc_ids, documents


def _tokenise(texts: pa.Array, vocabulary: Vocabulary, end_id: int) -> list[np.ndarray]:
    ids, offsets = worker_tokenizer(vocabulary).tokenise(texts)
    return np.split(
        np.insert(ids, offsets[1:], end_id), offsets[1:-1] + np.arange(1, len(texts))
    )


@cache
def _token_boundary_flags(
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return three masks by token id: ends a line, ends with sentence punctuation, and starts with a space."""
    texts = vocabulary.token_texts()
    ends_line = np.array([text.endswith(("\n", "。")) for text in texts])
    ends_sentence = np.array(
        [text.rstrip("\"')").endswith((".", "!", "?")) for text in texts]
    )
    return ends_line, ends_sentence, np.array([text.startswith(" ") for text in texts])


def _find_candidate_splits(
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    vocabulary: Vocabulary,
    rules: PackingRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate split positions, at most one window length apart, and their penalties."""
    ends_line, ends_sentence, starts_word = (
        mask.take(ids, mode="clip") for mask in _token_boundary_flags(vocabulary)
    )
    is_boundary = np.concatenate(
        ([True], ends_line[:-1] | ends_sentence[:-1] & starts_word[1:], [True])
    )
    is_boundary[doc_offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    stride = min(rules.stride, rules.length)
    sentence, step = expand_counts(
        -(-np.diff(boundaries, append=len(ids) + 1) // stride)
    )
    positions = boundaries[sentence] + step * stride
    penalties = np.where(step == 0, rules.sentence_penalty, rules.mid_sentence_penalty)
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions, penalties
