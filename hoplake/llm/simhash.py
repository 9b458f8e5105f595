"""Near-duplicate detection: cluster documents by the Hamming distance between their SimHash fingerprints.

Exact duplicates collapse to one fingerprint before the search. Distinct fingerprints are bucketed by
Golay key, and distances are verified within each bucket. A hot key is split into blocks, and each
block pair is a separate task that emits only enough edges to connect its matches, never all pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hoplake.functions.logic import draw
from hoplake.llm.arrays import iter_row_slices, lengths_to_offsets, expand_counts
from hoplake.llm.batches import map_batches, map_texts, map_values
from hoplake.llm.golay import MAX_DISTANCE, fuzzy_keys
from hoplake.llm.selection import MAX_BROADCAST_IDS
from hoplake.operators.components import connected_components
from hoplake.operators.counting import count_by
from hoplake.operators.dedup import keep_greatest
from hoplake.operators.joins import salted_join, get_shuffle_partitions
from hoplake.scratch import stage, stage_with_metrics

SHINGLE_WORDS = 3
BLOCK_SIZE = 512

_HASH_SEED = 42
_PAIRS_PER_BATCH = 1 << 18


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash as a long: the bits set in more than half of the shingles' XXH64 hashes.

    Words are delimited by ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    counts. Text with fewer than ``shingle_words`` words is one shingle; null or blank text has fingerprint 0.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist())),
                "<i8",
            )
        )

    return map_texts(text, hash_batch, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in the row's connected component.

    Fingerprints are connected if they differ by at most ``max_distance`` bits. There is one output row
    per input row, so empty input gives empty output. Rows are matched on text only, so an id that
    appears with different texts can be in several groups. Null and blank texts are duplicates of each
    other. ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    members, groups = _cluster_fingerprints(fingerprints, col("doc_id"), max_distance)
    component_ids = salted_join(
        members.drop("least"), groups, ["component"], ["fingerprint"]
    )
    clustered_docs = salted_join(
        fingerprints, component_ids, ["fingerprint"], ["doc_id"]
    )
    return clustered_docs.select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_broadcast: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum id is kept, with nulls last. Ties are broken deterministically by a hash
    of the text and then a hash of the other columns.

    If at most ``max_broadcast`` row keys are to be dropped, they are broadcast to avoid shuffling the texts.
    If there are more, or a retained row is duplicated, the texts are shuffled once, with the same result.
    """
    row_key = concat_ws(
        ":", col("doc_id").cast("string"), xxhash64("text").cast("string")
    ).alias("identity")
    fingerprints = stage(
        docs.select(
            "doc_id", row_key, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    _, groups = _cluster_fingerprints(
        fingerprints,
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "identity"),
        max_distance,
    )

    retained_keys = groups.select("least.identity", lit(True).alias("stays"))
    key_status = count_by(fingerprints, ["identity"], "copies").join(
        retained_keys, "identity", "left"
    )
    duplicate_keys, metrics = stage_with_metrics(
        key_status.filter(isnull("stays") | (col("copies") > 1)),
        size=count("*"),
        staying=count("stays"),
    )

    keyed_docs = docs.select(row_key, struct("*").alias("row"))
    keys_to_drop = duplicate_keys.filter(isnull("stays"))
    if metrics["size"] <= max_broadcast and not metrics["staying"]:
        keys_to_drop = broadcast(keys_to_drop)
    else:
        keyed_docs = keep_greatest(
            keyed_docs, ["identity"], [xxhash64(to_json(col("row").dropFields("text")))]
        )
    return keyed_docs.join(keys_to_drop, "identity", "left_anti").select("row.*")


def _cluster_fingerprints(
    fingerprints: DataFrame, rank: Column, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``component`` of each distinct ``fingerprint``, and each component's minimum rank as ``least``."""
    nodes = stage(fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("least")))
    components = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance)
    )
    joined = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = stage(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    return members, members.groupBy("component").agg(F.min("least").alias("least"))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits.

    The input fingerprints must be distinct.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    keyed = fingerprints.select(
        "fingerprint",
        explode(map_values("fingerprint", fuzzy_keys, "array<long>")).alias("key"),
    )
    shared_keys = count_by(keyed, ["key"], "size").filter(col("size") > 1)
    block_counts = stage(
        shared_keys.select(
            "key", ceil(col("size") / block_size).cast("int").alias("blocks")
        )
    )
    candidates = salted_join(keyed, block_counts, ["key"], ["fingerprint"])
    block_id = draw(["fingerprint"], col("blocks")).alias("block")
    block_members = candidates.groupBy("key", "blocks", block_id).agg(
        collect_list("fingerprint").alias("members")
    )
    blocks, metrics = stage_with_metrics(
        block_members, crowded=count_if(col("blocks") > 1)
    )

    block_pairs = blocks.select(
        col("members").alias("left"), col("members").alias("right")
    )
    if metrics["crowded"]:
        block_pairs = block_pairs.union(
            _build_block_pairs(blocks.filter(col("blocks") > 1))
        )
    return map_batches(
        block_pairs,
        lambda batches: _verify_candidate_pairs(batches, max_distance),
        "a long, b long",
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the ``left`` and ``right`` members of each pair of distinct blocks per key, spread across partitions."""

    def build_join_side(name: str, row: Column, column: Column) -> DataFrame:
        replicated = blocks.select(
            "key", row.alias("row"), column.alias("column"), col("members").alias(name)
        )
        return replicated.filter(col("row") < col("column")).repartition(
            get_shuffle_partitions(blocks), "key", "row", "column"
        )

    block_id = col("block")
    left = build_join_side(
        "left", block_id, explode(sequence(block_id, col("blocks") - 1))
    )
    right = build_join_side("right", explode(sequence(lit(0), block_id)), block_id)
    return left.join(right.hint("merge"), ["key", "row", "column"]).select(
        "left", "right"
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (left, left_offsets), (right, right_offsets) = (
            (side.values.to_numpy(), side.offsets.to_numpy()) for side in batch
        )
        right_sizes = np.diff(right_offsets)
        n_pairs = np.diff(left_offsets).astype(np.int64) * right_sizes
        for row_slice in iter_row_slices(lengths_to_offsets(n_pairs), _PAIRS_PER_BATCH):
            block_pair, pair_index = expand_counts(n_pairs[row_slice])
            row, column = np.divmod(pair_index, right_sizes[row_slice][block_pair])
            a = left[left_offsets[row_slice][block_pair] + row]
            b = right[right_offsets[row_slice][block_pair] + column]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            yield pa.record_batch(_to_star_edges(a[is_match], b[is_match]), ["a", "b"])


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Replace the edges with one from each non-root node to the minimum node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    is_non_root = root != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[root[is_non_root]]]
