"""Tests for SimHash near-duplicate detection against brute-force fingerprints and pairwise comparisons."""

import random
import re
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from hoplake.llm.golay import fuzzy_keys, find_nearby_codewords
from hoplake.llm.queries import near_duplicates
from hoplake.llm.simhash import drop_near_duplicates, find_spanning_edges
from tests.llm.corpus import make_dataframe, generate_prose, read_documents
from tests.support import (
    assert_rows,
    assert_same_rows,
    brute_force_connected_components,
    get_executed_plan,
)


@cache
def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir):
    rows = [
        (doc_id, plain_fingerprint(text)) for doc_id, text in read_documents(corpus_dir)
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    group_by_fingerprint = {
        fingerprint: group
        for fingerprint, group, _ in brute_force_connected_components(
            fingerprints, find_close_pairs(fingerprints)
        )
    }
    rows_with_id = sorted((row for row in rows if row[0] is not None), reverse=True)
    min_id_by_group = {
        group_by_fingerprint[fingerprint]: doc_id
        for doc_id, fingerprint in rows_with_id
    }
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min_id_by_group.get(group_by_fingerprint[fingerprint]),
        )
        for doc_id, fingerprint in rows
    ]
    assert_rows(near_duplicates(spark, corpus_dir), expected)


def test_each_word_has_one_or_six_nearby_codewords():
    indices, is_valid = find_nearby_codewords(
        np.random.default_rng(0).integers(0, 2**23, 100_000)
    )
    assert set(is_valid.sum(axis=1)) == {1, 6}
    assert len(np.unique(indices)) == 4096


def test_fingerprints_within_hamming_distance_three_share_a_key():
    flip_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    for base in np.random.default_rng(0).integers(0, 2**64, 4, np.uint64):
        keys = fuzzy_keys(
            pa.array((base ^ np.array(flip_masks, np.uint64)).view(np.int64))
        )
        is_shared = np.isin(keys.values.to_numpy(), keys[0].as_py())
        assert np.logical_or.reduceat(is_shared, keys.offsets.to_numpy()[:-1]).all()


@pytest.mark.parametrize("max_distance", [1, 3])
def test_splitting_skewed_keys_preserves_connected_components(spark, max_distance):
    rng = random.Random(0)
    base_fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    noisy_bits = rng.sample(range(63), 16)
    fingerprints = list(
        {
            base ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.3)
            for base in base_fingerprints * 150
        }
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = find_spanning_edges(fingerprints_df, max_distance, block_size=8).collect()
    assert_same_rows(
        brute_force_connected_components(fingerprints, edges),
        brute_force_connected_components(
            fingerprints, find_close_pairs(fingerprints, max_distance)
        ),
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text, other_text, third_text = (
        generate_prose(random.Random(seed), 2_000) for seed in range(3)
    )
    near_duplicate = f"{text.upper()} ka"
    assert find_close_pairs(
        [plain_fingerprint(text), plain_fingerprint(near_duplicate)]
    )
    expected = [(3, near_duplicate), (3, other_text), (None, third_text), (8, None)]
    docs = make_dataframe(
        spark, [(5, text), (None, text), (9, ""), *expected, *expected]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize(("max_broadcast", "shuffles_texts"), [(2, False), (1, True)])
def test_texts_are_shuffled_only_when_dropped_rows_exceed_broadcast_limit(
    spark, max_broadcast, shuffles_texts
):
    text, other_text = (generate_prose(random.Random(seed), 100) for seed in range(2))
    docs = make_dataframe(
        spark, [(1, text), (2, text), (2, text), (3, other_text), (None, other_text)]
    )
    deduplicated_df = drop_near_duplicates(docs, max_broadcast=max_broadcast).select(
        "doc_id", "text"
    )
    assert_rows(deduplicated_df, [(1, text), (3, other_text)])
    assert ("hashpartitioning" in get_executed_plan(deduplicated_df)) == shuffles_texts
