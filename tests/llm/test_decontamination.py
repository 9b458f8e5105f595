"""Tests for benchmark decontamination, using brute-force substring edit distance as the reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hoplake.llm.cgk import CgkHasher, find_closest_passage
from hoplake.llm.decontamination import (
    BenchmarkIndex,
    LeakSearchSettings,
    drop_leaks,
    find_leaks,
)
from hoplake.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    make_dataframe,
    generate_prose,
    read_documents,
    generate_words,
)
from tests.support import assert_rows


def min_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_token != text_token),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words) or 1), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_removed] = generate_words(rng, num_added)
    return words


def test_find_closest_passage_returns_exact_edit_distance():
    rng = np.random.default_rng(0)
    for _ in range(300):
        pattern = rng.integers(0, 3, rng.integers(1, 9))
        symbols = rng.integers(0, 3, rng.integers(0, 20))
        distance, start, stop = find_closest_passage(pattern, symbols)
        assert (
            distance
            == min_edit_distance(pattern, symbols)
            == min_edit_distance(pattern, symbols[start:stop])
        )


def test_cgk_embeddings_realign_after_deletion():
    rng = np.random.default_rng(0)
    symbols = rng.integers(1, 2**64, 201, np.uint64)
    embeddings = CgkHasher.draw(200, 100, rng).embed(
        np.stack([symbols[:-1], symbols[1:]])
    )
    assert np.median((embeddings[:, :, 0] != embeddings[:, :, 1]).sum(axis=0)) < 10


def test_finds_edited_passages_at_target_recall_without_false_positives():
    rng = random.Random(0)
    items = [generate_words(rng, length) for length in [*range(8, 70, 2), 100, 150]]
    cases = [
        (item_id, len(item) // 5 + extra)
        for item_id, item in enumerate(items)
        for extra in (0,) * 8 + (3, 8)
    ]
    padding = iter(
        generate_words(rng, length) for length in rng.choices([0, 20], k=2 * len(cases))
    )
    texts = [
        next(padding)
        + apply_random_edits(rng, items[item_id], num_edits)
        + next(padding)
        for item_id, num_edits in cases
    ]
    index = BenchmarkIndex(
        list(range(len(items))),
        pa.array(map(" ".join, items), pa.string()),
        LeakSearchSettings(),
    )
    results = index.matches(pa.array(map(" ".join, texts), pa.string())).to_pylist()

    actual = {
        (row, match["item_id"], match["distance"])
        for row, matches in enumerate(results)
        for match in matches
    }
    distances = (
        (row, item_id, min_edit_distance(items[item_id], texts[row]))
        for row, (item_id, _) in enumerate(cases)
    )
    expected = {
        (row, item_id, distance)
        for row, item_id, distance in distances
        if distance <= len(items[item_id]) // 5
    }
    assert actual <= expected
    assert len(actual) >= LeakSearchSettings().recall * len(expected) > 250


def test_finds_all_exact_matches_in_sample_data(spark, sample_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    benchmark = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    items = [(item["item_id"], normalize(item["text"])) for item in benchmark]
    documents = [
        (doc_id, normalize(text)) for doc_id, text in read_documents(sample_dir)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert_rows(
        benchmark_leaks(spark, sample_dir)
        .filter("distance = 0")
        .select("doc_id", "item_id"),
        expected,
    )


def test_benchmark_leaks_handles_edge_case_and_empty_tables(
    spark, awkward_corpus, empty_corpus
):
    assert_rows(
        benchmark_leaks(spark, awkward_corpus),
        [(100, 4, 0, 24, 0), (None, None, 0, 12, 0)],
    )
    assert_rows(benchmark_leaks(spark, empty_corpus), [])


def test_finds_leaks_at_end_of_long_texts_with_multi_block_benchmark(spark):
    rng = random.Random(0)
    items = [" ".join(generate_words(rng, 20, "east")) for _ in range(5)] + [
        "这是一个为测试编造的句子"
    ]
    filler = generate_prose(rng, 50_000, "south")
    contaminated_rows = [
        (i, f"{filler}\n“{item.upper()}”") for i, item in enumerate(items)
    ]
    clean_rows = [
        (6, " ".join(items[0].split()[:10])),
        (7, " ".join(items[0].split()[10:])),
        (8, None),
    ]
    docs_df = make_dataframe(spark, contaminated_rows + clean_rows)
    benchmark_df = make_dataframe(spark, enumerate(items), "benchmark")
    settings = LeakSearchSettings(block_bytes=6_000)
    start = len(filler) + 2
    expected = [(i, i, start, start + len(item), 0) for i, item in enumerate(items)]
    assert_rows(find_leaks(docs_df, benchmark_df, settings), expected)
    assert_rows(
        drop_leaks(docs_df, benchmark_df, settings).select("doc_id", "text"), clean_rows
    )
