"""Tests for the language model: exact unigram counts, normalized probabilities, and gains on held-out text."""

import pickle
import random
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from hoplake.llm import lm_scoring
from hoplake.llm.compression import CompressedArray, compress
from hoplake.llm.lm_scoring import TrainingSettings, split_words, train_language_model
from hoplake.llm.maxent import (
    NUM_CELLS,
    NUM_SINGLETON_CELLS,
    WIDTH,
    MaxentModel,
    WordTree,
    assign_word_cells,
    compute_word_keys,
)
from hoplake.llm.queries import language_model_scores
from hoplake.plain_sql import render_sql
from hoplake.session import session_defaults
from tests.llm.corpus import edge_case_rows, make_dataframe, generate_prose
from tests.support import assert_same_rows, open_tables


def test_counts_match_sql_and_scores_are_valid_log_probabilities(spark, corpus_dir):
    scores = language_model_scores(spark, corpus_dir).collect()
    with open_tables(corpus_dir) as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        assert_same_rows(
            [row[:-1] for row in scores],
            connection.sql(render_sql("unigram_scores")).fetchall(),
        )
    assert all(-np.inf < row.score < 0 for row in scores)


def test_model_outperforms_unigram_baseline_on_held_out_samples(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )


def test_distributed_training_learns_skip_gram_dependency(spark):
    rng = random.Random(0)

    def generate_text(shift):
        pair_ids = rng.choices(range(8), k=40)
        return " ".join(
            f"open{pair_id} gap{rng.randrange(300)} close{(pair_id + shift) % 8}"
            for pair_id in pair_ids
        )

    train_df = make_dataframe(
        spark, [(i, generate_text(0)) for i in range(600)]
    ).repartition(3)
    model = train_language_model(
        train_df, TrainingSettings(table_bits=15, steps=2, tokens_per_task=10_000)
    )
    matched, mismatched = sorted(
        model.score(
            make_dataframe(spark, [(0, generate_text(0)), (1, generate_text(1))]),
            broadcast_bytes=500,
        ).collect()
    )
    assert matched.n_known == mismatched.n_known == 121
    assert (
        matched.score > mismatched.score + 30
        and abs(matched.base_score - mismatched.base_score) < 3
    )


def test_training_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    docs = make_dataframe(
        spark, [(i, generate_prose(random.Random(i), 300)) for i in range(30)]
    )
    train_language_model(docs, TrainingSettings(table_bits=12))
    assert list_shuffle_files() <= files_before


def test_word_tree_is_broadcast_once_across_training_and_scoring(spark, monkeypatch):
    original_broadcast = spark.sparkContext.broadcast
    payloads = []

    def spy_broadcast(value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    docs = make_dataframe(
        spark, [(i, generate_prose(random.Random(i), 50)) for i in range(9)]
    )
    assert (
        train_language_model(docs, TrainingSettings(table_bits=12)).score(docs).count()
        == 9
    )
    assert sum(b"WordTree" in payload for payload in payloads) == 1


@pytest.mark.parametrize("shape", [(0,), (1,), (9_001, 32)])
@pytest.mark.parametrize("dtype", [np.float16, np.float32, np.uint64])
def test_compressed_array_round_trip_is_lossless(shape, dtype):
    raw_bytes = random.Random(1).randbytes(
        int(np.prod(shape)) * np.dtype(dtype).itemsize
    )
    restored = pickle.loads(
        pickle.dumps(CompressedArray(np.frombuffer(raw_bytes, dtype).reshape(shape)))
    )
    assert (restored.shape, restored.dtype, restored.tobytes()) == (
        shape,
        dtype,
        raw_bytes,
    )


@pytest.mark.parametrize(
    "pattern", ["aa{0}zz close{1}", "open{0} aa{1}zz", "aa{0}zz gap bb{1}yy"]
)
def test_words_in_same_cell_are_distinguished_as_context_and_target(spark, pattern):
    frequent_words = " ".join(f"common{i}" for i in range(NUM_SINGLETON_CELLS))
    texts = [frequent_words] * 101 + [
        pattern.format(pair_id, pair_id) for pair_id in range(40)
    ] * 100
    model = train_language_model(
        make_dataframe(spark, enumerate(texts)),
        TrainingSettings(table_bits=16, steps=2),
    )
    assert not any(
        word.startswith(("aa", "bb")) for word in model.maxent.commonest.to_pylist()
    )

    def score(shift):
        pairs = pa.array(
            [pattern.format(pair_id, (pair_id + shift) % 40) for pair_id in range(40)],
            pa.large_string(),
        )
        return model.maxent.gains(split_words(pairs))

    assert (score(0) > score(10) + 1).all()


def test_words_in_large_cell_have_unique_leaves_and_smoothed_unigram_priors():
    words = pa.array([f"aa{i}zz" for i in range(40_000)], pa.large_string())
    keys = compute_word_keys(words, words[:0])
    counts = 1 + np.arange(len(words)) % 7
    tree = WordTree.grow(keys, counts, n_texts=5)
    assert len(set(tree.leaves)) == len(words) + 1
    tokens, branches = tree.paths(keys)
    expected_probs = (counts + 1) / ((counts + 1).sum() + 5 + NUM_CELLS)
    assert np.allclose(
        np.bincount(tokens, tree.priors.ravel()[branches]), np.log(expected_probs)
    )


def test_next_word_probabilities_sum_to_one(spark):
    docs = make_dataframe(
        spark, [(i, generate_prose(random.Random(i), 300)) for i in range(30)]
    )
    model = train_language_model(docs, TrainingSettings(table_bits=12, steps=1))
    maxent = model.maxent
    counts = dict(model.word_counts.collect())
    assert len(maxent.commonest) == NUM_SINGLETON_CELLS

    oov_words = [
        f"{chr(a)}{chr(b)}#{chr(c)}{chr(a)}"
        for a in range(35, 60)
        for b in range(35, 60)
        for c in range(35, 60)
    ]
    all_words = [*counts, *oov_words]
    word_by_cell = dict(
        zip(
            assign_word_cells(pa.array(all_words, pa.large_string()), maxent.commonest),
            all_words,
        )
    )
    assert len(word_by_cell) == NUM_CELLS - 1
    candidates = [
        ("", model.n_texts + 1),
        *((word, n + 1) for word, n in counts.items()),
    ]
    candidates += [(word, 1) for word in word_by_cell.values()]

    words = split_words(
        pa.array([f"ka lo {word}" for word, _ in candidates], pa.large_string())
    )
    third_token_indices = words.offsets.to_numpy()[:-1] + np.arange(len(words)) + 2
    unigram_probs = np.array([count for _, count in candidates]) / (
        model.n_tokens + model.n_types + NUM_CELLS - 1
    )
    assert unigram_probs.sum() == pytest.approx(1)
    assert unigram_probs @ np.exp(
        maxent.token_gains(words)[third_token_indices]
    ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("broadcast_words", [0, 2_000])
def test_joining_and_broadcasting_rare_words_give_same_model_and_scores(
    spark, broadcast_words
):
    rows = [
        *edge_case_rows(),
        *((i % 7 or None, generate_prose(random.Random(i), 200)) for i in range(40)),
    ]
    train_df = make_dataframe(spark, rows + rows[-5:])
    docs = train_df.union(
        make_dataframe(spark, [(1, generate_prose(random.Random(1), 200, "south"))])
    )
    settings = TrainingSettings(table_bits=12, steps=2, tokens_per_task=30_000)
    broadcast_model = train_language_model(train_df, settings)
    join_model = train_language_model(
        train_df, replace(settings, broadcast_words=broadcast_words)
    )

    assert (
        len(join_model.maxent.tree.keys)
        <= broadcast_words + 1
        < len(broadcast_model.maxent.tree.keys)
        == join_model.n_types
    )
    assert broadcast_model.weights.any() and np.array_equal(
        join_model.weights, broadcast_model.weights
    )
    scores, expected = (
        model.score(docs).orderBy("doc_id", "base_score").collect()
        for model in (join_model, broadcast_model)
    )
    assert list(map(tuple, scores)) == [
        pytest.approx(tuple(row), abs=1e-6) for row in expected
    ]


def test_word_tree_deduplicates_priors():
    words = pa.array([f"aa{i}zz" for i in range(200_000)], pa.large_string())
    tree = WordTree.grow(
        compute_word_keys(words, words[:0]), 1 + np.arange(len(words)) % 7, n_texts=5
    )
    assert sum(array.nbytes for array in vars(tree).values()) < 13 * len(words)


def test_word_tree_uses_less_than_half_a_byte_per_rare_word():
    rare_word_histogram = [
        (cell, occurrences, 50_000)
        for cell in range(NUM_CELLS - 10, NUM_CELLS)
        for occurrences in (1, 2)
    ]
    tree = WordTree.grow(
        np.empty(0, np.uint64), np.empty(0, np.int64), 5, rare_word_histogram
    )
    assert (
        np.isfinite(tree.priors).sum()
        > 1_000_000
        > 2 * sum(array.nbytes for array in vars(tree).values())
    )


def test_training_uses_small_batches_and_is_independent_of_batch_size(
    spark, monkeypatch
):
    large_batch_count = spark.sparkContext.accumulator(0)
    original_map_batches = lm_scoring.map_batches

    def spy_map_batches(df, function, schema):
        def count_if_large(batch):
            large_batch_count.add(batch.nbytes > 5_000_000)
            return batch

        return original_map_batches(
            df, lambda batches: function(map(count_if_large, batches)), schema
        )

    monkeypatch.setattr(lm_scoring, "map_batches", spy_map_batches)
    texts = [generate_prose(random.Random(i), 100) + " " * 30_000 for i in range(400)]
    docs = make_dataframe(spark, enumerate(texts))
    settings = TrainingSettings(table_bits=12, steps=1)
    weights = train_language_model(docs, settings).weights
    assert large_batch_count.value == 0

    with session_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        assert np.array_equal(train_language_model(docs, settings).weights, weights)
    assert large_batch_count.value == 1


def build_model(texts, weights):
    words, counts = split_words(texts).values.value_counts().flatten()
    tree = WordTree.grow(
        compute_word_keys(words, words[:20]), counts.to_numpy(), len(texts)
    )
    return MaxentModel(words[:20], tree, weights)


def test_task_does_not_clip_entire_weight_table_after_each_slice(monkeypatch):
    clipped_sizes = []

    class SpyWeights(np.ndarray):
        def clip(self, *args, **kwargs):
            clipped_sizes.append(self.size)
            return super().clip(*args, **kwargs)

    monkeypatch.setattr(lm_scoring, "SLICE_BYTES", 1)
    texts = pa.array(
        [generate_prose(random.Random(i), 50) for i in range(20)], pa.large_string()
    )
    rare_words = pa.nulls(
        len(texts), pa.list_(pa.struct({"key": pa.int64(), "place": pa.int32()}))
    )
    model = build_model(texts, np.empty((256 * 16, WIDTH), np.float32).view(SpyWeights))
    initial_state = [
        (compress(np.zeros(16, np.int64)), compress(np.zeros((16, WIDTH), np.float16)))
    ] * 256
    assert list(
        lm_scoring._descend(
            [pa.record_batch({"text": texts, "rare": rare_words})],
            model,
            initial_state,
            0.4,
        )
    )
    assert sum(clipped_sizes) < model.weights.size


@pytest.mark.parametrize("start", [-11.5, 11.0, 12.5])
def test_weights_near_bounds_match_clipping_all_rows_after_each_slice(start):
    texts = [generate_prose(random.Random(i % 3), 200) for i in range(60)]
    slices = [
        (split_words(pa.array([text], pa.large_string())), None) for text in texts
    ]

    def train_weights(slice_groups):
        model = build_model(
            pa.array(texts, pa.large_string()),
            np.full((4096, WIDTH), start, np.float32),
        )
        visit_counts = np.zeros(4096, np.int64)
        for slice_group in slice_groups:
            model.learn(slice_group, visit_counts, 0.4)
            assert np.abs(model.weights).max() <= 12
        return model.weights

    weights = train_weights([slices])
    assert np.abs(weights).max() == 12 and np.array_equal(
        weights, train_weights([text_slice] for text_slice in slices)
    )


def test_float16_weights_round_trip_exactly():
    float16_values = np.arange(1 << 16, dtype=np.uint16).view(np.float16)
    weights = float16_values[~np.isnan(float16_values)].astype(np.float32)
    assert (
        pickle.loads(pickle.dumps(CompressedArray(weights, np.float16))).tobytes()
        == weights.tobytes()
    )
