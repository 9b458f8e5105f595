"""Tests for token counting and sequence packing against the reference tokenizer libraries run on full texts."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import batched, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hoplake.llm.packing import (
    PackingRules,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from hoplake.llm.queries import (
    COUNTING_VOCABULARY,
    PACKING_VOCABULARY,
    packed_pieces,
    token_counts,
)
from hoplake.llm.token_counts import count_tokens
from hoplake.llm.token_ids import CachingTokenizer
from hoplake.llm.vocabulary import Vocabulary
from tests.llm.corpus import make_dataframe, generate_prose, read_documents
from tests.support import assert_rows, collect_sorted_rows


@cache
def library_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, PACKING_VOCABULARY, "word_bpe_49k.json"]
)
def test_encoding_pre_tokens_matches_encoding_full_text(name):
    rng = random.Random(0)
    fragments = [
        *"    \n\n\r\t\x1c\x85\xa0\u2003\u3000▁.;'é—😀7",
        "the",
        "'s",
        "ing",
        "<s>",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(3_000)
    ]
    tokenizer = CachingTokenizer(Vocabulary.read(name), memory_bytes=20_000)
    for batch in [[""], *batched(texts, 100)]:
        ids, offsets = tokenizer.tokenise(pa.array(batch))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(library_encoder(name), batch)
        )


def test_rejects_tokenizer_without_word_level_pre_tokenization(tmp_path):
    (tmp_path / "whole.json").write_text('{"pre_tokenizer": null, "model": {}}')
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.read("whole.json", str(tmp_path))


def test_token_counts_match_reference_tokenizer(spark, corpus_dir):
    def build_expected_row(doc_id, text):
        n_tokens = len(library_encoder(COUNTING_VOCABULARY)(text))
        return doc_id, len(text.encode()), n_tokens, n_tokens > 4096

    assert_rows(
        token_counts(spark, corpus_dir),
        [build_expected_row(i, text or "") for i, text in read_documents(corpus_dir)],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000])
def test_token_counts_are_unchanged_when_most_pre_tokens_are_shuffled(
    spark, broadcast_bytes
):
    rows = [
        (i % 7 or None, generate_prose(random.Random(i % 20), 10 * (i % 20)))
        for i in range(160)
    ]
    counts_df = count_tokens(
        make_dataframe(spark, rows),
        Vocabulary.read(PACKING_VOCABULARY),
        broadcast_bytes,
    )
    assert_rows(
        counts_df,
        [
            (i, len(text), len(library_encoder(PACKING_VOCABULARY)(text)))
            for i, text in rows
        ],
    )


def test_optimal_splits_match_brute_force_minimum_cost():
    rng = random.Random(0)
    for _ in range(200):
        positions = np.cumsum([0, *rng.choices(range(1, 8), k=9)]).tolist()
        penalties = dict(zip(positions, rng.choices([0, 0, 3, 20], k=len(positions))))

        def compute_cost(splits):
            return sum(
                10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
                for a, b in pairwise(splits)
            )

        all_splits = (
            (0, *inner, positions[-1])
            for n in range(9)
            for inner in combinations(positions[1:-1], n)
        )
        assert compute_cost(
            find_optimal_splits(positions, list(penalties.values()), 10)
        ) == min(map(compute_cost, all_splits))


def test_pieces_cover_documents_and_sequences_contiguously_in_order(spark, corpus_dir):
    pieces = sorted(
        packed_pieces(spark, corpus_dir).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    )
    sequence_lengths, packed_docs = Counter(), []
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
        if piece.start == 0:
            packed_docs.append([])
        assert piece.start == sum(previous.length for previous in packed_docs[-1])
        packed_docs[-1].append(piece)
    assert max(sequence_lengths.values(), default=0) <= 2048
    assert len(sequence_lengths) <= 1.02 * sequence_lengths.total() / 2048 + 1

    def matches_pieces(ids, doc_pieces):
        return len(ids) == sum(piece.length for piece in doc_pieces) and all(
            (piece.ids_crc32, piece.doc_tokens)
            == (zlib.crc32(ids[piece.start :][: piece.length]), len(ids))
            for piece in doc_pieces
        )

    unmatched_docs = defaultdict(list)
    for doc_id, text in read_documents(corpus_dir):
        unmatched_docs[doc_id].append(
            np.array([*library_encoder(PACKING_VOCABULARY)(text or ""), 1], "<u4")
        )
    for doc_pieces in packed_docs:
        candidates = unmatched_docs[doc_pieces[0].doc_id]
        del candidates[
            [matches_pieces(ids, doc_pieces) for ids in candidates].index(True)
        ]
    assert not any(unmatched_docs.values())
    sort_keys = [
        (doc_pieces[0].doc_id is not None, doc_pieces[0].doc_id or 0)
        for doc_pieces in packed_docs
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("sentence_penalty", "expected"),
    [
        (
            31,
            [
                (1, 0, 21, 0),
                (2, 0, 10, 0),
                (2, 10, 11, 1),
                (3, 0, 20, 1),
                (3, 20, 31, 2),
            ],
        ),
        (33, [(1, 0, 21, 0), (2, 0, 21, 1), (3, 0, 20, 2), (3, 20, 31, 3)]),
    ],
)
def test_splits_at_sentence_boundary_only_if_saved_padding_exceeds_penalty(
    spark, sentence_penalty, expected
):
    ten_token_sentence = " the cat sat on the mat all day long."
    docs = make_dataframe(
        spark,
        [
            (1, ten_token_sentence * 2),
            (2, ten_token_sentence * 2),
            (3, ten_token_sentence * 5),
        ],
    )
    pieces = pack_documents(
        docs, Vocabulary.read(PACKING_VOCABULARY), PackingRules(32, 1, sentence_penalty)
    )
    assert_rows(pieces.select("doc_id", "start", "length", "sequence_id"), expected)


def test_multi_run_packing_preserves_token_stream_regardless_of_partitioning(spark):
    rows = [(i, generate_prose(random.Random(i), 5 * i)) for i in range(60)]
    vocabulary = Vocabulary.read(PACKING_VOCABULARY)
    rules = PackingRules(100, end_id=1)
    pieces = pack_documents(
        make_dataframe(spark, rows), vocabulary, rules, run_bytes=12_000
    )
    repartitioned_pieces = pack_documents(
        make_dataframe(spark, rows[::-1]).repartition(3),
        vocabulary,
        rules,
        run_bytes=12_000,
    )
    assert_rows(repartitioned_pieces, collect_sorted_rows(pieces))

    sequences = sorted(assemble_sequences(pieces, 100, pad_id=50256).collect())
    assert len({sequence.sequence_id >> 32 for sequence in sequences}) > 2
    token_stream = [
        token
        for sequence in sequences
        for token in unpack_token_ids(sequence.token_ids)[: sequence.n_tokens]
    ]
    assert token_stream == [
        token
        for _, text in rows
        for token in [*library_encoder(PACKING_VOCABULARY)(text), 1]
    ]
    for _, n_tokens, packed in sequences:
        assert unpack_token_ids(packed)[n_tokens:] == [50256] * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )


def test_heavily_duplicated_rows_are_distributed_across_runs(spark):
    docs = make_dataframe(spark, [(7, "the same words")] * 3_000)
    pieces = pack_documents(
        docs,
        Vocabulary.read(PACKING_VOCABULARY),
        PackingRules(64, end_id=1),
        run_bytes=8_000,
    )
    pieces_per_run = Counter(piece.sequence_id >> 32 for piece in pieces.collect())
    assert pieces_per_run.total() == 3_000 and max(pieces_per_run.values()) < 1_000
