"""Tests for the quality rules: metrics are checked against SQL, and scores against unhashed n-grams."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from hoplake.llm.quality import QualityRules, fit_quality_model
from hoplake.llm.queries import fit_quality_model_from_labels, quality_verdicts
from hoplake.llm.selection import filter_by_ids, deduplicate_texts, in_fold
from hoplake.plain_sql import render_sql
from hoplake.sources.inputs import load
from tests.llm.corpus import make_dataframe, generate_prose, generate_words
from tests.support import (
    assert_matches_sql,
    assert_rows,
    evaluate_expression,
    get_executed_plan,
)


def test_text_metrics_match_sql(spark, corpus_dir):
    verdicts = quality_verdicts(spark, corpus_dir).filter("NOT (kept AND base_failed)")
    assert_matches_sql(
        verdicts.drop("kept", "score"), render_sql("text_measures"), corpus_dir
    )


def test_score_is_mean_ngram_log_ratio(spark):
    def extract_ngrams(*texts):
        return [
            ngram
            for words in map(str.split, texts)
            for ngram in [*words, *zip(words, [*words[1:], None])]
        ]

    trusted = ["a b a b c"]
    raw = ["a b a b c", "x y x y x a"]
    texts = ["a b", "x y x", "new"]
    trusted_counts = Counter(extract_ngrams(*trusted))
    raw_counts = Counter(extract_ngrams(*raw))
    scale = trusted_counts.total() / raw_counts.total()
    ratios = [
        [
            (trusted_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1)
            for ngram in extract_ngrams(text)
        ]
        for text in texts
    ]

    model = fit_quality_model(
        make_dataframe(spark, enumerate(trusted)),
        make_dataframe(spark, enumerate(raw)),
        4096,
        prior_count=1,
    )
    scores = evaluate_expression(spark, model.assess("value")["score"], texts)
    assert scores == pytest.approx(
        [sum(map(math.log, doc_ratios)) / len(doc_ratios) for doc_ratios in ratios],
        abs=1e-3,
    )
    boundary_rules = QualityRules(min_words=1, min_score=0.0)
    assert evaluate_expression(
        spark, model.assess("value", boundary_rules)["kept"], texts
    ) == [True, False, True]


def test_verdicts_match_held_out_labels_without_python_udf_or_shuffle(
    spark, sample_dir
):
    docs, labels = (load(spark, sample_dir, name) for name in ("documents", "labels"))
    model = fit_quality_model_from_labels(docs, labels.filter(~in_fold(4, 0)))
    verdicts = docs.select("doc_id", model.assess().alias("verdict"))
    held_out = verdicts.join(labels.filter(in_fold(4, 0)), "doc_id").collect()
    eligible_rows = [row for row in held_out if row.verdict.n_words >= 50]
    assert all(row.verdict.kept for row in eligible_rows if row.quality)
    low_quality_kept = [row.verdict.kept for row in eligible_rows if not row.quality]
    assert sum(low_quality_kept) <= 0.25 * len(low_quality_kept) > 0
    assert not any(
        node in get_executed_plan(verdicts) for node in ("Python", "Exchange")
    )


@pytest.mark.parametrize("n_trusted", [0, 20])
def test_keeps_all_documents_in_clean_corpus(spark, n_trusted):
    docs = make_dataframe(
        spark, [(i, generate_prose(random.Random(i), 200)) for i in range(100)]
    )
    model = fit_quality_model(docs.filter(col("doc_id") < n_trusted), docs)
    assert docs.filter(model.assess()["kept"]).count() == 100


def mixed_texts():
    """Return 60 clean texts followed by 6 synthetically corrupted ones, with symbols appended to most words."""
    rng = random.Random(0)
    corrupted_texts = [
        " ".join(
            word + "$$$" * (rng.random() < 0.9) for word in generate_words(rng, 400)
        )
        for _ in range(6)
    ]
    return [generate_prose(rng, 400) for _ in range(60)] + corrupted_texts


@pytest.mark.parametrize("copied", [0, 50, 60], ids=["trusted", "unlabelled", "junk"])
def test_heavily_duplicated_document_does_not_change_verdicts(spark, copied):
    rows = list(enumerate(mixed_texts()))
    baseline_df = make_dataframe(spark, rows)
    skewed_df = make_dataframe(spark, rows + [rows[copied]] * (len(rows) // 2))
    model, skewed_model = (
        fit_quality_model(docs.filter("doc_id < 40"), docs, 1 << 14)
        for docs in (baseline_df, skewed_df)
    )
    assert {
        row.doc_id for row in skewed_df.filter(skewed_model.assess()["kept"]).collect()
    } == set(range(60))
    assert skewed_model == model


def test_threshold_rises_with_scores_when_near_duplicates_skew_raw_corpus(spark):
    # The spam is synthetic.
    docs = make_dataframe(
        spark, enumerate(mixed_texts() + [f"{'buy now ' * 200}{i}" for i in range(33)])
    )
    model = fit_quality_model(docs.filter("doc_id < 40"), docs)
    assert {row.doc_id for row in docs.filter(model.assess()["kept"]).collect()} == set(
        range(60)
    )
    assert model.min_score > -0.1


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_deduplicate_texts_with_and_without_broadcast(spark, max_broadcast):
    docs = make_dataframe(spark, enumerate(["a", "a", "A", "", None, None]))
    assert_rows(
        deduplicate_texts(docs, max_broadcast), [("a",), ("A",), ("",), (None,)]
    )


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_filter_by_ids_with_and_without_broadcast(spark, max_broadcast):
    docs = make_dataframe(spark, [(1,), (1,), (2,), (None,)])
    ids = make_dataframe(spark, [(1,), (1,), (3,), (None,)], "labels")
    assert_rows(filter_by_ids(docs, ids, max_broadcast).select("doc_id"), [(1,), (1,)])
