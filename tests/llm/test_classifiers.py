"""Tests for the toxicity and language classifiers, evaluated on held-out rows. The toxic examples are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from hoplake.llm.byte_cnn import ByteCnn, CnnSettings, train_cnn
from hoplake.llm.ftrl import FtrlState, FtrlSettings
from hoplake.llm.language_id import train_language_classifier
from hoplake.llm.queries import document_languages, toxicity_scores
from hoplake.llm.selection import balanced_sample, count_by_label
from hoplake.llm.toxicity import train_toxicity_model
from hoplake.sources.inputs import load
from tests.llm.corpus import (
    SYLLABLES,
    make_dataframe,
    generate_prose,
    read_documents,
    generate_words,
    write_corpus,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    evaluate_expression,
    collect_sorted_rows,
)


def test_every_row_gets_a_toxicity_score(spark, corpus_dir):
    scores_df = toxicity_scores(spark, corpus_dir).filter(
        "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5)"
    )
    assert_rows(
        scores_df.select("doc_id"),
        [(doc_id,) for doc_id, _ in read_documents(corpus_dir)],
    )


def test_language_is_undetermined_only_for_rows_without_letters(spark, corpus_dir):
    predictions_df = document_languages(spark, corpus_dir).filter(
        "score BETWEEN 0 AND 1"
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in read_documents(corpus_dir)
    ]
    assert_rows(predictions_df.select("doc_id", col("lang_pred") == "und"), expected)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    data_dir = f"{sample_dir}/../sf0.1"
    rows = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(load(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.95 * sum(row.predicted for row in rows)

    languages_df = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(load(spark, data_dir, "documents"), "doc_id")
    )
    assert (
        languages_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path_factory):
    def collect_predictions(mislabeled_ids):
        documents, labels = [], []
        for doc_id in range(90):
            language = list(SYLLABLES)[doc_id % 3]
            toxic = doc_id % 2
            text = (
                generate_prose(random.Random(doc_id), 30, language)
                + " blockhead" * toxic
            )
            documents.append(
                (doc_id, text, "false" if doc_id in mislabeled_ids else language)
            )
            labels.append((doc_id, 1, 1 - toxic if doc_id in mislabeled_ids else toxic))
        data_dir = write_corpus(
            tmp_path_factory.mktemp("labelled"), documents=documents, labels=labels
        )
        scores_df = toxicity_scores(spark, data_dir)
        languages_df = document_languages(spark, data_dir)
        return scores_df.join(languages_df, ["doc_id", "held_out"]).collect()

    baseline = collect_predictions(set())
    assert_same_rows(
        collect_predictions({row.doc_id for row in baseline if row.held_out}), baseline
    )


def test_toxicity_model_learns_skip_grams_from_bounded_sample_and_stays_sparse(spark):
    rng = random.Random(0)

    def make_text(toxic, length=40):
        pair = ["you", "turnip"] if toxic else ["turnip", "you"]
        return " ".join(
            [
                *generate_words(rng, length),
                pair[0],
                *generate_words(rng, 1),
                pair[1],
                *generate_words(rng, 5),
            ]
        )

    labels = [(doc_id, 1, int(doc_id % 10 == 0)) for doc_id in range(2_000)]
    docs_df = make_dataframe(
        spark, [(doc_id, make_text(toxic)) for doc_id, _, toxic in labels]
    )
    model = train_toxicity_model(
        docs_df,
        make_dataframe(spark, labels, "labels"),
        max_rows=500,
        max_features=80_000,
    )
    assert 0 < len(model.weights) < 500
    texts = [
        make_text(True),
        make_text(True, 3_000).upper(),
        make_text(False),
        make_text(False, 3_000),
        "",
        None,
    ]
    assert [
        score >= 0.5
        for score in evaluate_expression(spark, model.score("value"), texts)
    ] == [True, True] + [False] * 4


def test_ftrl_weight_stays_zero_until_gradients_exceed_l1_penalty():
    state = FtrlState(2, FtrlSettings(alpha=0.5, beta=1, l2=1), l1=2)
    indices = np.arange(2)
    state.learn(indices, state.weights(indices), np.array([-1.5, -3.0]))
    assert state.weights(indices) == pytest.approx([0, (3 - 2) / ((1 + 3) / 0.5 + 1)])


def test_language_prediction_uses_all_windows_of_long_text(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_prose(rng, 60, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 10)
    ]
    classifier = train_language_classifier(
        make_dataframe(spark, rows), settings=CnnSettings(steps=100)
    )
    mixed_text = f"{generate_prose(rng, 20_000, 'north')} {'0123456789 ' * 50_000}{generate_prose(rng, 40_000, 'south')}"
    predictions = evaluate_expression(
        spark,
        classifier.predict("value"),
        [mixed_text, generate_prose(rng, 3, "east"), "12 + 3", None],
    )
    assert [result.lang for result in predictions] == ["south", "east", "und", "und"]
    assert 0.6 < predictions[0].score < 0.8


def test_cnn_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 256, (5, 12), np.uint8)
    classes = np.array([0, 1, 2, 1, 0])
    trained = train_cnn(
        windows, classes, 3, CnnSettings(embedding_size=3, filters_per_width=2, steps=2)
    )
    network = ByteCnn(
        *(weights.astype(np.float64) for weights in vars(trained).values())
    )

    def compute_loss(name, delta):
        perturbed = ByteCnn(**{**vars(network), name: vars(network)[name] + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(5), classes]).mean()

    for name, gradient in vars(network.gradients(windows, classes)).items():
        delta = rng.normal(0, 1e-4, gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=0.02
        )


def test_balanced_sample_keeps_all_minority_rows_and_is_independent_of_partitioning(
    spark,
):
    df = spark.range(5_000).withColumn("label", col("id") < 20)
    sample_df = balanced_sample(df, count_by_label(df), ["id"], 100)
    assert count_by_label(sample_df) == {False: 80, True: 20}
    assert_rows(
        balanced_sample(df.repartition(3), count_by_label(df), ["id"], 100),
        collect_sorted_rows(sample_df),
    )
