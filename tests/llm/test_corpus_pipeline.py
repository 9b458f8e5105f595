"""Tests for the corpus pipeline, with targeted cases for each stage. All texts and email addresses are synthetic."""

import random

import corpus_pipeline
from hoplake.scratch import stage
from hoplake.sources.inputs import load
from tests.llm.corpus import generate_prose, generate_words, write_corpus


def test_each_stage_handles_its_target_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = {doc_id: generate_prose(rng, 400) for doc_id in range(40)}
    benchmark_text = generate_prose(rng, 30)
    texts |= {
        50: "too short",
        51: " | ".join(generate_words(rng, 300)),
        52: "spam and eggs " * 100,
        60: texts[0],
        61: texts[1].upper().replace(" ", "  "),
        70: f"{generate_prose(rng, 200)} {benchmark_text} {generate_prose(rng, 200)}",
        80: f"{generate_prose(rng, 200)} ana@mail.example",
    }
    documents = [
        (doc_id, text, "north", "web", len(text)) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1) for doc_id in range(20)]
    data_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(0, benchmark_text)]
    )

    docs_df, expected_ids = load(spark, data_dir, "documents"), set(texts)
    schema = docs_df.dtypes
    for (_, apply_stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [{50, 51, 52}, {60, 61}, {70}, set()]
    ):
        docs_df, expected_ids = (
            stage(apply_stage(spark, docs_df, data_dir)),
            expected_ids - dropped_ids,
        )
        assert docs_df.dtypes == schema
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(expected_ids)

    texts[80] = texts[80].replace("ana@mail.example", "<EMAIL>")
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(texts[row.doc_id]))
        for row in docs_df.collect()
    )
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    } == expected_ids


def test_each_stage_handles_edge_case_rows(spark, awkward_corpus):
    docs_df = load(spark, awkward_corpus, "documents")
    results = [
        apply_stage(spark, docs_df, awkward_corpus).collect()
        for _, apply_stage in corpus_pipeline.PIPELINE_STAGES
    ]
    filtered, deduplicated, decontaminated, masked, chunks = results
    assert sorted(row.doc_id for row in filtered) == [15, 100, 100, 101]
    assert (len(deduplicated), len(decontaminated), len(masked)) == (
        docs_df.count() - 6,
        docs_df.count() - 2,
        docs_df.count(),
    )
    assert sum(chunk.start == 0 for chunk in chunks) == docs_df.count()


def test_full_pipeline_handles_edge_case_and_empty_tables(
    spark, awkward_corpus, empty_corpus
):
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, awkward_corpus).collect()
    } == {15, 100}
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
