"""Queries that run each operator with its production settings on the ``documents`` table of a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2, size

from hoplake.llm import pii, secret_scan
from hoplake.llm.decontamination import find_leaks
from hoplake.llm.language_id import train_language_classifier
from hoplake.llm.lm_scoring import train_language_model
from hoplake.llm.packing import PackingRules, pack_documents
from hoplake.llm.quality import QualityModel, fit_quality_model
from hoplake.llm.selection import filter_by_ids, in_fold
from hoplake.llm.simhash import find_near_duplicate_groups
from hoplake.llm.spans import listed, filter_spans_by_kind
from hoplake.llm.token_counts import count_tokens
from hoplake.llm.toxicity import train_toxicity_model
from hoplake.llm.vocabulary import Vocabulary
from hoplake.sources.inputs import load

COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_RULES = PackingRules(length=2048, end_id=1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. One fifth of the labels are held out for evaluation."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated (document, benchmark item) pairs with the passage's position and edit distance."""
    return find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out for evaluation."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    classifier = train_language_classifier(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.predict().alias("best")
    )
    return predictions.select(
        "doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        load(spark, data_dir, "documents"), Vocabulary.read(COUNTING_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, similarity to the trusted corpus, and filter result."""
    docs = load(spark, data_dir, "documents")
    model = fit_quality_model_from_labels(docs, load(spark, data_dir, "labels"))
    fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )
    assessed = docs.select("doc_id", model.assess().alias("quality"))
    return assessed.select("doc_id", *(f"quality.{name}" for name in fields))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the pattern-based kinds."""
    return _build_span_report(
        load(spark, data_dir, "documents"), pii.find_pii_spans(), pii.PATTERN_KINDS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and full models. One seventh are held out."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs).select(*columns)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the pattern-based kinds."""
    scanner = secret_scan.SecretScanner(Vocabulary.read(SECRET_VOCABULARY))
    return _build_span_report(
        load(spark, data_dir, "documents"), scanner.spans(), secret_scan.PATTERN_KINDS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    return pack_with_checksums(load(spark, data_dir, "documents")).drop("token_ids")


def fit_quality_model_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model using documents labelled ``quality`` 1 as the trusted corpus and all documents as the raw corpus."""
    return fit_quality_model(
        filter_by_ids(docs, labels.filter(col("quality") == 1)), docs
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents using the production rules and add the CRC-32 of each chunk's token ids."""
    chunks = pack_documents(docs, Vocabulary.read(PACKING_VOCABULARY), PACKING_RULES)
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _build_span_report(
    docs: DataFrame, spans: Column, counted_kinds: Sequence[str]
) -> DataFrame:
    counts = (
        size(filter_spans_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")
        for kind in counted_kinds
    )
    digest = sha2(listed(filter_spans_by_kind("spans", *counted_kinds)), 256).alias(
        "base_sha256"
    )
    return docs.select("doc_id", spans.alias("spans")).select(
        "doc_id", *counts, digest, listed("spans").alias("spans")
    )
