"""From raw documents to packed training sequences.

Cheap, selective stages run first to reduce the input to later stages. Text is modified only after the
stages that compare it. Each stage takes the Spark session, the output of the previous stage, and the
data directory containing ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns, regardless of their names, and all stages support empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from hoplake.llm.decontamination import drop_leaks
from hoplake.llm.pii import redact_pii
from hoplake.llm.queries import pack_with_checksums, fit_quality_model_from_labels
from hoplake.llm.simhash import drop_near_duplicates
from hoplake.scratch import stage
from hoplake.session import cluster_session
from hoplake.sources.inputs import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike the trusted set. Duplicate rows get the same result."""
    model = fit_quality_model_from_labels(docs, load(spark, sf_dir, "labels"))
    return docs.filter(model.assess()["kept"])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the lowest id per near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Rows with null or empty text are kept."""
    return drop_leaks(docs, load(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present. All rows are kept, and null text stays null."""
    redacted_df = docs.withColumn("text", redact_pii())
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and sequence positions. Null text yields only an EOS token."""
    return pack_with_checksums(docs)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage."""
    docs = load(spark, sf_dir, "documents")
    for _, apply_stage in PIPELINE_STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(cluster_session("hoplake corpus"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
