"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "ka lo mi ne ru sa ti vo yl".split(),
    "south": "bé cho dou fi gna pu què zé".split(),
    "east": "да же зи ко лу мы но шу".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = "score label turn key row run identity fingerprint features term value total sums start length".split()

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}


def generate_words(
    rng: random.Random, num_words: int, language: str = "north"
) -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate random text of ``num_words`` words, with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        word + sep
        for word, sep in zip(generate_words(rng, num_words, language), separators)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "a\n\nb \n c\r\nd  e\n",
    "no\xa0break \xa0 thin\u2009 \u3000 wide\u2028line\x85next \x1c end",
    "ÉCOLE École école İstanbul ǅ ß ﬁ",
    "漢字かな交じり文。😀 e\u0301 \x00 \ufeff",
    "▁mark▁ ▁ <s> </s> <unk> <|endoftext|> it's  'll",
    "12345 !!! ...",
    "same line\nsame line\n \n \nsame line \na b c a b c d",
    "x" * 5_000,
    "again " * 3_000,
    generate_prose(random.Random(0), 120_000),
]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows covering nulls, boundary values, duplicates and an ID with two different texts."""
    duplicate_text = generate_prose(random.Random(1), 80)
    duplicates = [
        (100, duplicate_text),
        (100, duplicate_text),
        (101, duplicate_text),
        (100, "other words under one id"),
    ]
    id_edge_cases = [
        (None, "no id at all"),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *duplicates, *id_edge_cases]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and adding extra columns to expose name collisions."""
    schema = SCHEMAS[name]
    result = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for column_name in CLASHING_COLUMN_NAMES:
        result = result.append_column(column_name, pa.repeat("extra", len(result)))
    return result


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    """Return ``table(name, rows)`` as a DataFrame with at most two partitions."""
    return spark.createDataFrame(table(name, rows)).coalesce(2)


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_documents(data_dir: str) -> list[tuple[int | None, str | None]]:
    """Read the documents in ``data_dir`` as (ID, text) pairs."""
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
