"""Row-level cleaning transformations to chain with ``DataFrame.transform``. None of them causes a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lower
from pyspark.sql.types import StringType

from hoplake.functions import text
from hoplake.functions.logic import all_not_null


def string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def lower_case(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lower-case the columns without trimming them."""
    return rows.withColumns({name: lower(name) for name in columns})


def title_case(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from the columns and capitalise each space-separated word."""
    return rows.withColumns({name: text.title_case(name) for name in columns})


def flag_present(rows: DataFrame, flags: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a boolean column per flag, true where all of the flag's columns are non-null."""
    return rows.withColumns(
        {flag: all_not_null(columns) for flag, columns in flags.items()}
    )


def fill_from(rows: DataFrame, fallbacks: Mapping[str, str]) -> DataFrame:
    """Fill nulls in each column from its fallback column. Empty strings are left unchanged."""
    return rows.withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )


def keep_digits(rows: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Extract the ASCII digits of each source column into its output column."""
    return rows.withColumns(
        {name: text.ascii_digits(source) for name, source in outputs.items()}
    )


def empty_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Other types are left unchanged."""
    return rows.withColumns(
        {name: text.null_if_empty(name) for name in string_columns(rows)}
    )


def blank_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty or space-only values with null in every string column."""
    return rows.withColumns(
        {name: text.null_if_blank(col(name)) for name in string_columns(rows)}
    )


def drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.filter(all_not_null(columns))
