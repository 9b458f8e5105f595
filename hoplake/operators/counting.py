"""Grouped counts and related aggregation helpers for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)


def count_by(
    df: DataFrame, dimensions: Sequence[Column | str], count_col: str
) -> DataFrame:
    """Count rows per combination of the dimensions. Nulls form their own group."""
    return df.groupBy(*dimensions).agg(count("*").alias(count_col))


def total(column: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by the smallest value.

    Unlike ``mode``, it holds one value per group in memory rather than all of them.
    """
    return F.min(
        when(isnotnull(value_col), struct((-col(count_col)).alias("rank"), value_col))
    )[value_col]


def fill_missing_dates(daily_counts: DataFrame, date_col: str) -> DataFrame:
    """Add a row of zero counts for each missing date between the first and last dates."""
    calendar = daily_counts.agg(
        sequence(F.min(date_col), F.max(date_col)).alias("days")
    ).select(explode("days").alias(date_col))
    return calendar.join(daily_counts, date_col, "left").fillna(0)
