"""Expressions for partition dates and durations, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    expr,
    floor,
    hour,
    lit,
    lpad,
    make_date,
    make_dt_interval,
    month,
    to_date,
    trunc,
    year,
)

from hoplake.functions.logic import draw

PARTITION_COLUMNS = ("year", "month", "day")


def date_partition_columns(date_col: Column | str) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns for a date."""
    return {
        "year": lpad(year(date_col).cast("string"), 4, "0"),
        "month": lpad(month(date_col).cast("string"), 2, "0"),
        "day": lpad(F.day(date_col).cast("string"), 2, "0"),
    }


def partition_path_column(date_col: str) -> Column:
    """Return each date's partition path relative to the layer root. Nulls map to Spark's default partition."""
    values = (
        coalesce(value, lit("__HIVE_DEFAULT_PARTITION__"))
        for value in date_partition_columns(date_col).values()
    )
    return concat_ws(
        "/",
        *(
            concat(lit(f"{key}="), value)
            for key, value in zip(PARTITION_COLUMNS, values)
        ),
    )


def format_partition_path(day: date) -> str:
    """Format a date as a partition path relative to the layer root."""
    return f"year={day.year:04}/month={day.month:02}/day={day.day:02}"


def parse_partition_date() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` partition columns."""
    return make_date(*(col(key).cast("int") for key in PARTITION_COLUMNS))


def generate_synthetic_date(
    key_cols: Iterable[Column | str],
    start_year: Column | int = 2023,
    end_year: Column | int = 2025,
    seed: int = 0,
) -> Column:
    """Generate a deterministic date for an undated record, uniformly distributed over the inclusive year range."""
    if (
        isinstance(start_year, int)
        and isinstance(end_year, int)
        and start_year > end_year
    ):
        raise ValueError(f"start year {start_year} is after end year {end_year}")
    start_date, end_date = (
        make_date(*map(lit, parts))
        for parts in ((start_year, 1, 1), (end_year, 12, 31))
    )
    return date_add(
        start_date, draw(key_cols, datediff(end_date, start_date) + 1, seed)
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(20, 6)") * 1000).cast("bigint")


def to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, which, unlike that type, support Parquet filter pushdown."""
    elapsed = col(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("bigint")
