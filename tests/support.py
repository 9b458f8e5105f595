"""Shared test helpers."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(table_path.stem)
    return connection


def collect_sorted_rows(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(frame.collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows that may contain nulls. Floats only break ties, since they may differ by rounding error."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ] + [repr(row)]

    return sorted(map(tuple, rows), key=lambda row: repr(sort_key(row)))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_rows(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(frame.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two collections contain the same rows, in any order."""
    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(
            expected_row
        ), f"found {actual_row}, expected {expected_row}"
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra: {actual_rows[len(expected_rows) :][:3]}, missing: {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names and rows match the result of a DuckDB query."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            frame.columns == expected.columns
        ), f"found {frame.columns}, expected {expected.columns}"
        assert_rows(frame, expected.fetchall())


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Sequence,
    value_type: str = "string",
) -> list:
    """Evaluate an expression on a ``value`` column built from ``values`` and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {value_type}"
    )
    return [
        result
        for _, result in sorted(
            df.select("place", expression).collect(), key=lambda row: row[0]
        )
    ]


def get_executed_plan(frame: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def rows_scanned(frame: DataFrame) -> int:
    """Execute a DataFrame with adaptive query execution disabled and count the rows output by its scans."""
    with session_settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = frame.select("*")
        replanned_df.collect()
    scans = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def brute_force_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> list[tuple]:
    """Return each node with the minimum node and the size of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def data_files(folder: Path | str) -> set[str]:
    """Return file paths relative to ``folder``, skipping files and directories that start with ``_`` or ``.``."""
    files = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    return {
        str(file)
        for file in files
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }
