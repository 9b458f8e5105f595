"""Tests that queries match their reference SQL exactly and that every query runs on empty tables."""

import json
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from hoplake.cli import discover_queries
from hoplake.plain_sql import STATEMENTS, render_sql
from tests.support import assert_same_rows, open_tables

# Queries whose last column is a JSON string. Whitespace and escaping may differ between engines.
JSON_QUERIES = {"build_bronze", "rest_source_records"}

# Counts of rows returned even for empty input: totals, or one row per field, check or column.
FIXED_ROW_COUNTS = {
    "contact_coverage": 1,
    "field_profile": 14,
    "gold_rollup": 1,
    "publish_catalog_tables": 24,
    "silver_quality_gate": 7,
}


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected tests' queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name, data_dir):
        result_df = discover_queries()[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for name, folder in ((case["name"], case["folder"]) for case in cases):
        futures[name, folder] = pool.submit(
            run_query, name, request.getfixturevalue(folder)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


def with_canonical_json(rows):
    def parse_exact_ratio(number_text):
        return Decimal(number_text).as_integer_ratio()

    return [
        (*row[:-1], json.dumps(json.loads(row[-1], parse_float=parse_exact_ratio)))
        for row in rows
    ]


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name in STATEMENTS]
)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(request, runs, name, folder):
    columns, actual_rows = runs[name, folder].result()
    sql_result = open_tables(request.getfixturevalue(folder)).sql(render_sql(name))
    normalise_rows = with_canonical_json if name in JSON_QUERIES else list
    assert columns == sql_result.columns
    assert_same_rows(normalise_rows(actual_rows), normalise_rows(sql_result.fetchall()))


@pytest.mark.parametrize("name", discover_queries())
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_runs_on_empty_tables(runs, name, folder):
    _, actual_rows = runs[name, folder].result()
    assert len(actual_rows) == FIXED_ROW_COUNTS.get(name, 0)
