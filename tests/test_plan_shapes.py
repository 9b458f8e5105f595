"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col

from hoplake.listings import LISTINGS
from hoplake.operators.sequences import sessionize
from hoplake.plans import queries as plans
from hoplake.plans.silver import listings_in_state
from hoplake.quality import queries as quality
from hoplake.reports import queries as reports
from hoplake.sources.inputs import load
from tests.support import get_executed_plan, session_settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


@pytest.mark.parametrize(
    "query",
    [
        plans.latest_clean_listings,
        plans.valid_first_listings,
        plans.request_retry_outcomes,
        quality.layer_reconciliation,
        quality.stratified_review_sample,
        reports.gold_weekly_as_of,
        reports.top_cities_per_state,
    ],
)
def test_partial_window_group_limit_reduces_hot_keys_before_shuffle(
    spark, odd_dir, query
):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_executed_plan(query(spark, odd_dir)),
    )


def test_raw_to_gold_uses_two_shuffles_and_prunes_columns(spark, odd_dir):
    plan = get_executed_plan(plans.gold_from_sightings(spark, odd_dir))
    assert plan.count("Exchange ") == 2
    assert "Python" not in plan
    assert get_scanned_columns(plan) == {
        "id",
        "name",
        "state",
        "fetched_at",
        "sighting_id",
        *LISTINGS.dimensions,
    }


def test_silver_reads_use_column_and_partition_pruning(spark, odd_dir, tmp_path):
    silver_table = LISTINGS.silver_table(spark, f"{tmp_path}/silver")
    silver_table.replace(load(spark, odd_dir, "silver_snapshot"))
    assert get_scanned_columns(
        get_executed_plan(LISTINGS.summarise(silver_table.read()))
    ) == {"city", "brewery_type"}
    lookup_plan = get_executed_plan(
        listings_in_state(silver_table, "Federated Marlands", "007")
    )
    assert re.search(r"PartitionFilters: .*= Federated Marlands.*= 007", lookup_plan)


def test_sliced_sessionization_reuses_shuffle_exchange(spark):
    df = spark.range(1_000).select((col("id") % 2).alias("key"), "id")
    sessions_df = sessionize(
        df, ["key"], ["id"], col("next.id") % 7 == 0, rows_per_slice=50
    )
    assert re.search(r"ReusedExchange .*_slice", get_executed_plan(sessions_df))
