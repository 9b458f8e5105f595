"""Tests that approximate, sampling and nondeterministic queries stay within their documented bounds."""

import calendar
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from hoplake.operators.sampling import stratified_sample
from hoplake.plain_sql import render_sql
from hoplake.plans.queries import (
    dedup_any_per_id,
    spread_bronze_landing,
    spread_partition_dates,
)
from hoplake.quality.queries import approx_frequent_values, stratified_review_sample
from hoplake.reports.queries import approx_distinct_listings, approx_landing_delay
from hoplake.sources.inputs import load
from tests.support import assert_rows, open_tables, collect_sorted_rows


@pytest.fixture
def sightings(spark, data_dir):
    return load(spark, data_dir, "listing_sightings").collect()


def test_dedup_keeps_one_unmodified_input_row_per_id(spark, data_dir, sightings):
    deduped_df = dedup_any_per_id(spark, data_dir)
    assert_rows(
        deduped_df.select("id", "copies"), Counter(row.id for row in sightings).items()
    )
    input_rows = {
        tuple(row[name] for name in deduped_df.columns[:-1]) for row in sightings
    }
    assert set(collect_sorted_rows(deduped_df.drop("copies"))) <= input_rows


def test_synthetic_dates_are_uniform_and_depend_only_on_id_and_seed(
    spark, sample_dir, odd_dir
):
    dated_rows = collect_sorted_rows(spread_partition_dates(spark, sample_dir))
    assert (
        len(dated_rows)
        == load(spark, sample_dir, "listing_sightings")
        .select("sighting_id")
        .distinct()
        .count()
    )
    assert all(
        day.isoformat() == "-".join(partition_values)
        for _, day, *partition_values in dated_rows
    )
    monthly_counts = Counter((row[1].year, row[1].month) for row in dated_rows)
    assert set(monthly_counts) == {
        (year, month) for year in (2023, 2024, 2025) for month in range(1, 13)
    }
    for month, actual in monthly_counts.items():
        expected = len(dated_rows) * calendar.monthrange(*month)[1] / 1096
        assert abs(actual - expected) <= 6 + 6 * math.sqrt(expected)

    assert set(collect_sorted_rows(spread_partition_dates(spark, odd_dir))) <= set(
        dated_rows
    )
    assert not set(
        collect_sorted_rows(spread_partition_dates(spark, odd_dir, seed=1))
    ) <= set(dated_rows)


def test_spread_bronze_landing_distributes_all_records_uniformly_across_months(
    spark, sample_dir
):
    monthly_stats = spread_bronze_landing(spark, sample_dir).collect()
    record_count = len(open_tables(sample_dir).sql(render_sql("fetched_records")))
    assert sum(month.line_count for month in monthly_stats) == record_count
    assert len(monthly_stats) == 36 and {month.year for month in monthly_stats} == {
        "2023",
        "2024",
        "2025",
    }
    for year, month, partition_count, line_count in monthly_stats:
        days = calendar.monthrange(int(year), int(month))[1]
        expected_empty_days = days * math.exp(-record_count / 1096)
        assert days - partition_count <= expected_empty_days + 5 * math.sqrt(
            expected_empty_days
        )
        assert abs(line_count - record_count * days / 1096) <= 5 * math.sqrt(
            record_count * days / 1096
        )


def test_approx_frequent_values_finds_all_heavy_hitters_within_error_bounds(
    spark, data_dir, sightings
):
    columns = ["id", "country", "state_province", "city", "phone"]
    exact_counts = Counter((name, row[name]) for row in sightings for name in columns)
    row_count = len(sightings)
    approx_counts = {
        (name, value): count
        for name, value, count in approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * row_count
    } <= set(approx_counts)
    for value, estimate in approx_counts.items():
        assert exact_counts[value] >= 0.005 * row_count
        assert abs(estimate - exact_counts[value]) <= max(1, 0.0025 * row_count)


def test_delay_quantiles_are_within_rank_error_bounds(spark, data_dir, sightings):
    delays_by_date = defaultdict(list)
    for row in sightings:
        delays_by_date[row.fetched_at.date()].append(
            (row.landed_at - row.fetched_at) // timedelta(milliseconds=1)
        )
    actual = approx_landing_delay(spark, data_dir).collect()
    assert sorted(row.fetch_date for row in actual) == sorted(delays_by_date)
    for day, row_count, *quantiles, max_delay in actual:
        sorted_delays = sorted(delays_by_date[day])
        assert (row_count, max_delay, quantiles) == (
            len(sorted_delays),
            sorted_delays[-1],
            sorted(quantiles),
        )
        for prob, value in zip([0.5, 0.95, 0.99], quantiles):
            errors = [
                abs(rank - prob * row_count)
                for rank, delay in enumerate(sorted_delays, 1)
                if delay == value
            ]
            assert min(errors) <= 1 + 0.005 * row_count


def test_distinct_listing_counts_are_within_five_percent(spark, data_dir):
    exact_result = open_tables(data_dir).sql(f"""
        SELECT country, date_trunc('week', fetched_at)::DATE AS week, count(*), count(DISTINCT id)
        FROM ({render_sql("cleaned", "listing_sightings")})
        WHERE id IS NOT NULL
        GROUP BY country, ROLLUP (week)
        """)
    exact_counts = {row[:3]: row[3] for row in exact_result.fetchall()}
    approx_df = approx_distinct_listings(spark, data_dir)
    assert_rows(approx_df.drop("approx_listings"), exact_counts)
    for row in collect_sorted_rows(approx_df):
        assert row[3] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def test_review_sample_has_expected_size_and_weight_per_stratum(spark, data_dir):
    strata = defaultdict(set)
    for row in load(spark, data_dir, "silver_snapshot").collect():
        strata[row.country, row.brewery_type].add((row.id, row.name))
    sample = stratified_review_sample(spark, data_dir).collect()
    for stratum, members in strata.items():
        sampled_rows, sample_size = [row for row in sample if row[:2] == stratum], min(
            20, len(members)
        )
        assert sorted(row.pick_no for row in sampled_rows) == list(
            range(1, sample_size + 1)
        )
        assert (
            len({(row.id, row.name) for row in sampled_rows} & members) == sample_size
        )
        assert {(row.stratum_size, row.weight) for row in sampled_rows} == {
            (len(members), len(members) / sample_size)
        }


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    def collect_sample(df, seed):
        return collect_sorted_rows(
            stratified_sample(
                df.selectExpr("id", "id < 50 AS low"), ["low"], "id", 5, seed
            )
        )

    assert (
        collect_sample(spark.range(100), 1)
        == collect_sample(spark.range(99, -1, -1, 3), 1)
        != collect_sample(spark.range(100), 2)
    )
