"""Report queries over a data directory. Any output tables are written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.listings import LISTINGS, get_latest_listings
from hoplake.reports import distribution, fetching, history
from hoplake.scratch import create_scratch_folder
from hoplake.sources.inputs import load
from hoplake.sources.parquet_table import write_table

# Distribution


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing totals overall and by country, state, city and type, with share of parent."""
    return distribution.rollup_counts(
        LISTINGS.summarise(load(spark, data_dir, "silver_snapshot"))
    )


def type_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's brewery type distribution with that of its country."""
    return distribution.compute_type_shares(load(spark, data_dir, "silver_snapshot"))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cities with the most listings in each state."""
    return distribution.get_top_cities(load(spark, data_dir, "silver_snapshot"))


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings with a website, phone and coordinates at four aggregation levels."""
    return distribution.coverage(load(spark, data_dir, "silver_snapshot"))


def website_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains and shared platforms: website hosts with listings in at least two cities."""
    return distribution.find_shared_hosts(load(spark, data_dir, "silver_snapshot"))


# History


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 table of listing versions and their validity intervals."""
    versions = history.build_version_history(load(spark, data_dir, "listing_sightings"))
    return write_table(
        versions, f"{create_scratch_folder(spark, 'history')}/versions"
    ).read()


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings, closures and other brewery type changes per country and week."""
    return history.transitions(load(spark, data_dir, "listing_sightings"))


def gold_weekly_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per state and type as of the end of each past week."""
    return history.compute_weekly_counts(load(spark, data_dir, "listing_sightings"))


def merged_best_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's golden record, filling nulls in the latest sighting from earlier ones."""
    return history.build_golden_records(load(spark, data_dir, "listing_sightings"))


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates between the silver snapshot and a rebuild from the sightings."""
    rebuilt = get_latest_listings(load(spark, data_dir, "listing_sightings"))
    return history.build_change_feed(load(spark, data_dir, "silver_snapshot"), rebuilt)


# Fetching


def api_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily API error counts and response times, for tuning the request rate and timeout."""
    return fetching.summarise_daily_health(load(spark, data_dir, "api_attempts"))


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ingestion latency, for deciding how long a refresh should wait for late data."""
    return fetching.estimate_landing_delays(load(spark, data_dir, "listing_sightings"))


def id_discovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and cumulative listing counts per day, to assess whether more random requests are worthwhile."""
    return fetching.compute_discovery_curve(load(spark, data_dir, "listing_sightings"))


def source_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the source API's total listings per country and the fraction discovered so far."""
    return fetching.estimate_source_size(load(spark, data_dir, "listing_sightings"))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings per country, weekly and overall, from stored daily HyperLogLog sketches."""
    sightings = load(spark, data_dir, "listing_sightings")
    path = f"{create_scratch_folder(spark, 'ids')}/daily"
    return fetching.estimate_distinct_listings(
        fetching.store_daily_sketches(sightings, path).read()
    )
