"""Query entry points that run the matching jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.listings import LISTINGS, get_latest_listings
from hoplake.matching.businesses import group_listings_by_business
from hoplake.matching.names import find_similar_name_pairs
from hoplake.matching.premises import count_premises, match_premises, merge_premises
from hoplake.matching.spelling import (
    resolve_canonical_cities,
    count_city_spellings,
    repair_cities,
)
from hoplake.operators.joins import salted_join
from hoplake.scratch import stage
from hoplake.sources.inputs import load


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates with different IDs: listings in the same city with names at most two edits apart."""
    return find_similar_name_pairs(load(spark, data_dir, "silver_snapshot"))


def linked_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to a business based on shared phone numbers and websites."""
    return group_listings_by_business(load(spark, data_dir, "silver_snapshot"))


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every city spelling in the sightings to its canonical spelling."""
    return resolve_canonical_cities(
        count_city_spellings(load(spark, data_dir, "listing_sightings"))
    )


def gold_with_repaired_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold counts from the sightings, counting misspelt cities under their canonical spelling."""
    listings = get_latest_listings(load(spark, data_dir, "listing_sightings")).select(
        "id", *LISTINGS.dimensions
    )
    return LISTINGS.summarise(
        repair_cities(stage(listings), city_spelling_repair(spark, data_dir))
    )


def learned_listing_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to its merged premises record. ``is_counted`` flags one row per premises."""
    matched = match_premises(load(spark, data_dir, "silver_snapshot"))
    matched = stage(
        matched.select("id", "name", "address_1", "premises_id", *LISTINGS.dimensions)
    )
    merged = salted_join(
        matched.drop(*LISTINGS.dimensions),
        merge_premises(matched),
        ["premises_id"],
        ["id"],
    )
    return merged.withColumn("is_counted", merged["id"] == merged["premises_id"])


def gold_distinct_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold counts deduplicated by premises, alongside the original listing counts."""
    return count_premises(
        merge_premises(match_premises(load(spark, data_dir, "silver_snapshot")))
    )
