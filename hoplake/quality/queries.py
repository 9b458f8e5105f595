"""Data quality queries over a data directory. Auxiliary tables are written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.listings import RECORD_FIELDS
from hoplake.operators.cleaning import string_columns
from hoplake.operators.profiling import find_frequent_values, profile_columns
from hoplake.operators.sampling import stratified_sample
from hoplake.quality import bronze_audit, cleaning_audit, silver_audit
from hoplake.scratch import create_scratch_folder
from hoplake.sources.inputs import load

# Bronze lines


def bronze_strict_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into typed and quarantine tables, and return the quarantined lines with reasons."""
    scratch_dir = create_scratch_folder(spark, "strict")
    lines = load(spark, data_dir, "bronze_lines")
    return bronze_audit.run_quarantine(
        lines, f"{scratch_dir}/accepted", f"{scratch_dir}/quarantine"
    ).rejected.read()


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in bronze, to detect schema drift in the source API."""
    return bronze_audit.detect_schema_drift(load(spark, data_dir, "bronze_lines"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's bronze lines by outcome: blank, missing id, superseded, incomplete or in silver."""
    return bronze_audit.reconcile_with_silver(load(spark, data_dir, "bronze_lines"))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify daily bronze volume as missing, low, high or normal against the previous seven days."""
    return bronze_audit.detect_volume_anomalies(load(spark, data_dir, "bronze_lines"))


# Raw sightings


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string field for missing values, extra whitespace, cardinality and length."""
    records = load(spark, data_dir, "listing_sightings").select(*RECORD_FIELDS)
    return profile_columns(records, string_columns(records))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys and placeholders: raw ids, places and phones that occur in at least 1% of rows."""
    columns = ["id", "country", "state_province", "city", "phone"]
    return find_frequent_values(load(spark, data_dir, "listing_sightings"), columns)


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sightings that each cleaning rule changes or rejects per day."""
    return cleaning_audit.measure_rule_impact(
        load(spark, data_dir, "listing_sightings")
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the listings that silver rejects; return missing fields and total and valid sighting counts."""
    sightings = load(spark, data_dir, "listing_sightings")
    quarantine = cleaning_audit.run_rejects(
        sightings, f"{create_scratch_folder(spark, 'rejects')}/quarantine"
    )
    return quarantine.read().select(
        "sighting_id", "id", "missing_fields", "copies", "valid_copies"
    )


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with conflicting duplicates and the fields that differ."""
    return cleaning_audit.find_conflicting_duplicates(
        load(spark, data_dir, "listing_sightings")
    )


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of raw spellings and the most frequent one for each normalised place name."""
    return cleaning_audit.summarise_place_spellings(
        load(spark, data_dir, "listing_sightings")
    )


# Silver table


def silver_quality_gate(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Run the seven pre-publish quality checks and return each one's row counts and pass/fail status."""
    listings = load(spark, data_dir, "silver_snapshot")
    failures_path = f"{create_scratch_folder(spark, 'gate')}/failures"
    return silver_audit.run_quality_gate(listings, failures_path, tolerance).checks


def postal_code_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile postal code formats per country, showing where stripping non-digits causes collisions."""
    return silver_audit.profile_postal_formats(load(spark, data_dir, "silver_snapshot"))


def stratified_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a weighted sample for manual review, with the same number of listings per country and type."""
    strata = ["country", "brewery_type"]
    sample = stratified_sample(
        load(spark, data_dir, "silver_snapshot"), strata, "id", size, seed
    )
    return sample.select(*strata, "pick_no", "id", "name", "stratum_size", "weight")
