"""Audits of the cleaning, validation and deduplication rules that transform sightings into silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    to_date,
    trim,
)

from hoplake.functions.logic import any_of, is_distinct_from, concat_matching_names
from hoplake.functions.text import normalise_place_name
from hoplake.listings import (
    CITY_KEY,
    RECENCY_COLUMNS,
    RECORD_FIELDS,
    filter_valid_ids,
    is_complete,
    normalise,
    required_field_checks,
)
from hoplake.operators.cleaning import string_columns
from hoplake.operators.counting import count_by, most_frequent
from hoplake.sources.parquet_table import ParquetTable, write_table


def measure_rule_impact(sightings: DataFrame) -> DataFrame:
    """Count the distinct sightings that each cleaning rule changes or rejects, per fetch date."""
    normalised = normalise(
        sightings.withColumns(
            {"raw": struct(*RECORD_FIELDS), "is_valid": is_complete()}
        )
    )
    raw = col("raw")
    raw_places = {name: raw[name] for name in CITY_KEY} | {
        "state_province": coalesce(raw.state_province, raw.state)
    }
    rule_conditions = {
        "type_lowered": is_distinct_from(raw.brewery_type, "brewery_type"),
        "address_filled": raw.address_1.isNull() & raw.street.isNotNull(),
        "state_filled": raw.state_province.isNull() & raw.state.isNotNull(),
        "place_rewritten": any_of(
            is_distinct_from(value, name) for name, value in raw_places.items()
        ),
        "phone_stripped": is_distinct_from(raw.phone, "cleaned_phone"),
        "postal_stripped": is_distinct_from(raw.postal_code, "cleaned_postal_code"),
        "emptied": any_of(
            col(name).eqNullSafe("") for name in string_columns(normalised)
        ),
        "rejected": ~col("is_valid"),
    }
    # Deduplicate redelivered sightings only after projecting down to the flags, to keep the shuffle small.
    flags = normalised.withColumns(
        {"fetch_date": to_date("fetched_at"), **rule_conditions}
    )
    flags = flags.select("sighting_id", "fetch_date", *rule_conditions).distinct()
    counts = [count_if(name).alias(name) for name in rule_conditions]
    return flags.groupBy("fetch_date").agg(count("*").alias("sightings"), *counts)


def find_rejected_listings(sightings: DataFrame) -> DataFrame:
    """Return the latest raw sighting of each id that silver rejects, with missing fields and sighting counts."""
    missing_fields = concat_matching_names(
        {name: ~is_present for name, is_present in required_field_checks().items()}
    )
    validation_by_id = (
        sightings.select("id", *RECENCY_COLUMNS, is_complete().alias("is_valid"))
        .distinct()
        .groupBy("id")
        .agg(
            F.max(struct(*RECENCY_COLUMNS, "is_valid")).alias("latest"),
            count("*").alias("copies"),
            count_if("is_valid").alias("valid_copies"),
        )
    )
    rejected = validation_by_id.filter(~col("latest.is_valid")).select(
        "latest.sighting_id", "copies", "valid_copies"
    )
    # Only the few incomplete records are shuffled with all their columns.
    incomplete = sightings.filter(~is_complete()).distinct()
    return incomplete.withColumn("missing_fields", missing_fields).join(
        rejected, "sighting_id"
    )


def run_rejects(sightings: DataFrame, quarantine_path: str) -> ParquetTable:
    """Overwrite the quarantine table with the records that silver rejects and their rejection reasons."""
    return write_table(find_rejected_listings(sightings), quarantine_path)


def find_conflicting_duplicates(sightings: DataFrame) -> DataFrame:
    """Return the listings whose raw duplicates have conflicting values, with the fields that differ."""

    def has_conflict(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    sightings_with_id = filter_valid_ids(sightings)
    differing_fields = concat_matching_names(
        {name: has_conflict(name) for name in RECORD_FIELDS if name != "id"}
    )
    variants = (
        sightings_with_id.select(*RECORD_FIELDS)
        .distinct()
        .groupBy("id")
        .agg(count("*").alias("variants"), differing_fields.alias("differing_fields"))
    )
    sighting_counts = sightings_with_id.groupBy("id").agg(
        count_distinct("sighting_id").alias("sightings")
    )
    return sighting_counts.join(variants.filter(col("variants") > 1), "id")


def summarise_place_spellings(sightings: DataFrame) -> DataFrame:
    """Summarise the raw spellings that map to each normalised country, state and city name."""
    places = (
        sightings.select("sighting_id", *CITY_KEY)
        .distinct()
        .unpivot([], list(CITY_KEY), "field_name", "spelling")
    )
    return (
        count_by(places, ["field_name", "spelling"], "sightings")
        .withColumn("clean_name", normalise_place_name("spelling"))
        .filter(trim("spelling") != "")
        .groupBy("field_name", "clean_name")
        .agg(
            F.sum("sightings").alias("sightings"),
            count("*").alias("spellings"),
            most_frequent("spelling", "sightings").alias("top_spelling"),
        )
    )
