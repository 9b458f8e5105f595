"""Resolve misspelt city names to their canonical spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
)

from hoplake.listings import CITY_KEY, LISTINGS, STATE_KEY
from hoplake.operators.edit_distance import find_similar_text_pairs
from hoplake.operators.joins import salted_join
from hoplake.scratch import stage, stage_with_metrics


def count_city_spellings(sightings: DataFrame) -> DataFrame:
    """Count distinct valid ``sightings`` for each cleaned city spelling in each state."""
    sightings_with_city = LISTINGS.clean_valid(sightings).filter(isnotnull("city"))
    return sightings_with_city.groupBy(*CITY_KEY).agg(
        count_distinct("sighting_id").alias("sightings")
    )


def resolve_canonical_cities(spellings: DataFrame) -> DataFrame:
    """Add each spelling's ``canonical_city`` and the number of ``hops`` needed to reach it.

    Each spelling points to the most frequent spelling in its state that is one edit away and has
    strictly more sightings. The root of each pointer chain is the canonical spelling.
    """
    spellings = stage(spellings)
    pairs = find_similar_text_pairs(spellings, STATE_KEY, "city", max_edits=1)
    for side in ("a", "b"):
        pairs = pairs.join(
            spellings.toDF(*STATE_KEY, f"text_{side}", f"sightings_{side}"),
            [*STATE_KEY, f"text_{side}"],
        )
    ranked_a, ranked_b = (
        struct(
            (-col(f"sightings_{side}")).alias("rank"), col(f"text_{side}").alias("city")
        )
        for side in "ab"
    )
    pointers = (
        pairs.filter(col("sightings_a") != col("sightings_b"))
        .groupBy(*STATE_KEY, greatest(ranked_a, ranked_b).city.alias("city"))
        .agg(
            F.min(least(ranked_a, ranked_b)).city.alias("canonical_city"),
            lit(1).alias("hops"),
        )
    )
    defaults = {
        "canonical_city": coalesce("canonical_city", "city"),
        "hops": coalesce("hops", lit(0)),
    }
    return spellings.join(
        _resolve_pointer_chains(pointers), list(CITY_KEY), "left"
    ).withColumns(defaults)


def _resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each pointer to its root by pointer jumping, which doubles the distance covered in each iteration."""
    pointers = stage(pointers)
    while True:
        next_pointers = pointers.toDF(
            *STATE_KEY, "canonical_city", "further_city", "further_hops"
        )
        joined = salted_join(
            pointers, next_pointers, [*STATE_KEY, "canonical_city"], ["city"], "left"
        )
        joined, metrics = stage_with_metrics(joined, further=count("further_city"))
        if not metrics["further"]:
            return pointers
        pointers = joined.select(
            *CITY_KEY,
            coalesce("further_city", "canonical_city").alias("canonical_city"),
            (col("hops") + coalesce("further_hops", lit(0))).alias("hops"),
        )


def repair_cities(listings: DataFrame, canonical_cities: DataFrame) -> DataFrame:
    """Replace each city in a materialised listings table with its canonical spelling, where one is known."""
    corrections = canonical_cities.filter(col("hops") > 0).select(
        *CITY_KEY, "canonical_city"
    )
    joined = salted_join(listings, corrections, CITY_KEY, ["id"], "left")
    return joined.withColumn("city", coalesce("canonical_city", "city")).select(
        *listings.columns
    )
