"""Predict the state for records that have a country but no state.

A record's features (``clue``) are its city, its postal code and prefixes, its grid cells at several
resolutions, and its country. Each feature votes for the state it occurs with most often in silver,
weighted by how frequently and how exclusively it occurs in that state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    left,
    lit,
    log1p,
    struct,
    trim,
    upper,
    when,
)

from hoplake.functions.sphere import has_valid_location
from hoplake.functions.text import normalise_place_name
from hoplake.listings import (
    LISTINGS,
    RECENCY_COLUMNS,
    SILVER_COLUMNS,
    required_field_checks,
)
from hoplake.operators.counting import count_by, most_frequent
from hoplake.operators.dedup import keep_greatest
from hoplake.operators.joins import salted_join
from hoplake.scratch import stage

# Postal code prefix lengths, from the coarsest area to the finest.
POSTAL_PREFIX_LENGTHS = (2, 3, 5)
CELL_DEGREES = (0.25, 1, 4)


def _extract_features() -> Column:
    def build_cell_key(degrees: float) -> Column:
        lat_index, lon_index = (
            floor(col(name) / degrees) for name in ("latitude", "longitude")
        )
        return when(has_valid_location(), concat_ws("/", lat_index, lon_index))

    # A postal code with no digits is a placeholder such as N/A.
    postal_code = when(col("postal_code").rlike("[0-9]"), upper(trim("postal_code")))
    features = {
        "country": lit(""),
        "city": col("city"),
        "code": postal_code,
        **{
            f"area {length}": left(postal_code, lit(length))
            for length in POSTAL_PREFIX_LENGTHS
        },
        **{f"cell {degrees}": build_cell_key(degrees) for degrees in CELL_DEGREES},
    }
    return array_compact(
        array(*(concat(lit(f"{kind}: "), value) for kind, value in features.items()))
    )


def train_state_model(listings: DataFrame) -> DataFrame:
    """Compute the most frequent ``state`` and its ``reliability`` (always below 1) per country and feature."""
    counts_df = count_by(
        listings.withColumn("clue", explode(_extract_features())),
        ["country", "clue", "state_province"],
        "times",
    )
    return counts_df.groupBy("country", "clue").agg(
        most_frequent("state_province", "times").alias("state"),
        (F.max("times") / (F.sum("times") + 1)).alias("reliability"),
    )


def predict_states(sightings: DataFrame, model: DataFrame) -> DataFrame:
    """Return a ``predicted_state`` for each distinct sighting that has no state and whose country is in the model.

    ``confidence`` is the predicted state's highest feature reliability multiplied by its share of the votes.
    """
    key_cols = ["sighting_id", "id", "country"]
    is_present = required_field_checks()
    missing_state_df = sightings.filter(
        is_present["country"] & ~is_present["state_province"]
    )
    missing_state_df = missing_state_df.withColumns(
        {name: normalise_place_name(name) for name in ("country", "city")}
    )
    missing_state_df = stage(
        missing_state_df.select(
            *key_cols, _extract_features().alias("clues")
        ).distinct()
    )
    features_df = missing_state_df.select(*key_cols, explode("clues").alias("clue"))

    # Use integer vote weights so that their sum does not depend on the order of addition.
    vote_weight = ceil(-1000 * log1p(-col("reliability")))
    scores_df = (
        salted_join(features_df, model, ["country", "clue"], ["sighting_id"])
        .groupBy(*key_cols, "state")
        .agg(
            F.sum(vote_weight).alias("votes"), F.max("reliability").alias("reliability")
        )
    )
    top_candidate = F.max(struct("votes", "reliability", "state"))
    return scores_df.groupBy(*key_cols).agg(
        top_candidate.state.alias("predicted_state"),
        (top_candidate.reliability * top_candidate.votes / F.sum("votes")).alias(
            "confidence"
        ),
    )


def recover_listings(
    sightings: DataFrame, model: DataFrame, min_confidence: float
) -> DataFrame:
    """Build silver rows for listings whose latest sighting lacks only a state that can be confidently imputed."""
    latest_df = keep_greatest(sightings, LISTINGS.key, RECENCY_COLUMNS)
    missing_state_df = stage(
        latest_df.filter(~required_field_checks()["state_province"])
    )
    confident_df = predict_states(missing_state_df, model).filter(
        col("confidence") >= min_confidence
    )
    states_df = confident_df.select(
        "sighting_id", col("predicted_state").alias("state_province"), "confidence"
    )
    imputed_df = missing_state_df.drop("state_province").join(states_df, "sighting_id")
    return LISTINGS.clean_valid(imputed_df).select(*SILVER_COLUMNS, "confidence")
