"""Queries that train and apply the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hoplake.learning.brewery_type import predict_types
from hoplake.learning.missing_state import (
    train_state_model,
    recover_listings,
    predict_states,
)
from hoplake.sources.inputs import load


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the brewery type for unlabelled listings and for the holdout set used for evaluation."""
    return predict_types(load(spark, data_dir, "silver_snapshot")).predictions


def predict_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the state for each sighting that would be dropped from silver because it has none."""
    model = train_state_model(load(spark, data_dir, "silver_snapshot"))
    return predict_states(load(spark, data_dir, "listing_sightings"), model)


def rescued_listings(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.8
) -> DataFrame:
    """Return silver rows for dropped listings whose state can be imputed with at least ``min_confidence``."""
    model = train_state_model(load(spark, data_dir, "silver_snapshot"))
    return recover_listings(
        load(spark, data_dir, "listing_sightings"), model, min_confidence
    )
