"""Predict a listing's brewery type from its name tokens and which detail columns are populated.

The naive Bayes model is stored as a table with one row per co-occurring feature (``clue``) and type, and
is applied with a join. It therefore covers every type and feature in the training set, regardless of cardinality.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    exp,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    right,
    when,
)

from hoplake.functions.text import extract_words
from hoplake.operators.counting import count_by, most_frequent, total
from hoplake.operators.joins import salted_join
from hoplake.scratch import stage, stage_with_metrics

log = logging.getLogger(__name__)

# Labelled listings whose id ends in one of these suffixes are held out for evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2")

# Smoothing pseudo-count per feature, split by class prior. Dampens rare features such as proper names.
PRIOR_LISTINGS = 30

# Every listing has this feature, so its counts give the class sizes.
_BIAS_FEATURE = "is a listing"
_DETAIL_COLUMNS = ("address_1", "cleaned_phone", "website_url", "latitude")

# Log odds are stored as fixed-point integers so that their sums do not depend on the order of addition.
_FIXED_POINT_SCALE = 10**6


@dataclass(frozen=True)
class TypePredictions:
    """Predictions, with the holdout accuracy of the model and of the majority-class baseline."""

    predictions: DataFrame
    accuracy: float | None
    commonest_accuracy: float | None


def predict_types(listings: DataFrame) -> TypePredictions:
    """Fit naive Bayes on the training split and predict types for the holdout and unlabelled listings."""
    presence_features = [
        when(isnull(name), f"no {name}").otherwise(f"has {name}")
        for name in _DETAIL_COLUMNS
    ]
    features = array_union(
        extract_words("name"), array(lit(_BIAS_FEATURE), *presence_features)
    )
    features_df = listings.select(
        "id", col("brewery_type").alias("actual_type"), explode(features).alias("clue")
    )
    is_training = isnotnull("actual_type") & ~right("id", lit(1)).isin(
        *HOLDOUT_SUFFIXES
    )

    counts_df = count_by(
        features_df.filter(is_training),
        ["clue", col("actual_type").alias("type")],
        "listings",
    )
    class_size = when(col("clue") == _BIAS_FEATURE, col("listings"))
    counts_df, train_stats = stage_with_metrics(
        counts_df, size=total(class_size), commonest=most_frequent("type", "listings")
    )
    predictions, metrics = stage_with_metrics(
        _predict(
            features_df.filter(~is_training),
            _compute_log_odds(counts_df, train_stats["size"]),
        ),
        accuracy=avg((col("actual_type") == col("predicted_type")).cast("int")),
        commonest_accuracy=avg(
            (col("actual_type") == lit(train_stats["commonest"])).cast("int")
        ),
    )
    log.info(
        "Held-out accuracy %(accuracy)s, against %(commonest_accuracy)s for the commonest type",
        metrics,
    )
    return TypePredictions(predictions, **metrics)


def _compute_log_odds(counts_df: DataFrame, training_size: int) -> DataFrame:
    """Compute smoothed log odds per feature and type, relative to types never observed with that feature."""
    is_bias = col("clue") == _BIAS_FEATURE
    priors_df = counts_df.filter(is_bias).select(
        "type", (col("listings") / training_size).alias("share")
    )
    odds = when(is_bias, col("share")).otherwise(
        1 + col("listings") / (PRIOR_LISTINGS * col("share"))
    )
    joined_df = salted_join(counts_df, priors_df, ["type"], ["clue"])
    return stage(
        joined_df.select(
            "clue", "type", floor(_FIXED_POINT_SCALE * F.log(odds)).alias("log_odds")
        )
    )


def _predict(features_df: DataFrame, model: DataFrame) -> DataFrame:
    key_cols = ["id", "actual_type"]
    joined_df = salted_join(features_df, model, ["clue"], ["id"], "left")
    scores_df = joined_df.groupBy(*key_cols, "type").agg(
        F.sum("log_odds").alias("log_odds")
    )
    shifted_log_odds = col("log_odds") - F.max("log_odds").over(
        Window.partitionBy(*key_cols)
    )
    odds_df = scores_df.withColumn(
        "odds", floor(_FIXED_POINT_SCALE * exp(shifted_log_odds / _FIXED_POINT_SCALE))
    )
    return odds_df.groupBy(*key_cols).agg(
        most_frequent("type", "log_odds").alias("predicted_type"),
        (_FIXED_POINT_SCALE / F.sum("odds")).alias("confidence"),
    )
