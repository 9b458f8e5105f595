"""Tests that evaluate the models on held-out data."""

import pytest
from pyspark.sql.functions import col, when

from hoplake.learning.brewery_type import predict_types
from hoplake.learning.queries import (
    predict_brewery_type,
    predict_missing_state,
    rescued_listings,
)
from hoplake.plain_sql import render_sql
from hoplake.sources.inputs import load
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.tables import make_table_df, make_listing, make_sighting, write_tables


def test_predicts_type_for_all_unlabelled_and_holdout_listings(spark, data_dir):
    predictions_df = predict_brewery_type(spark, data_dir)
    expected_sql = """
        SELECT id, brewery_type AS actual_type FROM silver_snapshot
        WHERE brewery_type IS NULL OR id[-1] IN ('0', '1', '2')
    """
    valid_df = predictions_df.filter(
        "predicted_type IS NOT NULL AND confidence BETWEEN 0 AND 1"
    )
    assert_matches_sql(valid_df.select("id", "actual_type"), expected_sql, data_dir)


def test_type_model_beats_majority_baseline_without_label_leakage(spark, sample_dir):
    listings_df = load(spark, sample_dir, "silver_snapshot")
    result = predict_types(listings_df)
    holdout_rows = result.predictions.filter("actual_type IS NOT NULL").collect()
    correct_count = sum(row.actual_type == row.predicted_type for row in holdout_rows)
    assert result.accuracy == pytest.approx(correct_count / len(holdout_rows))
    assert result.accuracy >= result.commonest_accuracy + 0.1

    masked_label = when(col("id").rlike("[012]$"), "falsified").otherwise(
        col("brewery_type")
    )
    masked_result = predict_types(
        listings_df.withColumn("brewery_type", masked_label).repartition(3)
    )
    assert_rows(
        masked_result.predictions.drop("actual_type"),
        collect_sorted_rows(result.predictions.drop("actual_type")),
    )


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], (None, None)), ([make_listing("9", name=" ")], ("micro", 1.0))],
)
def test_type_model_handles_empty_or_minimal_training_set(spark, training, expected):
    listings_df = make_table_df(
        spark, "silver_snapshot", [make_listing("0", brewery_type="bar"), *training]
    )
    assert_rows(predict_types(listings_df).predictions, [("0", "bar", *expected)])


def test_type_model_handles_many_classes_and_large_vocabulary(spark):
    def make_token(number):
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    # Each of the 40,000 tokens identifies one of 100 types, and each holdout name is a single token.
    training_rows = [
        make_listing(
            f"{label} {copy_no} x",
            name=" ".join(map(make_token, range(label, 40_000, 100))),
            brewery_type=str(label),
        )
        for label in range(100)
        for copy_no in range(3)
    ]
    holdout_rows = [
        make_listing(f"{i} 0", name=make_token(i), brewery_type=str(i % 100))
        for i in range(40_000)
    ]
    assert (
        predict_types(
            make_table_df(spark, "silver_snapshot", training_rows + holdout_rows)
        ).accuracy
        == 1
    )


def test_imputes_valid_state_when_missing_and_country_is_known(spark, data_dir):
    predictions_df = predict_missing_state(spark, data_dir).withColumnRenamed(
        "predicted_state", "state_province"
    )
    known_state_df = predictions_df.join(
        load(spark, data_dir, "silver_snapshot"),
        ["country", "state_province"],
        "left_semi",
    )
    expected_sql = f"""
        SELECT DISTINCT sighting_id, raw.id, clean.country
        FROM ({render_sql("cleaned_sightings")}) AS clean JOIN listing_sightings AS raw USING (sighting_id)
        WHERE clean.state_province IS NULL AND clean.country IN (SELECT country FROM silver_snapshot)
    """
    assert known_state_df.count() == predictions_df.count()
    valid_df = known_state_df.filter("confidence BETWEEN 0 AND 1")
    assert_matches_sql(
        valid_df.select("sighting_id", "id", "country"), expected_sql, data_dir
    )


def test_predicted_states_mostly_match_silver_snapshot(spark, sample_dir):
    postal_codes_df = (
        load(spark, sample_dir, "listing_sightings")
        .select("sighting_id", "postal_code")
        .distinct()
    )
    labelled_rows = (
        predict_missing_state(spark, sample_dir)
        .join(postal_codes_df, "sighting_id")
        .join(load(spark, sample_dir, "silver_snapshot"), ["id", "postal_code"])
        .collect()
    )
    assert len(labelled_rows) > 50
    assert sum(
        row.predicted_state == row.state_province for row in labelled_rows
    ) >= 0.9 * len(labelled_rows)


def test_recovers_listing_only_when_sole_missing_field_is_predictable_state(
    spark, tmp_path
):
    snapshot = [
        make_listing(f"{city} {copy_no}", city=city, state_province=state)
        for city, state in [("Port Alder", "North"), ("Elm-haven", "South")]
        for copy_no in range(49)
    ]
    sightings = [
        *[make_sighting(1, "rescued", city=" port ALDER", state_province="")] * 2,
        make_sighting(2, "no clue", city=None, state_province=None, latitude=999.0),
        make_sighting(3, "nameless too", name=None, state_province=None),
        make_sighting(4, "complete by now", state_province=None),
        make_sighting(5, "complete by now", days=1),
    ]
    recovered_df = rescued_listings(
        spark,
        write_tables(tmp_path, silver_snapshot=snapshot, listing_sightings=sightings),
    )
    expected = [("rescued", "Port Alder", "North", 0.98)]
    assert_rows(
        recovered_df.select("id", "city", "state_province", "confidence"), expected
    )
