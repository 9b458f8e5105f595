"""Fuzzy matching of listing names within a city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
)

from hoplake.functions.logic import draw
from hoplake.functions.text import letters_and_digits
from hoplake.listings import CITY_KEY
from hoplake.operators.counting import count_by
from hoplake.operators.edit_distance import find_similar_text_pairs
from hoplake.operators.joins import salted_join, get_shuffle_partitions
from hoplake.scratch import stage

# Listings that share a name are split into tiles of roughly this size for pair generation.
TILE_SIZE = 256


def find_similar_name_pairs(
    listings: DataFrame,
    max_edits: int = 2,
    min_length: int = 8,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return all ID pairs in the same city whose names are within ``max_edits``, ignoring case and punctuation.

    The search runs on each city's distinct names, and only matching names are expanded to ID pairs.
    A very frequent name still produces a quadratic number of pairs, so its IDs are bucketed into
    tiles, and the tile pairs are repartitioned across tasks before being exploded.
    """
    name_key = [*CITY_KEY, "name"]
    normalized = listings.select(
        "id", *CITY_KEY, letters_and_digits("name").alias("name")
    )
    normalized = normalized.filter(isnotnull("city") & (length("name") >= min_length))
    name_counts = stage(count_by(normalized, name_key, "listings"))

    tile_count = coalesce(ceil(col("listings") / tile_size), lit(1))
    tiles = stage(
        salted_join(
            normalized,
            name_counts.filter(col("listings") > tile_size),
            name_key,
            ["id"],
            "left",
        )
        .groupBy(*name_key, draw(["id"], tile_count).alias("tile"))
        .agg(collect_list("id").alias("ids"))
    )
    exact_matches = name_counts.filter(col("listings") > 1).select(
        *CITY_KEY, "name", "name", lit(0)
    )
    matches = find_similar_text_pairs(name_counts, CITY_KEY, "name", max_edits).union(
        exact_matches
    )

    left = stage(
        matches.join(
            tiles.toDF(*CITY_KEY, "text_a", "tile", "ids_a"), [*CITY_KEY, "text_a"]
        )
    )
    right = tiles.drop("tile").toDF(*CITY_KEY, "text_b", "ids_b")
    return (
        salted_join(
            left, right, [*CITY_KEY, "text_b"], ["text_a", "tile"], rows_per_piece=16
        )
        .select("ids_a", "ids_b", "edits")
        .repartition(get_shuffle_partitions(listings), col("ids_a")[0], col("ids_b")[0])
        .select(explode("ids_a").alias("a"), "ids_b", "edits")
        .select("a", explode("ids_b").alias("b"), "edits")
        .filter((col("edits") > 0) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b"), "edits"
        )
    )
