"""Location filtering, grid density and coordinate quality checks for listings."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, isnull, when

from hoplake.functions.logic import first_matching_name
from hoplake.functions.sphere import (
    is_null_island,
    distance_km,
    coordinates_in_range,
    has_valid_location,
    position,
)
from hoplake.listings import CITY_KEY
from hoplake.operators.counting import most_frequent
from hoplake.operators.joins import salted_join
from hoplake.operators.sequences import exact_quantiles

COORDINATES = ["latitude", "longitude"]


def get_located_points(listings: DataFrame) -> DataFrame:
    """Return the ``id``, ``latitude`` and ``longitude`` of listings with a valid location."""
    # Adding zero normalises -0.0 to 0.0, so that equal positions are also bitwise equal.
    return listings.filter(has_valid_location()).select(
        "id", *((col(name) + 0.0).alias(name) for name in COORDINATES)
    )


def compute_grid_density(listings: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Count geolocated listings per grid cell, with their mean position and most frequent brewery type."""
    cell_cols = {
        "cell_y": floor(col("latitude") * cells_per_degree).cast("int"),
        "cell_x": floor(col("longitude") * cells_per_degree).cast("int"),
    }
    by_type = (
        listings.filter(has_valid_location())
        .withColumns(cell_cols)
        .groupBy(*cell_cols, "brewery_type")
        .agg(
            count("*").alias("of_type"),
            *(F.sum(name).alias(name) for name in COORDINATES),
        )
    )
    return by_type.groupBy(*cell_cols).agg(
        F.sum("of_type").alias("listings"),
        *(
            (F.sum(name) / F.sum("of_type")).alias(f"mean_{name}")
            for name in COORDINATES
        ),
        most_frequent("brewery_type", "of_type").alias("top_type"),
    )


def compute_city_centres(listings: DataFrame, min_listings: int = 5) -> DataFrame:
    """Compute the ``centre`` (lower median per axis) of cities with at least ``min_listings`` geolocated listings."""
    geolocated = listings.filter(has_valid_location() & isnotnull("city"))
    unpivoted = geolocated.unpivot(list(CITY_KEY), COORDINATES, "axis", "degrees")
    medians = exact_quantiles(
        unpivoted, [*CITY_KEY, "axis"], "degrees", {"median": Fraction(1, 2)}
    )
    centre = position(
        *(F.max(when(col("axis") == name, col("median"))) for name in COORDINATES)
    )
    return (
        medians.filter(col("value_count") >= min_listings)
        .groupBy(*CITY_KEY)
        .agg(centre.alias("centre"))
    )


def find_coordinate_problems(
    listings: DataFrame, max_km_from_city: float = 100
) -> DataFrame:
    """Return listings whose coordinates are ``incomplete``, ``out_of_range``, ``zero`` or ``far_from_city``."""
    with_coords = listings.select("id", *CITY_KEY, *COORDINATES).dropna(
        how="all", subset=COORDINATES
    )
    distance = distance_km(position(), col("centre"))
    problem = first_matching_name(
        {
            "incomplete": isnull("latitude") | isnull("longitude"),
            "out_of_range": ~coordinates_in_range(),
            "zero": is_null_island(),
            "far_from_city": distance > max_km_from_city,
        }
    )
    checked = salted_join(
        with_coords, compute_city_centres(listings), CITY_KEY, ["id"], "left"
    ).withColumn("problem", problem)
    outlier_distance = when(col("problem") == "far_from_city", distance).alias(
        "distance_km"
    )
    return checked.filter(isnotnull("problem")).select(
        "id", "problem", outlier_distance
    )
