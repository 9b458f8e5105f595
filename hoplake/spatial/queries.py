"""Query entry points that run the spatial jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoplake.sources.inputs import load
from hoplake.spatial.districts import cluster_by_distance
from hoplake.spatial.nearest import find_nearest_neighbours
from hoplake.spatial.positions import (
    find_coordinate_problems,
    compute_grid_density,
    get_located_points,
)
from hoplake.spatial.territories import cluster_territories


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose coordinates are incomplete, out of range, (0, 0) or over 100 km from their city."""
    return find_coordinate_problems(load(spark, data_dir, "silver_snapshot"))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per quarter-degree grid cell, with their centroid and most frequent brewery type."""
    return compute_grid_density(load(spark, data_dir, "silver_snapshot"))


def nearest_listing(
    spark: SparkSession, data_dir: str, max_km: float = 25
) -> DataFrame:
    """Return each geolocated listing's nearest competitor within ``max_km``, or nulls if it has none."""
    return find_nearest_neighbours(
        get_located_points(load(spark, data_dir, "silver_snapshot")), max_km
    )


def brewery_districts(
    spark: SparkSession, data_dir: str, hop_km: float = 0.5, min_size: int = 5
) -> DataFrame:
    """Return members of walkable districts: clusters of at least ``min_size`` listings linked within ``hop_km``."""
    clusters = cluster_by_distance(
        get_located_points(load(spark, data_dir, "silver_snapshot")), hop_km
    )
    districts = clusters.withColumnsRenamed(
        {"group_id": "district_id", "group_size": "district_size"}
    )
    return districts.filter(col("district_size") >= min_size)


def listing_territories(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Assign each geolocated listing to one of up to ``count`` compact territories using k-means."""
    return cluster_territories(
        get_located_points(load(spark, data_dir, "silver_snapshot")), count
    )
