"""Validate spatial jobs against brute force on dense, duplicate, polar and antimeridian points."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hoplake.functions.logic import hash_fraction
from hoplake.functions.sphere import EARTH_RADIUS_KM
from hoplake.spatial import territories as k_means
from hoplake.spatial.districts import cluster_by_distance
from hoplake.spatial.nearest import find_nearest_neighbours
from hoplake.spatial.positions import get_located_points
from hoplake.spatial.queries import listing_territories
from tests.support import (
    assert_rows,
    brute_force_connected_components,
    collect_sorted_rows,
)

POINT_SCHEMA = "id string, latitude double, longitude double"
DEGREES_PER_KM = np.degrees(1 / EARTH_RADIUS_KM).item()


@pytest.fixture(scope="module")
def points():
    rng = random.Random(7)

    def sample_near(latitude, longitude, km, count):
        offsets = [
            (
                rng.uniform(-km, km) * DEGREES_PER_KM,
                rng.uniform(-km, km) * DEGREES_PER_KM,
            )
            for _ in range(count)
        ]
        return [
            (latitude + dlat, (longitude + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    positions = [
        *sample_near(45, 7, 0.2, 500),
        *sample_near(45, 7, 0.000_001, 60),
        *sample_near(45, 7, 8, 400),
        *sample_near(45, 7, 200, 150),
        *sample_near(-20, 180, 4, 150),
        *(
            (90 - rng.random() * 3 * DEGREES_PER_KM, rng.uniform(-180, 180))
            for _ in range(60)
        ),
        # Two dense lines separated by just over the 0.5 km clustering threshold.
        *(
            (row * 0.5002 * DEGREES_PER_KM, 30 + rng.random() * DEGREES_PER_KM)
            for row in range(2)
            for _ in range(80)
        ),
        *[(1.0, 1.0)] * 4,
        *((5.0, 5 + step / 8) for step in range(3)),
    ]
    rng.shuffle(positions)
    return [(f"{index:04}", *position) for index, position in enumerate(positions)]


def haversine_distances(origins, destinations):
    (lat_a, lon_a), (lat_b, lon_b) = (
        np.array(origins).T[:, :, None],
        np.array(destinations).T[:, None, :],
    )
    cos_lat_product = np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b))
    haversine = (
        np.sin(np.radians(lat_b - lat_a) / 2) ** 2
        + cos_lat_product * np.sin(np.radians(lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(max=1)))


def pairwise_distances(points):
    positions = [point[1:] for point in points]
    return haversine_distances(positions, positions) + np.diag([np.inf] * len(points))


def test_nearest_neighbours_match_brute_force(spark, points):
    expected = [
        (
            (point[0], points[row.argmin()][0], row.min().item())
            if row.min() <= 25
            else (point[0], None, None)
        )
        for point, row in zip(points, pairwise_distances(points))
    ]
    assert_rows(
        find_nearest_neighbours(spark.createDataFrame(points, POINT_SCHEMA), 25),
        expected,
    )


def test_distance_clusters_match_brute_force(spark, points):
    ids = [point[0] for point in points]
    edges = [
        (ids[a], ids[b]) for a, b in np.argwhere(pairwise_distances(points) <= 0.5)
    ]
    assert_rows(
        cluster_by_distance(spark.createDataFrame(points, POINT_SCHEMA), 0.5),
        brute_force_connected_components(ids, edges),
    )


def to_unit_vectors(positions):
    lat, lon = np.radians(positions).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def assert_converged(result_df, points, num_clusters):
    """Assert that no cluster is empty, points are assigned to their nearest centroid, and recentring cuts cost by at most 1%."""
    assignments = result_df.toPandas().sort_values("id")
    assert list(assignments.id) == sorted(point[0] for point in points)
    positions = [point[1:] for point in sorted(points)]
    centroids = (
        assignments[["territory", "centre_latitude", "centre_longitude"]]
        .drop_duplicates()
        .sort_values("territory")
    )
    assert list(centroids.territory) == list(range(num_clusters))

    distances = haversine_distances(positions, centroids.to_numpy()[:, 1:])
    assert np.allclose(
        assignments.distance_km,
        distances[np.arange(len(assignments)), assignments.territory],
        atol=1e-6,
    )
    assert np.all(assignments.distance_km <= distances.min(axis=1) + 0.001)

    vectors = to_unit_vectors(positions)
    means = np.array(
        [
            vectors[assignments.territory == cluster_id].mean(axis=0)
            for cluster_id in range(num_clusters)
        ]
    )
    updated_centroids = means / np.linalg.norm(means, axis=1, keepdims=True)
    cost = (
        (vectors - to_unit_vectors(centroids.to_numpy()[:, 1:])[assignments.territory])
        ** 2
    ).sum()
    assert (
        (vectors - updated_centroids[assignments.territory]) ** 2
    ).sum() >= 0.99 * cost


def test_listing_territories_converge(spark, data_dir):
    located_points = collect_sorted_rows(
        get_located_points(spark.read.parquet(f"{data_dir}/silver_snapshot.parquet"))
    )
    assert_converged(
        listing_territories(spark, data_dir),
        located_points,
        min(20, len({point[1:] for point in located_points})),
    )


def test_outliers_in_large_dataset_get_nearby_centroid(spark):
    is_outlier = (col("id") < 10).cast("int")
    latitude = 45 - 80 * is_outlier + 5 * hash_fraction(["id"])
    longitude = 5 + 140 * is_outlier + 5 * hash_fraction(["id"], 1)
    points_df = spark.range(100_010).withColumns(
        {"latitude": latitude, "longitude": longitude}
    )
    assert (
        k_means.cluster_territories(points_df, 20).agg(F.max("distance_km")).first()[0]
        < 600
    )


def test_territories_converge_to_same_result_regardless_of_row_order(spark, points):
    skewed_points = points + [(f"copy {index}", 46.0, 8.0) for index in range(700)]
    result_df = k_means.cluster_territories(
        spark.createDataFrame(skewed_points, POINT_SCHEMA), 6
    )
    assert_converged(result_df, skewed_points, 6)
    reordered_df = spark.createDataFrame(skewed_points[::-1], POINT_SCHEMA).repartition(
        3
    )
    assert collect_sorted_rows(
        k_means.cluster_territories(reordered_df, 6)
    ) == collect_sorted_rows(result_df)


def test_empty_clusters_are_reseeded(spark, points, monkeypatch):
    monkeypatch.setattr(
        k_means,
        "_reduce",
        lambda candidates, weights, num_clusters, rng: candidates[[0] * num_clusters],
    )
    assert_converged(
        k_means.cluster_territories(spark.createDataFrame(points, POINT_SCHEMA), 3),
        points,
        3,
    )
