"""Cluster points into compact territories using spherical k-means.

Centres are initialised with k-means|| (Bahmani et al., "Scalable K-Means++", 2012): each of a few
passes over all points samples candidates weighted by squared distance to the existing ones, so even
small remote clusters are found. Each later iteration is one aggregation that returns a row per
centre. Sampling is hash-based and sums are exact, so row order and partitioning do not affect the result.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    desc,
    expr,
    floor,
    lit,
    log1p,
)

from hoplake.functions import sphere
from hoplake.functions.logic import hash_fraction
from hoplake.functions.sphere import AXES, EARTH_RADIUS_KM, TOLERANCE_KM
from hoplake.operators.counting import count_by
from hoplake.scratch import stage
from hoplake.spatial.positions import COORDINATES

_SEEDING_PASSES = 3
_CANDIDATES_PER_CENTRE = 2
_RECLUSTER_RESTARTS = 8
_RECLUSTER_ITERATIONS = 20


def cluster_territories(
    points: DataFrame, k: int, tolerance: float = 0.002, seed: int = 0
) -> DataFrame:
    """Assign each point's ``id`` to the nearest of ``k`` fitted centres, capped at the number of distinct positions.

    No territory is empty. Fitting converges when moving each centre to its cluster mean would reduce
    the sum of squared distances by a fraction of at most ``tolerance``.
    """
    cartesian = points.withColumns(sphere.to_cartesian(sphere.position()))
    candidates = _sample_candidate_centres(cartesian, _CANDIDATES_PER_CENTRE * k, seed)
    centres, lat_lon = np.hsplit(candidates, [len(AXES)])
    if len(candidates) > k:
        sizes = dict(
            count_by(
                _assign_nearest_centre(cartesian, centres), ["territory"], "points"
            ).collect()
        )
        weights = np.array([sizes.get(index, 0) for index in range(len(centres))])
        centres = _fit_kmeans(
            cartesian,
            _reduce(centres, weights, k, np.random.default_rng(seed)),
            tolerance,
        )
        x, y, z = centres.T
        lat_lon = np.degrees(
            np.column_stack([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
        )

    latitude, longitude = (
        lit(values.tolist()).cast("array<double>")[col("territory")]
        for values in lat_lon.T
    )
    return _assign_nearest_centre(cartesian, centres).select(
        "id",
        "territory",
        latitude.alias("centre_latitude"),
        longitude.alias("centre_longitude"),
        sphere.distance_km(
            sphere.position(), sphere.position(latitude, longitude)
        ).alias("distance_km"),
    )


def _sample_candidate_centres(
    points: DataFrame, samples_per_pass: int, seed: int
) -> np.ndarray:
    """Sample distinct positions as rows of (x, y, z, latitude, longitude).

    Returns every position if there are at most ``samples_per_pass``.
    """
    columns = [*AXES, *COORDINATES]
    positions = stage(count_by(points, columns, "points"))
    candidates = np.empty((0, len(columns)))
    for pass_no in range(_SEEDING_PASSES):
        distances = (
            _assign_nearest_centre(positions, candidates[:, : len(AXES)])
            .fillna({"squared_gap": 1.0})
            .filter("squared_gap > 0")
        )
        # Weighted sampling: draw exponential keys with the weights as rates, then take the smallest.
        sample_key = -log1p(-hash_fraction([lit(pass_no), *COORDINATES], seed)) / (
            col("points") * col("squared_gap")
        )
        candidates = np.vstack(
            [
                candidates,
                *distances.orderBy(sample_key, *COORDINATES)
                .select(*columns)
                .take(samples_per_pass),
            ]
        )
    return candidates


def _project_onto_sphere(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Scale each vector to the Earth's radius, using ``fallback`` for zero-length vectors."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(
        vectors * EARTH_RADIUS_KM, norms, out=fallback.copy(), where=norms > 0
    )


def _reduce(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Recluster the candidates, weighted by cluster size, into ``k`` centres using the best of a few k-means++ runs."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((candidates[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = rng.choice(candidates, 1, p=weights / weights.sum())
        while len(centres) < k:
            sampling_weights = (
                weights * squared_distances(centres).min(axis=1) + TOLERANCE_KM**2
            )
            centres = np.vstack(
                [
                    centres,
                    rng.choice(candidates, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        for _ in range(_RECLUSTER_ITERATIONS):
            sums = np.zeros_like(centres)
            np.add.at(
                sums,
                squared_distances(centres).argmin(axis=1),
                weights[:, None] * candidates,
            )
            centres = _project_onto_sphere(sums, centres)
        return centres

    runs = (run_kmeans() for _ in range(_RECLUSTER_RESTARTS))
    return min(
        runs, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )


def _fit_kmeans(points: DataFrame, centres: np.ndarray, tolerance: float) -> np.ndarray:
    """Run Lloyd's algorithm on all points. An empty cluster is reseeded at the point farthest from any centre."""
    exact_sums = [
        F.sum(floor(col(axis) / TOLERANCE_KM).cast("decimal(20, 0)")).cast("double")
        for axis in AXES
    ]
    while True:
        cluster_stats = (
            _assign_nearest_centre(points, centres)
            .groupBy("territory")
            .agg(
                array(*exact_sums).alias("sums"),
                F.sum("squared_gap").alias("cost"),
                F.max("squared_gap").alias("worst"),
            )
            .collect()
        )
        sums = np.zeros_like(centres)
        sums[[row.territory for row in cluster_stats]] = (
            np.array([row.sums for row in cluster_stats]) * TOLERANCE_KM
        )
        new_centres = _project_onto_sphere(sums, centres)
        # Treat shifts below the precision of the sums as zero to guarantee termination.
        shifts = np.maximum(
            np.linalg.norm(new_centres - centres, axis=1) - 2 * TOLERANCE_KM, 0
        )
        cost_reduction = np.linalg.norm(sums, axis=1) / EARTH_RADIUS_KM @ shifts**2

        empty_ids = sorted(
            set(range(len(centres))) - {row.territory for row in cluster_stats}
        )
        if empty_ids and any(row.worst > 0 for row in cluster_stats):
            centres = centres.copy()
            centres[empty_ids[0]] = (
                _assign_nearest_centre(points, centres)
                .orderBy(desc("squared_gap"), *AXES)
                .select(*AXES)
                .first()
            )
        elif cost_reduction > tolerance * sum(row.cost for row in cluster_stats):
            centres = new_centres
        else:
            return centres


def _assign_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of each point's nearest centre (``territory``) and the squared distance to it (``squared_gap``)."""
    squared_distances = [
        expr(
            " + ".join(
                f"pow({axis} - ({value:.17e}), 2)" for axis, value in zip(AXES, centre)
            )
        )
        for centre in centres
    ]
    return (
        points.withColumn("gaps", array(*squared_distances).cast("array<double>"))
        .withColumn("squared_gap", array_min("gaps"))
        .withColumn(
            "territory", (array_position("gaps", col("squared_gap")) - 1).cast("int")
        )
    )
