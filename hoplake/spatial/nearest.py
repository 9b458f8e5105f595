"""Exact nearest-neighbour search on grids that adapt to the local point density.

A single fixed grid would compare all pairs of points in a dense cell. Instead, each position first
gets an upper bound on its nearest-neighbour distance from the adjacent positions on a Z-order
curve, then searches a grid whose cell size matches that bound. Positions that share a small cell
are adjacent on the curve and get tight bounds. This limits how many positions in a cell search at
that cell's resolution, regardless of how many it contains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    conv,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from hoplake.functions import sphere
from hoplake.functions.sphere import AXES, TOLERANCE_KM
from hoplake.operators.dedup import top_per_key
from hoplake.operators.joins import salted_join
from hoplake.operators.sequences import with_approx_neighbours
from hoplake.scratch import stage, stage_with_metrics
from hoplake.spatial.positions import COORDINATES

# The cell size shrinks by this factor from one grid level to the next.
_LEVEL_FACTOR = 8

# Bits per axis in one word of the Z-order code; three axes fill most of a bigint.
_WORD_BITS = 20


def find_nearest_neighbours(points: DataFrame, max_km: float) -> DataFrame:
    """Return each point's ``id``, ``nearest_id`` and ``distance_km``, with nulls if no neighbour is within ``max_km``.

    Ties are broken by the smallest id.
    """
    max_cell_size = 2 * (max_km + TOLERANCE_KM)
    sites = stage(_group_by_position(points, max_cell_size))
    is_shared = isnotnull("second_id")

    other_id = when(col("id") == col("first_id"), col("second_id")).otherwise(
        col("first_id")
    )
    shared_sites = sites.filter(is_shared).select(*COORDINATES, "first_id", "second_id")
    colocated_matches = salted_join(points, shared_sites, COORDINATES, ["id"]).select(
        "id", other_id, lit(0.0)
    )

    queries = _with_search_radius(sites, max_km, max_cell_size).filter(~is_shared)
    queries, metrics = stage_with_metrics(
        queries.drop("second_id"), levels=collect_set("level")
    )
    matches = _find_nearest_sites(
        queries, sites, metrics["levels"] or [0], max_cell_size
    ).filter(col("distance_km") <= max_km)
    return queries.select("id").join(matches, "id", "left").union(colocated_matches)


def _group_by_position(points: DataFrame, max_cell_size: float) -> DataFrame:
    """Return one row per site (distinct position), with its two smallest ids and its Z-order codes."""
    second_id = F.max(when(col("rank") == 2, col("id"))).alias("second_id")
    return (
        top_per_key(points, COORDINATES, ["id"], 2, "rank")
        .groupBy(*COORDINATES)
        .agg(F.min("id").alias("first_id"), second_id)
        .withColumns(sphere.to_cartesian(sphere.position()))
        .withColumn("region", sphere.grid_cell(max_cell_size))
        .withColumns(
            {
                "curve": _z_order(max_cell_size),
                "fine_curve": _z_order(max_cell_size / 2**_WORD_BITS),
            }
        )
    )


def _z_order(cell_size: float) -> Column:
    """Compute a point's Z-order code within its cell. Parsing binary digits as octal spaces them three bits apart."""

    def spread_bits(axis: str) -> Column:
        quantised = floor(pmod(col(axis) / cell_size, lit(1.0)) * 2**_WORD_BITS)
        return conv(F.bin(quantised), 8, 10).cast("bigint")

    return 4 * spread_bits("x") + 2 * spread_bits("y") + spread_bits("z")


def _with_search_radius(
    sites: DataFrame, max_km: float, max_cell_size: float
) -> DataFrame:
    """Add each site's search radius (``reach``) and the finest grid ``level`` with cells at least twice that wide."""
    with_position = sites.withColumn("position", sphere.position())
    with_neighbours = with_approx_neighbours(
        with_position, ["region"], ["curve", "fine_curve"], "position"
    )
    bounds = [
        sphere.distance_km(col("position"), col(neighbour))
        for neighbour in ("before", "after")
    ]
    radius = least(lit(float(max_km)), *bounds) + TOLERANCE_KM
    level = floor(log(float(_LEVEL_FACTOR), max_cell_size / (2 * col("reach")))).cast(
        "int"
    )
    with_radius = with_neighbours.select(
        col("first_id").alias("id"),
        "second_id",
        "position",
        *AXES,
        radius.alias("reach")
    )
    return with_radius.withColumn("level", level)


def _find_nearest_sites(
    queries: DataFrame, sites: DataFrame, levels: Sequence[int], max_cell_size: float
) -> DataFrame:
    """Find the nearest other site within each query point's search radius."""
    cell_size = max_cell_size / F.pow(lit(_LEVEL_FACTOR), "level")

    def cell_key(cell: Column) -> Column:
        return xxhash64("level", cell).alias("cell")

    query_cells = queries.withColumn(
        "cell", explode(sphere.cells_within(col("reach"), cell_size))
    ).select(
        cell_key(col("cell")), "id", "position", "reach", struct(*AXES).alias("origin")
    )
    candidates = sites.withColumn("level", explode(lit(levels))).select(
        cell_key(sphere.grid_cell(cell_size)), "first_id", *COORDINATES, *AXES
    )
    squared_distance = sum(F.pow(col(axis) - col("origin")[axis], 2) for axis in AXES)
    distance = sphere.distance_km(col("position"), sphere.position()).alias(
        "distance_km"
    )
    return (
        salted_join(candidates, query_cells, ["cell"], ["first_id"])
        .filter(
            (squared_distance <= F.pow("reach", 2)) & (col("first_id") != col("id"))
        )
        .groupBy("id")
        .agg(F.min(struct(distance, col("first_id").alias("nearest_id"))).alias("best"))
        .select("id", "best.nearest_id", "best.distance_km")
    )
