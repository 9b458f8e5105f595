"""Single-linkage clustering with a distance threshold, without enumerating all neighbouring pairs.

Space is divided into cubic grid cells whose diagonal is the threshold, so all points in a cell are
connected. Two cells share an edge if any pair of their points is within the threshold. To test this,
each cell is summarised as a bounding box with a few sample points, which usually include all of its
points. Samples within the threshold confirm an edge; otherwise, distant boxes or exhaustive samples
rule it out. Unresolved pairs of dense boxes are subdivided and reclassified until none remain.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from hoplake.functions import sphere
from hoplake.functions.sphere import AXES, TOLERANCE_KM
from hoplake.operators.components import connected_components, assign_group_ids
from hoplake.operators.dedup import top_per_key
from hoplake.operators.joins import salted_join
from hoplake.scratch import stage, stage_with_metrics

_SAMPLES_PER_BOX = 16

# Subdivisions per axis for an unresolved box. A power of two keeps the child boxes exactly nested.
_SPLIT_FACTOR = 4

# Width of the blocks used to join neighbouring cells, as a multiple of the distance threshold.
_BLOCK_HOPS = 6


def cluster_by_distance(points: DataFrame, threshold_km: float) -> DataFrame:
    """Cluster points connected by edges of at most ``threshold_km``; return ``id``, ``group_id`` and ``group_size``."""
    cell_size = (sphere.chord_km(threshold_km) - TOLERANCE_KM) / math.sqrt(3)
    gridded = points.withColumns(sphere.to_cartesian(sphere.position())).withColumn(
        "cube", sphere.grid_cell(cell_size)
    )
    components = connected_components(
        _find_cell_edges(gridded, cell_size, threshold_km)
    ).withColumnRenamed("node", "cube")
    members = salted_join(
        gridded.select("id", "cube"), components, ["cube"], ["id"], "left"
    )
    return assign_group_ids(
        members.withColumn("component", coalesce("component", "cube")), "id"
    )


def _find_cell_edges(
    points: DataFrame, cell_size: float, threshold_km: float
) -> DataFrame:
    """Return the edges (``a``, ``b``) between cells that have a pair of points within ``threshold_km``."""
    edges = []
    pairs = _find_nearby_cell_pairs(
        stage(_compute_bounding_boxes(points, cell_size)), threshold_km
    )
    for depth in count(1):
        classified, metrics = stage_with_metrics(
            _classify_box_pairs(pairs, threshold_km), open_pairs=F.count("open")
        )
        edges.append(classified.filter(isnull("open")).select("a", "b"))
        if not metrics["open_pairs"]:
            return reduce(DataFrame.union, edges)

        unresolved_pairs = classified.join(edges[-1], ["a", "b"], "left_anti").select(
            "open.*"
        )
        unresolved_boxes = unresolved_pairs.select(
            explode(array("box_a", "box_b")).alias("parent")
        ).distinct()
        box_points = points.withColumn(
            "parent", sphere.grid_cell(cell_size / _SPLIT_FACTOR ** (depth - 1))
        )
        box_points = salted_join(
            box_points, unresolved_boxes, ["parent"], ["id"], "left_semi"
        )
        child_boxes = stage(
            _compute_bounding_boxes(
                box_points, cell_size / _SPLIT_FACTOR**depth, "parent"
            )
        )
        pairs = unresolved_pairs
        for side in ("a", "b"):
            by_parent = child_boxes.select("parent", struct("*")).toDF(
                f"box_{side}", side
            )
            pairs = pairs.join(by_parent, f"box_{side}")


def _compute_bounding_boxes(
    points: DataFrame, cell_size: float, *extra_keys: str
) -> DataFrame:
    """Compute each cell's bounding box and ``samples``. ``is_whole`` means the samples cover every position."""
    keys = ["cube", *extra_keys, "box"]
    gridded = points.withColumn("box", sphere.grid_cell(cell_size))
    width = greatest(*(F.max(axis) - F.min(axis) for axis in AXES))
    bounds = gridded.groupBy(*keys).agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        ((F.count("*") <= _SAMPLES_PER_BOX) | (width <= TOLERANCE_KM)).alias(
            "is_whole"
        ),
    )
    sampled = top_per_key(gridded, keys, [xxhash64("id")], _SAMPLES_PER_BOX, "pick_no")
    return bounds.join(
        sampled.groupBy(*keys).agg(collect_list(sphere.position()).alias("samples")),
        keys,
    )


def _find_nearby_cell_pairs(cells: DataFrame, threshold_km: float) -> DataFrame:
    """Pair cells whose boxes could be within ``threshold_km``. The number of cells per join block is bounded."""
    corner_cols = [f"low_{axis}" for axis in AXES]
    block_km = _BLOCK_HOPS * threshold_km
    # Boxes are narrower than the threshold, so corners of boxes in range differ by under twice that on each axis.
    nearby_block = explode(sphere.cells_within(2 * threshold_km, block_km, corner_cols))
    left = cells.select(nearby_block.alias("block"), struct(*cells.columns).alias("a"))
    right = cells.select(
        sphere.grid_cell(block_km, corner_cols).alias("block"), struct("*").alias("b")
    )
    return left.join(right, "block").filter(col("a.cube") < col("b.cube"))


def _classify_box_pairs(pairs: DataFrame, threshold_km: float) -> DataFrame:
    """Return the cells of connected and unresolved box pairs. ``open`` holds the boxes if unresolved, else null."""

    def axis_distance(axis: str) -> Column:
        return expr(
            f"greatest(a.low_{axis} - b.high_{axis}, b.low_{axis} - a.high_{axis}, 0)"
        )

    def has_neighbour_in_b(sample_a: Column) -> Column:
        return exists(
            "b.samples",
            lambda sample_b: sphere.distance_km(sample_a, sample_b) <= threshold_km,
        )

    is_in_range = (
        sum(F.pow(axis_distance(axis), 2) for axis in AXES)
        <= (sphere.chord_km(threshold_km) + TOLERANCE_KM) ** 2
    )
    boxes = struct(col("a.box").alias("box_a"), col("b.box").alias("box_b"))
    is_fully_sampled = col("a.is_whole") & col("b.is_whole")
    # Let explode drop the rejected pairs, because a filter would compare the samples a second time.
    outcome = when(exists("a.samples", has_neighbour_in_b), lit([None])).when(
        ~is_fully_sampled, array(boxes)
    )
    return (
        pairs.filter(is_in_range)
        .select("a.cube", "b.cube", explode(outcome))
        .toDF("a", "b", "open")
        .distinct()
    )
