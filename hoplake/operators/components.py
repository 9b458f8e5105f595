"""Connected components, and grouping of rows linked by shared values."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from hoplake.operators.joins import ROWS_PER_SALT_BUCKET, find_hot_keys, salted_join
from hoplake.scratch import stage, stage_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given undirected edges with endpoints ``a`` and ``b``.

    A component is labelled with one of its nodes. Nodes missing from the result are singletons.

    Each iteration labels every node with the lowest-hashing node within two hops, then merges the
    nodes that share a label (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
    via Local Contractions", 2018). Stars collapse in one iteration and chains shrink to about a third,
    so the iteration count is logarithmic and the total cost is a small multiple of the first iteration.
    """
    mappings = []
    for iteration in count():
        edges, edge_count = stage_with_count(_normalize_edges(edges))
        if not edge_count:
            break
        arcs = edges.union(edges.select("b", "a"))
        mappings.append(stage(_min_label_within_two_hops(arcs, seed=iteration)))
        edges = _contract_edges(arcs, mappings[-1])
    if not mappings:
        return edges.toDF("node", "component")
    # Compose in reverse, starting from the smallest mapping, so that each is joined only once.
    return reduce(_compose_mappings, reversed(mappings))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _min_label_within_two_hops(arcs: DataFrame, seed: int) -> DataFrame:
    def hash_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    one_hop_labels = arcs.groupBy("a").agg(
        least(F.min(hash_sort_key("b")), hash_sort_key("a")).alias("lowest")
    )
    candidate_labels = salted_join(arcs, one_hop_labels, ["a"], ["b"])
    return candidate_labels.groupBy(col("b").alias("node")).agg(
        F.min("lowest").node.alias("component")
    )


def _contract_edges(arcs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the edges between the new labels. Each of an edge's two arcs supplies one endpoint's label."""
    by_edge = salted_join(arcs, mapping.toDF("a", "name"), ["a"], ["b"]).groupBy(
        least("a", "b"), greatest("a", "b")
    )
    return by_edge.agg(F.min("name").alias("a"), F.max("name").alias("b"))


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = salted_join(
        earlier, later.toDF("component", "final"), ["component"], ["node"], "left"
    )
    return joined.select("node", coalesce("final", "component").alias("component"))


def shared_value_edges(df: DataFrame, key: str, values: Column) -> DataFrame:
    """Build edges connecting all rows that share a non-null element of their ``values`` array.

    Each row is linked to the minimum key with the same value, forming a star rather than a clique.
    """
    exploded = df.select(col(key).alias("a"), explode(values).alias("value")).filter(
        isnotnull("value")
    )
    hubs = exploded.groupBy("value").agg(
        F.min("a").alias("b"), F.count("*").alias("holders")
    )
    return salted_join(
        exploded, hubs.filter(col("holders") > 1), ["value"], ["a"]
    ).select("a", "b")


def shared_value_edges_by_block(
    df: DataFrame,
    key: str,
    blocking_keys: Sequence[str],
    values: Column,
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Build edges like ``shared_value_edges``, assuming rows that share a value also share ``blocking_keys``.

    Each row is shuffled once, however many values it has, and its values are computed and compared
    after the shuffle. Only blocks that are too large for one task are exploded and shuffled by value.
    """
    hot_keys = find_hot_keys(df, blocking_keys, [key], rows_per_bucket)
    df = df.withColumn("_key_hash", xxhash64(*blocking_keys))
    if hot_keys is None:
        return _build_block_edges(df, key, "_key_hash", values)
    regular_df, skewed_df = (
        df.join(hot_keys, "_key_hash", how) for how in ("left_anti", "left_semi")
    )
    return _build_block_edges(regular_df, key, "_key_hash", values).union(
        shared_value_edges(skewed_df, key, values)
    )


def _build_block_edges(
    df: DataFrame, key: str, block_col: str, values: Column
) -> DataFrame:
    candidates = df.withColumn(
        "_rows", F.count("*").over(Window.partitionBy(block_col))
    ).filter(col("_rows") > 1)
    exploded = candidates.select(
        block_col, col(key).alias("a"), explode(values).alias("value")
    ).filter(isnotnull("value"))
    return exploded.select(
        "a", F.min("a").over(Window.partitionBy(block_col, "value")).alias("b")
    ).filter("a != b")


def assign_group_ids(members: DataFrame, key: str) -> DataFrame:
    """Replace ``component`` with ``group_id`` (the component's minimum ``key``) and ``group_size``."""
    members = stage(members.select(key, "component"))
    groups = members.groupBy("component").agg(
        F.min(key).alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"], [key]).drop("component")


def add_connected_groups(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add the ``group_id`` and ``group_size`` of each key's component. An unconnected row is a group of size 1."""
    groups = assign_group_ids(
        connected_components(edges).withColumnRenamed("node", key), key
    )
    singleton_defaults = {
        "group_id": coalesce("group_id", key),
        "group_size": coalesce("group_size", lit(1)),
    }
    return df.join(groups, key, "left").withColumns(singleton_defaults)
