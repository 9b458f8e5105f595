"""The gold jobs: aggregate silver row counts, by full rebuild or incremental update."""

import logging
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from hoplake.entity import Entity
from hoplake.listings import LISTINGS
from hoplake.operators.changes import (
    find_changed_rows,
    apply_count_deltas,
    get_changed_counts,
)
from hoplake.paths import StorePath
from hoplake.plans.lake import GOLD_NAME
from hoplake.scratch import staged_briefly
from hoplake.sources.catalog import TableName, publish_table
from hoplake.sources.parquet_table import ParquetTable

log = logging.getLogger(__name__)


def run_gold(
    spark: SparkSession,
    source: str,
    target: str,
    name: TableName | None = GOLD_NAME,
    entity: Entity = LISTINGS,
) -> ParquetTable:
    """Overwrite the gold table at ``target`` with counts from the silver table, and publish it as ``name``.

    A missing or partially written silver table fails the job and leaves gold unchanged.
    """
    gold = entity.gold_table(spark, target)
    gold.replace(entity.summarise(entity.silver_table(spark, source).read()))
    log.info("Rebuilt %s from %s", target, source)
    if name:
        publish_table(gold, name)
    return gold


def move_gold(gold: ParquetTable, moves: DataFrame, entity: Entity = LISTINGS) -> None:
    """Decrement gold counts for each ``old`` row and increment them for each ``new`` row, without reading silver.

    Unlike ``run_gold_update`` this writes no checkpoint, so the caller must rebuild gold after a failure.
    """

    def build_group_key(side: str) -> Column:
        return when(
            isnotnull(side), struct(*(f"{side}.{name}" for name in entity.dimensions))
        ).alias(side)

    counts_df = apply_count_deltas(
        gold.read(),
        moves.select(build_group_key("old"), build_group_key("new")),
        entity.count_name,
    )
    with staged_briefly(
        gold.spark, counts_df.filter(col(entity.count_name) > 0)
    ) as staged_df:
        gold.replace(staged_df)


def run_gold_update(
    snapshot_df: DataFrame,
    updates_df: DataFrame,
    target: str,
    update_id: str,
    entity: Entity = LISTINGS,
) -> DataFrame:
    """Apply the silver rows in ``updates_df`` to the gold counts, and return each group's gains and losses.

    ``snapshot_df`` holds the silver rows that the stored counts were computed from. The new totals are
    checkpointed under ``update_id`` before they are applied, making reruns idempotent: they write
    the same totals or do nothing, instead of applying the deltas twice.
    """
    spark = updates_df.sparkSession
    gold = entity.gold_table(spark, target)
    gold.recover()
    changes_df = find_changed_rows(
        snapshot_df, updates_df, entity.key, entity.dimensions, deletes=False
    )
    changed_counts_df = get_changed_counts(gold.read(), changes_df, entity.count_name)

    checkpoint_dir = (
        StorePath(spark, target).beside("updates")
        / f"update-{quote(update_id, safe='')}"
    )
    checkpoint_table = ParquetTable(
        spark, str(checkpoint_dir / "movements"), changed_counts_df.schema
    )
    if not checkpoint_table.is_complete():
        checkpoint_table.replace(changed_counts_df)
    if not (checkpoint_dir / "applied").exists():
        gold.merge(
            checkpoint_table.read(),
            entity.dimensions,
            delete_where=col(entity.count_name) == 0,
        )
        (checkpoint_dir / "applied").touch()
    return checkpoint_table.read()
