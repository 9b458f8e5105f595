"""Silver jobs: maintain one cleaned row per key through full rebuilds from bronze or incremental upserts."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoplake.entity import Entity
from hoplake.listings import LISTINGS, get_latest_listings
from hoplake.plans.lake import SILVER_NAME
from hoplake.sources.catalog import TableName, publish_table
from hoplake.sources.json_lines import read_records
from hoplake.sources.parquet_table import ParquetTable, write_table

log = logging.getLogger(__name__)


def run_silver(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    name: TableName | None = SILVER_NAME,
    entity: Entity = LISTINGS,
    strict: bool = False,
) -> ParquetTable:
    """Rebuild the silver table at ``target_path`` from all bronze data and publish it as ``name``.

    With ``strict``, a malformed line fails the job instead of being dropped.
    """
    silver = entity.silver_table(spark, target_path)
    silver.replace(
        entity.refine(
            read_records(spark, source_path, entity.record_schema, strict=strict)
        )
    )
    log.info("Rebuilt %s from %s", target_path, source_path)
    if name:
        publish_table(silver, name)
    return silver


def run_backfill(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    start_date: date,
    end_date: date,
    entity: Entity = LISTINGS,
) -> ParquetTable:
    """Build a separate silver table from a bronze date range, including each row's ``folder_date``."""
    records = read_records(
        spark, source_path, entity.record_schema, days=(start_date, end_date)
    )
    refined = entity.refine(records).select(*entity.silver_schema.names, "folder_date")
    return write_table(refined, target_path, entity.partition_by)


def run_upsert(
    sightings: DataFrame, target_path: str, name: TableName | None = SILVER_NAME
) -> ParquetTable:
    """Upsert newer sightings into the silver table. The job is idempotent and never deletes rows."""
    silver = LISTINGS.silver_table(sightings.sparkSession, target_path)
    silver.merge(get_latest_listings(sightings), LISTINGS.key)
    if name:
        publish_table(silver, name)
    return silver


def listings_in_state(
    silver: ParquetTable, country: str, state_province: str
) -> DataFrame:
    """Return the listings for one state, using partition pruning to read only its files."""
    listings = silver.read()
    return listings.filter(
        (listings.country == country) & (listings.state_province == state_province)
    )
