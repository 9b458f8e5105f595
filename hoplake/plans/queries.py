"""The layer jobs exposed as queries over a data directory.

Each takes ``(spark, data_dir)``. Queries that write data use a fresh scratch lake and return the
results read back from it.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    from_json,
    json_object_keys,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, StructType

from hoplake.events import EVENTS
from hoplake.functions.dates import (
    PARTITION_COLUMNS,
    date_partition_columns,
    generate_synthetic_date,
)
from hoplake.functions.json_text import extract_string_fields
from hoplake.functions.logic import draw
from hoplake.listings import (
    LISTINGS,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    SILVER_COLUMNS,
    STATE_KEY,
    get_latest_listings,
    get_latest_valid_listings,
)
from hoplake.operators.counting import count_by
from hoplake.operators.dedup import deduplicate_by_key
from hoplake.plans.bronze import run_bronze
from hoplake.plans.compaction import run_compaction
from hoplake.plans.erasure import run_erasure
from hoplake.plans.evolution import run_evolution
from hoplake.plans.gold import run_gold, run_gold_update
from hoplake.plans.ingest import summarise_runs
from hoplake.plans.lake import Lake
from hoplake.plans.refresh import run_refresh
from hoplake.plans.retention import run_retention
from hoplake.plans.silver import listings_in_state, run_backfill, run_silver, run_upsert
from hoplake.scratch import stage
from hoplake.sources import catalog
from hoplake.sources.inputs import load
from hoplake.sources.json_lines import (
    append_lines,
    list_files,
    read_lines,
    read_records,
    restore_byte_order_marks,
)
from hoplake.sources.parquet_table import ParquetTable
from hoplake.sources.records import TableSource
from hoplake.sources.service import RecordedService


def _load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(load(spark, data_dir, "api_attempts"))


def _create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with its bronze layer seeded from ``bronze_lines``."""
    lake = Lake.scratch(spark)
    append_lines(load(spark, data_dir, "bronze_lines"), lake.bronze)
    return lake


def _create_lake_with_silver(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, ParquetTable]:
    """Return a scratch lake and its silver table, seeded from ``silver_snapshot``."""
    lake = Lake.scratch(spark)
    silver = LISTINGS.silver_table(spark, lake.silver)
    silver.replace(load(spark, data_dir, "silver_snapshot"))
    return lake, silver


# REST source


def rest_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record fetched under the retry policy, traceable to its request."""
    records_df = _load_recorded_service(spark, data_dir).fetch().records
    return records_df.withColumn(
        "fields", extract_string_fields("record_json", "id", "name")
    ).select("request_id", "attempt_no", "element_no", "fields.*", "record_json")


def request_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome under the retry policy, with its attempts, records and planned backoff."""
    return (
        _load_recorded_service(spark, data_dir)
        .outcomes()
        .drop("run_id", "attempt_no", "copies")
    )


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's parameter validity and its planned, made and skipped request counts."""
    return summarise_runs(
        load(spark, data_dir, "ingest_runs"),
        _load_recorded_service(spark, data_dir).outcomes(),
    )


# Bronze


def build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze job on the recorded service and return the lines that it wrote."""
    lake = Lake.scratch(spark)
    run_bronze(_load_recorded_service(spark, data_dir), lake.bronze)
    listing_id = extract_string_fields("line_text", "id")["id"].alias("id")
    return read_lines(spark, lake.bronze).select(
        *PARTITION_COLUMNS, listing_id, "line_text"
    )


def spread_partition_dates(
    spark: SparkSession,
    data_dir: str,
    start_year: int = 2023,
    end_year: int = 2025,
    seed: int = 0,
) -> DataFrame:
    """Assign each sighting a deterministic date and partition columns, distributed evenly over the year range."""
    partition_date = generate_synthetic_date(
        ["sighting_id"], start_year, end_year, seed
    )
    sightings_df = (
        load(spark, data_dir, "listing_sightings").select("sighting_id").distinct()
    )
    return sightings_df.withColumn("partition_date", partition_date).withColumns(
        date_partition_columns("partition_date")
    )


def spread_bronze_landing(
    spark: SparkSession, data_dir: str, start_year: int = 2023, end_year: int = 2025
) -> DataFrame:
    """Run the bronze job with synthetic dates in the year range, and count day partitions and lines per month."""
    lake = Lake.scratch(spark)
    run_bronze(
        _load_recorded_service(spark, data_dir),
        lake.bronze,
        spread_years=(start_year, end_year),
    )
    by_month = read_lines(spark, lake.bronze).groupBy("year", "month")
    return by_month.agg(
        count_distinct("day").alias("day_folders"), count("*").alias("line_count")
    )


def land_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed sightings as JSON Lines and read them back, with the number of fields in each line."""
    lake = Lake.scratch(spark)
    sightings_df = load(spark, data_dir, "listing_sightings")
    schema = StructType([sightings_df.schema["sighting_id"], *RECORD_SCHEMA])
    run_bronze(TableSource(sightings_df, "fetched_at", schema.names), lake.bronze)
    parsed_df = read_lines(spark, lake.bronze).withColumn(
        "record", from_json("line_text", schema)
    )
    field_count = array_size(json_object_keys("line_text")).alias("field_count")
    return parsed_df.select(*PARTITION_COLUMNS, "record.*", field_count)


def bronze_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent bronze appends to the same partitions, and count lines per day before and after."""
    lake = _create_lake_with_bronze(spark, data_dir)
    service = _load_recorded_service(spark, data_dir)
    before_df = stage(
        count_by(read_lines(spark, lake.bronze), ["folder_date"], "lines_before")
    )
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                inheritable_thread_target(spark)(run_bronze),
                [service] * 2,
                [lake.bronze] * 2,
            )
        )
    after_df = count_by(read_lines(spark, lake.bronze), ["folder_date"], "lines_after")
    return before_df.join(after_df, "folder_date", "right").fillna(0)


def bronze_schema_scan(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse non-blank bronze lines into the 16 record fields. Malformed lines yield nulls unless ``strict``."""
    records_df = read_records(
        spark,
        _create_lake_with_bronze(spark, data_dir).bronze,
        RECORD_SCHEMA,
        strict=strict,
    )
    return records_df.select("folder_date", *RECORD_FIELDS)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write several small files per day, compact them, and return statistics for each partition."""
    lake = Lake.scratch(spark)
    parallelism = spark.sparkContext.defaultParallelism
    fragmented_df = load(spark, data_dir, "bronze_lines").repartition(
        max(parallelism, 8), "folder_date", draw(["line_id"], max(parallelism // 4, 4))
    )
    append_lines(fragmented_df, lake.bronze, gather=False)
    run_compaction(spark, lake.bronze)

    line_counts_df = count_by(
        restore_byte_order_marks(read_lines(spark, lake.bronze)),
        ["folder_date", "line_text"],
        "copies",
    )
    stats_df = line_counts_df.groupBy("folder_date").agg(
        F.sum("copies").alias("line_count"),
        count("*").alias("distinct_lines"),
        F.sum(col("copies") * octet_length("line_text")).alias("text_bytes"),
    )
    file_counts_df = count_by(
        list_files(spark, lake.bronze), ["folder_date"], "file_count"
    )
    return stats_df.join(file_counts_df, "folder_date").withColumn(
        "file_count", col("file_count").cast("int")
    )


def bronze_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 6)
) -> DataFrame:
    """Archive lines before ``cutoff`` that silver does not need, and return all lines labelled by store."""
    bronze_path = _create_lake_with_bronze(spark, data_dir).bronze
    archive_path = f"{bronze_path}_archive"
    run_retention(spark, bronze_path, archive_path, cutoff)

    def read_store(store: str, root: str) -> DataFrame:
        lines_df = restore_byte_order_marks(read_lines(spark, root))
        return lines_df.select(lit(store).alias("store"), "folder_date", "line_text")

    return read_store("bronze", bronze_path).union(read_store("archive", archive_path))


# Silver


def dedup_any_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw sightings to one arbitrary whole row per id, with the id's original row count."""
    sightings_df = load(spark, data_dir, "listing_sightings")
    return deduplicate_by_key(
        sightings_df.select("sighting_id", *RECORD_FIELDS), LISTINGS.key
    )


def clean_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the silver cleaning rules to distinct sightings, adding an ``is_valid`` flag instead of filtering."""
    sightings_df = (
        load(spark, data_dir, "listing_sightings")
        .select("sighting_id", *RECORD_FIELDS)
        .distinct()
    )
    return LISTINGS.clean_marked(sightings_df).select(
        "sighting_id", *SILVER_COLUMNS, "is_valid"
    )


def latest_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver rows from the latest sighting of each listing."""
    return get_latest_listings(load(spark, data_dir, "listing_sightings"))


def valid_first_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver rows from the latest valid sightings, so that one invalid record never drops a listing."""
    return get_latest_valid_listings(load(spark, data_dir, "listing_sightings"))


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on the bronze lines and return the table that it wrote."""
    lake = _create_lake_with_bronze(spark, data_dir)
    return run_silver(spark, lake.bronze, lake.silver, lake.silver_name).read()


def bronze_range_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 28),
    last_day: date = date(2025, 1, 3),
) -> DataFrame:
    """Backfill a separate silver table from a bronze date range, by default the week around New Year."""
    lake = _create_lake_with_bronze(spark, data_dir)
    return run_backfill(
        spark, lake.bronze, f"{lake.silver}_backfill", first_day, last_day
    ).read()


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sightings into the stored silver snapshot and return the result."""
    lake, _ = _create_lake_with_silver(spark, data_dir)
    return run_upsert(
        load(spark, data_dir, "listing_sightings"), lake.silver, name=None
    ).read()


def silver_location_lookup(
    spark: SparkSession,
    data_dir: str,
    country: str = "Federated Marlands",
    state: str = "West Calvora",
) -> DataFrame:
    """Read one state's listings from its partition of the stored silver snapshot."""
    _, silver = _create_lake_with_silver(spark, data_dir)
    return listings_in_state(silver, country, state)


# Gold


def gold_from_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct, valid listings per city and type directly from raw sightings, without writing files."""
    return LISTINGS.summarise(latest_clean_listings(spark, data_dir))


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on the stored silver snapshot and return the table that it wrote."""
    lake, _ = _create_lake_with_silver(spark, data_dir)
    return run_gold(spark, lake.silver, lake.gold, lake.gold_name).read()


def gold_delta_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the snapshot's gold counts from the sightings, and return the changed groups."""
    lake = Lake.scratch(spark)
    snapshot_df = load(spark, data_dir, "silver_snapshot")
    LISTINGS.gold_table(spark, lake.gold).replace(LISTINGS.summarise(snapshot_df))
    return run_gold_update(
        snapshot_df,
        latest_clean_listings(spark, data_dir),
        lake.gold,
        update_id="sightings",
    )


# All three layers


def refresh_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on a lake seeded with the bronze lines, and return its gold table."""
    lake = _create_lake_with_bronze(spark, data_dir)
    run_refresh(spark, _load_recorded_service(spark, data_dir), lake)
    return LISTINGS.gold_table(spark, lake.gold).read()


def events_three_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze, silver and gold jobs on user events, and return counts per day and type."""
    lake = Lake.scratch(spark).unpublished()
    run_refresh(
        spark, TableSource(load(spark, data_dir, "events"), "ts"), lake, entity=EVENTS
    )
    return EVENTS.gold_table(spark, lake.gold).read()


def erase_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the snapshot's closed listings from all layers, and count rows per partition before and after."""
    lake, _ = _create_lake_with_silver(spark, data_dir)
    append_lines(load(spark, data_dir, "bronze_lines"), lake.bronze)
    run_gold(spark, lake.silver, lake.gold, name=None)
    closed_df = load(spark, data_dir, "silver_snapshot").filter(
        col("brewery_type") == "closed"
    )
    return run_erasure(closed_df.select("id"), lake.unpublished())


# Catalog


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold twice to simulate daily runs, and return their column metadata from the catalog."""
    lake, silver = _create_lake_with_silver(spark, data_dir)
    gold = run_gold(spark, lake.silver, lake.gold, name=None)
    for table, table_name in [(silver, lake.silver_name), (gold, lake.gold_name)] * 2:
        catalog.publish_table(table, table_name)

    def describe_table(layer: str, table_name: catalog.TableName) -> DataFrame:
        return catalog.describe_columns(spark, table_name).select(
            lit(layer).alias("layer"), "*"
        )

    return describe_table("silver", lake.silver_name).union(
        describe_table("gold", lake.gold_name)
    )


def sync_table_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver, sync its stale catalog partitions, and return each partition's sync action and row count."""
    lake = Lake.scratch(spark)
    silver = LISTINGS.silver_table(spark, lake.silver)
    table_name = lake.silver_name
    catalog.create_if_absent(silver, table_name)
    catalog.add_partitions(
        load(spark, data_dir, "catalog_partitions").select(*STATE_KEY), table_name
    )
    silver.replace(load(spark, data_dir, "silver_snapshot"))
    actions_df = catalog.sync_and_report(spark, table_name)
    return actions_df.join(
        count_by(spark.table(str(table_name)), STATE_KEY, "listings"),
        list(STATE_KEY),
        "left",
    ).fillna(0)


def evolve_silver_schema(
    spark: SparkSession,
    data_dir: str,
    columns: str = "county string, rating double, verified boolean, tags array<string>",
) -> DataFrame:
    """Add the service's new fields to the published silver snapshot, and query the evolved table by name.

    Array columns are returned as comma-separated strings named ``NAME_text``.
    """
    lake, silver = _create_lake_with_silver(spark, data_dir)
    append_lines(load(spark, data_dir, "bronze_lines"), lake.bronze)
    catalog.publish_table(silver, lake.silver_name)
    new_fields = StructType.fromDDL(columns)
    run_evolution(lake.bronze, silver, lake.silver_name, new_fields)
    output_cols = (
        (
            array_join(field.name, ",").alias(f"{field.name}_text")
            if isinstance(field.dataType, ArrayType)
            else field.name
        )
        for field in new_fields
    )
    return spark.table(str(lake.silver_name)).select(
        "id", "name", *STATE_KEY, *output_cols
    )
