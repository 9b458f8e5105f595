"""Queries that run the streaming jobs against a data directory.

Each query replays a full table as a stream, stopping and restarting its job between deliveries, and
returns the job's final output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from hoplake.functions.json_text import extract_string_fields
from hoplake.listings import LISTINGS, RECENCY_COLUMNS, RECORD_FIELDS
from hoplake.plans.lake import Lake
from hoplake.scratch import create_scratch_folder
from hoplake.sources.inputs import load
from hoplake.sources.json_lines import append_lines, read_lines
from hoplake.streaming.job import StreamJob
from hoplake.streaming.layers import (
    BronzeLanding,
    GoldCounts,
    IncrementalRefresh,
    SilverUpsert,
)
from hoplake.streaming.monitors import (
    ApiOutageMonitor,
    HourlyQualityMonitor,
    NewListings,
    StaleListings,
)
from hoplake.streaming.replay import replay, split_deliveries


def _replay_sightings(
    job: StreamJob, data_dir: str, fields: Sequence[str] = RECORD_FIELDS
) -> None:
    sightings_df = load(job.spark, data_dir, "listing_sightings")
    replay(
        job, sightings_df.select(*RECENCY_COLUMNS, "landed_at", *fields), "landed_at"
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Incrementally refresh silver and gold after each delivery of bronze lines, and return the gold table."""
    lake = Lake.scratch(spark).unpublished()
    for lines_df in split_deliveries(
        load(spark, data_dir, "bronze_lines"), "landed_at", deliveries
    ):
        append_lines(lines_df, lake.bronze)
        IncrementalRefresh(spark, lake).run()
    return LISTINGS.gold_table(spark, lake.gold).read()


def stream_land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each API response into bronze exactly once, and return line and distinct ID counts per day."""
    job = BronzeLanding(
        spark, create_scratch_folder(spark, "landing"), Lake.scratch(spark).bronze
    )
    replay(job, load(spark, data_dir, "api_attempts"), "requested_at")
    lines_df = read_lines(spark, job.bronze).select(
        "folder_date", extract_string_fields("line_text", "id")["id"].alias("id")
    )
    return lines_df.groupBy("folder_date").agg(
        count("*").alias("line_count"), count_distinct("id").alias("distinct_ids")
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver snapshot with each listing's latest valid sighting upserted, including the sighting ID."""
    job = SilverUpsert(
        spark,
        create_scratch_folder(spark, "upsert"),
        load(spark, data_dir, "silver_snapshot"),
    )
    _replay_sightings(job, data_dir)
    return job.listings.read().drop("fetched_at")


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current listing counts per state and type, based on each listing's latest sighting."""
    job = GoldCounts(spark, create_scratch_folder(spark, "counts"))
    _replay_sightings(job, data_dir)
    return job.counts()


def stream_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one announcement per listing that has a valid sighting but is not in the silver snapshot."""
    job = NewListings(
        spark,
        create_scratch_folder(spark, "new"),
        load(spark, data_dir, "silver_snapshot"),
    )
    _replay_sightings(job, data_dir)
    return job.announcements.read()


def stream_stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings not seen for 14 days, plus those in the silver snapshot that were never seen."""
    job = StaleListings(
        spark,
        create_scratch_folder(spark, "stale"),
        load(spark, data_dir, "silver_snapshot"),
    )
    _replay_sightings(job, data_dir, ["id"])
    return job.stale()


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of delivered rows and of distinct, invalid and late sightings per fetch hour."""
    job = HourlyQualityMonitor(spark, create_scratch_folder(spark, "hourly"))
    _replay_sightings(job, data_dir, [*LISTINGS.required, "state"])
    return job.hours.read()


def stream_api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's bursts of three or more failed API calls at most two minutes apart."""
    job = ApiOutageMonitor(spark, create_scratch_folder(spark, "outages"))
    replay(job, load(spark, data_dir, "api_attempts").drop("body"), "requested_at")
    return job.alerts.read()
