"""Ingestion metrics for random fetching: API health, ingestion latency and source coverage."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    max_by,
    percentile_approx,
    struct,
    to_date,
)

from hoplake.functions.dates import milliseconds_between, week_start
from hoplake.functions.text import normalise_place_name
from hoplake.listings import RECENCY_COLUMNS, filter_valid_ids
from hoplake.operators.counting import fill_missing_dates
from hoplake.operators.sequences import exact_quantiles
from hoplake.sources import service
from hoplake.sources.parquet_table import ParquetTable, write_table

# 2^15 registers: at most 32 KB per sketch and a standard error of 0.6%.
SKETCH_PRECISION = 15

# The latency quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def summarise_daily_health(attempts: DataFrame) -> DataFrame:
    """Count distinct API attempts per day by status category, with exact p50 and p95 response times."""
    distinct_attempts = attempts.select(
        *service.ATTEMPT_KEY,
        to_date("requested_at").alias("request_date"),
        "status_code",
        "elapsed_ms",
    ).distinct()
    status_conditions = {
        "answered": service.is_success(),
        "rate_limited": service.is_rate_limited(),
        "refused": service.is_non_retryable_client_error(),
        "server_errors": service.is_server_error(),
        "no_answer": isnull("status_code"),
    }
    counts = distinct_attempts.groupBy("request_date").agg(
        count("*").alias("attempts"),
        *(
            count_if(condition).alias(name)
            for name, condition in status_conditions.items()
        ),
    )
    probabilities = {"p50_ms": Fraction(50, 100), "p95_ms": Fraction(95, 100)}
    latency_quantiles = exact_quantiles(
        distinct_attempts, ["request_date"], "elapsed_ms", probabilities
    ).drop("value_count")
    failure_rate = (col("attempts") - col("answered")) / col("attempts")
    return counts.withColumn("failure_share", failure_rate).join(
        latency_quantiles, "request_date"
    )


def estimate_landing_delays(sightings: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of ingestion latency per fetch date."""
    probabilities = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    delay = milliseconds_between(col("fetched_at"), col("landed_at"))
    delays = sightings.select(
        to_date("fetched_at").alias("fetch_date"), delay.alias("delay")
    )
    quantiles = percentile_approx(
        "delay", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return delays.groupBy("fetch_date").agg(
        count("*").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max("delay").alias("max_ms"),
    )


def compute_discovery_curve(sightings: DataFrame) -> DataFrame:
    """Return the distinct, new and cumulative listing counts per calendar day."""
    by_id_and_date = filter_valid_ids(sightings).groupBy(
        "id", to_date("fetched_at").alias("fetch_date")
    )
    by_id_and_date = by_id_and_date.agg(
        count_distinct("sighting_id").alias("sightings")
    )
    # In both windows, each partition has at most one row per calendar day.
    first_seen_date = F.min("fetch_date").over(Window.partitionBy("id"))
    daily_counts = (
        by_id_and_date.withColumn("is_new", col("fetch_date") == first_seen_date)
        .groupBy("fetch_date")
        .agg(
            F.sum("sightings").alias("sightings"),
            count("*").alias("distinct_ids"),
            count_if("is_new").alias("new_ids"),
        )
    )
    cumulative_ids = F.sum("new_ids").over(Window.orderBy("fetch_date"))
    return fill_missing_dates(daily_counts, "fetch_date").withColumn(
        "known_ids", cumulative_ids
    )


def estimate_source_size(sightings: DataFrame) -> DataFrame:
    """Estimate total listings per country, including unobserved ones, from those seen only once or twice.

    This is the bias-corrected Chao1 estimator of species richness.
    """
    listings = (
        filter_valid_ids(sightings)
        .select("id", "country", *RECENCY_COLUMNS)
        .distinct()
        .groupBy("id")
        .agg(
            max_by("country", struct(*RECENCY_COLUMNS)).alias("country"),
            count("*").alias("sightings"),
        )
    )
    country_counts = listings.groupBy(
        normalise_place_name("country").alias("country")
    ).agg(
        count("*").alias("seen_ids"),
        count_if(col("sightings") == 1).alias("seen_once"),
        count_if(col("sightings") == 2).alias("seen_twice"),
    )
    singletons = col("seen_once").cast("double")
    estimate = col("seen_ids") + singletons * (singletons - 1) / (
        2 * (col("seen_twice") + 1)
    )
    return country_counts.withColumns(
        {"estimated_ids": estimate, "coverage": col("seen_ids") / estimate}
    )


def store_daily_sketches(sightings: DataFrame, path: str) -> ParquetTable:
    """Write a row count and a HyperLogLog sketch of the ids for each country and fetch date."""
    group_cols = [
        normalise_place_name("country").alias("country"),
        to_date("fetched_at").alias("fetch_date"),
    ]
    aggregations = [
        count("*").alias("row_count"),
        hll_sketch_agg("id", SKETCH_PRECISION).alias("ids"),
    ]
    return write_table(
        filter_valid_ids(sightings).groupBy(*group_cols).agg(*aggregations), path
    )


def estimate_distinct_listings(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct listings per country, weekly and all-time (null ``week_start``)."""
    sketches_with_week = daily_sketches.withColumn(
        "week_start", week_start("fetch_date")
    )
    return sketches_with_week.groupingSets(
        [["country", "week_start"], ["country"]], "country", "week_start"
    ).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("approx_listings"),
    )
