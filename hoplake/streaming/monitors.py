"""Streaming jobs that monitor incoming data for new and stale listings, hourly data quality and API outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    rank,
    struct,
)

from hoplake.functions.dates import hour_start, to_epoch_micros
from hoplake.listings import (
    CITY_KEY,
    LISTINGS,
    RECENCY_COLUMNS,
    filter_valid_ids,
    is_complete,
)
from hoplake.operators.joins import salted_join
from hoplake.operators.sequences import sessionize
from hoplake.scratch import staged_briefly
from hoplake.sources.service import ATTEMPT_KEY, is_rate_limited, is_server_error
from hoplake.streaming.batch_table import BatchTable, latest_by
from hoplake.streaming.job import StreamJob, cached, track_arrivals


class NewListings(StreamJob):
    """Appends the first valid sighting of each listing not in ``known_df`` to ``announcements``, exactly once.

    The known IDs are stored sorted on the first run, so each batch can look up only the IDs it contains.
    """

    DETAILS = ("name", *CITY_KEY, "brewery_type")

    def __init__(self, spark: SparkSession, root: str, known_df: DataFrame) -> None:
        super().__init__(spark, root)
        details_schema = ", ".join(f"{name} string" for name in self.DETAILS)
        self.announcements = BatchTable(
            spark,
            f"{root}/announcements",
            f"id string, sighting_id bigint, {details_schema}",
        )
        self._known = BatchTable(spark, f"{root}/known", "id string", sort_by="id")
        self._known.seed(known_df.select("id"))

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Emit each ID only in the first batch that contains a valid sighting of it."""
        first_sighting = F.min(struct(*RECENCY_COLUMNS, *self.DETAILS)).alias("first")
        arrivals_df = track_arrivals(
            LISTINGS.clean_valid(stream_df), ["id"], first_sighting
        )
        return arrivals_df.filter("is_new").select("id", "first.*").drop("fetched_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write an announcement for each newly seen ID that is not among the known IDs."""
        with staged_briefly(self.spark, batch_df) as incoming_df:
            known_df = self._known.read(before=0, only=incoming_df.select("id"))
            self.announcements.write(
                incoming_df.join(known_df, "id", "left_anti"), batch_id
            )


def _latest_time(clocks: DataFrame) -> DataFrame:
    return clocks.agg(F.max("micros").alias("micros"))


class StaleListings(StreamJob):
    """Tracks listings the API has not returned within ``stale_after``, and those in ``known_df`` it never returned.

    Staleness uses event time (the latest ``fetched_at`` so far), not processing time. All listings are stored
    sorted by ID, and fresh ones also by last-seen time, so each batch reads only the affected rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        known_df: DataFrame,
        stale_after: timedelta = timedelta(days=14),
    ) -> None:
        super().__init__(spark, root)
        schema = (
            "id string, last_seen_at timestamp_ntz, in_silver boolean, is_stale boolean"
        )
        self.patience = stale_after
        self._presence = BatchTable(
            spark, f"{root}/presence", schema, latest_by(["id"]), sort_by="id"
        )
        self._by_time = BatchTable(
            spark,
            f"{root}/by_time",
            "id string, seen_micros bigint",
            latest_by(["id"]),
            sort_by="seen_micros",
        )
        self._clock = BatchTable(spark, f"{root}/clock", "micros bigint", _latest_time)
        self._presence.seed(
            known_df.select(
                "id", lit(True).alias("in_silver"), lit(True).alias("is_stale")
            )
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Select the ID and fetch time. Null IDs become empty strings, as those rows still advance event time."""
        return stream_df.select(coalesce("id", lit("")).alias("id"), "fetched_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute staleness only for IDs that are in this batch or have just crossed the cutoff."""
        seen_micros = to_epoch_micros("last_seen_at")
        with cached(
            batch_df.groupBy("id").agg(F.max("fetched_at").alias("last_seen_at"))
        ) as seen_df:
            previous_cutoff, cutoff = self._advance_clock(
                seen_df.select(seen_micros.alias("micros")), batch_id
            )
            crossed_cutoff = (col("seen_micros") >= lit(previous_cutoff)) & (
                col("seen_micros") < lit(cutoff)
            )
            expired_df = self._by_time.unresolved(before=batch_id).filter(
                crossed_cutoff
            )
            existing_df = self._presence.read(
                before=batch_id,
                only=seen_df.select("id").union(expired_df.select("id")),
            )
            merged_df = (
                existing_df.drop("is_stale")
                .unionByName(seen_df.withColumn("in_silver", lit(False)))
                .groupBy("id")
                .agg(
                    F.max("last_seen_at").alias("last_seen_at"),
                    bool_or("in_silver").alias("in_silver"),
                )
            )
            with cached(
                merged_df.withColumn("is_stale", seen_micros < lit(cutoff))
            ) as status_df:
                self._presence.write(status_df, batch_id)
                fresh_df = status_df.filter(~col("is_stale"))
                self._by_time.write(
                    fresh_df.select("id", seen_micros.alias("seen_micros")), batch_id
                )

    def _advance_clock(self, times_df: DataFrame, batch_id: int) -> list[int | None]:
        """Store the latest event time and return the previous and new staleness cutoffs in epoch microseconds."""
        previous_df = self._clock.read(before=batch_id).withColumn(
            "before", col("micros")
        )
        max_times = (
            previous_df.unionByName(times_df, allowMissingColumns=True)
            .agg(F.max("before"), F.max("micros"))
            .first()
        )
        self._clock.write(
            self.spark.sql("SELECT CAST(? AS bigint) AS micros", [max_times[1]]),
            batch_id,
        )
        return [
            (
                None
                if micros is None
                else micros - self.patience // timedelta(microseconds=1)
            )
            for micros in max_times
        ]

    def stale(self) -> DataFrame:
        """Return each stale ID, its last-seen time (null if never seen) and whether it was in ``known_df``."""
        return (
            filter_valid_ids(self._presence.read()).filter("is_stale").drop("is_stale")
        )


class HourlyQualityMonitor(StreamJob):
    """Maintains counts of delivered rows and of distinct, invalid and late sightings per fetch hour in ``hours``."""

    def __init__(
        self, spark: SparkSession, root: str, late_after: timedelta = timedelta(hours=1)
    ) -> None:
        super().__init__(spark, root)
        schema = "hour_start timestamp_ntz, deliveries bigint, sightings bigint, invalid bigint, late bigint"
        self.late_after = late_after
        self.hours = BatchTable(
            spark, f"{root}/hours", schema, latest_by(["hour_start"])
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Count each row under its sighting ID to detect new sightings, and under a null ID for the hourly total."""
        flagged_df = stream_df.select(
            hour_start("fetched_at").alias("hour_start"),
            "sighting_id",
            (~is_complete()).alias("is_invalid"),
            (col("landed_at") > col("fetched_at") + lit(self.late_after)).alias(
                "is_late"
            ),
        )
        return track_arrivals(
            flagged_df.withColumn(
                "sighting_id", explode(array("sighting_id", lit(None)))
            ),
            ["hour_start", "sighting_id"],
            count("*").alias("rows_so_far"),
            bool_or("is_invalid").alias("is_invalid"),
            bool_or("is_late").alias("is_late"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add new sightings to the stored hourly metrics, no matter how late they arrive."""
        is_new = col("is_new") & isnotnull("sighting_id")
        metrics = {
            "sightings": is_new,
            "invalid": is_new & col("is_invalid"),
            "late": is_new & col("is_late"),
        }
        increments_df = batch_df.select(
            "hour_start",
            "rows_so_far",
            *(
                condition.cast("bigint").alias(name)
                for name, condition in metrics.items()
            ),
        )
        # The running count for the null sighting ID covers the whole hour, so it is always the maximum.
        hourly_df = (
            increments_df.unionByName(
                self.hours.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy("hour_start")
            .agg(
                F.max("rows_so_far").alias("deliveries"),
                *(F.sum(name).alias(name) for name in metrics),
            )
        )
        self.hours.write(hourly_df.filter(isnotnull("deliveries")), batch_id)


def find_failure_bursts(
    failures_df: DataFrame, max_gap: timedelta, min_failures: int
) -> DataFrame:
    """Sessionize each run's failed attempts into bursts, splitting on gaps longer than ``max_gap``."""
    exceeds_gap = col("next.requested_at") > col("requested_at") + lit(max_gap)
    sessions_df = sessionize(
        failures_df, ["run_id"], ["requested_at", *ATTEMPT_KEY], exceeds_gap
    )
    bursts_df = sessions_df.groupBy("run_id", "spell_no").agg(
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        count("*").alias("failures"),
        count_distinct("request_id").alias("requests"),
        count_if(is_rate_limited()).alias("rate_limited"),
    )
    return bursts_df.filter(col("failures") >= min_failures).drop("spell_no")


def _keep_latest_batch_per_run(bursts: DataFrame) -> DataFrame:
    batch_rank = rank().over(Window.partitionBy("run_id").orderBy(desc("batch_id")))
    return bursts.withColumn("age", batch_rank).filter(col("age") == 1).drop("age")


class ApiOutageMonitor(StreamJob):
    """Records each run's bursts of timeouts, rate-limit responses and server errors in ``alerts``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_gap: timedelta = timedelta(minutes=2),
        min_failures: int = 3,
    ) -> None:
        super().__init__(spark, root)
        failure_schema = "run_id bigint, request_id bigint, attempt_no int, requested_at timestamp_ntz, status_code int"
        burst_schema = (
            "run_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
            "failures bigint, requests bigint, rate_limited bigint"
        )
        self.max_gap = max_gap
        self.min_failures = min_failures
        self.alerts = BatchTable(
            spark, f"{root}/alerts", burst_schema, _keep_latest_batch_per_run
        )
        self._failures = BatchTable(
            spark, f"{root}/failures", failure_schema, resolve=lambda df: df
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Filter to failed API attempts."""
        failures_df = stream_df.filter(
            isnull("status_code") | is_rate_limited() | is_server_error()
        )
        return failures_df.select("run_id", *ATTEMPT_KEY, "requested_at", "status_code")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the bursts of each run with new failures, since a late-arriving failure can merge two bursts."""
        self._failures.write(batch_df.distinct(), batch_id)
        runs_df = batch_df.select("run_id").distinct()
        failures_df = salted_join(
            self._failures.read(before=batch_id + 1),
            runs_df,
            ["run_id"],
            ATTEMPT_KEY,
            "left_semi",
        )
        self.alerts.write(
            find_failure_bursts(failures_df, self.max_gap, self.min_failures), batch_id
        )
