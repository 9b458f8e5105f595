"""Streaming counterparts of the bronze, silver and gold jobs."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, struct, to_date, when

from hoplake.entity import Entity
from hoplake.functions.json_text import array_elements
from hoplake.functions.logic import is_distinct_from
from hoplake.listings import (
    LISTINGS,
    RECENCY_COLUMNS,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    SILVER_SCHEMA,
    STATE_KEY,
    clean,
    filter_valid_ids,
    is_complete,
)
from hoplake.operators.changes import get_changed_counts
from hoplake.operators.dedup import keep_greatest
from hoplake.paths import OwnedFolder, StorePath
from hoplake.plans.compaction import get_compaction_progress, is_already_processed
from hoplake.plans.gold import move_gold, run_gold
from hoplake.plans.lake import Lake
from hoplake.scratch import staged_briefly
from hoplake.sources.catalog import publish_table
from hoplake.sources.json_lines import append_lines, list_files, stream_records
from hoplake.sources.parquet_table import empty_dataframe
from hoplake.sources.redo import VersionedText
from hoplake.sources.service import ATTEMPT_KEY, is_success
from hoplake.streaming.batch_table import BatchTable, latest_by
from hoplake.streaming.job import StreamJob, cached

_RECENCY_COLUMNS = "fetched_at timestamp_ntz, sighting_id bigint"


class BronzeLanding(StreamJob):
    """Writes the records of each API response to ``bronze`` exactly once, even if it is redelivered.

    A 2xx response whose body is not a JSON array is quarantined in the ``set_aside`` table. Batch jobs
    can append to the same bronze layer, which Spark's built-in file sink would not allow.
    """

    def __init__(self, spark: SparkSession, root: str, bronze: str) -> None:
        super().__init__(spark, root)
        attempt_schema = "request_id bigint, attempt_no int, requested_at timestamp_ntz"
        self.bronze = bronze
        self.set_aside = BatchTable(
            spark, f"{root}/set_aside", f"{attempt_schema}, body string"
        )
        self._handled = BatchTable(
            spark, f"{root}/handled", attempt_schema, resolve=lambda df: df
        )
        StorePath(spark, bronze).make_folder()
        # Batch IDs restart at 0 when the root is recreated, so each root needs its own unique ID.
        identity_path = StorePath(spark, root) / "identity"
        if not identity_path.exists():
            identity_path.write_text(uuid4().hex)
        self._identity = identity_path.read_text()

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Filter to successful API attempts."""
        return stream_df.filter(is_success()).select(
            *ATTEMPT_KEY, "requested_at", "body"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest or quarantine the responses that no earlier batch has processed."""
        # Duplicates share the original's timestamp, so file statistics let this filter skip most of the history.
        min_requested_at = batch_df.select(F.min("requested_at")).scalar()
        processed_df = self._handled.read(before=batch_id).filter(
            col("requested_at") >= min_requested_at
        )
        unprocessed_df = batch_df.dropDuplicates(ATTEMPT_KEY).join(
            processed_df, ATTEMPT_KEY, "left_anti"
        )
        with cached(
            unprocessed_df.withColumn("records", array_elements(col("body")))
        ) as responses_df:
            day = to_date("requested_at").alias("folder_date")
            line = explode("records").alias("line_text")
            append_lines(
                responses_df.select(day, line),
                self.bronze,
                once_as=f"{self._identity} batch {batch_id}",
            )
            self.set_aside.write(
                responses_df.filter(isnull("records")).drop("records"), batch_id
            )
            self._handled.write(responses_df.drop("body", "records"), batch_id)


class SilverUpsert(StreamJob):
    """Upserts each listing's latest valid sighting into the ``listings`` table and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, root: str, snapshot_df: DataFrame) -> None:
        """Seed the table from ``snapshot_df`` on the first run. Sightings take precedence over snapshot rows."""
        super().__init__(spark, root)
        schema = f"{SILVER_SCHEMA.toDDL()}, {_RECENCY_COLUMNS}"
        self.listings = BatchTable(
            spark, f"{root}/listings", schema, latest_by(LISTINGS.key, RECENCY_COLUMNS)
        )
        self.quarantine = BatchTable(
            spark, f"{root}/quarantine", f"{RECORD_SCHEMA.toDDL()}, {_RECENCY_COLUMNS}"
        )
        self.listings.seed(snapshot_df.select(*SILVER_SCHEMA.names))

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Select the record fields and the recency columns used for deduplication."""
        return stream_df.select(*RECORD_FIELDS, *RECENCY_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest valid row per ID. The table resolves by recency, so late data cannot replace newer rows."""
        self.listings.write(
            clean(
                keep_greatest(
                    batch_df.filter(is_complete()), LISTINGS.key, RECENCY_COLUMNS
                )
            ),
            batch_id,
        )
        self.quarantine.write(batch_df.filter(~is_complete()), batch_id)


class GoldCounts(StreamJob):
    """Maintains listing counts per state and type, based on each listing's latest sighting."""

    GROUP = (*STATE_KEY, "brewery_type")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        group_schema = ", ".join(f"{name} string" for name in self.GROUP)
        member_schema = (
            f"id string, {_RECENCY_COLUMNS}, counted_in struct<{group_schema}>"
        )
        self._members = BatchTable(
            spark,
            f"{root}/members",
            member_schema,
            latest_by(["id"], RECENCY_COLUMNS),
            sort_by="id",
        )
        self._counts = BatchTable(
            spark,
            f"{root}/counts",
            f"{group_schema}, {LISTINGS.count_name} bigint",
            latest_by(self.GROUP),
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Map each sighting to its grouping key, or to null if the sighting is invalid."""
        group_key = when(col("is_valid"), struct(*self.GROUP))
        return LISTINGS.clean_marked(filter_valid_ids(stream_df)).select(
            "id", *RECENCY_COLUMNS, group_key.alias("counted_in")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """For each listing that changed groups, decrement the old group's count and increment the new group's."""
        with cached(keep_greatest(batch_df, ["id"], RECENCY_COLUMNS)) as incoming_df:
            existing_df = self._members.read(
                before=batch_id, only=incoming_df.select("id")
            ).select(
                "id",
                struct(*RECENCY_COLUMNS).alias("known_as_of"),
                col("counted_in").alias("old"),
            )
            changes_df = (
                incoming_df.join(existing_df, "id", "left")
                .withColumnRenamed("counted_in", "new")
                .filter(
                    isnull("known_as_of")
                    | (struct(*RECENCY_COLUMNS) > col("known_as_of"))
                )
                .filter(is_distinct_from("old", "new"))
            )
            counts_df = get_changed_counts(
                self._counts.read(before=batch_id), changes_df, LISTINGS.count_name
            )
            self._members.write(incoming_df, batch_id)
            self._counts.write(
                counts_df.select(*self.GROUP, LISTINGS.count_name), batch_id
            )

    def counts(self) -> DataFrame:
        """Return the stored counts, excluding empty groups."""
        return self._counts.read().filter(col(LISTINGS.count_name) > 0)


class IncrementalRefresh(StreamJob):
    """Incrementally updates silver and gold to match a full rebuild, reading each bronze file only once.

    The streaming state holds the highest-precedence raw record per key, even if it is incomplete. This
    prevents an older, late-arriving record from restoring a listing that a rebuild would drop.
    """

    def __init__(
        self, spark: SparkSession, lake: Lake, entity: Entity = LISTINGS
    ) -> None:
        super().__init__(spark, str(StorePath(spark, lake.silver).beside("stream")))
        self.lake, self.entity = lake, entity
        self._silver = entity.silver_table(spark, lake.silver)
        self._gold = entity.gold_table(spark, lake.gold)

    def run(self) -> None:
        """Process the bronze files added since the last run, then stop.

        A compacted file is skipped if the last run succeeded and had already read all the files it replaces.
        """
        bronze = self.lake.bronze
        progress_log = VersionedText(StorePath(self.spark, self.root) / "endings")
        last_progress, skip = progress_log.last(), None
        if last_progress and int(last_progress) < get_compaction_progress(
            self.spark, bronze
        ):
            skip = is_already_processed(
                bronze, self.files_taken_up(), int(last_progress)
            )
        progress_log.add("")
        self.catch_up(
            stream_records(self.spark, bronze, self.entity.record_schema, skip)
        )
        progress_log.add(str(get_compaction_progress(self.spark, bronze)))

        # Micro-batches normally write the tables, but none is triggered when there are no new files.
        has_silver = StorePath(self.spark, self.lake.silver).exists()
        if not has_silver and list_files(self.spark, self.lake.bronze).isEmpty():
            self._silver.replace(empty_dataframe(self.spark, self.entity.silver_schema))
        if not self._gold.is_complete():
            self._recount_gold()
        for table, name in (
            (self._silver, self.lake.silver_name),
            (self._gold, self.lake.gold_name),
        ):
            if name:
                publish_table(table, name)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the record with the highest precedence."""
        key = self.entity.key
        precedence = self.entity.precedence
        value_columns = [
            name
            for name in self.entity.record_schema.names
            if name not in (*key, *precedence)
        ]
        deduplicated_df = stream_df.groupBy(*key).agg(
            F.max(struct(*precedence, *value_columns)).alias("winner")
        )
        return self.entity.clean_marked(deduplicated_df.select(*key, "winner.*"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the updated records into silver and apply the resulting deltas to gold.

        An incomplete record deletes its key. A marker flags gold while it may lag behind silver. If a batch
        finds a marker left by a failed attempt, the deltas are unrecoverable, so it recomputes gold in full.
        """
        gold_folder = StorePath(self.spark, self.lake.gold)
        is_in_sync = (
            batch_id > 0
            and self._gold.is_complete()
            and not gold_folder.glob("_behind-*")
        )
        dirty_marker = OwnedFolder(gold_folder, "_behind")
        dirty_marker.make_folder()
        if batch_id == 0:
            with staged_briefly(self.spark, batch_df.filter("is_valid")) as valid_df:
                self._silver.replace(valid_df)
        else:
            update_gold = (
                partial(move_gold, self._gold, entity=self.entity)
                if is_in_sync
                else None
            )
            self._silver.merge(batch_df, self.entity.key, ~col("is_valid"), update_gold)
        if not is_in_sync:
            self._recount_gold()
        dirty_marker.discard()

    def _recount_gold(self) -> None:
        run_gold(self.spark, self.lake.silver, self.lake.gold, None, self.entity)
