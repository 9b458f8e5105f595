"""Test that streaming jobs reach the same final state regardless of arrival order or failure point."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit, sequence

from hoplake.listings import LISTINGS
from hoplake.plain_sql import render_sql
from hoplake.plans.compaction import run_compaction
from hoplake.plans.lake import Lake
from hoplake.scratch import create_scratch_folder
from hoplake.sources.json_lines import append_lines
from hoplake.streaming import queries
from hoplake.streaming.batch_table import BatchTable, latest_by
from hoplake.streaming.layers import (
    BronzeLanding,
    GoldCounts,
    IncrementalRefresh,
    SilverUpsert,
)
from hoplake.streaming.monitors import ApiOutageMonitor, NewListings, StaleListings
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_files,
    open_tables,
    collect_sorted_rows,
    rows_scanned,
)
from tests.tables import (
    BASE_TIMESTAMP,
    batch,
    make_table_df,
    make_bronze_line,
    make_listing,
    record,
    make_request_attempts,
    make_sighting,
)


def feed_stream(job, input_dir, rows):
    rows.write.mode("append").parquet(str(input_dir))
    job.catch_up(job.spark.readStream.schema(rows.schema).parquet(str(input_dir)))


def crash_after_next_batch(job):
    """Inject a one-time failure after the next batch is written but before Spark commits it to the checkpoint."""
    original_write_batch = job.write_batch

    def write_and_crash(rows, batch_id):
        job.write_batch = original_write_batch
        original_write_batch(rows, batch_id)
        raise OSError("lost power")

    job.write_batch = write_and_crash
    return pytest.raises(StreamingQueryException, match="lost power")


def rough_replay(job, rows, arrived_at):
    """Replay rows in random order, spreading duplicates across three batches, and crash during the second."""
    # Lower the threshold so the job's tables compact their history within three batches.
    tables = {
        name: table
        for name, table in vars(job).items()
        if isinstance(table, BatchTable)
    }
    vars(job).update(
        {name: replace(table, fold_after=2) for name, table in tables.items()}
    )
    shuffled_rows = collect_sorted_rows(rows)
    input_dir = create_scratch_folder(job.spark, "inbox")
    random.Random(8).shuffle(shuffled_rows)
    first_df, second_df, third_df = (
        job.spark.createDataFrame(shuffled_rows[start::3], rows.schema)
        for start in range(3)
    )
    feed_stream(job, input_dir, first_df)
    with crash_after_next_batch(job):
        feed_stream(job, input_dir, second_df)
    feed_stream(job, input_dir, third_df)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_land_bronze,
        queries.stream_silver_upsert,
        queries.stream_gold_counts,
        queries.stream_stale_listings,
        queries.stream_hourly_quality,
        queries.stream_api_outages,
    ],
)
def test_result_matches_sql_with_out_of_order_rows_and_batch_retry(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(queries, "replay", rough_replay)
    assert_matches_sql(query(spark, odd_dir), render_sql(query.__name__), odd_dir)


def test_each_new_listing_is_emitted_once_from_a_valid_sighting(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(queries, "replay", rough_replay)
    announcements_df = queries.stream_new_listings(spark, data_dir)
    sightings = open_tables(data_dir).sql(render_sql("cleaned_sightings"))
    eligible = sightings.filter(
        "is_valid AND id NOT IN (SELECT id FROM silver_snapshot)"
    )
    eligible = set(eligible.select(*announcements_df.columns).fetchall())
    assert set(collect_sorted_rows(announcements_df)) <= eligible
    assert_rows(announcements_df.select("id"), {row[:1] for row in eligible})


def test_uses_rocksdb_state_store_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hoplake.streaming.job.is_local", lambda spark: False)
    job = NewListings(
        spark, f"{tmp_path}/job", make_table_df(spark, "silver_snapshot", [])
    )
    for sighting_id in (1, 2):
        feed_stream(
            job,
            tmp_path / "inbox",
            make_table_df(
                spark, "listing_sightings", [make_sighting(sighting_id, "a")]
            ),
        )
    assert_rows(job.announcements.read().select("id", "sighting_id"), [("a", 1)])
    assert list(tmp_path.glob("job/checkpoint/state/**/*.changelog"))


def test_bronze_landing_quarantines_invalid_responses(spark, tmp_path):
    job = BronzeLanding(spark, f"{tmp_path}/job", f"{tmp_path}/bronze")
    for _ in range(2):
        feed_stream(
            job,
            tmp_path / "inbox",
            make_table_df(
                spark,
                "api_attempts",
                make_request_attempts(1, (500, "x"), (200, "{}"), batch(1)),
            ),
        )
    assert_rows(job.set_aside.read().select("attempt_no", "body"), [(1, "{}")])


def test_upsert_quarantines_invalid_rows_and_is_seeded_only_once(spark, tmp_path):
    batches = [
        [make_sighting(2, "a", 5, name="Newest")],
        [make_sighting(1, "a", name="Late"), make_sighting(3, "a", 9, name="")],
    ]
    for rows, snapshot in zip(
        batches, [[make_listing("a"), make_listing("b")], [make_listing("ignored")]]
    ):
        job = SilverUpsert(
            spark, f"{tmp_path}/job", make_table_df(spark, "silver_snapshot", snapshot)
        )
        feed_stream(
            job, tmp_path / "inbox", make_table_df(spark, "listing_sightings", rows)
        )
    assert_rows(
        job.listings.read().select("id", "name"),
        [("a", "Newest"), ("b", "Alder Brewing")],
    )
    assert_rows(job.quarantine.read().select("sighting_id", "name"), [(3, "")])


def test_stale_listings_are_updated_after_each_batch(spark, tmp_path):
    job = StaleListings(
        spark,
        f"{tmp_path}/job",
        make_table_df(spark, "silver_snapshot", [make_listing("stored")]),
    )
    steps = [
        (make_sighting(1, "a"), {"stored"}),
        (make_sighting(2, None, days=15), {"stored", "a"}),
        (make_sighting(3, "stored", days=1), {"a"}),
        (make_sighting(4, "a", days=16), {"stored"}),
    ]
    for row, expected_ids in steps:
        feed_stream(
            job, tmp_path / "inbox", make_table_df(spark, "listing_sightings", [row])
        )
        assert {listing.id for listing in job.stale().collect()} == expected_ids


def test_late_arriving_failure_merges_two_outage_windows(spark, tmp_path):
    job = ApiOutageMonitor(spark, f"{tmp_path}/job")
    errors = [(500,)] * 3
    feed_stream(
        job,
        tmp_path / "inbox",
        make_table_df(
            spark,
            "api_attempts",
            make_request_attempts(1, *errors)
            + make_request_attempts(2, *errors, at=240),
        ),
    )
    assert job.alerts.read().count() == 2
    feed_stream(
        job,
        tmp_path / "inbox",
        make_table_df(spark, "api_attempts", make_request_attempts(3, (429,), at=121)),
    )
    assert_rows(
        job.alerts.read().drop("run_id", "last_at"), [(BASE_TIMESTAMP, 7, 3, 1)]
    )


def test_incremental_refresh_applies_partition_moves_and_deletes_but_ignores_stale_records(
    spark,
):
    lake = Lake.scratch(spark)

    def append_and_create_job(*lines):
        append_lines(make_table_df(spark, "bronze_lines", list(lines)), lake.bronze)
        return IncrementalRefresh(spark, lake)

    append_and_create_job(
        *(
            make_bronze_line(0, record(key, state_province=key))
            for key in ("moves", "spoils", "stays")
        )
    ).run()
    job = append_and_create_job(
        make_bronze_line(0, record("moves", state_province="stays"), 2),
        make_bronze_line(0, record("spoils", name=""), 2),
    )
    with crash_after_next_batch(job):
        job.run()
    IncrementalRefresh(spark, lake).run()
    files_before = data_files(lake.silver)
    append_and_create_job(
        make_bronze_line(0, record("moves"), 1),
        make_bronze_line(0, record("spoils"), 1),
    ).run()

    assert data_files(lake.silver) == files_before
    silver_df = spark.table(str(lake.silver_name))
    gold_df = spark.table(str(lake.gold_name))
    assert_rows(
        silver_df.select("id", "state_province"),
        [("moves", "Stays"), ("stays", "Stays")],
    )
    assert_rows(gold_df.select("state_province", LISTINGS.count_name), [("Stays", 2)])


def test_incremental_refresh_updates_gold_without_recounting_and_skips_compacted_history(
    spark, monkeypatch
):
    lake = Lake.scratch(spark).unpublished()
    job = IncrementalRefresh(spark, lake)

    def append_to_bronze(*lines):
        append_lines(make_table_df(spark, "bronze_lines", list(lines)), lake.bronze)

    append_to_bronze(
        make_bronze_line(0, record("a")), make_bronze_line(0, record("b"), 1)
    )
    append_to_bronze(
        make_bronze_line(0, record("c")),
        make_bronze_line(
            0,
            '{"id": "d", "name": "n", "country": "c", "state": "s", "phone": {"a": 1,}}',
        ),
    )
    job.run()
    append_to_bronze(make_bronze_line(0, record("a", city="Elm"), 1))
    assert len(run_compaction(spark, lake.bronze)) == 2

    # Write a sentinel record to the first day's compacted file; it would appear in gold if the file were read.
    [compacted_file] = Path(lake.bronze.removeprefix("file:")).glob("*/*/day=30/part-*")
    compacted_file.write_text(make_bronze_line(0, record("smuggled"))["line_text"])
    monkeypatch.setattr(job, "_recount_gold", None)
    job.run()
    gold_df = LISTINGS.gold_table(spark, lake.gold).read()
    assert_rows(
        gold_df.select("city", LISTINGS.count_name), [("Elm", 1), ("Port Alder", 2)]
    )


def test_failed_batch_lines_are_not_lost_after_compaction(spark):
    lake = Lake.scratch(spark).unpublished()
    job = IncrementalRefresh(spark, lake)
    append_lines(
        make_table_df(spark, "bronze_lines", [make_bronze_line(0, record("a"))]),
        lake.bronze,
    )
    job.run()
    append_lines(
        make_table_df(spark, "bronze_lines", [make_bronze_line(0, record("b"))]),
        lake.bronze,
    )
    job.write_batch = lambda rows, batch_id: None
    with crash_after_next_batch(job):
        job.run()
    run_compaction(spark, lake.bronze)
    IncrementalRefresh(spark, lake).run()
    assert_rows(
        LISTINGS.silver_table(spark, lake.silver).read().select("id"), [("a",), ("b",)]
    )


@pytest.mark.parametrize("kind", [GoldCounts, NewListings, StaleListings])
def test_single_row_batch_avoids_full_state_scan(spark, tmp_path, monkeypatch, kind):
    single_row_df = make_table_df(
        spark, "listing_sightings", [make_sighting(0, "77777 new", days=1)]
    )
    seed_df = single_row_df.withColumn(
        "id", explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
    )
    job = kind(spark, f"{tmp_path}/job", *([] if kind is GoldCounts else [seed_df]))
    feed_stream(job, tmp_path / "inbox", seed_df)
    original_read, lookups = BatchTable.read, []

    def spy_read(*args, **kwargs):
        lookups.append(original_read(*args, **kwargs))
        return lookups[-1]

    monkeypatch.setattr(BatchTable, "read", spy_read)
    feed_stream(job, tmp_path / "inbox", single_row_df)
    assert 0 < sum(map(rows_scanned, lookups)) < 10_000


def test_incremental_refresh_rebuilds_missing_gold_table_without_new_files(spark):
    lake = Lake.scratch(spark).unpublished()
    append_lines(
        make_table_df(spark, "bronze_lines", [make_bronze_line(0, record("a"))]),
        lake.bronze,
    )
    for gold_path in (lake.gold, f"{lake.gold}_moved"):
        IncrementalRefresh(spark, replace(lake, gold=gold_path)).run()
        assert_rows(
            LISTINGS.gold_table(spark, gold_path).read().select(LISTINGS.count_name),
            [(1,)],
        )


def test_batch_table_compacts_history_and_rejects_mismatched_checkpoint(
    spark, tmp_path
):
    schema = "id string, size bigint"
    table = BatchTable(spark, str(tmp_path), schema, latest_by(["id"]), fold_after=3)
    for batch_id in [0, 1, 2, 3, 3, 4]:
        table.write(
            spark.createDataFrame([("all", batch_id), (f"only {batch_id}", 0)], schema),
            batch_id,
        )
    assert_rows(
        table.read(), [("all", 4), *((f"only {batch_id}", 0) for batch_id in range(5))]
    )
    assert_rows(
        table.read(before=2, only=spark.createDataFrame([("all",)], "id string")),
        [("all", 1)],
    )
    assert {row.batch_id for row in table.unresolved().collect()} == {3, 4}
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.write(table.read(), 0)
