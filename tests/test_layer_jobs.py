"""Tests for the silver, gold and refresh jobs, using synthetic records, malformed lines and injected failures."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from hoplake.listings import LISTINGS
from hoplake.plans import refresh
from hoplake.plans.gold import run_gold, run_gold_update
from hoplake.plans.lake import Lake
from hoplake.plans.refresh import RunJournal, StageFailedError, run_refresh
from hoplake.plans.silver import run_silver
from hoplake.sources.inputs import load
from hoplake.sources.json_lines import append_lines, read_lines
from hoplake.sources.parquet_table import IncompleteTableError
from hoplake.sources.service import RecordedService
from tests.support import assert_rows, collect_sorted_rows
from tests.tables import (
    batch,
    make_table_df,
    make_bronze_line,
    make_listing,
    record,
    make_request_attempts,
)

STAGES = ("bronze", "silver", "gold")
STATE = ("Federated Marlands", "West Calvora")


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def service(spark):
    return RecordedService(
        make_table_df(
            spark,
            "api_attempts",
            make_request_attempts(1, batch(record("a"), record("a"), record("b"))),
        )
    )


def test_silver_applies_cleaning_rules_in_order(spark, lake):
    cleaning_cases = {
        "tidied": (
            {
                "brewery_type": " MICRO",
                "city": "  PORT alder ",
                "country": " isle OF man",
                "name": " ",
            },
            {
                "brewery_type": " micro",
                "city": "Port Alder",
                "country": "Isle Of Man",
                "name": " ",
            },
        ),
        "filled": (
            {
                "street": "2 Side Rd",
                "state_province": None,
                "state": "KÄRNTEN ",
                "latitude": 45.0,
            },
            {
                "address_1": "2 Side Rd",
                "state_province": "Kärnten",
                "has_geolocation": False,
            },
        ),
        "emptied": (
            {
                "address_1": "",
                "street": "3 Side Rd",
                "city": "  ",
                "phone": "",
                "website_url": "",
            },
            {
                "address_1": None,
                "city": None,
                "phone": None,
                "has_phone": True,
                "has_website": True,
            },
        ),
        "digits": (
            {
                "postal_code": "K0A 1B1",
                "phone": "none",
                "longitude": 999,
                "latitude": 0,
            },
            {
                "cleaned_postal_code": "011",
                "cleaned_phone": None,
                "phone": "none",
                "has_geolocation": True,
            },
        ),
        "drifted": (
            {"phone": 5550100, "longitude": "14.3", "latitude": 46.6, "extra": 1},
            {"phone": "5550100", "longitude": None, "latitude": 46.6},
        ),
    }
    invalid_records = [
        record("empty state", state_province="", state="Oregon"),
        record("empty name", name=""),
        record("blank country", country="  "),
        record(""),
        record(None),
        '{"id": "cut", "name":',
    ]
    contents = [
        record(listing_id, **raw) for listing_id, (raw, _) in cleaning_cases.items()
    ] * 2 + invalid_records
    append_lines(
        make_table_df(
            spark,
            "bronze_lines",
            [make_bronze_line(0, content) for content in contents],
        ),
        lake.bronze,
    )
    run_silver(spark, lake.bronze, lake.silver, lake.silver_name)

    silver_rows = spark.table(str(lake.silver_name)).collect()
    assert sorted(row.id for row in silver_rows) == sorted(cleaning_cases)
    for row in silver_rows:
        expected = cleaning_cases[row.id][1]
        assert {column: row[column] for column in expected} == expected


def test_prefilter_does_not_change_validity_flags(spark, data_dir):
    sightings_df = load(spark, data_dir, "listing_sightings")
    unscreened_entity = replace(LISTINGS, screen=None)
    validity_dfs = [
        entity.clean_marked(sightings_df).select("sighting_id", "is_valid")
        for entity in (LISTINGS, unscreened_entity)
    ]
    assert_rows(validity_dfs[0], collect_sorted_rows(validity_dfs[1]))


def test_jobs_fail_on_missing_input(spark, lake):
    with pytest.raises(AnalysisException):
        run_silver(spark, lake.bronze, lake.silver)
    with pytest.raises(IncompleteTableError):
        run_gold(spark, lake.silver, lake.gold)


def test_second_refresh_appends_to_bronze_without_changing_gold(spark, lake, service):
    for run_count in (1, 2):
        run_refresh(spark, service, lake)
        assert read_lines(spark, lake.bronze).count() == 3 * run_count
        assert_rows(
            spark.table(str(lake.gold_name)), [(*STATE, "Port Alder", "micro", 2)]
        )


def inject_failure_after_stage(monkeypatch, stage, times):
    job = getattr(refresh, f"run_{stage}")
    failures = iter(range(1, times + 1))

    def run_flaky_job(*args, **kwargs):
        job(*args, **kwargs)
        if next(failures, None):
            raise OSError("disk full")

    monkeypatch.setattr(refresh, f"run_{stage}", run_flaky_job)


def test_bronze_stage_retry_is_idempotent(spark, lake, service, monkeypatch):
    inject_failure_after_stage(monkeypatch, "bronze", times=1)
    journal = run_refresh(spark, service, lake)
    assert list(map(journal.tries, STAGES)) == [2, 1, 1]
    assert read_lines(spark, lake.bronze).count() == 3


def test_refresh_reports_failed_stage_stops_and_can_resume(
    spark, lake, service, monkeypatch
):
    inject_failure_after_stage(monkeypatch, "silver", times=2)
    run_id = "2025-01-01T12:00/daily"
    with pytest.raises(StageFailedError, match="silver.*disk full"):
        run_refresh(spark, service, lake, run_id=run_id)
    assert list(map(RunJournal(spark, lake, run_id).tries, STAGES)) == [1, 2, 0]

    assert list(
        map(run_refresh(spark, service, lake, run_id=run_id).tries, STAGES)
    ) == [1, 3, 1]
    assert read_lines(spark, lake.bronze).count() == 3


def test_gold_updates_are_idempotent_and_remove_empty_groups(spark, lake):
    def make_silver_df(**city_by_id):
        return make_table_df(
            spark,
            "silver_snapshot",
            [
                make_listing(listing_id, city=city)
                for listing_id, city in city_by_id.items()
            ],
        )

    before_df = make_silver_df(a="Old", b=None, c="Still")
    after_df = make_silver_df(a=None, b=None, c="Still", d="New")
    gold_table = LISTINGS.gold_table(spark, lake.gold)
    gold_table.replace(LISTINGS.summarise(before_df))
    first_update_rows = collect_sorted_rows(
        run_gold_update(before_df, make_silver_df(a=None, d="New"), lake.gold, "monday")
    )
    run_gold_update(after_df, make_silver_df(e="New"), lake.gold, "tuesday")

    assert_rows(
        run_gold_update(
            before_df, make_silver_df(a=None, d="New"), lake.gold, "monday"
        ),
        first_update_rows,
    )
    assert_rows(
        gold_table.read().select("city", "total_breweries"),
        [(None, 2), ("Still", 1), ("New", 2)],
    )
