"""Tests that compare the reports and audits with hand-computed results on a small dataset."""

from datetime import date, timedelta

import pytest

from hoplake.quality import queries as audits
from hoplake.reports import queries as reports
from tests.support import assert_rows
from tests.tables import (
    BASE_TIMESTAMP,
    make_bronze_line,
    make_listing,
    record,
    make_request_attempts,
    make_sighting,
    write_tables,
)

NORTH, SOUTH = (
    {"country": "X", "state_province": state} for state in ("North", "South")
)
MONDAY = date(2024, 12, 30)


def day(offset_days):
    return MONDAY + timedelta(offset_days)


def timestamp_after_days(offset_days):
    return BASE_TIMESTAMP + timedelta(offset_days)


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    contact_fields = {
        "has_website": True,
        "has_phone": True,
        "website_url": "https://www.Chain.example/a",
    }
    snapshot = [
        make_listing("a", (1.0, 2.0), **NORTH, city="Ash", **contact_fields),
        make_listing("b", **NORTH, city="Ash", brewery_type="bar"),
        make_listing("c", **NORTH, city=None, has_phone=True),
        make_listing(
            "d", **SOUTH, city="Elm", has_website=True, website_url="chain.example"
        ),
    ]
    sightings = [
        make_sighting(
            1,
            "b",
            0,
            **NORTH,
            city="ash",
            brewery_type="Planning",
            phone="555-01",
            latitude=3.0,
            longitude=4.0
        ),
        *[
            make_sighting(
                2, "b", 1, **NORTH, city="Ash", brewery_type="planning", phone="55501"
            )
        ]
        * 2,
        make_sighting(3, "b", 7, **SOUTH, city="Ash", brewery_type="bar"),
        make_sighting(4, "e", 1, **NORTH, city="Fir"),
        make_sighting(5, "f", 1, **NORTH, city=None, name=""),
    ]
    attempts = (
        make_request_attempts(1, (429,), (500,), (None,), (200, "[]"))
        + make_request_attempts(2, (404,)) * 2
    )
    line_specs = [
        *[(record("a"), 0), (record("a"), 1), (record("a"), 1)],
        *[(record("b"), 0), (record("b", name=None), 1)],
        *[(record("c"), 0), (record(""), 0), (" ", 0), ('{"id": "cut', 1)],
    ]
    lines = [
        make_bronze_line(line_id, *spec) for line_id, spec in enumerate(line_specs)
    ]
    tables = {
        "silver_snapshot": snapshot,
        "listing_sightings": sightings,
        "api_attempts": attempts,
    }
    return write_tables(tmp_path_factory.mktemp("small"), **tables, bronze_lines=lines)


EXPECTED = {
    reports.gold_rollup: [
        (0, None, None, None, None, 4, None),
        (1, "X", None, None, None, 4, 1.0),
        (2, "X", "North", None, None, 3, 0.75),
        (2, "X", "South", None, None, 1, 0.25),
        (3, "X", "North", "Ash", None, 2, 2 / 3),
        (3, "X", "North", None, None, 1, 1 / 3),
        (3, "X", "South", "Elm", None, 1, 1.0),
        (4, "X", "North", "Ash", "micro", 1, 0.5),
        (4, "X", "North", "Ash", "bar", 1, 0.5),
        (4, "X", "North", None, "micro", 1, 1.0),
        (4, "X", "South", "Elm", "micro", 1, 1.0),
    ],
    reports.type_mix_by_state: [
        ("X", "North", "micro", 2, 2 / 3, 0.75, 8 / 9),
        ("X", "North", "bar", 1, 1 / 3, 0.25, 4 / 3),
        ("X", "South", "micro", 1, 1.0, 0.75, 4 / 3),
    ],
    reports.top_cities_per_state: [
        ("X", "North", 1, "Ash", 2, 2 / 3, "bar"),
        ("X", "South", 1, "Elm", 1, 1.0, "micro"),
    ],
    reports.contact_coverage: [
        ("all", None, None, 4, 2, 2, 1, 1, 0.25),
        ("country", "X", None, 4, 2, 2, 1, 1, 0.25),
        ("type", None, "micro", 3, 2, 2, 1, 1, 1 / 3),
        ("type", None, "bar", 1, 0, 0, 0, 0, 0.0),
        ("country_type", "X", "micro", 3, 2, 2, 1, 1, 1 / 3),
        ("country_type", "X", "bar", 1, 0, 0, 0, 0, 0.0),
    ],
    reports.website_chains: [("chain.example", 2, 2, 1)],
    reports.listing_history: [
        (
            "b",
            1,
            "Alder Brewing",
            "planning",
            "Ash",
            "North",
            "X",
            "55501",
            None,
            timestamp_after_days(0),
            timestamp_after_days(7),
            2,
        ),
        (
            "b",
            2,
            "Alder Brewing",
            "bar",
            "Ash",
            "South",
            "X",
            None,
            None,
            timestamp_after_days(7),
            None,
            1,
        ),
        (
            "e",
            1,
            "Alder Brewing",
            "micro",
            "Fir",
            "North",
            "X",
            None,
            None,
            timestamp_after_days(1),
            None,
            1,
        ),
    ],
    reports.type_transitions: [(day(7), "X", "planning", "bar", 1, 1)],
    reports.gold_weekly_as_of: [
        (day(0), "X", "North", "planning", 1),
        (day(0), "X", "North", "micro", 1),
        (day(7), "X", "North", "micro", 1),
        (day(7), "X", "South", "bar", 1),
    ],
    reports.merged_best_record: [
        (
            "b",
            "Alder Brewing",
            "bar",
            None,
            "Ash",
            "South",
            None,
            "X",
            "55501",
            None,
            4.0,
            3.0,
            3,
        ),
        (
            "e",
            "Alder Brewing",
            "micro",
            None,
            "Fir",
            "North",
            None,
            "X",
            None,
            None,
            None,
            None,
            1,
        ),
        ("f", None, "micro", None, None, "North", None, "X", None, None, None, None, 1),
    ],
    reports.silver_change_feed: [
        ("a", "delete", None, "X", "North", None, None),
        ("b", "update", "state_province", "X", "North", "X", "South"),
        ("c", "delete", None, "X", "North", None, None),
        ("d", "delete", None, "X", "South", None, None),
        ("e", "insert", None, None, None, "X", "North"),
    ],
    reports.api_daily_health: [(day(0), 5, 1, 1, 1, 1, 1, 0.8, 12, 20)],
    reports.id_discovery_curve: [
        (day(0), 1, 1, 1, 1),
        (day(1), 3, 3, 2, 3),
        *((day(offset_days), 0, 0, 0, 3) for offset_days in range(2, 7)),
        (day(7), 1, 1, 0, 3),
    ],
    reports.source_size_estimate: [("X", 3, 2, 0, 4.0, 0.75)],
    audits.layer_reconciliation: [
        (day(0), 5, 1, 1, 2, 0, 1),
        (day(1), 4, 0, 1, 1, 1, 1),
    ],
    audits.daily_volume_alerts: [
        (day(0), 5, 0, None, "unknown"),
        (day(1), 4, 0, None, "unknown"),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, small_dir, query):
    assert_rows(query(spark, small_dir), EXPECTED[query])
