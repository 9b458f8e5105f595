"""Tests for the audit jobs' output tables and pass/fail results, using synthetic corrupt records."""

import pytest

from hoplake.quality.bronze_audit import run_quarantine
from hoplake.quality.cleaning_audit import run_rejects
from hoplake.quality.silver_audit import run_quality_gate
from tests.support import assert_rows
from tests.tables import (
    make_table_df,
    make_bronze_line,
    make_listing,
    record,
    make_sighting,
)


def test_every_line_is_either_accepted_or_quarantined(spark, tmp_path):
    contents = [
        record("good", latitude=4, longitude=None, unknown=1),
        '{"id": 7, "id": "repeated"}',
        record(7, phone=[], latitude="4"),
        '{"id": "a"} and more',
        '{"id": "a",}',
        '{"latitude": NaN}',
        '[{"id": "a"}]',
        "\t",
    ]
    lines_df = make_table_df(
        spark,
        "bronze_lines",
        [
            make_bronze_line(line_id, content)
            for line_id, content in enumerate(contents)
        ],
    )
    report = run_quarantine(lines_df, f"{tmp_path}/accepted", f"{tmp_path}/quarantine")
    assert (report.accepted_count, report.rejected_count) == (2, 6)
    assert_rows(
        report.accepted.read().select("id", "latitude"),
        [("good", 4.0), ("repeated", None)],
    )
    assert_rows(
        report.rejected.read().select("line_id", "reason", "bad_fields"),
        [
            (2, "wrong_type", "id,latitude,phone"),
            *((line_id, "malformed", None) for line_id in (3, 4, 5)),
            (6, "not_object", None),
            (7, "blank", None),
        ],
    )


def test_rejected_listings_are_quarantined_with_raw_values(spark, tmp_path):
    rows = [
        make_sighting(1, "a"),
        *[make_sighting(2, "a", name="", country=" ", city="rAw")] * 2,
        make_sighting(3, "b"),
    ]
    quarantine_df = run_rejects(
        make_table_df(spark, "listing_sightings", rows), f"{tmp_path}/rejects"
    ).read()
    assert_rows(
        quarantine_df.select("id", "city", "missing_fields", "valid_copies"),
        [("a", "rAw", "name,country", 1)],
    )


@pytest.mark.parametrize(("tolerance", "passed"), [(0.29, True), (0.28, False)])
def test_quality_gate_tolerance_is_inclusive(spark, tmp_path, tolerance, passed):
    rows = [
        make_listing(str(i), city=None if i < 29 else "Port Alder") for i in range(99)
    ]
    rows.append(make_listing("both", name=" ", has_phone=True))
    report = run_quality_gate(
        make_table_df(spark, "silver_snapshot", rows), f"{tmp_path}/failures", tolerance
    )
    assert report.passed is passed
    missing_city_failures = [(str(i), "missing_city") for i in range(29)]
    assert_rows(
        report.failures.read(),
        [*missing_city_failures, ("both", "blank_name"), ("both", "phone_flag")],
    )
