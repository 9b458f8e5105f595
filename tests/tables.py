"""Small input tables for the tests. All names, numbers and malformed strings are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from hoplake.events import EVENTS
from hoplake.listings import RECORD_SCHEMA, SILVER_SCHEMA

BASE_TIMESTAMP = datetime(2024, 12, 30, 12)

_TIME, _TEXT = pa.timestamp("us"), pa.string()
SCHEMAS = {
    "listing_sightings": pa.schema(
        [
            ("sighting_id", pa.int64()),
            ("fetched_at", _TIME),
            ("landed_at", _TIME),
            *to_arrow_schema(RECORD_SCHEMA),
        ]
    ),
    "bronze_lines": pa.schema(
        {
            "line_id": pa.int64(),
            "folder_date": pa.date32(),
            "landed_at": _TIME,
            "line_text": _TEXT,
        }
    ),
    "api_attempts": pa.schema(
        {
            "request_id": pa.int64(),
            "attempt_no": pa.int32(),
            "run_id": pa.int64(),
            "requested_at": _TIME,
        }
        | {
            "elapsed_ms": pa.int32(),
            "status_code": pa.int32(),
            "retry_after": _TEXT,
            "body": _TEXT,
        }
    ),
    "ingest_runs": pa.schema(
        {"run_id": pa.int64(), "started_at": _TIME}
        | dict.fromkeys(
            ["num_requests", "start_year", "end_year", "source_kind", "target_kind"],
            _TEXT,
        )
    ),
    "silver_snapshot": to_arrow_schema(SILVER_SCHEMA),
    "catalog_partitions": pa.schema(
        {
            "partition_id": pa.int64(),
            "country": _TEXT,
            "state_province": _TEXT,
            "registered_at": _TIME,
        }
    ),
    "events": to_arrow_schema(EVENTS.record_schema),
}

_LISTING_DEFAULTS = {
    "name": "Alder Brewing",
    "brewery_type": "micro",
    "city": "Port Alder",
    "state_province": "West Calvora",
    "country": "Federated Marlands",
}


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table. Omitted columns are null."""
    schema = SCHEMAS[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, schema),
        from_arrow_schema(schema, prefer_timestamp_ntz=True),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def record(listing_id: object, **fields: object) -> dict:
    """Build a raw listing record, using valid defaults unless overridden by ``fields``."""
    return {"id": listing_id, **_LISTING_DEFAULTS, **fields}


def make_sighting(
    sighting_id: int,
    listing_id: str | None,
    days: float = 0,
    late: float = 1,
    **fields: object,
) -> dict:
    """Build a sighting fetched ``days`` after ``BASE_TIMESTAMP`` with a landing delay of ``late`` seconds."""
    fetched_at = BASE_TIMESTAMP + timedelta(days=days)
    timestamps = {
        "fetched_at": fetched_at,
        "landed_at": fetched_at + timedelta(seconds=late),
    }
    return {"sighting_id": sighting_id, **timestamps, **record(listing_id, **fields)}


def make_listing(
    listing_id: str,
    at: tuple[float | None, float | None] = (None, None),
    **fields: object,
) -> dict:
    """Build a silver row, with ``at`` as its (latitude, longitude)."""
    flags = {
        "has_website": False,
        "has_phone": False,
        "has_geolocation": None not in at,
    }
    return {**flags, **record(listing_id, latitude=at[0], longitude=at[1], **fields)}


def make_bronze_line(
    line_id: int, content: dict | str, days: int = 0, delay_days: int = 0
) -> dict:
    """Build a bronze line in the date partition ``days`` after ``BASE_TIMESTAMP``."""
    text = content if isinstance(content, str) else json.dumps(content)
    day = BASE_TIMESTAMP + timedelta(days=days)
    return {
        "line_id": line_id,
        "folder_date": day.date(),
        "landed_at": day + timedelta(delay_days),
        "line_text": text,
    }


def make_request_attempts(
    request_id: int, *responses: tuple, run_id: int = 1, at: float = 0, gap: float = 1
) -> list[dict]:
    """Build one attempt per (status, body, Retry-After) response, starting ``at`` seconds after ``BASE_TIMESTAMP``."""
    return [
        {
            "request_id": request_id,
            "attempt_no": attempt_no,
            "run_id": run_id,
            "requested_at": BASE_TIMESTAMP + timedelta(seconds=at + attempt_no * gap),
            "elapsed_ms": 10 * request_id + attempt_no,
            **dict(zip(["status_code", "body", "retry_after"], response)),
        }
        for attempt_no, response in enumerate(responses)
    ]


def batch(*records: object) -> tuple[int, str]:
    """Build an HTTP 200 response whose body is a JSON array of ``records``."""
    return 200, json.dumps(records, indent=1)


def _make_edge_case_sightings() -> list[dict]:
    sighting_ids = count(1)

    def make_row(
        listing_id: str | None, *time_offsets: float, **fields: object
    ) -> dict:
        return make_sighting(next(sighting_ids), listing_id, *time_offsets, **fields)

    rows = [
        make_row(
            "a",
            city="  PORT alder ",
            brewery_type="MICRO",
            phone="+1 (555) 010-0001",
            postal_code="01234-56",
        ),
        make_row("a", 1, 3600, brewery_type="closed", latitude=1.5, longitude=2.5),
        make_row(
            "a", 1, 3600.000001, brewery_type=" Micro", latitude=7.0, website_url=""
        ),
        make_row(
            "a",
            22,
            -0.0005,
            state_province=None,
            state="007 ",
            street="1 Side Rd",
            phone="５５５",
        ),
        make_row(
            "A",
            -3,
            30 * 86400,
            name='Quote " and\nbreak \\ 🍺',
            city="ELM-HAVEN",
            postal_code="Z0Q 4D1",
        ),
        make_row(
            "a ",
            name=" ",
            city="\tport alder",
            country="federated\xa0marlands",
            latitude=1e-7,
            longitude=999.0,
        ),
        make_row("spoilt"),
        make_row("spoilt", 9, name=""),
        make_row("mended", country="  "),
        make_row("mended", 2, 40 * 86400, address_1="", street="unused", phone=""),
        make_row(
            "unfilled",
            state_province="",
            state="West Calvora",
            latitude=10.0,
            longitude=20.0,
        ),
        make_row(
            "stateless",
            state_province=None,
            city=None,
            latitude=float("inf"),
            longitude=0.0,
        ),
        make_row("abroad", state_province=" ", country="Nowhere"),
        make_row("tie", brewery_type=None, city=None),
        make_row("tie", brewery_type="", city="  "),
        make_row("just fresh", 54.6),
        make_row("just stale", 54.5999999),
        make_row(None),
        make_row("", 3, state_province=None),
        # This timestamp falls in the daylight saving gap of the test session's time zone.
        make_row(None, 68.6, **dict.fromkeys(_LISTING_DEFAULTS)),
    ]
    for city, row_count in [
        ("Горулвск", 4),
        ("Горулск", 3),
        ("Горлск", 2),
        ("Грлск", 1),
        ("Ab", 2),
        ("Ac", 2),
        ("A", 1),
    ]:
        rows += [make_row(f"{city} {i}", city=city) for i in range(row_count)]
    return rows + rows[:3] + rows[1:2]


def _make_edge_case_lines() -> list[dict]:
    line_specs = [
        (
            record(
                "a",
                city="  PORT alder ",
                longitude=-122.5,
                latitude=45,
                extra={"id": "nested"},
            ),
            0,
        ),
        (record("a", name="Älder"), 0),
        (record("a", name="Älder"), 0),
        (record("a", name="Zzz, but older"), -2, 30),
        (
            record(
                7, longitude="14.3", latitude=46.6, phone=5550100, state_province="007"
            ),
            4,
        ),
        (record("7", state_province="7"), 3),
        (record("spoilt", state_province="Upper/Lower A=b 100%"), -3),
        (record("spoilt", name=None), 5),
        (record("spoilt"), 4, 20),
        (record("moved", state_province="Dunmarrow\t"), -2),
        (
            record(
                "moved",
                state_province=None,
                state="초솔골",
                name=True,
                address_2=[1],
                latitude="NaN",
            ),
            15,
        ),
        (record(""), 0),
        (record(None, ID="upper", Name=1.5), 0),
        *(
            (text, 1)
            for text in [
                "",
                " \t",
                "null",
                "503",
                '"text"',
                "{}",
                "<html>",
                "{'id': 'a'}",
            ]
        ),
        (
            '{"id": "cut", "name": "Cut Short", "country": "X", "state": "Y", "city": "Po',
            2,
        ),
    ]
    return [make_bronze_line(line_id, *spec) for line_id, spec in enumerate(line_specs)]


def _make_edge_case_attempts() -> list[dict]:
    success = batch(
        record("a", name="Newer"),
        record("a", name="Newer"),
        None,
        record(12, tags=["x", None]),
    )
    rows = [
        *make_request_attempts(1, success, batch(record("after success"))),
        *make_request_attempts(2, batch()),
        *make_request_attempts(
            3,
            (429, None, "3"),
            (429,),
            (429, None, "7\n"),
            (503, None, "30"),
            success,
            at=86400,
        ),
        *make_request_attempts(
            4,
            (200, '[{"id": "cut"'),
            (200, "{}"),
            (200, "[] x"),
            (200,),
            (302, "[]"),
            success,
            gap=120,
        ),
        *make_request_attempts(5, (404,), success),
        *make_request_attempts(6, (None,), (500,), (None,), run_id=2, gap=120),
        *make_request_attempts(
            7, (500,), (429, None, "1234567890"), (500,), run_id=2, at=360.000001, gap=0
        ),
        *make_request_attempts(
            8, (201, json.dumps(['{"id": "text"}', "null", 1, [2]])), run_id=99, at=-4e4
        ),
    ]
    renumbered = [
        attempt | {"attempt_no": 9 - 4 * i}
        for i, attempt in enumerate(make_request_attempts(9, success, (500,)))
    ]
    return [*reversed(rows), *rows[:6], renumbered[0] | {"run_id": 3}, renumbered[1]]


def _make_edge_case_runs() -> list[dict]:
    run_params = [
        {"num_requests": "005"},
        {"num_requests": "", "start_year": "", "source_kind": "s3"},
        {"num_requests": "ten"},
        {"num_requests": "2\n"},
        {"num_requests": "0"},
        {"num_requests": "9999999999"},
        {"start_year": "2026"},
        {"end_year": "２０２５"},
        {"target_kind": "S3"},
    ]
    return [
        {"run_id": run_id, "started_at": BASE_TIMESTAMP, **params}
        for run_id, params in enumerate(run_params, start=1)
    ]


def _make_edge_case_listings() -> list[dict]:
    rows = [
        make_listing(
            "a",
            (10.0, 20.0),
            website_url="HTTPS://WWW.Alder.example/",
            cleaned_phone="5550100001",
        ),
        make_listing(
            "B",
            (10.0, 20.0),
            name="ALDER-brewing!",
            website_url="alder.example//",
            city="Elm-haven",
        ),
        make_listing(
            "é",
            (10.0, 20.0),
            name="Älder Brewin",
            cleaned_phone="5550100001",
            brewery_type=" micro",
        ),
        make_listing(
            "d0",
            (10.0, 20.125),
            name="alder brewing",
            website_url="http://alder.example:80/x",
        ),
        make_listing(
            "e1",
            (10.0, 20.25),
            name="Alder",
            cleaned_phone="0000000000",
            website_url="coming soon",
        ),
        make_listing(
            "f",
            (12.0, 20.0),
            name=" ",
            cleaned_phone="0000000000",
            website_url="coming soon",
        ),
        make_listing(
            "g",
            (0.0, 0.0),
            brewery_type=None,
            has_phone=True,
            has_website=True,
            postal_code="N/A",
        ),
        make_listing(
            "h",
            (999.0, 1.0),
            city=None,
            postal_code="z0Q 4D1",
            cleaned_postal_code="041",
        ),
        make_listing(
            "i",
            (None, 1.0),
            city=None,
            postal_code="A0B 4C1",
            cleaned_postal_code="041",
        ),
        make_listing("spoilt", state_province="Dunmarrow\t", has_geolocation=True),
        make_listing("mended", (-0.0, -0.01), state_province="Upper/lower A=b 100%+"),
        make_listing(
            "l",
            (0.0, -0.01),
            state_province="007",
            brewery_type=None,
            city="Only\xa0untyped",
        ),
        make_listing(
            "m", (89.999, 0.0), state_province="D'averne ${x} \\", country="Ведрания"
        ),
        make_listing("n", (89.999, 170.0), state_province="west calvora"),
    ]
    antimeridian_lons = [179.992, 179.996, 180.0, -179.997, -179.9935, -179.98]
    return rows + [
        make_listing(f"x{lon}", (1.0, lon), name=f"Dateline {lon}", city="Edge")
        for lon in antimeridian_lons
    ]


def _make_edge_case_events() -> list[dict]:
    later_timestamp = BASE_TIMESTAMP + timedelta(microseconds=1)
    rows = [
        (1, BASE_TIMESTAMP, 9, "view", 1.0, None),
        (1, later_timestamp, 1, "CLICK", float("nan"), '{"k": 1}'),
        (2, BASE_TIMESTAMP, 1, "view", None, ""),
        (2, later_timestamp, None, "view", 1.0, None),
        (3, None, 1, "view", 1.0, None),
        (4, BASE_TIMESTAMP, 1, "", 1.0, None),
        *[(5, datetime(2025, 3, 9, 2, 30), 1, " View", 1.0, None)] * 2,
    ]
    return [dict(zip(SCHEMAS["events"].names, row)) for row in rows]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build rows for every input table, covering nulls, ties, duplicates, malformed text and boundary values."""
    registered_states = [
        "West Calvora",
        "7",
        "007",
        "Upper/lower A=b 100%+",
        "Gone'\\ ${env:HOME}",
    ]
    return {
        "listing_sightings": _make_edge_case_sightings(),
        "bronze_lines": _make_edge_case_lines(),
        "api_attempts": _make_edge_case_attempts(),
        "ingest_runs": _make_edge_case_runs(),
        "silver_snapshot": _make_edge_case_listings(),
        "catalog_partitions": [
            {
                "partition_id": i,
                "country": _LISTING_DEFAULTS["country"],
                "state_province": state,
                "registered_at": BASE_TIMESTAMP,
            }
            for i, state in enumerate(registered_states)
        ],
        "events": _make_edge_case_events(),
    }
