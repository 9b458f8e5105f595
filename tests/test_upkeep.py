"""Test lake retention, erasure and schema evolution. Listings, malformed lines and failures are synthetic."""

import json
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from hoplake.listings import LISTINGS
from hoplake.plans import compaction, evolution
from hoplake.plans.erasure import run_erasure
from hoplake.plans.evolution import run_evolution
from hoplake.plans.gold import run_gold
from hoplake.plans.lake import Lake
from hoplake.plans.retention import run_retention
from hoplake.plans.silver import run_silver
from hoplake.sources import json_lines
from hoplake.sources.catalog import TableConflictError, list_registered_partitions
from hoplake.sources.json_lines import (
    append_lines,
    read_lines,
    restore_byte_order_marks,
)
from hoplake.sources.parquet_table import ParquetTable
from tests.support import assert_rows, data_files, collect_sorted_rows

FIRST = date(2024, 12, 30)
SECOND = date(2024, 12, 31)
CUTOFF = date(2025, 1, 1)


def make_json_line(id, country="C", state="S", **fields):
    return json.dumps(
        {"id": id, "name": "n", "country": country, "state_province": state, **fields}
    )


def append(spark, root, lines):
    append_lines(
        spark.createDataFrame(lines, "folder_date date, line_text string"), root
    )


def make_lake(spark, lines):
    lake = Lake.scratch(spark)
    append(spark, lake.bronze, lines)
    run_silver(spark, lake.bronze, lake.silver, lake.silver_name)
    return lake


def stored(spark, root):
    return restore_byte_order_marks(read_lines(spark, root)).select(
        "folder_date", "line_text"
    )


def local(uri):
    return Path(uri.removeprefix("file:"))


@contextmanager
def stopping_in(owner, step):
    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, raise_interrupted)
        yield


@pytest.mark.parametrize(
    "step",
    [(json_lines, "move_files"), (compaction, "_overwrite_days")],
    ids=lambda s: s[1],
)
def test_interrupted_retention_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, step
):
    retained_lines = [
        (SECOND, make_json_line("a", extra=2)),
        (SECOND, make_json_line("b", name=None)),
        (CUTOFF, make_json_line("c")),
        (CUTOFF, ""),
    ]
    superseded_lines = [
        (FIRST, "\ufeff" + make_json_line("b")),
        (SECOND, make_json_line("a", extra=1)),
        retained_lines[0],
        (SECOND, make_json_line("c")),
    ]
    archived_lines = [
        *superseded_lines,
        (FIRST, ""),
        (FIRST, '{"id": "d"'),
        (SECOND, make_json_line("")),
        (SECOND, make_json_line(None)),
    ]
    lake = make_lake(spark, retained_lines + archived_lines)
    archive_path = f"{tmp_path}/archive"
    silver_rows = collect_sorted_rows(LISTINGS.silver_table(spark, lake.silver).read())
    recent_files = data_files(local(lake.bronze) / "year=2025")

    with stopping_in(*step):
        run_retention(spark, lake.bronze, archive_path, CUTOFF)
    append(spark, lake.bronze, [(FIRST, "late")])
    run_retention(spark, lake.bronze, archive_path, CUTOFF)

    assert run_retention(spark, lake.bronze, archive_path, CUTOFF) == []
    assert_rows(stored(spark, lake.bronze), retained_lines)
    assert_rows(stored(spark, archive_path), [*archived_lines, (FIRST, "late")])
    assert_rows(run_silver(spark, lake.bronze, lake.silver, None).read(), silver_rows)
    assert data_files(local(lake.bronze) / "year=2025") == recent_files
    assert not data_files(local(lake.bronze) / "year=2024/month=12/day=30")


def test_retention_rejects_archive_path_inside_bronze(spark, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        run_retention(spark, str(tmp_path), f"{tmp_path}/archive", CUTOFF)


def test_erasure_reports_counts_per_partition_and_preserves_unaffected_files(spark):
    retained_lines = [
        (SECOND, make_json_line("b")),
        (SECOND, ""),
        (SECOND, '{"id": "a"'),
        *[(CUTOFF, make_json_line("A", "D"))] * 2,
    ]
    erased_lines = [
        (day, make_json_line("a", state="50% a/b")) for day in (FIRST, SECOND, None)
    ]
    lake = make_lake(spark, retained_lines + erased_lines)
    run_gold(spark, lake.silver, lake.gold, lake.gold_name)
    unaffected_dirs = [
        local(lake.bronze) / "year=2025",
        local(lake.silver) / "country=D",
    ]
    unaffected_files = list(map(data_files, unaffected_dirs))

    report_df = run_erasure(
        spark.createDataFrame([("a",), ("a",), (None,), ("unknown",)], "id string"),
        lake,
    )

    day_counts = [
        (None, 1, 0, 0),
        (FIRST, 1, 0, 0),
        (SECOND, 4, 3, 1),
        (CUTOFF, 2, 2, 1),
    ]
    state_counts = [("C", "50% A/b", 1, 0, 0), ("C", "S", 1, 1, 1), ("D", "S", 1, 1, 1)]
    expected_bronze = [
        ("bronze", day, None, None, *counts) for day, *counts in day_counts
    ]
    assert_rows(
        report_df,
        expected_bronze
        + [
            (layer, None, *state)
            for layer in ("silver", "gold")
            for state in state_counts
        ],
    )
    assert_rows(stored(spark, lake.bronze), retained_lines)
    assert_rows(
        list_registered_partitions(spark, lake.silver_name), [("C", "S"), ("D", "S")]
    )
    assert len(list(local(lake.silver).glob("country=*/state_province=*"))) == 2
    assert list(map(data_files, unaffected_dirs)) == unaffected_files


def test_erasure_interrupted_in_each_layer_preserves_other_rows(spark):
    lake = make_lake(
        spark, [(FIRST, make_json_line("a", "D")), (FIRST, make_json_line("b"))]
    )
    ids_df = spark.createDataFrame([("a",)], "id string")
    for step in [
        (compaction, "_overwrite_days"),
        (ParquetTable, "_overwrite"),
        (ParquetTable, "replace"),
    ]:
        with stopping_in(*step):
            run_erasure(ids_df, lake)
    run_erasure(ids_df, lake)
    assert_rows(stored(spark, lake.bronze), [(FIRST, make_json_line("b"))])
    assert_rows(spark.table(str(lake.silver_name)).select("id"), [("b",)])
    assert_rows(spark.table(str(lake.gold_name)), [("C", "S", None, None, 1)])
    assert not (local(lake.silver) / "country=D").exists()


def test_schema_evolution_backfills_latest_value_of_matching_type(spark):
    lines = [
        (
            FIRST,
            make_json_line(
                "a", county="old", rating=4, verified=False, tags=[" x", 'y"']
            ),
        ),
        (
            SECOND,
            make_json_line(
                "a", county=" new ", rating="4.5", verified="true", tags=["z", 1]
            ),
        ),
        (SECOND, make_json_line("a", county=" a lesser line")),
        (
            CUTOFF,
            make_json_line(
                "a", county=7, County="other case", rating=None, tags=["z", None]
            ),
        ),
        (CUTOFF, make_json_line("a", county="cut short")[:-1]),
        (FIRST, make_json_line("b", tags=[]).replace("tags", "t\\u0061gs")),
        (FIRST, make_json_line("c", "D")),
    ]
    lake = make_lake(spark, lines)
    silver_table = LISTINGS.silver_table(spark, lake.silver)
    table_name = lake.silver_name
    original_rows = collect_sorted_rows(silver_table.read())

    def evolve_schema(columns_ddl):
        return run_evolution(
            lake.bronze, silver_table, table_name, StructType.fromDDL(columns_ddl)
        )

    evolve_schema("county string, name string")
    additional_columns = "rating double, verified boolean, tags array<string>"
    for step in [(ParquetTable, "_overwrite"), (evolution, "add_columns")]:
        with stopping_in(*step):
            evolve_schema(additional_columns)
    evolve_schema(additional_columns)
    for conflicting_column in ("rating string", "latitude string", "County string"):
        with pytest.raises(TableConflictError):
            evolve_schema(conflicting_column)

    selected_columns = ["id", "county", "rating", "verified", "tags"]
    expected = [
        ("a", " new ", 4.0, False, [" x", 'y"']),
        ("b", None, None, None, []),
        ("c", None, None, None, None),
    ]
    assert_rows(spark.table(str(table_name)).select(*selected_columns), expected)
    assert_rows(silver_table.read(), original_rows)
    assert_rows(list_registered_partitions(spark, table_name), [("C", "S"), ("D", "S")])
    assert ("classification", "parquet") in collect_sorted_rows(
        spark.sql(f"SHOW TBLPROPERTIES {table_name}")
    )

    run_silver(spark, lake.bronze, lake.silver, table_name)
    evolve_schema(f"county string, {additional_columns}")
    assert_rows(spark.table(str(table_name)).select(*selected_columns), expected)
