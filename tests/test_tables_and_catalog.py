"""Test Parquet table overwrites, merges, recovery from simulated failures, and catalog publishing."""

from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StringType

from hoplake.entity import build_schema
from hoplake.sources import catalog
from hoplake.sources.catalog import TableConflictError, TableName
from hoplake.sources.parquet_table import IncompleteTableError, ParquetTable
from tests.support import assert_rows, data_files

SCHEMA = build_schema(id=StringType(), place=StringType(), size=IntegerType())
ROWS = [
    ("a", "007", 1),
    ("b", "007", 2),
    ("c", "7", None),
    ("d", "Ä/b=1% \t", 4),
    ("e", "untouched", 5),
]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = ParquetTable(spark, f"{tmp_path}/a table", SCHEMA, ["place"])
    table.replace(rows(*ROWS))
    return table


@pytest.fixture
def name():
    return TableName(f"db_{uuid4().hex}", "places")


def test_partition_values_round_trip(table):
    assert_rows(table.read(), ROWS)
    assert len(data_files(table.path)) == 4


def test_replace_removes_existing_partitions(table, rows):
    table.replace(rows(ROWS[0]))
    assert_rows(table.read(), ROWS[:1])
    table.replace(rows())
    assert_rows(table.read(), [])


def test_merge_upserts_and_moves_rows_without_rewriting_other_partitions(table, rows):
    unaffected_files = {
        file
        for file in data_files(table.path)
        if "untouched" in file or "place=Ä" in file
    }
    changes = [("a", "new", None), ("c", "7", 3), ("f", "007", 6), ROWS[4]]
    table.merge(rows(*changes), ["id"])
    assert_rows(table.read(), [*changes, ROWS[1], ROWS[3]])
    files_after_merge = data_files(table.path)
    assert len(unaffected_files & files_after_merge) == 2

    table.merge(rows(*changes), ["id"])
    assert data_files(table.path) == files_after_merge


def test_merge_drops_empty_partitions_and_preserves_unaffected_ones(table, rows):
    [unaffected_file] = (file for file in data_files(table.path) if "untouched" in file)
    table.merge(
        rows(("c", "007", 3), ("d", None, 0), ("absent", None, 0)),
        ["id"],
        col("size") == 0,
    )
    assert_rows(table.read(), [*ROWS[:2], ("c", "007", 3), ROWS[4]])
    assert {file.split("/")[0] for file in data_files(table.path)} == {
        "place=007",
        "place=untouched",
    }
    assert unaffected_file in data_files(table.path)

    table.merge(table.read(), ["id"], lit(True))
    assert_rows(table.read(), [])
    table.merge(rows(*ROWS), ["id"])
    assert_rows(table.read(), ROWS)


def interrupt_merge(table, changes_df, monkeypatch):
    original_overwrite = ParquetTable._overwrite

    def partially_overwrite_and_fail(table, scope, rows):
        original_overwrite(table, scope, rows.filter("id = 'a'"))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "_overwrite", partially_overwrite_and_fail)
        table.merge(changes_df, ["id"])


@pytest.mark.parametrize("change", [("a", "007", 9), ("c", "007", 9)])
def test_interrupted_merge_leaves_table_unreadable_until_retried(
    table, rows, monkeypatch, change
):
    interrupt_merge(table, rows(change), monkeypatch)
    with pytest.raises(IncompleteTableError):
        table.read()
    table.merge(rows(change), ["id"])
    assert_rows(table.read(), [change, *(row for row in ROWS if row[0] != change[0])])


def test_replace_discards_interrupted_merge(table, rows, monkeypatch):
    interrupt_merge(table, rows(("a", "007", 9)), monkeypatch)
    table.replace(rows(ROWS[2]))
    table.recover()
    assert_rows(table.read(), [ROWS[2]])


def test_republishing_syncs_catalog_partitions(spark, table, rows, name):
    catalog.publish_table(table, name)
    assert_rows(spark.table(str(name)).select(*SCHEMA.names), ROWS)
    assert spark.catalog.getTable(str(name)).tableType == "EXTERNAL"

    table.replace(rows(ROWS[0], ("z", "new", 0)))
    catalog.publish_table(table, name)
    assert_rows(spark.table(str(name)).select("id"), [("a",), ("z",)])
    assert_rows(
        catalog.sync_and_report(spark, name), [("007", "kept"), ("new", "kept")]
    )


@pytest.mark.parametrize("given", [None, {"team's note": "it's \\ ${mine}"}])
def test_custom_table_properties_replace_defaults(spark, table, name, given):
    catalog.publish_table(table, name, given)
    assert dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()) == (
        given or {"classification": "parquet"}
    )


def test_publish_rejects_conflicting_table_definition(table, name):
    catalog.publish_table(table, name)
    conflicting_schema = build_schema(
        id=StringType(), place=StringType(), size=StringType()
    )
    for overrides in [
        {"schema": conflicting_schema},
        {"partition_by": ["size"]},
        {"path": f"{table.path} 2"},
    ]:
        with pytest.raises(TableConflictError):
            catalog.publish_table(replace(table, **overrides), name)
