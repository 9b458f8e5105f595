"""Publish Parquet folders as external tables in the session's metastore."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    inline,
    isnull,
    lit,
    replace,
    str_to_map,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from hoplake.paths import StorePath
from hoplake.sources.parquet_table import ParquetTable

log = logging.getLogger(__name__)

DEFAULT_PROPERTIES = {"classification": "parquet"}

_PARTITIONS_PER_STATEMENT = 100


class TableConflictError(RuntimeError):
    """A table with this name already exists with a different schema, partitioning or location."""


@dataclass(frozen=True)
class TableName:
    """A qualified table name. ``database_location`` is only used if the database has to be created."""

    database: str
    table: str
    database_location: str | None = None

    def __str__(self) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: object) -> str:
    """Quote a SQL string literal. Opening braces are also escaped to prevent ``${name}`` variable substitution."""
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
        + "'"
    )


def publish_table(
    table: ParquetTable, name: TableName, properties: Mapping[str, str] | None = None
) -> None:
    """Make the table's current files available to SQL under ``name``, without copying them."""
    create_if_absent(table, name, properties)
    if table.partition_by:
        sync_partitions(table.spark, name)
    else:
        table.spark.catalog.refreshTable(str(name))


def create_if_absent(
    table: ParquetTable, name: TableName, properties: Mapping[str, str] | None = None
) -> None:
    """Create the database and external table, or validate the table's definition if it already exists."""
    spark = table.spark
    if spark.catalog.tableExists(str(name)):
        _validate_table_definition(table, name)
        return
    location_clause = (
        f"LOCATION {_quote_literal(name.database_location)}"
        if name.database_location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name.database)} {location_clause}"
    )

    columns_ddl = _schema_in_catalog_order(table).toNullable().toDDL()
    clauses = [
        f"({columns_ddl}) USING parquet LOCATION {_quote_literal(StorePath(spark, table.path))}"
    ]
    if table.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, table.partition_by))})"
        )
    if table_properties := DEFAULT_PROPERTIES if properties is None else properties:
        pairs = (
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in table_properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {' '.join(clauses)}")


def _schema_in_catalog_order(table: ParquetTable) -> StructType:
    data_fields = [
        field for field in table.schema if field.name not in table.partition_by
    ]
    return StructType(
        data_fields + [table.schema[column] for column in table.partition_by]
    )


def _validate_table_definition(table: ParquetTable, name: TableName) -> None:
    spark = table.spark
    actual = [
        (column.name, column.dataType, column.isPartition)
        for column in spark.catalog.listColumns(str(name))
    ]
    expected = [
        (field.name, field.dataType.simpleString(), field.name in table.partition_by)
        for field in _schema_in_catalog_order(table)
    ]
    # ``add_columns`` inserts new columns between the existing data columns and the partition columns.
    added = actual[
        len(expected) - len(table.partition_by) : len(actual) - len(table.partition_by)
    ]
    if [column for column in actual if column not in added or column[2]] != expected:
        raise TableConflictError(f"{name} has the columns {actual}, not {expected}")
    if added:
        log.warning(
            "%s also has the columns %s, which are null in files written without them",
            name,
            added,
        )
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    if str(StorePath(spark, details["Location"])) != str(StorePath(spark, table.path)):
        raise TableConflictError(
            f"{name} points to {details['Location']}, not to {table.path}"
        )


def add_columns(spark: SparkSession, name: TableName, columns: StructType) -> None:
    """Add any missing columns to the table, preserving its name, properties and partitions."""
    existing_columns = spark.table(str(name)).columns
    if missing := [column for column in columns if column.name not in existing_columns]:
        spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({StructType(missing).toNullable().toDDL()})"
        )


def sync_partitions(spark: SparkSession, name: TableName) -> None:
    """Register new partition folders in the catalog and drop partitions whose folders no longer exist."""
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def sync_and_report(spark: SparkSession, name: TableName) -> DataFrame:
    """Sync the partitions and list each with its ``action``: ``added``, ``dropped`` or ``kept``."""
    before = list_registered_partitions(spark, name)
    sync_partitions(spark, name)
    after = list_registered_partitions(spark, name)
    joined = before.withColumn("_was", lit(True)).join(
        after.withColumn("_is", lit(True)), after.columns, "full"
    )
    action = (
        when(isnull("_was"), "added").when(isnull("_is"), "dropped").otherwise("kept")
    )
    return joined.select(*after.columns, action.alias("action"))


def add_partitions(partitions: DataFrame, name: TableName) -> None:
    """Register one partition per row of ``partitions``, even if it contains no files yet."""
    for batch in batched(
        partitions.distinct().toLocalIterator(), _PARTITIONS_PER_STATEMENT
    ):
        specs = (
            ", ".join(
                f"{_quote_identifier(column)} = {_quote_literal(value)}"
                for column, value in row.asDict().items()
            )
            for row in batch
        )
        partition_clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
        partitions.sparkSession.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}"
        )


def list_registered_partitions(spark: SparkSession, name: TableName) -> DataFrame:
    """Return a snapshot of the partitions registered in the catalog, with their values as strings."""
    partition_columns = [
        column.name
        for column in spark.catalog.listColumns(str(name))
        if column.isPartition
    ]

    def parse_partition_value(column: str) -> Column:
        escaped = str_to_map("partition", lit("/"), lit("="))[column]
        return url_decode(replace(escaped, lit("+"), lit("%2B"))).alias(column)

    return spark.sql(f"SHOW PARTITIONS {name}").select(
        *map(parse_partition_value, partition_columns)
    )


def describe_columns(spark: SparkSession, name: TableName) -> DataFrame:
    """Return the catalog metadata and non-null count of each column."""
    descriptions = [
        struct(
            lit(column.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(column.dataType).alias("data_type"),
            lit(column.isPartition).alias("is_partition"),
            count(_quote_identifier(column.name)).alias("non_null_rows"),
        )
        for ordinal, column in enumerate(spark.catalog.listColumns(str(name)), start=1)
    ]
    return (
        spark.table(str(name))
        .agg(array(*descriptions).alias("columns"))
        .select(inline("columns"))
    )
