"""Schema evolution: add new fields from the service to the published silver table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    lit,
    ltrim,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hoplake.entity import Entity
from hoplake.functions.json_text import extract_typed_fields
from hoplake.listings import LISTINGS
from hoplake.operators.parsing import BYTE_ORDER_MARK, parse_lines
from hoplake.sources.catalog import (
    TableConflictError,
    TableName,
    add_columns,
    create_if_absent,
    publish_table,
)
from hoplake.sources.json_lines import read_lines
from hoplake.sources.parquet_table import ParquetTable


def run_evolution(
    root: str,
    table: ParquetTable,
    name: TableName,
    columns: StructType,
    entity: Entity = LISTINGS,
) -> ParquetTable:
    """Add ``columns`` to the table published as ``name``, backfill them from bronze at ``root``, and return it.

    Rows, partitions and all other columns are unchanged. The files are rewritten before the catalog is
    updated, so SQL users never see an unpopulated column. A rerun backfills the columns from scratch. Jobs
    that write only the columns of ``table`` leave the added ones null, so rerun this job after them.

    Raises:
        TableConflictError: If a column exists with a different type or casing. No data is modified.
    """
    spark = table.spark
    create_if_absent(table, name)
    current_table = replace(
        table, schema=_extend_schema(table.schema, spark.table(str(name)).schema)
    )
    evolved_table = replace(table, schema=_extend_schema(current_table.schema, columns))
    if backfill_schema := StructType(
        [column for column in columns if column.name not in table.schema.names]
    ):
        latest_df = get_latest_values(read_lines(spark, root), backfill_schema, entity)
        current_table.recover()
        evolved_table.rewrite(
            current_table.read()
            .drop(*backfill_schema.names)
            .join(latest_df, list(entity.key), "left")
        )
        add_columns(spark, name, backfill_schema)
    publish_table(evolved_table, name)
    return evolved_table


def get_latest_values(
    lines: DataFrame, columns: StructType, entity: Entity = LISTINGS
) -> DataFrame:
    """Return each column's latest non-null value of the expected JSON type, per key.

    Columns are resolved independently. Ties within a day are broken by the greatest line text.
    """
    line_text = col("line_text")
    # Prefilter to avoid parsing history that predates the fields. Keep lines with backslashes, as names may be escaped.
    search_terms = array(lit("\\"), *(lit(f'"{name}"') for name in columns.names))
    records_df = parse_lines(
        lines.filter(exists(search_terms, lambda term: line_text.contains(term))),
        entity.record_schema,
    )
    typed_fields = extract_typed_fields(ltrim(line_text, lit(BYTE_ORDER_MARK)), columns)
    # Exploding the struct keeps Spark from parsing the line again for each column.
    candidates_df = records_df.select(
        *entity.key,
        "folder_date",
        line_text,
        explode(array(typed_fields)).alias("offered"),
    )

    value_cols = {name: col("offered")[name] for name in columns.names}
    agg_exprs = (
        max_by(value, when(value.isNotNull(), struct("folder_date", line_text))).alias(
            name
        )
        for name, value in value_cols.items()
    )
    return candidates_df.groupBy(*entity.key).agg(*agg_exprs)


def _extend_schema(schema: StructType, columns: StructType) -> StructType:
    """Return ``schema`` with any missing ``columns`` appended. Existing columns must match in type and casing."""
    fields = {field.name.lower(): field for field in schema}
    for column in columns.toNullable():
        existing = fields.setdefault(column.name.lower(), column)
        if existing.simpleString() != column.simpleString():
            raise TableConflictError(
                f"the column {existing.simpleString()} cannot become {column.simpleString()}"
            )
    return StructType(list(fields.values()))
