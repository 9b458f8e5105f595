"""Bronze layer audits. Input rows need a unique ``line_id``, a ``folder_date`` and a ``line_text``."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    sort_array,
    to_date,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StructType,
)

from hoplake.functions.json_text import field_types, is_json
from hoplake.functions.text import is_blank_line, null_if_empty
from hoplake.listings import LISTINGS, RECORD_SCHEMA, filter_valid_ids, is_complete
from hoplake.operators.counting import fill_missing_dates
from hoplake.operators.dedup import keep_greatest
from hoplake.operators.parsing import parse_lines
from hoplake.scratch import stage
from hoplake.sources.parquet_table import ParquetTable, write_table

log = logging.getLogger(__name__)

BASELINE_DAYS = 7


def _expected_json_type(data_type: DataType) -> str:
    match data_type:
        case NumericType():
            return "number"
        case BooleanType():
            return "boolean"
        case ArrayType():
            return "array"
        case StructType() | MapType():
            return "object"
    return "string"


def find_rejected_lines(
    lines: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Return the lines that fail strict schema validation, with a ``reason`` and any ``bad_fields``.

    The reasons are ``blank``, ``malformed``, ``not_object`` and ``wrong_type``. Missing, null and
    unknown fields are allowed.
    """
    line = col("line_text")
    expected_types = map_from_arrays(
        lit(schema.names),
        lit([_expected_json_type(field.dataType) for field in schema]),
    )

    def has_type_mismatch(field: Column) -> Column:
        return (field.json_type != "null") & (
            field.json_type != expected_types[field.field_name]
        )

    bad_fields = array_join(
        sort_array(F.filter(field_types(line), has_type_mismatch).field_name), ","
    )
    reason = (
        when(isnotnull("bad_fields"), "wrong_type")
        .when(is_blank_line(line), "blank")
        .when(is_json(line), "not_object")
        .otherwise("malformed")
    )
    # Explode a single-element array to block predicate pushdown, which would parse each line twice.
    validated = lines.withColumn("bad_fields", explode(array(bad_fields)))
    rejected = validated.filter(~col("bad_fields").eqNullSafe(""))
    return rejected.select(*lines.columns, reason.alias("reason"), "bad_fields")


@dataclass(frozen=True)
class QuarantineReport:
    """The accepted and rejected tables from strict bronze validation, with their row counts."""

    accepted: ParquetTable
    rejected: ParquetTable
    accepted_count: int
    rejected_count: int


def run_quarantine(
    lines: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    schema: StructType = RECORD_SCHEMA,
) -> QuarantineReport:
    """Write valid lines to a typed table and the rest to a quarantine table, both keyed by ``line_id``."""
    lines = lines.select("line_id", "folder_date", "line_text")
    rejected = write_table(find_rejected_lines(lines, schema), quarantine_path)
    valid_lines = lines.join(rejected.read(), "line_id", "left_anti")
    accepted = write_table(
        parse_lines(valid_lines, schema).drop("line_text"), accepted_path
    )
    report = QuarantineReport(
        accepted, rejected, accepted.read().count(), rejected.read().count()
    )
    log.info(
        "Accepted %d lines and set aside %d",
        report.accepted_count,
        report.rejected_count,
    )
    return report


def detect_schema_drift(
    lines: DataFrame, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Return the line count and first and last date for each observed top-level field and JSON type."""
    fields = lines.select("folder_date", inline(field_types(col("line_text"))))
    field_stats = fields.groupBy("field_name", "json_type").agg(
        F.count("*").alias("line_count"),
        F.min("folder_date").alias("first_date"),
        F.max("folder_date").alias("last_date"),
    )
    return field_stats.withColumn("is_declared", col("field_name").isin(schema.names))


def reconcile_with_silver(lines: DataFrame) -> DataFrame:
    """Return daily counts of the lines that reach silver and the lines dropped at each step.

    Lines are parsed once, with the same logic as silver. Every line with an id is either retained by
    deduplication or superseded, so the superseded count is derived by subtraction without shuffling those lines.
    """
    parsed = parse_lines(lines, RECORD_SCHEMA)
    records = stage(
        parsed.select(
            "folder_date",
            is_blank_line("line_text").alias("is_blank"),
            *RECORD_SCHEMA.names,
        )
    )
    bronze_counts = records.groupBy("folder_date").agg(
        F.count("*").alias("line_count"),
        count_if("is_blank").alias("blank"),
        count_if(~col("is_blank") & null_if_empty("id").isNull()).alias("no_id"),
    )
    deduplicated = keep_greatest(
        filter_valid_ids(records), LISTINGS.key, LISTINGS.precedence
    )
    deduplicated_counts = deduplicated.groupBy("folder_date").agg(
        count_if(~is_complete()).alias("incomplete"),
        count_if(is_complete()).alias("in_silver"),
    )
    superseded = expr("line_count - blank - no_id - incomplete - in_silver").alias(
        "superseded"
    )
    daily_counts = bronze_counts.join(
        deduplicated_counts, "folder_date", "left"
    ).fillna(0)
    return daily_counts.select(
        *bronze_counts.columns, superseded, "incomplete", "in_silver"
    )


def detect_volume_anomalies(lines: DataFrame) -> DataFrame:
    """Classify each calendar day's line count against the median of the previous seven days."""
    daily_counts = lines.groupBy("folder_date").agg(
        F.count("*").alias("line_count"),
        count_if(to_date("landed_at") > col("folder_date")).alias("late_lines"),
    )
    # The unpartitioned window is small: one row per calendar day.
    trailing_counts = collect_list("line_count").over(
        Window.orderBy("folder_date").rowsBetween(-BASELINE_DAYS, -1)
    )
    median = when(
        array_size(trailing_counts) == BASELINE_DAYS,
        sort_array(trailing_counts)[BASELINE_DAYS // 2],
    )
    count = col("line_count")
    baseline = col("baseline")
    status = (
        when(count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(2 * count < baseline, "low")
        .when(count > 2 * baseline, "high")
        .otherwise("normal")
    )
    return (
        fill_missing_dates(daily_counts, "folder_date")
        .withColumn("baseline", median)
        .withColumn("status", status)
    )
