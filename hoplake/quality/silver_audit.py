"""Silver table audits for data quality issues that the cleaning rules do not catch."""

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    isnotnull,
    isnull,
    trim,
    when,
)

from hoplake.functions.sphere import coordinates_in_range
from hoplake.functions.text import code_shape
from hoplake.listings import CITY_KEY
from hoplake.operators.counting import count_by
from hoplake.scratch import stage_with_metrics
from hoplake.sources.parquet_table import ParquetTable, write_table

log = logging.getLogger(__name__)


def _failure_conditions() -> dict[str, Column]:
    """Map each check name to the condition under which a listing fails it."""
    return {
        "blank_name": trim("name") == "",
        "missing_city": isnull("city"),
        "missing_type": isnull("brewery_type"),
        "phone_flag": col("has_phone") & isnull("cleaned_phone"),
        "website_flag": col("has_website") & isnull("website_url"),
        "coordinate_range": col("has_geolocation") & ~coordinates_in_range(),
        "hidden_white_space": concat_ws("", *CITY_KEY).rlike(r"[\t\xA0]"),
    }


@dataclass(frozen=True)
class QualityGateReport:
    """The quality gate's overall status, per-check metrics and table of failing ids."""

    passed: bool
    checks: DataFrame
    failures: ParquetTable


def run_quality_gate(
    listings: DataFrame, failures_path: str, tolerance: float = 0.01
) -> QualityGateReport:
    """Validate the listings before publishing. Failed checks are reported without raising an exception.

    A check passes if its failure rate is at most ``tolerance``, and the gate passes if all checks do.
    Each failing id is written to ``failures_path`` with the name of the check.
    """
    conditions = _failure_conditions()
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    failures = write_table(
        listings.select("id", explode(failed_checks).alias("check_name")), failures_path
    )

    failure_counts = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    passed = col("failing_rows") <= col("checked_rows") * Decimal(str(tolerance))
    checks = (
        listings.agg(count("*").alias("checked_rows"), *failure_counts)
        .unpivot("checked_rows", list(conditions), "check_name", "failing_rows")
        .select("check_name", "checked_rows", "failing_rows", passed.alias("passed"))
    )
    checks, metrics = stage_with_metrics(checks, passed=every("passed"))
    log.info("The quality gate %s", "passed" if metrics["passed"] else "failed")
    return QualityGateReport(metrics["passed"], checks, failures)


def profile_postal_formats(listings: DataFrame) -> DataFrame:
    """Profile postal code formats per country. Fewer distinct digit-only than raw codes indicates collisions."""
    code_counts = count_by(
        listings.filter(isnotnull("postal_code")),
        ["country", "postal_code", "cleaned_postal_code"],
        "listings",
    )
    format_stats = code_counts.groupBy(
        "country", code_shape("postal_code").alias("shape")
    ).agg(
        F.sum("listings").alias("listings"),
        count_distinct("postal_code").alias("distinct_codes"),
        count_distinct("cleaned_postal_code").alias("distinct_cleaned"),
    )
    share = col("listings") / F.sum("listings").over(Window.partitionBy("country"))
    return format_stats.select(
        "country",
        "shape",
        "listings",
        share.alias("share"),
        "distinct_codes",
        "distinct_cleaned",
    )
