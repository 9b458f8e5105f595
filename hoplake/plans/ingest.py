"""Ingest runs: parameter validation, request planning and run summaries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    xxhash64,
)

from hoplake.functions.dates import generate_synthetic_date
from hoplake.functions.text import null_if_empty, whole_number
from hoplake.operators.joins import salted_join
from hoplake.scratch import stage
from hoplake.sources.json_lines import append_lines
from hoplake.sources.live import LiveService

# Defaults for null or empty parameters.
PARAMETER_DEFAULTS = {
    "start_year": "2023",
    "end_year": "2025",
    "num_requests": "1",
    "source_kind": "local",
    "target_kind": "local",
}
STORE_KINDS = ("local", "s3")

_REQUESTS_PER_BLOCK = 10_000


def _parameter_or_default(name: str) -> Column:
    return coalesce(null_if_empty(name), lit(PARAMETER_DEFAULTS[name]))


def _parse_year_range() -> list[Column]:
    return [
        whole_number(_parameter_or_default(name), 4, 4).alias(name)
        for name in ("start_year", "end_year")
    ]


def validate_runs(runs_df: DataFrame) -> DataFrame:
    """Return each run's ``planned_requests`` (null if unparseable) and whether all its parameters are valid."""
    planned_requests = whole_number(_parameter_or_default("num_requests"))
    start_year, end_year = _parse_year_range()
    is_valid = (
        planned_requests.isNotNull()
        & (start_year <= end_year).eqNullSafe(True)
        & _parameter_or_default("source_kind").isin(*STORE_KINDS)
        & _parameter_or_default("target_kind").isin(*STORE_KINDS)
    )
    return runs_df.select(
        "run_id",
        planned_requests.alias("planned_requests"),
        is_valid.alias("params_valid"),
    )


def plan_requests(runs_df: DataFrame) -> DataFrame:
    """Expand valid runs into one row per request, with ``request_id``, ``run_id`` and ``request_no``.

    Runs are first split into blocks to avoid skew from exploding a very large run in a single task.
    """
    last_request_no = col("planned_requests") - 1
    block_starts = sequence(lit(0), last_request_no, lit(_REQUESTS_PER_BLOCK))
    request_numbers = sequence(
        "block_start",
        least(col("block_start") + (_REQUESTS_PER_BLOCK - 1), last_request_no),
    )
    return (
        validate_runs(runs_df)
        .filter(col("params_valid") & (last_request_no >= 0))
        .withColumn("block_start", explode(block_starts))
        .repartition("run_id", "block_start")
        .withColumn("request_no", explode(request_numbers))
        .select(
            xxhash64("run_id", "request_no").alias("request_id"), "run_id", "request_no"
        )
    )


def summarise_runs(runs_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Join each run's plan to its counts of requests made, requests skipped and records fetched."""
    totals_df = outcomes_df.groupBy("run_id").agg(
        count("*").alias("requests_made"),
        count_if(col("outcome") != "ok").alias("requests_skipped"),
        F.sum("records").alias("records"),
    )
    return (
        validate_runs(runs_df)
        .join(totals_df, "run_id", "left")
        .fillna(0, totals_df.columns)
    )


def run_live_ingest(
    runs_df: DataFrame, service: LiveService, bronze_roots: Mapping[str, str]
) -> DataFrame:
    """Ingest the runs' records from the live service into bronze, and return a summary of each run.

    A run's records are distributed evenly over its year range and written to the path in ``bronze_roots``
    for its ``target_kind``. Idempotency keys are derived from the service's log path, so a rerun
    neither repeats requests nor writes duplicates.
    """
    valid_df = runs_df.join(
        validate_runs(runs_df).filter("params_valid"), "run_id", "left_semi"
    )
    targets_df = stage(
        valid_df.select(
            "run_id",
            *_parse_year_range(),
            _parameter_or_default("target_kind").alias("kind"),
        )
    )
    target_kinds = sorted(
        kind for (kind,) in targets_df.select("kind").distinct().collect()
    )
    if missing_kinds := set(target_kinds) - set(bronze_roots):
        raise ValueError(
            f"some runs write to {sorted(missing_kinds)}, for which no bronze root is given"
        )

    recorded_service = service.record()
    record_key = ["request_id", "element_no"]
    records_df = salted_join(
        stage(recorded_service.fetch().records), targets_df, ["run_id"], record_key
    )
    folder_date = generate_synthetic_date(
        record_key, col("start_year"), col("end_year")
    ).alias("folder_date")
    for kind in target_kinds:
        lines_df = records_df.filter(col("kind") == kind).select(
            folder_date, col("record_json").alias("line_text")
        )
        append_lines(
            lines_df, bronze_roots[kind], once_as=f"{service.log_path} for {kind}"
        )
    return summarise_runs(runs_df, recorded_service.outcomes())
