"""The bronze job: append raw fetched records to date-partitioned JSON Lines."""

import logging
from dataclasses import dataclass

from pyspark.sql.functions import col, struct

from hoplake.functions.dates import generate_synthetic_date
from hoplake.sources.json_lines import append_lines
from hoplake.sources.records import RecordSource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeReport:
    """Counts of records written, requests made and requests skipped in one bronze run."""

    records: int
    requests: int
    skipped_requests: int


def run_bronze(
    source: RecordSource,
    target: str,
    *,
    spread_years: tuple[int, int] | None = None,
    once_as: str | None = None,
) -> BronzeReport:
    """Append all source records to ``target``. A write error fails the job.

    Args:
        spread_years: Inclusive year range to distribute the records over evenly, instead of using their own dates.
        once_as: Idempotency key. Rerunning with the same key writes no duplicates.
    """
    folder_date = (
        generate_synthetic_date([struct("*")], *spread_years)
        if spread_years
        else col("record_date")
    )
    result = source.fetch()
    lines_df = result.records.select(
        folder_date.alias("folder_date"), col("record_json").alias("line_text")
    )
    report = BronzeReport(
        append_lines(lines_df, target, once_as=once_as),
        result.requests,
        result.skipped_requests,
    )
    log.info("Landed in %s: %s", target, report)
    return report
