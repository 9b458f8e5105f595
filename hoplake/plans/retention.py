"""Bronze retention: archive old lines that silver no longer needs, so that rebuilds scan less data."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from hoplake.listings import LISTINGS, RECORD_SCHEMA, filter_valid_ids
from hoplake.operators.dedup import keep_greatest
from hoplake.operators.parsing import parse_lines
from hoplake.paths import StorePath
from hoplake.plans.compaction import list_day_folders, rewriting_days
from hoplake.scratch import staged_briefly
from hoplake.sources.json_lines import list_files, read_records

log = logging.getLogger(__name__)


def run_retention(
    spark: SparkSession, root: str, archive: str, cutoff: date
) -> list[str]:
    """Move obsolete lines in daily partitions before ``cutoff`` to matching partitions under ``archive``.

    An old line is retained only if silver's deduplication selects its record. This applies even if the
    record is incomplete, since removing it could restore an older version. If several lines contain that
    record, only the greatest by ``line_text`` is retained. Blank lines, malformed lines and lines without
    an id are archived.

    Only partitions with lines to archive are rewritten, and their folders are returned. Lines are preserved
    byte for byte. The job is idempotent, and the next job that rewrites bronze completes an interrupted run.
    """
    longer_path, shorter_path = sorted(
        (f"{StorePath(spark, path)}/" for path in (root, archive)),
        key=len,
        reverse=True,
    )
    if longer_path.startswith(shorter_path):
        raise ValueError(
            f"the archive {archive} must lie apart from the bronze layer {root}"
        )

    with rewriting_days(spark, root, cutoff) as rewriter:
        StorePath(spark, archive).make_folder()
        old_partitions = list_day_folders(
            list_files(spark, root).filter(col("folder_date") < cutoff)
        )
        # Once materialised, these ids are stable across reads and distinguish identical lines.
        numbered_lines = rewriter.lines(old_partitions).withColumn(
            "line_no", monotonically_increasing_id()
        )
        recent_records = read_records(
            spark, root, RECORD_SCHEMA, days=(cutoff, date.max)
        )
        with staged_briefly(spark, numbered_lines) as old_lines, staged_briefly(
            spark, _find_lines_to_retain(old_lines, recent_records)
        ) as retained:
            flagged_lines = old_lines.join(
                retained.withColumn("stays", lit(True)), "line_no", "left"
            ).fillna({"stays": False})
            affected_partitions = list_day_folders(flagged_lines.filter(~col("stays")))
            rewriter.replace(affected_partitions, flagged_lines, archive)
    log.info(
        "Moved lines of %d days from %s to %s", len(affected_partitions), root, archive
    )
    return affected_partitions


def _find_lines_to_retain(old_lines: DataFrame, recent_records: DataFrame) -> DataFrame:
    """Return the ``line_no`` of each id's highest-precedence old line, unless a recent record supersedes it."""
    records = filter_valid_ids(parse_lines(old_lines, RECORD_SCHEMA))
    deduplicated = keep_greatest(
        records, LISTINGS.key, [*LISTINGS.precedence, "line_text"]
    )
    return deduplicated.join(
        recent_records.select("id").distinct(), "id", "left_anti"
    ).select("line_no")
