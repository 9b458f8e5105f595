"""Rewrite bronze day partitions in place to compact small files or remove lines."""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    substring_index,
    when,
)

from hoplake.functions.dates import (
    PARTITION_COLUMNS,
    format_partition_path,
    partition_path_column,
)
from hoplake.functions.logic import draw
from hoplake.operators.joins import null_safe_join
from hoplake.paths import StorePath
from hoplake.scratch import stage, stage_with_metrics
from hoplake.sources.day_locks import DayLockedError, closed_to_appends
from hoplake.sources.json_lines import (
    APPENDED_FILE_PREFIX,
    append_lines,
    require_root,
    list_files,
    read_lines,
    restore_byte_order_marks,
)
from hoplake.sources.parquet_table import empty_dataframe
from hoplake.sources.redo import VersionedText, RedoableOverwrite

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024**2

_WORK_FOLDER = "_compaction"

# History table of the files replaced by each compaction of a partition.
_HISTORY = f"{_WORK_FOLDER}/replaced"


@dataclass(frozen=True)
class DayRewriter:
    """Overwrites whole day partitions of a bronze layer. Create one with ``rewriting_days``.

    Days are identified by folder, as returned by ``list_day_folders``. Those in ``busy`` are locked by appends.
    """

    layer: StorePath
    busy: Collection[str]
    target_bytes: int

    def lines(self, days: Collection[str]) -> DataFrame:
        """Read the given days' lines byte for byte, with their source file metadata."""
        lines = read_lines(self.layer.spark, str(self.layer))
        return restore_byte_order_marks(lines.filter(is_in_day_folders(days)))

    def replace(
        self, days: Collection[str], lines: DataFrame, archive: str | None = None
    ) -> None:
        """Overwrite the given days with the rows of ``lines`` whose ``stays`` column is true.

        The other rows move to the same partitions under ``archive``, or are discarded if there is no archive.

        Raises:
            DayLockedError: If an append has locked one of the days. No data is modified.
        """
        if not days:
            return
        self._refuse_busy(days)
        spark, root = self.layer.spark, str(self.layer)
        old_files_df = stage(list_files(spark, root).filter(is_in_day_folders(days)))
        line_text = (
            col("line_text") if archive else when(col("stays"), col("line_text"))
        )
        lineage_cols = (
            *PARTITION_COLUMNS,
            "folder_date",
            "file_name",
            "file_block_start",
        )
        rewrite_df = lines.filter(is_in_day_folders(days)).select(
            *lineage_cols, "stays", line_text.alias("line_text")
        )
        start_version = get_compaction_progress(spark, root)
        self._redo().run(
            rewrite_df,
            *([str(StorePath(spark, archive)), uuid4().hex] if archive else []),
        )
        _record_replaced_files(old_files_df, root, start_version)

    def recover(self) -> None:
        """Complete an interrupted rewrite, preserving any lines appended since."""
        redo = self._redo()
        if not redo.is_pending():
            return
        pending_df = redo.pending_rows()
        days = list_day_folders(pending_df)
        self._refuse_busy(days)
        appended_df = self.lines(days).filter(
            col("file_name").startswith(APPENDED_FILE_PREFIX)
        )
        # A single append can use the same file name in several partitions.
        join_keys = ["folder_date", "file_name"]
        new_df = null_safe_join(
            appended_df,
            pending_df.select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        redo.run(
            pending_df.unionByName(new_df.withColumn("stays", lit(True))),
            *redo.pending_arguments(),
        )

    def _refuse_busy(self, days: Collection[str]) -> None:
        if locked_days := sorted(set(days) & set(self.busy)):
            raise DayLockedError(
                f"{locked_days} in {self.layer} can be rewritten once their appends have ended"
            )

    def _redo(self) -> RedoableOverwrite:
        return RedoableOverwrite(self.layer / _WORK_FOLDER, self._overwrite)

    def _overwrite(
        self,
        lines: DataFrame,
        archive: str | None = None,
        idempotency_key: str | None = None,
    ) -> None:
        if archive:
            append_lines(lines.filter(~col("stays")), archive, once_as=idempotency_key)
        day_flags_df = lines.groupBy("folder_date").agg(bool_or("stays").alias("stays"))
        has_lines_by_day = dict(
            day_flags_df.select(partition_path_column("folder_date"), "stays").collect()
        )
        if any(has_lines_by_day.values()):
            _overwrite_days(str(self.layer), self.target_bytes, lines.filter("stays"))
        # Dynamic overwrite only replaces partitions that receive rows. An empty partitioned write clears the rest.
        empty_writer = empty_dataframe(
            self.layer.spark, "line_text string, part string"
        ).write.partitionBy("part")
        for day in (
            day for day, has_lines in has_lines_by_day.items() if not has_lines
        ):
            empty_writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).text(str(self.layer / day))


@contextmanager
def rewriting_days(
    spark: SparkSession,
    root: str,
    before: date = date.max,
    target_bytes: int = TARGET_FILE_BYTES,
) -> Iterator[DayRewriter]:
    """Lock days earlier than ``before`` against appends, recover any interrupted rewrite, and yield a rewriter."""
    layer = require_root(spark, root)
    needs_recovery = bool(VersionedText(layer / _WORK_FOLDER).last())
    with closed_to_appends(
        layer, date.max if needs_recovery else before
    ) as locked_days:
        rewriter = DayRewriter(layer, locked_days, target_bytes)
        rewriter.recover()
        yield rewriter


def list_day_folders(rows: DataFrame) -> list[str]:
    """Return the sorted partition paths for the distinct ``folder_date`` values."""
    dates_df = rows.select("folder_date").distinct()
    return sorted(
        day
        for (day,) in dates_df.select(partition_path_column("folder_date")).collect()
    )


def is_in_day_folders(days: Collection[str]) -> Column:
    """Return a predicate for rows whose ``folder_date`` maps to one of the given partition paths."""
    return partition_path_column("folder_date").isin(list(days))


def run_compaction(
    spark: SparkSession,
    root: str,
    before: date = date.max,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[date]:
    """Compact the day partitions that have more files than their size requires, and return their dates.

    Every line is preserved byte for byte. An interrupted compaction is completed by the next run,
    including any lines appended in between. Partitions that an append is currently committing to
    are skipped until the next run. New appends to days earlier than ``before`` fail during
    compaction, so set it to exclude days that are still receiving records.
    """
    with rewriting_days(spark, root, before, target_bytes) as rewriter:
        if rewriter.busy:
            log.warning(
                "Leaving out %s, which appends have claimed in %s/_locks",
                sorted(rewriter.busy),
                root,
            )
        files_df = list_files(spark, root).filter(
            (col("folder_date") < before) & ~is_in_day_folders(rewriter.busy)
        )
        fragmented_days = _find_fragmented_days(files_df, target_bytes)
        if days := [format_partition_path(day) for day in fragmented_days]:
            rewriter.replace(days, rewriter.lines(days).withColumn("stays", lit(True)))
    return fragmented_days


def get_compaction_progress(spark: SparkSession, root: str) -> int:
    """Return a version counter that increases before any compaction replaces a file."""
    return VersionedText(StorePath(spark, root) / _WORK_FOLDER).count()


def is_already_processed(
    root: str, processed_df: DataFrame, read_version: int
) -> Column:
    """Return a ``_metadata`` predicate for compacted files that only replace already processed files.

    ``processed_df`` holds the ``path`` of each file a reader has processed, and ``read_version`` is the
    value of ``get_compaction_progress`` when it finished. Only later compactions count, since an
    earlier one may have removed a file after it was listed but before it was read.
    """
    history_path = StorePath(processed_df.sparkSession, root) / _HISTORY
    if not history_path.exists():
        return lit(False)
    reader = processed_df.sparkSession.read.schema(
        "rewrite string, file string, began_at int"
    )
    replaced_df = reader.parquet(str(history_path)).filter(
        col("began_at") >= read_version
    )
    unread_df = replaced_df.join(
        processed_df.select(_compaction_group_key("path").alias("rewrite")),
        "rewrite",
        "left_anti",
    )
    new_files_df = unread_df.join(
        processed_df.select(_relative_file_path("path").alias("file")),
        "file",
        "left_anti",
    )
    # Collects at most one row per day and compaction since the reader's last run.
    skippable_rewrites = (
        unread_df.select("rewrite").subtract(new_files_df.select("rewrite")).collect()
    )
    return _compaction_group_key("_metadata.file_path").isin(
        [row.rewrite for row in skippable_rewrites]
    )


def _relative_file_path(path: str) -> Column:
    return substring_index(path, "/", -len(PARTITION_COLUMNS) - 1)


def _compaction_group_key(path: str) -> Column:
    """Return the key shared by one compaction's output files for a day: the partition path and job UUID."""
    return regexp_replace(_relative_file_path(path), "part-[0-9]+-(.{36}).*", "$1")


def _record_replaced_files(
    old_files_df: DataFrame, root: str, start_version: int
) -> None:
    rewrites_df = list_files(old_files_df.sparkSession, root).select(
        "folder_date", _compaction_group_key("path").alias("rewrite")
    )
    replaced_df = old_files_df.join(rewrites_df.distinct(), "folder_date").select(
        "rewrite",
        _relative_file_path("path").alias("file"),
        lit(start_version).alias("began_at"),
    )
    replaced_df.write.mode("append").parquet(f"{root}/{_HISTORY}")


def _find_fragmented_days(files_df: DataFrame, target_bytes: int) -> list[date]:
    excess_files = count("*") - ceil(F.sum("file_bytes") / target_bytes)
    fragmented_df = (
        files_df.groupBy("folder_date")
        .agg(excess_files.alias("surplus"))
        .filter(col("surplus") > 0)
    )
    return sorted(row.folder_date for row in fragmented_df.collect())


def _overwrite_days(root: str, target_bytes: int, lines: DataFrame) -> None:
    """Overwrite the day partitions present in ``lines``, using one task per output file."""
    num_files = ceil(F.sum(octet_length("line_text") + 1) / target_bytes).cast("int")
    first_task = F.sum("files").over(Window.orderBy("folder_date")) - col("files")
    plan_df = (
        lines.groupBy("folder_date")
        .agg(num_files.alias("files"))
        .withColumn("first_task", first_task)
    )
    plan_df, metrics = stage_with_metrics(plan_df, tasks=F.sum("files"))

    # Include the source location in the hash so that even duplicate lines spread across a day's files.
    task_id = col("first_task") + draw(
        ["line_text", "file_name", "file_block_start"], col("files")
    )
    # Broadcast the plan, which has only one row per calendar day.
    output_df = null_safe_join(lines, broadcast(plan_df), ["folder_date"])
    output_df = output_df.repartitionById(metrics["tasks"], task_id.cast("int")).select(
        *PARTITION_COLUMNS, "line_text"
    )
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*PARTITION_COLUMNS).text(root)
