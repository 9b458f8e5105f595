"""Bronze layer storage: JSON Lines files partitioned as ``year=YYYY/month=MM/day=DD``."""

import json
from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_substr,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from hoplake.functions.dates import (
    PARTITION_COLUMNS,
    parse_partition_date,
    format_partition_path,
    date_partition_columns,
)
from hoplake.functions.text import is_blank_line
from hoplake.operators.parsing import BYTE_ORDER_MARK, parse_lines
from hoplake.paths import OwnedFolder, StorePath
from hoplake.scratch import stage_with_count
from hoplake.session import PARALLEL_WRITE_CONF, session_defaults
from hoplake.sources.day_locks import appending_to
from hoplake.sources.file_moves import move_files

# File name prefix that distinguishes appended files from compacted ones.
APPENDED_FILE_PREFIX = "landed-"

_DAY_FOLDER_GLOB = "year=*/month=*/day=*"

# The partition columns are declared as strings to preserve their zero padding.
_LINES_SCHEMA = ", ".join(
    f"{name} string" for name in ("line_text", *PARTITION_COLUMNS)
)


def append_lines(
    lines: DataFrame, root: str, *, once_as: str | None = None, gather: bool = True
) -> int:
    """Append each ``line_text`` to the partition for its ``folder_date`` and return the line count.

    Lines with a null date go to Spark's default partition. Existing files are never modified, and
    concurrent appends are safe: Spark's own append mode would make them share one ``_temporary``
    folder, so each writes to its own staging folder and then moves its files into place.

    Args:
        once_as: Idempotency key. Retrying an append with the same key resumes it if it was
            interrupted, and is a no-op otherwise. If an append without a key fails while
            committing its files, a key is generated and reported in a note on the exception.
        gather: Rebalance the lines into few files per day, splitting only large days. If false,
            each input partition writes one file for each day it contains.

    Raises:
        DayLockedError: If one of the day partitions is being compacted.
    """
    target = StorePath(lines.sparkSession, root)
    landing_dir = target / "_landing"
    receipt_file = _receipt_path(landing_dir, once_as) if once_as else None
    if receipt_file and receipt_file.exists():
        previous_receipt = json.loads(receipt_file.read_text())
        _commit_staged_files(landing_dir / previous_receipt["folder"], target)
        return previous_receipt["lines"]

    staging_dir = OwnedFolder(landing_dir, "append")
    line_count = _write_days(lines, str(staging_dir), gather)
    receipt_json = json.dumps({"folder": staging_dir.name, "lines": line_count})
    if receipt_file:
        receipt_file.write_text(receipt_json)
    try:
        _commit_staged_files(staging_dir, target)
    except Exception as error:
        if not receipt_file:
            _receipt_path(landing_dir, staging_dir.name).write_text(receipt_json)
            error.add_note(
                f"To finish without landing a line twice, repeat the append with once_as={staging_dir.name!r}"
            )
        raise
    staging_dir.discard()
    return line_count


def _receipt_path(landing_dir: StorePath, idempotency_key: str) -> StorePath:
    return landing_dir / f"receipt-{sha256(idempotency_key.encode()).hexdigest()}.json"


def _write_days(lines: DataFrame, folder: str, gather: bool) -> int:
    df = lines.select("folder_date", "line_text")
    if gather:
        df = df.hint("rebalance", "folder_date")
    # Count after the shuffle so that recomputed tasks cannot double-count rows.
    observation = Observation()
    df = df.observe(observation, count("*").alias("lines"))
    output_df = df.withColumns(date_partition_columns("folder_date")).drop(
        "folder_date"
    )
    with session_defaults(lines.sparkSession, PARALLEL_WRITE_CONF):
        output_df.write.partitionBy(*PARTITION_COLUMNS).text(folder)
    return observation.get["lines"]


def _commit_staged_files(staging_dir: StorePath, target: StorePath) -> None:
    day_folders = staging_dir.glob(_DAY_FOLDER_GLOB)
    with appending_to(target, day_folders):
        move_files(staging_dir, day_folders, target, _landed_name)


def _landed_name(written_name: str) -> str:
    return written_name.replace("part-", APPENDED_FILE_PREFIX).replace(".txt", ".jsonl")


def require_root(spark: SparkSession, root: str) -> StorePath:
    """Return the bronze root path, raising ``FileNotFoundError`` if it does not exist."""
    path = StorePath(spark, root)
    if not path.exists():
        raise FileNotFoundError(f"no bronze layer at {path}")
    return path


def read_lines(
    spark: SparkSession, root: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Read every line as ``line_text``, including blank and malformed ones, with its partition columns and date.

    ``days`` is an optional inclusive date range. Files outside it are not listed or read.
    """
    reader = spark.read.schema(_LINES_SCHEMA).option("lineSep", "\n")
    if days is None:
        lines = reader.text(root)
        folders = StorePath(spark, root).glob("year=*")
    else:
        folders = _list_folders_between(require_root(spark, root), *days)
        lines = reader.option("basePath", root).text(folders)
    # With no partition folders, Spark would treat the partition columns as data columns and reject the text scan.
    return (lines if folders else lines.filter(lit(False))).withColumn(
        "folder_date", parse_partition_date()
    )


def restore_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Restore the byte order mark (BOM) that Spark strips from the start of a file, for byte-exact reads.

    ``lines`` must contain whole files from ``read_lines``. An extra pass finds files that are larger than
    the total size of their lines. The result also includes each line's ``file_name`` and ``file_block_start``.
    """
    df = lines.select(
        "*",
        *(
            f"_metadata.file_{field}"
            for field in ("name", "block_start", "path", "size")
        ),
    )
    extra_bytes = F.max("file_size") - F.sum(octet_length("line_text") + 1)
    file_stats = df.groupBy("file_path").agg(
        extra_bytes.alias("bytes"), F.min("file_block_start").alias("start")
    )
    bom_files, bom_file_count = stage_with_count(
        file_stats.filter("bytes > 0").select("file_path", "start")
    )
    if bom_file_count:
        block_keys = ["file_path", "file_block_start"]
        bom_files = bom_files.toDF(*block_keys)
        first_blocks = df.withColumn("_place", monotonically_increasing_id()).join(
            bom_files, block_keys, "left_semi"
        )
        bom = when(
            row_number().over(Window.partitionBy(*block_keys).orderBy("_place")) == 1,
            BYTE_ORDER_MARK,
        )
        restored_df = first_blocks.withColumn(
            "line_text", concat_ws("", bom, "line_text")
        ).drop("_place")
        df = df.join(bom_files, block_keys, "left_anti").unionByName(restored_df)
    return df.select(*lines.columns, "file_name", "file_block_start")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``folder_date``, ``path`` and ``file_bytes`` of each data file without opening it."""
    files = (
        spark.read.format("binaryFile")
        .load(root)
        .select("path", col("length").alias("file_bytes"))
    )
    keys = {
        key: regexp_substr("path", lit(f"(?<=/{key}=)[0-9]+(?!.*/{key}=)"))
        for key in PARTITION_COLUMNS
    }
    return files.withColumns(keys).select(
        parse_partition_date().alias("folder_date"), "path", "file_bytes"
    )


def read_records(
    spark: SparkSession,
    root: str,
    schema: StructType,
    *,
    days: tuple[date, date] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read non-blank lines as records using ``parse_lines``, with their partition columns and ``folder_date``.

    Fails if ``root`` does not exist.

    Args:
        days: The inclusive date range to read. Files outside it are not listed or read.
        strict: Fail on a malformed line or a value that does not match the schema.
    """
    return _parse_records(read_lines(spark, root, days), schema, strict)


def _parse_records(
    lines: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    records = parse_lines(lines.filter(~is_blank_line("line_text")), schema, strict)
    return records.select(*schema.names, *PARTITION_COLUMNS, "folder_date")


def _list_folders_between(
    root: StorePath, first_day: date, last_day: date
) -> list[str]:
    if first_day > last_day:
        raise ValueError(f"first day {first_day} is after last day {last_day}")
    first_folder = format_partition_path(first_day)
    last_folder = format_partition_path(last_day)
    return [
        f"{root}/{folder}"
        for folder in root.glob(_DAY_FOLDER_GLOB)
        if first_folder <= folder <= last_folder
    ]


def stream_records(
    spark: SparkSession, root: str, schema: StructType, skip: Column | None = None
) -> DataFrame:
    """Return the rows of ``read_records`` as a stream that processes each file once.

    Files whose ``_metadata`` matches the ``skip`` predicate are marked as processed without being opened.
    """
    # By default Spark skips files over a week older than the newest, such as those restored from a backup.
    lines = (
        spark.readStream.schema(_LINES_SCHEMA)
        .options(lineSep="\n", maxFileAge="36500d")
        .text(root)
    )
    filtered_lines = lines if skip is None else lines.filter(~skip)
    return _parse_records(
        filtered_lines.withColumn("folder_date", parse_partition_date()), schema
    )
