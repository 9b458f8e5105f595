"""Move staged files to their final locations.

On an object store a move is a copy, so large sets of files are moved on the executors using Arrow
filesystems. Small sets do not justify a Spark job and use the session's Hadoop client on the driver.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from hoplake.paths import StorePath
from hoplake.shipping import ship_package

log = logging.getLogger(__name__)

FEW_FILES = 500

_THREADS = 16


def move_files(
    source: StorePath,
    folders: Sequence[str],
    target: StorePath,
    rename: Callable[[str], str],
) -> None:
    """Move and rename the files in ``source`` into ``target``, preserving the folder layout.

    All source files must be in ``folders``. An interrupted move can be resumed by calling this again.
    """

    def move_folder(folder: str) -> None:
        for name in (source / folder).glob("[!._]*"):
            (source / f"{folder}/{name}").move_to(target / f"{folder}/{rename(name)}")

    with ThreadPoolExecutor(_THREADS) as pool:
        list(pool.map(lambda folder: (target / folder).make_folder(), folders))
        remaining_count = source.file_count()
        if remaining_count > FEW_FILES:
            remaining_count = _move_on_executors(source, target, rename)
        if remaining_count:
            list(pool.map(move_folder, folders))


def _move_on_executors(
    source: StorePath, target: StorePath, rename: Callable[[str], str]
) -> int:
    """Move files on the executors and return how many were skipped because Arrow could not access their storage."""
    spark = source.spark
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(source))
        .select("path")
    )
    move = partial(_move_batches, str(source), str(target), rename)
    return (
        files.coalesce(spark.sparkContext.defaultParallelism)
        .mapInArrow(move, "path string")
        .count()
    )


def _move_batches(
    source: str,
    target: str,
    rename: Callable[[str], str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    try:
        (fs, source_path), (_, target_path) = (
            FileSystem.from_uri(_arrow_uri(uri)) for uri in (source, target)
        )
        fs.get_file_info(source_path)
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "Arrow cannot open %s (%s), so its files are left to the session's Hadoop client",
            source,
            error,
        )
        yield from batches
        return
    for batch in batches:
        for path in batch["path"].to_pylist():
            folder, _, name = path.removeprefix(source).rpartition("/")
            target_file = f"{target_path}{folder}/{rename(name)}"
            # An earlier attempt of this task may have moved the file.
            if not fs.get_file_info(target_file).is_file:
                fs.move(f"{source_path}{folder}/{name}", target_file)


def _arrow_uri(hadoop_path: str) -> str:
    return quote(hadoop_path, safe=":/@").replace("s3a://", "s3://", 1)
