"""A Parquet table for incremental streaming updates whose cost scales with batch size, not table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hoplake.operators.dedup import keep_greatest
from hoplake.paths import MARK_SUCCESS, StorePath
from hoplake.sources.parquet_table import empty_dataframe

# Marks a batch partition as a full snapshot, so that readers can skip all earlier partitions.
_COMPLETE_MARKER = "_WHOLE"
_SEED_BATCH = -1

# Maximum number of keys to push down as a scan filter. With more, few pages would be skipped anyway.
MAX_PUSHED_KEYS = 1_000

# Parquet skips pages using their min/max statistics, so small pages make lookups cheap.
_SMALL_PAGES = {"parquet.page.row.count.limit": "1000"}


def latest_by(
    keys: Sequence[str], order_by: Sequence[str] = ("batch_id",)
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``resolve`` function that keeps the latest row per key by ``order_by`` (default: ``batch_id``)."""
    return partial(keep_greatest, keys=keys, order_by=order_by)


@dataclass(frozen=True)
class BatchTable:
    """A table with one ``batch_id=N`` partition per batch. A replayed batch overwrites its own partition.

    Attributes:
        columns: The schema as a DDL string.
        resolve: Merges the rows of all batches, each with its ``batch_id``, into the current table state.
            Without it the table is append-only and can be read as plain partitioned Parquet.
        fold_after: Compaction threshold, used only with ``resolve``. A batch that finds this many live
            partitions writes a full snapshot. Earlier partitions are not read again and may be expired.
        sort_by: Column to sort the files by, so that filters on it can skip non-matching
            Parquet pages.
    """

    spark: SparkSession
    path: str
    columns: str
    resolve: Callable[[DataFrame], DataFrame] | None = None
    fold_after: int = 64
    sort_by: str | None = None

    def seed(self, df: DataFrame) -> None:
        """Initialise the table with ``df`` if it has no committed batches."""
        if not self._folder(_SEED_BATCH).is_committed() and not self._live_folders(
            None
        ):
            self.write(df, _SEED_BATCH)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's new or updated rows, compacting the table when due."""
        if (
            self._folder(batch_id + 1).exists()
            or batch_id == 0
            and self._next_batch() > 1
        ):
            raise RuntimeError(
                f"{self.path} is past batch {batch_id}: it belongs to another checkpoint"
            )
        prior_folders = self._live_folders(batch_id) if self.resolve else []
        should_compact = len(prior_folders) >= self.fold_after
        if should_compact:
            df = self.resolve(
                self._scan(prior_folders).unionByName(
                    df.withColumn("batch_id", lit(batch_id))
                )
            )
        if self.sort_by:
            df = (
                df.repartitionByRange(self.sort_by) if should_compact else df
            ).sortWithinPartitions(self.sort_by)
        folder = self._folder(batch_id)
        options = MARK_SUCCESS | (_SMALL_PAGES if self.sort_by else {})
        df.drop("batch_id").write.mode("overwrite").options(**options).parquet(
            str(folder)
        )
        if should_compact:
            (folder / _COMPLETE_MARKER).touch()

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, or its state ``before`` a batch. ``only`` is a one-column DataFrame of keys to filter by."""
        df = self.unresolved(before)
        if only is not None:
            [key], key_values = only.columns, [
                value for (value,) in only.take(MAX_PUSHED_KEYS + 1)
            ]
            if len(key_values) <= MAX_PUSHED_KEYS:
                df = df.filter(col(key).isin(key_values))
            else:
                df = df.join(only, key, "left_semi").select(*df.columns)
        return (self.resolve(df) if self.resolve else df).drop("batch_id")

    def unresolved(self, before: int | None = None) -> DataFrame:
        """Return the stored rows with their ``batch_id``, including superseded ones. Requires no shuffle."""
        return self._scan(self._live_folders(before))

    def _scan(self, folders: Sequence[StorePath]) -> DataFrame:
        schema = f"{self.columns}, batch_id bigint"
        if not folders:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(str, folders))
        )

    @cached_property
    def _root(self) -> StorePath:
        return StorePath(self.spark, self.path)

    def _folder(self, batch_id: int) -> StorePath:
        return self._root / f"batch_id={batch_id}"

    def _next_batch(self) -> int:
        return 1 + max(
            (
                int(name.removeprefix("batch_id="))
                for name in self._root.glob("batch_id=*")
            ),
            default=-1,
        )

    def _live_folders(self, before: int | None) -> list[StorePath]:
        """Return the committed partition folders, newest first, back to and including the latest full snapshot.

        When ``before`` is given, batch ids are checked downwards from it, which avoids listing older partitions.
        """
        live_folders = []
        for batch_id in reversed(
            range(_SEED_BATCH, self._next_batch() if before is None else before)
        ):
            folder = self._folder(batch_id)
            if folder.is_committed():
                live_folders.append(folder)
                if (folder / _COMPLETE_MARKER).exists():
                    break
        return live_folders
