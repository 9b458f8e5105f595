"""Plain Parquet tables that any engine can read, with full overwrites and upserts by key."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from hoplake.functions.json_text import LOSSLESS_JSON_OPTIONS
from hoplake.functions.logic import is_distinct_from
from hoplake.operators.counting import count_by, total
from hoplake.operators.joins import null_safe_join
from hoplake.paths import MARK_SUCCESS, StorePath
from hoplake.scratch import staged_briefly
from hoplake.session import PARALLEL_WRITE_CONF, session_defaults
from hoplake.sources.redo import RedoableOverwrite

# ``partitionOverwriteMode`` values: overwrite the whole table, or only the partitions present in the new data.
_WHOLE_TABLE = "static"
_SOME_PARTITIONS = "dynamic"


class IncompleteTableError(RuntimeError):
    """The table is missing, or the last write to it did not finish."""


@dataclass(frozen=True)
class ParquetTable:
    """A folder of Parquet files with a declared schema. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def is_complete(self) -> bool:
        """Return whether the table exists and has no incomplete write."""
        is_committed = StorePath(self.spark, self.path).is_committed()
        return is_committed and not self._redo().is_pending()

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order.

        Because the schema is declared, an empty table can be read, and a partition value
        such as ``007`` remains a string.
        """
        if not self.is_complete():
            raise IncompleteTableError(f"no completely written table at {self.path}")
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``, removing all previous partitions."""
        self._overwrite(_WHOLE_TABLE, rows)
        self._redo().cancel()

    def recover(self) -> None:
        """Complete an interrupted merge from an earlier run, if there is one."""
        self._redo().finish()

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        delete_where: Column | None = None,
        on_change: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Upsert whole rows by key. Keys must be unique in ``changes``.

        A change that matches ``delete_where`` deletes its key instead. The full-table scan reads only
        the keys. Partitions containing a matched key are read in full, and only those whose content
        actually changes are rewritten. The merge is idempotent, and rerunning it completes an
        interrupted one. If any rows changed, ``on_change`` is called with the ``old`` and ``new`` row
        of each changed key; ``old`` is null for inserts and ``new`` is null for deletes.
        """
        self.recover()
        target_df = self.read()
        row = struct(*self.schema.names)
        is_upsert = (
            lit(True) if delete_where is None else ~delete_where.eqNullSafe(True)
        )
        with staged_briefly(
            self.spark, changes.select(*keys, when(is_upsert, row).alias("new"))
        ) as source_df:
            partition_stats = self._places(source_df, keys) if self.partition_by else []
            candidates_df = self._within(
                target_df, [stats.label for stats in partition_stats if stats.file]
            )
            diff_df = null_safe_join(
                source_df, candidates_df.select(*keys, row.alias("old")), keys, "left"
            )
            with staged_briefly(
                self.spark, diff_df.filter(is_distinct_from("old", "new"))
            ) as diff_df:
                emptied_folders = [
                    self._folder_of(stats.file)
                    for stats in partition_stats
                    if not stats.rows
                ]
                if self._apply(target_df, diff_df, keys, emptied_folders) and on_change:
                    on_change(diff_df.select("old", "new"))

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``, which must be distinct, and remove empty partition folders.

        An empty folder is removed by overwriting its nearest ancestor that still contains rows. This
        is more expensive than ``merge``, which leaves the empty folder in place.
        """
        changes = empty_dataframe(self.spark, self.schema).unionByName(
            keys, allowMissingColumns=True
        )
        self.merge(changes, keys.columns, delete_where=lit(True))
        if self.partition_by:
            self._shed_empty_partitions()

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. Unlike with ``replace``, ``rows`` may read from this table."""
        self._redo().run(rows)

    def _shed_empty_partitions(self) -> None:
        df = self.spark.read.schema(self.schema).parquet(self.path)
        files = df.groupBy(*self.partition_by).agg(
            F.max("_metadata.file_path").alias("file")
        )
        labels_by_folder = {
            PurePosixPath(self._folder_of(file)): label
            for file, label in files.select("file", self._label()).collect()
        }
        nonempty_dirs = {
            PurePosixPath(),
            *(parent for folder in labels_by_folder for parent in folder.parents),
        }
        all_folders = StorePath(self.spark, self.path).glob(
            "/".join(f"{name}=*" for name in self.partition_by)
        )
        empty = set(map(PurePosixPath, all_folders)) - labels_by_folder.keys()
        if ancestors := {
            next(parent for parent in folder.parents if parent in nonempty_dirs)
            for folder in empty
        }:
            labels = [
                label
                for folder, label in labels_by_folder.items()
                if ancestors.intersection(folder.parents)
            ]
            self._redo().run(
                self._within(self.read(), labels),
                *("/".join(folder.parts) for folder in ancestors),
            )

    def _apply(
        self,
        target_df: DataFrame,
        diff_df: DataFrame,
        keys: Sequence[str],
        emptied_folders: Sequence[str],
    ) -> bool:
        """Rewrite the partitions affected by inserts, updates or deletes, and return whether there were any."""
        row_labels = array(
            *(when(isnotnull(side), self._label(f"{side}.")) for side in ("old", "new"))
        )
        affected_labels = [
            label
            for (label,) in diff_df.select(explode(row_labels))
            .dropna()
            .distinct()
            .collect()
        ]
        if affected_labels:
            unchanged_df = null_safe_join(
                self._within(target_df, affected_labels),
                diff_df.select(*keys),
                keys,
                "left_anti",
            )
            self._redo().run(
                unchanged_df.unionByName(
                    diff_df.filter(isnotnull("new")).select("new.*")
                ),
                *emptied_folders,
            )
        return bool(affected_labels)

    def _places(self, source_df: DataFrame, keys: Sequence[str]) -> list[Row]:
        """Return each partition's ``label``, post-merge count of ``rows``, and a ``file`` with a matched key, if any."""
        target_df = self.spark.read.schema(self.schema).parquet(self.path)
        key_locations = target_df.select(
            *dict.fromkeys([*keys, *self.partition_by]), "_metadata.file_path"
        )
        joined_df = null_safe_join(
            key_locations,
            source_df.select(*keys, lit(True).alias("is_met")),
            keys,
            "left",
        )
        matched_file = when(col("is_met"), col("file_path")).alias("file")
        upserts_df = source_df.filter(isnotnull("new")).select(
            *(f"new.{name}" for name in self.partition_by)
        )
        union_df = joined_df.select(*self.partition_by, matched_file).unionByName(
            upserts_df, allowMissingColumns=True
        )
        counts_by_partition = count_by(union_df, union_df.columns, "rows").groupBy(
            self._label().alias("label")
        )
        post_merge_count = total(when(isnull("file"), col("rows")))
        return counts_by_partition.agg(
            post_merge_count.alias("rows"), F.max("file").alias("file")
        ).collect()

    def _label(self, prefix: str = "") -> Column:
        """Build a JSON label from the partition values of a row, or of the nested struct at ``prefix``."""
        return to_json(
            struct(*(f"{prefix}{name}" for name in self.partition_by)),
            LOSSLESS_JSON_OPTIONS,
        )

    def _within(self, df: DataFrame, labels: Collection[str]) -> DataFrame:
        return df.filter(self._label().isin(list(labels))) if self.partition_by else df

    def _folder_of(self, file_uri: str) -> str:
        return unquote("/".join(file_uri.split("/")[-len(self.partition_by) - 1 : -1]))

    def _redo(self) -> RedoableOverwrite:
        return RedoableOverwrite(
            StorePath(self.spark, self.path).beside("redo"), self._replace_partitions
        )

    def _replace_partitions(self, rows: DataFrame, *emptied_folders: str) -> None:
        for folder in emptied_folders:
            # Dynamic overwrite skips partitions with no new rows, so overwrite each emptied one as a separate table.
            partition = ParquetTable(
                self.spark, f"{self.path}/{folder}", self.schema, self.partition_by
            )
            partition._overwrite(_WHOLE_TABLE, empty_dataframe(self.spark, self.schema))
        self._overwrite(_SOME_PARTITIONS if self.partition_by else _WHOLE_TABLE, rows)

    def _overwrite(self, overwrite_mode: str, rows: DataFrame) -> None:
        rows = rows.select(*self.schema.names)
        if self.partition_by:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.mode("overwrite").options(
            **MARK_SUCCESS, partitionOverwriteMode=overwrite_mode
        )
        with session_defaults(
            rows.sparkSession, PARALLEL_WRITE_CONF if self.partition_by else {}
        ):
            writer.partitionBy(*self.partition_by).parquet(self.path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. Unlike ``createDataFrame([])``, this needs no Python worker."""
    return spark.read.schema(schema).parquet().filter(lit(False))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> ParquetTable:
    """Create or overwrite the table at ``path`` with the data and schema of ``rows``."""
    table = ParquetTable(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table
