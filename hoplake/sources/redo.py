"""Recoverable overwrites for jobs that read from and write to the same files.

Spark's overwrite is not atomic: a job that fails partway through can lose the only copy of some
rows. The new rows are therefore staged first, and the overwrite reads from the staged copy. After
a failure, the next run finds the pending copy and retries the overwrite.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoplake.paths import OwnedFolder, StorePath


@dataclass(frozen=True)
class VersionedText:
    """A short text value stored as one numbered file per version, so no file is ever overwritten."""

    folder: StorePath

    def count(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        return max(
            (int(name.removeprefix("note-")) for name in self.folder.glob("note-*")),
            default=0,
        )

    def last(self) -> str:
        """Return the latest text, or an empty string if there are no versions."""
        version = self.count()
        return self._note(version).read_text() if version else ""

    def add(self, text: str) -> None:
        """Write ``text`` as a new version."""
        self._note(self.count() + 1).write_text(text)

    def _note(self, version: int) -> StorePath:
        return self.folder / f"note-{version:09}"


@dataclass(frozen=True)
class RedoableOverwrite:
    """An ``overwrite`` step whose input is staged in ``folder`` until the step succeeds.

    The folder holds a redo log of numbered files. The latest entry lists the staged copy's name and
    the step's extra arguments, one per line, or is empty if nothing is pending.
    """

    folder: StorePath
    overwrite: Callable[..., None]

    def run(self, df: DataFrame, *args: str) -> None:
        """Stage ``df``, overwrite from the staged copy, then discard it. Supersedes any pending overwrite."""
        staging_dir = OwnedFolder(self.folder, "rows")
        df.write.parquet(str(staging_dir))
        VersionedText(self.folder).add(
            "\n".join([staging_dir.name, *map(json.dumps, args)])
        )
        self.overwrite(
            self.folder.spark.read.schema(df.schema).parquet(str(staging_dir)), *args
        )
        VersionedText(self.folder).add("")
        staging_dir.discard()

    def is_pending(self) -> bool:
        """Return whether an overwrite has started but not completed."""
        return bool(VersionedText(self.folder).last())

    def pending_rows(self) -> DataFrame:
        """Read the staged rows of the pending overwrite."""
        return self.folder.spark.read.parquet(
            str(self.folder / VersionedText(self.folder).last().splitlines()[0])
        )

    def pending_arguments(self) -> list[str]:
        """Return the extra arguments of the pending overwrite."""
        return [
            json.loads(line)
            for line in VersionedText(self.folder).last().splitlines()[1:]
        ]

    def finish(self) -> None:
        """Retry the pending overwrite, if there is one."""
        if self.is_pending():
            self.overwrite(self.pending_rows(), *self.pending_arguments())
            VersionedText(self.folder).add("")

    def cancel(self) -> None:
        """Cancel a pending overwrite whose target has since been rebuilt."""
        if self.is_pending():
            VersionedText(self.folder).add("")
