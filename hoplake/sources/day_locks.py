"""Mutual exclusion between appends and compactions of bronze day partitions, using only marker folders.

Each job creates its own lock marker before checking for the other's. Regardless of timing, at least
one of them detects the conflict and backs off: an append fails before adding any data, and a
compaction skips the partition until its next run.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from hoplake.functions.dates import format_partition_path
from hoplake.paths import StorePath, marker


class DayLockedError(RuntimeError):
    """A day partition is locked by another job. The failed job did not modify it and can be retried later."""


@contextmanager
def appending_to(root: StorePath, day_folders: Collection[str]) -> Iterator[None]:
    """Lock the day partitions against compaction within a ``with`` block. Fails if a compaction has locked any."""
    with marker(root / "_locks", "append") as append_lock:
        (append_lock / "days").write_text("\n".join(day_folders))
        for compaction_lock in root.glob("_locks/before-*"):
            before = date.fromordinal(int(compaction_lock.split("-")[1]))
            # A lock on all days also covers the default (null date) partition, which sorts after them.
            is_locked = any(
                before == date.max or day < format_partition_path(before)
                for day in day_folders
            )
            if is_locked and not (root / compaction_lock / "lifted").exists():
                raise DayLockedError(
                    f"the days before {before} in {root} are closed until a compaction has finished"
                )
        yield


@contextmanager
def closed_to_appends(root: StorePath, before: date) -> Iterator[set[str]]:
    """Reject new appends to day partitions earlier than ``before`` within a ``with`` block.

    Yields the day folders of appends already in progress, which the caller must not modify.
    Only one lock holder may run at a time, so any existing lock is a stale one from a killed
    job and is released.
    """
    locks_dir = root / "_locks"
    for stale_lock in locks_dir.glob("before-*"):
        (locks_dir / stale_lock / "lifted").touch()
    with marker(locks_dir, f"before-{before.toordinal()}"):
        yield {
            day
            for lock_file in locks_dir.glob("append-*/days")
            for day in _read_locked_days(locks_dir / lock_file)
        }


def _read_locked_days(lock_file: StorePath) -> list[str]:
    try:
        return lock_file.read_text().splitlines()
    except FileNotFoundError:
        # The append finished and released its lock after the file was listed.
        return []
