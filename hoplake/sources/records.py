"""The record source interface for the bronze job, and a simple implementation backed by a typed table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from hoplake.operators.landing import serialise_rows


@dataclass(frozen=True)
class FetchResult:
    """Fetched ``records``, with at least ``record_json`` and ``record_date`` columns, plus request counts."""

    records: DataFrame
    requests: int = 0
    skipped_requests: int = 0


class RecordSource(Protocol):
    """A source of records for the bronze layer."""

    def fetch(self) -> FetchResult:
        """Fetch the records. The result must be deterministic when Spark recomputes it."""


@dataclass(frozen=True)
class TableSource:
    """Produces one record per row of a typed table, taking ``record_date`` from the ``dated_by`` column."""

    rows: DataFrame
    dated_by: str
    columns: Sequence[str] | None = None

    def fetch(self) -> FetchResult:
        """Serialise the selected columns to JSON, defaulting to all columns."""
        records = serialise_rows(self.rows, self.columns or self.rows.columns)
        return FetchResult(
            records.select("record_json", to_date(self.dated_by).alias("record_date"))
        )
