"""Storage paths and catalog table names for the three lake layers."""

from __future__ import annotations

from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import SparkSession

from hoplake.scratch import create_scratch_folder
from hoplake.sources.catalog import TableName

SILVER_NAME = TableName("silver", "breweries")
GOLD_NAME = TableName("gold", "breweries_distribution")


@dataclass(frozen=True)
class Lake:
    """One path per layer, shared by its writer and reader. A table name of None disables publishing."""

    bronze: str
    silver: str
    gold: str
    silver_name: TableName | None = SILVER_NAME
    gold_name: TableName | None = GOLD_NAME

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return the default layout under ``root``, which may be a local path or any Hadoop URI."""
        return cls(
            bronze=f"{root}/bronze_layer",
            silver=f"{root}/silver_layer/{SILVER_NAME.table}",
            gold=f"{root}/gold_layer/{GOLD_NAME.table}",
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake with its own databases, scoped to the application's lifetime."""
        root = create_scratch_folder(spark, "lake")
        suffix = uuid4().hex[:12]
        silver_name, gold_name = (
            TableName(
                f"{name.database}_{suffix}", name.table, f"{root}/{name.database}.db"
            )
            for name in (SILVER_NAME, GOLD_NAME)
        )
        return replace(cls.under(root), silver_name=silver_name, gold_name=gold_name)

    def unpublished(self) -> Lake:
        """Return a copy with the same paths and catalog publishing disabled."""
        return replace(self, silver_name=None, gold_name=None)
