"""The entity definition that configures the bronze, silver and gold jobs for a record type."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StructField, StructType

from hoplake.operators.cleaning import flag_present, drop_null_rows
from hoplake.operators.counting import count_by
from hoplake.operators.dedup import keep_greatest
from hoplake.sources.parquet_table import ParquetTable


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Entity:
    """Configuration for reading, deduplicating, cleaning, storing and aggregating one record type.

    Attributes:
        record_schema: The schema used to read bronze records.
        key: The columns that identify a record.
        precedence: Ordering columns for deduplication; the row with the highest values is kept per key.
            They may include ``folder_date``, and should break all ties so that rebuilds are deterministic.
        clean: Transforms records into silver rows, passing through unknown columns.
        required: A cleaned row with a null in any of these columns is dropped.
        silver_schema: The schema of the silver table.
        partition_by: The silver table's partition columns.
        dimensions: The grouping columns of the gold aggregation.
        count_name: The name of the gold table's count column.
        screen: An optional, cheap predicate that checks whether a raw record will have the required
            values after cleaning. Without it, Spark evaluates the cleaning expressions again for the filter.
    """

    record_schema: StructType
    key: Sequence[str]
    precedence: Sequence[str]
    clean: Callable[[DataFrame], DataFrame]
    required: Sequence[str]
    silver_schema: StructType
    partition_by: Sequence[str]
    dimensions: Sequence[str]
    count_name: str
    screen: Callable[[], Column] | None = None

    @property
    def gold_schema(self) -> StructType:
        """The gold table schema: the dimension columns followed by the count column."""
        dimensions = [self.silver_schema[name] for name in self.dimensions]
        return StructType([*dimensions, StructField(self.count_name, LongType())])

    def clean_marked(self, records: DataFrame) -> DataFrame:
        """Clean all records and add an ``is_valid`` flag for whether the required values are present."""
        if self.screen:
            return self.clean(records.withColumn("is_valid", self.screen()))
        return flag_present(self.clean(records), {"is_valid": self.required})

    def clean_valid(self, records: DataFrame) -> DataFrame:
        """Clean the records and drop those missing a required value."""
        if self.screen:
            return self.clean(records.filter(self.screen()))
        return drop_null_rows(self.clean(records), self.required)

    def refine(
        self, records: DataFrame, precedence: Sequence[str] | None = None
    ) -> DataFrame:
        """Deduplicate, then clean records into silver rows. A key is dropped if its top-ranked record is invalid."""
        return self.clean_valid(
            keep_greatest(records, self.key, precedence or self.precedence)
        )

    def summarise(self, silver: DataFrame) -> DataFrame:
        """Build gold rows by counting silver rows grouped by the dimensions."""
        return count_by(silver, self.dimensions, self.count_name)

    def silver_table(self, spark: SparkSession, path: str) -> ParquetTable:
        """Return the silver table stored at ``path``."""
        return ParquetTable(spark, path, self.silver_schema, self.partition_by)

    def gold_table(self, spark: SparkSession, path: str) -> ParquetTable:
        """Return the gold table stored at ``path``."""
        return ParquetTable(spark, path, self.gold_schema)
