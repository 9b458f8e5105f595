"""Delete listings from all three layers so that a rebuild cannot restore them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hoplake.listings import LISTINGS, RECORD_SCHEMA, STATE_KEY
from hoplake.operators.counting import count_by
from hoplake.operators.joins import null_safe_join, salted_join
from hoplake.operators.parsing import parse_lines
from hoplake.plans.compaction import list_day_folders, is_in_day_folders, rewriting_days
from hoplake.plans.gold import run_gold
from hoplake.plans.lake import Lake
from hoplake.scratch import stage, staged_briefly
from hoplake.sources.catalog import publish_table
from hoplake.sources.json_lines import read_lines
from hoplake.sources.parquet_table import empty_dataframe

_COUNTS = ("rows_before", "rows_after", "listings_after")


def run_erasure(ids_df: DataFrame, lake: Lake) -> DataFrame:
    """Delete every bronze line and silver row whose ``id`` is in ``ids_df``, then rebuild gold.

    Accepts any number of ids and matches them exactly, ignoring nulls and duplicates. All other lines
    are preserved byte for byte, including malformed ones with no readable id. Bronze is erased first,
    so a rebuild after an interrupted run restores nothing. Rerunning completes an interrupted erasure.

    Returns:
        One row per ``layer`` and partition that held rows (``folder_date`` for bronze, otherwise
        country and state), with its ``rows_before``, ``rows_after`` and ``listings_after``.
    """
    spark = ids_df.sparkSession
    with staged_briefly(
        spark, ids_df.select(col("id").cast("string")).dropna().distinct()
    ) as delete_ids_df:
        bronze_report_df = _erase_from_bronze(delete_ids_df, lake.bronze)
        silver_report_df = _erase_from_silver(delete_ids_df, lake)
    report_df = bronze_report_df.unionByName(
        silver_report_df.unionByName(_recount_gold(spark, lake)),
        allowMissingColumns=True,
    )
    return stage(report_df.select("layer", "folder_date", *STATE_KEY, *_COUNTS))


def _erase_from_bronze(delete_ids_df: DataFrame, root: str) -> DataFrame:
    """Scan bronze once for partitions containing the ids, then rewrite and recount only those partitions."""
    spark = delete_ids_df.sparkSession
    with rewriting_days(spark, root) as rewriter, staged_briefly(
        spark, _count_lines_by_day_and_id(read_lines(spark, root))
    ) as counts_df:
        matched_df = counts_df.join(delete_ids_df, "id", "left_semi")
        if days := list_day_folders(matched_df):
            delete_flags_df = (
                matched_df.select("id").distinct().withColumn("stays", lit(False))
            )
            salt_cols = ["line_text", "file_name", "file_block_start"]
            flagged_df = salted_join(
                _with_id(rewriter.lines(days)),
                delete_flags_df,
                ["id"],
                salt_cols,
                "left",
            )
            rewriter.replace(days, flagged_df.fillna({"stays": True}))

        remaining_df = counts_df.filter(~is_in_day_folders(days)).union(
            _count_lines_by_day_and_id(
                read_lines(spark, root).filter(is_in_day_folders(days))
            )
        )
        before_df = counts_df.groupBy("folder_date").agg(
            F.sum("lines").alias("rows_before")
        )
        return stage(
            _build_erasure_report(
                "bronze",
                before_df,
                remaining_df,
                rows=F.sum("lines"),
                listings=count("id"),
            )
        )


def _with_id(lines_df: DataFrame) -> DataFrame:
    # Parse the full record, since any malformed field can affect whether silver sees the id.
    return parse_lines(lines_df, RECORD_SCHEMA).select(*lines_df.columns, "id")


def _count_lines_by_day_and_id(lines_df: DataFrame) -> DataFrame:
    return count_by(_with_id(lines_df), ["folder_date", "id"], "lines")


def _erase_from_silver(delete_ids_df: DataFrame, lake: Lake) -> DataFrame:
    silver = LISTINGS.silver_table(delete_ids_df.sparkSession, lake.silver)
    silver.recover()
    before_df = stage(count_by(silver.read(), STATE_KEY, "rows_before"))
    silver.delete(delete_ids_df)
    if lake.silver_name:
        publish_table(silver, lake.silver_name)
    return _build_erasure_report(
        "silver", before_df, silver.read(), rows=count("*"), listings=count("id")
    )


def _recount_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    gold = LISTINGS.gold_table(spark, lake.gold)
    existing_df = (
        gold.read() if gold.is_complete() else empty_dataframe(spark, gold.schema)
    )
    before_df = stage(count_by(existing_df, STATE_KEY, "rows_before"))
    run_gold(spark, lake.silver, lake.gold, lake.gold_name)
    return _build_erasure_report(
        "gold",
        before_df,
        gold.read(),
        rows=count("*"),
        listings=F.sum(LISTINGS.count_name),
    )


def _build_erasure_report(
    layer: str,
    before_df: DataFrame,
    remaining_df: DataFrame,
    rows: Column,
    listings: Column,
) -> DataFrame:
    """Join each partition's ``rows_before`` to its remaining row and listing counts, defaulting to zero."""
    partition_cols = before_df.drop("rows_before").columns
    after_df = remaining_df.groupBy(*partition_cols).agg(
        rows.alias("rows_after"), listings.alias("listings_after")
    )
    return (
        null_safe_join(before_df, after_df, partition_cols, "left")
        .fillna(0, _COUNTS)
        .withColumn("layer", lit(layer))
    )
