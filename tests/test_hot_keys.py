"""Tests that skew-handling operators return exact results and distribute hot keys across partitions."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from hoplake.functions.logic import is_distinct_from
from hoplake.operators import sequences
from hoplake.operators.joins import null_safe_join, salted_join
from hoplake.operators.sequences import (
    exact_quantiles,
    take_first_rows,
    sessionize,
    with_next_row,
)
from hoplake.sources.json_lines import append_lines
from hoplake.sources.parquet_table import write_table
from tests.support import (
    assert_rows,
    data_files,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
)

# Disable broadcast joins and AQE partition coalescing so that shuffles behave as they would on a large input.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def facts():
    """Return skewed (key, time, value) rows with duplicates. The hot key and the null key each have about a third."""
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", None, f"key {rng.randrange(200)}"]),
            time,
            rng.choice([1, 1, 1, 2, None]),
        )
        for time in rng.sample(range(10_000), 3_000)
    ]
    return rows + rows[:600]


@pytest.fixture
def frame(spark, facts):
    return spark.createDataFrame(facts, "key string, time int, value int")


def group_in_sequence_by_key(facts):
    rows_by_key = defaultdict(list)
    for key, time, value in sorted(set(facts), key=lambda row: row[1]):
        rows_by_key[key].append((time, value))
    return rows_by_key.items()


def get_max_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, frame, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("key 7", 4), ("unused", 5)], ["key", "tag"]
    )
    salted_df = salted_join(frame, lookup_df, ["key"], ["time"], how, rows_per_piece=20)
    unsalted_df = null_safe_join(frame, lookup_df, ["key"], how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows(salted_df, collect_sorted_rows(unsalted_df))


def test_salted_join_skips_salting_when_lookup_is_broadcast(spark, frame):
    lookup_df = spark.range(1).select(lit("hot").alias("key"), "id")
    joined_df = salted_join(
        frame, lookup_df, ["key"], ["time"], "left", rows_per_piece=20
    )
    assert_rows(
        joined_df,
        collect_sorted_rows(null_safe_join(frame, lookup_df, ["key"], "left")),
    )
    assert "_piece" not in get_executed_plan(
        joined_df
    ) and "hashpartitioning" not in get_executed_plan(joined_df)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "_piece" in get_executed_plan(
            salted_join(frame, lookup_df, ["key"], ["time"], "left", rows_per_piece=20)
        )


@pytest.mark.parametrize("count", [0, 1, 2_000, 3_600, 5_000])
def test_take_first_rows_matches_global_sort(spark, frame, facts, count):
    with session_settings(spark, LARGE_TABLE_CONF):
        first_rows_df = take_first_rows(frame, ["time"], count)
        assert_rows(first_rows_df, sorted(facts, key=lambda row: row[1])[:count])
        assert count <= 1 or get_max_partition_share(first_rows_df) < 1


def test_salted_join_reduces_partition_skew(spark, frame):
    with session_settings(spark, LARGE_TABLE_CONF):
        lookup_df = frame.groupBy("key").agg(F.max("time").alias("last"))
        assert get_max_partition_share(null_safe_join(frame, lookup_df, ["key"])) > 0.3
        assert (
            get_max_partition_share(
                salted_join(frame, lookup_df, ["key"], ["time"], rows_per_piece=20)
            )
            < 0.15
        )


def test_salted_join_rejects_full_join_and_mismatched_key_types(frame):
    with pytest.raises(ValueError, match="unmatched"):
        salted_join(frame, frame, ["key"], ["time"], "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            frame,
            frame.withColumn("value", col("value").cast("bigint")),
            ["value"],
            ["time"],
        )


@pytest.mark.parametrize("rows_per_slice", [1, 20, 1_000_000])
def test_with_next_row_finds_every_successor(frame, facts, rows_per_slice):
    expected = [
        (key, time, *next_row)
        for key, rows in group_in_sequence_by_key(facts)
        for (time, _), next_row in zip(rows, [*rows[1:], (None, None)])
    ]
    assert_rows(
        with_next_row(frame, ["key"], ["time"], rows_per_slice).select(
            "key", "time", "next.*"
        ),
        expected,
    )


def test_with_next_row_reduces_partition_skew(spark, frame):
    with session_settings(spark, LARGE_TABLE_CONF):
        assert (
            get_max_partition_share(
                with_next_row(frame, ["key"], ["time"], rows_per_slice=1_000_000)
            )
            > 0.3
        )
        assert (
            get_max_partition_share(
                with_next_row(frame, ["key"], ["time"], rows_per_slice=20)
            )
            < 0.15
        )


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, frame, facts):
    duplicated_df = frame.union(spark.createDataFrame(facts[:1] * 2_000, frame.schema))
    baseline_df, deduped_df = (
        with_next_row(df, ["key"], ["time"], rows_per_slice=20)
        for df in (frame, duplicated_df)
    )
    assert "HashAggregate" not in get_executed_plan(baseline_df)
    assert "HashAggregate" in get_executed_plan(deduped_df)
    assert_rows(deduped_df, collect_sorted_rows(baseline_df))


@pytest.mark.parametrize(
    ("rows_per_slice", "max_cuts"), [(1, 10_000), (20, 10_000), (2, 7), (1_000_000, 7)]
)
def test_sessionize_numbers_sessions_across_slices(
    frame, facts, monkeypatch, rows_per_slice, max_cuts
):
    monkeypatch.setattr(sequences, "MAX_CUTS", max_cuts)
    expected = [
        (key, time, session_no)
        for key, rows in group_in_sequence_by_key(facts)
        for session_no, (_, session_rows) in enumerate(
            groupby(rows, key=lambda row: row[1]), start=1
        )
        for time, _ in session_rows
    ]
    sessions_df = sessionize(
        frame,
        ["key"],
        ["time"],
        is_distinct_from("value", "next.value"),
        rows_per_slice,
    )
    assert_rows(sessions_df.select("key", "time", "spell_no"), expected)


def test_writes_multiple_files_for_skewed_partition_and_one_for_small_partition(
    spark, tmp_path
):
    day = when(col("id") < 8, lit(date(2024, 1, 1))).otherwise(lit(date(2025, 1, 1)))
    lines_df = spark.range(0, 40_000, 1, 8).select(
        day.alias("folder_date"), md5(F.bin("id")).alias("line_text")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        append_lines(lines_df, f"{tmp_path}/lines")
        write_table(lines_df, f"{tmp_path}/table", ["folder_date"])
    for folder in ("lines", "table"):
        file_counts = Counter(
            file.split("=")[1][:4] for file in data_files(tmp_path / folder)
        )
        assert file_counts["2024"] == 1 and file_counts["2025"] >= 4


@pytest.mark.parametrize("rows_per_slice", [10, 1_000_000])
def test_quantiles_are_exact(frame, facts, rows_per_slice):
    probabilities = {
        "median": Fraction(1, 2),
        "p95": Fraction(95, 100),
        "greatest": Fraction(1),
    }
    expected = []
    for key in {key for key, _, _ in facts}:
        times = sorted(time for row_key, time, _ in facts if row_key == key)
        expected.append(
            (
                key,
                *(times[math.ceil(p * len(times)) - 1] for p in probabilities.values()),
                len(times),
            )
        )
    assert_rows(
        exact_quantiles(frame, ["key"], "time", probabilities, rows_per_slice), expected
    )
