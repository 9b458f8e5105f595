"""Tests for the CLI, run against the test Spark session."""

import pytest

from hoplake.cli import main
from hoplake.plans.lake import Lake
from tests.support import assert_rows, data_files, collect_sorted_rows


def test_refresh_publishes_default_tables_and_matches_individual_jobs(
    spark, odd_dir, tmp_path
):
    recording_args = ["--recording", f"{odd_dir}/api_attempts.parquet"]
    main(["refresh", "--lake", f"{tmp_path}/daily", *recording_args])
    assert_rows(spark.table("silver.breweries").select("id"), [("a",), ("12",)])
    gold_rows = collect_sorted_rows(spark.table("gold.breweries_distribution"))
    main(["widen", "--lake", f"{tmp_path}/daily", "county string"])
    assert_rows(
        spark.table("silver.breweries").select("id", "county"),
        [("a", None), ("12", None)],
    )

    lake = Lake.under(f"{tmp_path}/single")
    options = ["--lake", f"{tmp_path}/single", "--no-catalog"]
    for job in [
        ["bronze", *recording_args],
        ["bronze", *recording_args],
        ["compact"],
        ["silver"],
        ["gold"],
    ]:
        main([*job, *options])
    assert len(data_files(lake.bronze)) == 2
    assert_rows(spark.read.parquet(lake.gold), gold_rows)

    main(
        [
            "incremental",
            *options,
            "--silver",
            f"{tmp_path}/silver",
            "--gold",
            f"{tmp_path}/gold",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/gold"), gold_rows)
    main(["backfill", *options, "2024-12-31", "2025-01-01", f"{tmp_path}/backfill"])
    assert spark.read.parquet(f"{tmp_path}/backfill").count() == 2


def test_silver_excludes_erased_ids_after_archive_and_erase(spark, odd_dir, tmp_path):
    lake = Lake.under(f"{tmp_path}/lake")
    options = ["--lake", f"{tmp_path}/lake", "--no-catalog"]
    main(["refresh", *options, "--recording", f"{odd_dir}/api_attempts.parquet"])
    spark.sql("SELECT 'a' AS id").write.parquet(f"{tmp_path}/ids")
    for job in [
        ["archive", "2030-01-01", f"{tmp_path}/archive"],
        ["erase", f"{tmp_path}/ids"],
        ["silver"],
    ]:
        main([*job, *options])
    assert_rows(spark.read.parquet(lake.silver).select("id"), [("12",)])


def test_query_prints_results_or_writes_parquet(spark, odd_dir, tmp_path, capsys):
    main(["query", "website_chains", odd_dir])
    assert "alder.example" in capsys.readouterr().out
    main(["query", "website_chains", odd_dir, "--output", f"{tmp_path}/chains"])
    assert_rows(spark.read.parquet(f"{tmp_path}/chains"), [("alder.example", 3, 2, 1)])


@pytest.mark.parametrize(
    "arguments", [[], ["bronze", "--lake", "x"], ["query", "unknown", "x"]]
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
