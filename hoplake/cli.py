"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoplake.listings import LISTINGS
from hoplake.plans.bronze import run_bronze
from hoplake.plans.compaction import run_compaction
from hoplake.plans.erasure import run_erasure
from hoplake.plans.evolution import run_evolution
from hoplake.plans.gold import run_gold
from hoplake.plans.ingest import plan_requests, run_live_ingest
from hoplake.plans.lake import Lake
from hoplake.plans.refresh import run_refresh
from hoplake.plans.retention import run_retention
from hoplake.plans.silver import run_backfill, run_silver
from hoplake.session import cluster_session
from hoplake.sources.live import HttpClient, LiveService, plan_run_requests
from hoplake.sources.records import RecordSource
from hoplake.sources.service import RecordedService, ServiceOptions
from hoplake.streaming.layers import IncrementalRefresh

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "streaming",
    "spatial",
    "matching",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a data directory."""
    modules = [
        import_module(f"hoplake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_lake_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--lake", required=True, help="root of the layers: a path or any Hadoop URI"
    )
    for layer in ("bronze", "silver", "gold"):
        parser.add_argument(
            f"--{layer}", help=f"location of {layer}, if it does not lie under the root"
        )
    parser.add_argument(
        "--no-catalog", action="store_true", help="do not publish the tables"
    )
    return parser


def _build_request_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--pause",
        type=float,
        default=ServiceOptions.pause_seconds,
        help="seconds per request",
    )
    parser.add_argument(
        "--lanes",
        type=int,
        default=LiveService.lanes,
        help="tasks that call side by side",
    )
    parser.add_argument(
        "--run-id", default=uuid4().hex, help="repeat an id to resume its run"
    )
    return parser


def _build_fetch_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_request_parser()])
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="endpoint that answers with a JSON array of listings"
    )
    source_group.add_argument(
        "--recording", help="Parquet log of attempts to replay instead"
    )
    parser.add_argument(
        "--requests",
        type=int,
        help="requests to make (default: 1, or a whole recording)",
    )
    parser.add_argument(
        "--spread-years",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="date records evenly over these",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoplake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    lake = _build_lake_parser()
    fetch = _build_fetch_parser()

    refresh = subparsers.add_parser(
        "refresh", parents=[lake, fetch], help="run bronze, silver and gold in turn"
    )
    refresh.add_argument(
        "--retry-delay", type=float, default=300, help="seconds before a stage's retry"
    )
    subparsers.add_parser(
        "bronze", parents=[lake, fetch], help="append fetched records to bronze"
    )
    ingest = subparsers.add_parser(
        "ingest",
        parents=[lake, _build_request_parser()],
        help="carry out a table of planned runs",
    )
    ingest.add_argument(
        "runs", help="Parquet table with each run's requests, years and stores"
    )
    ingest.add_argument(
        "--url",
        required=True,
        help="endpoint that answers with a JSON array of listings",
    )
    ingest.add_argument(
        "--s3-bronze",
        help="bronze layer of the runs whose target is s3; the others use the lake's",
    )
    silver = subparsers.add_parser(
        "silver", parents=[lake], help="rebuild silver from all of bronze"
    )
    silver.add_argument(
        "--strict",
        action="store_true",
        help="fail on a line that does not fit the schema",
    )
    subparsers.add_parser("gold", parents=[lake], help="rebuild gold from silver")
    subparsers.add_parser(
        "incremental",
        parents=[lake],
        help="update silver and gold from new bronze files",
    )

    compact = subparsers.add_parser(
        "compact", parents=[lake], help="merge bronze's small files"
    )
    today = datetime.now(UTC).date()
    compact.add_argument(
        "--before",
        type=date.fromisoformat,
        default=today,
        help="first day to leave alone (today)",
    )
    backfill = subparsers.add_parser(
        "backfill", parents=[lake], help="build a separate silver from a range of days"
    )
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    backfill.add_argument("target", help="where to write the table")
    archive = subparsers.add_parser(
        "archive",
        parents=[lake],
        help="move out the old bronze lines that silver does not need",
    )
    archive.add_argument(
        "cutoff", type=date.fromisoformat, help="first day to leave alone"
    )
    archive.add_argument("target", help="root of the archive")
    erase = subparsers.add_parser(
        "erase", parents=[lake], help="remove listings from all three layers for good"
    )
    erase.add_argument("ids", help="Parquet table with the column id")
    widen = subparsers.add_parser(
        "widen",
        parents=[lake],
        help="add columns to published silver and fill them from bronze",
    )
    widen.add_argument(
        "columns", help="names and types, such as 'county string, tags array<string>'"
    )

    query = subparsers.add_parser("query", help="run a named query on a data folder")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="folder with the input tables as NAME.parquet")
    query.add_argument(
        "--output",
        help="new folder for the whole result (default: print its first rows)",
    )
    return parser


def _create_lake(args: argparse.Namespace) -> Lake:
    defaults = Lake.under(args.lake)
    lake = Lake(
        args.bronze or defaults.bronze,
        args.silver or defaults.silver,
        args.gold or defaults.gold,
    )
    return lake.unpublished() if args.no_catalog else lake


def _create_source(spark: SparkSession, args: argparse.Namespace) -> RecordSource:
    if args.recording:
        return RecordedService(
            spark.read.parquet(args.recording), ServiceOptions(requests=args.requests)
        )
    return _create_live_service(
        plan_run_requests(
            spark, 1 if args.requests is None else args.requests, args.run_id
        ),
        args,
    )


def _create_live_service(requests: DataFrame, args: argparse.Namespace) -> LiveService:
    log_path = f"{args.lake}/attempts/run-{quote(args.run_id, safe='')}"
    options = ServiceOptions(pause_seconds=args.pause)
    return LiveService(requests, HttpClient(args.url), log_path, options, args.lanes)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = _create_lake(args)
    if "run_id" in args:
        log.info("This run can be resumed with --run-id %s", args.run_id)
    match args.job:
        case "refresh":
            run_refresh(
                spark,
                _create_source(spark, args),
                lake,
                run_id=args.run_id,
                spread_years=args.spread_years,
                retry_delay_seconds=args.retry_delay,
            )
        case "bronze":
            run_bronze(
                _create_source(spark, args),
                lake.bronze,
                spread_years=args.spread_years,
                once_as=args.run_id,
            )
        case "ingest":
            runs = spark.read.parquet(args.runs)
            bronze_roots = {"local": lake.bronze} | (
                {"s3": args.s3_bronze} if args.s3_bronze else {}
            )
            run_live_ingest(
                runs, _create_live_service(plan_requests(runs), args), bronze_roots
            ).show()
        case "silver":
            run_silver(
                spark, lake.bronze, lake.silver, lake.silver_name, strict=args.strict
            )
        case "gold":
            run_gold(spark, lake.silver, lake.gold, lake.gold_name)
        case "incremental":
            IncrementalRefresh(spark, lake).run()
        case "compact":
            run_compaction(spark, lake.bronze, args.before)
        case "backfill":
            run_backfill(spark, lake.bronze, args.target, args.first_day, args.last_day)
        case "archive":
            run_retention(spark, lake.bronze, args.target, args.cutoff)
        case "erase":
            erasure_report = run_erasure(spark.read.parquet(args.ids), lake)
            erasure_report.groupBy("layer").sum("rows_before", "rows_after").show()
        case "widen":
            if not lake.silver_name:
                raise ValueError(
                    "the catalog records the added columns, so widen cannot run with --no-catalog"
                )
            silver = LISTINGS.silver_table(spark, lake.silver)
            run_evolution(
                lake.bronze, silver, lake.silver_name, StructType.fromDDL(args.columns)
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query. Exceptions propagate so that the scheduler can report the failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hoplake").setLevel(logging.INFO)
    spark = cluster_session(f"hoplake {args.job}")
    if args.job != "query":
        _run_job(spark, args)
    elif args.output:
        discover_queries()[args.name](spark, args.data_dir).write.parquet(args.output)
    else:
        discover_queries()[args.name](spark, args.data_dir).show(truncate=40)
