"""Call the listing service from the executors.

The service returns random records, so recomputing a lost task would produce different rows.
The calls therefore only write a log of every attempt, and all downstream steps read from that log.
The log is written in waves (batches of requests), each committed before the next begins.
"""

import json
import random
import re
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from http.client import HTTPException
from math import ceil
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, make_dt_interval, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hoplake.functions.logic import draw
from hoplake.shipping import ship_package
from hoplake.sources.parquet_table import ParquetTable
from hoplake.sources.records import FetchResult
from hoplake.sources.service import (
    DEFAULT_RETRY_AFTER,
    RATE_LIMITED,
    RecordedService,
    ServiceOptions,
    is_rate_limited,
    retry_after_seconds,
)

_LOG_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "attempt_no": pa.int32(),
        "run_id": pa.int64(),
        "requested_at": pa.timestamp("us"),
        "elapsed_ms": pa.int32(),
        "status_code": pa.int32(),
        "retry_after": pa.string(),
        "body": pa.string(),
    }
)


class ServiceResponse(NamedTuple):
    """The response to one attempt. All fields are None after a timeout or connection error."""

    status_code: int | None = None
    retry_after: str | None = None
    body: str | None = None


class Client(Protocol):
    """Interface to a task's external dependencies: the service and the clock."""

    def get(
        self, request: Mapping, attempt_no: int, options: ServiceOptions
    ) -> ServiceResponse:
        """Make one attempt at a planned request."""

    def now(self) -> datetime:
        """Return the current UTC time as a naive datetime."""

    def sleep(self, seconds: float) -> None:
        """Wait for the given number of seconds."""


@dataclass(frozen=True)
class HttpClient:
    """Fetches a batch of records from ``url`` using a GET request with a ``size`` query parameter."""

    url: str

    def get(
        self, request: Mapping, attempt_no: int, options: ServiceOptions
    ) -> ServiceResponse:
        """Send one request. HTTP and network errors are returned as responses rather than raised."""
        url = f"{self.url}{'&' if '?' in self.url else '?'}size={options.batch_size}"
        http_request = Request(
            url, headers={"Accept": "application/json", "User-Agent": "hoplake"}
        )
        try:
            with urlopen(http_request, timeout=options.timeout_seconds) as response:
                return ServiceResponse(response.status, body=response.read().decode())
        except HTTPError as error:
            return ServiceResponse(error.code, error.headers.get("Retry-After"))
        except (OSError, HTTPException, UnicodeDecodeError):
            return ServiceResponse()

    def now(self) -> datetime:
        """Return the current UTC time as a naive datetime."""
        return datetime.now(UTC).replace(tzinfo=None)

    def sleep(self, seconds: float) -> None:
        """Block the task for the given number of seconds."""
        time.sleep(seconds)


def _is_json_array(body: str | None) -> bool:
    try:
        # int() rejects NaN and Infinity, which Python's parser would otherwise accept.
        return isinstance(json.loads(body or "", parse_constant=int), list)
    except (ValueError, RecursionError):
        return False


def get_retry_delay(response: ServiceResponse, attempt_no: int) -> float | None:
    """Return the retry delay in seconds, or None if the request succeeded or is not retryable."""
    status = response.status_code or 0
    if status == RATE_LIMITED:
        is_number = re.fullmatch("[0-9]{1,9}", response.retry_after or "")
        return int(response.retry_after) if is_number else DEFAULT_RETRY_AFTER
    if 400 <= status <= 499 or (200 <= status <= 299 and _is_json_array(response.body)):
        return None
    return 2**attempt_no + random.random()


def request_with_retries(
    client: Client, request: Mapping, options: ServiceOptions
) -> Iterator[dict]:
    """Send a request with retries, yielding a log row for each attempt."""
    for attempt_no in range(options.max_attempts):
        requested_at = client.now()
        response = client.get(request, attempt_no, options)
        yield {
            "request_id": request["request_id"],
            "attempt_no": attempt_no,
            "run_id": request["run_id"],
            "requested_at": requested_at,
            "elapsed_ms": (client.now() - requested_at) // timedelta(milliseconds=1),
            **response._asdict(),
        }
        retry_delay = get_retry_delay(response, attempt_no)
        if retry_delay is None or attempt_no + 1 == options.max_attempts:
            return
        client.sleep(retry_delay)


def _run_request_worker(
    client: Client,
    options: ServiceOptions,
    lanes: int,
    not_before: datetime | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not_before:
        client.sleep(max(0.0, (not_before - client.now()).total_seconds()))
    intervals_to_wait = TaskContext.get().partitionId()
    for batch in batches:
        for request in batch.to_pylist():
            client.sleep(intervals_to_wait * options.pause_seconds)
            intervals_to_wait = lanes
            yield pa.RecordBatch.from_pylist(
                list(request_with_retries(client, request, options)), _LOG_SCHEMA
            )


def plan_run_requests(spark: SparkSession, count: int, run_name: str) -> DataFrame:
    """Plan ``count`` requests for one run. IDs are hashed from ``run_name``, so logs can be combined across runs."""
    run_id = xxhash64(lit(run_name))
    return spark.range(count).select(
        xxhash64(run_id, "id").alias("request_id"), run_id.alias("run_id")
    )


@dataclass(frozen=True)
class LiveService:
    """Sends the planned ``requests`` from ``lanes`` parallel workers under a shared rate limit.

    Workers are staggered without coordination: worker *i* starts after *i* pause intervals, and each
    waits ``lanes`` intervals between requests. Together they average at most one request per
    interval. Within a wave, a slow or retried request blocks only its own worker. No worker starts
    the next wave until every ``Retry-After`` from the current one has expired.

    An interrupted fetch repeats only its incomplete wave. A lost task repeats that worker's share of
    one wave, as would a speculative task, so keep ``spark.speculation`` disabled.

    Attributes:
        requests: One row per request, with a unique ``request_id`` and a ``run_id``.
        log_path: Location of the wave plan and attempt logs. A rerun reuses the stored
            plan and skips waves that are already committed.
        calls_per_wave: Approximate number of requests per worker in each wave.
    """

    requests: DataFrame
    client: Client
    log_path: str
    options: ServiceOptions = ServiceOptions()
    lanes: int = 4
    calls_per_wave: int = 10

    def record(self) -> RecordedService:
        """Run the waves that are not yet committed and return the full attempt log."""
        spark = self.requests.sparkSession
        schema = from_arrow_schema(_LOG_SCHEMA, prefer_timestamp_ntz=True)
        ship_package(spark)
        plan, wave_logs = self._plan(), []
        for (wave,) in sorted(plan.select("wave").distinct().collect()):
            wave_log = ParquetTable(spark, f"{self.log_path}/wave={wave}", schema)
            if not wave_log.is_complete():
                not_before = (
                    self._quiet_until(wave_logs[-1].read()) if wave_logs else None
                )
                worker = partial(
                    _run_request_worker,
                    self.client,
                    self.options,
                    self.lanes,
                    not_before,
                )
                wave_log.replace(
                    plan.where(col("wave") == wave)
                    .repartition(self.lanes)
                    .mapInArrow(worker, schema)
                )
            wave_logs.append(wave_log)
        return RecordedService(
            spark.read.schema(schema).parquet(*(log.path for log in wave_logs)),
            self.options,
        )

    def _plan(self) -> DataFrame:
        """Load or create the request plan, partitioned by ``wave`` so that each wave scans only its own requests."""
        selected_df = self.options.choose(self.requests)
        schema = selected_df.withColumn("wave", lit(0)).schema
        plan = ParquetTable(
            selected_df.sparkSession,
            f"{self.log_path}/_plan/requests",
            schema,
            ["wave"],
        )
        if not plan.is_complete():
            wave_count = max(
                1, ceil(selected_df.count() / (self.lanes * self.calls_per_wave))
            )
            plan.replace(
                selected_df.withColumn("wave", draw(["request_id"], wave_count))
            )
        return plan.read()

    def _quiet_until(self, attempts: DataFrame) -> datetime:
        """Return the time when the pause after the last attempt and every ``Retry-After`` delay have expired."""
        rate_limit_delay = when(
            is_rate_limited(), col("elapsed_ms") / 1000 + retry_after_seconds()
        )
        delay = make_dt_interval(
            secs=greatest(rate_limit_delay, lit(self.options.pause_seconds))
        )
        return attempts.agg(F.max(col("requested_at") + delay)).first()[0]

    def fetch(self) -> FetchResult:
        """Send any pending requests and return the fetched records."""
        return self.record().fetch()
