"""Table source for the listing service, backed by a log with one row per HTTP attempt.

The log is either prerecorded or produced by ``LiveService``. The same retry policy applies to both:

* a 2xx status with a well-formed JSON array as its body succeeds;
* a 4xx status other than 429 fails the request without a retry;
* a 429 is retried after its ``Retry-After`` seconds;
* anything else is retried with exponential backoff (1, 2, 4, ... seconds), up to the attempt limit.

Failed requests are skipped and counted. They never abort other requests.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from hoplake.functions.json_text import array_length
from hoplake.functions.text import whole_number
from hoplake.operators.counting import count_by, total
from hoplake.operators.dedup import top_per_key
from hoplake.operators.joins import repartition_small_input
from hoplake.operators.landing import explode_batches
from hoplake.operators.sequences import take_first_rows
from hoplake.scratch import stage_with_metrics
from hoplake.sources.records import FetchResult

log = logging.getLogger(__name__)

ATTEMPT_KEY = ["request_id", "attempt_no"]
RATE_LIMITED = 429

# Seconds to wait after a 429 whose Retry-After header is missing or not a plain number.
DEFAULT_RETRY_AFTER = 60


@dataclass(frozen=True)
class ServiceOptions:
    """Options for calling the service. Only ``requests`` and ``max_attempts`` apply when replaying a log.

    Attributes:
        requests: Number of planned requests to make, lowest ``request_id`` first; None for all.
        batch_size: Number of records to fetch per request.
        timeout_seconds: Timeout for each attempt.
        max_attempts: Maximum attempts per request, including the first.
        pause_seconds: Average interval between requests, across the whole cluster.
    """

    requests: int | None = None
    batch_size: int = 50
    timeout_seconds: float = 10
    max_attempts: int = 5
    pause_seconds: float = 15

    def __post_init__(self) -> None:
        if min(self.batch_size, self.timeout_seconds, self.max_attempts) <= 0:
            raise ValueError(
                f"batch size, timeout and attempts must be positive: {self}"
            )
        if min(self.requests or 0, self.pause_seconds) < 0:
            raise ValueError(f"requests and pause must not be negative: {self}")

    def choose(self, requests: DataFrame) -> DataFrame:
        """Apply the configured request limit to a DataFrame with one row per request."""
        return (
            requests
            if self.requests is None
            else take_first_rows(requests, ["request_id"], self.requests)
        )


def is_success() -> Column:
    """Return whether an attempt has a 2xx status, regardless of its body."""
    return col("status_code").between(200, 299)


def is_rate_limited() -> Column:
    """Return whether an attempt was rate limited (HTTP 429)."""
    return col("status_code") == RATE_LIMITED


def retry_after_seconds() -> Column:
    """Parse the ``Retry-After`` header as seconds, falling back to ``DEFAULT_RETRY_AFTER``."""
    return coalesce(whole_number(col("retry_after")), lit(DEFAULT_RETRY_AFTER))


def is_non_retryable_client_error() -> Column:
    """Return whether an attempt has a 4xx status other than 429."""
    return col("status_code").between(400, 499) & ~is_rate_limited()


def is_server_error() -> Column:
    """Return whether an attempt has a status of 500 or above."""
    return col("status_code") >= 500


@dataclass(frozen=True)
class RecordedService:
    """Replays logged ``attempts`` under the retry policy, without network calls or delays."""

    attempts: DataFrame
    options: ServiceOptions = ServiceOptions()

    def outcomes(self) -> DataFrame:
        """Return one row per request with its outcome, record count and total scheduled retry delay.

        ``outcome`` is ``ok``, ``refused``, ``exhausted``, or ``unfinished`` if the log ends early.
        ``run_id`` comes from the first attempt; ``attempt_no`` and ``copies`` (times logged) from the last one used.
        """
        delay = when(is_rate_limited(), col("retry_after")).otherwise(
            F.pow(lit(2), col("try_no") - 1)
        )
        last_attempt = max_by(
            struct("attempt_no", "status_code", "records", "ending", "copies"), "try_no"
        )
        requests = (
            self._used_attempts()
            .groupBy("request_id")
            .agg(
                min_by("run_id", "try_no").alias("run_id"),
                F.max("try_no").alias("attempts"),
                last_attempt.alias("last"),
                total(when(~col("is_last"), delay.cast("bigint"))).alias(
                    "wait_seconds"
                ),
            )
        )
        fallback_outcome = when(
            col("attempts") == self.options.max_attempts, "exhausted"
        ).otherwise("unfinished")
        return self.options.choose(requests).select(
            "request_id",
            coalesce("last.ending", fallback_outcome).alias("outcome"),
            "attempts",
            col("last.status_code").alias("last_status"),
            coalesce("last.records", lit(0)).cast("bigint").alias("records"),
            "wait_seconds",
            "run_id",
            "last.attempt_no",
            "last.copies",
        )

    def _used_attempts(self) -> DataFrame:
        """Return each request's attempts through its terminal one. Bodies are validated without being shuffled."""
        parsed = self.attempts.select(
            *ATTEMPT_KEY,
            "run_id",
            "status_code",
            retry_after_seconds().alias("retry_after"),
            when(is_success(), array_length(col("body"))).alias("records"),
        )
        parsed = count_by(parsed, parsed.columns, "copies")
        within_limit = top_per_key(
            parsed, ["request_id"], ["attempt_no"], self.options.max_attempts, "try_no"
        )
        terminal_outcome = when(isnotnull("records"), "ok").when(
            is_non_retryable_client_error(), "refused"
        )
        request_window = Window.partitionBy("request_id")
        first_terminal_try = F.min(
            when(terminal_outcome.isNotNull(), col("try_no"))
        ).over(request_window)
        last_try = coalesce(first_terminal_try, F.max("try_no").over(request_window))
        return (
            within_limit.withColumns({"ending": terminal_outcome, "last_try": last_try})
            .filter(col("try_no") <= col("last_try"))
            .withColumn("is_last", col("try_no") == col("last_try"))
        )

    def fetch(self) -> FetchResult:
        """Return one row per record of each successful request, with run, request, attempt and element lineage."""
        is_ok = col("outcome") == "ok"
        outcomes, metrics = stage_with_metrics(
            self.outcomes().select(*ATTEMPT_KEY, "outcome", "copies"),
            requests=count("*"),
            skipped_requests=count_if(~is_ok),
        )
        log.info("Skipped %(skipped_requests)d of %(requests)d requests", metrics)
        record_date = to_date("requested_at").alias("record_date")
        responses = self.attempts.filter(is_success()).select(
            *ATTEMPT_KEY, "run_id", record_date, "body"
        )
        responses = repartition_small_input(responses, ATTEMPT_KEY)
        # Deduplicate only the few responses logged more than once, so the other bodies skip that shuffle.
        unique, duplicated = (
            responses.join(
                outcomes.filter(is_ok & copies_filter), ATTEMPT_KEY, "left_semi"
            )
            for copies_filter in (col("copies") == 1, col("copies") > 1)
        )
        return FetchResult(
            explode_batches(
                unique.union(duplicated.dropDuplicates(ATTEMPT_KEY)), "body"
            ),
            **metrics,
        )
