"""Tests for the retry policy and rate limiting of live API calls. The service is stubbed, so no requests are sent."""

import io
import sys
from datetime import timedelta
from email.message import Message
from itertools import pairwise
from urllib.error import HTTPError, URLError

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from hoplake.plans.ingest import plan_requests, run_live_ingest
from hoplake.sources import live
from hoplake.sources.json_lines import read_lines
from hoplake.sources.live import (
    ServiceResponse,
    HttpClient,
    LiveService,
    request_with_retries,
    plan_run_requests,
)
from hoplake.sources.service import RecordedService, ServiceOptions
from tests.support import assert_rows
from tests.tables import (
    BASE_TIMESTAMP,
    batch,
    make_table_df,
    record,
    make_request_attempts,
)

# Pickle the stub clients by value because the Python workers cannot import the test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TWO_RECORDS = ServiceResponse(200, body='[{"id": "1"}, {"id": "2"}]')
TIMEOUT = ServiceResponse()


class ScriptedClient:
    """Stub client that returns the same response sequence for every request. Its fake clock advances only on sleep."""

    def __init__(self, *responses):
        self.answers, self.sleeps = responses, []

    def get(self, request, attempt_no, options):
        return self.answers[attempt_no]

    def now(self):
        return BASE_TIMESTAMP + timedelta(seconds=sum(self.sleeps))

    def sleep(self, seconds):
        self.sleeps.append(seconds)


@pytest.mark.parametrize(
    ("answers", "waits", "outcome", "records"),
    [
        ([TWO_RECORDS], [], "ok", 2),
        ([ServiceResponse(200, body="[]")], [], "ok", 0),
        (
            [
                ServiceResponse(429, "3"),
                ServiceResponse(429),
                ServiceResponse(429, "Mon, 20 Jan 2025"),
                TWO_RECORDS,
            ],
            [3, 60, 60],
            "ok",
            2,
        ),
        (
            [ServiceResponse(500), ServiceResponse(503, "30"), TWO_RECORDS],
            [1, 2],
            "ok",
            2,
        ),
        (
            [
                ServiceResponse(200, body=body)
                for body in ["[{", "{}", "[NaN]", None, "[1]"]
            ],
            [1, 2, 4, 8],
            "ok",
            1,
        ),
        ([TIMEOUT, ServiceResponse(404)], [1], "refused", 0),
        ([TIMEOUT] * 5, [1, 2, 4, 8], "exhausted", 0),
    ],
)
def test_live_and_replayed_requests_use_same_retry_policy(
    spark, answers, waits, outcome, records
):
    client = ScriptedClient(*answers)
    attempts = list(
        request_with_retries(client, {"request_id": 1, "run_id": 1}, ServiceOptions())
    )
    assert len(attempts) == len(answers)
    assert [int(seconds) for seconds in client.sleeps] == waits

    outcomes_df = RecordedService(
        make_table_df(spark, "api_attempts", attempts)
    ).outcomes()
    expected = (outcome, len(answers), records, sum(waits))
    assert_rows(
        outcomes_df.select("outcome", "attempts", "records", "wait_seconds"), [expected]
    )


def test_options_limit_requests_and_attempts(spark):
    attempts = [
        *make_request_attempts(3, batch(record("c"))),
        *make_request_attempts(1, (500,), batch(record("a"))),
        *make_request_attempts(2, batch(None)),
    ]
    service = RecordedService(
        make_table_df(spark, "api_attempts", attempts),
        ServiceOptions(requests=2, max_attempts=1),
    )
    result = service.fetch()
    assert (result.requests, result.skipped_requests) == (2, 1)
    assert_rows(result.records.select("request_id", "record_json"), [(2, "null")])


@pytest.mark.parametrize(
    "option",
    [{"batch_size": 0}, {"max_attempts": 0}, {"requests": -1}, {"pause_seconds": -1}],
)
def test_invalid_options_are_rejected(option):
    with pytest.raises(ValueError, match="must"):
        ServiceOptions(**option)


def make_rate_limit_error():
    headers = Message()
    headers["Retry-After"] = "7"
    return HTTPError("", 429, "slow down", headers, None)


@pytest.mark.parametrize(
    ("reaction", "expected"),
    [
        ('["é"]'.encode(), ServiceResponse(200, None, '["é"]')),
        (b"\xff", TIMEOUT),
        (make_rate_limit_error(), ServiceResponse(429, "7")),
        (URLError("unreachable"), TIMEOUT),
        (TimeoutError(), TIMEOUT),
    ],
)
def test_http_client_maps_payloads_and_errors_to_service_responses(
    monkeypatch, reaction, expected
):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (
            "https://listings.example/any?v=1&size=50",
            10,
        )
        if isinstance(reaction, Exception):
            raise reaction
        response = io.BytesIO(reaction)
        response.status = 200
        return response

    monkeypatch.setattr(live, "urlopen", fake_urlopen)
    assert (
        HttpClient("https://listings.example/any?v=1").get({}, 0, ServiceOptions())
        == expected
    )


def test_parallel_workers_share_global_rate_limit(spark, tmp_path):
    requests_df = plan_run_requests(spark, 24, "run")
    service = LiveService(
        requests_df,
        ScriptedClient(TWO_RECORDS),
        str(tmp_path),
        lanes=4,
        calls_per_wave=3,
    )
    request_times = sorted(
        row.requested_at for row in service.record().attempts.collect()
    )
    assert len(request_times) == 24
    assert min(
        later - earlier for earlier, later in pairwise(request_times)
    ) == timedelta(seconds=15)


def test_rate_limited_worker_delays_next_batch_for_all_workers(spark, tmp_path):
    class RateLimitedOnceClient(ScriptedClient):
        def get(self, request, attempt_no, options):
            return (
                ServiceResponse(429, "600")
                if self.now() == BASE_TIMESTAMP
                else TWO_RECORDS
            )

    options = ServiceOptions(max_attempts=1)
    LiveService(
        plan_run_requests(spark, 24, "run").coalesce(1),
        RateLimitedOnceClient(),
        str(tmp_path),
        options,
        4,
        3,
    ).record()
    attempts_by_wave = spark.read.parquet(str(tmp_path)).groupBy("wave")
    rate_limited_count = count_if(col("status_code") == 429)
    assert_rows(
        attempts_by_wave.agg(F.min("requested_at"), rate_limited_count),
        [(0, BASE_TIMESTAMP, 1), (1, BASE_TIMESTAMP + timedelta(seconds=600), 0)],
    )


def test_interrupted_fetch_resumes_from_failed_batch(spark, tmp_path):
    class FailOnThirdBatchClient(ScriptedClient):
        def get(self, request, attempt_no, options):
            assert request["wave"] < 2, "lost power"
            return ServiceResponse(200, body="[]")

    def record_attempts(client):
        service = LiveService(
            plan_run_requests(spark, 24, "run"), client, str(tmp_path), calls_per_wave=2
        )
        return service.record().attempts

    with pytest.raises(Exception, match="lost power"):
        record_attempts(FailOnThirdBatchClient())
    assert record_attempts(ScriptedClient(TWO_RECORDS)).count() == 24
    response_bodies_df = (
        spark.read.parquet(str(tmp_path)).select("wave", "body").distinct()
    )
    assert_rows(response_bodies_df, [(0, "[]"), (1, "[]"), (2, TWO_RECORDS.body)])


def test_ingest_uses_year_range_and_target_of_each_run(spark, tmp_path):
    run_configs = [
        {"start_year": "2001", "end_year": "2002", "target_kind": "s3"},
        {"start_year": "2025"},
    ]
    runs_df = make_table_df(
        spark,
        "ingest_runs",
        [
            {"run_id": run_id, "num_requests": "9", **config}
            for run_id, config in enumerate(run_configs)
        ],
    )
    service = LiveService(
        plan_requests(runs_df), ScriptedClient(TWO_RECORDS), f"{tmp_path}/log"
    )
    with pytest.raises(ValueError, match="s3"):
        run_live_ingest(runs_df, service, {"local": f"{tmp_path}/here"})
    run_live_ingest(
        runs_df, service, {"local": f"{tmp_path}/here", "s3": f"{tmp_path}/there"}
    )
    for target_dir, expected in {
        "here": (18, "2025", "2025"),
        "there": (18, "2001", "2002"),
    }.items():
        assert_rows(
            read_lines(spark, f"{tmp_path}/{target_dir}").agg(
                count("*"), F.min("year"), F.max("year")
            ),
            [expected],
        )


def test_plan_requests_fully_expands_large_runs_and_skips_invalid_runs(spark):
    raw_request_counts = {1: "25001", 2: "0", 3: "ten", 4: None}
    runs_df = make_table_df(
        spark,
        "ingest_runs",
        [
            {"run_id": run_id, "num_requests": raw_count}
            for run_id, raw_count in raw_request_counts.items()
        ],
    )
    planned_counts_df = (
        plan_requests(runs_df)
        .groupBy("run_id")
        .agg(count_distinct("request_id"), F.max("request_no"))
    )
    assert_rows(planned_counts_df, [(1, 25_001, 25_000), (4, 1, 0)])


def test_ingest_rerun_does_not_repeat_requests_or_writes(spark, tmp_path):
    runs_df = make_table_df(
        spark,
        "ingest_runs",
        [{"run_id": 1, "num_requests": "3"}, {"run_id": 2, "start_year": "2030"}],
    )
    # The second client has no stubbed responses, so any request to it would fail.
    for client in (ScriptedClient(ServiceResponse(502), TWO_RECORDS), ScriptedClient()):
        service = LiveService(
            plan_requests(runs_df), client, f"{tmp_path}/log", lanes=2
        )
        summary_df = run_live_ingest(runs_df, service, {"local": f"{tmp_path}/bronze"})
        assert_rows(summary_df, [(1, 3, True, 3, 0, 6), (2, 1, False, 0, 0, 0)])
        assert read_lines(spark, f"{tmp_path}/bronze").count() == 6
