"""Asking a profile service. Every service and response here is made up for the test."""

from __future__ import annotations

import io
import time
from pathlib import Path
from urllib.error import HTTPError
from uuid import uuid4

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyrepair.authority.cache import CachedAuthority
from keyrepair.authority.pacing import ThrottledError, TokenBucket
from keyrepair.authority.responses import parse_responses
from keyrepair.authority.service import (
    RetryPolicy,
    ServiceAuthority,
    get_failures_table,
)
from keyrepair.authority.web import HttpProfileService
from keyrepair.errors import IncompleteLookupsError
from keyrepair.mapping import NAME
from keyrepair.sources import schemas
from tests.support import at, make_df, collect_sorted, tasks_without_the_package

KEYS = [f"key{n:02d}" for n in range(24)]
NO_DELAY_RETRY_POLICY = RetryPolicy(attempts=3, first_pause_seconds=0, rest_seconds=0)


def make_recording_service(log_dir: Path, failure_counts: dict[str, int]):
    """Return a fake service that logs each request to a file.

    The first `failure_counts[key]` requests for a key time out.
    """

    def fake_service(kind: str, key: str) -> list[tuple[str, str]]:
        start_time = time.time()
        time.sleep(0.01)
        (log_dir / f"{key}.{uuid4().hex}").write_text(f"{start_time} {time.time()}")
        if len(list(log_dir.glob(f"{key}.*"))) <= failure_counts.get(key, 0):
            raise TimeoutError
        return {"key00": [], "key01": [("u", "a"), ("v", "A")]}.get(
            key, [(f"{kind}-id", key)]
        )

    return fake_service


def recorded_requests(log_dir: Path) -> list[str]:
    return sorted(file.stem for file in log_dir.glob("key*"))


@pytest.fixture
def keys():
    return make_df([(key,) for key in KEYS], "key_value string")


def test_retries_failures_and_respects_connection_limit(warehouse, tmp_path, keys):
    service = make_recording_service(tmp_path, {"key02": 2})
    authority = ServiceAuthority(service, connections=2, retry=NO_DELAY_RETRY_POLICY)
    lookup_results = collect_sorted(
        authority.answer(NAME, keys, warehouse.table("answers"))
    )
    assert lookup_results[:2] == [("key00", 0, None, None), ("key01", 2, None, None)]
    assert lookup_results[2:] == [(key, 1, "name-id", key) for key in KEYS[2:]]
    intervals = [
        tuple(map(float, file.read_text().split())) for file in tmp_path.glob("key*")
    ]
    assert (
        max(sum(start <= now < end for start, end in intervals) for now, _ in intervals)
        <= 2
    )


def test_restart_requests_only_pending_keys(warehouse, tmp_path, keys):
    lookup_table = warehouse.table("answers")
    authority = ServiceAuthority(
        make_recording_service(tmp_path, {}), connections=2, keys_per_wave=12
    )
    authority.ask(NAME, next(authority.pending_waves(keys, lookup_table)), lookup_table)
    assert 0 < lookup_table.row_count() < len(KEYS)
    assert authority.answer(NAME, keys, lookup_table).count() == len(KEYS)
    assert recorded_requests(tmp_path) == KEYS


def test_cached_keys_are_not_requested(warehouse, tmp_path, keys):
    cache_df = make_df(
        [
            ("name", "key03", True, "u", "Old"),
            ("name", "key04", False),
            ("uuid", "key05", False),
        ],
        "kind string, key_value string, found boolean, profile_uuid string, profile_name string",
    )
    service = ServiceAuthority(make_recording_service(tmp_path, {}), connections=2)
    authority = CachedAuthority(service, [cache_df], new_answers=warehouse)
    for snapshot in ("monday", "tuesday"):
        assert collect_sorted(authority.answer(NAME, keys, warehouse.table(snapshot)))[
            3:6
        ] == [
            ("key03", 1, "u", "Old", "cache"),
            ("key04", 0, None, None, "cache"),
            ("key05", 1, "name-id", "key05", "service"),
        ]
    assert recorded_requests(tmp_path) == KEYS[:3] + KEYS[5:]


def test_key_stays_pending_after_retries_are_exhausted(warehouse, tmp_path, keys):
    lookup_table = warehouse.table("answers")
    authority = ServiceAuthority(
        make_recording_service(tmp_path, {"key05": 3}), 2, retry=NO_DELAY_RETRY_POLICY
    )
    with pytest.raises(IncompleteLookupsError) as exc_info:
        authority.answer(NAME, keys, lookup_table)
    assert collect_sorted(exc_info.value.evidence) == [("key05",)]
    assert ("key05", 1, "name-id", "key05") in collect_sorted(
        authority.answer(NAME, keys, lookup_table)
    )


def test_failing_keys_do_not_block_later_keys(warehouse, tmp_path):
    failing_keys = [f"bad{n}" for n in range(10)]
    healthy_keys = [f"good{n:03d}" for n in range(200)]
    keys_df = make_df(
        [(key,) for key in failing_keys + healthy_keys], "key_value string"
    )
    lookup_table = warehouse.table("a")
    service = make_recording_service(tmp_path, dict.fromkeys(failing_keys, 99))
    authority = ServiceAuthority(service, connections=1, retry=NO_DELAY_RETRY_POLICY)
    with pytest.raises(IncompleteLookupsError) as exc_info:
        authority.answer(NAME, keys_df, lookup_table)
    assert collect_sorted(lookup_table.read(), "key_value") == [
        (key,) for key in healthy_keys
    ]
    reported_keys = collect_sorted(exc_info.value.evidence)
    assert (
        reported_keys
        == collect_sorted(get_failures_table(lookup_table).read())
        == [(key,) for key in failing_keys]
    )

    (batch_df,) = authority.pending_waves(
        keys_df.union(make_df([("new",)], keys_df.schema)), lookup_table
    )
    assert [key for _, key in collect_sorted(batch_df)] == ["new", *failing_keys]


def test_outage_triggers_cooldown_and_records_no_keys_as_absent(
    warehouse, tmp_path, keys
):
    service = make_recording_service(tmp_path, dict.fromkeys(KEYS, 99))
    lookup_table = warehouse.table("answers")
    retry = RetryPolicy(attempts=1, rest_after_keys=12, rest_seconds=0.5)
    with pytest.raises(IncompleteLookupsError):
        ServiceAuthority(service, 1, retry=retry).answer(NAME, keys, lookup_table)
    assert (lookup_table.row_count(), recorded_requests(tmp_path)) == (0, KEYS)
    start_times = [
        float(file.read_text().split()[0]) for file in sorted(tmp_path.glob("key*"))
    ]
    assert start_times[12] - start_times[11] >= 0.5


def test_batch_size_is_respected_with_many_batches(spark, warehouse):
    keys_df = spark.range(50_000).selectExpr("string(id) AS key_value")
    batches = ServiceAuthority(None, keys_per_wave=3).pending_waves(
        keys_df, warehouse.table("answers")
    )
    assert [next(batches).count() for _ in range(2)] == [3, 3]


class FakeClock:
    """Fake clock that advances only when `sleep` is called."""

    now = 0.0

    def bucket(self, per_second: float, burst: int = 1) -> TokenBucket:
        return TokenBucket(per_second, burst, lambda: self.now, self.sleep)

    def sleep(self, seconds: float) -> None:
        self.now += seconds


def max_rate_excess(request_times: list[float], per_second: float) -> float:
    """Return the maximum number of requests above the rate limit in any time window."""
    excesses = [
        i - per_second * timestamp for i, timestamp in enumerate(sorted(request_times))
    ]
    return 1 + max(excess - min(excesses[: i + 1]) for i, excess in enumerate(excesses))


@settings(deadline=None, database=None)
@given(st.lists(st.floats(0, 3), min_size=1), st.floats(0.5, 50), st.integers(1, 5))
def test_token_bucket_never_exceeds_rate_and_burst(delays, per_second, burst):
    clock, request_times = FakeClock(), []
    bucket = clock.bucket(per_second, burst)
    for delay in delays:
        bucket.take()
        request_times.append(clock.now)
        clock.sleep(delay)
    assert max_rate_excess(request_times, per_second) <= burst + 1e-6
    assert request_times[-1] <= sum(delays) + len(request_times) / per_second + 1e-6


def test_token_bucket_adapts_to_service_capacity_and_recovers():
    clock = FakeClock()
    bucket = clock.bucket(100)

    def measure_rates(
        service_capacity: float, seconds: float = 100
    ) -> tuple[float, float]:
        served_times = [-1.0]
        throttled_count = 0
        deadline = clock.now + seconds
        while clock.now < deadline:
            bucket.take()
            if clock.now - served_times[-1] >= 1 / service_capacity:
                served_times.append(clock.now)
                bucket.speed_up()
            else:
                throttled_count += 1
                bucket.slow_down(0)
        return len(served_times) / seconds, throttled_count / seconds

    served_rate, throttled_rate = measure_rates(20)
    assert 12 < served_rate <= 20 and throttled_rate < served_rate / 10
    assert measure_rates(500) == (pytest.approx(100, rel=0.02), 0)


def test_rate_limit_applies_across_connections_and_batches(warehouse, tmp_path, keys):
    service = make_recording_service(tmp_path, {"key02": 2})
    authority = ServiceAuthority(
        service, 3, 12, NO_DELAY_RETRY_POLICY, requests_per_second=12
    )
    assert authority.answer(NAME, keys, warehouse.table("answers")).count() == len(KEYS)
    request_times = [
        float(file.read_text().split()[0]) for file in tmp_path.glob("key*")
    ]
    assert (
        len(request_times) == len(KEYS) + 2 and max_rate_excess(request_times, 12) < 3.5
    )


def test_throttled_request_honors_retry_after_and_does_not_count_as_failure(
    warehouse, tmp_path
):
    def throttling_service(kind: str, key: str) -> list[tuple[str, str]]:
        (tmp_path / f"{time.time()}.request").touch()
        if len(list(tmp_path.glob("*.request"))) <= 2:
            raise ThrottledError(0.3)
        return []

    authority = ServiceAuthority(throttling_service, 1, retry=RetryPolicy(attempts=1))
    with tasks_without_the_package(tmp_path):
        result_df = authority.answer(
            NAME, make_df([("a",)], "key_value string"), warehouse.table("a")
        )
    assert collect_sorted(result_df) == [("a", 0, None, None)]
    first, second, third = sorted(
        float(file.stem) for file in tmp_path.glob("*.request")
    )
    assert min(second - first, third - second) >= 0.3


@pytest.mark.parametrize(
    ("status", "headers", "pause"),
    [
        (429, {}, 0),
        (429, {"Retry-After": "7"}, 7),
        (503, {"Retry-After": "Wed, 01 Jan 2020 00:00:00 GMT"}, 0),
        (500, {}, None),
    ],
)
def test_http_client_distinguishes_throttling_from_failure(status, headers, pause):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, status, "refused", headers, None)

    client = HttpProfileService(
        "https://x.example/{uuid}", "https://x.example", send=raise_http_error
    )
    with pytest.raises(HTTPError if pause is None else ThrottledError) as exc_info:
        client("uuid", "u")
    assert getattr(exc_info.value, "retry_after_seconds", None) == pause


def make_stub_client(
    status: int, body: bytes, sent_requests: list
) -> HttpProfileService:
    def send(request, timeout):
        sent_requests.append((request.get_method(), request.full_url, request.data))
        response = io.BytesIO(body)
        response.status = status
        return response

    return HttpProfileService(
        "https://x.example/u/{uuid}", "https://x.example/names", send=send
    )


def test_http_client_handles_uuid_and_name_lookups():
    sent_requests = []
    assert make_stub_client(200, b'{"id": "u", "name": "A"}', sent_requests)(
        "uuid", "u/ 1"
    ) == [("u", "A")]
    assert make_stub_client(200, b'[{"id": "u", "name": "A"}]', sent_requests)(
        "name", 'a"'
    ) == [("u", "A")]
    assert sent_requests == [
        ("GET", "https://x.example/u/u%2F%201", None),
        ("POST", "https://x.example/names", b'["a\\""]'),
    ]
    assert make_stub_client(204, b"", sent_requests)("uuid", "u") == []
    assert make_stub_client(200, b"[]", sent_requests)("name", "a") == []


@pytest.mark.parametrize("kind", ["name", "uuid"])
@pytest.mark.parametrize("body", [b"<html>", b"{}", b'[{"id": "u"}]', b"null"])
def test_http_client_raises_on_malformed_response(kind, body):
    with pytest.raises(ValueError):
        make_stub_client(200, body, [])(kind, "key")


def test_parse_responses_requires_strictly_valid_json():
    profile_json = '{"id": "u", "name": "\\u00e9\\ud83d\\ude00"}'
    cases = [
        ("uuid", f" \n{profile_json}\t", "found"),
        ("uuid", profile_json[:-1] + ', "more": {"x": 1, "x": 1e999}}', "found"),
        ("name", f"[{profile_json}]", "found"),
        ("name", "[ ]", "absent"),
        ("name", "[null, 1]", "multiple"),
        ("name", "[]]", "malformed"),
        ("name", "[], []", "malformed"),
        ("name", "[null]", "malformed"),
        ("name", profile_json, "malformed"),
        ("uuid", f"[{profile_json}]", "malformed"),
        ("uuid", f"{profile_json}] trailing", "malformed"),
        ("uuid", f"{profile_json},", "malformed"),
        ("uuid", profile_json.replace('"', "'"), "malformed"),
        ("uuid", profile_json[:-1] + ', "x": NaN}', "malformed"),
        ("uuid", '{"ID": "u", "name": "a"}', "malformed"),
        ("uuid", '{"id": "u", "name": ["a"]}', "malformed"),
        ("uuid", '{"id": "u", "name": "raw\nbreak"}', "malformed"),
    ]
    response_rows = [
        (n, kind, "k", 200, body, at(0)) for n, (kind, body, _) in enumerate(cases)
    ]
    parsed_df = parse_responses(make_df(response_rows, schemas.RESPONSES))
    assert collect_sorted(parsed_df, "request_id", "outcome", "profile_name") == [
        (n, outcome, "é😀" if outcome == "found" else None)
        for n, (_, _, outcome) in enumerate(cases)
    ]
