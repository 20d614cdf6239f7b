"""Tests for remote calls, using mock transports with no network access. The token and chat responses are fake."""

import io
import json
import os
import urllib.error
import urllib.request
import uuid
from dataclasses import replace
from itertools import pairwise

import pytest
from pyarrow.fs import LocalFileSystem

from tests.support import (
    at,
    chat_body,
    day,
    page_body,
    quote_body,
    rank_body,
    values,
    verdicts_body,
    write_inputs,
)
from tickertide.operators.forum import page_comments
from tickertide.operators.quotes import daily_names
from tickertide.plans import calls
from tickertide.plans.analysis import analyse_whole_market
from tickertide.plans.collection import FORUM_SERVICE, QUOTE_SERVICE, collect_live
from tickertide.queries import common
from tickertide.session import session_setting
from tickertide.sources.pacing import RateLimiter, BackoffRegistry
from tickertide.sources.receipts import fetch_payloads, read_receipts
from tickertide.sources.remote import (
    REPLAY_POLICY,
    CallPolicy,
    HttpTransport,
    MissingCredential,
    Response,
)

NO_DELAY_POLICY = CallPolicy(pause=0, workers=2)
PROMPTS_SCHEMA = "report_day date, system_prompt string, user_prompt string"


def make_mock_transport(log_dir, responses, fatal=None):
    """Build a transport that logs each call and returns the first of ``responses`` whose key occurs in the request.

    A list supplies the responses for successive attempts at a request. The first call to the URL ``fatal``, or a
    response of None, kills the worker process immediately.
    """

    class MockTransport:
        def prepare(self, requests):
            return requests

        def send(self, request, policy):
            text = request["payload"] or request["url"]
            (log_dir / uuid.uuid4().hex).write_text(text, encoding="utf-8")
            if text == fatal and not (marker := log_dir.with_suffix(".died")).exists():
                marker.touch()
                os._exit(1)
            response = [response for key, response in responses.items() if key in text][
                0
            ]
            if isinstance(response, list):
                response = response[
                    sum(
                        log_file.read_bytes() == text.encode()
                        for log_file in log_dir.iterdir()
                    )
                    - 1
                ]
            return Response(*response) if response else os._exit(1)

    log_dir.mkdir()
    return MockTransport()


def read_sent_requests(log_dir):
    return sorted(
        log_file.read_text(encoding="utf-8") for log_file in log_dir.iterdir()
    )


@pytest.fixture
def frontier(frame):
    return lambda *urls: frame(
        "day date, symbol string, url string", *((day(1), url, url) for url in urls)
    )


def test_failures_are_isolated_per_row_and_only_failures_are_retried(
    warehouse, frontier, tmp_path
):
    pages = frontier("good", "good", "blocked", "broken")
    transport = make_mock_transport(
        tmp_path / "first",
        {"good": (200, page_body("第一条")), "blocked": (403, b"no")},
    )
    outcomes = values(
        calls.fetch_pages(warehouse, pages, transport, NO_DELAY_POLICY),
        "url",
        "outcome",
        "http_status",
        "error",
    )
    assert outcomes == [
        ("blocked", "refused", 403, None),
        ("broken", "timeout", None, "IndexError"),
        ("good", "ok", 200, None),
    ]

    fetched_df = calls.fetch_pages(
        warehouse,
        pages,
        make_mock_transport(tmp_path / "second", {"": (200, b"")}),
        NO_DELAY_POLICY,
    )
    assert values(fetched_df, "outcome") == ["ok"] * 3
    assert (
        read_sent_requests(tmp_path / "first"),
        read_sent_requests(tmp_path / "second"),
    ) == (["blocked", "broken", "good"], ["blocked", "broken"])
    assert values(
        page_comments(calls.as_forum_pages(fetched_df)), "symbol", "title"
    ) == [("good", "第一条")]


def test_extracts_stock_names_from_fetched_quotes(warehouse, frontier, tmp_path):
    transport = make_mock_transport(
        tmp_path / "calls", {"sz1": (200, quote_body("甲银行").encode("gbk"))}
    )
    fetched_df = calls.fetch_pages(
        warehouse, frontier("sz1", "sz2"), transport, NO_DELAY_POLICY
    )
    assert values(
        daily_names(calls.as_quote_replies(fetched_df)), "symbol", "name"
    ) == [("sz1", "甲银行")]


def test_only_in_flight_requests_are_resent_after_task_crash(
    spark, warehouse, frontier, tmp_path
):
    urls = [f"page{i:03}" for i in range(400)]
    transport = make_mock_transport(
        tmp_path / "calls", {"": (200, b"\xff")}, fatal=urls[-1]
    )
    with pytest.raises(Exception, match="exited unexpectedly"):
        calls.fetch_pages(warehouse, frontier(*urls), transport, REPLAY_POLICY)
    fetched_df = calls.fetch_pages(warehouse, frontier(*urls), transport, REPLAY_POLICY)
    assert values(fetched_df, "url", "body") == [(url, b"\xff") for url in urls]
    assert (
        len(urls)
        < len(read_sent_requests(tmp_path / "calls"))
        <= len(urls) + spark.sparkContext.defaultParallelism
    )


def test_task_retry_skips_requests_with_persisted_receipts(warehouse, frame, tmp_path):
    urls = [f"page{i:02}" for i in range(20)]
    requests = frame("url string, payload string", *((url, None) for url in urls))
    receipts_dir = warehouse.folder
    transport = make_mock_transport(
        tmp_path / "calls", {"": (200, b"")}, fatal=urls[12]
    )
    policy = CallPolicy(pause=0)
    with pytest.raises(Exception, match="exited unexpectedly"):
        fetch_payloads(requests, ["url"], transport, policy, receipts_dir)
    receipts_dir.child("worker-0").write_note(
        "cut-short.json", '{"http_status": 200, "request": "{\\"url\\":\\"page12'
    )
    fetch_payloads(requests, ["url"], transport, policy, receipts_dir)
    assert read_sent_requests(tmp_path / "calls") == sorted([*urls, urls[12]])
    assert (
        values(read_receipts(receipts_dir, requests.select("url").schema), "url")
        == urls
    )


def test_collect_live_requires_headers_and_retries_only_refused_requests(
    warehouse, frame
):
    polls = frame(
        "rank_polls", (1, at(1), 200, rank_body("SZ000001", "SZ900002", "SH600003"))
    )
    quotes = QUOTE_SERVICE.replaying(
        frame("quote_replies", (1, at(1), "sz000001", 200, quote_body("甲银行")))
    )
    forums = FORUM_SERVICE.replaying(
        frame("forum_pages", (1, at(1), "sz000001", 200, page_body("第一条", "第二条")))
    )
    misconfigured = replace(
        forums, policy=replace(forums.policy, headers={"Referer": "desk"})
    )
    assert values(
        collect_live(warehouse, polls, 2, quotes, misconfigured), "page_outcome"
    ) == [None, "refused", "refused"]

    stocks = collect_live(warehouse, polls, 2, quotes, forums)
    assert values(
        stocks, "code", "quote_outcome", "name", "page_outcome", "titles"
    ) == [
        ("000001", "ok", "甲银行", "ok", ["第一条", "第二条"]),
        ("600003", "timeout", "未知股票", None, None),
        ("900002", None, "未知股票", "timeout", []),
    ]
    assert warehouse["page_calls"].read().filter("outcome = 'ok'").count() == 2
    assert (
        values(warehouse["comments"].read(), "day", "name") == [(day(1), "甲银行")] * 2
    )


def test_worker_pauses_between_requests(warehouse, frontier, tmp_path):
    fetched_df = calls.fetch_pages(
        warehouse,
        frontier(*"abc"),
        make_mock_transport(tmp_path / "calls", {"": (200, b"")}),
        CallPolicy(pause=0.2),
    )
    assert all(
        (later - earlier).total_seconds() >= 0.2
        for earlier, later in pairwise(values(fetched_df, "called_at"))
    )


def test_per_host_rate_limit_holds_across_workers(warehouse, frontier, tmp_path):
    urls = [
        f"https://{host}.example/{i}"
        for host in ("one", "ONE", "two")
        for i in range(6)
    ]
    transport = make_mock_transport(tmp_path / "calls", {"": (200, b"")})
    policy = CallPolicy(pause=0.1, workers=4)
    call_log = values(
        calls.fetch_pages(warehouse, frontier(*urls), transport, policy),
        "called_at",
        "url",
    )
    assert sorted(url for _, url in call_log) == sorted(urls)
    for host in ("one", "two"):
        timestamps = [ts for ts, url in call_log if host in url.lower()]
        assert (
            min(
                (later - earlier).total_seconds()
                for earlier, later in pairwise(timestamps)
            )
            >= 0.1
        )


def test_host_backoff_does_not_block_other_hosts():
    limiter = RateLimiter(pause=0.05, worker=1, workers=2)
    host, started_at = limiter.wait(["busy"])
    limiter.rest(host, 3600)
    assert limiter.wait(["busy", "free"])[0] == "free"
    assert 3600 <= limiter.next_turn("busy", started_at) - started_at < 3610


def test_all_workers_respect_retry_after(warehouse, frontier, tmp_path):
    marker = tmp_path / "complained"

    class ThrottleOnce(HttpTransport):
        def send(self, request, policy):
            try:
                marker.touch(exist_ok=False)
            except FileExistsError:
                return Response(200, b"")
            return Response(429, b"", retry_after=3)

    policy = CallPolicy(pause=0.05, workers=3)
    fetched_df = calls.fetch_pages(
        warehouse, frontier(*(f"page{i}" for i in range(30))), ThrottleOnce(), policy
    )
    *successes, (status, throttled_at) = values(fetched_df, "http_status", "called_at")
    calls_during_backoff = [
        ts for _, ts in successes if (ts - throttled_at).total_seconds() < 3
    ]
    assert (status, len(successes)) == (429, 29) and len(
        calls_during_backoff
    ) < policy.workers


def test_registry_keeps_one_file_per_worker_and_host_and_returns_only_active_backoffs(
    tmp_path,
):
    writer, reader = (
        BackoffRegistry(LocalFileSystem(), str(tmp_path), worker) for worker in range(2)
    )
    for host, seconds in [
        ("a-b.example:80", 10),
        ("a-b.example:80", 100),
        ("over", -1),
        ("unasked", 10),
    ]:
        writer.post(host, seconds)
    assert reader.rests(["a-b.example:80", "over", "free"]) == [
        ("a-b.example:80", pytest.approx(100, abs=5))
    ]
    assert len(list(tmp_path.iterdir())) == 3


@pytest.mark.parametrize(
    "response, retry_delay, rest",
    [
        (Response(503, None), 4, 4),
        (Response(429, None, retry_after=3600), None, 60),
        (Response(429, None), None, 0),
        (Response(500, None), 4, 0),
    ],
)
def test_host_backoff_applies_only_to_overload_and_is_capped(
    response, retry_delay, rest
):
    assert CallPolicy().host_rest(response, retry_delay) == rest


def test_fetch_reads_only_requested_day_partitions(
    warehouse, frame, tmp_path, tables_read
):
    transport = make_mock_transport(tmp_path / "calls", {"": (200, b"")})
    for day_number in (1, 2):
        tables_read.clear()
        pages = frame(
            "day date, symbol string, url string", (day(day_number), "sz1", "page")
        )
        assert values(
            calls.fetch_pages(warehouse, pages, transport, NO_DELAY_POLICY), "day"
        ) == [day(day_number)]
        assert {path.split("/")[-2] for path in tables_read} == {
            f"day={day(day_number)}"
        }


def test_llm_calls_retry_with_exponential_backoff_and_log_every_attempt(
    warehouse, frame, tmp_path
):
    responses = {
        "patient": [(429, b"busy"), (200, chat_body("答").encode())],
        "down": (503, b""),
        "wrong": (400, b""),
    }
    prompts = frame(PROMPTS_SCHEMA, *((day(1), "角色", key) for key in responses))
    policy = replace(NO_DELAY_POLICY, attempts=3, backoff=0.2)
    client = calls.ChatClient(
        "https://chat.example",
        "tiny",
        make_mock_transport(tmp_path / "calls", responses),
        policy,
    )
    outcomes = values(
        calls.call_llm(warehouse, prompts, client), "user_prompt", "outcome"
    )
    assert outcomes == [
        ("down", "failed"),
        ("patient", "answered"),
        ("wrong", "failed"),
    ]

    call_log = values(
        warehouse["model_calls"].read(), "http_status", "attempt", "called_at"
    )
    assert [call[:2] for call in call_log] == [
        (200, 2),
        (400, 1),
        (429, 1),
        (503, 1),
        (503, 2),
        (503, 3),
    ]
    first_delay, second_delay = (
        (later[2] - earlier[2]).total_seconds()
        for earlier, later in pairwise(call_log[3:])
    )
    assert first_delay >= 0.2 and second_delay >= 0.4


@pytest.mark.parametrize(
    "attempt, response, failure, delay",
    [
        (3, Response(None, None), TimeoutError(), 8),
        (7, Response(502, None), None, 60),
        (1, Response(429, None, retry_after=30), None, 30),
        (1, Response(429, None, retry_after=3600), None, None),
        (1, Response(None, None), MissingCredential(), None),
        (9, Response(502, None), None, None),
    ],
)
def test_retries_only_transient_failures_within_max_delay(
    attempt, response, failure, delay
):
    assert CallPolicy(attempts=9).retry_delay(attempt, response, failure) == delay


def test_task_retry_uses_only_remaining_attempts(warehouse, frame, tmp_path):
    transport = make_mock_transport(
        tmp_path / "calls", {"page": [(503, b""), None, (503, b""), (200, b"")]}
    )
    requests = frame("url string, payload string", ("page", None))
    policy = CallPolicy(pause=0, attempts=2, backoff=0)
    with pytest.raises(Exception, match="exited unexpectedly"):
        fetch_payloads(requests, ["url"], transport, policy, warehouse.folder)
    fetch_payloads(requests, ["url"], transport, policy, warehouse.folder)
    receipts = read_receipts(warehouse.folder, requests.select("url").schema)
    assert values(receipts, "attempt", "http_status") == [(1, 503), (2, 503)]


def test_answered_prompt_is_resent_only_when_changed(warehouse, frame, tmp_path):
    def send_prompts(run_name, *prompts):
        transport = make_mock_transport(
            tmp_path / run_name,
            {"easy": (200, chat_body("答").encode()), "hard": (429, b"\xff busy")},
        )
        prompts_df = frame(
            "report_day date, system_prompt string, user_prompt string",
            *((day(1), "角色", text) for text in prompts),
        )
        responses = calls.call_llm(
            warehouse,
            prompts_df,
            calls.ChatClient(
                "https://chat.example", "tiny", transport, NO_DELAY_POLICY
            ),
        )
        return values(responses, "user_prompt", "outcome"), [
            json.loads(request) for request in read_sent_requests(tmp_path / run_name)
        ]

    outcomes, requests = send_prompts("first", "easy", "hard")
    assert outcomes == [("easy", "answered"), ("hard", "failed")]
    messages = [
        {"role": "system", "content": "角色"},
        {"role": "user", "content": "easy"},
    ]
    assert requests[0] == {
        "model": "tiny",
        "messages": messages,
        "temperature": 0.3,
        "stream": False,
    }
    _, requests = send_prompts("second", "easy", "easy too", "hard")
    assert sorted(request["messages"][1]["content"] for request in requests) == [
        "easy too",
        "hard",
    ]


def test_every_discussed_stock_has_sentiment_or_failure_status(
    spark, warehouse, tmp_path
):
    titles = [
        (i, at(1), f"00000{i}", name, 1, "标题") for i, name in enumerate("甲乙丙丁", 1)
    ]
    data_dir = write_inputs(tmp_path / "inputs", forum_titles=titles)
    first_chunk = verdicts_body(
        ("000001", "bullish", "甲"),
        ("123456", "bearish", "乙"),
        ("000004", "bullish", "丁"),
    )
    responses = {
        "market_summary": chat_body({"market_summary": "偏多"}),
        "000001": first_chunk,
        "000004": chat_body("抱歉"),
    }
    transport = make_mock_transport(
        tmp_path / "calls",
        {key: (200, body.encode()) for key, body in responses.items()},
    )
    inputs = common.report_inputs(spark, data_dir)
    blocks = common.blocks(spark, data_dir)
    analysis = analyse_whole_market(
        warehouse,
        inputs,
        blocks,
        calls.ChatClient("", "tiny", transport, NO_DELAY_POLICY),
        3,
    )
    assert values(analysis, "code", "status", "sentiment", "market_summary") == [
        ("000001", "ok", "bullish", "偏多"),
        ("000002", "ok", "bearish", "偏多"),
        ("000003", "omitted", None, "偏多"),
        ("000004", "error", None, "偏多"),
    ]


def test_llm_call_is_skipped_when_token_is_missing(spark, warehouse, frame):
    with (
        session_setting(spark, calls.CHAT_URL_SETTING, "nowhere:"),
        session_setting(spark, calls.CHAT_MODEL_SETTING, "tiny"),
    ):
        client = calls.ChatClient.from_settings(spark)
    assert client.transport == HttpTransport(calls.CHAT_TOKEN_VARIABLE)
    client_without_token = calls.ChatClient(
        client.url, client.model, HttpTransport("TICKERTIDE_TEST_UNSET")
    )
    prompts = frame(
        "report_day date, system_prompt string, user_prompt string",
        (day(1), "角色", "问"),
    )
    assert values(
        calls.call_llm(warehouse, prompts, client_without_token), "outcome", "asked"
    ) == [("skipped", False)]


def test_http_transport_sends_headers_timeout_and_token_and_redacts_error_body(
    monkeypatch,
):
    sent_requests = []

    def raise_unauthorized(http_request, timeout):
        sent_requests.append(
            (
                http_request.get_method(),
                http_request.data,
                dict(http_request.header_items()),
                timeout,
            )
        )
        body = io.BytesIO(b"bad key made-up-token")
        raise urllib.error.HTTPError(
            http_request.full_url, 401, "no", {"Retry-After": "7"}, body
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_unauthorized)
    transport = HttpTransport("TICKERTIDE_TEST_TOKEN")
    policy = CallPolicy(timeout=3, headers={"Referer": "desk"})
    request = {"url": "https://chat.example", "payload": "问"}
    with pytest.raises(MissingCredential):
        transport.send(request, policy)

    monkeypatch.setenv("TICKERTIDE_TEST_TOKEN", "made-up-token")
    assert transport.send(request, policy) == Response(
        401, b"bad key ***", retry_after=7
    )
    headers = {
        "Referer": "desk",
        "Content-type": "application/json",
        "Authorization": "Bearer made-up-token",
    }
    assert sent_requests == [("POST", "问".encode(), headers, 3)]
