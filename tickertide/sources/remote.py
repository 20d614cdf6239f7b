"""Call remote services from executors through a pluggable transport.

A *request* is a row with ``url`` and ``payload`` (null for a GET). A transport's ``prepare`` may join additional
columns onto the requests, and its ``send`` returns the response to a single request or raises.
"""

import os
import urllib.error
import urllib.request
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_FIELDS = "called_at timestamp_ltz, attempt int, http_status int, body binary, recording_id bigint, error string"

# Retryable HTTP statuses: timeouts, rate limiting and server errors.
TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)
# The subset that indicates host overload rather than a problem with a single request.
OVERLOAD_STATUSES = (429, 503)


class MissingCredential(Exception):
    """Raised before sending a request when a required credential is missing."""


class Response(NamedTuple):
    """A service response. ``recording_id`` identifies the replayed capture; ``retry_after`` is in seconds."""

    status: int | None
    body: bytes | None
    recording_id: int | None = None
    retry_after: float = 0.0


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit, concurrency and retry settings for a service.

    Requests to a host start at least ``pause`` seconds apart across all ``workers`` (``None`` means one per core).
    A request that fails transiently is tried up to ``attempts`` times per run. Its worker backs off from the host for
    ``backoff`` seconds, doubling on each retry, or for the host's Retry-After if longer, but never for more than
    ``max_backoff``. If the host reports overload, all workers back off.
    """

    timeout: float = 15.0
    pause: float = 2.0
    workers: int | None = 1
    headers: Mapping[str, str] = field(default_factory=dict)
    attempts: int = 1
    backoff: float = 2.0
    max_backoff: float = 60.0

    def retry_delay(
        self, attempt: int, response: Response, error: Exception | None
    ) -> float | None:
        """Return the delay in seconds after the 1-based ``attempt``, or None if the request should not be retried."""
        is_transient = response.status in TRANSIENT_STATUSES or isinstance(
            error, OSError | HTTPException
        )
        if (
            not is_transient
            or attempt >= self.attempts
            or response.retry_after > self.max_backoff
        ):
            return None
        return max(
            min(self.backoff * 2 ** (attempt - 1), self.max_backoff),
            response.retry_after,
        )

    def host_rest(self, response: Response, retry_delay: float | None) -> float:
        """Return the seconds all workers should back off from the host, even if the request is not retried."""
        if response.status not in OVERLOAD_STATUSES:
            return 0.0
        return min(max(retry_delay or 0.0, response.retry_after), self.max_backoff)


REPLAY_POLICY = CallPolicy(pause=0.0, workers=None)


class Transport(Protocol):
    def prepare(self, requests: DataFrame) -> DataFrame: ...

    def send(self, request: Mapping, policy: CallPolicy) -> Response: ...


@dataclass(frozen=True)
class HttpTransport:
    """Live HTTP transport. The bearer token comes from the executor's ``token_variable`` env var, never from a row."""

    token_variable: str | None = None

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests

    def send(self, request: Mapping, policy: CallPolicy) -> Response:
        token = (
            os.environ.get(self.token_variable, "").strip()
            if self.token_variable
            else None
        )
        if token == "":
            raise MissingCredential(self.token_variable)
        http_request = urllib.request.Request(
            request["url"], headers=dict(policy.headers)
        )
        if request["payload"] is not None:
            http_request.data = request["payload"].encode()
            http_request.add_header("Content-Type", "application/json")
        if token:
            http_request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            with urllib.request.urlopen(
                http_request, timeout=policy.timeout
            ) as http_response:
                return Response(http_response.status, http_response.read())
        except urllib.error.HTTPError as exc:
            # Redact the token before the body is stored, since some services echo it in error responses.
            body = exc.read().replace(token.encode(), b"***") if token else exc.read()
            retry_after = exc.headers.get("Retry-After", "").strip()
            return Response(
                exc.code,
                body,
                retry_after=float(retry_after) if retry_after.isdecimal() else 0.0,
            )


@dataclass(frozen=True)
class ReplayTransport:
    """Replays the latest capture matching each request's ``keys``. Captures are joined, not collected to the driver.

    Like the real service, it rejects requests that are missing any of the ``required_headers``.
    """

    captures: DataFrame
    keys: Sequence[str]
    required_headers: Sequence[str] = ()

    def prepare(self, requests: DataFrame) -> DataFrame:
        capture_id = F.col(self.captures.columns[0])
        response = F.struct(
            F.col("http_status").alias("status"),
            F.col("body").cast("binary").alias("body"),
            capture_id.alias("recording_id"),
        )
        latest = F.max_by(response, F.struct("ingest_ts", capture_id)).alias(
            "recording"
        )
        joined = requests.join(
            self.captures.groupBy(*self.keys).agg(latest), list(self.keys), "left"
        )
        return joined.withColumn(
            "required_headers", F.lit(list(self.required_headers)).cast("array<string>")
        )

    @staticmethod
    def send(request: Mapping, policy: CallPolicy) -> Response:
        if set(map(str.lower, request["required_headers"])) - set(
            map(str.lower, policy.headers)
        ):
            return Response(403, None)
        if request["recording"] is None:
            raise TimeoutError(request["url"])
        return Response(**request["recording"])


class ChatReplayTransport(ReplayTransport):
    """Replays LLM responses. A request with no recorded response simulates a missing credential."""

    @staticmethod
    def send(request: Mapping, policy: CallPolicy) -> Response:
        if request["recording"] is None:
            raise MissingCredential(request["url"])
        return Response(**request["recording"])
