"""Jobs that call remote services: fetching a crawl frontier, and asking a language model.

Calls cost time and money, so every response is stored before anything reads it, and a request that has once
succeeded is never sent again. A stop or a lost executor can repeat only the requests that were in flight.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide import __version__
from tickertide.functions.clock import from_event_time
from tickertide.functions.pages import PAGE_CHARSET, page_text
from tickertide.functions.payloads import is_http_ok
from tickertide.operators.ordering import last_row_per_key
from tickertide.operators.replies import extract_reply_text
from tickertide.plans.warehouse import Warehouse
from tickertide.session import materialize
from tickertide.sources.folders import Folder
from tickertide.sources.inputs import INPUT_SCHEMAS, create_empty_df
from tickertide.sources.receipts import fetch_payloads, read_receipts
from tickertide.sources.remote import (
    REPLAY_POLICY,
    CallPolicy,
    ChatReplayTransport,
    HttpTransport,
    MissingCredential,
    Transport,
)
from tickertide.sources.tables import Table, get_partition_values

MARKET_TIME_ZONE = "Asia/Shanghai"

# Both services turn away a request that does not say where it comes from. A quote is a single line from a service
# built for load, so it needs less patience and politeness than a page.
PAGE_POLICY = CallPolicy(
    headers={
        "Referer": "https://forum.example/",
        "User-Agent": f"tickertide/{__version__}",
    }
)
QUOTE_POLICY = CallPolicy(
    timeout=3.0, pause=0.1, headers={"Referer": "https://quotes.example/"}
)

_RECEIPTS = "_receipts"
_BOOKED = "_booked"

CHAT_URL_SETTING = "spark.tickertide.chat.url"
CHAT_MODEL_SETTING = "spark.tickertide.chat.model"
CHAT_TOKEN_VARIABLE = "TICKERTIDE_CHAT_TOKEN"


@dataclass(frozen=True)
class ChatClient:
    """A chat completion service: where it is, which model to ask, and how to reach it."""

    url: str
    model: str
    transport: Transport = HttpTransport(CHAT_TOKEN_VARIABLE)
    policy: CallPolicy = CallPolicy(timeout=120.0, pause=0.25, workers=4, attempts=4)
    temperature: float = 0.3

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "ChatClient":
        """The service that the session's settings name. Without one, a client that skips every request."""
        url = spark.conf.get(CHAT_URL_SETTING, None)
        if not url:
            return cls.replaying(create_empty_df(spark, INPUT_SCHEMAS["model_replies"]))
        return cls(url, spark.conf.get(CHAT_MODEL_SETTING))

    @classmethod
    def replaying(cls, model_replies: DataFrame) -> "ChatClient":
        """A client that answers with each report day's latest recorded reply."""
        return cls(
            "replay:",
            "recorded",
            ChatReplayTransport(model_replies, ["report_day"]),
            REPLAY_POLICY,
        )


def _call_with_retries(
    log: Table,
    requests: DataFrame,
    keys: Sequence[str],
    transport: Transport,
    policy: CallPolicy,
    outcome: Column,
    success: str,
) -> DataFrame:
    """Send the requests that have no ``success`` in the log, and return each request's final logged response.

    The log is divided by the first of the ``keys``, a day, and only the requests' own days are listed and read.
    """

    def book(receipts: Folder) -> None:
        responses = read_receipts(receipts, requests.select(*keys).schema)
        log.append(responses.withColumn("outcome", outcome))
        receipts.write_note(_BOOKED)

    runs = log.folder.child(_RECEIPTS)
    for stopped_run in map(runs.child, runs.names()):
        if _BOOKED not in stopped_run.names():
            book(stopped_run)

    days = get_partition_values(requests, keys[0])
    done = log.read_partitions(days).filter(F.col("outcome") == success)
    run = runs.make_own(uuid.uuid4().hex)
    fetch_payloads(
        requests.join(done, list(keys), "left_anti"), keys, transport, policy, run
    )
    book(run)
    run.remove()
    responses = log.read_partitions(days).join(requests, list(keys), "left_semi")
    return last_row_per_key(responses, keys, [F.col("outcome") == success, "called_at"])


def fetch_pages(
    warehouse: Warehouse,
    frontier: DataFrame,
    transport: Transport = HttpTransport(),
    policy: CallPolicy = PAGE_POLICY,
) -> DataFrame:
    """Fetch each distinct ``day``, ``symbol`` and ``url``; the ``outcome`` is ok, refused or timeout."""
    keys = ["day", "symbol", "url"]
    requests = materialize(frontier.select(*keys).distinct()).withColumn(
        "payload", F.lit(None).cast("string")
    )
    outcome = (
        F.when(is_http_ok(), "ok").when(~is_http_ok(), "refused").otherwise("timeout")
    )
    return _call_with_retries(
        warehouse["page_calls"], requests, keys, transport, policy, outcome, "ok"
    )


def as_forum_pages(
    responses: DataFrame, time_zone: str = MARKET_TIME_ZONE
) -> DataFrame:
    """Fetched pages in the shape of ``forum_pages``, stamped as close to their fetching as their ``day`` allows."""
    page_id = F.coalesce("recording_id", F.xxhash64("url", "called_at")).alias(
        "page_id"
    )
    fetched = F.convert_timezone(
        F.lit("UTC"), F.lit(time_zone), from_event_time("called_at")
    )
    midnight = F.col("day").cast("timestamp_ntz")
    ingest_ts = F.least(
        F.greatest(fetched, midnight),
        midnight + (timedelta(days=1) - timedelta.resolution),
    )
    return responses.select(
        page_id, ingest_ts.alias("ingest_ts"), "symbol", "http_status", "body"
    )


def as_quote_replies(responses: DataFrame, charset: str = PAGE_CHARSET) -> DataFrame:
    """Fetched quotes in the shape of the input table ``quote_replies``. The live service answers in GBK."""
    captures = as_forum_pages(responses).withColumnRenamed("page_id", "quote_id")
    return captures.withColumn("body", page_text("body", charset))


def call_llm(warehouse: Warehouse, prompts: DataFrame, client: ChatClient) -> DataFrame:
    """Send each prompt as one unstreamed chat request and add the answer to its row.

    The new columns are ``outcome`` (answered, failed, or skipped without a credential), ``asked``, the raw
    ``body`` and the ``recording_id`` of a replay. A prompt that has changed since it was answered is a new request.
    """

    def message(role: str) -> Column:
        return F.struct(
            F.lit(role).alias("role"), F.col(f"{role}_prompt").alias("content")
        )

    payload = F.struct(
        F.lit(client.model).alias("model"),
        F.array(message("system"), message("user")).alias("messages"),
        F.lit(client.temperature).alias("temperature"),
        F.lit(False).alias("stream"),
    )
    addressed = prompts.withColumns(
        {"url": F.lit(client.url), "payload": F.to_json(payload)}
    )
    requests = materialize(addressed.withColumn("request_hash", F.sha2("payload", 256)))

    keys = ["report_day", "request_hash"]
    text = F.make_valid_utf8(F.col("body").cast("string"))
    outcome = (
        F.when(F.col("error") == MissingCredential.__name__, "skipped")
        .when(extract_reply_text(text).isNotNull(), "answered")
        .otherwise("failed")
    )
    log = warehouse["model_calls"]
    distinct = requests.dropDuplicates(keys)
    responses = _call_with_retries(
        log, distinct, keys, client.transport, client.policy, outcome, "answered"
    )
    asked = (F.col("outcome") != "skipped").alias("asked")
    return requests.join(responses, keys).select(
        *prompts.columns, "outcome", asked, text.alias("body"), "recording_id"
    )
