"""Fetch follow-up data for ranking polls: the name of each ranked stock and the forum page of each crawl target."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.arrays import collect_in_order, or_empty
from tickertide.functions.clock import capture_day
from tickertide.functions.pages import PAGE_CHARSET
from tickertide.operators import forum, quotes, ranking
from tickertide.plans import calls
from tickertide.plans.forum import mine_forums
from tickertide.plans.ranking import record_rankings
from tickertide.plans.warehouse import Warehouse
from tickertide.session import materialize, scratch_scope
from tickertide.sources.remote import (
    CallPolicy,
    HttpTransport,
    ReplayTransport,
    Transport,
)
from tickertide.sources.tables import get_partition_values


@dataclass(frozen=True)
class Service:
    """Endpoint and call settings for one request type. The stock symbol is appended to ``url``."""

    url: str
    policy: CallPolicy
    transport: Transport = HttpTransport()
    charset: str = PAGE_CHARSET

    def replaying(self, captures: DataFrame) -> "Service":
        """Return an offline copy that replays ``captures`` without rate limiting and requires the same headers."""
        transport = ReplayTransport(
            captures.select("*", capture_day()),
            ["day", "symbol"],
            tuple(self.policy.headers),
        )
        charset = "utf-8" if dict(captures.dtypes)["body"] == "string" else self.charset
        return Service(
            self.url, replace(self.policy, pause=0.0, workers=None), transport, charset
        )


QUOTE_SERVICE = Service(ranking.QUOTE_URL, calls.QUOTE_POLICY)
FORUM_SERVICE = Service(ranking.FORUM_URL, calls.PAGE_POLICY)


def _fetch(
    warehouse: Warehouse, stocks: DataFrame, kind: str, service: Service
) -> DataFrame:
    requests = ranking.build_fetch_requests(stocks, service.url, service.url).filter(
        F.col("kind") == kind
    )
    responses = calls.fetch_pages(
        warehouse, requests, service.transport, service.policy
    )
    return materialize(requests.join(responses, ["day", "symbol", "url"]))


def collect_live(
    warehouse: Warehouse,
    polls: DataFrame,
    targets_per_day: int = ranking.TARGETS_PER_DAY,
    quote_service: Service = QUOTE_SERVICE,
    forum_service: Service = FORUM_SERVICE,
) -> DataFrame:
    """Fetch quotes and forum pages for complete days of polls; store the responses, enriched snapshots and comments.

    Returns one row per day and ranked stock: ``quote_outcome`` and ``page_outcome`` (null if not requested), its
    ``name``, and its page's ``titles`` (null unless it is a crawl target). Successful requests are never resent.
    """
    join_keys = ["day", "code"]
    with scratch_scope() as retain:
        items = materialize(ranking.clean_stock_codes(ranking.parse_rank_feed(polls)))
        targets = materialize(
            ranking.select_mining_targets(
                items.withColumn("name", F.lit("")), targets_per_day
            )
        )
        quote_responses = _fetch(warehouse, items, "quote", quote_service)
        forum_responses = _fetch(warehouse, targets, "forum", forum_service)
        quote_replies = calls.as_quote_replies(quote_responses, quote_service.charset)
        pages = calls.as_forum_pages(forum_responses)
        record_rankings(warehouse, polls, quote_replies)
        snapshots = warehouse["rank_snapshots"].read_partitions(
            get_partition_values(items)
        )
        mine_forums(warehouse, snapshots, pages, targets_per_day)

        ordered_titles = collect_in_order(F.col("title"), ["rank"]).alias("titles")
        titles = (
            forum.extract_page_titles(pages)
            .groupBy("day", "symbol")
            .agg(ordered_titles)
        )
        responses_with_titles = forum_responses.join(titles, ["day", "symbol"], "left")
        return retain(
            ranking.enrich_stock_names(
                items.select(join_keys).distinct(), quotes.daily_names(quote_replies)
            )
            .join(
                quote_responses.select(
                    *join_keys, F.col("outcome").alias("quote_outcome")
                ),
                join_keys,
                "left",
            )
            .join(
                responses_with_titles.select(
                    *join_keys, "outcome", or_empty("titles").alias("titles")
                ),
                join_keys,
                "left",
            )
            .select(
                *join_keys,
                "quote_outcome",
                "name",
                F.col("outcome").alias("page_outcome"),
                "titles"
            )
        )
