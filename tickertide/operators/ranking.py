"""Transform stock popularity ranking polls into enriched snapshots, crawl targets and fetch requests.

*Snapshots* have the columns ``day``, ``ingest_ts``, ``rank``, ``code``, ``name`` and ``heat``, and either
``poll_id`` and ``pos`` (derived from polls) or ``snapshot_id`` and ``row_id`` (from the stored history).
"""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.clock import capture_day, is_before_time_of_day, to_second
from tickertide.functions.payloads import parse_json_records, is_http_ok
from tickertide.functions.stocks import (
    UNKNOWN_NAME,
    forum_symbol,
    is_code,
    pad_code,
    quote_symbol,
)
from tickertide.functions.text import concat_text, remove_all, strip
from tickertide.operators.ordering import arrival_order, top_n_of_latest_version
from tickertide.operators.polls import explode_poll_items, unpack_polls

# Ranking feed payload format: the JSON key of the item list, the item schema and the exchange prefixes on codes.
RANK_LIST_KEY = "data"
RANK_ITEM_FIELDS = "sc string, rk string, mainForce string"
CODE_PREFIXES = ("SZ", "SH")

TARGETS_PER_DAY = 5
MINING_TIME = time(23, 30)

QUOTE_URL = "https://quotes.example/list="
FORUM_URL = "https://forum.example/?s=bar&name="


def unpack_rank_polls(polls: DataFrame) -> DataFrame:
    """Parse the items of each ranking poll and deduplicate by ``poll_id``."""
    return unpack_polls(
        polls, parse_json_records(F.col("body"), RANK_LIST_KEY, RANK_ITEM_FIELDS)
    ).dropDuplicates(["poll_id"])


def explode_rank_items(unpacked_polls: DataFrame) -> DataFrame:
    """Explode unpacked ranking polls into one row per item, with the raw stock code in ``sc``."""
    return explode_poll_items(unpacked_polls).select(
        "poll_id",
        "pos",
        "day",
        "ingest_ts",
        F.coalesce("sc", F.lit("")).alias("sc"),
        F.col("rk").try_cast("int").alias("rank"),
        F.col("mainForce").try_cast("double").alias("main_force"),
    )


def parse_rank_feed(polls: DataFrame) -> DataFrame:
    """Return one row per item of each distinct, well-formed poll, without filtering the items."""
    return explode_rank_items(unpack_rank_polls(polls.filter(is_http_ok())))


def add_stock_code(
    items: DataFrame, prefixes: Sequence[str] = CODE_PREFIXES
) -> DataFrame:
    """Add ``code`` by stripping prefixes and whitespace from the raw code; null unless six digits remain."""
    code = strip(remove_all("sc", *prefixes))
    return items.withColumn("code", F.when(is_code(code), code))


def clean_stock_codes(
    items: DataFrame, prefixes: Sequence[str] = CODE_PREFIXES
) -> DataFrame:
    """Add the normalised ``code`` and drop items where it is invalid."""
    return add_stock_code(items, prefixes).filter(F.col("code").isNotNull())


def add_market_symbol(stocks: DataFrame, for_forum: bool = False) -> DataFrame:
    """Add ``symbol``. Quote symbols are null for unknown exchanges; forum symbols are zero-padded and never null."""
    code = F.col("code")
    return stocks.withColumn(
        "symbol", forum_symbol(pad_code(code)) if for_forum else quote_symbol(code)
    )


def enrich_stock_names(items: DataFrame, names: DataFrame) -> DataFrame:
    """Look up ``name`` in ``names`` (one row per day and symbol). Unmatched stocks get ``UNKNOWN_NAME``."""
    joined = add_market_symbol(items).join(names, ["day", "symbol"], "left")
    return joined.select(
        *items.columns, F.coalesce("name", F.lit(UNKNOWN_NAME)).alias("name")
    )


def stamp_rank_snapshots(items: DataFrame) -> DataFrame:
    """Add ``datetime`` (the poll time at second precision) and ``heat`` (0 if missing from the feed)."""
    timestamped = items.withColumns(
        {
            "datetime": to_second("ingest_ts"),
            "heat": F.coalesce("main_force", F.lit(0.0)),
        }
    )
    return timestamped.drop("sc", "main_force")


def rank_snapshots(items: DataFrame, names: DataFrame) -> DataFrame:
    """Build snapshots from parsed ranking items: clean the codes, then add timestamps, heat and stock names."""
    return enrich_stock_names(stamp_rank_snapshots(clean_stock_codes(items)), names)


def history_as_snapshots(rank_history: DataFrame) -> DataFrame:
    """Map the ``rank_history`` input table to the snapshot schema, without deduplicating."""
    return rank_history.withColumnsRenamed(
        {"rk": "rank", "stock_name": "name"}
    ).withColumn("day", capture_day())


def select_top_stocks(
    snapshots: DataFrame, group_column: str, n: int, snapshot: str = "first"
) -> DataFrame:
    """Return the first ``n`` rows of the latest ``day`` for each ``group_column`` value, numbered in ``place``.

    ``first`` takes rows in arrival order, so a short snapshot is filled from the next one and a stock may appear
    twice. ``latest`` takes rows from the most recent snapshot only. Rank and heat do not affect the selection.
    """
    order = arrival_order(snapshots)
    if snapshot == "first":
        return top_n_of_latest_version(snapshots, [group_column], ["day"], order, n)
    if snapshot == "latest":
        snapshot_id = "snapshot_id" if "snapshot_id" in snapshots.columns else "poll_id"
        return top_n_of_latest_version(
            snapshots, [group_column], ["ingest_ts", snapshot_id], order[-1:], n
        )
    raise ValueError(f"snapshot must be 'first' or 'latest', not {snapshot!r}")


def select_mining_targets(
    snapshots: DataFrame,
    n: int = TARGETS_PER_DAY,
    snapshot: str = "first",
    run_time: time = MINING_TIME,
) -> DataFrame:
    """Select each day's crawl targets from the rows ingested before the nightly run."""
    candidates = snapshots.filter(is_before_time_of_day("ingest_ts", run_time))
    return select_top_stocks(candidates, "day", n, snapshot).select(
        "day", F.col("place").alias("pos"), "code", "name"
    )


def build_fetch_requests(
    stocks: DataFrame, quote_url: str = QUOTE_URL, forum_url: str = FORUM_URL
) -> DataFrame:
    """Build a forum request for each distinct day and code, plus a quote request if the exchange is known."""
    code = F.col("code")
    services = {
        "quote": (quote_symbol(code), quote_url),
        "forum": (forum_symbol(pad_code(code)), forum_url),
    }
    request_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            symbol.alias("symbol"),
            concat_text(url, symbol).alias("url"),
        )
        for kind, (symbol, url) in services.items()
    ]
    requests = (
        stocks.select("day", "code")
        .distinct()
        .select("day", "code", F.inline(F.array(*request_structs)))
    )
    return requests.filter(F.col("symbol").isNotNull())


def mark_captured(
    requests: DataFrame, quotes: DataFrame, pages: DataFrame
) -> DataFrame:
    """Add ``captured``, which is true if the request already has a successful response on the same day."""

    def select_successful_keys(captures: DataFrame, kind: str) -> DataFrame:
        return captures.filter(is_http_ok()).select(
            capture_day(), F.lit(kind).alias("kind"), "symbol"
        )

    captured_keys = (
        select_successful_keys(quotes, "quote")
        .union(select_successful_keys(pages, "forum"))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    joined = requests.join(captured_keys, ["day", "kind", "symbol"], "left")
    return joined.select(
        *requests.columns, F.col("found").isNotNull().alias("captured")
    )
