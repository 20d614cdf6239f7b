"""Extract post titles from crawled stock forum pages and format them as language model input.

*Comments* are post titles with ``day``, ``code``, ``ingest_ts``, ``name``, ``rank`` and ``title``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.arrays import collect_in_order
from tickertide.functions.clock import capture_day
from tickertide.functions.pages import (
    PAGE_CHARSET,
    TITLE_RULES,
    AnchorRule,
    extract_page_anchors,
    page_text,
)
from tickertide.functions.payloads import is_http_ok
from tickertide.functions.stocks import UNKNOWN_NAME, forum_symbol, pad_code
from tickertide.functions.text import concat_text, remove_all, strip
from tickertide.operators.ordering import (
    arrival_order,
    filter_latest_version,
    top_n_of_latest_version,
)

ANCHORS_PER_PAGE = 20
MIN_TITLE_LENGTH = 3
TITLES_PER_STOCK = 10


def _filter_fetched_pages(pages: DataFrame) -> DataFrame:
    fetched_pages = pages.filter(is_http_ok() & F.col("body").isNotNull())
    return fetched_pages.select("page_id", capture_day(), "ingest_ts", "symbol", "body")


def decode_pages(pages: DataFrame, charset: str = PAGE_CHARSET) -> DataFrame:
    """Decode each fetched page into ``html`` and count its characters and undecodable bytes."""
    decoded = _filter_fetched_pages(pages).select(
        "page_id", "day", "symbol", page_text("body", charset).alias("html")
    )
    length = F.length("html")
    return decoded.withColumns(
        {
            "char_count": length,
            "bad_count": length - F.length(remove_all("html", "\ufffd")),
        }
    )


def extract_title_anchors(
    pages: DataFrame, rules: Sequence[AnchorRule] = TITLE_RULES
) -> DataFrame:
    """Return one row per title anchor in each fetched page, with its 1-based ``pos``, matching ``rule`` and ``text``.

    Pages are parsed without a shuffle, so duplicate pages produce duplicate rows.
    """
    anchors = _filter_fetched_pages(pages).select(
        "*", F.posexplode(extract_page_anchors("body", rules)).alias("index", "anchor")
    )
    return anchors.select(
        "page_id",
        "day",
        "ingest_ts",
        "symbol",
        (F.col("index") + 1).alias("pos"),
        "anchor.*",
    )


def rank_page_titles(anchors: DataFrame, limit: int = ANCHORS_PER_PAGE) -> DataFrame:
    """Keep the first ``limit`` anchors per page, valid or not, and rename ``pos`` to ``rank``."""
    return anchors.filter(F.col("pos") <= limit).withColumnRenamed("pos", "rank")


def clean_titles(anchors: DataFrame, min_length: int = MIN_TITLE_LENGTH) -> DataFrame:
    """Trim each anchor's text into a ``title`` and drop titles that are too short, leaving gaps in the ranks."""
    return (
        anchors.withColumn("title", strip("text"))
        .filter(F.length("title") >= min_length)
        .drop("rule", "text")
    )


def extract_page_titles(pages: DataFrame) -> DataFrame:
    """Extract the valid titles from the first ``ANCHORS_PER_PAGE`` anchors of each page."""
    return clean_titles(rank_page_titles(extract_title_anchors(pages)))


def latest_pages(titles: DataFrame) -> DataFrame:
    """Keep the titles from the latest page for each day and symbol."""
    latest = top_n_of_latest_version(
        titles, ["day", "symbol"], ["ingest_ts", "page_id"], ["rank"], ANCHORS_PER_PAGE
    )
    return latest.drop("place")


def page_comments(pages: DataFrame) -> DataFrame:
    """Extract the titles from the latest page for each day and symbol, ignoring failed and empty pages."""
    return latest_pages(extract_page_titles(pages))


def dedup_targets(targets: DataFrame) -> DataFrame:
    """Deduplicate targets by day and code, keeping the first name and adding the forum ``symbol``."""
    stocks = targets.groupBy("day", "code").agg(F.min_by("name", "pos").alias("name"))
    return stocks.withColumn("symbol", forum_symbol(pad_code(F.col("code"))))


def mine_target_comments(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract comments for each day's deduplicated targets, filtering out other stocks' pages before parsing."""
    target_pages = pages.withColumn("day", capture_day()).join(
        targets, ["day", "symbol"], "left_semi"
    )
    return page_comments(target_pages).join(targets, ["day", "symbol"]).drop("symbol")


def titles_as_comments(forum_titles: DataFrame) -> DataFrame:
    """Map non-null titles from the ``forum_titles`` input table to the comments schema, without deduplicating."""
    non_null_titles = forum_titles.filter(F.col("title").isNotNull())
    return non_null_titles.withColumnsRenamed(
        {"stock_name": "name", "title_rank": "rank"}
    ).withColumn("day", capture_day())


def latest_crawls(comments: DataFrame) -> DataFrame:
    """Return all distinct comments from the latest crawl for each day and stock."""
    return filter_latest_version(comments, ["day", "code"], ["ingest_ts"], "title_id")


def top_titles_per_stock(comments: DataFrame, n: int = TITLES_PER_STOCK) -> DataFrame:
    """Return the first ``n`` comments of the latest crawl per day and stock, numbered consecutively as ``place``."""
    page_order = [F.asc_nulls_last("rank"), *arrival_order(comments)[1:]]
    return top_n_of_latest_version(
        comments, ["day", "code"], ["ingest_ts"], page_order, n
    )


def build_comment_blocks(comments: DataFrame, n: int = TITLES_PER_STOCK) -> DataFrame:
    """Format the first ``n`` ``titles`` per day and stock as a ``block``: the stock name, then one title per line."""
    stocks = (
        top_titles_per_stock(comments, n)
        .groupBy("day", "code")
        .agg(
            F.coalesce(F.min_by("name", "place"), F.lit(UNKNOWN_NAME)).alias("name"),
            collect_in_order(F.col("title"), ["place"]).alias("titles"),
        )
    )
    lines = F.transform(
        "titles", lambda title: F.replace(title, F.lit("\n"), F.lit(" "))
    )
    block = concat_text(
        "\n=== ", F.col("name"), " ===\n", F.array_join(lines, "\n"), "\n"
    )
    return stocks.withColumns({"title_count": F.size("titles"), "block": block})


def concat_comment_blocks(
    blocks: DataFrame, keys: Sequence[str] = ("day",)
) -> DataFrame:
    """Concatenate each group's blocks into ``comment_text``, ordered by stock code.

    Groups stay small because a day has only one short block per stock.
    """
    return blocks.groupBy(*keys).agg(
        F.sort_array(F.collect_list("code")).alias("codes"),
        F.count("*").cast("int").alias("stock_count"),
        F.sum("title_count").alias("title_count"),
        F.array_join(collect_in_order(F.col("block"), ["code"]), "").alias(
            "comment_text"
        ),
    )
