"""Queries on forum pages and post titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.functions.clock import capture_day
from tickertide.operators import forum, ranking
from tickertide.plans import forum as jobs
from tickertide.plans.calls import fetch_pages
from tickertide.plans.collection import FORUM_SERVICE, QUOTE_SERVICE, collect_live
from tickertide.plans.loads import in_storage_order
from tickertide.plans.warehouse import Warehouse
from tickertide.queries import common
from tickertide.research import forum as research
from tickertide.sources.inputs import read_captures, read_distinct_captures, read_input
from tickertide.sources.remote import REPLAY_POLICY, ReplayTransport


def _load_title_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return forum.extract_title_anchors(read_captures(spark, data_dir, "forum_pages"))


def decode_forum_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all distinct crawled pages from GBK and count decoding errors."""
    return forum.decode_pages(read_distinct_captures(spark, data_dir, "forum_pages"))


def extract_title_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all post title links from each distinct page."""
    return (
        _load_title_anchors(spark, data_dir)
        .select("page_id", "pos", "rule", "text")
        .distinct()
    )


def rank_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 title links of each distinct page, ranked by position."""
    return (
        forum.rank_page_titles(_load_title_anchors(spark, data_dir))
        .select("page_id", "rank", "text")
        .distinct()
    )


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid titles of each distinct page, including pages superseded by a later crawl."""
    return forum.extract_page_titles(
        read_captures(spark, data_dir, "forum_pages")
    ).distinct()


def mine_target_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post titles for the top five stocks in each day's last snapshot before the nightly run."""
    return common.target_comments(spark, data_dir, snapshot="latest").drop("ingest_ts")


def forum_miner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the post titles of each day's first five ranked stocks."""
    warehouse = Warehouse.temporary(spark)
    jobs.mine_forums(
        warehouse,
        common.snapshots(spark, data_dir),
        read_input(spark, data_dir, "forum_pages"),
    )
    return warehouse["comments"].read().drop("ingest_ts")


def market_wide_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily post titles of every crawled stock."""
    warehouse = Warehouse.temporary(spark)
    jobs.mine_whole_market(warehouse, read_captures(spark, data_dir, "forum_pages"))
    return warehouse["market_comments"].read().drop("ingest_ts")


def fetch_forum_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the forum page for each ranked stock and day using a transport that replays captured pages."""
    frontier = ranking.build_fetch_requests(common.snapshots(spark, data_dir)).filter(
        F.col("kind") == "forum"
    )
    captured_pages = read_input(spark, data_dir, "forum_pages").withColumn(
        "day", capture_day()
    )
    responses = fetch_pages(
        Warehouse.temporary(spark),
        frontier,
        ReplayTransport(captured_pages, ["day", "symbol"]),
        REPLAY_POLICY,
    )
    body_md5 = F.when(F.col("outcome") == "ok", F.md5("body")).alias("body_md5")
    return responses.select("day", "symbol", "url", "outcome", "http_status", body_md5)


def live_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each polled stock's name and crawl the daily targets by replaying captured responses."""
    return collect_live(
        Warehouse.temporary(spark),
        read_captures(spark, data_dir, "rank_polls"),
        quote_service=QUOTE_SERVICE.replaying(
            read_input(spark, data_dir, "quote_replies")
        ),
        forum_service=FORUM_SERVICE.replaying(
            read_input(spark, data_dir, "forum_pages")
        ),
    )


def upsert_daily_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert crawl batches incrementally, keeping the titles from the latest crawl per stock and day."""
    warehouse = Warehouse.temporary(spark)
    for batch in in_storage_order(read_input(spark, data_dir, "forum_titles")):
        jobs.apply_crawl_load(warehouse, batch)
    return (
        warehouse["daily_comments"]
        .read()
        .select("title_id", "day", "code", "ingest_ts", "name", "rank", "title")
    )


def top_titles_per_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten titles from the latest crawl per stock and day."""
    return forum.top_titles_per_stock(common.comments(spark, data_dir))


def comment_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the first ten titles per stock and day as a text block for the LLM prompt."""
    return common.blocks(spark, data_dir).drop("titles")


def concat_comment_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each day's comment blocks into a single string."""
    return forum.concat_comment_blocks(common.blocks(spark, data_dir))


def forum_fresh_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forum activity per stock and day, separating new titles from those seen on earlier days."""
    return research.fresh_titles(read_input(spark, data_dir, "forum_titles"))


def cross_posted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles posted under several stocks on the same day, a sign of promotion campaigns."""
    return research.find_cross_posted_titles(
        read_input(spark, data_dir, "forum_titles")
    )


def stock_title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms in each stock's forum titles by TF-IDF score."""
    return research.find_distinctive_terms(read_input(spark, data_dir, "forum_titles"))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a title sketch per stock and month, then estimate distinct title counts from the stored sketches."""
    sketch_table = Warehouse.temporary(spark)["title_sketches"]
    sketch_table.replace(
        research.title_sketches(read_input(spark, data_dir, "forum_titles"))
    )
    return research.estimate_distinct_titles(sketch_table.read())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most frequent terms across all forums without computing exact counts for every term."""
    return research.find_frequent_terms(read_input(spark, data_dir, "forum_titles"))
