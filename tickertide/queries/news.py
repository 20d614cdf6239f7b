"""Queries on flash news and the watch list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.operators import keywords, news
from tickertide.plans import news as jobs
from tickertide.plans.loads import in_storage_order
from tickertide.plans.warehouse import Warehouse
from tickertide.queries import common
from tickertide.research import keywords as keyword_research
from tickertide.research import news as news_research
from tickertide.research import quality
from tickertide.session import materialize
from tickertide.sources.inputs import (
    read_captures,
    read_distinct_captures,
    read_input,
    deduplicate_captures,
)


def parse_news_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all distinct news polls into a complete, unfiltered archive of news items."""
    items = news.parse_news_feed(read_distinct_captures(spark, data_dir, "news_polls"))
    return items.select(
        "poll_id", "pos", "day", "ingest_ts", "news_id", "showtime", "digest"
    )


def drop_empty_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stored news items with a non-empty digest."""
    return news.drop_empty_news(
        deduplicate_captures(read_input(spark, data_dir, "news_items"))
    )


def dedup_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid record per news ID and day, with the ID's occurrence count for that day."""
    items = deduplicate_captures(read_input(spark, data_dir, "news_items"))
    stories = news.dedup_news(items, F.count("*").alias("sightings"))
    return stories.select(
        "item_id", "day", "ingest_ts", "news_id", "showtime", "digest", "sightings"
    )


def tag_first_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stories that match the watch list, tagged with the highest-priority match and otherwise unchanged."""
    return keywords.tag_first_keyword(
        common.stories(spark, data_dir), common.keyword_files(spark, data_dir)
    )


def news_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keyword hits in stored news items, using the watch list version in effect at ingestion time."""
    return common.hits(spark, data_dir)


def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per day and keyword."""
    return news.keyword_frequency(common.hits(spark, data_dir))


def latest_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest news text per day and keyword."""
    return news.latest_per_keyword(common.hits(spark, data_dir))


def keyword_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and latest news text per day and keyword."""
    return news.keyword_summary(common.hits(spark, data_dir))


def _run_news_monitor(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    jobs.monitor_news(
        warehouse,
        read_captures(spark, data_dir, "news_polls"),
        common.keyword_files(spark, data_dir),
    )
    return warehouse


def news_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of deduplicated, tagged news from all captured polls."""
    return _run_news_monitor(spark, data_dir)["news_hits"].read()


def keyword_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hits table from captured polls, then aggregate it into the daily summary table."""
    warehouse = _run_news_monitor(spark, data_dir)
    jobs.summarise_keywords(warehouse)
    return warehouse["keyword_summary"].read()


def refresh_keyword_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load news items incrementally, including late-arriving ones, and return the stored summary."""
    warehouse = Warehouse.temporary(spark)
    keyword_files = common.keyword_files(spark, data_dir)
    for batch_index, batch in enumerate(
        in_storage_order(read_input(spark, data_dir, "news_items"))
    ):
        jobs.apply_news_load(warehouse, f"load-{batch_index}", batch, keyword_files)
    return warehouse["keyword_summary"].read().drop("place")


def retag_news_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hits with their original tags, retag the history with the latest watch list, and return the changes."""
    warehouse = Warehouse.temporary(spark)
    keyword_files = common.keyword_files(spark, data_dir)
    stories = materialize(common.stories(spark, data_dir))
    jobs.store_story_hits(warehouse, stories, keyword_files)
    return jobs.retag_hits(warehouse, stories, keyword_files)


def keyword_shadowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each keyword's daily matches and how many are shadowed by a higher-priority keyword."""
    return keyword_research.compute_keyword_shadowing(
        common.stories(spark, data_dir), common.keyword_files(spark, data_dir)
    )


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute story co-occurrence counts and lift for pairs of watch list keywords."""
    return keyword_research.compute_keyword_cooccurrence(
        common.stories(spark, data_dir), common.keyword_files(spark, data_dir)
    )


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each keyword's daily count against the previous seven days."""
    return keyword_research.score_keyword_bursts(keyword_frequency(spark, data_dir))


def news_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of news items edited after publication, which deduplication would otherwise hide."""
    return quality.find_news_revisions(read_input(spark, data_dir, "news_items"))


def news_capture_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency from publication to first capture for each day."""
    return quality.summarize_capture_delays(read_input(spark, data_dir, "news_items"))


def news_stock_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions of known stock names in each story."""
    return news_research.find_stock_mentions(
        common.stories(spark, data_dir), common.snapshots(spark, data_dir)
    )


def news_rank_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a stock's popularity rank just before each news mention with its rank at least an hour later."""
    return news_research.compute_rank_reaction(
        news_stock_mentions(spark, data_dir), common.snapshots(spark, data_dir)
    )


def stock_news_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's centrality in the news co-mention graph."""
    return news_research.compute_news_centrality(news_stock_mentions(spark, data_dir))


def stock_sector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer sectors by clustering stocks co-mentioned in the news, without sector reference data."""
    return news_research.detect_sector_groups(news_stock_mentions(spark, data_dir))


def news_story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group edits and reissues under new IDs into story threads so each news event can be counted once."""
    return news_research.assign_story_threads(read_input(spark, data_dir, "news_items"))
