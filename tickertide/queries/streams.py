"""Queries that replay the input tables through the streaming jobs, with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from tickertide.plans.loads import in_capture_order, in_storage_order
from tickertide.plans.warehouse import Warehouse
from tickertide.sources.inputs import input_path, read_input
from tickertide.streaming import forum, news, ranking, sentiment
from tickertide.streaming.inbox import Inbox, replay


def _replay_stream(
    spark: SparkSession, data_dir: str, tables: list[str], split_fn, start_query, *args
) -> Warehouse:
    """Split the tables into batches with ``split_fn`` and replay them via ``start_query(warehouse, *inboxes, *args)``."""
    warehouse = Warehouse.temporary(spark)
    inboxes = [
        Inbox(warehouse.folder.child(f"inbox/{table}"), table) for table in tables
    ]
    batches_by_inbox = {
        inbox: split_fn(read_input(spark, data_dir, inbox.table)) for inbox in inboxes
    }
    replay(batches_by_inbox, lambda: start_query(warehouse, *inboxes, *args))
    return warehouse


def stream_news_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all news polls in arrival order, including late data, and return the keyword hits table."""
    keywords_path = input_path(data_dir, "keyword_files")
    warehouse = _replay_stream(
        spark,
        data_dir,
        ["news_polls"],
        in_storage_order,
        news.start_news_monitor,
        keywords_path,
    )
    return warehouse["news_hits"].read()


def stream_poll_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily keyword summaries directly from the poll stream, updating them as late polls arrive."""
    keywords_path = input_path(data_dir, "keyword_files")
    warehouse = _replay_stream(
        spark,
        data_dir,
        ["news_polls"],
        in_storage_order,
        news.start_poll_summary,
        keywords_path,
    )
    return warehouse["keyword_summary"].read()


def stream_keyword_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword summaries that the news stream emits as each daily window closes."""
    keywords_path = input_path(data_dir, "keyword_files")
    warehouse = _replay_stream(
        spark,
        data_dir,
        ["news_items"],
        in_capture_order,
        news.start_keyword_summary,
        keywords_path,
    )
    return warehouse["keyword_summary"].read().drop("place")


def stream_rank_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ranking polls in arrival order, including late data, and return the snapshot table."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        ["rank_polls"],
        in_storage_order,
        ranking.start_rank_radar,
        data_dir,
    )
    return warehouse["rank_snapshots"].read().drop("ingest_ts")


def stream_attention_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stock's popularity in one-hour sliding windows over the ranking stream."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        ["rank_history"],
        in_capture_order,
        ranking.start_attention_windows,
    )
    return warehouse["attention_windows"].read().drop("day")


def stream_rank_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ranking stream into the continuous periods in which each stock was ranked."""
    warehouse = _replay_stream(
        spark, data_dir, ["rank_history"], in_capture_order, ranking.start_rank_stints
    )
    return warehouse["rank_stints"].read().drop("day")


def stream_forum_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forum pages in arrival order, including late data, and return the market-wide comments table."""
    warehouse = _replay_stream(
        spark, data_dir, ["forum_pages"], in_storage_order, forum.start_forum_comments
    )
    return warehouse["market_comments"].read().drop("ingest_ts")


def stream_ranked_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crawl in the forum stream to its stock's latest rank from the ranking stream."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        ["forum_titles", "rank_history"],
        in_capture_order,
        forum.start_ranked_crawls,
    )
    return warehouse["ranked_crawls"].read().drop("day")


def stream_current_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all model replies in arrival order, including late data, and return each stock's current verdict."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        ["model_replies"],
        in_storage_order,
        sentiment.start_current_sentiment,
    )
    return (
        warehouse["current_sentiment"]
        .read()
        .select("code", "report_day", "reply_id", "name", "sentiment", "reason")
    )
