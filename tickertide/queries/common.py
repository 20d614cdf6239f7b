"""Intermediate DataFrames shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tickertide.days import ALL_DAYS, DayRange
from tickertide.operators import briefing, forum, news, quotes, ranking, replies
from tickertide.session import materialize
from tickertide.sources.inputs import (
    input_path,
    read_captures,
    read_distinct_captures,
    read_input,
    read_keywords,
)


def keyword_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_keywords(spark, input_path(data_dir, "keyword_files"))


def stories(spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS) -> DataFrame:
    return news.dedup_news(read_input(spark, data_dir, "news_items", days))


def hits(spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS) -> DataFrame:
    return news.find_story_hits(
        stories(spark, data_dir, days), keyword_files(spark, data_dir)
    )


def snapshots(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    return ranking.history_as_snapshots(
        read_input(spark, data_dir, "rank_history", days)
    )


def target_comments(
    spark: SparkSession, data_dir: str, snapshot: str = "first"
) -> DataFrame:
    targets = forum.dedup_targets(
        ranking.select_mining_targets(snapshots(spark, data_dir), snapshot=snapshot)
    )
    return forum.mine_target_comments(
        materialize(targets), read_input(spark, data_dir, "forum_pages")
    )


def comments(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    return forum.titles_as_comments(read_input(spark, data_dir, "forum_titles", days))


def blocks(spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS) -> DataFrame:
    return forum.build_comment_blocks(comments(spark, data_dir, days))


def report_inputs(
    spark: SparkSession, data_dir: str, report_days: DayRange = ALL_DAYS
) -> DataFrame:
    sources = (
        loader(spark, data_dir, report_days.with_day_before())
        for loader in (hits, snapshots, blocks)
    )
    return report_days.select(briefing.report_inputs(*sources), "report_day")


def analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse the LLM replies."""
    return replies.parse_analysis(
        read_distinct_captures(spark, data_dir, "model_replies")
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sentiment verdict per report day and stock.

    Selecting one verdict also removes duplicates, so replies are not deduplicated first. This avoids shuffling
    reply bodies.
    """
    parsed = replies.parse_analysis(read_captures(spark, data_dir, "model_replies"))
    return replies.daily_sentiment(replies.extract_verdicts(parsed))


def sentiment_at_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`daily_sentiment`, but use only replies received before market open on their report day."""
    parsed = replies.parse_analysis(
        replies.filter_before_market_open(
            read_captures(spark, data_dir, "model_replies")
        )
    )
    return replies.daily_sentiment(replies.extract_verdicts(parsed))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.daily_returns(read_captures(spark, data_dir, "quote_replies"))
