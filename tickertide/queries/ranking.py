"""Queries on the popularity ranking and on quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.operators import quotes, ranking
from tickertide.plans import ranking as jobs
from tickertide.plans.loads import in_storage_order
from tickertide.plans.warehouse import Warehouse
from tickertide.queries import common
from tickertide.research import attention
from tickertide.session import materialize
from tickertide.sources.inputs import read_captures, read_input


def _read_rank_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.parse_rank_feed(read_captures(spark, data_dir, "rank_polls"))


def parse_rank_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ranking items with their cleaned code and symbol, including items with an invalid code."""
    return ranking.add_market_symbol(
        ranking.add_stock_code(_read_rank_items(spark, data_dir))
    ).drop("day")


def clean_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking items with a valid stock code."""
    return ranking.clean_stock_codes(_read_rank_items(spark, data_dir))


def stamp_rank_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the poll timestamp and heat score to each valid ranking item."""
    return ranking.stamp_rank_snapshots(clean_stock_codes(spark, data_dir))


def enrich_stock_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid ranking item with the stock's name on that day."""
    names = materialize(
        quotes.daily_names(read_input(spark, data_dir, "quote_replies"))
    )
    return ranking.enrich_stock_names(clean_stock_codes(spark, data_dir), names)


def rank_radar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of cleaned snapshots with stock names from all ranking polls and quotes."""
    warehouse = Warehouse.temporary(spark)
    polls = read_captures(spark, data_dir, "rank_polls")
    jobs.record_rankings(warehouse, polls, read_input(spark, data_dir, "quote_replies"))
    return warehouse["rank_snapshots"].read().drop("ingest_ts")


def parse_quote_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stock name from each distinct quote, keeping only valid names."""
    return quotes.parse_quote_names(
        read_input(spark, data_dir, "quote_replies")
    ).distinct()


def stock_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the stock name dimension (SCD Type 2) for point-in-time name lookups."""
    warehouse = Warehouse.temporary(spark)
    for batch in in_storage_order(read_input(spark, data_dir, "quote_replies")):
        jobs.apply_quote_load(warehouse, batch)
    return warehouse["stock_names"].read().drop("market")


def daily_stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily price and return, used to evaluate sentiment factors."""
    return common.daily_returns(spark, data_dir)


def mining_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five stocks to crawl per day in each selection mode.

    ``first`` uses the day's earliest rows; ``latest`` uses its last snapshot before the nightly run.
    """
    first_targets, latest_targets = (
        ranking.select_mining_targets(
            common.snapshots(spark, data_dir), snapshot=mode
        ).withColumn("mode", F.lit(mode))
        for mode in ("first", "latest")
    )
    return first_targets.union(latest_targets).select(
        "day", "mode", "pos", "code", "name"
    )


def add_market_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stock code in the ranking history to its quote and forum symbols."""
    codes = ranking.add_market_symbol(
        common.snapshots(spark, data_dir).select("code").distinct()
    )
    symbols = ranking.add_market_symbol(
        codes.withColumnRenamed("symbol", "quote_symbol"), for_forum=True
    )
    return symbols.withColumnRenamed("symbol", "forum_symbol")


def build_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quote and forum requests for each day's ranked stocks."""
    return ranking.build_fetch_requests(common.snapshots(spark, data_dir))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests for each day's ranked stocks, flagging those that already have a successful response."""
    quote_replies = read_input(spark, data_dir, "quote_replies")
    pages = read_input(spark, data_dir, "forum_pages")
    return ranking.mark_captured(
        build_fetch_requests(spark, data_dir), quote_replies, pages
    )


def stock_attention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday snapshots into daily attention metrics per stock."""
    return attention.compute_daily_attention(common.snapshots(spark, data_dir))


def rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stocks that entered, left, rose or fell in the ranking since the previous snapshot."""
    return attention.compute_rank_moves(common.snapshots(spark, data_dir))


def hot_list_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's streaks of consecutive ranking days in the top ten."""
    return attention.find_hot_streaks(common.snapshots(spark, data_dir))


def approx_heat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate heat score quantiles per day and exchange as a baseline for individual scores."""
    return attention.compute_heat_quantiles(common.snapshots(spark, data_dir))
