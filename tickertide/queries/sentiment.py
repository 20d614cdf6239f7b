"""Queries for LLM replies and sentiment factor analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.operators import replies
from tickertide.plans.loads import in_storage_order
from tickertide.plans.research import (
    write_factor_panel,
    write_return_forecasts,
    write_theme_attention,
)
from tickertide.plans.sentiment import apply_reply_load, update_verdict_timeline
from tickertide.plans.warehouse import Warehouse
from tickertide.queries import common
from tickertide.research import attention, factors, flows, premiums, quality
from tickertide.research.news import find_stock_mentions
from tickertide.session import materialize
from tickertide.sources.inputs import read_captures, read_input


def parse_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reply into a structured analysis, using fallback values for invalid replies."""
    return common.analyses(spark, data_dir).select(
        "reply_id",
        "report_day",
        "status",
        "news_summary",
        "market_summary",
        F.size("stocks").alias("verdict_count"),
    )


def stock_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each reply's stock verdicts, with their sentiment class and card colour."""
    verdicts = replies.extract_verdicts(common.analyses(spark, data_dir))
    id_columns = ["reply_id", "pos", "report_day", "ingest_ts"]
    return verdicts.select(
        *id_columns,
        "name",
        "code",
        "raw_sentiment",
        "sentiment",
        "colour",
        "tag",
        "reason"
    )


def news_focus_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each reply into one row per news focus text."""
    focus_items = replies.explode_news_focus(common.analyses(spark, data_dir))
    return focus_items.select(
        "reply_id",
        "pos",
        "report_day",
        "focus_text",
        F.length("focus_text").alias("char_count"),
    )


def verdict_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate verdict codes against the stocks available to the model, and correct them by stock name."""
    verdicts = stock_verdicts(spark, data_dir).select(
        "reply_id", "pos", "report_day", "name", "code"
    )
    return quality.check_verdict_codes(verdicts, common.blocks(spark, data_dir))


def reply_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily violations of the prompt's output rules."""
    return quality.count_reply_rule_violations(
        replies.parse_analysis(read_captures(spark, data_dir, "model_replies"))
    )


def verdict_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily verdict agreement across model reruns, an upper bound on signal quality."""
    analyses = replies.parse_analysis(read_captures(spark, data_dir, "model_replies"))
    return quality.compute_verdict_agreement(replies.extract_verdicts(analyses))


def hot_stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's top-ten stocks with a crawl, titles and a verdict, to expose coverage gaps."""
    titles = read_input(spark, data_dir, "forum_titles")
    sentiment = common.daily_sentiment(spark, data_dir)
    return quality.compute_hot_stock_coverage(
        common.snapshots(spark, data_dir), titles, sentiment
    )


def upsert_stock_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert replies into the daily sentiment table; newer verdicts overwrite older ones."""
    warehouse = Warehouse.temporary(spark)
    for batch in in_storage_order(read_input(spark, data_dir, "model_replies")):
        apply_reply_load(warehouse, batch)
    sentiment = warehouse["stock_sentiment"].read()
    return sentiment.select(
        "report_day", "code", "reply_id", "name", "sentiment", "score", "tag", "reason"
    )


def verdict_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build each stock's verdict history (SCD Type 2), merging late replies as they arrive."""
    warehouse = Warehouse.temporary(spark)
    for batch in in_storage_order(read_input(spark, data_dir, "model_replies")):
        update_verdict_timeline(warehouse, batch)
    return warehouse["verdict_timeline"].read().drop("pos", "market")


def market_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's daily bull-bear index and its seven-day rolling value."""
    return factors.compute_sentiment_index(common.daily_sentiment(spark, data_dir))


def sentiment_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stock's sentiment changed, with the run length of the previous sentiment."""
    return factors.find_sentiment_flips(common.daily_sentiment(spark, data_dir))


def decayed_sentiment_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted sentiment factor per stock and its daily cross-sectional z-score."""
    return factors.compute_decayed_factor(common.daily_sentiment(spark, data_dir))


def sentiment_factor_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information coefficient (IC) of morning verdicts at horizons of 0, 1 and 5 trading days."""
    returns = materialize(common.daily_returns(spark, data_dir))
    return factors.compute_information_coefficients(
        common.daily_sentiment(spark, data_dir), returns
    )


def returns_by_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate excess returns by sentiment and by whether the market rose or fell over the previous week."""
    returns = materialize(common.daily_returns(spark, data_dir))
    return factors.compute_returns_by_market_state(
        common.daily_sentiment(spark, data_dir), returns
    )


def factor_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess returns of quintile portfolios sorted by the decayed sentiment factor as of each market open."""
    factor_at_open = factors.compute_decayed_factor(
        common.sentiment_at_open(spark, data_dir)
    )
    return factors.compute_portfolio_returns(
        factor_at_open, common.daily_returns(spark, data_dir)
    )


def hot_entry_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess returns in the week before and after a top-ten entry, to test if attention leads or lags price."""
    entries = attention.flag_hot_entries(common.snapshots(spark, data_dir)).filter(
        "entered"
    )
    return factors.compute_event_window_returns(
        entries, materialize(common.daily_returns(spark, data_dir))
    )


def sentiment_factor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store news, ranking, forum and model signals as a stock-day panel with forward returns."""
    warehouse = Warehouse.temporary(spark)
    write_factor_panel(warehouse, data_dir)
    return warehouse["factor_panel"].read()


def sentiment_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the premium on sentiment as of market open by daily regressions, controlling for attention and news."""
    snapshots = common.snapshots(spark, data_dir)
    exposures = premiums.compute_factor_exposures(
        common.sentiment_at_open(spark, data_dir),
        attention.compute_daily_attention(snapshots),
        find_stock_mentions(common.stories(spark, data_dir), snapshots),
        common.daily_returns(spark, data_dir),
    )
    return premiums.estimate_factor_premiums(exposures)


def theme_attention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store co-mentioned stocks with their attention and sentiment, per day and watched keyword."""
    warehouse = Warehouse.temporary(spark)
    write_theme_attention(warehouse, data_dir, common.keyword_files(spark, data_dir))
    return warehouse["themes"].read()


def capital_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute large-investor capital flow per day and ranked stock, and flag divergence from forum sentiment."""
    return flows.compute_capital_flows(
        common.snapshots(spark, data_dir), common.daily_sentiment(spark, data_dir)
    )


def return_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each trading day's excess return forecasts, trained only on data available at its open."""
    warehouse = Warehouse.temporary(spark)
    write_return_forecasts(warehouse, data_dir)
    return warehouse["return_forecasts"].read()
