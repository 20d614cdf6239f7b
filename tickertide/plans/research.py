"""Jobs that maintain the research tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.days import ALL_DAYS, DayRange
from tickertide.functions.stocks import market_or_other
from tickertide.models.returns import forecast_returns, compute_morning_signals
from tickertide.operators import news, quotes, ranking, replies
from tickertide.plans.warehouse import Warehouse
from tickertide.research.attention import compute_daily_attention
from tickertide.research.factors import factor_panel
from tickertide.research.forum import fresh_titles, title_debuts
from tickertide.research.news import find_stock_mentions
from tickertide.research.themes import BASKET_DAYS, compute_theme_attention
from tickertide.session import materialize, scratch_scope, run_concurrently
from tickertide.sources.inputs import read_captures, read_input, spread
from tickertide.sources.tables import Table, get_partition_values

_PANEL_ATTENTION_COLUMNS = ["day", "code", "snapshots", "best_rank"]


def _upsert_first_seen_titles(table: Table, forum_titles: DataFrame) -> None:
    """Store each title only under its first-seen day: insert new titles and move those that a late crawl backdates."""
    join_keys = ["code", "title"]
    known_day = F.col("known_day")
    table.recover()
    joined = title_debuts(forum_titles).join(
        table.read().withColumnRenamed("day", "known_day"), join_keys, "left"
    )
    upserts = joined.filter(known_day.isNull() | (F.col("day") < known_day))
    if table.folder.exists():
        upserts = materialize(upserts)
        if stale_partitions := get_partition_values(upserts, "known_day") - {None}:
            table.rewrite(
                stale_partitions,
                lambda stored: stored.join(upserts, join_keys, "left_anti"),
            )
    table.append(upserts)


def _update_history_tables(warehouse: Warehouse, input_dir: str) -> None:
    """Update the full-history tables with all input stored since the last run, regardless of its capture time."""

    def add_titles(forum_titles: DataFrame) -> None:
        _upsert_first_seen_titles(warehouse["title_debuts"], forum_titles)

    def add_names(rank_history: DataFrame) -> None:
        names = (
            ranking.history_as_snapshots(rank_history).select("code", "name").distinct()
        )
        warehouse["known_names"].insert_new(
            names.withColumn("market", market_or_other(F.col("code"))), names.columns
        )

    def add_prices(quote_replies: DataFrame) -> None:
        closing_quotes = quotes.closing_quotes(spread(quote_replies))
        warehouse["closing_quotes"].insert_new(
            closing_quotes, ["quote_id"], partitions=closing_quotes
        )

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.catch_up(
            "title_debuts", input_dir, "forum_titles", add_titles
        ),
        lambda: warehouse.catch_up("known_names", input_dir, "rank_history", add_names),
        lambda: warehouse.catch_up(
            "closing_quotes", input_dir, "quote_replies", add_prices
        ),
    )


def _daily_sentiment(
    warehouse: Warehouse, input_dir: str, report_days: DayRange
) -> DataFrame:
    model_replies = report_days.select(
        read_captures(warehouse.spark, input_dir, "model_replies"), "report_day"
    )
    return replies.daily_sentiment(
        replies.extract_verdicts(replies.parse_analysis(model_replies))
    )


@scratch_scope()
def write_factor_panel(
    warehouse: Warehouse, input_dir: str, days: DayRange = ALL_DAYS
) -> None:
    """Overwrite ``factor_panel`` for the given report days. A day's rows are independent of the requested range."""
    signal_days = days.with_day_before()
    items, history, titles = (
        read_input(warehouse.spark, input_dir, name, signal_days)
        for name in ("news_items", "rank_history", "forum_titles")
    )
    _, sentiment, attention = run_concurrently(
        warehouse.spark,
        lambda: _update_history_tables(warehouse, input_dir),
        lambda: materialize(
            _daily_sentiment(warehouse, input_dir, days).select(
                "report_day", "code", "score"
            )
        ),
        lambda: materialize(
            compute_daily_attention(ranking.history_as_snapshots(history)).select(
                _PANEL_ATTENTION_COLUMNS
            )
        ),
    )
    closing_prices = quotes.latest_price_per_trade_day(
        warehouse["closing_quotes"].read(days)
    )
    panel = factor_panel(
        sentiment=sentiment,
        attention=attention,
        activity=fresh_titles(titles, warehouse["title_debuts"].read(signal_days)),
        mentions=find_stock_mentions(
            news.dedup_news(items), warehouse["known_names"].read()
        ),
        returns=quotes.compute_returns(closing_prices),
    )
    warehouse["factor_panel"].replace(
        days.select(panel, "report_day"), covering=days.dates()
    )


@scratch_scope()
def write_theme_attention(
    warehouse: Warehouse,
    input_dir: str,
    keyword_files: DataFrame,
    days: DayRange = ALL_DAYS,
    basket_days: int = BASKET_DAYS,
) -> None:
    """Overwrite ``themes`` for the given days, reading news over the ``basket_days`` lookback window."""
    spark = warehouse.spark
    table = warehouse["themes"]
    stories = materialize(
        news.dedup_news(
            read_input(spark, input_dir, "news_items", days.widened(basket_days - 1))
        )
    )
    snapshots = ranking.history_as_snapshots(
        read_input(spark, input_dir, "rank_history")
    )
    themes = compute_theme_attention(
        hits=materialize(
            news.find_story_hits(stories, keyword_files).select(
                "item_id", "day", "target"
            )
        ),
        mentions=find_stock_mentions(stories, snapshots),
        attention=compute_daily_attention(days.select(snapshots, "ingest_ts")),
        sentiment=_daily_sentiment(warehouse, input_dir, days.widened(after=1)),
        basket_days=basket_days,
    )
    table.replace(days.select(themes), covering=table.written_days(days))


@scratch_scope()
def write_return_forecasts(
    warehouse: Warehouse, input_dir: str, days: DayRange = ALL_DAYS
) -> None:
    """Overwrite ``return_forecasts`` for the given report days. Each day's model is trained on all prior history."""
    spark = warehouse.spark
    table = warehouse["return_forecasts"]
    signals = compute_morning_signals(
        snapshots=ranking.history_as_snapshots(
            read_input(spark, input_dir, "rank_history")
        ),
        titles=read_input(spark, input_dir, "forum_titles"),
        stories=news.dedup_news(read_input(spark, input_dir, "news_items")),
        verdicts=replies.extract_verdicts(
            replies.parse_analysis(read_captures(spark, input_dir, "model_replies"))
        ),
    )
    forecasts = forecast_returns(
        signals, read_captures(spark, input_dir, "quote_replies")
    )
    table.replace(
        days.select(forecasts, "report_day"), covering=table.written_days(days)
    )
