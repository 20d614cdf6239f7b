"""Walk-forward forecast of each stock's excess return over the market, refitted daily on data available at the open.

The model is a ridge regression. Each day's examples are reduced to sufficient statistics (sums of cross products),
so one aggregation followed by cumulative sums over the days yields a separate fit for every morning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.clock import capture_day
from tickertide.functions.stocks import UNKNOWN_NAME
from tickertide.operators import quotes
from tickertide.operators.briefing import assign_next_report_day
from tickertide.operators.matching import find_terms
from tickertide.operators.replies import filter_before_market_open
from tickertide.research.attention import compute_daily_attention
from tickertide.session import materialize

SIGNALS = ("verdict", "earlier_verdicts", "mentions", "presence", "top_share", "titles")
# Number of days after its own report day that a verdict still contributes to the signals.
VERDICT_LOOKBACK_DAYS = 2
# All signals are roughly unit scale, so this is about the sample size at which a weight is shrunk by half.
L2_PENALTY = 50.0

_KEY_COLUMNS = ["report_day", "code"]


def _verdict_signals(verdicts: DataFrame) -> DataFrame:
    deduplicated = verdicts.select(
        "reply_id", "pos", "ingest_ts", *_KEY_COLUMNS, "score"
    ).distinct()
    lagged = deduplicated.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(VERDICT_LOOKBACK_DAYS)))
    )
    pre_open = filter_before_market_open(
        lagged.withColumn("report_day", F.date_add("report_day", "age"))
    )

    def smoothed_mean(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("score"))) / (F.count_if(condition) + 1)

    is_same_day = F.col("age") == 0
    return pre_open.groupBy(_KEY_COLUMNS).agg(
        smoothed_mean(is_same_day).alias("verdict"),
        smoothed_mean(~is_same_day).alias("earlier_verdicts"),
    )


def _mention_signal(stories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute log-scaled news mentions per stock, using only names seen in the ranking before that day's open."""
    by_code_and_name = snapshots.filter(F.col("name") != UNKNOWN_NAME).groupBy(
        "code", "name"
    )
    names = materialize(by_code_and_name.agg(F.min("ingest_ts").alias("ingest_ts")))
    matches = find_terms(
        assign_next_report_day(stories.select("item_id", "day", "digest")),
        "digest",
        names.select("name"),
    )
    pre_open = filter_before_market_open(matches.join(names, "name"))
    return pre_open.groupBy(_KEY_COLUMNS).agg(
        F.log1p(F.count_distinct("item_id")).alias("mentions")
    )


def compute_morning_signals(
    snapshots: DataFrame, titles: DataFrame, stories: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute the ``SIGNALS`` as of each report day's open, for stocks ranked or crawled on the previous day."""
    popularity = compute_daily_attention(snapshots).withColumn(
        "top_share", F.col("top_ten") / F.col("snapshots")
    )
    activity = titles.groupBy(capture_day(), "code").agg(
        F.log10(1 + F.count_distinct("title")).alias("titles")
    )
    return (
        assign_next_report_day(popularity.join(activity, ["day", "code"], "full"))
        .join(_verdict_signals(verdicts), _KEY_COLUMNS, "left")
        .join(_mention_signal(stories, snapshots), _KEY_COLUMNS, "left")
        .select(*_KEY_COLUMNS, *SIGNALS)
        .fillna(0.0)
    )


def _excess_returns(prices: DataFrame, name: str) -> DataFrame:
    returns = quotes.compute_returns(quotes.latest_price_per_trade_day(prices))
    excess = F.col("day_return") - F.avg("day_return").over(
        Window.partitionBy("trade_day")
    )
    return returns.select(
        F.col("trade_day").alias("report_day"), "code", excess.alias(name)
    )


def _fit_daily_weights(examples: DataFrame, features: list[Column]) -> DataFrame:
    """Fit ridge ``weights`` per report day to the ``outcome`` of all earlier days; zero if there is no history."""
    num_features = len(features)

    @F.arrow_udf("array<double>")
    def solve_ridge(totals: pa.Array) -> pa.Array:
        systems = (
            totals.flatten().to_numpy().reshape(-1, num_features, num_features + 1)
        )
        weights = np.linalg.solve(
            systems[:, :, :-1] + L2_PENALTY * np.eye(num_features), systems[:, :, -1:]
        )
        return pa.array(list(weights[:, :, 0]), pa.list_(pa.float64()))

    # No stock doubles in a day, so a return that large indicates a bad quote and would dominate the fit.
    is_valid = F.abs("outcome") < 1
    products = [
        F.sum(F.when(is_valid, left * right))
        for left in features
        for right in [*features, F.col("outcome")]
    ]
    history_window = Window.orderBy("report_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = [
        F.coalesce(F.sum(F.col("products")[i]).over(history_window), F.lit(0.0))
        for i in range(len(products))
    ]
    daily_stats = examples.groupBy("report_day").agg(
        F.array(products).alias("products")
    )
    return daily_stats.withColumn("totals", F.array(totals)).select(
        "report_day", solve_ridge("totals").alias("weights")
    )


def forecast_returns(signals: DataFrame, quote_responses: DataFrame) -> DataFrame:
    """Return the ``forecast`` for each trading day's signals, with the realised ``excess_return`` where available.

    Training labels use only quotes received by the next morning's open, so late-arriving data cannot change an
    earlier forecast.
    """
    prices = materialize(quotes.parse_quote_prices(quote_responses))
    on_time_prices = filter_before_market_open(
        prices.withColumn("report_day", F.date_add("trade_day", 1))
    )
    trading_day_signals = signals.join(
        prices.select(F.col("trade_day").alias("report_day")).distinct(),
        "report_day",
        "left_semi",
    )
    examples = materialize(
        trading_day_signals.join(
            _excess_returns(on_time_prices, "outcome"), _KEY_COLUMNS, "left"
        )
    )

    features = [F.lit(1.0), *map(F.col, SIGNALS)]
    forecast = sum(F.col("weights")[i] * feature for i, feature in enumerate(features))
    return (
        examples.join(_fit_daily_weights(examples, features), "report_day")
        .join(_excess_returns(prices, "excess_return"), _KEY_COLUMNS, "left")
        .select(*_KEY_COLUMNS, "excess_return", forecast.alias("forecast"))
    )
