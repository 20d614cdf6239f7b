"""Sentiment factor analysis.

``sentiment`` has one rating per report day and stock code; ``returns`` has one row per trading day and stock code.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.operators.briefing import assign_next_report_day
from tickertide.operators.replies import SENTIMENTS
from tickertide.operators.timeline import number_days

TREND_DAYS = 7
HALF_LIFE_DAYS = 3.0
HORIZONS = (0, 1, 5)
MARKET_STATE_DAYS = 5
NUM_PORTFOLIOS = 5
EVENT_WINDOW_DAYS = 5

_HALF_LIVES_PER_BUCKET = 256


def factor_panel(
    sentiment: DataFrame,
    attention: DataFrame,
    activity: DataFrame,
    mentions: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Build one row per report day and stock with prior-day signals, the morning's score and the same-day return."""
    key_cols = ["report_day", "code"]
    signals = [
        assign_next_report_day(attention).select(*key_cols, "snapshots", "best_rank"),
        assign_next_report_day(activity).select(*key_cols, "titles", "fresh_titles"),
        assign_next_report_day(mentions).select(*key_cols, F.lit(1).alias("mentions")),
        sentiment.select(*key_cols, "score"),
    ]

    def sum_or_zero(col_name: str) -> Column:
        return F.coalesce(F.sum(col_name), F.lit(0)).alias(col_name)

    all_signals = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), signals
    )
    panel = all_signals.groupBy(*key_cols).agg(
        sum_or_zero("snapshots"),
        F.min("best_rank").alias("best_rank"),
        sum_or_zero("titles"),
        sum_or_zero("fresh_titles"),
        sum_or_zero("mentions"),
        F.min("score").alias("score"),
    )
    return panel.join(
        returns.select(F.col("trade_day").alias("report_day"), "code", "day_return"),
        key_cols,
        "left",
    )


def compute_sentiment_index(
    sentiment: DataFrame, trend_days: int = TREND_DAYS
) -> DataFrame:
    """Compute each report day's stock counts by class, net sentiment, and rolling net sentiment over ``trend_days``."""
    counts = sentiment.groupBy("report_day").agg(
        *(F.count_if(F.col("sentiment") == label).alias(label) for label in SENTIMENTS)
    )
    net = F.col("bullish") - F.col("bearish")
    total = F.col("bullish") + F.col("bearish") + F.col("neutral")
    trend_window = Window.orderBy(F.unix_date("report_day")).rangeBetween(
        1 - trend_days, 0
    )
    return counts.withColumns(
        {
            "net_sentiment": net / total,
            "net_7d": F.sum(net).over(trend_window) / F.sum(total).over(trend_window),
        }
    )


def find_sentiment_flips(sentiment: DataFrame) -> DataFrame:
    """Return each change in a stock's sentiment, with the run length of the previous sentiment in ratings."""
    stock_window = Window.partitionBy("code").orderBy("report_day")
    ratings = sentiment.select(
        "code",
        "report_day",
        F.lag("report_day").over(stock_window).alias("previous_day"),
        F.lag("sentiment").over(stock_window).alias("old_sentiment"),
        F.col("sentiment").alias("new_sentiment"),
        F.row_number().over(stock_window).alias("number"),
    )
    old_sentiment = F.col("old_sentiment")
    new_sentiment = F.col("new_sentiment")
    return (
        ratings.filter(~old_sentiment.eqNullSafe(new_sentiment))
        .withColumn("run_length", F.col("number") - F.lag("number").over(stock_window))
        .filter(old_sentiment.isNotNull())
        .withColumn(
            "reversal", (old_sentiment != "neutral") & (new_sentiment != "neutral")
        )
        .drop("number")
    )


def compute_decayed_factor(
    sentiment: DataFrame, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Compute each stock's exponentially weighted moving average score and its z-score within the report day.

    Weights double every half-life, so their running sums would overflow within years. To avoid this, weights reset
    in each time bucket (``era``), and the previous bucket's sum is rescaled and carried over. Older buckets are
    dropped because their contribution is far below double precision.
    """
    elapsed_half_lives = F.unix_date("report_day") / half_life_days
    weighted = sentiment.select(
        "report_day",
        "code",
        "score",
        F.floor(elapsed_half_lives / _HALF_LIVES_PER_BUCKET).alias("era"),
        F.pow(2.0, F.pmod(elapsed_half_lives, F.lit(_HALF_LIVES_PER_BUCKET))).alias(
            "weight"
        ),
    )
    stock_window = Window.partitionBy("code")
    previous_bucket_window = stock_window.orderBy("era").rangeBetween(-1, -1)
    current_bucket_window = Window.partitionBy("code", "era").orderBy("report_day")

    def decayed_sum(value: Column) -> Column:
        carryover = (
            F.coalesce(F.sum(value).over(previous_bucket_window), F.lit(0.0))
            * 0.5**_HALF_LIVES_PER_BUCKET
        )
        return carryover + F.sum(value).over(current_bucket_window)

    factors = weighted.select(
        "report_day",
        "code",
        F.count("*").over(stock_window.orderBy("report_day")).alias("verdicts"),
        (
            decayed_sum(F.col("score") * F.col("weight")) / decayed_sum(F.col("weight"))
        ).alias("factor"),
    )
    day_window = Window.partitionBy("report_day")
    stddev = F.stddev_samp("factor").over(day_window)
    z_score = F.when(
        stddev >= 1e-6, (F.col("factor") - F.avg("factor").over(day_window)) / stddev
    )
    return factors.withColumn("z_score", z_score)


def compute_information_coefficients(
    sentiment: DataFrame, returns: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the score-return correlation (IC) and bullish-minus-bearish return spread per report day and horizon.

    Horizons are in trading days. Report days that are not trading days are excluded.
    """
    calendar = number_days(returns, "trade_day").select("trade_day", "day_number")
    signals = (
        sentiment.select("report_day", "code", "score")
        .join(calendar.withColumnRenamed("trade_day", "report_day"), "report_day")
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .withColumn("day_number", F.col("day_number") + F.col("horizon"))
    )
    score = F.col("score")
    day_return = F.col("day_return")
    is_ic_defined = (
        (F.count("*") >= 3)
        & (F.max(score) > F.min(score))
        & (F.max(day_return) - F.min(day_return) >= 1e-12)
    )
    correlation = F.try_divide(
        F.covar_pop(score, day_return), F.stddev_pop(score) * F.stddev_pop(day_return)
    )
    return (
        signals.join(returns.join(calendar, "trade_day"), ["code", "day_number"])
        .groupBy("report_day", "horizon")
        .agg(
            F.count("*").alias("pairs"),
            F.when(is_ic_defined, correlation).alias("ic"),
            (
                F.avg(F.when(score == 1, day_return))
                - F.avg(F.when(score == -1, day_return))
            ).alias("spread"),
        )
    )


def _compute_excess_returns(returns: DataFrame) -> DataFrame:
    market_return = F.avg("day_return").over(Window.partitionBy("trade_day"))
    return returns.select(
        "trade_day", "code", (F.col("day_return") - market_return).alias("excess")
    )


def _excess_return_aggregates() -> list[Column]:
    return [
        F.count("*").alias("observations"),
        F.avg("excess").alias("mean_excess"),
        F.stddev_samp("excess").alias("sd_excess"),
    ]


def compute_portfolio_returns(
    factors: DataFrame, returns: DataFrame, num_portfolios: int = NUM_PORTFOLIOS
) -> DataFrame:
    """Sort each day's traded stocks into quantile portfolios by ``factor`` and summarize same-day excess returns.

    Portfolio 1 holds the lowest factor values. Tied stocks share the portfolio of their average rank.
    """
    holdings = factors.withColumnRenamed("report_day", "trade_day").join(
        _compute_excess_returns(returns), ["trade_day", "code"]
    )
    day_window = Window.partitionBy("trade_day")
    rank_window = day_window.orderBy(F.round("factor", 9))
    doubled_midpoint = F.rank().over(rank_window) - 1 + F.count("*").over(rank_window)
    portfolio = (
        F.floor(doubled_midpoint * num_portfolios / (2 * F.count("*").over(day_window)))
        + 1
    )
    return (
        holdings.withColumn("portfolio", portfolio.cast("int"))
        .groupBy("portfolio")
        .agg(*_excess_return_aggregates())
    )


def compute_event_window_returns(
    events: DataFrame, returns: DataFrame, window_days: int = EVENT_WINDOW_DAYS
) -> DataFrame:
    """Run an event study: summarize excess returns by trading-day ``lag`` around each (``code``, ``day``) event.

    Events on non-trading days roll forward to the next trading day. Events outside the calendar's range are dropped.
    """
    calendar = number_days(returns, "trade_day").select("trade_day", "day_number")
    range_start = F.coalesce(
        F.date_add(F.lag("trade_day").over(Window.orderBy("trade_day")), 1), "trade_day"
    )
    date_lookup = calendar.withColumn("since", range_start).select(
        F.explode(F.sequence("since", "trade_day")).alias("day"), "day_number"
    )
    return (
        events.join(date_lookup, "day")
        .withColumn("lag", F.explode(F.lit(list(range(-window_days, window_days + 1)))))
        .withColumn("day_number", F.col("day_number") + F.col("lag"))
        .join(
            _compute_excess_returns(returns).join(calendar, "trade_day"),
            ["code", "day_number"],
        )
        .groupBy("lag")
        .agg(*_excess_return_aggregates())
    )


def compute_returns_by_market_state(
    sentiment: DataFrame, returns: DataFrame, state_days: int = MARKET_STATE_DAYS
) -> DataFrame:
    """Summarize excess returns by sentiment class and market direction over the prior ``state_days`` trading days."""
    lookback_window = Window.orderBy("trade_day").rowsBetween(-state_days, -1)
    direction = F.when(
        F.sum("market_return").over(lookback_window) > 0, "up"
    ).otherwise("down")
    market_states = (
        returns.groupBy("trade_day")
        .agg(F.avg("day_return").alias("market_return"))
        .withColumn(
            "state", F.when(F.count("*").over(lookback_window) == state_days, direction)
        )
        .filter(F.col("state").isNotNull())
    )
    return (
        sentiment.select(F.col("report_day").alias("trade_day"), "code", "sentiment")
        .join(returns, ["trade_day", "code"])
        .join(market_states, "trade_day")
        .withColumn("excess", F.col("day_return") - F.col("market_return"))
        .groupBy("state", "sentiment")
        .agg(*_excess_return_aggregates())
    )
