"""Market regime detection: cluster trading days by news, attention, sentiment and returns.

Regimes are fitted on the full history. They are descriptive labels for studying state dependence, not forecasts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.research.attention import flag_hot_entries
from tickertide.research.factors import compute_sentiment_index
from tickertide.session import materialize

NUM_REGIMES = 3
SIGNALS = [
    "market_return",
    "return_spread",
    "net_sentiment",
    "watched_share",
    "top_ten_churn",
]


def compute_daily_signals(
    matched_stories: DataFrame,
    snapshots: DataFrame,
    sentiment: DataFrame,
    returns: DataFrame,
) -> DataFrame:
    """Return one row of ``SIGNALS`` per trading day, with nulls where a feed has no data.

    Signals use ratios rather than counts, so that adding a collector does not look like a change in the market.
    """
    market = returns.groupBy(F.col("trade_day").alias("day")).agg(
        F.avg("day_return").alias("market_return"),
        F.stddev_pop("day_return").alias("return_spread"),
    )
    sentiment_index = compute_sentiment_index(sentiment).select(
        F.col("report_day").alias("day"), "net_sentiment"
    )
    news = matched_stories.groupBy("day").agg(
        F.avg((F.size("matches") > 0).cast("double")).alias("watched_share")
    )
    attention = (
        flag_hot_entries(snapshots)
        .groupBy("day")
        .agg(F.avg(F.col("entered").cast("double")).alias("top_ten_churn"))
    )
    return (
        market.join(sentiment_index, "day", "left")
        .join(news, "day", "left")
        .join(attention, "day", "left")
    )


def _find_min_cost_path(costs: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Return the minimum total cost and its regime path (Viterbi), adding ``penalty`` for each regime switch."""
    cum_costs = costs.copy()
    for day in range(1, len(costs)):
        cum_costs[day] += np.minimum(
            cum_costs[day - 1], cum_costs[day - 1].min() + penalty
        )
    path = [cum_costs[-1].argmin()]
    for prev_costs in cum_costs[-2::-1]:
        path.append(
            path[-1]
            if prev_costs[path[-1]] <= prev_costs.min() + penalty
            else prev_costs.argmin()
        )
    return cum_costs[-1].min(), np.array(path[::-1])


def _refine_path(
    z_scores: np.ndarray, path: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Alternately update the regime centroids and the minimum-cost path until the cost converges."""
    prev_cost = np.inf
    while True:
        centroids = np.array(
            [
                np.nan_to_num(z_scores[path == regime]).mean(axis=0)
                for regime in np.unique(path)
            ]
        )
        centroids = centroids[np.lexsort(centroids.T[::-1])]
        cost, path = _find_min_cost_path(
            np.nansum((z_scores[:, None] - centroids) ** 2, axis=2), penalty
        )
        if cost >= prev_cost - 1e-9:
            return cost, np.unique(path, return_inverse=True)[1]
        prev_cost = cost


def _fit_regime_path(
    values: np.ndarray, num_regimes: int, persistence: float
) -> np.ndarray:
    masked = np.ma.masked_invalid(values)
    z_scores = (
        ((masked - masked.mean(axis=0)) / masked.std(axis=0)).filled(np.nan).round(9)
    )
    num_days = len(z_scores)
    imputed = np.nan_to_num(z_scores)
    # Each initialisation splits the days into equal-sized bins, ordered by date or by one of the signals.
    initial_paths = [
        key.argsort(kind="stable").argsort() * num_regimes // num_days
        for key in (np.arange(num_days), *imputed.T)
    ]
    noise_variance = (
        (np.diff(imputed, axis=0) ** 2).sum()
        / 2
        / max(np.isfinite(z_scores[1:]).sum(), 1)
    )
    penalty = persistence * noise_variance * np.log(num_days)
    while True:
        fits = [
            _refine_path(z_scores, initial_path, penalty)
            for initial_path in initial_paths
        ]
        fits_with_all_regimes = [fit for fit in fits if fit[1].max() + 1 == num_regimes]
        if fits_with_all_regimes or penalty < 1e-3:
            return min(fits_with_all_regimes or fits, key=lambda fit: fit[0])[1]
        penalty /= 2


def fit_regimes(
    signals: DataFrame, num_regimes: int = NUM_REGIMES, persistence: float = 1.5
) -> DataFrame:
    """Add each day's ``regime`` and running ``days_in_regime`` using a jump model (Nystrup et al., 2020).

    Days are clustered on their standardised signals. To discourage short-lived regimes, each switch incurs a penalty
    of ``persistence`` times the day-to-day noise variance times the log of the number of days. The penalty is halved
    while any regime is unused. Regimes are numbered from 1 in ascending order of mean market return. Missing signals
    are excluded from the distance. The fit runs on the driver, on one row per trading day.
    """
    signals = materialize(signals)
    signal_table = signals.toArrow().sort_by("day")
    values = np.column_stack([signal_table[name].to_numpy() for name in SIGNALS])
    path = (
        _fit_regime_path(values, num_regimes, persistence)
        if len(values)
        else np.empty(0)
    )
    regime_labels = pa.table(
        {"day": signal_table["day"], "regime": path.astype(np.int32) + 1}
    )
    clustered = signals.join(signals.sparkSession.createDataFrame(regime_labels), "day")

    streak_id = F.row_number().over(Window.orderBy("day")) - F.row_number().over(
        Window.partitionBy("regime").orderBy("day")
    )
    days_in_regime = F.row_number().over(
        Window.partitionBy("regime", "spell").orderBy("day")
    )
    return clustered.withColumn("spell", streak_id).select(
        "day", "regime", days_in_regime.alias("days_in_regime"), *SIGNALS
    )
