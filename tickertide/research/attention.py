"""Investor attention metrics from the stored ranking history. A snapshot is keyed by ingest time and snapshot ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.stocks import market_or_other
from tickertide.operators.timeline import number_days, with_previous_event
from tickertide.session import materialize

TOP_RANK = 10
HEAT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SNAPSHOT_KEYS = ["ingest_ts", "snapshot_id"]


def compute_daily_attention(snapshots: DataFrame) -> DataFrame:
    """Compute snapshot counts and rank statistics per day and stock, using each stock's best rank per snapshot."""
    best_ranks = snapshots.groupBy("day", *_SNAPSHOT_KEYS, "code").agg(
        F.min("rank").alias("rank")
    )
    order_key = F.when(F.col("rank").isNotNull(), F.struct(*_SNAPSHOT_KEYS))
    daily_stats = best_ranks.groupBy("day", "code").agg(
        F.count("*").alias("snapshots"),
        F.count_if(F.col("rank") <= TOP_RANK).alias("top_ten"),
        F.min("rank").alias("best_rank"),
        F.avg("rank").alias("mean_rank"),
        F.min_by("rank", order_key).alias("first_rank"),
        F.max_by("rank", order_key).alias("last_rank"),
    )
    snapshot_counts = snapshots.groupBy("day").agg(
        F.count_distinct(*_SNAPSHOT_KEYS).alias("taken")
    )
    presence = (F.col("snapshots") / F.col("taken")).alias("presence")
    return daily_stats.join(snapshot_counts, "day").select(
        "day",
        "code",
        "snapshots",
        presence,
        "top_ten",
        "best_rank",
        "mean_rank",
        "first_rank",
        "last_rank",
    )


def compute_rank_moves(snapshots: DataFrame) -> DataFrame:
    """Return the stocks that entered, left, rose or fell between consecutive snapshots. Null ranks are ignored."""
    ranked = snapshots.filter(F.col("rank").isNotNull())
    snapshot_pairs = with_previous_event(
        ranked.select(_SNAPSHOT_KEYS).distinct(), *_SNAPSHOT_KEYS
    ).filter(F.col("previous").isNotNull())
    snapshot_key = F.struct(*_SNAPSHOT_KEYS)
    # Join each pair to the rows of both snapshots, so a single aggregation compares ranks and removes duplicates.
    pair_lookup = materialize(
        snapshot_pairs.select(
            snapshot_key.alias("step"), F.inline(F.array("previous", snapshot_key))
        )
    )
    is_current = F.col("step") == snapshot_key
    old_rank = F.col("old_rank")
    new_rank = F.col("new_rank")
    move = (
        F.when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "rose")
        .otherwise("fell")
    )
    return (
        ranked.join(pair_lookup, _SNAPSHOT_KEYS)
        .groupBy(*(F.col("step")[name].alias(name) for name in _SNAPSHOT_KEYS), "code")
        .agg(
            F.min(F.when(~is_current, F.col("rank"))).alias("old_rank"),
            F.min(F.when(is_current, F.col("rank"))).alias("new_rank"),
        )
        .filter(~old_rank.eqNullSafe(new_rank))
        .withColumn("move", move)
    )


def find_hot_days(snapshots: DataFrame, top_rank: int = TOP_RANK) -> DataFrame:
    """Return the days on which each stock ranked within ``top_rank``, with its ``best_rank``."""
    return (
        snapshots.filter(F.col("rank") <= top_rank)
        .groupBy("day", "code")
        .agg(F.min("rank").alias("best_rank"))
    )


def find_hot_streaks(snapshots: DataFrame, top_rank: int = TOP_RANK) -> DataFrame:
    """Find each stock's streaks of consecutive days within ``top_rank``. Dates without snapshots are skipped."""
    streak_id = F.col("day_number") - F.row_number().over(
        Window.partitionBy("code").orderBy("day")
    )
    return (
        find_hot_days(snapshots, top_rank)
        .join(number_days(snapshots), "day")
        .withColumn("streak", streak_id)
        .groupBy("code", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.min("best_rank").alias("best_rank"),
            F.max(F.col("day_number") == F.col("day_count")).alias("ongoing"),
        )
        .drop("streak")
    )


def flag_hot_entries(snapshots: DataFrame, top_rank: int = TOP_RANK) -> DataFrame:
    """Return each stock's days within ``top_rank``, with ``entered`` set if it was outside on the previous ranking day.

    ``entered`` is null on the first ranking day, which has no predecessor. Dates without snapshots are skipped.
    """
    was_hot = (
        F.lag("day_number")
        .over(Window.partitionBy("code").orderBy("day"))
        .eqNullSafe(F.col("day_number") - 1)
    )
    hot_days = find_hot_days(snapshots, top_rank).join(number_days(snapshots), "day")
    return hot_days.select(
        "day", "code", F.when(F.col("day_number") > 1, ~was_hot).alias("entered")
    )


def compute_heat_quantiles(snapshots: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate heat quantiles per day and exchange.

    Each quantile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    heat = F.col("heat")
    valid_rows = snapshots.filter((heat != 0) & (F.abs(heat) < float("inf")))
    readings = valid_rows.select(
        "row_id", "day", market_or_other(F.col("code")).alias("market"), "heat"
    ).distinct()
    summary = readings.groupBy("day", "market").agg(
        F.count("*").alias("readings"),
        F.percentile_approx("heat", list(HEAT_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(HEAT_QUANTILES)
    )
    return summary.select("day", "market", "readings", *quantiles)
