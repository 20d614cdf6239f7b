"""Window-style operators over a key's full history that avoid shuffling that history into a single task.

Unlike a plain window, they split the history into buckets, compute within each bucket, and combine the results using
one summary row per bucket. The number of summary rows scales with the time range, not the data volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.clock import time_bucket


def number_days(df: DataFrame, column: str = "day") -> DataFrame:
    """Return one row per distinct date in ``column``, with a 1-based ``day_number`` and the total ``day_count``."""
    ordered_window = Window.orderBy(column)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = df.select(column).distinct()
    return days.withColumns(
        {
            "day_number": F.row_number().over(ordered_window),
            "day_count": F.count("*").over(full_window),
        }
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    weight: Column,
) -> DataFrame:
    """Add ``running`` (the cumulative sum of ``weight``, including the current row) and ``total`` for each key.

    ``bucket`` must be non-null and non-decreasing when rows are sorted by ``order``.
    """
    bucketed = df.withColumns({"_slice": bucket, "_weight": weight})
    key_window = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(*keys, "_slice")
        .agg(F.sum("_weight").alias("_sum"))
        .select(
            *keys,
            "_slice",
            (F.sum("_sum").over(key_window.orderBy("_slice")) - F.col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(key_window).alias("total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(offsets, [*keys, "_slice"])
        .withColumn(
            "running", F.col("_offset") + F.sum("_weight").over(cumulative_window)
        )
        .drop("_slice", "_weight", "_offset")
    )


def with_previous_event(
    events: DataFrame,
    time_column: str,
    tiebreaker: str,
    width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Add ``previous``, the preceding (time, tiebreaker) in the global order of distinct events; null for the first."""
    event_key = F.struct(time_column, tiebreaker)
    bucketed = events.withColumn("_slice", time_bucket(time_column, width))
    bucket_boundaries = (
        bucketed.groupBy("_slice")
        .agg(F.max(event_key).alias("_last"))
        .select(
            "_slice",
            F.lag("_last").over(Window.orderBy("_slice")).alias("_handed_over"),
        )
    )
    previous_in_bucket = F.lag(event_key).over(
        Window.partitionBy("_slice").orderBy(time_column, tiebreaker)
    )
    return bucketed.join(bucket_boundaries, "_slice").select(
        *events.columns,
        F.coalesce(previous_in_bucket, "_handed_over").alias("previous"),
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: Column,
    right_columns: Sequence[str],
    tolerance: timedelta,
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before ``left_time``.

    With ``forward``, match the earliest right row at or after ``left_time`` instead. ``right_columns`` lists the
    timestamp column, then the tiebreakers, then any value columns. They are added as the struct ``name``, which is
    null if there is no match within ``tolerance``. Each left row matches at most one right row.
    """
    time_column = right_columns[0]
    nearest_agg, sort_order = (F.min, F.desc) if forward else (F.max, F.asc)
    left_rows = left.select(
        key, left_time.alias("_time"), F.struct("*").alias("_probe")
    )
    right_rows = right.select(
        key,
        F.col(time_column).alias("_time"),
        F.struct(*right_columns).alias("_reading"),
    )
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True).withColumn(
        "_slice", time_bucket("_time")
    )
    is_left_row = F.col("_reading").isNull()

    preceding_buckets_window = (
        Window.partitionBy(key)
        .orderBy(sort_order("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_boundaries = (
        timeline.groupBy(key, "_slice")
        .agg(
            nearest_agg("_reading").alias("_edge"), F.max(is_left_row).alias("_probed")
        )
        .withColumn("_handed_over", nearest_agg("_edge").over(preceding_buckets_window))
        .filter("_probed")
        .select(key, "_slice", "_handed_over")
    )
    bucket_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(sort_order("_time"), is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = (
        timeline.join(bucket_boundaries, [key, "_slice"])
        .withColumn(
            "_match",
            F.coalesce(nearest_agg("_reading").over(bucket_window), "_handed_over"),
        )
        .filter(is_left_row)
    )
    is_within_tolerance = (
        F.abs(F.col("_time") - F.col("_match")[time_column]) <= tolerance
    )
    return matched.select(
        "_probe.*", F.when(is_within_tolerance, F.col("_match")).alias(name)
    )
