"""Streaming queries for the popularity ranking: snapshots, sliding attention windows and stints (session windows)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertide.days import DayRange
from tickertide.functions.clock import from_event_time, timestamp_ntz_literal
from tickertide.plans.ranking import apply_poll_load, update_daily_names
from tickertide.plans.warehouse import Warehouse
from tickertide.session import materialize, session_setting
from tickertide.sources.inputs import spread
from tickertide.sources.tables import Table
from tickertide.streaming.hours import (
    day_of,
    get_spanned_hours,
    expand_to_adjacent_hours,
)
from tickertide.streaming.inbox import Inbox
from tickertide.streaming.sinks import (
    get_checkpoint_folder,
    start_stateless_foreach_batch,
)
from tickertide.streaming.stateful import MicroBatch, start_stateful_query
from tickertide.streaming.watermarks import DEFAULT_LATENESS, format_duration

# Session gap: three missed polls end a stock's stint on the ranking.
STINT_GAP = timedelta(minutes=15)

# Merge sessions before the shuffle, reducing a frequently ranked stock's rows to a few sessions per partition.
_MERGE_SESSIONS_LOCALLY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
_LISTING_COLUMNS = ["row_id", "code", "rk"]


def start_rank_radar(
    warehouse: Warehouse, polls: Inbox, input_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append incoming polls to ``rank_snapshots``, joined with the ``daily_names`` from the quotes in ``input_dir``.

    Each quote is parsed once, by the first batch that discovers its file. Polls are deduplicated against the
    snapshot table, so the query is stateless and accepts arbitrarily late polls.
    """

    def write_batch(batch_df: DataFrame) -> None:
        update_daily_names(warehouse, input_dir)
        apply_poll_load(warehouse, spread(batch_df))

    return start_stateless_foreach_batch(
        polls.stream(), warehouse, "rank_radar", every, write_batch
    )


def _assign_sliding_windows(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.window("event_time", "1 hour", "30 minutes"), *_LISTING_COLUMNS
    )


def _aggregate_attention(windowed_df: DataFrame) -> DataFrame:
    """Aggregate rank metrics by window and stock.

    Rows are deduplicated per window, so a row that is late for its first window still counts in its second.
    """
    return (
        windowed_df.distinct()
        .groupBy("window", "code")
        .agg(
            F.count("*").alias("appearances"),
            F.min("rk").alias("best_rank"),
            F.avg("rk").alias("mean_rank"),
        )
        .withColumn("window_start", from_event_time("window.start"))
        .withColumn("day", F.col("window_start").cast("date"))
        .drop("window")
    )


def start_attention_windows(
    warehouse: Warehouse,
    history: Inbox,
    lateness: timedelta = DEFAULT_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append per-stock metrics to ``attention_windows`` for each closed one-hour window, sliding every 30 minutes.

    A row that arrives after its windows have closed causes them to be recomputed for that stock only.
    """
    table = warehouse["attention_windows"]
    key_columns = ["window_start", "code"]

    def write_batch(batch: MicroBatch) -> None:
        batch.publish(table, batch.results, key_columns)
        if (reopened_df := batch.reopened(_assign_sliding_windows, "code")) is not None:
            table.replace_groups(
                materialize(_aggregate_attention(reopened_df)), key_columns
            )

    def aggregate(rows: DataFrame) -> DataFrame:
        return _aggregate_attention(_assign_sliding_windows(rows))

    return start_stateful_query(
        warehouse,
        "attention_windows",
        [history],
        aggregate,
        write_batch,
        _LISTING_COLUMNS,
        lateness,
        every,
    )


def _sessionize_ranks(rows: DataFrame, gap: timedelta) -> DataFrame:
    aggregations = [
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
        F.count("*").alias("appearances"),
        F.min("rk").alias("best_rank"),
    ]
    listings_df = rows.select("event_time", "ingest_ts", *_LISTING_COLUMNS).distinct()
    sessions_df = listings_df.groupBy(
        F.session_window("event_time", format_duration(gap)), "code"
    ).agg(*aggregations)
    return sessions_df.drop("session_window").withColumn(
        "day", F.col("last_seen").cast("date")
    )


def _filter_adjacent_stints(
    stints_df: DataFrame, other_df: DataFrame, gap: timedelta, how: str = "left_semi"
) -> DataFrame:
    """Return stints within ``gap`` of a stint for the same stock in ``other_df``, or the rest with ``left_anti``."""
    join_conditions = [
        F.col("code") == F.col("other.code"),
        F.col("first_seen") <= F.col("other.last_seen") + gap,
        F.col("other.first_seen") <= F.col("last_seen") + gap,
    ]
    return stints_df.join(
        other_df.select(F.struct("code", "first_seen", "last_seen").alias("other")),
        join_conditions,
        how,
    )


def _rebuild_completed_stints(
    batch: MicroBatch, partial_stints_df: DataFrame, gap: timedelta
) -> tuple[DataFrame, set[date]]:
    """Recompute the completed stints that contain the given partial stints, and return them with the days they span.

    The range of hours to reread grows exponentially until it fully covers these stints.
    """
    first_seen = F.col("first_seen")
    last_seen = F.col("last_seen")
    is_complete = batch.has_passed(last_seen + gap)
    stints_df = partial_stints_df.filter(is_complete)
    hours = set()
    padding_hours = 1
    while (
        missing_hours := get_spanned_hours(stints_df, first_seen - gap, last_seen + gap)
        - hours
    ):
        hours = hours | expand_to_adjacent_hours(missing_hours, padding_hours)
        padding_hours = 12 * padding_hours
        input_df = batch.reread(hours).join(partial_stints_df, "code", "left_semi")
        with session_setting(input_df.sparkSession, _MERGE_SESSIONS_LOCALLY, "true"):
            stints_df = materialize(
                _filter_adjacent_stints(
                    _sessionize_ranks(input_df, gap), partial_stints_df, gap
                ).filter(is_complete)
            )
    return stints_df, set(
        map(
            day_of, get_spanned_hours(stints_df, first_seen, last_seen) if hours else ()
        )
    )


def start_rank_stints(
    warehouse: Warehouse,
    history: Inbox,
    lateness: timedelta = DEFAULT_LATENESS,
    every: timedelta | None = None,
    gap: timedelta = STINT_GAP,
) -> StreamingQuery:
    """Append completed stints to ``rank_stints``. A stint is a sequence of a stock's rows at most ``gap`` apart.

    Open stints are session windows in Spark's state store; completed stints are partitioned by their last day. Late
    rows cannot update that state, so the partial stints they form go to a staging table. Any stint adjacent to a
    partial stint is recomputed from the inbox, immediately if it is complete and otherwise once it completes. The
    partial stint is then removed from staging.
    """
    table = warehouse["rank_stints"]
    key_columns = ["code", "first_seen"]
    staging_table = Table(
        get_checkpoint_folder(warehouse, "rank_stints").child("set_aside"), table.schema
    )

    def get_staged_days(batch: MicroBatch) -> list[date]:
        """Return the days with staged partial stints that may be adjacent to a stint completed in this batch."""
        if not staging_table.folder.exists():
            return []
        lower_bound = (
            F.least(
                F.min("first_seen"), timestamp_ntz_literal(batch.previous_watermark)
            )
            - gap
        )
        return staging_table.written_days(
            DayRange(batch.results.agg(lower_bound.cast("date")).first()[0])
        )

    def reconcile_late_stints(batch: MicroBatch, staged_days: list[date]) -> None:
        staging_table.recover()
        with session_setting(warehouse.spark, _MERGE_SESSIONS_LOCALLY, "true"):
            late_df = materialize(_sessionize_ranks(batch.overdue, gap))
        sessions_df = batch.results
        staged_df = staging_table.read_partitions(staged_days)
        # An earlier attempt may have removed adjacent partial stints from staging, so a retry recomputes all sessions.
        if not batch.repeated:
            batch.publish(
                table,
                _filter_adjacent_stints(
                    sessions_df, staged_df.unionByName(late_df), gap, "left_anti"
                ),
                key_columns,
            )
            sessions_df = _filter_adjacent_stints(
                sessions_df, staged_df.unionByName(late_df), gap
            )
        pending_df = staged_df.filter(
            F.col("last_seen") + gap > timestamp_ntz_literal(batch.previous_watermark)
        )
        partial_stints_df = materialize(
            late_df.unionByName(pending_df).unionByName(sessions_df)
        )
        rebuilt_df, rebuilt_days = _rebuild_completed_stints(
            batch, partial_stints_df, gap
        )

        def drop_superseded(rows: DataFrame) -> DataFrame:
            return _filter_adjacent_stints(rows, rebuilt_df, gap, "left_anti")

        if rebuilt_days:
            table.rewrite(
                rebuilt_days,
                lambda existing_df: drop_superseded(existing_df).unionByName(
                    rebuilt_df
                ),
            )
        if affected_days := rebuilt_days.union(map(day_of, batch.overdue_hours)):
            staging_table.rewrite(
                affected_days,
                lambda existing_df: drop_superseded(
                    existing_df.unionByName(late_df)
                ).distinct(),
            )

    def write_batch(batch: MicroBatch) -> None:
        if (staged_days := get_staged_days(batch)) or batch.overdue_hours:
            reconcile_late_stints(batch, staged_days)
        else:
            batch.publish(table, batch.results, key_columns)

    with session_setting(warehouse.spark, _MERGE_SESSIONS_LOCALLY, "true"):
        return start_stateful_query(
            warehouse,
            "rank_stints",
            [history],
            lambda rows: _sessionize_ranks(rows, gap),
            write_batch,
            _LISTING_COLUMNS,
            lateness,
            every,
        )
