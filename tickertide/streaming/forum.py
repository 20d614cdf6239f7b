"""Streaming jobs for forum pages and crawls."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertide.functions.clock import capture_day, from_event_time
from tickertide.operators.timeline import asof_join
from tickertide.plans.forum import apply_page_load
from tickertide.plans.warehouse import Warehouse
from tickertide.session import materialize
from tickertide.sources.inputs import spread
from tickertide.streaming.hours import HOUR
from tickertide.streaming.inbox import Inbox
from tickertide.streaming.sinks import start_stateless_foreach_batch
from tickertide.streaming.stateful import MicroBatch, start_stateful_query
from tickertide.streaming.watermarks import DEFAULT_LATENESS, format_duration

MAX_RANK_AGE = timedelta(hours=6)


def start_forum_comments(
    warehouse: Warehouse, pages: Inbox, every: timedelta | None = None
) -> StreamingQuery:
    """Keep ``market_comments`` up to date. The table is the only state, so pages may arrive out of order."""

    def write_batch(batch: DataFrame) -> None:
        apply_page_load(warehouse, spread(batch))

    return start_stateless_foreach_batch(
        pages.stream(), warehouse, "forum_comments", every, write_batch
    )


def _aggregate_window_state(windowed: DataFrame) -> DataFrame:
    """For each window and stock, keep the last hour's distinct titles and ranks, plus the latest earlier rank."""
    reading = F.when(
        F.col("rk").isNotNull(),
        F.struct(F.col("ingest_ts").alias("rank_ts"), "row_id", "rk"),
    )
    aggs = (
        F.max(F.isnotnull("title")).alias("titled"),
        F.max(reading).alias("reading"),
        F.max("day").alias("day"),
    )
    return (
        windowed.groupBy("window", "code", "instant", "title_id")
        .agg(*aggs)
        .drop("window")
    )


def _match_crawls_to_ranks(window_state: DataFrame, shelf_life: timedelta) -> DataFrame:
    titles = window_state.filter(F.col("title_id").isNotNull()).withColumnRenamed(
        "instant", "ingest_ts"
    )
    crawls = titles.groupBy(capture_day(), "code", F.col("ingest_ts").alias("crawl_ts"))
    counts = crawls.agg(F.count_if("titled").alias("title_count"))
    ranks = window_state.filter(F.col("reading").isNotNull()).select(
        "code", "reading.*"
    )
    matched = asof_join(
        counts,
        ranks,
        "code",
        F.col("crawl_ts"),
        ["rank_ts", "row_id", "rk"],
        shelf_life,
        "last",
    )
    return matched.select("*", "last.rank_ts", F.col("last.rk").alias("rank"))


def start_ranked_crawls(
    warehouse: Warehouse,
    titles: Inbox,
    history: Inbox,
    lateness: timedelta = DEFAULT_LATENESS,
    every: timedelta | None = None,
    shelf_life: timedelta = MAX_RANK_AGE,
) -> StreamingQuery:
    """Write each crawl to ``ranked_crawls`` with its stock's latest rank, if no older than ``shelf_life``.

    A crawl is emitted once both streams' watermarks pass the end of its hour, and corrected if either receives late
    data for it. A stream-stream join would match it to every rank in range, which is quadratic for high-volume stocks.
    Instead, each hour has a sliding window in Spark state that looks back by ``shelf_life`` and keeps only one rank
    from before that hour. A rank is therefore evicted when the last hour it can affect closes.
    """
    table = warehouse["ranked_crawls"]
    keys = ["code", "crawl_ts"]
    window = F.window(
        "event_time",
        format_duration(HOUR * (1 + math.ceil(shelf_life / HOUR))),
        format_duration(HOUR),
    )

    def assign_windows(df: DataFrame) -> DataFrame:
        in_last_hour = F.col("ingest_ts") >= from_event_time("window.end") - HOUR
        windowed = df.select(window, *df.drop("event_time").columns)
        filtered = windowed.filter(in_last_hour | F.col("title_id").isNull())
        return filtered.withColumn("instant", F.when(in_last_hour, F.col("ingest_ts")))

    def write_batch(batch: MicroBatch) -> None:
        batch.publish(table, _match_crawls_to_ranks(batch.results, shelf_life), keys)
        if (reopened := batch.reopened(assign_windows, "code")) is not None:
            table.replace_groups(
                materialize(
                    _match_crawls_to_ranks(
                        materialize(_aggregate_window_state(reopened)), shelf_life
                    )
                ),
                keys,
            )

    def aggregate(df: DataFrame) -> DataFrame:
        return _aggregate_window_state(assign_windows(df))

    return start_stateful_query(
        warehouse,
        "ranked_crawls",
        [titles, history],
        aggregate,
        write_batch,
        ["code", "title_id"],
        lateness,
        every,
    )
