"""Streaming news jobs that handle out-of-order input. Keywords are reloaded per batch, so updates need no restart.

Spark state holds the first arrival of each news id per open day and evicts it when the day closes.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertide.days import DayRange
from tickertide.operators import news
from tickertide.operators.ordering import arrival_order, first_row_per_key
from tickertide.plans.news import store_keyword_summary
from tickertide.plans.warehouse import Warehouse
from tickertide.session import materialize
from tickertide.sources.inputs import read_keywords
from tickertide.sources.tables import Table, get_partition_values
from tickertide.streaming.hours import expand_to_day_start, expand_to_full_days
from tickertide.streaming.inbox import Inbox
from tickertide.streaming.stateful import MicroBatch, start_stateful_query
from tickertide.streaming.watermarks import DEFAULT_LATENESS


def _aggregate_first_arrivals(
    items: DataFrame, order_by: list[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate non-empty items by news id, using a daily window aggregation so that Spark can evict the state."""
    windowed = news.drop_empty_news(items).select(
        F.window("event_time", "1 day"), *items.drop("event_time").columns
    )
    return first_row_per_key(
        windowed, ["window", "news_id"], order_by, *extra_aggs
    ).drop("window")


def _deduplicate_stories(items: DataFrame) -> DataFrame:
    return _aggregate_first_arrivals(items, arrival_order(items))


def _get_new_stories(polls: DataFrame) -> DataFrame:
    """Return this batch's first arrivals in update mode. ``displaces`` flags rows that supersede an earlier batch's.

    In a stream, ``current_timestamp`` is constant within a batch and across its retries, so it serves as a batch id.
    """
    items = news.parse_news_feed(polls).withColumn("batch", F.current_timestamp())
    displaces = (F.min("batch") < F.max("batch")).alias("displaces")
    first_arrivals = _aggregate_first_arrivals(
        items, [*arrival_order(items), "batch"], displaces
    )
    return first_arrivals.filter(F.col("batch") == F.current_timestamp()).drop("batch")


def _get_late_stories(batch: MicroBatch) -> DataFrame:
    """Return first arrivals for closed days from the batch's late polls, ignoring redelivered polls.

    Only an earlier poll can contain an earlier occurrence of an item, so the rest of the day is not read.
    """
    polls = batch.reread(expand_to_day_start(batch.late_hours))
    late_ids = batch.overdue.select("poll_id")
    new_ids = late_ids.join(
        polls.select("poll_id").exceptAll(late_ids), "poll_id", "left_anti"
    )
    return (
        _deduplicate_stories(news.parse_news_feed(polls))
        .join(new_ids, "poll_id", "left_semi")
        .withColumn("displaces", F.lit(True))
    )


def _delete_hits(hits: Table, stories: DataFrame) -> None:
    """Delete hits matching the stories' day and news id, rewriting only the affected partitions."""
    story_keys = stories.select(F.struct("day", "news_id").alias("first"))
    same_story = [
        F.col("day") == F.col("first.day"),
        F.col("news_id").eqNullSafe(F.col("first.news_id")),
    ]
    hits.recover()
    if hits.folder.exists() and (days := get_partition_values(stories)):
        if affected_days := get_partition_values(
            hits.read_partitions(days).join(story_keys, same_story, "left_semi")
        ):
            hits.rewrite(
                affected_days,
                lambda existing: existing.join(story_keys, same_story, "left_anti"),
            )


def _store_hits(hits: Table, batch: MicroBatch, keyword_location: str) -> None:
    if not (batch.result_days or batch.late_days):
        return
    stories = (
        batch.results.unionByName(materialize(_get_late_stories(batch)))
        if batch.late_days
        else batch.results
    )
    _delete_hits(hits, stories if batch.repeated else stories.filter("displaces"))
    hits.append(
        news.find_story_hits(
            stories, read_keywords(hits.folder.spark, keyword_location)
        )
    )


def start_news_monitor(
    warehouse: Warehouse,
    polls: Inbox,
    keyword_location: str,
    lateness: timedelta = DEFAULT_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append keyword hits from incoming polls to ``news_hits``. A day's state expires ``lateness`` after it ends.

    If an earlier occurrence of a story arrives late, it replaces the retained one, whose hit is deleted.
    """

    def write_batch(batch: MicroBatch) -> None:
        _store_hits(warehouse["news_hits"], batch, keyword_location)

    return start_stateful_query(
        warehouse,
        "news_monitor",
        [polls],
        _get_new_stories,
        write_batch,
        ["poll_id"],
        lateness,
        every,
        output_mode="update",
    )


def start_poll_summary(
    warehouse: Warehouse,
    polls: Inbox,
    keyword_location: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Run the news monitor and write a day's ``keyword_summary`` once a later day's poll is read, even a failed one.

    A late poll triggers a recompute of its own day's summary only.
    """
    hits = warehouse["news_hits"]

    def write_batch(batch: MicroBatch) -> None:
        _store_hits(hits, batch, keyword_location)
        prev_day = batch.previous_watermark.date()
        open_day = batch.watermark.date()
        closed_days = (
            hits.written_days(DayRange(prev_day, open_day - timedelta(days=1)))
            if prev_day < open_day
            else []
        )
        if days := batch.late_days.union(closed_days):
            store_keyword_summary(warehouse, hits.read_partitions(days), covering=days)

    return start_stateful_query(
        warehouse,
        "poll_summary",
        [polls],
        _get_new_stories,
        write_batch,
        ["poll_id"],
        timedelta(0),
        every,
        output_mode="update",
    )


def start_keyword_summary(
    warehouse: Warehouse,
    items: Inbox,
    keyword_location: str,
    lateness: timedelta = DEFAULT_LATENESS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write each day's ``keyword_summary`` once, ``lateness`` after midnight, and recompute it only for late items.

    Stories are tagged when their day closes, each using the keyword list version in effect when it arrived.
    """

    def write_batch(batch: MicroBatch) -> None:
        stories = batch.results
        late_days = batch.late_days
        if late_days:
            recomputed = _deduplicate_stories(
                batch.reread(expand_to_full_days(batch.late_hours))
            )
            stories = stories.filter(~F.col("day").isin(list(late_days))).unionByName(
                recomputed
            )
        if batch.result_days or late_days:
            store_keyword_summary(
                warehouse,
                news.find_story_hits(
                    stories, read_keywords(warehouse.spark, keyword_location)
                ),
                late_days,
            )

    return start_stateful_query(
        warehouse,
        "keyword_summary",
        [items],
        _deduplicate_stories,
        write_batch,
        [],
        lateness,
        every,
    )
