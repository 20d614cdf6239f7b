"""Jobs that maintain the news hits and their daily summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.days import ALL_DAYS, DayRange
from tickertide.operators import news
from tickertide.operators.keywords import backdate_latest_version
from tickertide.plans.warehouse import Warehouse
from tickertide.session import cached, materialize, run_concurrently
from tickertide.sources.tables import Partitions, get_partition_values


def monitor_news(
    warehouse: Warehouse, polls: DataFrame, keyword_files: DataFrame
) -> None:
    """Write the hits from complete days of polls to ``news_hits``, overwriting those days, and quarantine bad polls."""
    with cached(news.sift_news_polls(polls)) as parsed:
        is_failed = F.col("reason").isNotNull()
        hits = news.find_story_hits(parsed.filter(~is_failed), keyword_files)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse["news_hits"].replace(hits, covering=polls),
            lambda: warehouse["rejected_news"].insert_new(
                parsed.filter(is_failed), ["poll_id"], partitions=polls
            ),
        )


def store_keyword_summary(
    warehouse: Warehouse, hits: DataFrame, covering: Partitions = ()
) -> None:
    """Aggregate complete days of hits into ``keyword_summary``, overwriting those days and any in ``covering``."""
    warehouse["keyword_summary"].replace(
        news.rank_keywords(news.keyword_summary(hits)), covering
    )


def summarise_keywords(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> None:
    """Recompute the keyword summary for the given days from ``news_hits``."""
    hits_table = warehouse["news_hits"]
    store_keyword_summary(
        warehouse, hits_table.read(days), covering=hits_table.written_days(days)
    )


def store_story_hits(
    warehouse: Warehouse,
    stories: DataFrame,
    keyword_files: DataFrame,
    days: Partitions = (),
) -> None:
    """Tag complete days of stories; overwrite ``item_hits`` and the summary for ``days`` and any day with hits."""
    with cached(news.find_story_hits(stories, keyword_files)) as hits:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse["item_hits"].replace(hits, covering=days),
            lambda: store_keyword_summary(warehouse, hits, covering=days),
        )


def apply_news_load(
    warehouse: Warehouse, load_name: str, items: DataFrame, keyword_files: DataFrame
) -> None:
    """Merge a load of new or late-arriving news items and recompute ``item_hits`` and the summary for affected days.

    A late item can supersede a story's first version, whether or not it matched a keyword, so all stories are kept
    in ``news_stories``. A load whose name is already in the ledger is skipped.
    """

    def merge_load() -> dict:
        days = get_partition_values(items)
        stories_table = warehouse["news_stories"]
        stories_table.rewrite(
            days, lambda stored: news.dedup_news(items.unionByName(stored.drop("day")))
        )
        store_story_hits(
            warehouse, stories_table.read_partitions(days), keyword_files, days
        )
        return {"days": len(days)}

    warehouse.run_once("news_loads", load_name, merge_load)


def retag_hits(
    warehouse: Warehouse, stories: DataFrame, keyword_files: DataFrame
) -> DataFrame:
    """Apply the latest watch list to all stories, merge the changes into ``item_hits``, and return them.

    Only days with changes are rewritten. Summaries are written first: until the hits are updated, a retry after
    an interrupted run detects the same days again.
    """
    table = warehouse["item_hits"]
    table.recover()
    changes = materialize(
        news.compute_retag_changes(
            stories, table.read(), backdate_latest_version(keyword_files)
        )
    )
    days = get_partition_values(changes)

    def apply_changes(stored: DataFrame) -> DataFrame:
        upserts = changes.filter(F.col("change") != "removed").select(table.columns)
        return stored.join(changes, "item_id", "left_anti").unionByName(upserts)

    store_keyword_summary(
        warehouse, apply_changes(table.read_partitions(days)), covering=days
    )
    table.rewrite(days, apply_changes)
    return changes.select(
        "item_id", "day", "old_target", F.col("target").alias("new_target"), "change"
    )
