"""Jobs that maintain the tables of comments mined from stock forums."""

from pyspark.sql import DataFrame

from tickertide.operators import forum, ranking
from tickertide.plans.warehouse import Warehouse
from tickertide.session import materialized, run_concurrently


def mine_forums(
    warehouse: Warehouse,
    snapshots: DataFrame,
    pages: DataFrame,
    targets_per_day: int = ranking.TARGETS_PER_DAY,
) -> None:
    """Write the post titles of each day's top-ranked stocks to ``comments``.

    A target's titles replace its existing rows for that day. A target without titles keeps its existing rows and
    is recorded in ``silent_targets``.
    """
    with (
        materialized(
            forum.dedup_targets(
                ranking.select_mining_targets(snapshots, targets_per_day)
            )
        ) as targets,
        materialized(forum.mine_target_comments(targets, pages)) as comments,
    ):
        unmatched_targets = targets.join(comments, ["day", "code"], "left_anti")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse["comments"].replace_groups(comments, ["day", "code"]),
            lambda: warehouse["silent_targets"].replace(
                unmatched_targets, covering=targets
            ),
        )


def mine_whole_market(warehouse: Warehouse, pages: DataFrame) -> None:
    """Write the post titles from complete days of pages to ``market_comments``, overwriting those partitions."""
    warehouse["market_comments"].replace(forum.page_comments(pages), covering=pages)


def apply_page_load(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert pages into ``market_comments``; only a newer page with titles replaces a stock's rows for a day."""
    warehouse["market_comments"].upsert(
        forum.extract_page_titles(pages), forum.latest_pages, partitions=pages
    )


def apply_crawl_load(warehouse: Warehouse, forum_titles: DataFrame) -> None:
    """Upsert crawled titles into ``daily_comments``, keeping the latest non-empty crawl per stock and day.

    Loads may arrive out of order or more than once, and a crawl may span several loads.
    """
    comments = forum.titles_as_comments(forum_titles)
    warehouse["daily_comments"].upsert(
        comments, forum.latest_crawls, partitions=forum_titles
    )
