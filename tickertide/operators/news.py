"""Transform raw flash news polls into stories, keyword hits and the daily summary.

A *story* is the first non-empty item received for a news ID on a given day. A *hit* is a story that matches a
watch list keyword.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.clock import capture_day, clock_text, format_day_label
from tickertide.functions.payloads import parse_json_records, is_http_ok
from tickertide.functions.text import concat_text, remove_all
from tickertide.operators.keywords import tag_first_keyword
from tickertide.operators.ordering import arrival_order, first_row_per_key
from tickertide.operators.polls import (
    poll_failure_reason,
    explode_poll_items,
    unpack_polls,
)

# The news feed's wire format: the JSON key of the item list and the item schema.
NEWS_LIST_KEY = "LivesList"
NEWS_ITEM_FIELDS = "id string, digest string, showtime string"

# The JSON is embedded in a script, from the first { to the last } of the first line containing both. Only LF ends a
# line. Anchoring to line starts keeps matching linear on a truncated body full of opening braces.
_EMBEDDED_JSON_PATTERN = r"(?dm)^[^{\n]*+(\{.*\})"


def unpack_news_polls(polls: DataFrame) -> DataFrame:
    """Parse news poll bodies into ``items``, keeping one row per poll."""
    embedded_json = F.regexp_extract("body", _EMBEDDED_JSON_PATTERN, 1)
    return unpack_polls(
        polls, parse_json_records(embedded_json, NEWS_LIST_KEY, NEWS_ITEM_FIELDS)
    )


def parse_news_feed(polls: DataFrame) -> DataFrame:
    """Parse well-formed polls into one row per item, without filtering. Duplicate polls produce duplicate rows."""
    return explode_poll_items(
        unpack_news_polls(polls.filter(is_http_ok()))
    ).withColumnRenamed("id", "news_id")


def drop_empty_news(news: DataFrame) -> DataFrame:
    """Drop items with a null or empty digest, so that deduplication cannot select them over later items.

    Whitespace-only digests are kept.
    """
    return news.filter(F.col("digest") != "")


def dedup_news(news: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate news by day and ID, keeping the first non-empty item. Null IDs are treated as equal.

    Partial aggregation reduces a pinned item that appears in every poll to one row per task before the shuffle.
    """
    non_empty_news = drop_empty_news(news).withColumn("day", capture_day())
    return first_row_per_key(
        non_empty_news, ["day", "news_id"], arrival_order(news), *extra_aggs
    )


def sift_news_polls(polls: DataFrame) -> DataFrame:
    """Return the deduplicated stories, plus one row with a ``reason`` for each failed or unparsable poll.

    Both come from a single aggregation, so a job that needs both parses each body once and stores only this result.
    """
    parsed_polls = unpack_news_polls(polls).select(
        "poll_id", "day", "ingest_ts", "http_status", poll_failure_reason(), "items"
    )
    exploded = parsed_polls.select(
        "*", F.posexplode_outer("items").alias("index", "item")
    )
    flattened = exploded.select("*", (F.col("index") + 1).alias("pos"), "item.*").drop(
        "items", "index", "item"
    )
    is_failed = F.col("reason").isNotNull()
    items_and_failures = flattened.filter(
        is_failed | (F.col("digest") != "")
    ).withColumnRenamed("id", "news_id")
    keyed = items_and_failures.withColumn(
        "failed_id", F.when(is_failed, F.col("poll_id"))
    )
    return first_row_per_key(
        keyed, ["day", "news_id", "failed_id"], arrival_order(keyed)
    ).drop("failed_id")


def project_news_hits(tagged_stories: DataFrame) -> DataFrame:
    """Project tagged stories to the stored hit schema, with single-line ``content`` and a string ``datetime``."""
    id_cols = [name for name in arrival_order(tagged_stories) if name != "ingest_ts"]
    display_time = F.coalesce("showtime", clock_text("ingest_ts"))
    return tagged_stories.select(
        *id_cols,
        "day",
        "ingest_ts",
        "news_id",
        concat_text(format_day_label("day"), " ", display_time).alias("datetime"),
        F.replace(remove_all("digest", "\r"), F.lit("\n"), F.lit(" ")).alias("content"),
        "target",
    )


def find_story_hits(stories: DataFrame, keyword_files: DataFrame) -> DataFrame:
    """Find keyword hits using the watch list version that was active when each story was ingested."""
    return project_news_hits(tag_first_keyword(stories, keyword_files))


def news_hits(news: DataFrame, keyword_files: DataFrame) -> DataFrame:
    """Deduplicate news, then find keyword hits. Keywords that appear only in a later edit of a story are ignored."""
    return find_story_hits(dedup_news(news), keyword_files)


def _frequency() -> Column:
    return F.count("*").alias("frequency")


def _latest_content(hits: DataFrame) -> Column:
    return F.max_by("content", F.struct("datetime", *arrival_order(hits))).alias(
        "latest_content"
    )


def keyword_frequency(hits: DataFrame) -> DataFrame:
    """Count hits per day and keyword."""
    return hits.groupBy("day", "target").agg(_frequency())


def latest_per_keyword(hits: DataFrame) -> DataFrame:
    """Return the latest content per day and keyword by ``datetime`` string order, breaking ties by latest arrival."""
    return hits.groupBy("day", "target").agg(_latest_content(hits))


def keyword_summary(hits: DataFrame) -> DataFrame:
    """Compute the frequency and latest content per day and keyword in a single aggregation."""
    return hits.groupBy("day", "target").agg(_frequency(), _latest_content(hits))


def rank_keywords(summary: DataFrame) -> DataFrame:
    """Rank each day's keywords by descending frequency as a 1-based ``place``, breaking ties by keyword."""
    frequency_window = Window.partitionBy("day").orderBy(F.desc("frequency"), "target")
    return summary.withColumn("place", F.row_number().over(frequency_window))


def compute_retag_changes(
    stories: DataFrame, stored_hits: DataFrame, keyword_files: DataFrame
) -> DataFrame:
    """Diff stored hits against those recomputed from ``keyword_files``, adding ``old_target`` and ``change``.

    ``change`` is ``added``, ``removed`` or ``moved``. For a removed hit, all hit columns except ``item_id`` and
    ``day`` are null.
    """
    old_hits = stored_hits.select("item_id", "day", F.col("target").alias("old_target"))
    old_target = F.col("old_target")
    target = F.col("target")
    change = (
        F.when(old_target.isNull(), "added")
        .when(target.isNull(), "removed")
        .otherwise("moved")
    )
    joined = find_story_hits(stories, keyword_files).join(
        old_hits, ["item_id", "day"], "full"
    )
    return joined.filter(~old_target.eqNullSafe(target)).withColumn("change", change)
