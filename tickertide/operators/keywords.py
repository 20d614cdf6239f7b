"""Parse and match the watch list, a versioned text file with one keyword per line in descending priority."""

from datetime import datetime
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.arrays import or_empty
from tickertide.functions.text import strip
from tickertide.operators.matching import SHARD_CHARACTERS, Dictionary, with_matches


def _parse_keywords(body: Column) -> Column:
    lines = F.transform(F.split(body, r"[\r\n]"), lambda line: strip(line))
    return or_empty(F.array_distinct(F.array_remove(lines, "")))


def build_watch_list_versions(keyword_files: DataFrame) -> DataFrame:
    """Build the watch list's SCD Type 2 history: ``valid_from``, ``valid_to`` (null if current) and ``keywords``.

    If several versions share a timestamp, only the one with the highest ID is kept.
    """
    versions = keyword_files.groupBy("saved_ts").agg(
        F.max_by("body", "version_id").alias("body")
    )
    return versions.select(
        F.col("saved_ts").alias("valid_from"),
        F.lead("saved_ts").over(Window.orderBy("saved_ts")).alias("valid_to"),
        _parse_keywords(F.col("body")).alias("keywords"),
    )


def backdate_latest_version(keyword_files: DataFrame) -> DataFrame:
    """Return only the latest keyword file, backdated so that it applies to all history."""
    return keyword_files.agg(
        F.lit(0).cast("bigint").alias("version_id"),
        F.lit("0001-01-01").cast("timestamp_ntz").alias("saved_ts"),
        F.max_by("body", F.struct("saved_ts", "version_id")).alias("body"),
    )


def match_keywords(
    news: DataFrame, keyword_files: DataFrame, shard_characters: int = SHARD_CHARACTERS
) -> DataFrame:
    """Add ``matches``: the keywords active at ``ingest_ts`` that are substrings of ``digest``, in priority order."""
    parsed = keyword_files.select(
        "saved_ts", "version_id", _parse_keywords(F.col("body"))
    )
    versions = (
        parsed.coalesce(1)
        .sortWithinPartitions("saved_ts", "version_id")
        .drop("version_id")
        .toLocalIterator()
    )
    dictionaries = (
        Dictionary(keywords, valid_from, valid_to)
        for (valid_from, keywords), (valid_to, _) in pairwise(
            chain(versions, [(datetime.max, [])])
        )
        if valid_from < valid_to
    )
    return with_matches(
        news, F.col("digest"), F.col("ingest_ts"), dictionaries, shard_characters
    )


def tag_first_keyword(news: DataFrame, keyword_files: DataFrame) -> DataFrame:
    """Keep matching news and set ``target`` to the highest-priority keyword, regardless of its position in the text."""
    # Exploding the first match drops unmatched rows; a filter would be pushed down and scan every digest twice.
    first_match = F.explode(F.slice("matches", 1, 1))
    return match_keywords(news, keyword_files).select(
        *news.columns, first_match.alias("target")
    )
