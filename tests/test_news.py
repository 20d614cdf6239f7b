"""Tests for the news monitor's matching rules and the jobs that maintain its tables."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, data_files, day, news_body, values
from tickertide.days import DayRange
from tickertide.operators import news
from tickertide.operators.keywords import match_keywords
from tickertide.plans import news as jobs
from tickertide.queries import common
from tickertide.sources.inputs import read_keywords


@pytest.fixture
def watching(frame):
    return lambda *keywords: frame(
        "keyword_files", (1, at(1, "00:00"), "\n".join(keywords))
    )


@pytest.fixture
def items(frame):
    """Return a factory that builds a news_items DataFrame from (item_id, ingest_ts, news_id, digest) tuples."""
    return lambda *rows: frame(
        "news_items",
        *(
            (item_id, ingest_ts, news_id, None, digest)
            for item_id, ingest_ts, news_id, digest in rows
        ),
    )


def summary(warehouse):
    return values(warehouse["keyword_summary"].read(), "day", "target", "frequency")


def test_first_listed_keyword_takes_precedence(items, watching):
    assert values(
        news.news_hits(
            items((1, at(1), "n", "美联储推高黄金")), watching("黄金", "美联储")
        ),
        "target",
    ) == ["黄金"]


def test_keywords_are_matched_before_line_breaks_are_removed(items, watching):
    hits_df = news.news_hits(
        items((1, at(1), "n", "a\nb"), (2, at(1, "09:05:01.5"), "m", "a\r\nb c")),
        watching("a b", "c"),
    )
    assert values(hits_df, "item_id", "datetime", "content", "target") == [
        (2, "2024_03_01 09:05:01", "a b c", "c")
    ]


def test_deduplicates_by_news_id_per_day_ignoring_empty_digests(items, watching):
    items_df = items(
        (1, at(1, "09:00"), "filled in", ""),
        (2, at(1, "10:00"), "filled in", "黄金"),
        (3, at(1, "09:00"), "edited", "白银"),
        (4, at(1, "10:00"), "edited", "黄金"),
        (5, at(1, "23:59"), "overnight", "黄金"),
        (6, at(2, "00:00"), "overnight", "黄金"),
    )
    assert values(news.news_hits(items_df, watching("黄金")), "item_id") == [2, 5, 6]


@pytest.mark.parametrize("limit", [1, 10_000], ids=["many shards", "one shard"])
def test_keyword_list_stays_effective_until_superseded(items, frame, limit):
    keywords_df = frame(
        "keyword_files",
        (1, at(1).replace(year=2020), "黄金"),
        (2, at(1).replace(year=2022), "白银"),
    )
    items_df = items(
        *(
            (year, at(20).replace(year=year), "n", "黄金白银")
            for year in (2019, 2021, 2030)
        )
    )
    matched_df = match_keywords(items_df, keywords_df, shard_characters=limit)
    assert values(matched_df, "item_id", "matches") == [
        (2019, []),
        (2021, ["黄金"]),
        (2030, ["白银"]),
    ]


@pytest.mark.parametrize("name", ["medium", "odd"])
def test_sharding_keyword_lists_does_not_change_matches(spark, datasets, name):
    stories_df = common.stories(spark, datasets[name])
    keywords_df = common.keyword_files(spark, datasets[name])
    sharded_df = match_keywords(
        stories_df,
        keywords_df,
        keywords_df.agg(F.sum(F.length("body"))).first()[0] // 8,
    )
    assert values(sharded_df, "item_id", "matches") == values(
        match_keywords(stories_df, keywords_df), "item_id", "matches"
    )


def test_uses_keyword_list_version_effective_at_ingest_time(items, frame):
    num_versions = 1001
    timestamps = [at(1) + timedelta(hours=version) for version in range(num_versions)]
    keywords_df = frame(
        "keyword_files",
        *((version, ts, f"<{version}>") for version, ts in enumerate(timestamps)),
    )
    items_df = items(
        *(
            (n, ts, str(n), f"<{n - 1}><{n}><{n + 1}>")
            for n, ts in enumerate(timestamps)
        )
    )
    assert values(news.news_hits(items_df, keywords_df), "item_id", "target") == [
        (n, f"<{n}>") for n in range(num_versions)
    ]


def test_matches_digest_containing_invalid_utf8(items, watching):
    malformed_df = items((1, at(1), "n", "黄金")).withColumn(
        "digest", F.concat("digest", F.lit(b"\xff").cast("string"))
    )
    assert values(news.news_hits(malformed_df, watching("黄金")), "target") == ["黄金"]


def test_reads_keywords_from_text_file_and_treats_missing_file_as_empty(
    spark, tmp_path, items
):
    (tmp_path / "watch.txt").write_text("\n 白银 \r\n黄金\n", encoding="utf-8")
    items_df = items((1, at(1), "n", "黄金和白银"))
    assert values(
        news.news_hits(items_df, read_keywords(spark, f"{tmp_path}/watch.txt")),
        "target",
    ) == ["白银"]
    assert news.news_hits(
        items_df, read_keywords(spark, f"{tmp_path}/missing.txt")
    ).isEmpty()


def test_parse_news_feed_does_not_split_on_unicode_line_separator(frame):
    digest = "上\N{LINE SEPARATOR}下"
    actual = values(
        news.parse_news_feed(
            frame("news_polls", (1, at(1), 200, news_body((7, digest))))
        ),
        "news_id",
        "digest",
    )
    assert actual == [("7", digest)]


def test_monitor_quarantines_invalid_polls_and_is_idempotent(
    warehouse, frame, watching
):
    valid_body = news_body(("n", "黄金"))
    polls_df = frame(
        "news_polls",
        *[(1, at(1), 200, valid_body)] * 2,
        (2, at(1), None, None),
        (3, at(1), 503, news_body(("m", "黄金"))),
        (4, at(1), 200, ""),
        *[(5, at(1), 200, valid_body[:-5])] * 2,
        (6, at(1), 200, news_body()),
    )
    for _ in range(2):
        jobs.monitor_news(warehouse, polls_df, watching("黄金"))
    assert values(warehouse["news_hits"].read(), "poll_id", "pos") == [(1, 1)]
    expected_reasons = [
        (2, "timeout"),
        (3, "refused"),
        (4, "empty_body"),
        (5, "unparsable"),
    ]
    assert (
        values(warehouse["rejected_news"].read(), "poll_id", "reason")
        == expected_reasons
    )


def test_single_day_rerun_removes_stale_hits(warehouse, frame, watching):
    first_poll, second_poll = (
        (day_num, at(day_num), 200, news_body(("n", "黄金"))) for day_num in (1, 2)
    )
    jobs.monitor_news(
        warehouse, frame("news_polls", first_poll, second_poll), watching("黄金")
    )
    jobs.summarise_keywords(warehouse)
    jobs.monitor_news(warehouse, frame("news_polls", second_poll), watching("白银"))
    jobs.summarise_keywords(warehouse, DayRange(day(2), day(2)))
    assert summary(warehouse) == [(day(1), "黄金", 1)]


def test_preserves_summaries_for_days_without_stored_hits(
    warehouse, frame, items, watching
):
    jobs.store_keyword_summary(
        warehouse, news.news_hits(items((1, at(1), "n", "黄金")), watching("黄金"))
    )
    jobs.monitor_news(
        warehouse,
        frame("news_polls", (1, at(2), 200, news_body(("n", "黄金")))),
        watching("黄金"),
    )
    jobs.summarise_keywords(warehouse)
    assert summary(warehouse) == [(day(1), "黄金", 1), (day(2), "黄金", 1)]


def test_late_arriving_items_update_only_affected_partitions(
    warehouse, items, watching
):
    keywords_df = watching("黄金", "白银")
    on_time_df = items(
        (1, at(1), "n", "黄金"),
        (2, at(2), "n", "黄金"),
        (3, at(3), "n", "铜"),
        (4, at(4), "n", "黄金"),
    )
    jobs.apply_news_load(warehouse, "first", on_time_df, keywords_df)
    unaffected_files = {
        path
        for path in data_files(warehouse["keyword_summary"])
        if "2024-03-04" in path
    }

    late_df = items(
        (5, at(1, "09:00"), "n", "铜"),
        (6, at(2, "09:00"), "n", "白银"),
        (7, at(3, "09:00"), "n", "黄金"),
    )
    jobs.apply_news_load(warehouse, "second", late_df, keywords_df)
    expected = [(day(2), "白银", 1), (day(3), "黄金", 1), (day(4), "黄金", 1)]
    assert summary(warehouse) == expected
    assert values(warehouse["item_hits"].read(), "item_id") == [4, 6, 7]

    jobs.apply_news_load(warehouse, "first", on_time_df, keywords_df)
    assert unaffected_files < data_files(warehouse["keyword_summary"])
    jobs.apply_news_load(warehouse, "first-again", on_time_df, keywords_df)
    assert summary(warehouse) == expected


def test_retag_hits_merges_changes_and_is_idempotent(warehouse, frame, items):
    keywords_df = frame(
        "keyword_files",
        (1, at(1, "00:00"), "黄金\n原油\n利率"),
        (2, at(20), "白银\n黄金\n利率"),
    )
    digests = ["黄金白银", "原油", "白银", "利率"]
    stories_df = news.dedup_news(
        items(*((i, at(i), "n", digest) for i, digest in enumerate(digests, 1)))
    )
    jobs.store_story_hits(warehouse, stories_df, keywords_df)
    unaffected_files = {
        path for path in data_files(warehouse["item_hits"]) if "2024-03-04" in path
    }

    changes = values(
        jobs.retag_hits(warehouse, stories_df, keywords_df), "item_id", "change"
    )
    assert changes == [(1, "moved"), (2, "removed"), (3, "added")]
    assert jobs.retag_hits(warehouse, stories_df, keywords_df).isEmpty()
    assert values(warehouse["item_hits"].read(), "item_id", "target") == [
        (1, "白银"),
        (3, "白银"),
        (4, "利率"),
    ]
    assert summary(warehouse) == [
        (day(1), "白银", 1),
        (day(3), "白银", 1),
        (day(4), "利率", 1),
    ]
    assert unaffected_files < data_files(warehouse["item_hits"])
