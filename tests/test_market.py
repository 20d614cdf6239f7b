"""Tests for the ranking, forum and sentiment transformations and the jobs that maintain their tables."""

from datetime import timedelta
from itertools import permutations

import pytest

from tests.support import (
    at,
    chat_body,
    day,
    page_body,
    quote_body,
    rank_body,
    values,
    verdicts_body,
)
from tickertide.operators import forum, ranking
from tickertide.operators.replies import parse_analysis
from tickertide.plans import forum as forum_jobs
from tickertide.plans import ranking as ranking_jobs
from tickertide.plans.sentiment import apply_reply_load
from tickertide.research.factors import compute_decayed_factor


@pytest.fixture
def snapshots(frame):
    """Return a factory that builds snapshots from (capture time, codes) pairs, naming each stock after its code."""

    def build(*captures):
        listings = [
            (ts, snapshot_id, code)
            for snapshot_id, (ts, codes) in enumerate(captures)
            for code in codes
        ]
        rows = [
            (row_id, ts, snapshot_id, 1, code, f"股{code}", 0.0)
            for row_id, (ts, snapshot_id, code) in enumerate(listings)
        ]
        return ranking.history_as_snapshots(frame("rank_history", *rows))

    return build


def test_record_rankings_stores_valid_codes_and_quarantines_the_rest(warehouse, frame):
    body = rank_body("SZ002131", "BJ830799", "SH600519", "sz002131", "900901")
    polls = frame(
        "rank_polls", *[(1, at(1, "09:30:00.7"), 200, body)] * 2, (2, at(1), 403, body)
    )
    quotes = frame(
        "quote_replies",
        (1, at(1, "09:00"), "sz002131", 200, quote_body("旧名")),
        (2, at(1, "22:00"), "sz002131", 200, quote_body("新名")),
        (3, at(1, "23:00"), "sz002131", 200, quote_body("一二三四五六七八九十")),
        (4, at(2, "00:00"), "sh600519", 200, quote_body("次日")),
    )
    for _ in range(2):
        ranking_jobs.record_rankings(warehouse, polls, quotes)
    stored = warehouse["rank_snapshots"].read()
    assert values(stored, "pos", "code", "name") == [
        (1, "002131", "新名"),
        (3, "600519", "未知股票"),
        (5, "900901", "未知股票"),
    ]
    assert set(values(stored, "datetime", "heat")) == {(at(1, "09:30"), 0.0)}
    rejected = [
        (1, "BJ830799", "invalid_code"),
        (1, "sz002131", "invalid_code"),
        (2, None, "refused"),
    ]
    assert (
        values(warehouse["rejected_ranks"].read(), "poll_id", "sc", "reason")
        == rejected
    )


def test_clean_stock_codes_accepts_custom_prefixes(frame):
    items = ranking.parse_rank_feed(
        frame("rank_polls", (1, at(1), 200, rank_body("BJ830799")))
    )
    assert values(ranking.clean_stock_codes(items, ("SZ", "SH", "BJ")), "code") == [
        "830799"
    ]


def test_mining_targets_span_snapshots_except_in_latest_mode(snapshots):
    rankings = snapshots(
        (at(1, "09:00"), "abc"),
        (at(1, "10:00"), "adef"),
        (at(1, "23:29"), "gh"),
        (at(1, "23:30"), "i"),
    )
    assert values(ranking.select_mining_targets(rankings), "pos", "code") == list(
        enumerate("abcad", 1)
    )
    assert values(
        ranking.select_mining_targets(rankings, snapshot="latest"), "pos", "code"
    ) == [(1, "g"), (2, "h")]
    with pytest.raises(ValueError):
        ranking.select_mining_targets(rankings, snapshot="best")


def test_late_arriving_quote_splits_name_validity_period(warehouse, frame):
    def make_quotes(*rows):
        return frame(
            "quote_replies",
            *(
                (number, at(number), symbol, 200, quote_body(name))
                for number, symbol, name in rows
            ),
        )

    ranking_jobs.apply_quote_load(
        warehouse,
        make_quotes(
            (1, "sz1", "甲"), (2, "sz1", "甲"), (4, "sz1", "甲"), (5, "sz2", "丙")
        ),
    )
    for _ in range(2):
        ranking_jobs.apply_quote_load(
            warehouse, make_quotes((3, "sz1", "乙"), (4, "sz1", "甲"))
        )
    assert values(
        warehouse["stock_names"].read(),
        "symbol",
        "version",
        "name",
        "valid_from",
        "valid_to",
        "quotes",
    ) == [
        ("sz1", 1, "甲", at(1), at(3), 2),
        ("sz1", 2, "乙", at(3), at(4), 1),
        ("sz1", 3, "甲", at(4), None, 1),
        ("sz2", 1, "丙", at(5), None, 1),
    ]


def test_comment_ranks_preserve_gaps_from_filtered_links(frame):
    pages = frame(
        "forum_pages",
        (
            1,
            at(1),
            "sz000001",
            200,
            page_body("涨停了", "顶", "<b>加粗标题</b>", " 继续看空 "),
        ),
    )
    assert values(forum.page_comments(pages), "rank", "title") == [
        (1, "涨停了"),
        (4, "继续看空"),
    ]


def test_mine_forums_overwrites_per_stock_unless_crawl_is_empty(
    warehouse, frame, snapshots
):
    rankings = snapshots((at(1, "09:00"), ["000001", "600002", "600003"]))
    first_crawl = [
        (i, at(1, "20:00"), symbol, 200, page_body("第一条", "第二条"))
        for i, symbol in enumerate(["sz000001", "sh600002", "sh600003"])
    ]
    forum_jobs.mine_forums(
        warehouse, rankings, frame("forum_pages", *first_crawl), targets_per_day=2
    )
    assert warehouse["silent_targets"].read().isEmpty()

    second_crawl = [
        (3, at(1, "23:40"), "sz000001", 200, page_body("新标题")),
        (4, at(1, "23:40"), "sh600002", 200, b"\xff<div"),
    ]
    forum_jobs.mine_forums(
        warehouse, rankings, frame("forum_pages", *second_crawl), targets_per_day=2
    )
    expected = [("000001", "新标题"), ("600002", "第一条"), ("600002", "第二条")]
    assert values(warehouse["comments"].read(), "code", "title") == expected
    assert values(warehouse["silent_targets"].read(), "day", "code") == [
        (day(1), "600002")
    ]


def test_mine_forums_rerun_applies_corrected_stock_name(warehouse, frame, snapshots):
    rankings = snapshots((at(1, "09:00"), ["000001"]))
    pages = frame(
        "forum_pages", (1, at(1), "sz000001", 200, page_body("第一条", "第二条"))
    )
    forum_jobs.mine_forums(warehouse, rankings, pages)
    forum_jobs.mine_forums(
        warehouse, rankings.replace("股000001", "甲银行", "name"), pages
    )
    assert values(warehouse["comments"].read(), "name") == ["甲银行"] * 2


def test_comment_block_has_one_title_per_line(frame):
    titles = frame(
        "forum_titles",
        (2, at(1), "1", "甲", 1, "一\n二"),
        (1, at(1), "1", None, None, "三四五"),
    )
    assert values(
        forum.build_comment_blocks(forum.titles_as_comments(titles)), "block"
    ) == ["\n=== 甲 ===\n一 二\n三四五\n"]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_crawl_loads_are_order_independent(warehouse, frame, order):
    loads = [
        [
            (1, at(1, "09:00"), "1", "甲", 1, "旧一"),
            (2, at(1, "09:00"), "1", "甲", 2, "旧二"),
            (3, at(1), "2", "乙", 1, "别的"),
        ],
        [(4, at(1, "10:00"), "1", "甲", 1, "新一")],
        [
            (5, at(1, "11:00"), "1", "甲", None, None),
            (4, at(1, "10:00"), "1", "甲", 1, "新一"),
        ],
    ]
    for index in order:
        forum_jobs.apply_crawl_load(warehouse, frame("forum_titles", *loads[index]))
    assert values(warehouse["daily_comments"].read(), "title_id") == [3, 4]


def test_malformed_replies_get_error_status_without_raising(frame):
    contents = [
        '{"market_summary":{"a":1,"a":2}}',
        '{"news_summary":[1e999,' + "9" * 2000 + "]}",
        '{"stocks":' + "[" * 5000,
    ]
    bodies = [
        *map(chat_body, contents),
        '{"choices":[{"message":{"content":{"a":1,"a":2}}}]}',
        '{"choices":[7]}',
    ]
    replies = frame(
        "model_replies",
        *((i, at(1), day(1), 200, body) for i, body in enumerate(bodies)),
    )
    assert values(parse_analysis(replies), "status") == ["error"] * len(bodies)


def test_sentiment_upsert_overwrites_only_with_newer_reply(warehouse, frame):
    newer = (
        1,
        at(1, "08:00"),
        day(1),
        200,
        verdicts_body(("000001", "bearish"), ("000001", "bullish"), ("SZ1", "bullish")),
    )
    older = (
        2,
        at(1, "07:00"),
        day(1),
        200,
        verdicts_body(("000001", "bullish"), ("000002", "Bullish")),
    )
    failed = (3, at(1, "09:00"), day(1), 500, "busy")
    for load in ([newer], [older, failed], [newer, failed]):
        apply_reply_load(warehouse, frame("model_replies", *load))
    actual = values(warehouse["stock_sentiment"].read(), "code", "reply_id", "score")
    assert actual == [("000001", 1, -1), ("000002", 2, 0)]
    rejected = [(1, "SZ1", "invalid_code"), (3, None, "unparsable")]
    assert (
        values(warehouse["rejected_replies"].read(), "reply_id", "code", "reason")
        == rejected
    )


def test_decayed_factor_is_numerically_stable_over_thousands_of_half_lives(frame):
    offsets = [*range(400), 5000, 5001]
    scores = {offset: offset * 7 % 3 - 1 for offset in offsets}
    verdicts = frame(
        "report_day date, code string, score int",
        *((day(1) + timedelta(offset), "1", scores[offset]) for offset in offsets),
    )

    def compute_expected(as_of):
        weights = {
            offset: 0.5 ** ((as_of - offset) / 0.5)
            for offset in offsets
            if offset <= as_of
        }
        return sum(scores[offset] * weight for offset, weight in weights.items()) / sum(
            weights.values()
        )

    actual = [
        value
        for _, value in values(
            compute_decayed_factor(verdicts, half_life_days=0.5), "report_day", "factor"
        )
    ]
    assert actual == pytest.approx(
        [compute_expected(offset) for offset in offsets], abs=1e-10
    )
