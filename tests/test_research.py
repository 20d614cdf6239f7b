"""Edge-case tests for research outputs, using small inputs with hand-computed expected results."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    chat_body,
    day,
    quote_body,
    records,
    run_sql,
    values,
    verdicts_body,
    write_inputs,
)
from tickertide.days import DayRange
from tickertide.models.regimes import compute_daily_signals
from tickertide.operators.ranking import history_as_snapshots
from tickertide.operators.replies import parse_analysis
from tickertide.plans.research import write_factor_panel
from tickertide.plans.sentiment import update_verdict_timeline
from tickertide.queries import news_sql
from tickertide.queries.sentiment import factor_portfolio_returns
from tickertide.research import attention, factors, keywords, news, quality
from tickertide.research.flows import compute_capital_flows
from tickertide.research.grounding import match_focus_sources
from tickertide.research.themes import compute_theme_attention
from tickertide.sources.inputs import input_path

A, B, C = "000001", "000002", "000003"
SCORES_SCHEMA = "report_day date, code string, sentiment string, score int"
RETURNS_SCHEMA = "trade_day date, code string, day_return double"


@pytest.fixture
def snapshots(frame):
    """Return a factory that builds ranking snapshots from (timestamp, {code: rank}) pairs."""

    def build(*rankings):
        rows = [
            (ts, n, rank, code)
            for n, (ts, ranks) in enumerate(rankings)
            for code, rank in ranks.items()
        ]
        return history_as_snapshots(
            frame("rank_history", *((i, *row, "甲", 0.0) for i, row in enumerate(rows)))
        )

    return build


def test_burst_baseline_covers_exactly_previous_seven_days(frame):
    counts = [(day(1), "金", 100), (day(2), "金", 7), (day(9), "金", 8)]
    bursts = keywords.score_keyword_bursts(
        frame("day date, target string, frequency bigint", *counts)
    )
    first, _, last = values(bursts, "day", "baseline_mean", "baseline_sd", "z_score")
    assert first == (day(1), 0, 0, None)
    assert last[1:] == pytest.approx((1, math.sqrt(7), 7 / math.sqrt(7)))


def test_reverted_text_is_not_a_new_revision(frame):
    texts = ["甲", "乙", "甲", ""]
    items = [(n, at(n + 1), "edited", None, text) for n, text in enumerate(texts)] * 2
    items += [(8, at(1), "filled in", None, ""), (9, at(2), "filled in", None, "丙")]
    revisions = quality.find_news_revisions(frame("news_items", *items))
    assert values(revisions, "version", "digest", "last_seen", "sightings") == [
        (1, "甲", at(3), 2),
        (2, "乙", at(2), 1),
    ]


def test_showtime_over_an_hour_ahead_resolves_to_previous_day(frame):
    showtimes = ["23:59:00", "01:01:00", "01:01:01", "2024-03-02 00:00:30", "soon"]
    items = frame(
        "news_items",
        *(
            (n, at(2, "00:01"), str(n), showtime, "")
            for n, showtime in enumerate(showtimes)
        ),
    )
    stats = values(
        quality.summarize_capture_delays(items),
        "stories",
        "unparsed",
        "median_seconds",
        "max_seconds",
    )
    assert stats == [(5, 1, 30, 23 * 3600 - 1)]


def test_outage_exceeds_ten_poll_intervals_and_excludes_boundary_failures(frame):
    polls = [("23:50", 200), ("23:55", 200), ("23:55", 500), ("23:58", None)]
    rows = [
        (n, at(1, time_of_day), status, None)
        for n, (time_of_day, status) in enumerate(polls)
    ] * 2
    outages = quality.find_feed_outages(
        frame("news_polls", *rows, (9, at(2, "00:00:01"), 200, None)),
        frame("rank_polls"),
    )
    assert values(outages, "gap_start", "gap_seconds", "failed_polls") == [
        (at(1, "23:55"), 301, 1)
    ]


def test_rank_moves_compare_consecutive_snapshots_across_days(snapshots):
    moves = attention.compute_rank_moves(
        snapshots(
            (at(1), {"up": 5, "down": 1, "same": 3, "out": 4}),
            (at(4), {"up": 1, "down": 2, "same": 3, "out": None, "in": 9}),
        )
    )
    assert values(moves, "code", "move") == [
        ("down", "fell"),
        ("in", "entered"),
        ("out", "left"),
        ("up", "rose"),
    ]


def test_day_without_rankings_preserves_streaks_and_has_null_churn(snapshots, frame):
    history = snapshots(
        (at(1), {A: 1, B: 10}), (at(3), {A: 2, B: 11, C: 3}), (at(4), {A: 3, B: 9})
    )
    streaks = values(attention.find_hot_streaks(history), "code", "days", "ongoing")
    assert streaks == [(A, 3, True), (B, 1, False), (B, 1, True), (C, 1, False)]
    assert values(
        attention.flag_hot_entries(history).filter("entered"), "day", "code"
    ) == [(day(3), C), (day(4), B)]

    returns = frame(
        RETURNS_SCHEMA, *((day(day_num), A, 0.0) for day_num in (1, 2, 3, 4))
    )
    stories = frame("day date").selectExpr("day", "array() AS matches")
    signals = compute_daily_signals(stories, history, frame(SCORES_SCHEMA), returns)
    assert [churn for _, churn in values(signals, "day", "top_ten_churn")] == [
        None,
        None,
        0.5,
        0.5,
    ]


def test_sentiment_flip_run_length_counts_verdicts_not_days(frame):
    labels = [
        (1, "bullish"),
        (5, "bullish"),
        (6, "bearish"),
        (9, "neutral"),
        (10, "neutral"),
    ]
    flips = factors.find_sentiment_flips(
        frame(
            SCORES_SCHEMA, *((day(day_num), A, label, 0) for day_num, label in labels)
        )
    )
    actual = values(flips, "report_day", "previous_day", "run_length", "reversal")
    assert actual == [(day(6), day(5), 2, True), (day(9), day(6), 1, False)]


def test_ic_uses_trading_day_horizons_and_is_null_for_constant_returns(frame):
    scores = frame(
        SCORES_SCHEMA,
        *(
            (day(n), code, "", score)
            for n in (1, 2)
            for code, score in zip((A, B, C), (1, 0, -1))
        ),
    )
    returns_by_day = {1: (0.25, 0.25, 0.25), 4: (0.5, -0.25, -0.25)}
    returns = frame(
        RETURNS_SCHEMA,
        *(
            (day(n), code, value)
            for n in returns_by_day
            for code, value in zip((A, B, C), returns_by_day[n])
        ),
    )
    actual = values(
        factors.compute_information_coefficients(scores, returns),
        "report_day",
        "horizon",
        "ic",
        "spread",
    )
    assert actual == [
        (day(1), 0, None, 0),
        (day(1), 1, pytest.approx(math.sqrt(3) / 2), 0.75),
    ]


def test_code_is_repaired_only_when_name_is_unambiguous(frame):
    blocks = frame(
        "day date, code string, name string",
        (day(1), A, "甲"),
        (day(1), B, "同"),
        (day(1), C, "同"),
    )
    cases = [(2, A, "甲"), (2, B, "甲"), (2, "9", "同"), (2, B, "乙"), (3, A, "甲")]
    rows = (
        (pos, day(day_num), code, name)
        for pos, (day_num, code, name) in enumerate(cases)
    )
    verdicts = frame("pos int, report_day date, code string, name string", *rows)
    actual = values(
        quality.check_verdict_codes(verdicts, blocks), "pos", "outcome", "checked_code"
    )
    outcomes = [row[1:] for row in actual]
    assert outcomes == [
        ("confirmed", A),
        ("repaired", A),
        ("unknown", None),
        ("code_only", B),
        ("unknown", None),
    ]


def test_prompt_length_limits_are_inclusive(frame):
    stock = {
        "name": "甲",
        "code": A,
        "sentiment": "bullish",
        "tag": "乐观",
        "reason": "🚀" * 50,
    }
    analysis = {
        "news_summary": ["字" * length for length in (49, 50, 100, 101, 75)],
        "market_summary": "字" * 100,
        "stocks": [
            stock,
            stock | {"sentiment": "Bullish", "tag": None, "reason": "字" * 51},
        ],
    }
    replies = frame(
        "model_replies",
        *[(1, at(2), day(2), 200, chat_body(analysis))] * 2,
        (2, at(2), day(2), 200, "?"),
    )
    (counts,) = records(
        quality.count_reply_rule_violations(parse_analysis(replies)).drop("report_day")
    )
    single_violations = dict.fromkeys(
        ["errors", "bad_sentiments", "bad_tags", "long_reasons", "incomplete"], 1
    )
    assert +Counter(counts) == {
        "replies": 2,
        "wrong_focus_length": 2,
        "verdicts": 2,
        **single_violations,
    }


def test_agreement_is_fleiss_kappa_over_stocks_with_multiple_verdicts(frame):
    ratings = [
        (1, A, "bullish"),
        (2, A, "bullish"),
        (2, A, "neutral"),
        (1, B, "bullish"),
        (2, B, "bearish"),
        (1, C, ""),
    ]
    schema = "report_day date, pos int, reply_id bigint, code string, sentiment string"
    agreement = quality.compute_verdict_agreement(
        frame(schema, *((day(1), n, *rating) for n, rating in enumerate(ratings)))
    )
    assert values(agreement, "stocks", "verdicts", "agreement", "kappa") == [
        (2, 4, 0.5, pytest.approx(-1 / 3))
    ]


def test_portfolios_ignore_replies_ingested_at_or_after_market_open(spark, tmp_path):
    quotes = [
        (1, at(1, "15:00"), f"sz{A}", 200, quote_body("甲", "8", "10")),
        (2, at(1, "15:00"), f"sz{B}", 200, quote_body("乙", "8", "6")),
    ]
    replies = [
        (
            1,
            at(1, "09:29:59"),
            day(1),
            200,
            verdicts_body((A, "bearish"), (B, "bullish")),
        ),
        (2, at(1, "09:30"), day(1), 200, verdicts_body((A, "bullish"), (B, "bearish"))),
    ]
    portfolios = factor_portfolio_returns(
        spark, write_inputs(tmp_path, quote_replies=quotes, model_replies=replies)
    )
    assert values(portfolios, "portfolio", "mean_excess") == [(2, 0.25), (4, -0.25)]


def test_late_replies_split_and_remove_timeline_intervals(warehouse, frame):
    def update_and_read_timeline(*replies):
        body = verdicts_body((A, "bullish"))
        rows = (
            (reply_id, ts, day(report_day), 200, body)
            for reply_id, ts, report_day in replies
        )
        update_verdict_timeline(warehouse, frame("model_replies", *rows))
        return values(
            warehouse["verdict_timeline"].read(),
            "known_from",
            "known_until",
            "reply_id",
        )

    assert update_and_read_timeline((1, at(1), 1), (2, at(4), 1)) == [
        (at(1), at(4), 1),
        (at(4), None, 2),
    ]
    corrected = [(at(1), at(2), 1), (at(2), at(3), 3), (at(3), None, 4)]
    assert (
        update_and_read_timeline((3, at(2), 1), (4, at(3), 2), (5, at(3), 1))
        == corrected
    )


def test_incremental_panel_run_does_not_need_historical_inputs(warehouse, tmp_path):
    def make_quote(day_num):
        return (
            day_num,
            at(day_num),
            f"sz{A}",
            200,
            quote_body("甲", "8", "10", day(day_num)),
        )

    old_inputs = {
        "forum_titles": [(1, at(1), A, "甲", 1, "旧帖")],
        "rank_history": [(1, at(1), 1, 1, A, "旧名", 0.0)],
    }
    write_factor_panel(
        warehouse,
        write_inputs(tmp_path / "then", quote_replies=[make_quote(15)], **old_inputs),
    )
    titles = [(2, at(19), A, "甲", 1, "旧帖"), (3, at(19), A, "甲", 2, "新帖")]
    items = [(1, at(19), "n", None, "旧名上涨")]
    recent_dir = write_inputs(
        tmp_path / "now",
        forum_titles=titles,
        news_items=items,
        quote_replies=[make_quote(20)],
    )
    write_factor_panel(warehouse, recent_dir, DayRange(day(20), day(20)))
    panel = warehouse["factor_panel"].read(DayRange(day(20), day(20)))
    assert values(panel, "titles", "fresh_titles", "mentions", "day_return") == [
        (2, 1, 1, 0.25)
    ]


def test_panel_includes_data_arriving_ten_days_late_without_rereading_old_files(
    warehouse, frame, tmp_path
):
    def append_inputs(**tables):
        for name, rows in tables.items():
            frame(name, *rows).coalesce(1).write.mode("append").parquet(
                input_path(tmp_path, name)
            )

    def make_quote(quote_id, ts, price):
        return quote_id, ts, f"sz{A}", 200, quote_body("甲", "8", price, day(9))

    append_inputs(
        forum_titles=[(5, at(8), A, "甲", 1, "旧帖"), (6, at(8), A, "甲", 2, "新帖")],
        rank_history=[(5, at(8), 1, 1, A, "甲", 0.0)],
        quote_replies=[make_quote(5, at(9), "9"), (6, at(20), f"sz{A}", None, None)],
        news_items=[(1, at(8), "n", None, "旧名上涨")],
        model_replies=[],
    )
    write_factor_panel(warehouse, tmp_path)
    append_inputs(
        forum_titles=[(1, at(2), A, "甲", 1, "旧帖")],
        rank_history=[(1, at(2), 1, 1, A, "旧名", 0.0)],
        quote_replies=[make_quote(1, at(10), "10")],
    )

    def raise_with_title_ids(unprocessed_df):
        raise LookupError(values(unprocessed_df, "title_id"))

    with pytest.raises(LookupError, match=r"^\[1\]$"):
        warehouse.catch_up(
            "title_debuts", tmp_path, "forum_titles", raise_with_title_ids
        )
    one_day = DayRange(day(9), day(9))
    write_factor_panel(warehouse, tmp_path, one_day)
    panel = warehouse["factor_panel"].read(one_day)
    assert values(panel, "titles", "fresh_titles", "mentions", "day_return") == [
        (2, 1, 1, 0.25)
    ]
    assert values(warehouse["title_debuts"].read(), "day", "title") == [
        (day(2), "旧帖"),
        (day(8), "新帖"),
    ]


def test_theme_retains_stocks_for_basket_window_and_joins_next_day_verdicts(frame):
    gold_hits = [(day_num, day(day_num), "黄金") for day_num in (1, 2, 3)]
    hits = frame(
        "item_id bigint, day date, target string", *gold_hits, (9, day(2), "原油")
    )
    mentions = frame(
        "item_id bigint, day date, code string",
        (1, day(1), A),
        (2, day(2), B),
        (8, day(2), C),
    )
    presence = frame(
        "day date, code string, presence double",
        (day(2), A, 0.5),
        (day(2), B, 0.25),
        (day(2), C, 1.0),
    )
    scores = frame(
        SCORES_SCHEMA,
        (day(3), A, "bullish", 1),
        (day(3), B, "neutral", 0),
        (day(2), A, "bearish", -1),
    )
    actual = compute_theme_attention(hits, mentions, presence, scores, basket_days=2)
    assert values(
        actual,
        "day",
        "target",
        "hits",
        "codes",
        "ranked",
        "attention",
        "judged",
        "net_sentiment",
    ) == [
        (day(1), "黄金", 1, [A], 0, 0.0, 1, -1.0),
        (day(2), "原油", 1, [], 0, 0.0, 0, None),
        (day(2), "黄金", 1, [A, B], 2, 0.75, 2, 0.5),
        (day(3), "黄金", 1, [B], 0, 0.0, 0, None),
    ]


def test_market_state_uses_prior_days_and_treats_flat_as_down(frame):
    market = {1: 0.25, 4: -0.25, 5: 0.5, 6: 0.0, 7: -0.5}
    excess = {1: 0.5, 4: 0.5, 5: 0.125, 6: 0.25, 7: 0.375}
    returns = [
        (day(n), code, market[n] + sign * excess[n])
        for n in market
        for code, sign in ((A, 1), (B, -1))
    ]
    scores = [
        *((day(n), A, "bullish", 1) for n in range(1, 9)),
        (day(7), B, "bearish", -1),
        (day(7), C, "neutral", 0),
    ]
    actual = factors.compute_returns_by_market_state(
        frame(SCORES_SCHEMA, *scores), frame(RETURNS_SCHEMA, *returns), state_days=2
    )
    assert values(
        actual, "state", "sentiment", "observations", "mean_excess", "sd_excess"
    ) == [
        ("down", "bullish", 1, 0.125, None),
        ("up", "bearish", 1, -0.375, None),
        ("up", "bullish", 2, 0.3125, pytest.approx(0.125 / math.sqrt(2))),
    ]


def test_capital_flow_uses_last_reading_and_streak_spans_missing_days(frame):
    readings = [
        (1, A, 9.0),
        (1, A, 3.0),
        (1, A, 0.0),
        (1, B, -1.0),
        (2, A, math.nan),
        (3, A, 2.0),
        (4, A, -5.0),
    ]
    rows = [
        (row_id, at(day_num), 1, 1, code, "甲", heat)
        for row_id, (day_num, code, heat) in enumerate(readings)
    ]
    scores = frame(
        SCORES_SCHEMA,
        (day(2), A, "bearish", -1),
        (day(2), B, "bearish", -1),
        (day(4), A, "neutral", 0),
    )
    actual = compute_capital_flows(
        history_as_snapshots(frame("rank_history", *rows * 2)), scores
    )
    assert values(actual, *actual.columns) == [
        (day(1), A, 2, 3.0, 0.75, 1, -1, True),
        (day(1), B, 1, -1.0, -0.25, 1, -1, False),
        (day(3), A, 1, 2.0, 1.0, 2, 0, None),
        (day(4), A, 1, -5.0, -1.0, 1, None, None),
    ]


def test_focus_text_matches_most_similar_source_with_latest_as_tiebreaker(frame):
    texts = [(1, "黄金大涨停 1.5 与 1.50，9. 9"), (1, "7"), (2, "黄金 7")]
    rows = [
        (1, pos, day(day_num), text) for pos, (day_num, text) in enumerate(texts, 1)
    ]
    sources = [
        (day(1), n, 10 * n, "黄金", text)
        for n, text in enumerate(["黄金大 1.50", "金大涨 11.5", "黄金 7"], 1)
    ]
    actual = match_focus_sources(
        frame("reply_id bigint, pos int, report_day date, focus_text string", *rows),
        frame(
            "report_day date, place int, item_id bigint, target string, content string",
            *sources,
        ),
    )
    expected = [(1, 20, 0.5, ["1.5", "9"]), (2, None, 0.0, []), (3, None, 0.0, ["7"])]
    assert values(actual, "pos", "item_id", "support", "unsourced_figures") == expected


@pytest.mark.parametrize("dataset", ["medium", "odd"])
@pytest.mark.parametrize("query", ["sentiment_premium_job"])
def test_premiums_match_daily_least_squares_fit(result, datasets, query, dataset):
    assert result or dataset == "odd"
    assert_same_rows(result, brute_force.factor_premiums(datasets[dataset]))


def modularity(weights, community_by_node):
    total_weight = sum(weights.values())
    internal_weight = 0
    strengths = Counter()
    for (a, b), weight in weights.items():
        internal_weight += weight * (community_by_node[a] == community_by_node[b])
        strengths[community_by_node[a]] += weight
        strengths[community_by_node[b]] += weight
    return internal_weight / total_weight - sum(
        (strength / 2 / total_weight) ** 2 for strength in strengths.values()
    )


def test_detects_synthetic_sectors_regardless_of_row_order(frame):
    rng = random.Random(1)
    sectors = [
        [f"{sector}{member:02}" for member in range(5 + 4 * sector)]
        for sector in range(6)
    ]
    stories = [
        {*rng.sample(rng.choice(sectors), 3), *rng.sample(sum(sectors, []), n % 2)}
        for n in range(900)
    ]
    mentions = [
        (item_id, code)
        for item_id, codes in enumerate([*stories, {"alone"}])
        for code in codes
    ]
    actual = records(
        news.detect_sector_groups(frame("item_id bigint, code string", *mentions))
    )
    assert {row["code"]: row["sector"] for row in actual} == {
        code: sector[0] for sector in sectors for code in sector
    }
    reordered = frame("item_id bigint, code string", *mentions[::-1] * 2).repartition(5)
    assert_same_rows(records(news.detect_sector_groups(reordered)), actual)


@pytest.mark.parametrize("dataset", ["medium", "odd"])
@pytest.mark.parametrize("query", ["stock_sector_groups"])
def test_sector_modularity_is_correct_and_locally_optimal(
    result, datasets, query, dataset
):
    mentions_sql = f"SELECT list(code) AS codes FROM ({news_sql.NEWS_STOCK_MENTIONS}) GROUP BY item_id"
    stories = run_sql(datasets[dataset], mentions_sql)
    weights = Counter(
        pair for story in stories for pair in combinations(sorted(story["codes"]), 2)
    )
    sector_by_code = {row["code"]: row["sector"] for row in result}
    base_modularity = modularity(weights, sector_by_code)
    sizes = Counter(sector_by_code.values())
    assert sector_by_code.keys() == {code for pair in weights for code in pair}
    assert all(row["modularity"] == pytest.approx(base_modularity) for row in result)
    assert all(row["sector_size"] == sizes[row["sector"]] for row in result)
    for code in list(sector_by_code)[:20]:
        assert (
            max(
                modularity(weights, sector_by_code | {code: sector}) for sector in sizes
            )
            <= base_modularity + 1e-12
        )
    for target, source in combinations(sizes, 2):
        merged = {
            code: target if sector == source else sector
            for code, sector in sector_by_code.items()
        }
        assert modularity(weights, merged) <= base_modularity + 1e-12
