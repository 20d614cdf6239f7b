"""Tests for the ML models: held-out quality on the sample tables and recovery of known patterns in synthetic data."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, day, records, run_sql, values
from tickertide.models import forecast, regimes, suggestions, titles, topics
from tickertide.models.phrases import discover_phrases
from tickertide.models.store import load_model
from tickertide.operators.forum import titles_as_comments
from tickertide.operators.news import dedup_news
from tickertide.operators.ranking import history_as_snapshots
from tickertide.queries import forum_sql, news_sql, ranking_sql, sentiment_sql
from tickertide.queries import models as model_queries
from tickertide.session import run_concurrently

THEMES = {
    ("黄金", "白银", "铂金"): ("金库提货排队", "矿山品位下降", "首饰商家备货"),
    ("大豆", "玉米", "小麦"): ("产区降雨偏少", "播种进度加快", "压榨工厂开机"),
    ("芯片", "晶圆", "光刻"): ("制程良率改善", "封测排期紧张", "机房扩建提速"),
}


@pytest.fixture(scope="module", autouse=True)
def observed_session(spark):
    """Run an Observation, which makes the session, and any model that references it, non-serialisable."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def make_themed_news(frame):
    """Build ten days of synthetic news on three themes, with random noise and an agriculture spike on the last day."""
    rng = random.Random(1)
    schedule = [
        (number, theme)
        for number in range(1, 11)
        for theme in THEMES
        for _ in range(12)
    ]
    schedule += [(10, ("大豆", "玉米", "小麦"))] * 30

    def make_noise():
        return "".join(chr(rng.randrange(0x5000, 0x9000)) for _ in range(3))

    def make_digest(theme):
        return f"{make_noise()}{rng.choice(theme)}{make_noise()}，{'，'.join(rng.sample(THEMES[theme], 2))}。"

    edge_cases = [(-1, at(1), "blank", None, " "), (-2, at(1), "digits", None, "12.5%")]
    return dedup_news(
        frame(
            "news_items",
            *edge_cases,
            *(
                (i, at(n), str(i), None, make_digest(t))
                for i, (n, t) in enumerate(schedule)
            ),
        )
    )


def held_out_days(rows, column):
    days = sorted({row[column] for row in rows})
    return set(days[-math.ceil(len(days) / 5) :])


@pytest.mark.parametrize("dataset", ["medium", "odd"])
@pytest.mark.parametrize("query", ["title_sentiment_model"])
def test_title_model_coverage_and_held_out_accuracy(result, datasets, query, dataset):
    valid_sql = "SELECT * FROM labeled_titles WHERE title IS NOT NULL AND sentiment IN ('bullish', 'bearish', 'neutral')"
    assert sorted(row["label_id"] for row in result) == sorted(
        row["label_id"] for row in run_sql(datasets[dataset], valid_sql)
    )
    assert all(
        row["held_out"] == (row["label_id"] % 5 == 0)
        and 1 / 3 <= row["confidence"] <= 1
        for row in result
    )
    if dataset == "medium":
        assert (
            np.mean(
                [
                    row["predicted"] == row["sentiment"]
                    for row in result
                    if row["held_out"]
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize("dataset", ["medium", "odd"])
@pytest.mark.parametrize("query", ["forum_mood_scores"])
def test_mood_scores_cover_all_titles_and_correlate_with_verdicts(
    result, datasets, query, dataset
):
    expected_counts = run_sql(
        datasets[dataset],
        f"SELECT day, code, titles FROM ({forum_sql.FORUM_FRESH_TITLES}) WHERE titles > 0",
    )
    actual_counts = [
        (row["day"], row["code"], row["bullish"] + row["bearish"] + row["neutral"])
        for row in result
    ]
    assert sorted(actual_counts) == sorted(
        tuple(row.values()) for row in expected_counts
    )
    if dataset == "medium":
        moods = {
            (row["day"] + timedelta(days=1), row["code"]): row["mood"] for row in result
        }
        verdicts = run_sql(datasets[dataset], sentiment_sql.UPSERT_STOCK_SENTIMENT)
        pairs = [
            (moods[key], row["score"])
            for row in verdicts
            if (key := (row["report_day"], row["code"])) in moods
        ]
        assert len(pairs) >= 200 and np.corrcoef(np.transpose(pairs))[0, 1] >= 0.5


@pytest.mark.parametrize("dataset", ["large", "odd"])
@pytest.mark.parametrize("query", ["verdict_distillation_model"])
def test_distilled_model_beats_majority_class_baseline(
    result, datasets, query, dataset
):
    expected = run_sql(
        datasets[dataset],
        f"""SELECT report_day, code, sentiment
            FROM (SELECT day + 1 AS report_day, code FROM ({forum_sql.COMMENT_BLOCKS}))
            LEFT JOIN ({sentiment_sql.UPSERT_STOCK_SENTIMENT}) USING (report_day, code)""",
    )
    actual = sorted((r["report_day"], r["code"], r["verdict"]) for r in result)
    assert actual == sorted(tuple(r.values()) for r in expected)
    test_days = held_out_days(result, "report_day")
    assert all(
        row["predicted"] and row["held_out"] == (row["report_day"] in test_days)
        for row in result
    )
    if dataset == "large":
        test_rows = [row for row in result if row["held_out"] and row["verdict"]]
        majority_count = max(Counter(row["verdict"] for row in test_rows).values())
        assert sum(
            row["predicted"] == row["verdict"] for row in test_rows
        ) > majority_count + 0.2 * len(test_rows)


@pytest.mark.parametrize("dataset", ["medium", "odd"])
@pytest.mark.parametrize("query", ["hot_list_forecast"])
def test_forecast_predicts_next_day_top_ten(result, datasets, query, dataset):
    in_top_ten = {
        (row["day"], row["code"]): row["top_ten"] > 0
        for row in run_sql(datasets[dataset], ranking_sql.STOCK_ATTENTION_DAILY)
    }
    days = sorted({listed_day for listed_day, _ in in_top_ten})
    test_days = held_out_days(result, "day")
    next_day = dict(zip(days, days[1:]))
    assert sorted((row["day"], row["code"]) for row in result) == sorted(in_top_ten)
    for row in result:
        assert row["hot_next"] == (
            in_top_ten.get((next_day[row["day"]], row["code"]), False)
            if row["day"] in next_day
            else None
        )
        assert (
            row["held_out"] == (row["day"] in test_days)
            and 0 <= row["probability"] <= 1
        )
    if dataset == "medium":
        positive_scores, negative_scores = (
            [
                r["probability"]
                for r in result
                if r["held_out"] and r["hot_next"] is label
            ]
            for label in (True, False)
        )
        assert np.greater.outer(positive_scores, negative_scores).mean() > 0.85


@pytest.mark.parametrize("dataset", ["medium", "odd"])
@pytest.mark.parametrize("query", ["news_focus_topics"])
def test_focus_events_reference_same_day_stories(result, datasets, query, dataset):
    stories = {
        (row["day"], row["item_id"], row["digest"])
        for row in run_sql(datasets[dataset], news_sql.DEDUP_NEWS)
    }
    assert {(row["day"], row["item_id"], row["digest"]) for row in result} <= stories
    assert {row["day"] for row in result} == {story[0] for story in stories}
    day_topic_count = len({(row["day"], row["topic"]) for row in result})
    assert (
        day_topic_count
        == len({(row["day"], row["place"]) for row in result})
        == len(result)
    )
    assert {row["place"] for row in result} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("dataset", ["medium"])
@pytest.mark.parametrize("query", ["keyword_suggestions"])
def test_suggestions_are_related_terms_not_matched_by_watched_keywords(
    result, datasets, query, dataset
):
    watched = {
        row["keyword"]
        for row in run_sql(datasets[dataset], news_sql.WATCHED_KEYWORDS)
        if row["valid_to"] is None
    }
    assert {row["keyword"] for row in result} <= watched
    assert not [
        row
        for row in result
        if any(keyword in row["suggestion"] for keyword in watched)
    ]
    assert {"煤炭", "成品油"} & {
        row["suggestion"] for row in result if row["keyword"] == "原油"
    }


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("query", ["market_regimes"])
def test_every_trading_day_has_a_regime(result, datasets, query, dataset):
    trading_days = {
        row["trade_day"]
        for row in run_sql(datasets[dataset], ranking_sql.DAILY_STOCK_RETURNS)
    }
    assert sorted(row["day"] for row in result) == sorted(trading_days)
    assert {row["regime"] for row in result} == {1, 2, 3}


def test_title_training_excludes_held_out_labels_and_scoring_reuses_saved_model(
    warehouse, frame
):
    train_rows = [(1, "马上涨停", "bullish"), (2, "赶紧割肉", "bearish")]
    mislabeled_test_rows = [(5 * number, "马上涨停", "bearish") for number in range(20)]
    titles.train_title_model(
        warehouse, frame("labeled_titles", *train_rows, *mislabeled_test_rows)
    )
    saved = load_model(warehouse, titles.TITLE_MODEL)
    assert (
        saved.report["accuracy"],
        saved.report["classes"]["bearish"]["predicted"]["bullish"],
    ) == (0, 20)

    posts = titles_as_comments(
        frame(
            "forum_titles",
            *(
                (i, at(1), "1", "甲", i, t)
                for i, t in enumerate(["要涨停", "要涨停", "割肉了", "马上涨"])
            ),
        )
    )
    for _ in range(2):
        titles.score_forum_sentiment(warehouse, posts, frame("labeled_titles"))
    assert load_model(warehouse, titles.TITLE_MODEL).version == saved.version
    assert warehouse["title_classes"].read().count() == 3
    assert values(warehouse["forum_moods"].read(), "titles", "bullish", "bearish") == [
        (3, 2, 1)
    ]


def test_forecast_features_have_no_lookahead_and_model_is_saved(warehouse, frame):
    rng = random.Random(2)
    listings = [(number, code) for number in range(1, 12) for code in range(1, 21)]
    rows = [
        (i, at(number), number, code + rng.randint(0, 2), str(code), "甲", 0.0)
        for i, (number, code) in enumerate(listings)
    ]

    def build_features(history):
        examples = forecast.build_forecast_examples(
            history_as_snapshots(frame("rank_history", *history))
        )
        return values(
            examples.filter(examples["day"] <= day(5)),
            "day",
            "code",
            *forecast.FEATURES,
        )

    assert build_features(rows) == build_features(rows[:100])
    forecast.forecast_hot_list(
        warehouse, history_as_snapshots(frame("rank_history", *rows))
    )
    report = load_model(warehouse, forecast.FORECAST_MODEL).report
    assert (
        report["rows"] == 40 and report["auc"] > 0.9 and report["best_rank_auc"] > 0.9
    )


def test_phrase_discovery_excludes_word_fragments(frame):
    phrases = set(
        values(
            discover_phrases(make_themed_news(frame).select("digest"), min_cohesion=10),
            "phrase",
        )
    )
    assert phrases == {
        phrase for words, clauses in THEMES.items() for phrase in words + clauses
    }


def test_topic_spike_ranks_first_for_its_day(frame):
    top_event = records(
        topics.detect_focus_events(make_themed_news(frame)).filter(
            f"day = '{day(10)}' AND place = 1"
        )
    )[0]
    assert any(word in top_event["digest"] for word in ("大豆", "玉米", "小麦"))


def test_suggestions_match_keyword_theme(frame):
    keyword_files = frame(
        "keyword_files", (1, at(1), "芯片"), (2, at(2), " 黄金\n\n大豆\n从未出现")
    )
    suggested = values(
        suggestions.suggest_keywords(
            make_themed_news(frame), keyword_files, clusters=6
        ),
        "keyword",
        "suggestion",
    )
    themes = {words[0]: words + clauses for words, clauses in THEMES.items()}
    assert {keyword for keyword, _ in suggested} == {"黄金", "大豆"}
    assert all(suggestion in themes[keyword] for keyword, suggestion in suggested)


def test_synthetic_regimes_are_recovered(frame):
    rng = random.Random(3)
    levels = [-1] * 6 + [1] * 5 + [0] * 7 + [-1] * 4
    rows = [
        (day(number), *(level + rng.gauss(0, 0.1) for _ in range(4)), None)
        for number, level in enumerate(levels, 1)
    ]
    fitted = regimes.fit_regimes(
        frame(
            ", ".join(["day date", *(f"{name} double" for name in regimes.SIGNALS)]),
            *rows,
        )
    )
    days_in_regime = [*range(1, 7), *range(1, 6), *range(1, 8), *range(1, 5)]
    actual = [row[1:] for row in values(fitted, "day", "regime", "days_in_regime")]
    assert actual == [(level + 2, n) for level, n in zip(levels, days_in_regime)]


def test_noisy_regimes_are_recovered_without_spurious_transitions(frame):
    rng = random.Random(4)
    levels = [-1] * 30 + [1] * 25 + [0] * 35 + [-1] * 20
    rows = [
        (day(1) + timedelta(n), *(level + rng.gauss(0, 1) for _ in range(5)))
        for n, level in enumerate(levels)
    ]
    signals = frame(
        ", ".join(["day date", *(f"{name} double" for name in regimes.SIGNALS)]), *rows
    )
    actual = [
        regime for _, regime in values(regimes.fit_regimes(signals), "day", "regime")
    ]
    assert [regime for regime, _ in groupby(actual)] == [1, 3, 2, 1]
    assert sum(
        regime == level + 2 for regime, level in zip(actual, levels)
    ) > 0.9 * len(levels)


def test_topics_and_suggestions_do_not_depend_on_partitioning(spark, datasets):
    def run_query(num_partitions, query):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return records(query(session, datasets["small"]))

    for query in (model_queries.news_focus_topics, model_queries.keyword_suggestions):
        baseline, repartitioned = run_concurrently(
            spark, lambda: run_query(4, query), lambda: run_query(16, query)
        )
        assert baseline
        assert_same_rows(baseline, repartitioned)


def test_text_in_any_script_gets_a_topic_and_long_words_are_phrases(frame):
    texts = [
        "Нефть дорожает",
        "🚀",
        "1+1",
        "金",
        *(f"semiconductors {number} 上涨" for number in range(6)),
    ]
    stories = frame("digest string", *zip([*texts, " \n"]))
    assert values(topics.assign_topics(stories), "digest") == sorted(texts)
    assert "semiconductors" in values(discover_phrases(stories), "phrase")
