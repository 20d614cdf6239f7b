"""Regression tests for query plan properties that scalability depends on and that small edits can easily break."""

import re

import pytest

from tests.support import day, values
from tickertide.days import DayRange
from tickertide.operators import briefing, forum, news, quotes, ranking, replies
from tickertide.operators.matching import find_terms
from tickertide.queries import common
from tickertide.queries.catalog import all_queries
from tickertide.research import quality
from tickertide.sources.inputs import read_input


@pytest.fixture
def table(spark, datasets):
    return lambda name, *days: read_input(spark, datasets["small"], name, *days)


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_operators(plan_text, name):
    return re.findall(rf"(?ms)^\(\d+\) {name}\b.*?\n\n", plan_text)


def test_news_hits_shuffles_once_and_scans_each_digest_once(table, plan):
    plan_text = plan(
        news.news_hits(
            news.parse_news_feed(table("news_polls")), table("keyword_files")
        )
    )
    assert (
        len(find_operators(plan_text, "Exchange")) == 1
        and "partial_min_by" in plan_text
    )
    assert (
        len(find_operators(plan_text, "ArrowEvalPython")) == 1
        and "Join" not in plan_text
    )
    assert "EqualTo(http_status,200)" in plan_text


@pytest.mark.parametrize(
    ("name", "transform"),
    [
        ("news_polls", lambda df: news.dedup_news(news.parse_news_feed(df))),
        ("news_polls", news.sift_news_polls),
        (
            "rank_polls",
            lambda df: ranking.clean_stock_codes(ranking.parse_rank_feed(df)),
        ),
        (
            "model_replies",
            lambda df: replies.daily_sentiment(
                replies.extract_verdicts(replies.parse_analysis(df))
            ),
        ),
        ("forum_pages", forum.page_comments),
        ("quote_replies", quotes.daily_returns),
    ],
)
def test_bodies_are_parsed_in_one_operator_and_never_shuffled(
    table, plan, name, transform
):
    plan_text = plan(transform(table(name)))
    parse_ops = [
        op
        for op in find_operators(plan_text, r"\w+")
        if re.search(r"from_json|find_anchors|regexp_extract\(", op)
    ]
    assert len(parse_ops) == 1
    assert not [
        exchange
        for exchange in find_operators(plan_text, "Exchange")
        if "body#" in exchange
    ]


@pytest.mark.parametrize(
    ("query", "name"),
    [
        ("parse_news_feed", "news_polls"),
        ("decode_forum_pages", "forum_pages"),
        ("parse_model_replies", "model_replies"),
        ("drop_empty_news", "news_items"),
    ],
)
def test_deduplication_shuffles_only_rows_with_duplicate_ids(
    spark, table, tmp_path, query, name
):
    table(name).repartition(16).write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = all_queries()[query](spark, str(tmp_path))
    result_df.collect()

    def count_shuffled_text_rows(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_shuffled_text_rows(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        shuffles_text = node_type == "ShuffleExchangeExec" and re.search(
            "body#|digest#", node.output().toString()
        )
        row_count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_text
            else 0
        )
        return row_count + sum(
            count_shuffled_text_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    ids = values(table(name), table(name).columns[0])
    assert (
        0
        < count_shuffled_text_rows(result_df._jdf.queryExecution().executedPlan())
        <= 2 * (len(ids) - len(set(ids)))
    )


def test_long_term_does_not_change_find_terms_plan(frame, plan):
    texts_df = frame("body string", ("甲" * 300,), ("乙",))
    short_df, long_df = (
        find_terms(texts_df, "body", frame("term string", ("乙",), ("甲" * length,)))
        for length in (2, 251)
    )
    assert re.findall(r"(?m)^\(\d+\) \w+", plan(short_df)) == re.findall(
        r"(?m)^\(\d+\) \w+", plan(long_df)
    )
    assert (
        values(short_df, "body") == values(long_df, "body") == values(texts_df, "body")
    )


def test_report_inputs_apply_window_group_limit_before_first_shuffle(
    spark, datasets, plan
):
    for df in (
        briefing.hot_list(common.snapshots(spark, datasets["small"])),
        common.blocks(spark, datasets["small"]),
    ):
        plan_text = plan(df)
        first_limit = find_operators(plan_text, "WindowGroupLimit")[0]
        first_exchange = find_operators(plan_text, "Exchange")[0]
        assert "Partial" in first_limit and plan_text.index(
            first_limit
        ) < plan_text.index(first_exchange)
        assert len(find_operators(plan_text, "Scan")) == 1


def test_report_inputs_plan_has_no_single_task_bottleneck(spark, datasets, plan):
    plan_text = plan(common.report_inputs(spark, datasets["small"]))
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|BatchEvalPython", plan_text
    )


def test_call_metadata_queries_prune_body_column(table, plan):
    requests_df = ranking.build_fetch_requests(
        ranking.history_as_snapshots(table("rank_history"))
    )
    frontier_df = ranking.mark_captured(
        requests_df, table("quote_replies"), table("forum_pages")
    )
    assert "body" not in plan(frontier_df) + plan(
        quality.find_feed_outages(table("news_polls"), table("rank_polls"))
    )


def test_day_range_is_pushed_down_to_scan(table, plan, warehouse, frame):
    day_range = DayRange(day(2), day(2))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ingest_ts.*LessThan\(ingest_ts",
        plan(table("news_items", day_range)),
    )
    partitioned_table = warehouse["silent_targets"]
    partitioned_table.replace(
        frame(
            partitioned_table.schema,
            *((day(day_num), "1", "甲", "1") for day_num in (1, 2, 3)),
        )
    )
    assert [
        path.split("/")[-2] for path in partitioned_table.read(day_range).inputFiles()
    ] == ["day=2024-03-02"]
