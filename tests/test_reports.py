"""Tests for prompts, reports, the outbox and the backfill."""

import html
import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_inputs import EdgeCaseGenerator
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    day,
    news_body,
    rank_body,
    records,
    run_sql,
    values,
    write_inputs,
)
from tickertide.days import DayRange
from tickertide.operators.reports import NO_FOCUS_NOTICE
from tickertide.plans import backfill, forum
from tickertide.plans import reports as jobs
from tickertide.plans.research import write_factor_panel
from tickertide.queries import (
    common,
    forum_sql,
    news_sql,
    ranking_sql,
    reports_sql,
    sentiment_sql,
)

DATASETS = pytest.mark.parametrize("dataset", ["small", "odd"])


def assert_in_order(text, *fragments):
    position = 0
    for fragment in fragments:
        assert fragment in text[position:]
        position = text.index(fragment, position) + len(fragment)


def escape_html(*texts):
    return [html.escape(str(text or "")) for text in texts]


def expected_reports(data_dir):
    """Return the report inputs and the latest model reply's analysis and verdicts, keyed by report day."""
    rows = run_sql(
        data_dir,
        f"""SELECT i.*, coalesce(status, 'skipped') AS status, coalesce(news_summary, []) AS focus,
                   coalesce(market_summary, '暂无') AS market_summary, coalesce(verdicts, []) AS verdicts
            FROM ({reports_sql.REPORT_INPUTS}) i JOIN ({reports_sql.BATCH_MODEL_CALLS}) c USING (report_day)
            LEFT JOIN ({sentiment_sql.PARSE_MODEL_REPLIES}) a USING (reply_id)
            LEFT JOIN (SELECT reply_id, list(v ORDER BY pos) AS verdicts FROM ({sentiment_sql.STOCK_VERDICTS}) v
                       GROUP BY reply_id) USING (reply_id)""",
    )
    return {row["report_day"]: row for row in rows}


def expected_ranking_fragments(stocks):
    return [
        fragment
        for rank, stock in enumerate(stocks, 1)
        for fragment in (f">{rank}<", *escape_html(stock["name"], stock["code"]))
    ]


@DATASETS
@pytest.mark.parametrize("query", ["report_prompts"])
def test_prompts_contain_untruncated_inputs(result, datasets, query, dataset):
    expected = expected_reports(datasets[dataset])
    assert sorted(row["report_day"] for row in result) == sorted(expected)
    assert len({row["system_prompt"] for row in result}) == 1
    for row in result:
        inputs = expected[row["report_day"]]
        lines = row["user_prompt"].split("\n")
        assert (json.loads(lines[1]), json.loads(lines[4])) == (
            inputs["news"],
            inputs["hot"],
        )
        assert (row["news_count"], row["hot_count"]) == (
            len(inputs["news"]),
            len(inputs["hot"]),
        )
        assert row["comment_part"] == (inputs["comment_text"] or "暂无详细评论数据")
        assert_in_order(
            row["user_prompt"],
            lines[4],
            row["comment_part"],
            "news_summary",
            "market_summary",
            "stocks",
            "分歧",
        )


@DATASETS
@pytest.mark.parametrize("query", ["market_prompt_chunks"])
def test_chunks_contain_each_stock_exactly_once(result, datasets, query, dataset):
    reference_sql = f"""
        SELECT day + 1 AS report_day, chunk, list(code ORDER BY code) AS codes, sum(title_count)::INT AS title_count,
               string_agg(block, '' ORDER BY code) AS comment_text
        FROM (SELECT *, (row_number() OVER (PARTITION BY day ORDER BY code) + 4) // 5 AS chunk
              FROM ({forum_sql.COMMENT_BLOCKS})) GROUP BY day, chunk"""
    for row in result:
        assert_in_order(
            row["user_prompt"], *row["codes"], row["comment_text"], "sentiment"
        )
    rows_without_prompt = [
        {name: value for name, value in row.items() if name != "user_prompt"}
        for row in result
    ]
    assert_same_rows(rows_without_prompt, run_sql(datasets[dataset], reference_sql))


@DATASETS
@pytest.mark.parametrize("query", ["live_model_analysis"])
def test_discussed_stocks_are_marked_skipped_without_a_model(
    result, datasets, query, dataset
):
    reference_sql = f"""
        SELECT report_day, code, name, if(code IS NULL, NULL, 'skipped') AS status, NULL AS sentiment, NULL AS tag,
               NULL AS reason, 'skipped' AS overview_status, [] AS news_summary, '暂无' AS market_summary
        FROM ({reports_sql.REPORT_INPUTS}) i LEFT JOIN ({forum_sql.COMMENT_BLOCKS}) b ON day + 1 = report_day"""
    assert_same_rows(result, run_sql(datasets[dataset], reference_sql))


@DATASETS
@pytest.mark.parametrize("query", ["morning_report_job"])
def test_morning_reports_render_escaped_sections_in_order(
    result, datasets, query, dataset
):
    expected = expected_reports(datasets[dataset])
    assert sorted(row["report_day"] for row in result) == sorted(expected)
    for row in result:
        expected_row = expected[row["report_day"]]
        assert (row["status"], row["market_summary"]) == (
            expected_row["status"],
            expected_row["market_summary"],
        )
        assert (row["focus_count"], row["verdict_count"]) == (
            len(expected_row["focus"]),
            len(expected_row["verdicts"]),
        )
        assert row["hot_codes"] == [stock["code"] for stock in expected_row["hot"]]
        cards = [
            [
                f"card {v['colour']}",
                *escape_html(v["name"], v["code"], v["reason"], v["tag"]),
            ]
            for v in expected_row["verdicts"]
        ]
        assert_in_order(
            row["html"],
            f"{row['report_day']:%Y_%m_%d}",
            *(escape_html(*expected_row["focus"]) or [NO_FOCUS_NOTICE]),
            *expected_ranking_fragments(expected_row["hot"]),
            *escape_html(expected_row["market_summary"]),
            *(fragment for card in cards for fragment in card),
        )
        assert "<script" not in row["html"]


@DATASETS
@pytest.mark.parametrize("query", ["digest_reports"])
def test_digests_render_escaped_sections_in_order(result, datasets, query, dataset):
    data_dir = datasets[dataset]
    expected = expected_reports(data_dir)
    summary = run_sql(
        data_dir,
        f"SELECT * FROM ({news_sql.KEYWORD_SUMMARY}) ORDER BY frequency DESC, target",
    )
    blocks = run_sql(
        data_dir,
        f"""SELECT day, code, b.name, list(title ORDER BY place) AS titles
            FROM ({forum_sql.COMMENT_BLOCKS}) b JOIN ({forum_sql.TOP_TITLES_PER_STOCK}) USING (day, code)
            GROUP BY ALL ORDER BY code""",
    )
    assert sorted(row["report_day"] for row in result) == sorted(expected)
    for row in result:
        expected_row, previous_day = expected[row["report_day"]], row[
            "report_day"
        ] - timedelta(days=1)
        keywords, stocks = (
            [item for item in section if item["day"] == previous_day]
            for section in (summary, blocks)
        )
        assert list(zip(row["targets"], row["frequencies"])) == [
            (k["target"], k["frequency"]) for k in keywords
        ]
        assert (row["stock_count"], row["title_count"]) == (
            len(stocks),
            sum(len(stock["titles"]) for stock in stocks),
        )
        assert (row["hot_codes"], row["market_note"]) == (
            [stock["code"] for stock in expected_row["hot"]],
            expected_row["market_summary"],
        )
        assert_in_order(
            row["html"],
            *(
                fragment
                for k in keywords
                for fragment in escape_html(
                    k["target"], k["frequency"], k["latest_content"]
                )
            ),
            html.escape("\n".join(expected_row["focus"])).replace("\n", "<br>"),
            *expected_ranking_fragments(expected_row["hot"]),
            *(
                fragment
                for stock in stocks
                for fragment in escape_html(
                    stock["name"], stock["code"], *stock["titles"]
                )
            ),
            html.escape(expected_row["market_summary"]).replace("\n", "<br>"),
        )


@DATASETS
@pytest.mark.parametrize("query", ["report_outbox_job"])
def test_outbox_queues_every_report_for_every_valid_route(
    result, results, datasets, query, dataset
):
    routes = run_sql(
        datasets[dataset],
        """SELECT min(route_id) AS route_id, '金融情报 <' || sender_email || '>' AS sender, receiver_email AS recipient
           FROM mail_routes WHERE smtp_server <> '' AND sender_email <> '' AND receiver_email <> '' GROUP BY ALL""",
    )
    reports = [
        {
            "report_day": row["report_day"],
            "subject": f"【早报】{row['report_day']:%Y_%m_%d} 市场情报",
            "html": row["html"],
        }
        for row in results("morning_report_job", dataset).result()
    ]
    assert_same_rows(result, [route | report for route in routes for report in reports])


@DATASETS
@pytest.mark.parametrize("query", ["full_backfill_job"])
def test_backfill_matches_chained_reference_stages(
    result, datasets, tmp_path, query, dataset
):
    data_dir = datasets[dataset]
    order_by_clause = "ORDER BY ingest_ts, poll_id, pos"
    hits = run_sql(
        data_dir, f"SELECT * FROM ({news_sql.NEWS_MONITOR_JOB}) {order_by_clause}"
    )
    ranks = run_sql(
        data_dir, f"SELECT * FROM ({ranking_sql.ENRICH_STOCK_NAMES}) {order_by_clause}"
    )

    def write_stage_inputs(comments):
        input_dir = write_inputs(
            tmp_path / f"with_{len(comments)}_comments",
            news_items=[
                (i, hit["ingest_ts"], str(i), None, "hit") for i, hit in enumerate(hits)
            ],
            keyword_files=[(1, at(1).replace(year=2000), "hit")],
            rank_history=[
                (i, r["ingest_ts"], r["poll_id"], r["rank"], r["code"], r["name"], 0.0)
                for i, r in enumerate(ranks)
            ],
            forum_titles=[
                (
                    i,
                    pa.scalar(c["day"]).cast("timestamp[us]").as_py(),
                    c["code"],
                    "",
                    1,
                    "",
                )
                for i, c in enumerate(comments)
            ],
        )
        for name in ("forum_pages", "model_replies"):
            pq.write_table(
                pq.read_table(f"{data_dir}/{name}.parquet"),
                f"{input_dir}/{name}.parquet",
            )
        return input_dir

    comments = brute_force.forum_miner_job(write_stage_inputs([]))
    reports = expected_reports(write_stage_inputs(comments))

    def build_overview_row(date):
        report = reports.get(date)
        return {
            "day": date,
            "hit_count": sum(hit["day"] == date for hit in hits),
            "keyword_count": len({hit["target"] for hit in hits if hit["day"] == date}),
            "rank_count": sum(rank["day"] == date for rank in ranks),
            "comment_count": sum(comment["day"] == date for comment in comments),
            "report_status": report and report["status"],
            "report_news_count": report and len(report["news"]),
            "hot_codes": report and [stock["code"] for stock in report["hot"]],
        }

    assert_same_rows(
        result,
        [
            build_overview_row(date)
            for date in {row["day"] for row in hits + ranks} | set(reports)
        ],
    )


def test_report_inputs_ignore_data_ingested_at_or_after_6am_cutoff(
    spark, results, tmp_path
):
    tables = EdgeCaseGenerator(seed=1).tables()
    for name in ("news_items", "rank_history", "forum_titles"):
        tables[name] = [row for row in tables[name] if row[1] < at(10, "06:00")]
    point_in_time_df = common.report_inputs(
        spark, write_inputs(tmp_path, **tables), DayRange(day(10), day(10))
    )
    full_history_rows = [
        row
        for row in results("report_inputs", "odd").result()
        if row["report_day"] == day(10)
    ]
    assert full_history_rows and records(point_in_time_df) == full_history_rows


def test_interrupted_partial_backfill_resumes_and_matches_full_backfill(
    spark, warehouse, datasets, results, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    backfill_args = (
        spark,
        datasets["odd"],
        warehouse.folder.path,
        DayRange(day(10), day(11)),
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(forum, "mine_forums", raise_connection_error)
        backfill.backfill(*backfill_args)
    completed_stage_files = data_files(warehouse["news_hits"]), data_files(
        warehouse["rank_snapshots"]
    )

    counts = backfill.backfill(*backfill_args)
    assert (
        data_files(warehouse["news_hits"]),
        data_files(warehouse["rank_snapshots"]),
    ) == completed_stage_files
    assert (
        counts
        == {name: warehouse[name].read().count() for name in counts}
        == backfill.backfill(*backfill_args)
    )
    expected = [
        row
        for row in results("full_backfill_job", "odd").result()
        if row["day"] in (day(10), day(11))
    ]
    assert_same_rows(
        records(
            backfill.build_daily_overview(warehouse).filter(F.col("day") >= day(10))
        ),
        expected,
    )


def test_backfill_reruns_only_stages_with_changed_inputs(spark, warehouse, tmp_path):
    def run_backfill(*days):
        polls = [
            (day_num, at(day_num), 200, news_body(("n", "黄金"))) for day_num in days
        ]
        static_inputs = {
            "keyword_files": [(1, at(1, "00:00"), "黄金")],
            "rank_polls": [(1, at(1), 200, rank_body("SZ000001"))],
        }
        return backfill.backfill(
            spark,
            write_inputs(tmp_path / "in", news_polls=polls, **static_inputs),
            warehouse.folder.path,
        )

    assert run_backfill(1)["news_hits"] == 1
    snapshot_files = data_files(warehouse["rank_snapshots"])
    counts = run_backfill(1, 5)
    assert (counts["news_hits"], counts["keyword_summary"], counts["reports"]) == (
        2,
        2,
        2,
    )
    assert data_files(warehouse["rank_snapshots"]) == snapshot_files


def test_reports_and_outbox_are_overwritten_per_report_day(
    spark, warehouse, frame, tmp_path
):
    titles = [(day_num, at(day_num), "1", "甲", 1, "标题") for day_num in (1, 2)]
    inputs_df = common.report_inputs(
        spark, write_inputs(tmp_path / "inputs", forum_titles=titles)
    )
    routes_df = frame(
        "mail_routes",
        (1, "smtp.example", None, "a@desk.example", "b@desk.example"),
        (2, "", 465, "a", "b"),
    )
    jobs.write_morning_reports(
        warehouse, inputs_df, jobs.make_recorded_provider(frame("model_replies"))
    )
    jobs.queue_reports(warehouse, routes_df)

    late_reply_provider = jobs.make_recorded_provider(
        frame(
            "model_replies",
            *((day_num, at(9), day(day_num), 500, "busy") for day_num in (2, 3)),
        )
    )
    jobs.write_morning_reports(
        warehouse, inputs_df, late_reply_provider, DayRange(day(3), day(3))
    )
    jobs.queue_reports(warehouse, routes_df)
    assert values(warehouse["reports"].read(), "report_day", "status") == [
        (day(2), "skipped"),
        (day(3), "error"),
    ]
    actual = values(
        warehouse["briefings"].read(),
        "body",
        F.col("user_prompt").contains("=== 甲 ==="),
    )
    assert actual == [(None, True), ("busy", True)]
    assert values(warehouse["outbox"].read(), "report_day", "route_id") == [
        (day(2), 1),
        (day(3), 1),
    ]
    assert values(warehouse["rejected_routes"].read(), "route_id", "reason") == [
        (2, "no_smtp_server")
    ]


def test_single_day_factor_panel_matches_same_day_of_full_panel(warehouse, datasets):
    write_factor_panel(warehouse, datasets["odd"], DayRange(day(10), day(10)))
    reference_sql = f"SELECT * FROM ({sentiment_sql.SENTIMENT_FACTOR_PANEL}) WHERE report_day = '{day(10)}'"
    assert_same_rows(
        records(warehouse["factor_panel"].read()),
        run_sql(datasets["odd"], reference_sql),
    )
