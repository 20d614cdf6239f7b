"""Micro-batch tests for the streaming queries. Each batch restarts the query from its checkpoint."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    data_files,
    day,
    news_body,
    page_body,
    quote_body,
    rank_body,
    records,
    run_sql,
    values,
    verdicts_body,
)
from tickertide.operators import quotes
from tickertide.plans.warehouse import Warehouse
from tickertide.queries import streams_sql
from tickertide.session import SHUFFLE_PARTITIONS
from tickertide.sources.folders import Folder
from tickertide.sources.inputs import input_path, read_input
from tickertide.sources.tables import Table
from tickertide.streaming import forum, hours, news, ranking, sentiment
from tickertide.streaming.inbox import Inbox, replay
from tickertide.streaming.sinks import get_checkpoint_folder
from tickertide.streaming.watermarks import FeedClock

ZERO_LATENESS = timedelta(0)
FAR_FUTURE = at(1).replace(year=2025)


@pytest.fixture(scope="module")
def spark(spark):
    """Use two shuffle partitions: each state partition writes files per batch, and two test as much as eight."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, 2)
    yield spark
    spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


@pytest.fixture
def inbox(warehouse):
    return lambda table: Inbox(warehouse.folder.child(f"in box/{table}"), table)


@pytest.fixture
def deliver(inbox, frame):
    return lambda table, *rows: inbox(table).deliver(frame(table, *rows))


@pytest.fixture
def watch_list(tmp_path):
    path = tmp_path / "watch.txt"
    path.write_text("黄金", encoding="utf-8")
    return path


@pytest.fixture
def ids_reread(monkeypatch):
    """Return a set that collects the row IDs of every inbox file reread for a correction."""
    ids, read_files = set(), Inbox.read_files

    def spy_read_files(inbox, urls):
        df = read_files(inbox, urls)
        ids.update(values(df, df.columns[0]))
        return df

    monkeypatch.setattr(Inbox, "read_files", spy_read_files)
    return ids


def await_and_count_state_rows(query):
    """Wait for the query to terminate and return its state store row count, excluding feed clock state."""
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    return sum(
        op.numRowsTotal
        for op in operators
        if op.operatorName != "applyInPandasWithState"
    )


@contextmanager
def nothing_reread(monkeypatch):
    """Fail on any table scan, or on any inbox read other than the streaming source's own."""

    def fail_on_read(source, *_):
        raise AssertionError(f"{source.folder.path} was read")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_scan", fail_on_read)
        patch.setattr(Inbox, "read_files", fail_on_read)
        yield


def fail_after(monkeypatch, method, start, name):
    """Run a stream and inject a failure right after the given Table ``method`` writes to the table ``name``."""
    original_write = getattr(Table, method)

    def write_then_fail(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if table.folder.path.endswith(name):
            raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Table, method, write_then_fail)
        start().awaitTermination()


def ranked(row_id, ts, rank, code="1"):
    return row_id, ts, row_id, rank, code, "甲", 0.0


def test_news_monitor_deduplicates_per_day_across_restarts_and_watch_list_changes(
    warehouse, inbox, deliver, watch_list, monkeypatch
):
    def start():
        return news.start_news_monitor(warehouse, inbox("news_polls"), str(watch_list))

    repeated_poll = (2, at(1, "09:01"), 200, news_body(("a", "黄金 改"), ("b", "白银")))
    deliver(
        "news_polls",
        repeated_poll,
        (1, at(1, "09:00"), 200, news_body(("a", "黄金 原"))),
        (3, at(1), 200, "{broken}"),
    )
    fail_after(monkeypatch, "append", start, "news_hits")
    await_and_count_state_rows(start())
    files_before = data_files(warehouse["news_hits"])

    watch_list.write_text("白银\n黄金", encoding="utf-8")
    deliver(
        "news_polls",
        repeated_poll,
        (
            4,
            at(1, "10:00"),
            200,
            news_body(("a", "黄金 再改"), ("b", "白银"), ("c", "黄金 白银")),
        ),
    )
    deliver("news_polls", (5, at(2, "00:00"), 200, news_body(("b", "白银"))))
    with nothing_reread(monkeypatch):
        assert await_and_count_state_rows(start()) == 3 + 1
    hits = [(1, "黄金 原", "黄金"), (4, "黄金 白银", "白银"), (5, "白银", "白银")]
    assert values(warehouse["news_hits"].read(), "poll_id", "content", "target") == hits
    assert files_before < data_files(warehouse["news_hits"])

    deliver(
        "news_polls",
        (6, at(1, "08:00"), 200, news_body(("a", "黄金 先"), ("c", "无关"))),
        (7, at(2), 503, None),
    )
    assert await_and_count_state_rows(start()) == 1
    assert values(warehouse["news_hits"].read(), "poll_id", "content") == [
        (5, "白银"),
        (6, "黄金 先"),
    ]

    corrected_files = data_files(warehouse["news_hits"])
    deliver(
        "news_polls",
        (6, at(1, "08:00"), 200, news_body(("a", "黄金 先"), ("c", "无关"))),
    )
    assert (
        await_and_count_state_rows(start()) == 1
        and data_files(warehouse["news_hits"]) == corrected_files
    )


def test_poll_summary_corrects_only_late_partition_and_tolerates_clock_skew(
    warehouse, inbox, deliver, watch_list
):
    def run_and_read_summary(*polls):
        deliver("news_polls", *polls)
        await_and_count_state_rows(
            news.start_poll_summary(warehouse, inbox("news_polls"), str(watch_list))
        )
        return values(warehouse["keyword_summary"].read(), "day", "frequency")

    first_poll = (
        1,
        at(1),
        200,
        news_body(("kept", "黄金"), ("replaced", "黄金 后"), (None, "黄金 撤")),
    )
    assert (
        run_and_read_summary(first_poll, (2, FAR_FUTURE, 200, news_body(("x", "黄金"))))
        == []
    )
    assert run_and_read_summary(
        (3, at(2), 200, news_body(("y", "黄金"))), (4, at(6), 503, None)
    ) == [(day(1), 3), (day(2), 1)]
    second_day_files = {
        name for name in data_files(warehouse["keyword_summary"]) if str(day(2)) in name
    }

    late_body = news_body(
        ("replaced", "黄金 先"),
        (None, "无关"),
        ("added", "黄金 甲"),
        ("too", "黄金 乙"),
    )
    assert run_and_read_summary((5, at(1, "08:00"), 200, late_body)) == [
        (day(1), 4),
        (day(2), 1),
    ]
    assert second_day_files < data_files(warehouse["keyword_summary"])
    hits = [(1, "kept"), (2, "x"), (3, "y"), (5, "added"), (5, "replaced"), (5, "too")]
    assert values(warehouse["news_hits"].read(), "poll_id", "news_id") == hits


def test_keyword_summary_evicts_finalized_days_from_state_and_includes_late_items(
    warehouse, inbox, deliver, watch_list, monkeypatch
):
    def run():
        return await_and_count_state_rows(
            news.start_keyword_summary(
                warehouse, inbox("news_items"), str(watch_list), timedelta(hours=2)
            )
        )

    def read_summary():
        return values(
            warehouse["keyword_summary"].read(), "day", "frequency", "latest_content"
        )

    deliver(
        "news_items",
        (1, at(1, "23:59"), "a", "10:00:00", "黄金 一"),
        (2, at(2, "01:00"), "a", None, "黄金 次日"),
    )
    deliver("news_items", (9, FAR_FUTURE, "z", None, "无关"))
    assert run() == 3 and read_summary() == []

    deliver("news_items", (3, at(1, "08:00"), "b", "11:00:00", "黄金 迟到"))
    inbox("news_items").heartbeat(at(2, "02:00"))
    with nothing_reread(monkeypatch):
        assert run() == 2
    first_day_files = data_files(warehouse["keyword_summary"])

    inbox("news_items").close()
    assert run() == 0 and read_summary() == [
        (day(1), 2, "黄金 迟到"),
        (day(2), 1, "黄金 次日"),
    ]
    second_day_files = data_files(warehouse["keyword_summary"]) - first_day_files
    assert len(first_day_files) == len(
        second_day_files
    ) == 1 and first_day_files < data_files(warehouse["keyword_summary"])

    deliver("news_items", (4, at(1, "07:00"), "b", None, "无关"))
    assert run() == 0 and read_summary() == [
        (day(1), 1, "黄金 一"),
        (day(2), 1, "黄金 次日"),
    ]
    assert second_day_files < data_files(warehouse["keyword_summary"])


@pytest.mark.parametrize(
    "days, believed",
    [
        ([5], None),
        ([365, 5, 5.1], 5.1),
        ([5, 365, 6, 366, 7], 7),
        ([-9000, 5, 6, 20, 3], 20),
        ([5, 6, 100, 100.9], 6),
        ([5, 6, 100, 900, 100.9, 101], 101),
    ],
    ids=[
        "alone",
        "wrong from the start",
        "one wrong collector",
        "holiday",
        "outage",
        "after the outage",
    ],
)
def test_feed_clock_accepts_time_jump_only_after_later_events_confirm_it(
    days, believed
):
    clock = FeedClock()
    micros_per_day = 86_400_000_000
    for day_num in days:
        clock.see(round(day_num * micros_per_day))
    assert clock.believed == (believed and round(believed * micros_per_day))


# Each stream's start function, inputs, whether it needs the watch list, and its output table.
STREAMS = {
    "STREAM_NEWS_MONITOR": (news.start_news_monitor, ["news_polls"], True, "news_hits"),
    "STREAM_POLL_SUMMARY_JOB": (
        news.start_poll_summary,
        ["news_polls"],
        True,
        "keyword_summary",
    ),
    "STREAM_KEYWORD_SUMMARY": (
        news.start_keyword_summary,
        ["news_items"],
        True,
        "keyword_summary",
    ),
    "STREAM_ATTENTION_WINDOWS": (
        ranking.start_attention_windows,
        ["rank_history"],
        False,
        "attention_windows",
    ),
    "STREAM_RANK_STINTS": (
        ranking.start_rank_stints,
        ["rank_history"],
        False,
        "rank_stints",
    ),
    "STREAM_RANKED_CRAWLS": (
        forum.start_ranked_crawls,
        ["forum_titles", "rank_history"],
        False,
        "ranked_crawls",
    ),
}


@pytest.fixture(scope="module")
def shuffled_results(spark, datasets):
    """Return each stream's output future after replaying the "odd" dataset in three batches that each span its full history."""

    def run(start, tables, needs_watch_list, output_table):
        warehouse = Warehouse.temporary(spark)
        batches = {}
        for table in tables:
            df = read_input(spark, datasets["odd"], table)
            bucket = F.pmod(F.xxhash64(df.columns[0]), F.lit(3))
            batches[Inbox(warehouse.folder.child(table), table)] = [
                df.where(bucket == i) for i in range(3)
            ]
        replay(
            batches,
            lambda: start(
                warehouse,
                *batches,
                *[input_path(datasets["odd"], "keyword_files")] * needs_watch_list,
            ),
        )
        return records(warehouse[output_table].read())

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        return {name: pool.submit(run, *stream) for name, stream in STREAMS.items()}


@pytest.mark.parametrize("stream", STREAMS)
def test_out_of_order_batches_drop_no_rows(shuffled_results, datasets, stream):
    expected = run_sql(datasets["odd"], getattr(streams_sql, stream))
    assert_same_rows(
        [
            {name: row[name] for name in expected[0]}
            for row in shuffled_results[stream].result()
        ],
        expected,
    )


def test_rank_radar_deduplicates_polls_parses_quotes_once_and_prunes_partitions(
    spark, warehouse, inbox, deliver, frame, tmp_path, monkeypatch, tables_read
):
    def run(*polls):
        deliver("rank_polls", *polls)
        assert (
            await_and_count_state_rows(
                ranking.start_rank_radar(warehouse, inbox("rank_polls"), str(tmp_path))
            )
            == 0
        )

    def spy_parse(df):
        parsed_ids.extend(values(df, "quote_id"))
        return original_parse(df)

    original_parse = quotes.parse_quote_names
    parsed_ids = []
    body = rank_body("SZ000001")
    monkeypatch.setattr(quotes, "parse_quote_names", spy_parse)
    quote_inbox = Inbox(
        Folder(spark, input_path(tmp_path, "quote_replies")), "quote_replies"
    )
    quote_inbox.deliver(
        frame("quote_replies", (7, at(20), "sz000001", 200, quote_body("甲")))
    )
    run((1, at(20), 200, body), (2, at(20), 200, "<html>"))
    run((1, at(20), 200, body), (2, at(20), 200, "<html>"), (3, at(20), 200, body))
    quote_inbox.deliver(
        frame("quote_replies", (6, at(1), "sz000001", 200, quote_body("乙")))
    )
    tables_read.clear()
    run((4, at(1), 200, body))
    assert parsed_ids == [7, 6] and not [
        path for path in tables_read if str(day(20)) in path
    ]

    snapshots = [(1, day(20), "甲"), (3, day(20), "甲"), (4, day(1), "乙")]
    assert (
        values(warehouse["rank_snapshots"].read(), "poll_id", "day", "name")
        == snapshots
    )
    assert values(warehouse["rejected_ranks"].read(), "poll_id") == [2]


def test_windows_are_appended_on_close_despite_clock_skew(
    warehouse, inbox, deliver, monkeypatch
):
    def run():
        return await_and_count_state_rows(
            ranking.start_attention_windows(
                warehouse, inbox("rank_history"), ZERO_LATENESS
            )
        )

    def read_windows():
        return values(
            warehouse["attention_windows"].read(),
            "window_start",
            "appearances",
            "mean_rank",
        )

    deliver(
        "rank_history",
        *[ranked(1, at(10, "02:00"), 4)] * 2,
        ranked(2, at(10, "02:30"), None),
    )
    deliver("rank_history", ranked(9, FAR_FUTURE, 1))
    assert run() == 5 + 4 and read_windows() == [(at(10, "01:30"), 1, 4.0)]
    files_before = data_files(warehouse["attention_windows"])
    deliver(
        "rank_history",
        ranked(2, at(10, "02:30"), None),
        ranked(3, at(10, "02:59:59"), 1),
    )
    inbox("rank_history").heartbeat(at(20))
    with nothing_reread(monkeypatch):
        assert run() == 2 + 2
    assert read_windows() == [
        (at(10, "01:30"), 1, 4.0),
        (at(10, "02:00"), 3, 2.5),
        (at(10, "02:30"), 2, 1.0),
    ]
    assert files_before < data_files(warehouse["attention_windows"])

    files_before = data_files(warehouse["attention_windows"])
    deliver(
        "rank_history", ranked(4, at(20, "11:45"), 6), ranked(5, at(20, "12:30"), 8)
    )
    run()
    assert read_windows()[3:] == [(at(20, "11:00"), 1, 6.0), (at(20, "11:30"), 1, 6.0)]
    assert files_before < data_files(warehouse["attention_windows"])


@pytest.mark.parametrize(
    ("start", "table", "counts"),
    [
        (ranking.start_attention_windows, "attention_windows", [1, 2]),
        (ranking.start_rank_stints, "rank_stints", [0, 1]),
    ],
)
def test_heartbeats_close_windows_extending_into_empty_day(
    warehouse, inbox, deliver, start, table, counts
):
    deliver("rank_history", ranked(1, at(1, "23:59"), 1))
    for time_of_day, count in zip(("00:10", "00:30"), counts):
        inbox("rank_history").heartbeat(at(2, time_of_day))
        await_and_count_state_rows(
            start(warehouse, inbox("rank_history"), ZERO_LATENESS)
        )
        assert warehouse[table].read().count() == count


def test_batch_reads_exclude_heartbeats(spark, frame, tmp_path):
    history = Inbox(Folder(spark, input_path(tmp_path, "rank_history")), "rank_history")
    history.deliver(frame("rank_history", ranked(1, at(1), 1)))
    history.heartbeat(at(2))
    assert values(read_input(spark, tmp_path, "rank_history"), "ingest_ts") == [at(1)]


def test_inbox_reads_only_requested_files_with_special_characters_in_names(
    spark, tmp_path
):
    history = Inbox(Folder(spark, str(tmp_path)), "rank_history")
    for row_id, name in enumerate(["a [1]+%20{*}.parquet", "a 1+%20b.parquet"]):
        pq.write_table(
            arrow_table("rank_history", [ranked(row_id, at(1), 1)]), tmp_path / name
        )
    (_, url), _ = values(
        spark.read.parquet(str(tmp_path)), "row_id", "_metadata.file_path"
    )
    assert values(history.read_files([url]), "row_id") == [0]
    assert values(history.read_files([]), "_metadata.file_path") == []


def test_stints_survive_restarts_and_late_row_merges_closed_stints(
    warehouse, inbox, deliver
):
    def run_and_read_stints(*rows):
        deliver("rank_history", *rows)
        await_and_count_state_rows(
            ranking.start_rank_stints(warehouse, inbox("rank_history"), ZERO_LATENESS)
        )
        return values(
            warehouse["rank_stints"].read(), "first_seen", "appearances", "best_rank"
        )

    first_row = ranked(1, at(1, "23:45"), 5)
    assert run_and_read_stints(first_row, ranked(2, at(2, "00:15"), 3)) == [
        (at(1, "23:45"), 1, 5)
    ]
    closed_stints = run_and_read_stints(
        first_row, ranked(4, at(2, "00:30:00.000001"), None)
    )
    assert closed_stints == [(at(1, "23:45"), 1, 5), (at(2, "00:15"), 1, 3)]
    inbox("rank_history").close()
    merged_stints = [(at(1, "23:45"), 3, 3), (at(2, "00:30:00.000001"), 1, None)]
    assert run_and_read_stints(ranked(3, at(2, "00:00"), None)) == merged_stints


def test_late_row_is_counted_in_open_multi_day_stint(
    warehouse, inbox, deliver, monkeypatch
):
    def run():
        return await_and_count_state_rows(
            ranking.start_rank_stints(
                warehouse, inbox("rank_history"), ZERO_LATENESS, gap=timedelta(hours=12)
            )
        )

    def read_stints():
        return values(
            warehouse["rank_stints"].read(),
            "code",
            "first_seen",
            "appearances",
            "best_rank",
        )

    long_stint_rows = [
        ranked(step, at(1) + step * timedelta(hours=12), 5) for step in range(9)
    ]
    deliver("rank_history", *long_stint_rows, ranked(10, at(4), 7, "2"))
    run()
    deliver("rank_history", ranked(11, at(5, "11:00"), 1), long_stint_rows[-1])
    assert run() == 1 and read_stints() == [("2", at(4), 1, 7)]
    inbox("rank_history").heartbeat(at(9))
    assert run() == 0 and read_stints() == [("1", at(1), 10, 1), ("2", at(4), 1, 7)]

    deliver("rank_history", ranked(12, at(10), 2, "3"), ranked(13, at(11), 2, "3"))
    with nothing_reread(monkeypatch):
        assert run() == 1
    assert read_stints()[2:] == [("3", at(10), 1, 2)]


def test_pending_fragment_is_merged_and_removed_on_stint_close_despite_batch_retry(
    warehouse, inbox, deliver, monkeypatch
):
    def start():
        return ranking.start_rank_stints(
            warehouse, inbox("rank_history"), ZERO_LATENESS
        )

    pending_fragments = Table(
        get_checkpoint_folder(warehouse, "rank_stints").child("set_aside"),
        warehouse["rank_stints"].schema,
    )
    deliver("rank_history", ranked(1, at(2, "10:00"), 5), ranked(2, at(2, "10:10"), 5))
    await_and_count_state_rows(start())
    deliver("rank_history", ranked(3, at(2, "09:50"), 1), ranked(4, at(1), 9, "2"))
    await_and_count_state_rows(start())
    assert values(pending_fragments.read(), "code") == ["1"]

    inbox("rank_history").heartbeat(at(3))
    fail_after(monkeypatch, "rewrite", start, "set_aside")
    assert (
        await_and_count_state_rows(start()) == 0 and pending_fragments.read().isEmpty()
    )
    stints = values(
        warehouse["rank_stints"].read(),
        "code",
        "first_seen",
        "appearances",
        "best_rank",
    )
    assert stints == [("1", at(2, "09:50"), 3, 1), ("2", at(1), 1, 9)]


@pytest.mark.parametrize(
    ("start", "table", "appearances"),
    [
        (ranking.start_attention_windows, "attention_windows", [1, 1, 1, 1, 2, 2]),
        (ranking.start_rank_stints, "rank_stints", [1, 1, 2]),
    ],
)
def test_late_rank_rereads_only_files_from_adjacent_hours(
    warehouse, inbox, deliver, ids_reread, start, table, appearances
):
    for row_id, time_of_day in enumerate(["03:10", "12:10", "20:10"]):
        deliver("rank_history", ranked(row_id, at(1, time_of_day), 1))
    inbox("rank_history").close()
    await_and_count_state_rows(start(warehouse, inbox("rank_history")))
    deliver("rank_history", ranked(7, at(1, "12:20"), 1))
    await_and_count_state_rows(start(warehouse, inbox("rank_history")))
    assert (
        ids_reread == {1, 7}
        and values(warehouse[table].read(), "appearances") == appearances
    )


def test_late_poll_replaces_hit_without_rereading_later_polls(
    warehouse, inbox, deliver, watch_list, ids_reread
):
    deliver("news_polls", (1, at(1, "03:00"), 200, news_body(("a", "黄金 早"))))
    deliver("news_polls", (2, at(1, "20:00"), 200, news_body(("b", "黄金 晚"))))
    inbox("news_polls").close()
    await_and_count_state_rows(
        news.start_news_monitor(warehouse, inbox("news_polls"), str(watch_list))
    )
    deliver(
        "news_polls",
        (3, at(1, "09:00"), 200, news_body(("a", "黄金 改"), ("b", "黄金 先"))),
    )
    await_and_count_state_rows(
        news.start_news_monitor(warehouse, inbox("news_polls"), str(watch_list))
    )
    assert ids_reread == {1, 3}
    assert values(warehouse["news_hits"].read(), "poll_id", "content") == [
        (1, "黄金 早"),
        (3, "黄金 先"),
    ]


def test_hour_buckets_handle_extreme_timestamps_and_dst_gap(frame):
    for ts in (
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime.max,
    ):
        df = frame("moment timestamp_ntz", (ts,))
        column = F.col("moment")
        (hour,) = hours.get_spanned_hours(df, column, column)
        assert (hours.day_of(hour), hour % 24) == (ts.date(), ts.hour)
        assert values(df, hours.within_hour_bounds(column, [hour])) == [True]
        assert (
            len(hours.expand_to_full_days([hour])) == 24
            and len(hours.expand_to_day_start([hour])) == ts.hour + 1
        )
    assert set(map(hours.day_of, hours.expand_to_adjacent_hours([hour], 3))) == {
        date.max
    }


def test_crawls_wait_for_ranking_stream_and_are_corrected_by_late_ranks(
    warehouse, inbox, deliver, monkeypatch
):
    def start():
        return forum.start_ranked_crawls(
            warehouse, inbox("forum_titles"), inbox("rank_history"), ZERO_LATENESS
        )

    def run_and_read_ranks():
        await_and_count_state_rows(start())
        return values(warehouse["ranked_crawls"].read(), "crawl_ts", "rank")

    crawl_times = [at(1, "22:00"), at(2, "03:00"), at(2, "03:00:01")]
    deliver(
        "forum_titles",
        *(
            (title_id, ts, "1", "甲", 1, "标题")
            for title_id, ts in enumerate(crawl_times)
        ),
    )
    inbox("forum_titles").heartbeat(at(2, "04:00"))
    assert run_and_read_ranks() == []

    deliver(
        "rank_history",
        ranked(1, at(1, "21:00"), 7),
        ranked(2, at(1, "21:00"), 8),
        ranked(3, at(7), 1, "2"),
    )
    fail_after(monkeypatch, "append", start, "ranked_crawls")
    assert run_and_read_ranks() == list(zip(crawl_times, [8, 8, None]))
    deliver("rank_history", ranked(4, at(1, "23:00"), 2))
    deliver("forum_titles", (7, at(1, "21:30"), "1", "甲", 1, "迟到"))
    for table in ("forum_titles", "rank_history"):
        inbox(table).close()
    assert await_and_count_state_rows(start()) == 0
    actual = values(warehouse["ranked_crawls"].read(), "crawl_ts", "rank")
    assert actual == [(at(1, "21:30"), 8), *zip(crawl_times, [8, 2, 2])]


def test_only_a_newer_page_with_titles_replaces_comments(warehouse, inbox, deliver):
    batches = [
        [
            (1, at(1, "10:00"), "sz1", 200, page_body("旧标题一", "旧标题二")),
            (2, at(1), "sz2", 200, page_body("别的股")),
        ],
        [(3, at(1, "11:00"), "sz1", 200, page_body("新标题"))],
        [
            (4, at(1, "09:00"), "sz1", 200, page_body("迟到的")),
            (5, at(1, "23:00"), "sz1", 200, b"\xff<a"),
        ],
    ]
    for pages in batches:
        deliver("forum_pages", *pages)
        await_and_count_state_rows(
            forum.start_forum_comments(warehouse, inbox("forum_pages"))
        )
    assert values(warehouse["market_comments"].read(), "symbol", "title") == [
        ("sz1", "新标题"),
        ("sz2", "别的股"),
    ]


def test_running_stream_keeps_verdict_from_latest_report_day(warehouse, inbox, deliver):
    query = sentiment.start_current_sentiment(
        warehouse, inbox("model_replies"), every=timedelta(milliseconds=100)
    )
    try:
        deliver(
            "model_replies",
            (1, at(2), day(2), 200, verdicts_body(("000001", "bullish"))),
            (2, at(2), day(2), 200, "?"),
        )
        query.processAllAvailable()
        deliver(
            "model_replies",
            (
                3,
                at(3),
                day(1),
                200,
                verdicts_body(("000001", "bearish"), ("000002", "bearish")),
            ),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    actual = values(warehouse["current_sentiment"].read(), "code", "sentiment")
    assert actual == [("000001", "bullish"), ("000002", "bearish")]
    assert values(warehouse["rejected_replies"].read(), "reply_id") == [2]
