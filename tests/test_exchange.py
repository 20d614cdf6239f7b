"""Tests for the payload store and for file exchange with single-machine installations."""

import random
import re
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    data_files,
    day,
    records,
    run_sql,
    values,
    write_inputs,
)
from tickertide.days import DayRange
from tickertide.operators.ranking import history_as_snapshots
from tickertide.plans import exchange, landing
from tickertide.session import session_setting
from tickertide.sources import archive
from tickertide.sources.archive_folder import (
    list_files,
    list_files_in,
    read_archive_folder,
)
from tickertide.sources.folders import Folder
from tickertide.sources.inputs import read_input
from tickertide.sources.pipe_files import read_pipe_files, write_pipe_files

COMMENTS_SCHEMA = "day date, code string, name string, rank int, title string"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out put"))


def read_files(folder):
    root = Path(folder.path)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_landing_deduplicates_responses(warehouse, datasets):
    landing.land_payloads(warehouse, datasets["odd"], DayRange(last=day(3)))
    landing.land_payloads(warehouse, datasets["odd"])
    stored_keys = [
        row
        for name in ("payloads", "rejected_payloads")
        for row in values(warehouse[name].read(), "feed", "capture_id")
    ]
    captures_sql = " UNION ".join(
        f"SELECT '{feed}' AS feed, #1 AS id FROM {table}"
        for feed, (table, _) in landing.FEEDS.items()
    )
    assert sorted(stored_keys) == sorted(
        (row["feed"], row["id"]) for row in run_sql(datasets["odd"], captures_sql)
    )
    actual = set(
        values(
            landing.scan_payloads(warehouse, "quote", DayRange(day(2), day(2))),
            "feed",
            "day",
        )
    )
    assert actual == {("quote", day(2))}


def test_landing_scans_bodies_once_and_prunes_key_lookups_by_day(
    spark, warehouse, tmp_path, monkeypatch, tables_read
):
    polls = [
        (10 * number + failed, at(number), 200 + failed, "body")
        for number in (1, 2)
        for failed in (0, 0, 1, 1)
    ]
    data_dir = write_inputs(tmp_path / "inputs", news_polls=polls)
    plans = []
    landing.land_payloads(warehouse, data_dir)

    def capture_plan(action):
        def wrapper(target, *args):
            plans.append(
                getattr(target, "_df", target)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            return action(target, *args)

        return wrapper

    tables_read.clear()
    with monkeypatch.context() as patch:
        for cls, action in (
            (DataFrameWriter, "parquet"),
            (type(spark.range(0)), "collect"),
        ):
            patch.setattr(cls, action, capture_plan(getattr(cls, action)))
        landing.land_payloads(warehouse, data_dir, DayRange(day(2), day(2)))
    assert len(re.findall(r"FileScan parquet \[[^]]*\bbody#", "".join(plans))) == len(
        landing.FEEDS
    )
    assert [path.split("/")[-2] for path in tables_read] == [f"day={day(2)}"] * 2
    assert values(warehouse["payloads"].read(), "capture_id") == [10, 20]
    assert values(
        warehouse["rejected_payloads"].read(), "capture_id", "http_status"
    ) == [(11, 201), (21, 201)]


def test_landing_raises_on_schema_mismatch(warehouse, tmp_path):
    data_dir = write_inputs(tmp_path / "inputs")
    pq.write_table(
        arrow_table("poll_id string, ingest_ts timestamp_ntz, http_status int", []),
        f"{data_dir}/rank_polls.parquet",
    )
    with pytest.raises(
        ValueError, match="rank_polls .* poll_id is string, not bigint; body is missing"
    ):
        landing.land_payloads(warehouse, data_dir)


def test_per_site_folder_import_matches_table_import(
    spark, warehouse, datasets, tmp_path
):
    for file in run_sql(datasets["odd"], "SELECT * FROM archive_files"):
        path = tmp_path / "old data" / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["body"])
    files = read_archive_folder(spark, str(tmp_path / "old data"))
    for site_files in (
        files.filter(F.col("file_path").startswith(site))
        for site in ("north", "south", "north")
    ):
        exchange.import_archive(warehouse, site_files, "archived_comments")
    assert_same_rows(
        records(warehouse["archived_comments"].read()),
        brute_force.import_comment_csv(datasets["odd"]),
    )
    rejected = warehouse["rejected_records"].read()
    assert rejected.count() == rejected.distinct().count()
    assert set(values(rejected, "reason")) == {
        "unexpected_name",
        "invalid_date",
        "not_utf8",
        "too_many_fields",
    }


def test_split_reads_match_whole_file_reads(spark, datasets, tmp_path):
    for file in run_sql(datasets["odd"], "SELECT * FROM archive_files"):
        (tmp_path / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / file["file_path"]).write_bytes(file["body"])
    splits = read_archive_folder(spark, str(tmp_path), piece_bytes=7)
    whole_files = read_input(spark, datasets["odd"], "archive_files")
    assert splits.count() > 2 * whole_files.count()
    for read in (archive.read_news_csv, archive.read_rank_csv):
        assert_same_rows(records(read(splits)), records(read(whole_files)))


def test_split_reads_handle_random_quotes_and_line_breaks(spark, frame, tmp_path):
    rng = random.Random(1)
    tokens = [
        *'""""||\n\n\n\ra引',
        "\r\n",
        "\N{BYTE ORDER MARK}",
        "a long stretch of one line",
    ]
    files = {
        f"{n}/2024_03_01_bot1_raw.csv": "".join(rng.choices(tokens, k=n)).encode()
        for n in range(150)
    }
    files["broken/2024_03_01_bot1_raw.csv"] = (
        b"header\n" + b"1|2|3\n" * 9 + "引".encode()[:2] + b"\n4|5|6"
    )
    for name, body in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(body)
    splits = read_archive_folder(spark, str(tmp_path), piece_bytes=9)
    whole_files = frame("archive_files", *files.items())
    assert_same_rows(
        records(archive.read_news_csv(splits)),
        records(archive.read_news_csv(whole_files)),
    )


def test_large_multiline_csv_is_split_across_all_partitions(spark, tmp_path):
    texts = [
        f'"{number}"|looks\n' * (number % 50) + "like records"
        for number in range(1, 2001)
    ]
    lines = [
        "h",
        *(
            '{}|"{}"|x'.format(n, text.replace('"', '""'))
            for n, text in enumerate(texts, 1)
        ),
    ]
    (tmp_path / "2024_03_01_bot1_raw.csv").write_text(
        "\n".join(lines), encoding="utf-8-sig"
    )
    splits = read_archive_folder(spark, str(tmp_path), piece_bytes=10_000)
    split_stats = values(splits, F.length("body"), F.spark_partition_id())
    assert (
        split_stats[-1][0] < 12_000
        and len({pid for _, pid in split_stats})
        == spark.sparkContext.defaultParallelism
    )
    assert values(archive.read_news_csv(splits), "record_number", "content") == list(
        enumerate([None, *texts])
    )


def test_list_files_recurses_and_skips_hidden_paths(spark, tmp_path):
    listing = list_files(Folder(spark, str(tmp_path)))
    visible = ["a/b/c/d/e/f/deep.csv", "a/b/c/day.csv", "a/empty.csv", "top.csv"]
    for name in [*visible, "a/_parts/x.csv", "a/b/c/d/e/.hidden"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if "empty" in name else "abc")
    assert values(listing, "file_path", "size") == list(zip(visible, [3, 3, 0, 3]))


def test_list_files_in_scans_only_requested_subfolders(spark, frame, tmp_path):
    for name in ["a/one.csv", "a/deep/two.csv", "b/other.csv"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    subfolders = frame("name string", ("a",), ("a",), ("missing",), (None,))
    assert values(
        list_files_in(Folder(spark, str(tmp_path)), subfolders), "file_path"
    ) == ["a/deep/two.csv", "a/one.csv"]


@pytest.mark.parametrize("body", [b"", b"header\n", b"header\n\xff|\xff"])
def test_reimporting_file_without_valid_records_deletes_stale_rows(
    warehouse, frame, body
):
    north = "north/2024_03_01_bot1_raw.csv"
    south = "south/2024_03_01_bot1_raw.csv"
    initial_files = frame(
        "archive_files", (north, b"header\n1|a|x\n1|2|3|4"), (south, b"header\n2|b|y")
    )
    exchange.import_archive(warehouse, initial_files, "archived_news")
    exchange.import_archive(
        warehouse, frame("archive_files", (north, body), (south, None)), "archived_news"
    )
    assert values(warehouse["archived_news"].read(), "file_path") == [south]
    assert "too_many_fields" not in values(
        warehouse["rejected_records"].read(), "reason"
    )


def test_csv_reader_handles_large_fields_unclosed_quotes_and_unreadable_files(frame):
    large_field = '引"号|\n' * 50_000
    body = (
        'datetime|content|target\n1|"'
        + large_field.replace('"', '""')
        + '"|黄金\n2|"never closed|\n3'
    )
    files = frame(
        "archive_files",
        ("a/2024_03_01_bot1_raw.csv", body.encode()),
        ("b/2024_03_01_bot1_raw.csv", None),
    )
    parsed = archive.read_news_csv(files)
    actual = values(archive.accepted(parsed), "datetime", "content", "target")
    assert actual == [("1", large_field, "黄金"), ("2", "never closed|\n3", None)]
    assert values(archive.skipped(parsed), "reason") == ["unreadable"]


def test_summary_files_are_written_per_site_and_overwritten(frame, folder):
    def summarise(**sites):
        files = [
            (
                f"{site}/bot1_data/raw_data/2024_03_01_bot1_raw.csv",
                f"h\n{text}".encode(),
            )
            for site, text in sites.items()
        ]
        exchange.summarise_archived_news(frame("archive_files", *files), folder)

    summarise(north="1|旧|旧")
    summarise(north="1|早|白银\n1|一|黄金\n2|二|黄金\n3|无|\n1|晚|原油", south="1|无|")
    expected = (
        "target|frequency|latest_content\n黄金|2|二\n原油|1|晚\n白银|1|早\n".encode(
            "utf-8-sig"
        )
    )
    assert read_files(folder) == {
        "north/bot1_data/daily_summary_data/2024_03_01_bot1_summary.csv": expected
    }


def test_repeated_archive_merge_does_not_rewrite_data_files(warehouse, frame):
    history = history_as_snapshots(
        frame("rank_history", (1, at(1), 1, 1, "000001", "甲", 1.0))
    )
    lines = [
        "header",
        f"{at(1)}|9|000001|旧|0",
        f"{at(2)}|2|000002|乙|--",
        "soon|1|000003|丙|0",
        f"{at(2)}|1|3|丙|0",
    ]
    files = frame(
        "archive_files", ("north/2024_03_01_bot2_rank.csv", "\n".join(lines).encode())
    )
    exchange.store_rank_observations(warehouse, history)
    exchange.merge_archived_ranks(warehouse, files)
    files_before = data_files(warehouse["rank_observations"])
    exchange.merge_archived_ranks(warehouse, files)
    assert data_files(warehouse["rank_observations"]) == files_before
    actual = values(warehouse["rank_observations"].read(), "day", "name", "origin")
    assert actual == [(day(1), "甲", "history"), (day(2), "乙", "archive")]
    assert values(warehouse["rejected_observations"].read(), "reason") == [
        "invalid_code",
        "invalid_time",
    ]


def test_reexporting_comments_overwrites_only_the_affected_stock_file(frame, folder):
    exchange.export_comments(
        frame(
            COMMENTS_SCHEMA,
            (day(1), "000001", "*ST甲/A +", 1, "旧"),
            (day(1), "000002", "乙", 1, "留"),
        ),
        folder,
    )
    updates = frame(
        COMMENTS_SCHEMA,
        (day(1), "000001", "*ST甲/A +", 3, ' "引"|\n\\'),
        (day(1), "000001", "*ST甲/A +", 2, " 🚀 "),
    )
    assert exchange.export_comments(updates, folder) == 1
    assert read_files(folder) == {
        "2024_03_01/2024_03_01_*ST甲-A +_000001.csv": 'rank|title\n2| 🚀 \n3|" ""引""|\n\\"\n'.encode(
            "utf-8-sig"
        ),
        "2024_03_01/2024_03_01_乙_000002.csv": "rank|title\n1|留\n".encode("utf-8-sig"),
    }


def test_export_reuses_existing_file_after_stock_name_correction(frame, folder):
    exchange.export_comments(
        frame(COMMENTS_SCHEMA, (day(1), "000001", "未知_股票", 1, "旧")), folder
    )
    exchange.export_comments(
        frame(COMMENTS_SCHEMA, *((day(n), "000001", "平安", 1, "新") for n in (1, 2))),
        folder,
    )
    files = [
        "2024_03_01/2024_03_01_未知_股票_000001.csv",
        "2024_03_02/2024_03_02_平安_000001.csv",
    ]
    assert read_files(folder) == dict.fromkeys(
        files, "rank|title\n1|新\n".encode("utf-8-sig")
    )


def test_pipe_file_round_trip_preserves_special_characters(frame, folder):
    alphabet = [
        "|",
        '"',
        "\\",
        "\r",
        "\n",
        "\0",
        "#",
        " ",
        "\t",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
        "🚀",
    ]
    texts = [
        "".join(characters)
        for length in (1, 2, 3)
        for characters in product(alphabet, repeat=length)
    ]
    schema = "first string, id int, last string"
    rows = [(text, i, text) for i, text in enumerate(texts)]
    write_pipe_files(
        frame(schema, *rows), folder, F.lit("all.csv"), ["first", "id", "last"], ["id"]
    )
    assert values(read_pipe_files(folder, schema), "first", "id", "last") == sorted(
        rows
    )


def test_multi_partition_write_preserves_sort_order(spark, folder):
    df = spark.range(30_000, numPartitions=5).withColumn(
        "file", F.when(F.col("id") < 10, "quiet.csv").otherwise("busy.csv")
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert write_pipe_files(df, folder, F.col("file"), ["id"], [-F.col("id")]) == 2
    assert read_files(folder)["busy.csv"].decode("utf-8-sig").split() == [
        "id",
        *map(str, range(29_999, 9, -1)),
    ]
    sums = (
        read_pipe_files(folder, "id bigint")
        .select("file_path", (F.col("pos") + F.col("id")).alias("sum"))
        .distinct()
    )
    assert values(sums, "file_path", "sum") == [("busy.csv", 30_000), ("quiet.csv", 10)]


def test_write_rejects_path_traversal(spark, folder, tmp_path):
    with pytest.raises(Exception, match="would leave the output folder"):
        write_pipe_files(
            spark.range(1), folder, F.lit("../escaped.csv"), ["id"], ["id"]
        )
    assert not list(tmp_path.rglob("*.csv"))
