"""Tests for table storage, the job ledger and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import at, data_files, day, values
from tickertide import session
from tickertide.days import DayRange
from tickertide.operators.ordering import last_row_per_key
from tickertide.sources.folders import Folder
from tickertide.sources.tables import Table

SCHEMA = "day date, code string, version int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(Folder(spark, str(tmp_path / "table")), SCHEMA)


def stored(table):
    return [
        (row_day.day, code, version)
        for row_day, code, version in values(table.read(), "day", "code", "version")
    ]


def newest(rows):
    return last_row_per_key(rows, ["day", "code"], ["version"])


def test_unwritten_table_is_empty(table):
    assert table.read().columns == ["day", "code", "version"]
    assert stored(table) == []


def test_replace_overwrites_only_covered_partitions(table, frame):
    table.replace(
        frame(SCHEMA, (day(1), "001", 1), (day(2), "001", 1), (day(3), "001", 1))
    )
    table.replace(
        frame(SCHEMA, (day(2), "002", 2)),
        covering=frame("day date", (day(2),), (day(3),), (day(4),)),
    )
    assert stored(table) == [(1, "001", 1), (2, "002", 2)]
    assert "day=2024-03-04" not in table.folder.names()


def test_insert_new_skips_existing_keys_without_rewriting_files(table, frame):
    table.insert_new(
        frame(SCHEMA, (day(1), "001", 1), (day(1), None, 1)), ["day", "code"]
    )
    files_before = data_files(table)
    table.insert_new(
        frame(SCHEMA, (day(1), "001", 2), (day(1), None, 2), (day(2), "001", 2)),
        ["day", "code"],
    )
    assert stored(table) == [(1, None, 1), (1, "001", 1), (2, "001", 2)]
    assert {name for name in data_files(table) if "2024-03-01" in name} == files_before


def test_upsert_does_not_rewrite_other_partitions(table, frame):
    table.upsert(
        frame(SCHEMA, (day(1), "001", 1), (day(2), "001", 5), (day(2), "002", 1)),
        newest,
        [day(1), day(2)],
    )
    first_day_files = {name for name in data_files(table) if "2024-03-01" in name}
    table.upsert(
        frame(SCHEMA, (day(2), "001", 2), (day(2), "002", 2)), newest, [day(2)]
    )
    assert stored(table) == [(1, "001", 1), (2, "001", 5), (2, "002", 2)]
    assert first_day_files < data_files(table)
    assert len(data_files(table)) == 2


def test_compaction_preserves_rows_and_reduces_file_count(table, frame):
    for version in range(3):
        table.append(frame(SCHEMA, (day(1), "001", version), (day(2), "001", version)))
    rows_before = stored(table)
    table.compact(DayRange(last=day(1)))
    assert stored(table) == rows_before and len(data_files(table)) == 1 + 3


def test_upsert_recovers_from_failed_partition_overwrite_without_data_loss(
    table, frame, monkeypatch
):
    table.upsert(frame(SCHEMA, (day(1), "001", 1)), newest, [day(1)])

    def truncate_partition_and_fail(*_):
        frame("code string, version int").write.mode("overwrite").parquet(
            table.folder.child("day=2024-03-01").path
        )
        raise ConnectionError

    updates = frame(SCHEMA, (day(1), "002", 1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write", truncate_partition_and_fail)
        table.upsert(updates, newest, [day(1)])
    assert stored(table) == []

    table.upsert(updates, newest, [day(1)])
    table.upsert(frame(SCHEMA, (day(1), "002", 2)), newest, [day(1)])
    table.upsert(frame(SCHEMA, (day(2), "003", 1)), newest, [day(2)])
    assert stored(table) == [(1, "001", 1), (1, "002", 2), (2, "003", 1)]


def test_run_once_skips_completed_steps_and_retries_failed_steps(warehouse):
    def fail():
        raise ConnectionError

    with pytest.raises(ConnectionError):
        warehouse.run_once("job", "step", fail)
    assert warehouse.run_once("job", "step", lambda: {"rows": 3}) == {"rows": 3}
    assert warehouse.run_once("job", "step", fail) == {"rows": 3}


def test_make_own_rejects_existing_folder(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).make_own("theirs")


def test_day_range_bounds_are_inclusive(frame):
    timestamps = [
        at(1, "23:59:59.999999"),
        at(2, "00:00"),
        at(3, "23:59:59.999999"),
        at(4, "00:00"),
    ]
    filtered = DayRange(day(2), day(3)).select(
        frame("moment timestamp_ntz", *zip(timestamps)), "moment"
    )
    assert values(filtered, "moment") == timestamps[1:3]
    with pytest.raises(ValueError):
        DayRange(day(3), day(2))


def test_materialize_writes_to_configured_checkpoint_dir(
    spark, frame, tmp_path, monkeypatch
):
    original_get = spark.conf.get
    shared_dir = str(tmp_path / "shared")
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: (
            shared_dir
            if key == session.CHECKPOINT_SETTING
            else original_get(key, *args)
        ),
    )
    assert values(session.materialize(frame("id int", (1,))), "id") == [1]
    assert list(Path(shared_dir).rglob("*.parquet"))


def test_shared_root_falls_back_to_warehouse_dir_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs://lake/tables"}, sparkContext=context
    )
    assert session.get_shared_root(fake_spark).path == "hdfs://lake/tables/tickertide"


def test_shared_root_falls_back_to_local_disk_only_in_local_mode():
    def get_root(master):
        context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
        return session.get_shared_root(
            SimpleNamespace(
                conf={"spark.sql.warehouse.dir": "file:/own"}, sparkContext=context
            )
        )

    assert get_root("local[8]").path == "file:/own/tickertide"
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        get_root("yarn")


def test_scratch_scope_deletes_unretained_results_and_checkpointer_keeps_only_last_step(
    spark, frame
):
    def exists_on_disk(rows):
        return all(
            Path(name.removeprefix("file://")).exists() for name in rows.inputFiles()
        )

    with session.scratch_scope():
        with session.scratch_scope() as retain:
            checkpointer = session.IterationCheckpointer()
            first = checkpointer.advance(frame("id int", (1,)))
            second = checkpointer.advance(first)
            (materialized,) = session.run_concurrently(
                spark, lambda: session.materialize(second)
            )
            retained = retain(materialized)
            assert list(map(exists_on_disk, (first, second, materialized))) == [
                False,
                True,
                True,
            ]
        assert (
            not exists_on_disk(second)
            and not exists_on_disk(materialized)
            and values(retained, "id") == [1]
        )
    assert not exists_on_disk(retained)
