"""Stateful streaming queries that keep open windows in Spark's state store and recompute closed ones for late data.

Spark evicts a window once the watermark passes it and silently drops any late rows for it. To account for those rows,
the keys of all input rows are also sent directly to the sink, bypassing the stateful operators. The sink detects late
rows and recomputes only the affected windows from the inbox files that contain those hours. A batch without late rows
reads only its own input.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertide.functions.clock import (
    capture_day,
    from_event_time,
    timestamp_ntz_literal,
)
from tickertide.plans.warehouse import Warehouse
from tickertide.session import (
    SHUFFLE_PARTITIONS,
    materialize,
    session_setting,
    run_concurrently,
)
from tickertide.sources.tables import Table
from tickertide.streaming.hours import (
    day_of,
    to_epoch_hour,
    get_spanned_hours,
    within_hour_bounds,
)
from tickertide.streaming.inbox import Inbox
from tickertide.streaming.sinks import get_checkpoint_folder, start_foreach_batch
from tickertide.streaming.watermarks import (
    track_confirmed_event_time,
    format_duration,
    event_time,
    read_checkpoint_watermark,
)

Transform = Callable[[DataFrame], DataFrame]

_STARTED_MARKER = "begun"


@dataclass(frozen=True)
class MicroBatch:
    """The data and metadata passed to a sink for one micro-batch.

    ``results`` is the output of the stateful operators, and ``overdue`` holds the keys of input rows with timestamps
    at or before the ``watermark``. ``reread`` returns all input rows ingested so far for the given hours.
    If ``repeated`` is true, the output table may already contain some of the results.
    """

    results: DataFrame
    result_days: set[date]
    overdue: DataFrame
    overdue_hours: set[int]
    previous_watermark: datetime
    watermark: datetime
    reread: Callable[[Collection[int]], DataFrame]
    repeated: bool

    @property
    def late_hours(self) -> set[int]:
        """The hours for which this batch has rows dated before the watermark's day."""
        return {
            hour for hour in self.overdue_hours if day_of(hour) < self.watermark.date()
        }

    @property
    def late_days(self) -> set[date]:
        return set(map(day_of, self.late_hours))

    def has_passed(self, timestamp: Column) -> Column:
        return timestamp <= timestamp_ntz_literal(self.watermark)

    def publish(self, table: Table, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Write rows derived from ``results`` to a table idempotently, so retries do not create duplicates."""
        if self.result_days and self.repeated:
            table.replace_groups(materialize(df), key_columns)
        elif self.result_days:
            table.append(df)

    def reopened(self, assign_windows: Transform, key_column: str) -> DataFrame | None:
        """Return all input for each closed ``window`` and key that received a late row, or None if there are none."""
        if not self.overdue_hours:
            return None
        start = from_event_time("window.start")
        end = from_event_time("window.end")
        late_keys_df = materialize(
            assign_windows(self.overdue)
            .filter(self.has_passed(end))
            .select("window", key_column)
            .distinct()
        )
        hours = get_spanned_hours(late_keys_df, start, end - timedelta.resolution)
        return (
            assign_windows(self.reread(hours)).join(
                late_keys_df, ["window", key_column], "left_semi"
            )
            if hours
            else None
        )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _union_with_source_metadata(source_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the inbox DataFrames by column name, adding source and time metadata to each row."""

    def build_metadata_columns(inbox_index: int, id_column: str) -> dict[str, Column]:
        return {
            "inbox": F.lit(inbox_index),
            "file": F.col("_metadata.file_path"),
            "day": capture_day(),
            "hour": to_epoch_hour(F.col("ingest_ts")),
            "event_time": event_time(id_column),
            "heartbeat": F.col(id_column).isNull(),
        }

    return _union_by_name(
        df.withColumns(build_metadata_columns(index, df.columns[0]))
        for index, df in enumerate(source_dfs)
    )


def _extract_captures(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("heartbeat")).drop("inbox", "file", "hour", "heartbeat")


def start_stateful_query(
    warehouse: Warehouse,
    name: str,
    inboxes: Sequence[Inbox],
    aggregate: Transform,
    write_batch: Callable[[MicroBatch], None],
    key_columns: Sequence[str],
    lateness: timedelta,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``aggregate`` over the inboxes' rows, and call ``write_batch`` with each :class:`MicroBatch`.

    ``day`` and the watermarked ``event_time`` are added to the input, and the aggregate must return a ``day`` column.
    The watermark lags the slowest inbox by ``lateness``. ``key_columns`` are the input columns that ``write_batch``
    needs from late rows. Inbox files must be retained for as long as late rows may arrive for their days.
    """
    spark = warehouse.spark
    checkpoint = get_checkpoint_folder(warehouse, name)
    file_index = Table(
        checkpoint.child("files"), "day date, hour int, inbox int, file string"
    )

    input_df = _union_with_source_metadata(
        inbox.stream_with_heartbeats() for inbox in inboxes
    )
    # observe() blocks predicate pushdown, so heartbeats and invalid rows still advance the watermark.
    watermarked_df = input_df.withWatermark("event_time", "0 seconds").observe(
        "input", F.count_if("heartbeat").alias("heartbeats")
    )
    arrival_struct = F.struct(
        "inbox", "file", "day", "hour", "ingest_ts", "event_time", *key_columns
    )
    branches = [
        aggregate(_extract_captures(watermarked_df)).select(
            F.struct("*").alias("result")
        ),
        input_df.filter(~F.col("heartbeat")).select(arrival_struct.alias("arrival")),
        track_confirmed_event_time(input_df, len(inboxes)).withWatermark(
            "believed", format_duration(lateness)
        ),
    ]

    def reread_hours(hours: Collection[int], arrivals_df: DataFrame) -> DataFrame:
        hour_filter = F.expr(f"hour IN ({', '.join(map(str, sorted(hours)))})")
        index_df = file_index.read_partitions(set(map(day_of, hours))).union(
            arrivals_df.select(file_index.columns)
        )
        # A file indexed by day only (null hour) may contain any hour of that day.
        matching_files_df = index_df.filter(hour_filter | F.col("hour").isNull())
        files_by_inbox = dict(
            matching_files_df.groupBy("inbox").agg(F.collect_set("file")).collect()
        )
        source_dfs = (
            inbox.read_files(files_by_inbox.get(index, []))
            for index, inbox in enumerate(inboxes)
        )
        return _extract_captures(
            _union_with_source_metadata(source_dfs).filter(
                hour_filter & within_hour_bounds(F.col("ingest_ts"), hours)
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Treat the first batch as a retry, since an earlier job may already have populated the tables.
        is_retry = batch_id == 0 or checkpoint.read_note(_STARTED_MARKER) == str(
            batch_id
        )
        if not is_retry:
            checkpoint.write_note(_STARTED_MARKER, str(batch_id))
        previous_watermark, watermark = (
            read_checkpoint_watermark(checkpoint, i)
            for i in (max(batch_id - 1, 0), batch_id)
        )

        batch_df = materialize(batch_df, spark)
        results_df, arrivals_df = (
            batch_df.dropna(subset=column).select(f"{column}.*")
            for column in ("result", "arrival")
        )
        is_overdue = F.col("arrival.ingest_ts") <= timestamp_ntz_literal(watermark)
        summary_rows = (
            batch_df.select("result.day", "arrival.hour", is_overdue.alias("overdue"))
            .distinct()
            .collect()
        )

        def update_file_index() -> None:
            if any(row.hour is not None for row in summary_rows):
                file_index.append(arrivals_df.select(file_index.columns).distinct())

        batch = MicroBatch(
            results=results_df,
            result_days={row.day for row in summary_rows if row.day},
            overdue=batch_df.filter(is_overdue).select("arrival.*"),
            overdue_hours={row.hour for row in summary_rows if row.overdue},
            previous_watermark=previous_watermark,
            watermark=watermark,
            reread=lambda hours: reread_hours(hours, arrivals_df),
            repeated=is_retry,
        )
        run_concurrently(spark, lambda: write_batch(batch), update_file_index)

    with session_setting(
        spark, SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism)
    ):
        return start_foreach_batch(
            _union_by_name(branches), warehouse, name, every, process_batch, output_mode
        )
