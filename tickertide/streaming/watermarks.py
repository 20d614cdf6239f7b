"""Protect a stream's watermark from erroneous future timestamps.

Spark's watermark follows the maximum event time seen, so a single row dated next year would close every open window
and make all subsequent rows late. A query with multiple watermarks uses the minimum, so each stream gets a second
watermark based only on confirmed timestamps. A far-future row then stays in its window until the watermark catches up.
Timestamps are validated against each other, never against processing time, so a replay behaves like the live stream.
"""

import json
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickertide.functions.clock import timestamp_ntz_literal, to_event_time
from tickertide.sources.folders import Folder
from tickertide.streaming.inbox import END_OF_INPUT

# Covers normal delivery delays, so in-flight captures do not trigger late-data corrections.
DEFAULT_LATENESS = timedelta(minutes=5)
# Longer than the longest market holiday, during which a feed may be idle.
MAX_LEAD = timedelta(days=14)
# After an outage longer than MAX_LEAD, new timestamps must span this period before they are confirmed.
CONFIRMATION_PERIOD = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_FINAL_WATERMARK_MICROS = (END_OF_INPUT - _EPOCH + timedelta(days=1000)) // _MICROSECOND
_MAX_UNCONFIRMED_TIMESTAMPS = 16


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // _MICROSECOND} microseconds"


def event_time(id_column: str) -> Column:
    """Return a row's event time. The end-of-input heartbeat (null ``id_column``) is placed after all other rows."""
    is_end_of_input = F.col(id_column).isNull() & (
        F.col("ingest_ts") == timestamp_ntz_literal(END_OF_INPUT)
    )
    return F.when(
        is_end_of_input, F.timestamp_micros(F.lit(_FINAL_WATERMARK_MICROS))
    ).otherwise(to_event_time("ingest_ts"))


@dataclass
class FeedClock:
    """A feed's latest confirmed timestamp (``believed``) and later unconfirmed ones (``doubted``), in microseconds."""

    believed: int | None = None
    doubted: list[int] = field(default_factory=list)

    def see(self, timestamp: int) -> None:
        """Advance the clock if ``timestamp`` can be confirmed.

        A timestamp is confirmed if it is at most ``MAX_LEAD`` after the latest confirmed one, or between
        ``CONFIRMATION_PERIOD`` and ``MAX_LEAD`` after an unconfirmed one. A feed's first timestamp is also
        unconfirmed, but any later one within ``MAX_LEAD`` of it initializes the clock.
        """
        is_initialized = self.believed is not None
        if is_initialized and timestamp <= self.believed:
            return
        max_lead_micros = MAX_LEAD // _MICROSECOND
        confirmation_micros = (
            CONFIRMATION_PERIOD // _MICROSECOND if is_initialized else 1
        )
        deltas = [
            timestamp - unconfirmed
            for unconfirmed in self.doubted
            if 0 <= timestamp - unconfirmed <= max_lead_micros
        ]
        within_max_lead = (
            is_initialized and timestamp - self.believed <= max_lead_micros
        )
        if (
            within_max_lead
            or max(deltas, default=0) >= confirmation_micros
            or timestamp == _FINAL_WATERMARK_MICROS
        ):
            self.believed, self.doubted = timestamp, []
        elif not deltas:
            self.doubted = [*self.doubted, timestamp][-_MAX_UNCONFIRMED_TIMESTAMPS:]


def _compute_daily_min_max(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        min_max = pdf.groupby(["inbox", "day"])["stamp"].agg(["min", "max"]).stack()
        yield pd.DataFrame(
            {
                "stream": 0,
                "inbox": min_max.index.get_level_values("inbox"),
                "stamp": min_max.values,
            }
        )


def track_confirmed_event_time(df: DataFrame, n_inboxes: int) -> DataFrame:
    """Return a stream with one column, ``believed``: the minimum confirmed event time across inboxes for each batch.

    ``df`` must have ``inbox`` (the inbox index), ``day`` and ``event_time`` columns. Each task pre-aggregates its rows
    to daily minimum and maximum timestamps before the shuffle to the stateful operator that holds the feed clocks.
    """

    def update_clocks(
        _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        clocks = [
            FeedClock(*clock_state)
            for clock_state in (
                json.loads(state.get[0]) if state.exists else [()] * n_inboxes
            )
        ]
        for timestamp, inbox_index in sorted(
            pd.concat(frames)[["stamp", "inbox"]].to_numpy().tolist()
        ):
            clocks[inbox_index].see(timestamp)
        state.update((json.dumps(list(map(astuple, clocks))),))
        if all(clock.believed is not None for clock in clocks):
            yield pd.DataFrame({"stamp": [min(clock.believed for clock in clocks)]})

    timestamps_df = df.select(
        "inbox", "day", F.unix_micros("event_time").alias("stamp")
    )
    min_max_df = timestamps_df.dropna().mapInPandas(
        _compute_daily_min_max, "stream bigint, inbox bigint, stamp bigint"
    )
    confirmed_df = min_max_df.groupBy("stream").applyInPandasWithState(
        update_clocks,
        "stamp bigint",
        "clocks string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return confirmed_df.select(F.timestamp_micros("stamp").alias("believed"))


def read_checkpoint_watermark(checkpoint: Folder, batch_id: int) -> datetime:
    """Read a batch's watermark from the checkpoint's offset log, since ``foreachBatch`` does not expose it."""
    _, metadata_json, *_ = checkpoint.read_note(f"offsets/{batch_id}").splitlines()
    return _EPOCH + min(
        timedelta(milliseconds=json.loads(metadata_json)["batchWatermarkMs"]),
        datetime.max - _EPOCH,
    )
