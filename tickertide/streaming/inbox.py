"""Inboxes: landing directories where collectors write Parquet files for one input table, read as a stream.

Event time only advances when data arrives. An idle collector therefore sends a *heartbeat*, a row with ``ingest_ts``
and no id, so that days and windows close on time. Closing an inbox sends a final heartbeat.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickertide.functions.clock import timestamp_ntz_literal
from tickertide.sources.folders import Folder
from tickertide.sources.inputs import INPUT_SCHEMAS, create_empty_df, drop_heartbeats

END_OF_INPUT = datetime(9999, 12, 31)


@dataclass(frozen=True)
class Inbox:
    """The landing directory for the input table named ``table``."""

    folder: Folder
    table: str

    def deliver(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.folder.path)

    def heartbeat(self, timestamp: datetime) -> None:
        """Write a heartbeat row signaling that the collector's clock has reached ``timestamp``."""
        spark = self.folder.spark
        df = spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(timestamp).alias("ingest_ts")
        )
        self.deliver(
            create_empty_df(spark, INPUT_SCHEMAS[self.table]).unionByName(
                df, allowMissingColumns=True
            )
        )

    def close(self) -> None:
        """Signal end of input so that readers close all open windows."""
        self.heartbeat(END_OF_INPUT)

    def stream_with_heartbeats(self) -> DataFrame:
        self.folder.create()
        return self.folder.spark.readStream.schema(INPUT_SCHEMAS[self.table]).parquet(
            self.folder.path
        )

    def stream(self) -> DataFrame:
        """Stream all delivered rows, including late data but excluding heartbeats."""
        return drop_heartbeats(self.stream_with_heartbeats())

    def read_files(self, urls: Iterable[str]) -> DataFrame:
        """The rows and heartbeats of some delivered files, named as ``_metadata.file_path`` names them."""
        escaped_paths = (
            re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(url)) for url in urls
        )
        return self.folder.spark.read.schema(INPUT_SCHEMAS[self.table]).parquet(
            *escaped_paths
        )


def replay(
    batches_by_inbox: Mapping[Inbox, Sequence[DataFrame]],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Replay recorded data by delivering one batch per inbox at each step and running the query to completion.

    The query resumes from its checkpoint at every step, and the inboxes are closed on the last one.
    """
    num_steps = max(map(len, batches_by_inbox.values()))
    for step in range(num_steps):
        for inbox, batches in batches_by_inbox.items():
            if step < len(batches):
                inbox.deliver(batches[step])
            if step == num_steps - 1:
                inbox.close()
        start_query().awaitTermination()
