"""Helpers for starting streaming queries that store their output and checkpoints in a warehouse.

Without a trigger interval, a query processes all available data and stops. On restart, it resumes from its checkpoint.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickertide.plans.warehouse import Warehouse
from tickertide.session import scratch_scope
from tickertide.sources.folders import Folder


def get_checkpoint_folder(warehouse: Warehouse, name: str) -> Folder:
    return warehouse.folder.child(f"streams/{name}")


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    every: timedelta | None,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``write_batch``, which must be idempotent.

    Scratch data is released after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", get_checkpoint_folder(warehouse, name).path
    )
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    ).start()


def start_stateless_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    every: timedelta | None,
    write_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, for a stateless query that does not need the batch ID."""
    return start_foreach_batch(
        stream_df, warehouse, name, every, lambda batch_df, _: write_batch(batch_df)
    )
