"""Streaming query that updates current sentiment from model replies."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickertide.plans.sentiment import update_current_sentiment
from tickertide.plans.warehouse import Warehouse
from tickertide.streaming.inbox import Inbox
from tickertide.streaming.sinks import start_stateless_foreach_batch


def start_current_sentiment(
    warehouse: Warehouse, replies: Inbox, every: timedelta | None = None
) -> StreamingQuery:
    """Keep ``current_sentiment`` up to date. The table is the only state, so replies may arrive in any order."""

    def write_batch(batch_df: DataFrame) -> None:
        update_current_sentiment(warehouse, batch_df)

    return start_stateless_foreach_batch(
        replies.stream(), warehouse, "current_sentiment", every, write_batch
    )
