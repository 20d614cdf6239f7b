"""Jobs that maintain the LLM's sentiment verdicts per stock. Replies may arrive out of order or more than once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.stocks import MARKETS, is_code, market_or_other
from tickertide.operators import replies
from tickertide.plans.warehouse import Warehouse
from tickertide.session import cached, run_concurrently


def _quarantine_invalid_replies(warehouse: Warehouse, analyses: DataFrame) -> None:
    reply_columns = ["report_day", "reply_id", "ingest_ts"]
    unparsable = analyses.filter(F.col("status") == "error").select(
        *reply_columns, F.lit("unparsable").alias("reason")
    )
    invalid_codes = (
        replies.explode_stock_sentiment(analyses)
        .filter(~is_code(F.col("code")))
        .select(
            *reply_columns, "pos", "code", "name", F.lit("invalid_code").alias("reason")
        )
    )
    rejects = unparsable.unionByName(invalid_codes, allowMissingColumns=True).distinct()
    warehouse["rejected_replies"].insert_new(rejects, ["reply_id", "pos"])


def _merge_replies(
    warehouse: Warehouse,
    model_replies: DataFrame,
    write_verdicts: Callable[[DataFrame], None],
) -> None:
    """Parse the replies once, pass their verdicts to ``write_verdicts``, and quarantine invalid records."""
    with cached(replies.parse_analysis(model_replies)) as analyses:
        run_concurrently(
            warehouse.spark,
            lambda: write_verdicts(replies.extract_verdicts(analyses)),
            lambda: _quarantine_invalid_replies(warehouse, analyses),
        )


def apply_reply_load(warehouse: Warehouse, model_replies: DataFrame) -> None:
    """Upsert replies into ``stock_sentiment``, which has one verdict per report day and stock."""

    def write_verdicts(verdicts: DataFrame) -> None:
        warehouse["stock_sentiment"].upsert(
            verdicts, replies.daily_sentiment, partitions=model_replies
        )

    _merge_replies(warehouse, model_replies, write_verdicts)


def update_current_sentiment(warehouse: Warehouse, model_replies: DataFrame) -> None:
    """Upsert replies into ``current_sentiment``, which has one verdict per stock."""

    def write_verdicts(verdicts: DataFrame) -> None:
        with_market = verdicts.withColumn("market", market_or_other(F.col("code")))
        warehouse["current_sentiment"].upsert(
            with_market, replies.current_sentiment, partitions=MARKETS
        )

    _merge_replies(warehouse, model_replies, write_verdicts)


def update_verdict_timeline(warehouse: Warehouse, model_replies: DataFrame) -> None:
    """Upsert replies into ``verdict_timeline``, the point-in-time history of each stock's latest known verdict.

    A late-arriving reply can close, split or remove existing validity periods. A verdict that was never current
    cannot become current later, so no state is needed beyond this table.
    """

    def write_verdicts(verdicts: DataFrame) -> None:
        period_columns = {
            "known_from": F.col("ingest_ts"),
            "known_until": F.lit(None).cast("timestamp_ntz"),
            "market": market_or_other(F.col("code")),
        }
        periods = verdicts.filter(is_code(F.col("code"))).withColumns(period_columns)
        warehouse["verdict_timeline"].upsert(
            periods, replies.verdict_periods, partitions=MARKETS
        )

    _merge_replies(warehouse, model_replies, write_verdicts)
