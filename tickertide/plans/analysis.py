"""Run LLM analysis of the whole market in chunks, since a day's data is too large for a single prompt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.operators.briefing import assign_next_report_day
from tickertide.operators.ordering import first_row_per_key
from tickertide.operators.prompts import (
    STOCKS_PER_CHUNK,
    build_chunk_prompts,
    build_overview_prompts,
)
from tickertide.operators.replies import extract_verdicts
from tickertide.operators.reports import parse_answers
from tickertide.plans.calls import ChatClient, call_llm
from tickertide.plans.warehouse import Warehouse
from tickertide.research.quality import check_verdict_codes
from tickertide.session import materialize


def analyse_whole_market(
    warehouse: Warehouse,
    report_inputs: DataFrame,
    comment_blocks: DataFrame,
    client: ChatClient,
    stocks_per_chunk: int = STOCKS_PER_CHUNK,
) -> DataFrame:
    """Return one row per report day and discussed stock, with its verdict and the day's news focus and market summary.

    Each day uses one overview prompt and one prompt per chunk of stocks. A verdict's code is validated against its
    name, and the verdict is kept only if that stock was in the prompt. ``status`` is ok, error, skipped, or
    ``omitted`` if a valid response left the stock out. A day without comments yields one row with null stock columns.
    """
    chunk_prompts = build_chunk_prompts(comment_blocks, stocks_per_chunk).select(
        "report_day", "codes", "system_prompt", "user_prompt"
    )
    prompts = chunk_prompts.unionByName(
        build_overview_prompts(report_inputs), allowMissingColumns=True
    )
    responses = call_llm(warehouse, prompts, client).select(
        "report_day", "codes", "asked", "body"
    )
    analyses = materialize(parse_answers(responses))

    join_keys = ["report_day", "code"]
    checked_verdicts = check_verdict_codes(
        extract_verdicts(analyses), comment_blocks
    ).withColumn("code", F.col("checked_code"))
    requested_verdicts = checked_verdicts.filter(
        F.array_contains("codes", F.col("code"))
    ).select(*join_keys, "pos", "sentiment", "tag", "reason")
    is_omitted = (F.col("status") == "ok") & F.col("pos").isNull()
    stocks = (
        analyses.select("report_day", F.explode("codes").alias("code"), "status")
        .join(
            assign_next_report_day(comment_blocks).select(*join_keys, "name"), join_keys
        )
        .join(
            first_row_per_key(requested_verdicts, join_keys, ["pos"]), join_keys, "left"
        )
        .withColumn("status", F.when(is_omitted, "omitted").otherwise(F.col("status")))
        .select(*join_keys, "name", "status", "sentiment", "tag", "reason")
    )
    overviews = analyses.filter(F.col("codes").isNull()).select(
        "report_day",
        F.col("status").alias("overview_status"),
        "news_summary",
        "market_summary",
    )
    return stocks.join(overviews, "report_day", "right")
