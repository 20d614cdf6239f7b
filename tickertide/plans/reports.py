"""Jobs that write the morning reports and queue them for subscribers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.days import ALL_DAYS, DayRange
from tickertide.operators import reports
from tickertide.operators.prompts import build_prompts
from tickertide.operators.replies import latest_replies
from tickertide.plans.calls import ChatClient, call_llm
from tickertide.plans.warehouse import Warehouse

# Adds two columns to the prompts: ``asked`` (whether the model was called) and ``body`` (its raw answer).
AnswerProvider = Callable[[DataFrame], DataFrame]


def make_recorded_provider(model_replies: DataFrame) -> AnswerProvider:
    """Return a provider that uses the latest recorded reply for each report day."""

    def join_replies(prompts: DataFrame) -> DataFrame:
        latest = latest_replies(model_replies.drop("http_status"))
        return prompts.join(latest, "report_day", "left").withColumn(
            "asked", F.col("reply_id").isNotNull()
        )

    return join_replies


def make_live_provider(warehouse: Warehouse, client: ChatClient) -> AnswerProvider:
    """Return a provider that calls an LLM for each report day."""
    return lambda prompts: call_llm(warehouse, prompts, client)


def write_morning_reports(
    warehouse: Warehouse,
    inputs: DataFrame,
    provider: AnswerProvider,
    days: DayRange = ALL_DAYS,
) -> None:
    """Write prompts and raw answers to ``briefings`` and rendered reports to ``reports``, overwriting by report day.

    A report is produced even if the answer failed or is missing.
    """
    briefings_table = warehouse["briefings"]
    reports_table = warehouse["reports"]
    prompts = build_prompts(days.select(inputs, "report_day")).withColumn(
        "news_count", F.size("news")
    )
    briefings = provider(
        prompts.select(
            "report_day", "news_count", "hot", "system_prompt", "user_prompt"
        )
    )
    briefings_table.replace(briefings, covering=days.dates())
    analyses = reports.parse_answers(briefings_table.read(days))
    reports_table.replace(
        reports.render_sentiment_reports(analyses),
        covering=briefings_table.written_days(days),
    )


def write_digests(
    warehouse: Warehouse, briefings: DataFrame, summary: DataFrame, blocks: DataFrame
) -> None:
    """Render a digest for each answered report day and overwrite those partitions of ``digests``."""
    warehouse["digests"].replace(
        reports.render_digest_reports(reports.parse_answers(briefings), summary, blocks)
    )


def queue_reports(
    warehouse: Warehouse, routes: DataFrame, days: DayRange = ALL_DAYS
) -> None:
    """Write one message per stored report and subscription to ``outbox``, overwriting by report day.

    Delivery is handled by a mail relay that reads the table. Invalid subscriptions go to ``rejected_routes``.
    """
    reports_table = warehouse["reports"]
    messages = reports.address_reports(reports_table.read(days), routes)
    warehouse["outbox"].replace(messages, covering=reports_table.written_days(days))
    invalid_routes = reports.validate_routes(routes).filter(F.col("reason").isNotNull())
    warehouse["rejected_routes"].insert_new(invalid_routes, ["route_id", "reason"])
