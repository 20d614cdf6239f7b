"""Queries for the report pipeline: aligned inputs, prompts, LLM calls, reports and the outbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.operators import briefing, news, prompts
from tickertide.operators.replies import explode_news_focus, extract_reply_text
from tickertide.plans import reports as jobs
from tickertide.plans.analysis import analyse_whole_market
from tickertide.plans.backfill import backfill, build_daily_overview
from tickertide.plans.calls import CHAT_URL_SETTING, ChatClient, call_llm
from tickertide.plans.warehouse import Warehouse
from tickertide.queries import common
from tickertide.research.grounding import match_focus_sources
from tickertide.session import materialize, get_shared_root, run_concurrently
from tickertide.sources.inputs import read_input


def news_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword hits in each report day's lookback window: the previous day and the same day before 06:00."""
    return briefing.assign_report_days(common.hits(spark, data_dir))


def report_recent_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 keyword hits as of 06:00 on each report day."""
    recent_news = briefing.recent_news(common.hits(spark, data_dir))
    return recent_news.select(
        "report_day",
        F.col("place").alias("pos"),
        "item_id",
        "datetime",
        "content",
        "target",
    )


def focus_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each focus text to the most similar news item in its prompt, and list numbers found in no item."""
    focus_items = explode_news_focus(common.analyses(spark, data_dir))
    return match_focus_sources(
        focus_items, briefing.recent_news(common.hits(spark, data_dir))
    )


def resolve_rank_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which day's ranking each report uses."""
    return briefing.resolve_rank_day(common.snapshots(spark, data_dir))


def report_hot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report day's numbered list of ten hot stocks, taken from the first rows of its rank day."""
    return briefing.hot_list(common.snapshots(spark, data_dir)).withColumnRenamed(
        "place", "pos"
    )


def hot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report day's hot list, taken from the latest snapshot before 06:00."""
    return briefing.hot_list(
        common.snapshots(spark, data_dir), snapshot="latest"
    ).withColumnRenamed("place", "pos")


def collect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each report day's hot list into an array of structs."""
    return briefing.collect_records(
        briefing.hot_list(common.snapshots(spark, data_dir)),
        ["code", "name", "heat"],
        "hot",
    )


def align_report_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join news, rankings and comments on report day, including days that have only a ranking."""
    recent_news = briefing.recent_news(common.hits(spark, data_dir))
    hot_stocks = briefing.hot_list(common.snapshots(spark, data_dir))
    return briefing.align_report_inputs(
        recent_news, hot_stocks, common.blocks(spark, data_dir)
    )


def report_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return news, rankings and the previous day's comments for each report day that has news or comments."""
    return common.report_inputs(spark, data_dir)


def report_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat prompt for each report day."""
    return prompts.build_prompts(common.report_inputs(spark, data_dir)).select(
        "report_day",
        F.size("news").alias("news_count"),
        F.size("hot").alias("hot_count"),
        "comment_part",
        "system_prompt",
        "user_prompt",
    )


def market_prompt_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split market-wide comments into prompts of five stocks each."""
    chunks = prompts.build_chunk_prompts(common.blocks(spark, data_dir))
    return chunks.select(
        "report_day",
        "chunk",
        "codes",
        F.col("title_count").cast("int"),
        "comment_text",
        "user_prompt",
    )


def batch_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each daily prompt through a client that replays recorded replies, and store the responses."""
    client = ChatClient.replaying(read_input(spark, data_dir, "model_replies"))
    daily_prompts = report_prompts(spark, data_dir).select(
        "report_day", "system_prompt", "user_prompt"
    )
    return call_llm(Warehouse.temporary(spark), daily_prompts, client).select(
        "report_day",
        "outcome",
        F.col("recording_id").alias("reply_id"),
        extract_reply_text(F.col("body")).alias("content"),
    )


def live_model_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily news and classify each discussed stock's sentiment with the LLM set in the session config.

    If the model or its API token is missing, no requests are sent and every row has status ``skipped``. API calls
    cost money, so responses are cached in the shared folder across runs.
    """
    blocks = materialize(common.blocks(spark, data_dir))
    inputs = briefing.report_inputs(
        common.hits(spark, data_dir), common.snapshots(spark, data_dir), blocks
    )
    use_shared_cache = spark.conf.get(CHAT_URL_SETTING, None) is not None
    warehouse = (
        Warehouse(get_shared_root(spark).child("model-answers"))
        if use_shared_cache
        else Warehouse.temporary(spark)
    )
    return analyse_whole_market(
        warehouse, inputs, blocks, ChatClient.from_settings(spark)
    )


def _build_report_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    reply_provider = jobs.make_recorded_provider(
        read_input(spark, data_dir, "model_replies")
    )
    jobs.write_morning_reports(
        warehouse, common.report_inputs(spark, data_dir), reply_provider
    )
    return warehouse


def morning_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each day's 06:00 report from the recorded model reply."""
    return _build_report_warehouse(spark, data_dir)["reports"].read().drop("news_count")


def report_outbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each morning report once per subscriber."""
    warehouse = _build_report_warehouse(spark, data_dir)
    jobs.queue_reports(warehouse, read_input(spark, data_dir, "mail_routes"))
    return warehouse["outbox"].read()


def digest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the daily digests: keyword table, hot list and titles per stock, each with commentary."""
    warehouse = Warehouse.temporary(spark)
    hits, blocks = run_concurrently(
        spark,
        lambda: materialize(common.hits(spark, data_dir)),
        lambda: materialize(common.blocks(spark, data_dir)),
    )
    inputs = briefing.report_inputs(
        hits, common.snapshots(spark, data_dir), blocks
    ).select("report_day", "hot")
    inputs_with_replies = jobs.make_recorded_provider(
        read_input(spark, data_dir, "model_replies")
    )(inputs)
    jobs.write_digests(
        warehouse, inputs_with_replies, news.keyword_summary(hits), blocks
    )
    return warehouse["digests"].read()


def full_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every stage over the full history, from raw captures to reports, and return daily row counts."""
    warehouse = Warehouse.temporary(spark)
    backfill(spark, data_dir, warehouse.folder.path)
    return build_daily_overview(warehouse)
