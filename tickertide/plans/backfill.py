"""Backfill the full pipeline, from raw captures to reports, over any date range in resumable stages."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.days import ALL_DAYS, DayRange
from tickertide.operators.briefing import report_inputs
from tickertide.operators.forum import build_comment_blocks
from tickertide.plans import forum, news, ranking, reports
from tickertide.plans.warehouse import Warehouse
from tickertide.session import scratch_scope, run_concurrently
from tickertide.sources.inputs import input_path, read_input, read_keywords, spread

_COUNTED_TABLES = {
    "hit_count": "news_hits",
    "keyword_count": "keyword_summary",
    "rank_count": "rank_snapshots",
    "comment_count": "comments",
}


def load_report_inputs(warehouse: Warehouse, days: DayRange = ALL_DAYS) -> DataFrame:
    """Build the inputs for the given report days from the news hits, snapshots and comments in the warehouse."""
    hits, snapshots, comments = (
        warehouse[name].read(days.with_day_before())
        for name in ("news_hits", "rank_snapshots", "comments")
    )
    return days.select(
        report_inputs(hits, snapshots, build_comment_blocks(comments)), "report_day"
    )


def _fingerprint_inputs(inputs: Mapping[str, DataFrame]) -> dict[str, str]:
    """Fingerprint each input to detect added or removed rows. Captures are immutable, so only their IDs are hashed."""

    def hash_rows(name: str, df: DataFrame) -> DataFrame:
        key_columns = df.columns[:1] if "ingest_ts" in df.columns else df.columns
        return df.select(
            F.lit(name).alias("input"),
            F.xxhash64(*key_columns).cast("decimal(20)").alias("mark"),
        )

    row_hashes = reduce(
        DataFrame.union, (hash_rows(name, df) for name, df in inputs.items())
    )
    return dict(
        row_hashes.groupBy("input")
        .agg(F.concat_ws(":", F.count("*"), F.sum("mark")))
        .collect()
    )


def backfill(
    spark: SparkSession, input_dir: str, output_dir: str, days: DayRange = ALL_DAYS
) -> dict[str, int]:
    """Run all stages for a date range and return each output table's row count for the processed days.

    Each stage reads the tables written by upstream stages. The day before the range is also processed, because the
    first report depends on it. The ledger records the input fingerprints of each completed stage, and a stage is
    rerun only if they have changed.
    """
    warehouse = Warehouse.at(spark, output_dir)
    source_days = days.with_day_before()
    news_sources = ["news_polls", "keyword_files"]
    rank_sources = ["rank_polls", "quote_replies"]
    capture_sources = ["news_polls", *rank_sources, "forum_pages"]
    inputs = {
        name: read_input(spark, input_dir, name, source_days)
        for name in capture_sources
    }
    inputs["keyword_files"] = read_keywords(
        spark, input_path(input_dir, "keyword_files")
    )
    inputs["model_replies"] = days.select(
        read_input(spark, input_dir, "model_replies"), "report_day"
    )
    fingerprints = _fingerprint_inputs(inputs)

    def write_news_hits() -> None:
        news.monitor_news(
            warehouse, spread(inputs["news_polls"]), inputs["keyword_files"]
        )

    def write_keyword_summary() -> None:
        news.summarise_keywords(warehouse, source_days)

    def write_rank_snapshots() -> None:
        ranking.record_rankings(
            warehouse, spread(inputs["rank_polls"]), inputs["quote_replies"]
        )

    def write_comments() -> None:
        forum.mine_forums(
            warehouse,
            warehouse["rank_snapshots"].read(source_days),
            inputs["forum_pages"],
        )

    def write_reports() -> None:
        reply_provider = reports.make_recorded_provider(inputs["model_replies"])
        reports.write_morning_reports(
            warehouse, load_report_inputs(warehouse, days), reply_provider, days
        )

    def run_stage(
        table: str,
        job: Callable[[], None],
        sources: list[str],
        output_days: DayRange = source_days,
    ) -> dict:
        @scratch_scope()
        def run() -> dict:
            job()
            return {"rows": warehouse[table].read(output_days).count()}

        version = " ".join(fingerprints.get(name, "none") for name in sources)
        return {
            table: warehouse.run_once(f"backfill/{days}", table, run, version)["rows"]
        }

    news_counts, market_counts = run_concurrently(
        spark,
        lambda: run_stage("news_hits", write_news_hits, news_sources)
        | run_stage("keyword_summary", write_keyword_summary, news_sources),
        lambda: run_stage("rank_snapshots", write_rank_snapshots, rank_sources)
        | run_stage("comments", write_comments, [*rank_sources, "forum_pages"]),
    )
    return (
        news_counts
        | market_counts
        | run_stage("reports", write_reports, list(inputs), days)
    )


def build_daily_overview(warehouse: Warehouse) -> DataFrame:
    """Return daily row counts for each stage's table, with the status and inputs of that day's morning report."""
    table_counts = [
        warehouse[table].read().groupBy("day").agg(F.count("*").alias(name))
        for name, table in _COUNTED_TABLES.items()
    ]
    overview = warehouse["reports"].read().withColumnRenamed("report_day", "day")
    for daily_counts in table_counts:
        overview = overview.join(daily_counts, "day", "full")
    return overview.select(
        "day",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in _COUNTED_TABLES),
        F.col("status").alias("report_status"),
        F.col("news_count").alias("report_news_count"),
        "hot_codes",
    )
