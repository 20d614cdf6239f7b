"""The warehouse: a root folder containing all job output tables and a ledger of completed work."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.session import materialized, create_scratch_folder
from tickertide.sources.folders import Folder
from tickertide.sources.inputs import input_path, read_input
from tickertide.sources.remote import RESPONSE_FIELDS
from tickertide.sources.tables import Table

_CAPTURE_FIELDS = "day date, ingest_ts timestamp_ntz"
_HIT_FIELDS = (
    f"{_CAPTURE_FIELDS}, news_id string, datetime string, content string, target string"
)
_FAILED_POLL_FIELDS = (
    f"poll_id bigint, {_CAPTURE_FIELDS}, http_status int, reason string"
)
_PAYLOAD_FIELDS = f"feed string, capture_id bigint, {_CAPTURE_FIELDS}, request_key string, body binary"
_RANK_FIELDS = "datetime timestamp_ntz, rank int, code string, name string, heat double"
_QUOTE_NAME_FIELDS = f"quote_id bigint, {_CAPTURE_FIELDS}, symbol string, name string"
_REPLY_FIELDS = "report_day date, reply_id bigint, ingest_ts timestamp_ntz"
_VERDICT_FIELDS = f"{_REPLY_FIELDS}, pos int, code string, name string, sentiment string, score int, tag string, reason string"
_HOT_LIST_FIELD = "hot array<struct<code string, name string, heat double>>"
_PROCESSED_FILE_FIELDS = (
    "path string, length bigint, modificationTime timestamp_ltz, input string"
)


def _table_factory(schema: str, *partition_by: str) -> Callable[[Folder], Table]:
    return lambda folder: Table(folder, schema, partition_by)


TABLE_DEFINITIONS = {
    # News
    "news_hits": _table_factory(f"poll_id bigint, pos int, {_HIT_FIELDS}", "day"),
    "news_stories": _table_factory(
        f"item_id bigint, {_CAPTURE_FIELDS}, news_id string, showtime string, digest string",
        "day",
    ),
    "item_hits": _table_factory(f"item_id bigint, {_HIT_FIELDS}", "day"),
    "keyword_summary": _table_factory(
        "day date, target string, frequency bigint, latest_content string, place int",
        "day",
    ),
    # Ranking and quotes
    "rank_snapshots": _table_factory(
        f"poll_id bigint, pos int, {_CAPTURE_FIELDS}, {_RANK_FIELDS}", "day"
    ),
    "rank_observations": _table_factory(
        f"day date, {_RANK_FIELDS}, origin string, row_id bigint", "day"
    ),
    "quote_names": _table_factory(_QUOTE_NAME_FIELDS, "day"),
    "daily_names": _table_factory(_QUOTE_NAME_FIELDS, "day"),
    "name_runs": _table_factory(
        "day date, symbol string, hour bigint, run bigint, name string, valid_from timestamp_ntz, quotes bigint",
        "day",
    ),
    "stock_names": _table_factory(
        "symbol string, version int, name string, valid_from timestamp_ntz, valid_to timestamp_ntz, quotes bigint, "
        "market string",
        "market",
    ),
    "attention_windows": _table_factory(
        "day date, window_start timestamp_ntz, code string, appearances bigint, best_rank int, mean_rank double",
        "day",
    ),
    "rank_stints": _table_factory(
        "day date, code string, first_seen timestamp_ntz, last_seen timestamp_ntz, appearances bigint, best_rank int",
        "day",
    ),
    # Forums
    "comments": _table_factory(
        f"{_CAPTURE_FIELDS}, code string, rank int, name string, title string, page_id bigint",
        "day",
    ),
    "silent_targets": _table_factory(
        "day date, code string, name string, symbol string", "day"
    ),
    "market_comments": _table_factory(
        f"{_CAPTURE_FIELDS}, symbol string, rank int, title string, page_id bigint",
        "day",
    ),
    "daily_comments": _table_factory(
        f"title_id bigint, {_CAPTURE_FIELDS}, code string, name string, rank int, title string",
        "day",
    ),
    "ranked_crawls": _table_factory(
        "day date, code string, crawl_ts timestamp_ntz, title_count bigint, rank_ts timestamp_ntz, rank int",
        "day",
    ),
    # Remote calls
    "page_calls": _table_factory(
        f"day date, symbol string, url string, {RESPONSE_FIELDS}, outcome string", "day"
    ),
    "model_calls": _table_factory(
        f"report_day date, request_hash string, {RESPONSE_FIELDS}, outcome string",
        "report_day",
    ),
    "landed": _table_factory(
        f"{_PAYLOAD_FIELDS}, http_status int, reason string, outcome string",
        "outcome",
        "feed",
        "day",
    ),
    "payloads": _table_factory(_PAYLOAD_FIELDS, "feed", "day"),
    # Reports
    "briefings": _table_factory(
        f"report_day date, news_count int, {_HOT_LIST_FIELD}, system_prompt string, user_prompt string, asked boolean, "
        "body string",
        "report_day",
    ),
    "reports": _table_factory(
        "report_day date, status string, news_count int, focus_count int, verdict_count int, market_summary string, "
        "hot_codes array<string>, html string",
        "report_day",
    ),
    "digests": _table_factory(
        "report_day date, targets array<string>, frequencies array<bigint>, hot_codes array<string>, stock_count int, "
        "title_count bigint, market_note string, html string",
        "report_day",
    ),
    "market_analyses": _table_factory(
        "report_day date, code string, name string, status string, sentiment string, tag string, reason string, "
        "overview_status string, news_summary array<string>, market_summary string",
        "report_day",
    ),
    "outbox": _table_factory(
        "report_day date, route_id bigint, sender string, recipient string, subject string, html string",
        "report_day",
    ),
    # Sentiment and research
    "stock_sentiment": _table_factory(_VERDICT_FIELDS, "report_day"),
    "current_sentiment": _table_factory(f"{_VERDICT_FIELDS}, market string", "market"),
    "verdict_timeline": _table_factory(
        "code string, known_from timestamp_ntz, known_until timestamp_ntz, report_day date, reply_id bigint, pos int, "
        "sentiment string, market string",
        "market",
    ),
    "factor_panel": _table_factory(
        "report_day date, code string, snapshots bigint, best_rank int, titles bigint, fresh_titles bigint, "
        "mentions bigint, score int, day_return double",
        "report_day",
    ),
    "return_forecasts": _table_factory(
        "report_day date, code string, excess_return double, forecast double",
        "report_day",
    ),
    "title_debuts": _table_factory("code string, title string, day date", "day"),
    "known_names": _table_factory("code string, name string, market string", "market"),
    "closing_quotes": _table_factory(
        "quote_id bigint, ingest_ts timestamp_ntz, code string, trade_day date, prev_close double, last_price double",
        "trade_day",
    ),
    "themes": _table_factory(
        "day date, target string, hits bigint, codes array<string>, ranked bigint, attention double, judged bigint, "
        "net_sentiment double",
        "day",
    ),
    "title_sketches": _table_factory(
        "code string, month string, sketch binary", "month"
    ),
    "title_classes": _table_factory(
        "title string, predicted string, confidence double, model_version int",
        "model_version",
    ),
    "forum_moods": _table_factory(
        "day date, code string, titles bigint, bullish bigint, bearish bigint, neutral bigint, mood double",
        "day",
    ),
    # Imported archives
    "archived_news": _table_factory(
        "file_path string, day date, datetime string, content string, target string",
        "day",
    ),
    "archived_ranks": _table_factory(
        f"file_path string, day date, {_RANK_FIELDS}", "day"
    ),
    "archived_comments": _table_factory(
        "file_path string, day date, name string, code string, rank int, title string",
        "day",
    ),
    # Quarantine: rejected records and the reason for each
    "rejected_news": _table_factory(_FAILED_POLL_FIELDS, "day"),
    "rejected_ranks": _table_factory(
        f"{_FAILED_POLL_FIELDS}, pos int, sc string", "day"
    ),
    "rejected_payloads": _table_factory(
        f"{_PAYLOAD_FIELDS}, http_status int, reason string", "feed", "day"
    ),
    "rejected_replies": _table_factory(
        f"{_REPLY_FIELDS}, pos int, code string, name string, reason string", "reason"
    ),
    "rejected_routes": _table_factory(
        "route_id bigint, sender_email string, receiver_email string, reason string",
        "reason",
    ),
    "rejected_records": _table_factory(
        "file_path string, record_number int, record string, reason string", "reason"
    ),
    "rejected_observations": _table_factory(
        f"file_path string, {_RANK_FIELDS}, reason string", "reason"
    ),
}

# Accepted and rejected payloads are partitions of one table, so a single write can populate both.
_FOLDER_OVERRIDES = {
    "payloads": "landed/outcome=accepted",
    "rejected_payloads": "landed/outcome=rejected",
}


@dataclass(frozen=True)
class Warehouse:
    """Provides access to tables by name: ``warehouse["news_hits"].read()``."""

    folder: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Warehouse":
        return cls(Folder(spark, str(path)))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse in the cluster's shared folder, scoped to the lifetime of the application."""
        return cls(create_scratch_folder(spark, "warehouse"))

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def __getitem__(self, name: str) -> Table:
        return TABLE_DEFINITIONS[name](
            self.folder.child(_FOLDER_OVERRIDES.get(name, name))
        )

    def run_once(
        self, job: str, step: str, run_step: Callable[[], dict], version: str = ""
    ) -> dict:
        """Run a job step unless the ledger marks it as complete, and return its metrics.

        The ledger entry is written last, so an interrupted step is rerun and must be idempotent. The step is also
        rerun if ``version``, which identifies its inputs, differs from the recorded version.
        """
        ledger = self.folder.child(f"ledger/{job}")
        metrics = json.loads(ledger.read_note(f"{step}.json") or "{}")
        if not metrics or metrics.pop("version", "") != version:
            metrics = run_step()
            ledger.write_note(
                f"{step}.json", json.dumps(metrics | {"version": version})
            )
        return metrics

    def catch_up(
        self,
        consumer: str,
        input_dir: str,
        name: str,
        process_batch: Callable[[DataFrame], None],
    ) -> None:
        """Call ``process_batch`` with the rows of an input table's files that ``consumer`` has not processed, if any.

        Progress is tracked per file rather than by timestamp or ID, so captures are picked up however late they
        arrive. Processed files that are newer than an unprocessed one are included again, and the whole batch is
        replayed after an interruption, so ``process_batch`` must be idempotent.
        """
        ledger = Table(
            self.folder.child(f"ledger/{consumer}"), _PROCESSED_FILE_FIELDS, ("input",)
        )
        file_listing = self.spark.read.format("binaryFile").load(
            input_path(input_dir, name)
        )
        files = file_listing.withColumn("input", F.lit(name)).select(ledger.columns)
        with materialized(
            files.join(ledger.read_partitions([name]), ledger.columns, "left_anti")
        ) as new_files:
            min_mtime = new_files.agg(F.unix_micros(F.min("modificationTime"))).first()[
                0
            ]
            if min_mtime is not None:
                is_in_batch = F.col(
                    "_metadata.file_modification_time"
                ) >= F.timestamp_micros(F.lit(min_mtime))
                process_batch(
                    read_input(self.spark, input_dir, name).filter(is_in_batch)
                )
                ledger.append(new_files, rebalance=False)
