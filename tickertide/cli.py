"""Command-line interface: ``python -m tickertide COMMAND --input FOLDER --output FOLDER``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from hashlib import sha256
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.days import DayRange
from tickertide.models.titles import score_forum_sentiment
from tickertide.operators.forum import build_comment_blocks
from tickertide.operators.ranking import (
    FORUM_URL,
    QUOTE_URL,
    TARGETS_PER_DAY,
    build_fetch_requests,
    clean_stock_codes,
    select_mining_targets,
    parse_rank_feed,
)
from tickertide.plans import (
    backfill,
    calls,
    exchange,
    forum,
    landing,
    news,
    ranking,
    reports,
    research,
    sentiment,
)
from tickertide.plans.analysis import analyse_whole_market
from tickertide.plans.collection import Service, collect_live
from tickertide.plans.warehouse import TABLE_DEFINITIONS, Warehouse
from tickertide.queries import common
from tickertide.queries.catalog import all_queries
from tickertide.session import build_session, materialize, scratch_scope
from tickertide.sources.archive_folder import read_archive_folder
from tickertide.sources.folders import Folder
from tickertide.sources.inputs import (
    INPUT_SCHEMAS,
    input_path,
    read_captures,
    read_input,
    read_keywords,
)
from tickertide.sources.remote import CallPolicy
from tickertide.streaming.forum import start_forum_comments, start_ranked_crawls
from tickertide.streaming.inbox import Inbox
from tickertide.streaming.news import (
    start_keyword_summary,
    start_news_monitor,
    start_poll_summary,
)
from tickertide.streaming.ranking import (
    start_attention_windows,
    start_rank_radar,
    start_rank_stints,
)
from tickertide.streaming.sentiment import start_current_sentiment
from tickertide.streaming.watermarks import DEFAULT_LATENESS

_LOADERS = {
    "quote_replies": ranking.apply_quote_load,
    "forum_pages": forum.apply_page_load,
    "forum_titles": forum.apply_crawl_load,
    "model_replies": sentiment.apply_reply_load,
}


@dataclass(frozen=True)
class _CommandContext:
    """The Spark session and parsed options passed to each command."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse.at(self.spark, self.options.output)

    @property
    def days(self) -> DayRange:
        return DayRange(self.options.first_day, self.options.last_day)

    @property
    def keywords(self) -> str:
        return self.options.keywords or input_path(self.options.input, "keyword_files")

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.options.input, name)

    def captures(self, name: str) -> DataFrame:
        return read_captures(self.spark, self.options.input, name, self.days)

    def policy(self, service: str, default: CallPolicy) -> CallPolicy:
        """Apply CLI overrides to a service's default call policy. Headers are merged with the defaults."""
        overrides = {
            name: getattr(self.options, f"{service}_{name}") for name in _POLICY_OPTIONS
        }
        headers = {**default.headers, **dict(overrides.pop("header") or [])}
        return replace(
            default,
            headers=headers,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    @property
    def chat_client(self) -> calls.ChatClient:
        client = calls.ChatClient.from_settings(self.spark)
        return replace(client, policy=self.policy("chat", client.policy))

    def inbox(self, name: str) -> Inbox:
        return Inbox(Folder(self.spark, input_path(self.options.input, name)), name)


def _land_payloads(run: _CommandContext) -> None:
    """Land the captured responses of all feeds in the payload store."""
    landing.land_payloads(run.warehouse, run.options.input, run.days)


def _extract_news_hits(run: _CommandContext) -> None:
    """Extract keyword hits from news polls."""
    news.monitor_news(
        run.warehouse,
        run.captures("news_polls"),
        read_keywords(run.spark, run.keywords),
    )


def _summarise_hits(run: _CommandContext) -> None:
    """Summarise the stored hits per day and keyword."""
    news.summarise_keywords(run.warehouse, run.days)


def _get_live_day_range(run: _CommandContext) -> DayRange:
    """Restrict the range to today in the market's time zone, since live services only return current data."""
    today = datetime.now(ZoneInfo(calls.MARKET_TIME_ZONE)).date()
    if today not in run.days:
        raise SystemExit(f"A live service can only fetch for today, {today}.")
    return DayRange(today, today)


def _resolve_day_range(run: _CommandContext) -> DayRange:
    return _get_live_day_range(run) if run.options.live else run.days


def _build_rank_snapshots(run: _CommandContext) -> None:
    """Build snapshots from ranking polls, enriched with stock names from quotes."""
    polls = read_captures(
        run.spark, run.options.input, "rank_polls", _resolve_day_range(run)
    )
    if run.options.live:
        requests = build_fetch_requests(
            clean_stock_codes(parse_rank_feed(polls)), quote_url=run.options.quote_url
        )
        policy = run.policy("quote", calls.QUOTE_POLICY)
        responses = calls.fetch_pages(
            run.warehouse, requests.filter(F.col("kind") == "quote"), policy=policy
        )
        quotes = calls.as_quote_replies(responses)
    else:
        quotes = run.captures("quote_replies")
    ranking.record_rankings(run.warehouse, polls, quotes)


def _mine_target_comments(run: _CommandContext) -> None:
    """Extract forum titles for each day's top-ranked stocks."""
    options = run.options
    warehouse = run.warehouse
    days = _resolve_day_range(run)
    if options.from_records:
        snapshots = common.snapshots(run.spark, options.input, days)
    else:
        snapshots = warehouse["rank_snapshots"].read(days)
    if options.live:
        requests = build_fetch_requests(
            select_mining_targets(snapshots, options.targets),
            forum_url=options.forum_url,
        )
        policy = run.policy("page", calls.PAGE_POLICY)
        responses = calls.fetch_pages(
            warehouse, requests.filter(F.col("kind") == "forum"), policy=policy
        )
        pages = calls.as_forum_pages(responses)
    else:
        pages = run.captures("forum_pages")
    forum.mine_forums(warehouse, snapshots, pages, options.targets)


def _collect_quotes_and_pages(run: _CommandContext) -> None:
    """Look up the names of all polled stocks and crawl each day's targets. Without --live, replay the captures."""
    options = run.options
    quotes = Service(options.quote_url, run.policy("quote", calls.QUOTE_POLICY))
    forums = Service(options.forum_url, run.policy("page", calls.PAGE_POLICY))
    if not options.live:
        quotes = quotes.replaying(run.captures("quote_replies"))
        forums = forums.replaying(run.captures("forum_pages"))
    polls = read_captures(
        run.spark, options.input, "rank_polls", _resolve_day_range(run)
    )
    stocks = collect_live(run.warehouse, polls, options.targets, quotes, forums)
    outcome_cols = ("quote_outcome", "page_outcome")
    print(
        json.dumps(
            {
                name: dict(stocks.dropna(subset=name).groupBy(name).count().collect())
                for name in outcome_cols
            }
        )
    )


def _mine_market_comments(run: _CommandContext) -> None:
    """Extract forum titles for every crawled stock."""
    forum.mine_whole_market(run.warehouse, run.captures("forum_pages"))


def _write_reports(run: _CommandContext) -> None:
    """Write the morning reports for the given report days."""
    if run.options.from_records:
        inputs = common.report_inputs(run.spark, run.options.input, run.days)
    else:
        inputs = backfill.load_report_inputs(run.warehouse, run.days)
    if run.options.live:
        reply_provider = reports.make_live_provider(run.warehouse, run.chat_client)
    else:
        reply_provider = reports.make_recorded_provider(
            run.days.select(run.table("model_replies"), "report_day")
        )
    reports.write_morning_reports(run.warehouse, inputs, reply_provider, run.days)


def _analyse_stocks(run: _CommandContext) -> None:
    """Analyse every discussed stock with the LLM. Stored responses are reused to avoid repeat API costs."""
    inputs = common.report_inputs(run.spark, run.options.input, run.days)
    blocks = common.blocks(
        run.spark, run.options.input, run.days.widened(before=1, after=-1)
    )
    analysis = analyse_whole_market(
        run.warehouse, inputs, materialize(blocks), run.chat_client
    )
    run.warehouse["market_analyses"].replace(analysis, covering=run.days.dates())


def _write_digests(run: _CommandContext) -> None:
    """Write digests for report days that have a stored morning report."""
    warehouse = run.warehouse
    source_days = run.days.with_day_before()
    summary = warehouse["keyword_summary"].read(source_days)
    blocks = build_comment_blocks(warehouse["comments"].read(source_days))
    reports.write_digests(
        warehouse, warehouse["briefings"].read(run.days), summary, blocks
    )


def _queue_reports(run: _CommandContext) -> None:
    """Queue the stored morning reports for all subscribers."""
    reports.queue_reports(run.warehouse, run.table("mail_routes"), run.days)


def _backfill(run: _CommandContext) -> None:
    """Run news, summary, radar, miner and reports in sequence, resuming any interrupted run."""
    print(
        json.dumps(
            backfill.backfill(
                run.spark, run.options.input, run.options.output, run.days
            )
        )
    )


def _write_factor_panel(run: _CommandContext) -> None:
    """Write the stock-by-day panel for factor research."""
    research.write_factor_panel(run.warehouse, run.options.input, run.days)


def _write_forecasts(run: _CommandContext) -> None:
    """Write each trading day's forecasts of the stocks' excess returns over the market."""
    research.write_return_forecasts(run.warehouse, run.options.input, run.days)


def _write_themes(run: _CommandContext) -> None:
    """Write the stocks for each watch list keyword, with their popularity and sentiment."""
    research.write_theme_attention(
        run.warehouse,
        run.options.input,
        read_keywords(run.spark, run.keywords),
        run.days,
    )


def _update_timeline(run: _CommandContext) -> None:
    """Merge the model replies captured on the given days into each stock's verdict timeline."""
    sentiment.update_verdict_timeline(run.warehouse, run.captures("model_replies"))


def _load_increment(run: _CommandContext) -> None:
    """Merge an incremental load of an input table (a Parquet folder of new or late rows) into the warehouse."""
    options, warehouse = run.options, run.warehouse
    increment_df = run.spark.read.schema(INPUT_SCHEMAS[options.table]).parquet(
        options.rows
    )
    if options.table == "news_items":
        load_id = sha256(
            Folder(run.spark, options.rows).qualified().encode()
        ).hexdigest()
        news.apply_news_load(
            warehouse, load_id, increment_df, read_keywords(run.spark, run.keywords)
        )
    else:
        _LOADERS[options.table](warehouse, increment_df)


def _retag_news(run: _CommandContext) -> None:
    """Retag all loaded news items using the latest watch list."""
    changes = news.retag_hits(
        run.warehouse,
        run.warehouse["news_stories"].read(),
        read_keywords(run.spark, run.keywords),
    )
    print(json.dumps(dict(changes.groupBy("change").count().collect())))


def _classify_sentiment(run: _CommandContext) -> None:
    """Classify forum titles with the saved model, training one if needed, and store daily sentiment per stock."""
    comments = common.comments(run.spark, run.options.input, run.days)
    score_forum_sentiment(run.warehouse, comments, run.table("labeled_titles"))


def _import_archive(run: _CommandContext) -> None:
    """Load the pipe-separated files under a folder into tables."""
    files = materialize(read_archive_folder(run.spark, run.options.files))
    for table in exchange.ARCHIVE_TABLES:
        exchange.import_archive(run.warehouse, files, table)


def _merge_ranks(run: _CommandContext) -> None:
    """Merge the ranking history and the ranking files under a folder into one table of observations."""
    exchange.store_rank_observations(
        run.warehouse, common.snapshots(run.spark, run.options.input, run.days)
    )
    exchange.merge_archived_ranks(
        run.warehouse, read_archive_folder(run.spark, run.options.files)
    )


def _export_archive(run: _CommandContext) -> None:
    """Export hits, summaries, snapshots and comments in the data folder layout of a single-machine installation."""
    print(
        json.dumps(
            exchange.export_data_folder(
                run.warehouse, Folder(run.spark, run.options.files), run.days
            )
        )
    )


def _compact_table(run: _CommandContext) -> None:
    """Compact the small files that a stream has written to a table. Stop the stream first."""
    run.warehouse[run.options.stored].compact(run.days)


def _run_query(run: _CommandContext) -> None:
    """Run a predefined query and write its result to a new Parquet folder."""
    all_queries()[run.options.query](run.spark, run.options.input).write.parquet(
        run.options.output
    )


# Stream name -> (start function, builder for the arguments that follow the warehouse).
_STREAMS = {
    "news": (
        start_news_monitor,
        lambda run: (run.inbox("news_polls"), run.keywords, run.options.lateness),
    ),
    "news-and-summary": (
        start_poll_summary,
        lambda run: (run.inbox("news_polls"), run.keywords),
    ),
    "summary": (
        start_keyword_summary,
        lambda run: (run.inbox("news_items"), run.keywords, run.options.lateness),
    ),
    "radar": (
        start_rank_radar,
        lambda run: (run.inbox("rank_polls"), run.options.input),
    ),
    "attention": (
        start_attention_windows,
        lambda run: (run.inbox("rank_history"), run.options.lateness),
    ),
    "stints": (
        start_rank_stints,
        lambda run: (run.inbox("rank_history"), run.options.lateness),
    ),
    "comments": (start_forum_comments, lambda run: (run.inbox("forum_pages"),)),
    "crawls": (
        start_ranked_crawls,
        lambda run: (
            run.inbox("forum_titles"),
            run.inbox("rank_history"),
            run.options.lateness,
        ),
    ),
    "sentiment": (start_current_sentiment, lambda run: (run.inbox("model_replies"),)),
}


def _run_stream(run: _CommandContext) -> None:
    """Run a streaming query that processes files as they arrive in the input table folders."""
    start_stream, build_args = _STREAMS[run.options.stream]
    start_stream(
        run.warehouse, *build_args(run), every=run.options.every
    ).awaitTermination()


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_header(text: str) -> tuple[str, str]:
    name, value = text.split(":", 1)
    return name.strip().title(), value.strip()


_SERVICES = ("quote", "page", "chat")
_POLICY_OPTIONS = {
    "header": {
        "type": _parse_header,
        "action": "append",
        "help": "a request header as 'Name: value'; may be repeated",
    },
    "timeout": {"type": float, "help": "seconds to wait for an answer"},
    "pause": {
        "type": float,
        "help": "seconds between calls to one host, by all workers together",
    },
    "workers": {"type": int, "help": "calls at the same time"},
    "attempts": {
        "type": int,
        "help": "most calls for a request that times out or finds the service busy",
    },
    "backoff": {
        "type": float,
        "help": "seconds before the second attempt; each further wait is twice as long",
    },
}

_OPTIONS = {
    **{
        f"--{service}-{name}": spec
        for service in _SERVICES
        for name, spec in _POLICY_OPTIONS.items()
    },
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of those below",
    },
    "stream": {"choices": _STREAMS},
    "stored": {"choices": list(TABLE_DEFINITIONS), "metavar": "TABLE"},
    "table": {"choices": ["news_items", *_LOADERS]},
    "--rows": {
        "required": True,
        "help": "the load; a folder of news items is taken once and must not change",
    },
    "--input": {"required": True, "help": "the folder of input tables"},
    "--output": {"required": True, "help": "the warehouse folder"},
    "--files": {"required": True, "help": "the folder of pipe-separated files"},
    "--first-day": {
        "type": date.fromisoformat,
        "help": "as YYYY-MM-DD; default: from the start",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "as YYYY-MM-DD; default: to the end",
    },
    "--keywords": {
        "help": "a table of watch list versions or one .txt file; default: the input table"
    },
    "--targets": {"type": int, "default": TARGETS_PER_DAY, "help": "stocks per day"},
    "--from-records": {
        "action": "store_true",
        "help": "read the input's stored records, not the warehouse's tables",
    },
    "--live": {
        "action": "store_true",
        "help": "call the remote service instead of reading captured responses",
    },
    "--quote-url": {
        "default": QUOTE_URL,
        "help": "what precedes a stock's symbol in its quote's address",
    },
    "--forum-url": {
        "default": FORUM_URL,
        "help": "what precedes a stock's symbol in its forum's address",
    },
    "--every": {
        "type": _parse_seconds,
        "help": "seconds between batches; default: take what has arrived, then stop",
    },
    "--lateness": {
        "type": _parse_seconds,
        "default": DEFAULT_LATENESS,
        "help": "seconds that a window stays open longer",
    },
}

_DAYS = "--first-day --last-day"
_QUOTES, _PAGES, _CHAT = (
    " ".join(f"--{service}-{name}" for name in _POLICY_OPTIONS) for service in _SERVICES
)
_COMMANDS: dict[str, tuple[Callable[[_CommandContext], None], str]] = {
    "land": (_land_payloads, f"--input {_DAYS}"),
    "news": (_extract_news_hits, f"--input {_DAYS} --keywords"),
    "summary": (_summarise_hits, _DAYS),
    "radar": (_build_rank_snapshots, f"--input {_DAYS} --live --quote-url {_QUOTES}"),
    "miner": (
        _mine_target_comments,
        f"--input {_DAYS} --targets --from-records --live --forum-url {_PAGES}",
    ),
    "collect": (
        _collect_quotes_and_pages,
        f"--input {_DAYS} --targets --live --quote-url --forum-url {_QUOTES} {_PAGES}",
    ),
    "market-comments": (_mine_market_comments, f"--input {_DAYS}"),
    "reports": (_write_reports, f"--input {_DAYS} --from-records --live {_CHAT}"),
    "analyse": (_analyse_stocks, f"--input {_DAYS} {_CHAT}"),
    "digests": (_write_digests, _DAYS),
    "outbox": (_queue_reports, f"--input {_DAYS}"),
    "backfill": (_backfill, f"--input {_DAYS}"),
    "panel": (_write_factor_panel, f"--input {_DAYS}"),
    "forecast": (_write_forecasts, f"--input {_DAYS}"),
    "themes": (_write_themes, f"--input {_DAYS} --keywords"),
    "timeline": (_update_timeline, f"--input {_DAYS}"),
    "load": (_load_increment, "table --rows --input --keywords"),
    "retag": (_retag_news, "--input --keywords"),
    "moods": (_classify_sentiment, f"--input {_DAYS}"),
    "import": (_import_archive, "--files"),
    "merge-ranks": (_merge_ranks, f"--input --files {_DAYS}"),
    "export": (_export_archive, f"--files {_DAYS}"),
    "compact": (_compact_table, f"stored {_DAYS}"),
    "stream": (_run_stream, "stream --input --keywords --every --lateness"),
    "query": (_run_query, "query --input"),
}


def _describe_queries() -> str:
    return "\n".join(
        f"{name:28}{query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tickertide", description="Market news and sentiment jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=_describe_queries() if command is _run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for option in [*option_names.split(), "--output"]:
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with scratch_scope():
        options.command(
            _CommandContext(SparkSession.getActiveSession() or build_session(), options)
        )
