"""Data quality checks for feed failures, delayed or revised news, and model replies that violate the prompt rules."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.arrays import or_empty
from tickertide.functions.clock import (
    capture_day,
    parse_moment,
    seconds_between,
    time_bucket,
    to_second,
)
from tickertide.functions.pages import extract_page_anchors
from tickertide.functions.payloads import is_http_ok
from tickertide.functions.stocks import UNKNOWN_NAME, is_code
from tickertide.functions.text import concat_text
from tickertide.operators import prompts
from tickertide.operators.briefing import assign_next_report_day
from tickertide.operators.news import drop_empty_news, unpack_news_polls
from tickertide.operators.ordering import first_row_per_key
from tickertide.operators.quotes import parse_stock_name
from tickertide.operators.ranking import unpack_rank_polls
from tickertide.operators.replies import SENTIMENTS, TAGS
from tickertide.operators.timeline import running_total, with_previous_event
from tickertide.research.attention import find_hot_days
from tickertide.session import materialize

# Polling interval of each collector.
NEWS_POLL_INTERVAL = timedelta(seconds=30)
RANK_POLL_INTERVAL = timedelta(seconds=300)

OUTAGE_THRESHOLD_INTERVALS = 10


def compute_feed_health(
    news_polls: DataFrame, rank_polls: DataFrame, quotes: DataFrame, pages: DataFrame
) -> DataFrame:
    """Count the requests per feed and day that timed out, were refused, returned no records or returned records.

    Each body is reduced to a record count before the shuffle, so bodies are never shuffled.
    """
    item_count = F.size(or_empty("items"))
    feeds = {
        "news": (unpack_news_polls(news_polls), item_count),
        "rank": (unpack_rank_polls(rank_polls), item_count),
        "quote": (
            quotes,
            parse_stock_name(F.when(is_http_ok(), F.col("body")))
            .isNotNull()
            .cast("int"),
        ),
        "forum": (
            pages,
            F.size(extract_page_anchors(F.when(is_http_ok(), F.col("body")))),
        ),
    }
    response_dfs = [
        df.select(
            F.lit(feed).alias("feed"),
            df.columns[0],
            capture_day(),
            "http_status",
            record_count.alias("found"),
        )
        for feed, (df, record_count) in feeds.items()
    ]
    return (
        reduce(DataFrame.union, response_dfs)
        .distinct()
        .groupBy("feed", "day")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("http_status").isNull()).alias("timeouts"),
            F.count_if(~is_http_ok()).alias("refused"),
            F.count_if(is_http_ok() & (F.col("found") == 0)).alias("unusable"),
            F.count_if(F.col("found") > 0).alias("usable"),
            F.sum("found").alias("records"),
        )
    )


def find_poll_gaps(polls: DataFrame, threshold: timedelta) -> DataFrame:
    """Find gaps longer than ``threshold`` between successful polls and count the failed polls in each.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last success are sorted.
    """
    buckets = (
        polls.filter(is_http_ok())
        .groupBy(time_bucket("ingest_ts", threshold).alias("slice"))
        .agg(F.min("ingest_ts").alias("gap_end"), F.max("ingest_ts").alias("last"))
    )
    gaps = materialize(
        with_previous_event(buckets, "gap_end", "last", timedelta(days=1))
        .select(F.col("previous.last").alias("gap_start"), "gap_end")
        .filter(F.col("gap_end") - F.col("gap_start") > threshold)
        .withColumn(
            "gap_day",
            F.explode(
                F.sequence(
                    F.col("gap_start").cast("date"), F.col("gap_end").cast("date")
                )
            ),
        )
    )
    failed_polls = (
        polls.filter(~is_http_ok().eqNullSafe(True))
        .select("poll_id", "ingest_ts", capture_day())
        .distinct()
    )
    ingest_ts = F.col("ingest_ts")
    in_gap = (
        (F.col("day") == F.col("gap_day"))
        & (ingest_ts > F.col("gap_start"))
        & (ingest_ts < F.col("gap_end"))
    )
    gap_failures = failed_polls.join(gaps, in_gap).select(
        "gap_start", "gap_end", "poll_id"
    )
    return (
        gaps.unionByName(gap_failures, allowMissingColumns=True)
        .groupBy("gap_start", "gap_end")
        .agg(F.count("poll_id").alias("failed_polls"))
        .select(
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            "failed_polls",
        )
    )


def find_feed_outages(
    news_polls: DataFrame,
    rank_polls: DataFrame,
    intervals: int = OUTAGE_THRESHOLD_INTERVALS,
) -> DataFrame:
    """Find periods in which a collector had no successful poll for more than ``intervals`` polling intervals."""
    news_outages = find_poll_gaps(news_polls, intervals * NEWS_POLL_INTERVAL).select(
        F.lit("news").alias("feed"), "*"
    )
    return news_outages.union(
        find_poll_gaps(rank_polls, intervals * RANK_POLL_INTERVAL).select(
            F.lit("rank"), "*"
        )
    )


def find_news_revisions(items: DataFrame) -> DataFrame:
    """Return each distinct text of every revised news id, with ``version`` numbered in order of first arrival.

    Most items are never edited, so a first pass over text hashes narrows the input to the ids that were.
    """
    valid_items = drop_empty_news(items)
    text_hash = F.xxhash64("digest")
    edited_ids = (
        valid_items.groupBy("news_id")
        .agg((F.min(text_hash) != F.max(text_hash)).alias("edited"))
        .filter("edited")
    )
    revisions = materialize(
        valid_items.join(materialize(edited_ids), "news_id", "left_semi")
        .dropDuplicates(["item_id"])
        .groupBy("news_id", "digest")
        .agg(
            F.min(F.struct("ingest_ts", "item_id")).alias("arrival"),
            F.max("ingest_ts").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
        .withColumn("first_seen", F.col("arrival.ingest_ts"))
    )
    numbered = running_total(
        revisions, ["news_id"], ["arrival"], time_bucket("first_seen"), F.lit(1)
    )
    version = F.col("running").cast("int").alias("version")
    return numbered.select(
        "news_id", version, "digest", "first_seen", "last_seen", "sightings"
    )


def _capture_delay_seconds() -> Column:
    """Return seconds from publication to capture. A time-only value over an hour ahead refers to the previous day."""
    capture_ts = to_second("ingest_ts")
    same_day_ts = parse_moment(
        concat_text(capture_ts.cast("date").cast("string"), " ", F.col("showtime"))
    )
    inferred_ts = F.when(
        same_day_ts > capture_ts + timedelta(hours=1), same_day_ts - timedelta(days=1)
    ).otherwise(same_day_ts)
    return seconds_between(
        F.coalesce(parse_moment(F.col("showtime")), inferred_ts), capture_ts
    )


def summarize_capture_delays(items: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum delay per day, using each news id's first capture."""
    items_with_id = items.filter(F.col("news_id").isNotNull()).drop("digest")
    first_captures = first_row_per_key(
        items_with_id, ["news_id"], ["ingest_ts", "item_id"]
    )
    histogram = first_captures.groupBy(
        capture_day(), _capture_delay_seconds().alias("delay")
    ).agg(F.count("*").alias("stories"))
    parsed_count = F.when(F.col("delay").isNotNull(), F.col("stories")).otherwise(0)
    cumulative = running_total(
        histogram,
        ["day"],
        ["delay"],
        F.coalesce(F.floor(F.col("delay") / 86400), F.lit(0)),
        parsed_count,
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("running") * 100 >= F.col("total") * percent, F.col("delay"))
        )

    return cumulative.groupBy("day").agg(
        F.sum("stories").alias("stories"),
        F.sum(F.col("stories") - parsed_count).alias("unparsed"),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
        F.max("delay").alias("max_seconds"),
    )


def count_reply_rule_violations(analyses: DataFrame) -> DataFrame:
    """Count violations of each prompt rule in the parsed replies per report day. Duplicate replies count once."""

    def count_matching(array_col: str, predicate) -> Column:
        return F.size(F.filter(array_col, predicate))

    def is_invalid_value(value: Column, allowed: tuple[str, ...]) -> Column:
        return value.isNull() | ~value.isin(*allowed)

    def has_invalid_length(text: Column) -> Column:
        return ~F.length(text).between(
            prompts.FOCUS_MIN_LENGTH, prompts.FOCUS_MAX_LENGTH
        )

    def has_missing_fields(stock: Column) -> Column:
        return (
            stock["name"].isNull()
            | stock["code"].isNull()
            | stock["tag"].isNull()
            | stock["reason"].isNull()
        )

    is_ok = F.col("status") == "ok"
    metrics = {
        "replies": F.lit(1),
        "errors": ~is_ok,
        "wrong_focus_count": is_ok & (F.size("news_summary") != prompts.FOCUS_ITEMS),
        "wrong_focus_length": count_matching("news_summary", has_invalid_length),
        "long_summaries": F.length("market_summary") > prompts.SUMMARY_MAX_LENGTH,
        "verdicts": F.size("stocks"),
        "bad_sentiments": count_matching(
            "stocks", lambda stock: is_invalid_value(stock["sentiment"], SENTIMENTS)
        ),
        "bad_tags": count_matching(
            "stocks", lambda stock: is_invalid_value(stock["tag"], TAGS)
        ),
        "long_reasons": count_matching(
            "stocks",
            lambda stock: F.length(stock["reason"]) > prompts.REASON_MAX_LENGTH,
        ),
        "incomplete": count_matching("stocks", has_missing_fields),
    }
    per_reply = analyses.select(
        "reply_id",
        "report_day",
        *(value.cast("int").alias(name) for name, value in metrics.items())
    )
    return (
        per_reply.distinct()
        .groupBy("report_day")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def compute_verdict_agreement(verdicts: DataFrame) -> DataFrame:
    """Compute inter-rater agreement per report day for stocks rated by more than one reply.

    ``agreement`` is the probability that two verdicts on such a stock match. ``kappa`` (Fleiss, 1971) corrects it for
    chance, given the day's class distribution. Both are derived from per-class counts, without generating pairs.
    """
    valid_verdicts = verdicts.filter(is_code(F.col("code")))
    ratings = valid_verdicts.groupBy("report_day", "code", "reply_id").agg(
        F.min_by("sentiment", "pos").alias("sentiment")
    )
    vote_counts = ratings.groupBy("report_day", "code").agg(
        F.count("*").alias("votes"),
        *(F.count_if(F.col("sentiment") == label).alias(label) for label in SENTIMENTS)
    )
    total = F.col("votes")
    observed = F.avg(
        sum(
            F.col(label) / total * (F.col(label) - 1) / (total - 1)
            for label in SENTIMENTS
        )
    )
    expected = sum((F.sum(label) / F.sum(total)) ** 2 for label in SENTIMENTS)
    return (
        vote_counts.filter(total > 1)
        .groupBy("report_day")
        .agg(
            F.count("*").alias("stocks"),
            F.sum(total).alias("verdicts"),
            observed.alias("agreement"),
            F.try_divide(observed - expected, 1 - expected).alias("kappa"),
        )
    )


def compute_hot_stock_coverage(
    snapshots: DataFrame, forum_titles: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Count the top-ten stocks per ranking day that were crawled, had titles, and had a verdict the next morning."""
    join_keys = ["day", "code"]
    crawls = forum_titles.groupBy(capture_day(), "code").agg(
        F.max(F.col("title").isNotNull()).alias("has_titles")
    )
    verdicts = sentiment.select(
        F.date_sub("report_day", 1).alias("day"), "code", "score"
    )
    return (
        find_hot_days(snapshots)
        .join(crawls, join_keys, "left")
        .join(verdicts, join_keys, "left")
        .groupBy("day")
        .agg(
            F.count("*").alias("hot_stocks"),
            F.count("has_titles").alias("crawled"),
            F.count_if("has_titles").alias("titled"),
            F.count("score").alias("judged"),
        )
    )


def check_verdict_codes(verdicts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Validate each verdict against the stocks discussed the day before, adding ``outcome`` and ``checked_code``.

    The model often guesses codes but copies names, so a unique name match takes precedence over a code match.
    """
    name_count = F.count("*").over(Window.partitionBy("report_day", "name"))
    has_unique_name = ((name_count == 1) & (F.col("name") != UNKNOWN_NAME)).alias(
        "owns_name"
    )
    known_stocks = materialize(
        assign_next_report_day(blocks).select(
            "report_day", "code", "name", has_unique_name
        )
    )
    by_code = known_stocks.select(
        "report_day", "code", F.col("name").alias("known_name")
    )
    by_name = known_stocks.filter("owns_name").select(
        "report_day", "name", F.col("code").alias("code_by_name")
    )
    outcome = (
        F.when(F.col("known_name") == F.col("name"), "confirmed")
        .when(F.col("code_by_name").isNotNull(), "repaired")
        .when(F.col("known_name").isNotNull(), "code_only")
        .otherwise("unknown")
    )
    checked_code = F.coalesce(
        "code_by_name", F.when(F.col("known_name").isNotNull(), F.col("code"))
    )
    return (
        verdicts.join(by_code, ["report_day", "code"], "left")
        .join(by_name, ["report_day", "name"], "left")
        .select(
            *verdicts.columns,
            outcome.alias("outcome"),
            checked_code.alias("checked_code")
        )
    )
