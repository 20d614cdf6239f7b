"""Parse raw LLM chat responses into analyses, news focus items and per-stock sentiment verdicts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.arrays import evaluate_once, or_empty
from tickertide.functions.payloads import (
    is_json_null,
    is_json_text,
    parse_json_object,
    parse_json_records,
)
from tickertide.functions.stocks import is_code
from tickertide.functions.text import remove_all, strip
from tickertide.operators.ordering import last_row_per_key

# Allowed verdict values. On Chinese exchanges red stands for rising prices and green for falling ones.
SENTIMENTS = ("bullish", "bearish", "neutral")
TAGS = ("乐观", "悲观", "分歧")
COLOURS = {"bullish": "red", "bearish": "green", "neutral": "grey"}
SCORES = {"bullish": 1, "bearish": -1, "neutral": 0}

# Fallback market summaries, for a missing summary ("none yet") and for an invalid reply.
NO_SUMMARY_PLACEHOLDER = "暂无"
ERROR_SUMMARY = "AI 接口异常"

MARKET_OPEN = timedelta(hours=9, minutes=30)

_CODE_FENCES = ("```json", "```")
_CHOICE_FIELDS = "message struct<content variant>"
_ANALYSIS_FIELDS = (
    "news_summary array<variant>, market_summary variant, "
    "stocks array<struct<name string, code string, sentiment string, tag string, reason string>>"
)


def extract_reply_text(body: Column) -> Column:
    """Extract the text of a chat response's first choice, or null if the body is not a valid chat response."""
    content = F.get(parse_json_records(body, "choices", _CHOICE_FIELDS), 0)["message"][
        "content"
    ]
    return evaluate_once(
        content, lambda value: F.when(is_json_text(value), value.cast("string"))
    )


def _validate_analysis(parsed: Column) -> Column:
    """Return the analysis with variants cast to strings, or null on a type mismatch. All fields are optional."""
    focus = or_empty(parsed["news_summary"])
    summary = parsed["market_summary"]
    stocks = or_empty(parsed["stocks"])
    is_valid = (
        parsed.isNotNull()
        & F.forall(focus, is_json_text)
        & (is_json_null(summary) | is_json_text(summary))
        & F.forall(stocks, lambda stock: stock.isNotNull())
    )
    typed_analysis = F.struct(
        F.transform(focus, lambda text: text.cast("string")).alias("news_summary"),
        F.coalesce(summary.cast("string"), F.lit(NO_SUMMARY_PLACEHOLDER)).alias(
            "market_summary"
        ),
        stocks.alias("stocks"),
    )
    return F.when(is_valid, typed_analysis)


def parse_analysis(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``status`` (ok or error), ``news_summary``, ``market_summary`` and ``stocks``.

    The reply must be a single JSON object, ignoring code fences and surrounding whitespace. Invalid replies get
    empty arrays and an error message, so that their reports can still be generated.
    """
    text = strip(remove_all(extract_reply_text(F.col("body")), *_CODE_FENCES))
    parsed = evaluate_once(
        parse_json_object(text, _ANALYSIS_FIELDS), _validate_analysis
    )
    # Exploding a single-element array blocks predicate pushdown, which would parse each body again.
    with_analysis = responses.withColumn("analysis", F.explode(F.array(parsed)))
    analysis = F.col("analysis")
    return with_analysis.withColumns(
        {
            "status": F.when(analysis.isNull(), "error").otherwise("ok"),
            "news_summary": or_empty(analysis["news_summary"]),
            "market_summary": F.coalesce(
                analysis["market_summary"], F.lit(ERROR_SUMMARY)
            ),
            "stocks": or_empty(analysis["stocks"]),
        }
    ).drop("body", "analysis")


def _explode_analysis_field(analyses: DataFrame, field: str) -> DataFrame:
    exploded = analyses.select("*", F.posexplode(field).alias("index", "element"))
    numbered = exploded.withColumn("pos", F.col("index") + 1)
    return numbered.drop("index", "status", "news_summary", "market_summary", "stocks")


def explode_news_focus(analyses: DataFrame) -> DataFrame:
    """Explode each analysis into one row per ``focus_text``, with a 1-based ``pos``."""
    return _explode_analysis_field(analyses, "news_summary").withColumnRenamed(
        "element", "focus_text"
    )


def explode_stock_sentiment(analyses: DataFrame) -> DataFrame:
    """Return one unvalidated row per verdict, with a 1-based ``pos``. Missing sentiment defaults to neutral."""
    verdicts = _explode_analysis_field(analyses, "stocks").select("*", "element.*")
    return verdicts.withColumn(
        "raw_sentiment", F.coalesce("sentiment", F.lit("neutral"))
    ).drop("element", "sentiment")


def _lookup_by_sentiment(sentiment: Column, mapping: dict) -> Column:
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        sentiment
    ]


def sentiment_class(raw_sentiment: Column) -> Column:
    """Return ``bullish`` or ``bearish`` on an exact match, otherwise ``neutral``."""
    return F.when(raw_sentiment.isin(*SENTIMENTS), raw_sentiment).otherwise("neutral")


def sentiment_colour(raw_sentiment: Column) -> Column:
    return _lookup_by_sentiment(sentiment_class(raw_sentiment), COLOURS)


def classify_sentiment(verdicts: DataFrame) -> DataFrame:
    """Add each verdict's ``sentiment`` class, card ``colour`` and ``score``."""
    raw_sentiment = F.col("raw_sentiment")
    sentiment = sentiment_class(raw_sentiment)
    return verdicts.withColumns(
        {
            "sentiment": sentiment,
            "colour": sentiment_colour(raw_sentiment),
            "score": _lookup_by_sentiment(sentiment, SCORES),
        }
    )


def extract_verdicts(analyses: DataFrame) -> DataFrame:
    """Extract and classify the stock verdicts in parsed replies."""
    return classify_sentiment(explode_stock_sentiment(analyses))


def _precedence_order() -> list[Column]:
    return [F.col("ingest_ts"), F.col("reply_id"), -F.col("pos")]


def daily_sentiment(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict per report day and valid code. If a reply repeats a code, keep its first verdict."""
    return last_row_per_key(
        verdicts.filter(is_code(F.col("code"))),
        ["report_day", "code"],
        _precedence_order(),
    )


def current_sentiment(verdicts: DataFrame) -> DataFrame:
    """Return each valid code's verdict for its latest report day. Reruns of earlier days do not override it."""
    return last_row_per_key(
        verdicts.filter(is_code(F.col("code"))),
        ["code"],
        [F.col("report_day"), *_precedence_order()],
    )


def verdict_periods(verdicts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each stock's current verdict, valid from ``known_from`` to ``known_until``.

    A verdict is superseded once a later report day has one. That cutoff is computed from one aggregated row per
    report day, so verdicts are only ever sorted within a single stock and day.
    """
    keys = ["code", "report_day"]
    later_days_window = (
        Window.partitionBy("code")
        .orderBy(F.desc("report_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_known_times = verdicts.groupBy(keys).agg(
        F.min("known_from").alias("first_known")
    )
    cutoffs = first_known_times.select(
        *keys, F.min("first_known").over(later_days_window).alias("outdated")
    )
    deduplicated = last_row_per_key(
        verdicts, [*keys, "known_from"], [F.col("reply_id"), -F.col("pos")]
    )
    effective_verdicts = deduplicated.join(cutoffs, keys).filter(
        F.col("outdated").isNull() | (F.col("known_from") < F.col("outdated"))
    )
    known_until = F.coalesce(
        F.lead("known_from").over(Window.partitionBy(keys).orderBy("known_from")),
        "outdated",
    )
    return effective_verdicts.withColumn("known_until", known_until).drop("outdated")


def filter_before_market_open(replies: DataFrame) -> DataFrame:
    """Keep the replies ingested before market open on their report day."""
    return replies.filter(
        F.col("ingest_ts") < F.col("report_day").cast("timestamp_ntz") + MARKET_OPEN
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest recorded reply for each report day."""
    return last_row_per_key(replies, ["report_day"], ["ingest_ts", "reply_id"])
