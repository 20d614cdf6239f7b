"""Parse quote responses, whose body is a script line: ``var NAME="name,open,previous close,last price,...";``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.clock import capture_day, parse_day, time_bucket
from tickertide.functions.payloads import is_http_ok
from tickertide.functions.stocks import code_of
from tickertide.functions.text import decimal_number
from tickertide.operators.ordering import last_row_per_key

# A longer first field is treated as an error message rather than a name.
MAX_NAME_LENGTH = 9

# The name follows the first =" and must be terminated by a comma before any further =".
_NAME = rf'(?s)\A(?>.*?=")((?:(?!=")[^,]){{1,{MAX_NAME_LENGTH}}}+),'
_PREV_CLOSE_FIELD = 2
_LAST_PRICE_FIELD = 3
_TRADE_DAY_FIELD = 7


def parse_stock_name(body: Column) -> Column:
    """Return a quote's first field if it is a plausible stock name followed by a comma, otherwise null."""
    return F.nullif(F.regexp_extract(body, _NAME, 1), F.lit(""))


def parse_quote_names(quotes: DataFrame) -> DataFrame:
    """Return one row per successful quote with a valid ``name``. Duplicate quotes produce duplicate rows."""
    code = code_of(F.col("symbol")).alias("code")
    name = parse_stock_name(F.col("body")).alias("name")
    parsed = quotes.filter(is_http_ok()).select(
        "quote_id", capture_day(), "ingest_ts", "symbol", code, name
    )
    return parsed.filter(F.col("name").isNotNull())


def daily_names(quotes: DataFrame) -> DataFrame:
    """Return the latest valid name for each day and symbol."""
    latest_name = F.max_by("name", F.struct("ingest_ts", "quote_id")).alias("name")
    return parse_quote_names(quotes).groupBy("day", "symbol").agg(latest_name)


def parse_quote_prices(quotes: DataFrame) -> DataFrame:
    """Parse the previous close and last price, keeping quotes where both are positive and the trading day is valid."""
    fields = F.split(F.regexp_extract("body", r'\A[^"]*+"([^"]*+)"', 1), ",")
    # The explode blocks predicate pushdown, which would otherwise split each body again for every filter below.
    with_fields = quotes.filter(is_http_ok()).select(
        "*", F.explode(F.array(fields)).alias("fields")
    )
    prices = with_fields.select(
        "ingest_ts",
        "quote_id",
        code_of(F.col("symbol")).alias("code"),
        parse_day(F.get("fields", _TRADE_DAY_FIELD)).alias("trade_day"),
        decimal_number(F.get("fields", _PREV_CLOSE_FIELD), exponent=False).alias(
            "prev_close"
        ),
        decimal_number(F.get("fields", _LAST_PRICE_FIELD), exponent=False).alias(
            "last_price"
        ),
    )
    return prices.filter(
        F.col("trade_day").isNotNull()
        & (F.col("prev_close") > 0)
        & (F.col("last_price") > 0)
    )


def closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest row from :func:`parse_quote_prices` for each code and trading day."""
    return latest_price_per_trade_day(parse_quote_prices(quotes))


def latest_price_per_trade_day(prices: DataFrame) -> DataFrame:
    return last_row_per_key(prices, ["code", "trade_day"], ["ingest_ts", "quote_id"])


def compute_returns(closing_prices: DataFrame) -> DataFrame:
    day_return = (F.col("last_price") / F.col("prev_close") - 1).alias("day_return")
    return closing_prices.select(
        "code", "trade_day", "prev_close", "last_price", day_return
    )


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Compute the price and return for each code and trading day from its closing quote."""
    return compute_returns(closing_quotes(quotes))


def hourly_name_runs(quote_names: DataFrame) -> DataFrame:
    """Collapse deduplicated quotes into runs of the same name per symbol and hour, numbered from 1 as ``run``."""
    hour_window = Window.partitionBy("symbol", "hour").orderBy("ingest_ts", "quote_id")
    is_run_start = ~F.col("name").eqNullSafe(F.lag("name").over(hour_window))
    return (
        quote_names.withColumn("hour", time_bucket("ingest_ts"))
        .withColumn("run", F.count_if(is_run_start).over(hour_window))
        .groupBy("symbol", "hour", "run", "day", "name")
        .agg(F.min("ingest_ts").alias("valid_from"), F.count("*").alias("quotes"))
    )


def build_name_periods(runs: DataFrame) -> DataFrame:
    """Merge hourly runs into an SCD Type 2 name history per symbol, with each version valid until the next begins.

    The per-symbol window sorts only one row per hour, even if the name changes with every quote.
    """
    hourly_summary = runs.groupBy("symbol", "hour").agg(
        F.max("run").alias("runs"),
        F.min_by("name", "run").alias("opening"),
        F.max_by("name", "run").alias("closing"),
    )
    history_window = Window.partitionBy("symbol").orderBy("hour")
    continues_previous_run = (
        F.col("opening").eqNullSafe(F.lag("closing").over(history_window)).cast("long")
    )
    version_offset = F.sum(F.col("runs") - continues_previous_run).over(
        history_window
    ) - F.col("runs")
    runs_with_offset = runs.join(
        hourly_summary.select("symbol", "hour", version_offset.alias("offset")),
        ["symbol", "hour"],
    )

    # Emit each run twice: for its own version, and to supply its start as a candidate valid_to for the previous one.
    is_own_version = F.col("step_back") == 0
    return (
        runs_with_offset.withColumn("step_back", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            "symbol",
            (F.col("offset") + F.col("run") - F.col("step_back"))
            .cast("int")
            .alias("version"),
        )
        .agg(
            F.min(F.when(is_own_version, F.col("name"))).alias("name"),
            F.min(F.when(is_own_version, F.col("valid_from"))).alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("valid_from"))).alias("valid_to"),
            F.sum(F.when(is_own_version, F.col("quotes"))).alias("quotes"),
        )
        .filter(F.col("version") > 0)
    )
