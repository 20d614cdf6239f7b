"""Shared parsing for the news and ranking feeds. A poll is one captured response containing a list of items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.clock import capture_day
from tickertide.functions.payloads import call_failure, is_http_ok


def unpack_polls(polls: DataFrame, items: Column) -> DataFrame:
    """Replace each poll's body with its parsed ``items``, or null if the request failed or the body is unparsable."""
    parsed_cols = {
        "day": capture_day(),
        "call_failure": call_failure(),
        "items": F.when(is_http_ok(), items),
    }
    return polls.withColumns(parsed_cols).drop("body")


def explode_poll_items(parsed_polls: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item, with the poll's columns, a 1-based ``pos`` and the item's fields."""
    # A plain explode makes Spark infer a filter on the array size, which would parse every body again.
    exploded = parsed_polls.select(
        "*", F.posexplode_outer("items").alias("index", "item")
    ).filter(F.col("index").isNotNull())
    flattened = exploded.select("*", (F.col("index") + 1).alias("pos"), "item.*")
    return flattened.drop("http_status", "call_failure", "items", "index", "item")


def poll_failure_reason() -> Column:
    """Return the failure ``reason`` for a parsed poll, or null if its item list was parsed successfully."""
    return F.when(
        F.col("items").isNull(), F.coalesce("call_failure", F.lit("unparsable"))
    ).alias("reason")


def failed_polls(parsed_polls: DataFrame) -> DataFrame:
    """Return the distinct failed or unparsable polls, each with a ``reason``."""
    failures = parsed_polls.filter(F.col("items").isNull())
    return failures.select(
        "poll_id", "day", "ingest_ts", "http_status", poll_failure_reason()
    ).distinct()
