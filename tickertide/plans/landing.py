"""Ingest the captured responses of all feeds into one landing table, partitioned by outcome, feed and day."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.days import ALL_DAYS, DayRange
from tickertide.functions.clock import capture_day
from tickertide.functions.payloads import call_failure
from tickertide.plans.warehouse import Warehouse
from tickertide.session import materialized
from tickertide.sources.inputs import validate_input_schema, read_input
from tickertide.sources.tables import get_partition_values

# Maps each feed to its input table and request key column.
FEEDS = {
    "news": ("news_polls", None),
    "rank": ("rank_polls", None),
    "quote": ("quote_replies", "symbol"),
    "forum": ("forum_pages", "symbol"),
    "model": ("model_replies", "report_day"),
}


def _as_payloads(captures: DataFrame, feed: str, request_key: str | None) -> DataFrame:
    return captures.select(
        F.lit(feed).alias("feed"),
        F.col(captures.columns[0]).alias("capture_id"),
        capture_day(),
        "ingest_ts",
        (F.col(request_key) if request_key else F.lit(None))
        .cast("string")
        .alias("request_key"),
        "http_status",
        F.col("body").cast("binary").alias("body"),
        call_failure().alias("reason"),
        F.struct("_metadata.file_path", "_metadata.row_index").alias("place"),
    )


def land_payloads(
    warehouse: Warehouse, input_dir: str, days: DayRange = ALL_DAYS
) -> None:
    """Append new responses to ``payloads`` if they have a body, and quarantine them otherwise.

    Duplicate and previously ingested responses are detected by ID alone and referenced by file path and row index.
    Bodies are therefore read only once, by the single write that populates both tables. From the existing data,
    only the keys for the same days are read.
    """
    feed_dfs = []
    for feed, (table_name, request_key) in FEEDS.items():
        validate_input_schema(warehouse.spark, input_dir, table_name)
        feed_dfs.append(
            _as_payloads(
                read_input(warehouse.spark, input_dir, table_name, days),
                feed,
                request_key,
            )
        )
    captures = reduce(DataFrame.union, feed_dfs)
    landing_table = warehouse["landed"]
    key_columns = ["feed", "capture_id"]

    for outcome_table in ("payloads", "rejected_payloads"):
        warehouse[outcome_table].recover()
    stored = landing_table.read_partitions(get_partition_values(captures))
    new_keys = (
        captures.groupBy(key_columns)
        .agg(F.min("place").alias("place"))
        .join(stored, key_columns, "left_anti")
    )
    with materialized(
        captures.select("place").join(new_keys, "place", "left_anti")
    ) as duplicates:
        outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
        landing_table.append(
            captures.join(duplicates, "place", "left_anti").withColumn(
                "outcome", outcome
            )
        )


def scan_payloads(
    warehouse: Warehouse, feed: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return a feed's accepted responses for the given days, scanning only the matching partitions."""
    return warehouse["payloads"].read(days).filter(F.col("feed") == feed)
