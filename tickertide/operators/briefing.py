"""Point-in-time alignment of news, rankings and comments by report day, computed for all days at once.

Reports have a morning cutoff. Data ingested at or after the cutoff belongs to the next report, so a backfill
produces the same reports as a run on the original day.
"""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.arrays import collect_in_order, or_empty
from tickertide.functions.clock import is_before_time_of_day
from tickertide.operators.forum import concat_comment_blocks
from tickertide.operators.ordering import arrival_order, top_n_per_key
from tickertide.operators.ranking import select_top_stocks

REPORT_TIME = time(6, 0)
NEWS_PER_REPORT = 20
HOT_STOCKS_PER_REPORT = 10


def assign_report_days(df: DataFrame, as_of: time = REPORT_TIME) -> DataFrame:
    """Emit each row once per eligible ``report_day``: the next day, plus its own if ingested before ``as_of``."""
    next_day = F.date_add("day", 1)
    report_days = F.when(
        is_before_time_of_day("ingest_ts", as_of), F.array("day", next_day)
    ).otherwise(F.array(next_day))
    return df.withColumn("report_day", F.explode(report_days))


def recent_news(
    hits: DataFrame, n: int = NEWS_PER_REPORT, as_of: time = REPORT_TIME
) -> DataFrame:
    """Return the latest ``n`` hits per report day by arrival order, with ``place`` numbered oldest first."""
    latest_hits = top_n_per_key(
        assign_report_days(hits, as_of),
        ["report_day"],
        [*map(F.desc, arrival_order(hits))],
        n,
    )
    return latest_hits.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("report_day").orderBy(F.desc("place"))),
    )


def resolve_rank_day(snapshots: DataFrame, as_of: time = REPORT_TIME) -> DataFrame:
    """Return each report day's ``rank_day``: that day if it has a snapshot before ``as_of``, else the day before."""
    return (
        assign_report_days(snapshots, as_of)
        .groupBy("report_day")
        .agg(F.max("day").alias("rank_day"))
    )


def hot_list(
    snapshots: DataFrame,
    n: int = HOT_STOCKS_PER_REPORT,
    snapshot: str = "first",
    as_of: time = REPORT_TIME,
) -> DataFrame:
    """Return each report day's top stocks from a single rank day, numbered by ``place`` regardless of stored rank."""
    top_stocks = select_top_stocks(
        assign_report_days(snapshots, as_of), "report_day", n, snapshot
    )
    return top_stocks.select(
        "report_day", "place", F.col("day").alias("rank_day"), "code", "name", "heat"
    )


def collect_records(
    df: DataFrame, fields: Sequence[str], name: str, order: str = "place"
) -> DataFrame:
    """Collect each report day's rows into an ordered array of structs. Limit the input to the report size first."""
    return df.groupBy("report_day").agg(
        collect_in_order(F.struct(*fields), [order]).alias(name)
    )


def assign_next_report_day(df: DataFrame) -> DataFrame:
    """Replace ``day`` with a ``report_day`` set to the following day."""
    return df.withColumn("report_day", F.date_add("day", 1)).drop("day")


def align_report_inputs(
    news: DataFrame, hot_stocks: DataFrame, comment_blocks: DataFrame
) -> DataFrame:
    """Full outer join recent news, the hot list and the previous day's comment blocks into one row per report day."""
    aligned = (
        collect_records(news, ["datetime", "content", "target"], "news")
        .join(
            concat_comment_blocks(
                assign_next_report_day(comment_blocks), ["report_day"]
            ),
            "report_day",
            "full",
        )
        .join(
            collect_records(hot_stocks, ["code", "name", "heat"], "hot"),
            "report_day",
            "full",
        )
    )
    return aligned.select(
        "report_day",
        or_empty("news").alias("news"),
        or_empty("hot").alias("hot"),
        F.coalesce("stock_count", F.lit(0)).alias("stock_count"),
        "comment_text",
    )


def filter_reportable_days(inputs: DataFrame) -> DataFrame:
    """Keep days that have news or comments. A ranking alone does not produce a report."""
    return inputs.filter((F.size("news") > 0) | (F.col("stock_count") > 0))


def report_inputs(
    hits: DataFrame,
    snapshots: DataFrame,
    comment_blocks: DataFrame,
    as_of: time = REPORT_TIME,
) -> DataFrame:
    """Assemble the news, hot list and comments for each daily report."""
    news = recent_news(hits, as_of=as_of)
    hot_stocks = hot_list(snapshots, as_of=as_of)
    return filter_reportable_days(align_report_inputs(news, hot_stocks, comment_blocks))
