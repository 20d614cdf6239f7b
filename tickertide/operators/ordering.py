"""Skew-tolerant operators for selecting the first, last or top N rows per key.

Each operator reduces its input map-side, before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ARRIVAL_COLUMNS = (
    "ingest_ts",
    "item_id",
    "row_id",
    "title_id",
    "quote_id",
    "page_id",
    "reply_id",
    "poll_id",
    "pos",
)


def arrival_order(df: DataFrame) -> list[str]:
    """Return the columns that sort ``df`` by arrival: ingest time, then capture ID, then position in the capture."""
    available_cols = set(df.columns)
    return [name for name in _ARRIVAL_COLUMNS if name in available_cols]


def _one_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func, order_by, extra_aggs: Sequence[Column]
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    return aggregated.select("*", "_row.*").drop("_row")


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with any extra aggregates computed over its group."""
    return _one_row_per_key(df, keys, F.min_by, order_by, extra_aggs)


def last_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with any extra aggregates computed over its group."""
    return _one_row_per_key(df, keys, F.max_by, order_by, extra_aggs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based ``place``. Assumes distinct input rows."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def distinct_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Like :func:`top_n_per_key`, but treat rows that tie on ``order_by`` as duplicates and keep only one.

    Each input partition first computes its own distinct top ``n``, so the final stage receives at most ``n`` rows per
    key from each partition, regardless of key skew or the number of duplicates.
    """

    def select_distinct_top_n(
        candidates: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        ranked = candidates.withColumn("place", F.dense_rank().over(window)).filter(
            F.col("place") <= n
        )
        is_first_occurrence = F.row_number().over(window) == F.rank().over(window)
        return (
            ranked.withColumn("_first_copy", is_first_occurrence)
            .filter("_first_copy")
            .drop("_first_copy")
        )

    partition_top_n = select_distinct_top_n(
        df.withColumn("_split", F.spark_partition_id()), [*keys, "_split"]
    )
    return select_distinct_top_n(partition_top_n.drop("_split", "place"), keys)


def top_n_of_latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Like :func:`distinct_top_n_per_key`, but restricted to each key's latest version by ``version_cols``."""
    top_n = distinct_top_n_per_key(df, keys, [*map(F.desc, version_cols), *order_by], n)
    is_latest = F.struct(*version_cols) == F.max(F.struct(*version_cols)).over(
        Window.partitionBy(*keys)
    )
    return top_n.withColumn("_latest", is_latest).filter("_latest").drop("_latest")


def filter_latest_version(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Keep all rows of each key's latest version, deduplicated by ``id_col``. Scans the input twice."""
    latest_versions = (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*version_cols)).alias("_latest"))
        .select(*keys, "_latest.*")
    )
    return df.join(latest_versions, [*keys, *version_cols], "left_semi").dropDuplicates(
        [id_col]
    )
