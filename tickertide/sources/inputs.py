"""Input tables supplied by collectors and operators, each stored as ``NAME.parquet`` in a single folder.

Timestamps are local wall-clock times. Tables with ``ingest_ts`` have at-least-once delivery: rows with the same
value in the first column are duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertide.days import ALL_DAYS, DayRange
from tickertide.sources.folders import Folder

# Maximum size of the duplicate id bitset, in 64-bit words (takes up to 32 MB).
_DUPLICATE_FILTER_WORDS = 1 << 21

INPUT_SCHEMAS = {
    "news_polls": "poll_id bigint, ingest_ts timestamp_ntz, http_status int, body string",
    "rank_polls": "poll_id bigint, ingest_ts timestamp_ntz, http_status int, body string",
    "quote_replies": "quote_id bigint, ingest_ts timestamp_ntz, symbol string, http_status int, body string",
    "forum_pages": "page_id bigint, ingest_ts timestamp_ntz, symbol string, http_status int, body binary",
    "model_replies": "reply_id bigint, ingest_ts timestamp_ntz, report_day date, http_status int, body string",
    "news_items": "item_id bigint, ingest_ts timestamp_ntz, news_id string, showtime string, digest string",
    "rank_history": (
        "row_id bigint, ingest_ts timestamp_ntz, snapshot_id bigint, rk int, code string, stock_name string, "
        "heat double"
    ),
    "forum_titles": (
        "title_id bigint, ingest_ts timestamp_ntz, code string, stock_name string, title_rank int, title string"
    ),
    "archive_files": "file_path string, body binary",
    "labeled_titles": "label_id bigint, title string, sentiment string",
    "keyword_files": "version_id bigint, saved_ts timestamp_ntz, body string",
    "mail_routes": "route_id bigint, smtp_server string, smtp_port int, sender_email string, receiver_email string",
}


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def drop_heartbeats(df: DataFrame) -> DataFrame:
    """Drop heartbeats (rows with a null id), which appear when an input table is also a streaming source."""
    return df.filter(F.col(df.columns[0]).isNotNull())


def read_input(
    spark: SparkSession, data_dir: str, name: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read an input table with its declared schema, optionally filtered to a range of capture days."""
    df = drop_heartbeats(
        spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
    )
    return df if days == ALL_DAYS else days.select(df, "ingest_ts")


def spread(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` across all cores if ``source_df`` has too few partitions; large tables are left unchanged.

    Bodies compress so well that even a few megabytes can be slow to parse. ``source_df`` is the underlying file scan
    and defaults to ``df``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if source_df is None else source_df).rdd.getNumPartitions()
    return (
        df.repartition(parallelism, df.columns[0])
        if num_partitions < parallelism
        else df
    )


def read_captures(
    spark: SparkSession, data_dir: str, name: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read an input table, repartitioning it if needed so that its bodies are parsed in parallel."""
    return spread(read_input(spark, data_dir, name, days))


def deduplicate_captures(captures: DataFrame) -> DataFrame:
    """Deduplicate captures, shuffling only the rows that may have a duplicate.

    Duplicate ids are found from the id column alone and broadcast as a bounded-size bitset (a single-hash Bloom
    filter). A false positive is shuffled unnecessarily, but never dropped.
    """
    id_col = captures.columns[0]
    word_index = F.pmod(
        F.shiftright(F.xxhash64(id_col), 6), F.lit(_DUPLICATE_FILTER_WORDS)
    )
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({id_col}) & 63))")
    duplicate_ids = captures.groupBy(id_col).count().filter(F.col("count") > 1)
    bitset = duplicate_ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = captures.join(F.broadcast(bitset), word_index == F.col("_word"), "left")
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    unique_df, candidates_df = (
        joined.filter(condition).select(captures.columns)
        for condition in (~is_candidate, is_candidate)
    )
    return unique_df.union(candidates_df.distinct())


def read_distinct_captures(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_captures`, but with duplicates removed."""
    source_df = read_input(spark, data_dir, name)
    return spread(deduplicate_captures(source_df), source_df)


def validate_input_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if a declared column is missing or has the wrong type; a missing column would otherwise read as nulls."""
    actual_types = dict(spark.read.parquet(input_path(data_dir, name)).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(INPUT_SCHEMAS[name])
    }
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, not {expected_type}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise ValueError(
            f"{name} does not have its declared schema: {'; '.join(mismatches)}"
        )


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    """Read the watch list as ``keyword_files`` rows.

    ``path`` is either a Parquet table of saved versions or a single ``.txt`` file that is always in effect. If the
    path does not exist, the result is empty.
    """
    schema = INPUT_SCHEMAS["keyword_files"]
    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    if not path.endswith(".txt"):
        return spark.read.schema(schema).parquet(path)
    return spark.read.text(path, wholetext=True).select(
        F.lit(0).cast("bigint").alias("version_id"),
        F.lit("0001-01-01").cast("timestamp_ntz").alias("saved_ts"),
        F.col("value").alias("body"),
    )
