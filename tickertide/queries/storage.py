"""Queries for raw captured responses and for file import and export with single-machine installations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.operators import news
from tickertide.plans import exchange, landing
from tickertide.plans.warehouse import Warehouse
from tickertide.queries import common
from tickertide.research import quality
from tickertide.session import create_scratch_folder
from tickertide.sources import archive
from tickertide.sources.inputs import read_captures, read_input
from tickertide.sources.pipe_files import read_pipe_files


def land_captured_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all five feeds in the payload store, and return each payload's metadata, size and checksum."""
    warehouse = Warehouse.temporary(spark)
    landing.land_payloads(warehouse, data_dir)
    fingerprint_columns = {
        "body_bytes": F.octet_length("body").cast("bigint"),
        "body_md5": F.md5("body"),
    }
    return warehouse["payloads"].read().withColumns(fingerprint_columns).drop("body")


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeouts, rejected requests and empty results per feed and day, to detect blocking and format changes."""
    tables = ("news_polls", "rank_polls", "quote_replies", "forum_pages")
    return quality.compute_feed_health(
        *(read_captures(spark, data_dir, table) for table in tables)
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages of the news and ranking feeds, so that analyses can exclude those periods."""
    return quality.find_feed_outages(
        read_input(spark, data_dir, "news_polls"),
        read_input(spark, data_dir, "rank_polls"),
    )


def _import_archive_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    exchange.import_archive(
        warehouse, read_input(spark, data_dir, "archive_files"), table
    )
    return warehouse[table].read()


def import_news_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived daily news files into a table."""
    return _import_archive_table(spark, data_dir, "archived_news")


def import_rank_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived daily ranking files into a typed table."""
    return _import_archive_table(spark, data_dir, "archived_ranks")


def import_comment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the many small archived comment files into one table."""
    return _import_archive_table(spark, data_dir, "archived_comments")


def skipped_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the archive import and return the files and records it would skip, with reasons."""
    files = read_input(spark, data_dir, "archive_files")
    readers = (archive.read_news_csv, archive.read_rank_csv, archive.read_comment_csv)
    skipped_news, skipped_ranks, skipped_comments = (
        archive.skipped(reader(files)) for reader in readers
    )
    return skipped_news.union(skipped_ranks).union(skipped_comments)


def archive_keyword_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the missing daily summary file for every archived news file."""
    return exchange.summarise_archived_news(
        read_input(spark, data_dir, "archive_files"),
        create_scratch_folder(spark, "export"),
    )


def merge_archive_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ranking history and merge the archived rankings into it without duplicating observations."""
    warehouse = Warehouse.temporary(spark)
    exchange.store_rank_observations(warehouse, common.snapshots(spark, data_dir))
    exchange.merge_archived_ranks(
        warehouse, read_input(spark, data_dir, "archive_files")
    )
    return (
        warehouse["rank_observations"]
        .read()
        .select("datetime", "code", "day", "rank", "name", "heat", "origin")
    )


def export_news_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyword hits as daily pipe-delimited files, and read them back."""
    export_dir = create_scratch_folder(spark, "export")
    exchange.export_news_hits(common.hits(spark, data_dir), export_dir)
    records = read_pipe_files(
        export_dir, "datetime string, content string, target string"
    )
    return records.withColumnRenamed("file_path", "file_name")


def export_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyword summary as daily pipe-delimited files, and read them back."""
    export_dir = create_scratch_folder(spark, "export")
    exchange.export_keyword_summary(
        news.keyword_summary(common.hits(spark, data_dir)), export_dir
    )
    records = read_pipe_files(
        export_dir, "target string, frequency bigint, latest_content string"
    )
    return records.withColumnRenamed("file_path", "file_name")


def export_rank_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking history as daily pipe-delimited files, and read them back."""
    export_dir = create_scratch_folder(spark, "export")
    exchange.export_rank_snapshots(
        common.snapshots(spark, data_dir).distinct(), export_dir
    )
    records = read_pipe_files(
        export_dir, "datetime string, rank int, code string, name string, heat double"
    )
    return records.withColumnRenamed("file_path", "file_name")


def export_comment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scraped comments as one pipe-delimited file per day and stock, and read them back."""
    export_dir = create_scratch_folder(spark, "export")
    exchange.export_comments(common.target_comments(spark, data_dir), export_dir)
    return read_pipe_files(export_dir, "rank int, title string", depth=2).withColumn(
        "pos", F.col("pos").cast("int")
    )
