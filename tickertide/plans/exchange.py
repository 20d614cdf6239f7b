"""Jobs that import files from, and export files to, single-machine installations."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.days import ALL_DAYS, DayRange
from tickertide.functions.clock import (
    format_day_label,
    parse_day_label,
    format_timestamp,
    to_second,
)
from tickertide.functions.stocks import is_code
from tickertide.functions.text import concat_text
from tickertide.operators.ordering import arrival_order, first_row_per_key
from tickertide.plans.warehouse import Warehouse
from tickertide.session import materialize, materialized, run_concurrently
from tickertide.sources import archive
from tickertide.sources.archive_folder import list_files_in
from tickertide.sources.folders import Folder
from tickertide.sources.pipe_files import write_pipe_files

_READERS = {
    "archived_news": archive.read_news_csv,
    "archived_ranks": archive.read_rank_csv,
    "archived_comments": archive.read_comment_csv,
}
ARCHIVE_TABLES = tuple(_READERS)

_OBSERVATION_KEY = ["datetime", "code"]


def import_archive(warehouse: Warehouse, files: DataFrame, table_name: str) -> None:
    """Import the files for one of the ``ARCHIVE_TABLES`` and quarantine skipped records.

    Re-importing a file replaces its previous records, even if it is now empty. Other sites' records for the same
    day are preserved.
    """
    with materialized(_READERS[table_name](files)) as records:
        table = warehouse[table_name]
        readable_files = archive.get_readable_files(records)

        def make_merge_fn(new_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
            return lambda stored: stored.join(
                readable_files.select("file_path"), "file_path", "left_anti"
            ).unionByName(new_df)

        run_concurrently(
            warehouse.spark,
            lambda: table.rewrite(
                readable_files.dropna(),
                make_merge_fn(archive.accepted(records).select(table.columns)),
            ),
            lambda: warehouse["rejected_records"].rewrite(
                archive.SKIP_REASONS, make_merge_fn(archive.skipped(records))
            ),
        )


def summarise_archived_news(files: DataFrame, folder: Folder) -> DataFrame:
    """Write a keyword summary for each archived news file to the matching path under ``folder``; return the rows."""
    latest_content = F.max(F.struct("datetime", "content"))["content"].alias(
        "latest_content"
    )
    summary = materialize(
        archive.accepted(archive.read_news_csv(files))
        .filter(F.col("target").isNotNull())
        .groupBy("file_path", "target", "day")
        .agg(F.count("*").alias("frequency"), latest_content)
    )
    relocated_path = F.replace(
        "file_path", F.lit(archive.NEWS_FOLDER), F.lit(archive.SUMMARY_FOLDER)
    )
    file_path = F.replace(
        relocated_path, F.lit(archive.NEWS_SUFFIX), F.lit(archive.SUMMARY_SUFFIX)
    )
    write_pipe_files(
        summary,
        folder,
        file_path,
        archive.SUMMARY_HEADER,
        [-F.col("frequency"), "target"],
    )
    return summary


def store_rank_observations(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Upsert the ranking history into ``rank_observations``, which has one row per second and code.

    On a key conflict, the first history row takes precedence, including over an existing archived row.
    """
    observations = snapshots.withColumns(
        {"datetime": to_second("ingest_ts"), "origin": F.lit("history")}
    )
    precedence = [F.col("row_id").isNull(), "row_id"]
    table = warehouse["rank_observations"]
    table.upsert(
        observations,
        lambda df: first_row_per_key(df, _OBSERVATION_KEY, precedence),
        partitions=observations,
    )


def merge_archived_ranks(warehouse: Warehouse, files: DataFrame) -> None:
    """Insert archived ranking rows with a new (second, code) key into ``rank_observations`` without rewriting files."""
    reason = F.when(F.col("datetime").isNull(), "invalid_time").when(
        ~is_code(F.col("code")), "invalid_code"
    )
    candidates = archive.accepted(archive.read_rank_csv(files)).withColumns(
        {
            "day": F.col("datetime").cast("date"),
            "origin": F.lit("archive"),
            "row_id": F.lit(None).cast("bigint"),
            "reason": reason,
        }
    )
    value_columns = ["file_path", "rank", "name", "heat"]
    nulls_last = [
        sort_key
        for name in value_columns
        for sort_key in (F.col(name).isNull(), F.col(name))
    ]
    with materialized(candidates) as records:
        valid = records.filter(F.col("reason").isNull())
        rejects = records.filter(F.col("reason").isNotNull())
        deduplicated = first_row_per_key(valid, _OBSERVATION_KEY, nulls_last)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse["rank_observations"].insert_new(
                deduplicated, _OBSERVATION_KEY, partitions=valid
            ),
            lambda: warehouse["rejected_observations"].insert_new(
                rejects.distinct(), [*_OBSERVATION_KEY, *value_columns]
            ),
        )


def export_news_hits(hits: DataFrame, folder: Folder) -> int:
    """Write one file of hits per day, in arrival order because consumers treat the last lines as the newest."""
    file_name = concat_text(format_day_label("day"), archive.NEWS_SUFFIX)
    return write_pipe_files(
        hits, folder, file_name, archive.NEWS_HEADER, arrival_order(hits)
    )


def export_keyword_summary(summary: DataFrame, folder: Folder) -> int:
    """Write one summary file per day, most frequent keyword first."""
    file_name = concat_text(format_day_label("day"), archive.SUMMARY_SUFFIX)
    return write_pipe_files(
        summary,
        folder,
        file_name,
        archive.SUMMARY_HEADER,
        [-F.col("frequency"), "target"],
    )


def export_rank_snapshots(snapshots: DataFrame, folder: Folder) -> int:
    """Write one snapshot file per day, in arrival order because consumers treat the first lines as the top stocks."""
    file_name = concat_text(format_day_label("day"), archive.RANK_SUFFIX)
    timestamped = snapshots.withColumn("datetime", format_timestamp("ingest_ts"))
    return write_pipe_files(
        timestamped, folder, file_name, archive.RANK_HEADER, arrival_order(snapshots)
    )


def _find_comment_files(folder: Folder, comments: DataFrame) -> DataFrame:
    """Return the ``existing`` file path per ``day`` and ``code``. Spark tasks list only the days in ``comments``."""
    files = list_files_in(folder, comments.select(format_day_label("day")))
    path = F.col("file_path")
    pattern = (
        rf"(?s)\A([0-9_]{{10}})/\1_[^/]*_([^/_]*){re.escape(archive.COMMENT_SUFFIX)}\z"
    )
    day = parse_day_label(F.regexp_extract(path, pattern, 1))
    code = F.regexp_extract(path, pattern, 2)
    return files.groupBy(day.alias("day"), code.alias("code")).agg(
        F.min(path).alias("existing")
    )


def export_comments(comments: DataFrame, folder: Folder) -> int:
    """Write one file of titles per day and stock, as DAY/DAY_NAME_CODE.csv.

    An existing file for the same day and stock is overwritten, even if the stock name has since been corrected.
    This avoids duplicates for consumers without ever deleting a file.
    """
    day = format_day_label("day")
    name = F.replace("name", F.lit("/"), F.lit("-"))
    new_path = concat_text(
        day, "/", day, "_", name, "_", F.col("code"), archive.COMMENT_SUFFIX
    )
    if not folder.names():
        return write_pipe_files(
            comments, folder, new_path, archive.COMMENT_HEADER, ["rank"]
        )
    with materialized(comments) as df, materialized(
        _find_comment_files(folder, df)
    ) as existing_files:
        joined = df.join(existing_files, ["day", "code"], "left")
        return write_pipe_files(
            joined,
            folder,
            F.coalesce("existing", new_path),
            archive.COMMENT_HEADER,
            ["rank"],
        )


def export_data_folder(
    warehouse: Warehouse, folder: Folder, days: DayRange = ALL_DAYS
) -> dict[str, int]:
    """Export the given days in an installation's data folder layout and return the file count per table."""
    exports = {
        "news_hits": (export_news_hits, archive.NEWS_FOLDER),
        "keyword_summary": (export_keyword_summary, archive.SUMMARY_FOLDER),
        "rank_snapshots": (export_rank_snapshots, archive.RANK_FOLDER),
        "comments": (export_comments, archive.COMMENT_FOLDER),
    }
    return {
        name: export(warehouse[name].read(days), folder.child(subdir))
        for name, (export, subdir) in exports.items()
    }
