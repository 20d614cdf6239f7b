"""Parsers for the daily pipe-delimited files, often malformed, in the data folders of single-machine installations.

Files are passed as rows of ``file_path`` and ``body``. A large file may span several rows, split on record boundaries,
each with the number of its ``first_record``. Each reader returns all records of its files, including headers, and sets
``reason`` on those that must be skipped. Use :func:`accepted` and :func:`skipped` to separate them.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.clock import parse_day_label, parse_moment
from tickertide.functions.text import concat_text, decimal_number, whole_number

# Subfolders, file name suffixes and headers used in an installation's data folder.
NEWS_FOLDER = "bot1_data/raw_data/"
NEWS_SUFFIX = "_bot1_raw.csv"
SUMMARY_FOLDER = "bot1_data/daily_summary_data/"
SUMMARY_SUFFIX = "_bot1_summary.csv"
RANK_FOLDER = "bot2_data/raw_data/"
RANK_SUFFIX = "_bot2_rank.csv"
COMMENT_FOLDER = "bot3_data/"
COMMENT_SUFFIX = ".csv"
NEWS_HEADER = ("datetime", "content", "target")
SUMMARY_HEADER = ("target", "frequency", "latest_content")
RANK_HEADER = ("datetime", "rank", "code", "name", "heat")
COMMENT_HEADER = ("rank", "title")


class _FileKind(NamedTuple):
    folder: str
    dated_path: str
    header: tuple[str, ...]


_DAY_PATTERN = "([0-9]{4}_[0-9]{2}_[0-9]{2})"
_NEWS_FILES = _FileKind(NEWS_FOLDER, _DAY_PATTERN + re.escape(NEWS_SUFFIX), NEWS_HEADER)
_RANK_FILES = _FileKind(RANK_FOLDER, _DAY_PATTERN + re.escape(RANK_SUFFIX), RANK_HEADER)
_COMMENT_FILES = _FileKind(
    COMMENT_FOLDER,
    f"{COMMENT_FOLDER}{_DAY_PATTERN}/[^/]*{re.escape(COMMENT_SUFFIX)}",
    COMMENT_HEADER,
)

# A field may start with a quoted section, where pipes and line breaks are literal. These patterns never backtrack.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^|\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:\|{_FIELD_PATTERN})*+"

SKIP_REASONS = (
    "unexpected_name",
    "invalid_date",
    "unreadable",
    "not_utf8",
    "too_many_fields",
)


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_text = F.replace(
            F.regexp_extract(field, rf"\A{_QUOTED_PATTERN}", 1), F.lit('""'), F.lit('"')
        )
        remainder = F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "")
        return F.when(
            field.startswith('"'), F.concat(quoted_text, remainder)
        ).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        concat_text("|", record), F.lit(rf"\|({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(record, r"\|")
    )


def _parse_records(files: DataFrame, kind: _FileKind) -> DataFrame:
    """Return one row per record, with string fields, plus one row for each empty or entirely skipped file."""
    first_record = (
        F.col("first_record").cast("int")
        if "first_record" in files.columns
        else F.lit(0)
    )
    day_label = F.regexp_extract("file_path", rf"(?:\A|/){kind.dated_path}\z", 1)
    text = F.col("body").cast("string")
    file_error = (
        F.when(day_label == "", "unexpected_name")
        .when(F.col("day").isNull(), "invalid_date")
        .when(text.isNull(), "unreadable")
        .when(~F.is_valid_utf8(text), "not_utf8")
    )
    without_bom = F.when(
        first_record == 0, F.ltrim(text, F.lit("\N{BYTE ORDER MARK}"))
    ).otherwise(text)
    records = F.when(
        F.col("file_flaw").isNull(),
        F.regexp_extract_all(without_bom, F.lit(RECORD_PATTERN), 0),
    )
    parsed = (
        files.filter((day_label != "") | F.col("file_path").contains(kind.folder))
        .withColumn("day", parse_day_label(day_label))
        .withColumn("file_flaw", file_error)
        .filter(F.col("file_flaw").isNull() | (first_record == 0))
        .withColumn("offset", first_record)
        .select(
            "file_path",
            "day",
            "file_flaw",
            "offset",
            F.posexplode_outer(records).alias("index", "record"),
        )
        .withColumn("record_number", F.col("offset") + F.col("index"))
        .withColumn("fields", _split_fields(F.col("record")))
    )
    has_extra_fields = (F.col("record_number") > 0) & (
        F.size("fields") > len(kind.header)
    )
    reason = F.coalesce("file_flaw", F.when(has_extra_fields, "too_many_fields"))
    field_cols = [
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(kind.header)
    ]
    corrupt_record = F.when(reason.isNotNull(), F.col("record")).alias("record")
    return parsed.select(
        "file_path",
        "day",
        *field_cols,
        "record_number",
        corrupt_record,
        reason.alias("reason"),
    )


def read_news_csv(files: DataFrame) -> DataFrame:
    """Parse the daily news files, keeping all fields as strings."""
    return _parse_records(files, _NEWS_FILES)


def read_rank_csv(files: DataFrame) -> DataFrame:
    """Parse the daily ranking files. Values that cannot be cast become null, and their records are kept."""
    return _parse_records(files, _RANK_FILES).withColumns(
        {
            "datetime": parse_moment(F.col("datetime")),
            "rank": whole_number(F.col("rank")),
            "heat": decimal_number(F.col("heat")),
        }
    )


def read_comment_csv(files: DataFrame) -> DataFrame:
    """Parse the per-stock comment files, extracting ``name`` and ``code`` from the file name DAY_NAME_CODE.

    If the file name has fewer than three parts, ``name`` is the full file name and ``code`` is null.
    """
    file_name = F.substring_index("file_path", "/", -1)
    name_parts = F.split(
        F.left(file_name, F.length(file_name) - len(COMMENT_SUFFIX)), "_"
    )
    has_name_and_code = F.size(name_parts) >= 3
    return _parse_records(files, _COMMENT_FILES).withColumns(
        {
            "name": F.when(
                has_name_and_code, F.try_element_at(name_parts, F.lit(-2))
            ).otherwise(file_name),
            "code": F.when(has_name_and_code, F.try_element_at(name_parts, F.lit(-1))),
            "rank": whole_number(F.col("rank")),
        }
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the valid records, excluding headers."""
    is_valid = F.col("reason").isNull() & (F.col("record_number") > 0)
    return records.filter(is_valid).drop("record_number", "record", "reason")


def skipped(records: DataFrame) -> DataFrame:
    """Return skipped records with their record number and raw text, and skipped files, for which both are null."""
    return records.filter(F.col("reason").isNotNull()).select(
        "file_path", "record_number", "record", "reason"
    )


def get_readable_files(records: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``day`` for every readable file, including empty and skipped ones."""
    return (
        records.filter(~F.col("reason").eqNullSafe("unreadable"))
        .select("file_path", "day")
        .distinct()
    )
