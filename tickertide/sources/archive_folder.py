"""Distributed reader for archive folders, whether they hold millions of small files or a few very large ones.

Tasks list the folder one level at a time. Large files are divided into byte ranges, but quoted fields may contain line
breaks, and a task cannot tell from its range alone whether it starts inside quotes. Each range is therefore scanned
under both assumptions. A prefix scan over the results resolves the actual quote state, which gives the offset and
number of each range's first record. The file is then read in splits aligned to record boundaries
(Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019).
"""

import codecs
import io
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertide.session import materialize
from tickertide.sources.archive import RECORD_PATTERN
from tickertide.sources.folders import Folder, open_store

# Folders have a null size.
_LISTING_ARROW_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})
_LISTING_DDL = "file_path string, size bigint"
_PARSE_STATS_DDL = "struct<records: bigint, first: bigint, ends_quoted: boolean>"
_RANGE_SCAN_DDL = f"struct<outside: {_PARSE_STATS_DDL}, inside: {_PARSE_STATS_DDL}, flaw: struct<begin: bigint, end: bigint>>"
_PARSE_STATS_ARROW_TYPE = pa.struct(
    {"records": pa.int64(), "first": pa.int64(), "ends_quoted": pa.bool_()}
)
_RANGE_SCAN_ARROW_TYPE = pa.struct(
    {
        "outside": _PARSE_STATS_ARROW_TYPE,
        "inside": _PARSE_STATS_ARROW_TYPE,
        "flaw": pa.struct({"begin": pa.int64(), "end": pa.int64()}),
    }
)

_RECORD_BYTES_PATTERN = re.compile(RECORD_PATTERN.replace(r"\z", r"\Z").encode())
_BOM_PATTERN = re.compile(b"(?:%s)*" % codecs.BOM_UTF8)
# Folder levels: archive root, site, data type and day.
_LISTING_LEVELS = 4
_UNREADABLE = -1
_BYTES_PER_TASK = 1 << 27
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 1 << 16


def _list_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and expand each folder into its non-hidden contents."""
    fs, base_path = open_store(root)
    file_types = {FileType.File} if recursive else {FileType.File, FileType.Directory}
    for batch in batches:
        yield batch.drop_null().cast(_LISTING_ARROW_SCHEMA)
        for folder in batch["file_path"].filter(batch["size"].is_null()).to_pylist():
            selector = FileSelector(
                f"{base_path}/{folder}".rstrip("/"),
                allow_not_found=bool(folder),
                recursive=recursive,
            )
            entries = fs.get_file_info(selector)
            sizes = {
                entry.path.removeprefix(f"{base_path}/"): entry.size
                for entry in entries
                if entry.type in file_types
            }
            paths = [path for path in sizes if not re.search("(^|/)[_.]", path)]
            yield pa.record_batch(
                [paths, [sizes[path] for path in paths]], schema=_LISTING_ARROW_SCHEMA
            )


def list_files(folder: Folder) -> DataFrame:
    """List the relative ``file_path`` and ``size`` of every file under a folder, without collecting to the driver.

    Spark's built-in listing would collect all paths on the driver and omit empty files.
    """
    spark, root = folder.spark, folder.qualified()
    entries = spark.sql("SELECT '' AS file_path, bigint(NULL) AS size")
    for level in range(1, _LISTING_LEVELS + 1):
        partitioned = (
            entries.repartition(spark.sparkContext.defaultParallelism, "file_path")
            if level > 1
            else entries
        )
        entries = partitioned.mapInArrow(
            partial(_list_folders, root, level == _LISTING_LEVELS), _LISTING_DDL
        )
    return entries


def list_files_in(folder: Folder, subfolders: DataFrame) -> DataFrame:
    """Like :func:`list_files`, but only for the subfolders in a single-column DataFrame. Missing ones are ignored."""
    entries = (
        subfolders.toDF("file_path")
        .dropna()
        .distinct()
        .withColumn("size", F.lit(None).cast("bigint"))
    )
    partitioned = entries.repartition(
        folder.spark.sparkContext.defaultParallelism, "file_path"
    )
    return partitioned.mapInArrow(
        partial(_list_folders, folder.qualified(), True), _LISTING_DDL
    )


def _read_lines_in_range(
    source: pa.NativeFile, start: int, length: int
) -> tuple[int, bytes]:
    """Read the complete lines that start within a byte range, returning the first line's offset and the bytes."""
    seek_offset = max(start - 1, 0)
    source.seek(seek_offset)
    block = source.read(start + length - 1 - seek_offset)
    skip_bytes = block.find(b"\n") + 1 if start else 0
    if start and not skip_bytes:
        return start, b""
    return (
        seek_offset + skip_bytes,
        block[skip_bytes:] + io.BufferedReader(source).readline(),
    )


def _reading(
    offset: int, lines: bytes, in_quotes: bool
) -> tuple[int, int | None, bool]:
    """Compute parse statistics for ``lines``, given whether they start inside quotes.

    Returns the number of records that start in them, the first one's offset, and whether they end inside quotes.
    """
    text = b'"' * in_quotes + lines
    bom_end = 0 if offset else _BOM_PATTERN.match(text).end()
    spans = [record.span() for record in _RECORD_BYTES_PATTERN.finditer(text, bom_end)]
    new_spans = spans[in_quotes:]
    # A record includes the final line break only if it has an unclosed quote.
    return (
        len(new_spans),
        offset + new_spans[0][0] - in_quotes if new_spans else None,
        bool(spans) and spans[-1][1] == len(text),
    )


def _scan_range(fs: FileSystem, path: str, start: int, length: int) -> dict:
    try:
        with fs.open_input_file(path) as source:
            offset, lines = _read_lines_in_range(source, start, length)
        lines.decode()
    except OSError:
        return {"flaw": (_UNREADABLE, _UNREADABLE)}
    except UnicodeDecodeError as error:
        return {"flaw": (offset + error.start, offset + error.end)}
    return {
        "outside": _reading(offset, lines, False),
        "inside": _reading(offset, lines, True),
    }


def _scan_ranges(
    files: DataFrame, root: str, piece_bytes: int, num_partitions: int
) -> DataFrame:
    @F.arrow_udf(_RANGE_SCAN_DDL)
    def scan_batch(paths: pa.Array, starts: pa.Array) -> pa.Array:
        fs, base_path = open_store(root)
        ranges = zip(paths.to_pylist(), starts.to_pylist())
        return pa.array(
            [
                _scan_range(fs, f"{base_path}/{path}", start, piece_bytes)
                for path, start in ranges
            ],
            _RANGE_SCAN_ARROW_TYPE,
        )

    starts = F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(piece_bytes))
    ranges = files.withColumn("start", F.explode(starts)).repartition(
        num_partitions, "file_path", "start"
    )
    return ranges.withColumn("survey", scan_batch("file_path", "start")).select(
        *ranges.columns, "survey.*"
    )


def _align_splits_to_records(range_scans: DataFrame) -> DataFrame:
    """Convert scanned ranges to splits from ``begin`` to ``end``. A bad file gets one split, covering its first error.

    Each range preserves the quote state, flips it, or resets it to a fixed value. The state at the start of a range
    is therefore the value of the latest reset, toggled once for each flip since then.
    """
    file_window = Window.partitionBy("file_path").orderBy("start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_outside, end_if_inside = (
        F.col(f"{state}.ends_quoted").cast("int") for state in ("outside", "inside")
    )
    last_reset = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside - F.col("flips")),
        ignorenulls=True,
    ).over(preceding)
    in_quotes = (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2 == 1
    is_file_start = F.col("start") == 0
    is_split_start = (
        F.col("flaw").isNull()
        & (F.col("reading.records") > 0)
        & (F.col("first_record") > 0)
    )
    return (
        range_scans.withColumn(
            "flips", F.count_if(end_if_outside > end_if_inside).over(preceding)
        )
        .withColumn(
            "reading", F.when(in_quotes, F.col("inside")).otherwise(F.col("outside"))
        )
        .withColumn(
            "first_record",
            F.coalesce(F.sum("reading.records").over(preceding), F.lit(0)),
        )
        .withColumn("flaw", F.min("flaw").over(Window.partitionBy("file_path")))
        .filter(is_file_start | is_split_start)
        .withColumn(
            "begin", F.coalesce("flaw.begin", F.when(is_file_start, 0), "reading.first")
        )
        .withColumn(
            "end", F.coalesce("flaw.end", F.lead("begin").over(file_window), "size")
        )
    )


def _read_splits(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = open_store(root)

    def read_split(file_path: str, size: int, begin: int, end: int) -> bytes | None:
        if begin == _UNREADABLE:
            return None
        try:
            with fs.open_input_file(f"{base_path}/{file_path}") as source:
                return source.read_at(end - begin, begin)
        except OSError:
            # Other tasks read the remaining splits, so fail rather than import a partial file.
            if end - begin < size:
                raise
            return None

    for batch in batches:
        for index, split in enumerate(batch.drop_columns("first_record").to_pylist()):
            metadata = batch.slice(index, 1).select(["file_path", "first_record"])
            yield metadata.append_column(
                "body", pa.array([read_split(**split)], pa.binary())
            )


def read_archive_folder(
    spark: SparkSession, path: str, piece_bytes: int = 1 << 22
) -> DataFrame:
    """Read all files under a folder in record-aligned splits of about ``piece_bytes``, with a relative ``file_path``.

    ``first_record`` is the number of a split's first record within its file. ``body`` is null for an unreadable file,
    and holds only the first invalid bytes of a large file that is not UTF-8. Splits are planned eagerly; their
    contents are read on each action and are never shuffled.
    """
    folder = Folder(spark, path)
    root = folder.qualified()
    files = materialize(list_files(folder))
    max_size, total_cost = files.agg(
        F.max("size"), F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_cost or 0) // _BYTES_PER_TASK
    )

    zero = F.lit(0).cast("bigint")
    is_small = F.col("size") <= piece_bytes
    splits = files.filter(is_small).withColumns(
        {"first_record": zero, "begin": zero, "end": F.col("size")}
    )
    if (max_size or 0) > piece_bytes:
        large_file_splits = _align_splits_to_records(
            _scan_ranges(files.filter(~is_small), root, piece_bytes, num_partitions)
        )
        splits = splits.union(materialize(large_file_splits.select(splits.columns)))
    partitioned = splits.repartition(num_partitions, "file_path", "begin")
    return partitioned.mapInArrow(
        partial(_read_splits, root),
        "file_path string, first_record bigint, body binary",
    )
