"""Read and write named pipe-delimited files for consumers that expect one sorted file per day or stock.

The format is UTF-8 with a BOM, a single header row, LF line endings, and double quotes escaped by doubling.
"""

import shutil
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.text import concat_text
from tickertide.sources.folders import Folder, open_store

_SEPARATOR = "|"
_READER_OPTIONS = {
    "sep": _SEPARATOR,
    "lineSep": "\n",
    "header": True,
    "multiLine": True,
    "escape": '"',
    # The default value drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
}


def _format_field(name: str) -> Column:
    text = F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))
    quoted = concat_text('"', F.replace(text, F.lit('"'), F.lit('""')), '"')
    return F.when(text.rlike(r'[|"\r\n]'), quoted).otherwise(text)


def _group_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``file_path``, returning each group as an iterator of batch slices."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
            yield from (
                batch.slice(start, end - start)
                for start, end in pairwise([0, *run_ends])
            )

    return groupby(iter_slices(), key=lambda chunk: chunk["file_path"][0].as_py())


def _write_parts(
    staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write this task's rows for each output file to a uniquely named part file, so task retries are safe."""
    store, staging = open_store(staging)
    for file_path, chunks in _group_batches_by_file(batches):
        if ".." in file_path.split("/"):
            raise ValueError(f"{file_path!r} would leave the output folder")
        part_path = f"{staging}/{uuid.uuid4().hex}"
        with store.open_output_stream(part_path) as sink:
            for chunk in chunks:
                partition_id = chunk["stretch"][0].as_py()
                sink.write(
                    "".join(chunk["line"].to_numpy(zero_copy_only=False)).encode()
                )
        yield pa.record_batch(
            {"file_path": [file_path], "stretch": [partition_id], "part": [part_path]}
        )


def _concat_parts(
    staging: str, root: str, header: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file's header and parts in a temporary file, then move it to the target path."""
    (store, staging), (_, root) = open_store(staging), open_store(root)
    for batch in batches:
        for file in batch.to_pylist():
            temp_path = f"{staging}/{uuid.uuid4().hex}"
            target_path = f"{root}/{file['file_path']}"
            with store.open_output_stream(temp_path) as sink:
                sink.write(header.encode("utf-8-sig"))
                for part_path in file["parts"]:
                    with store.open_input_stream(part_path) as source:
                        shutil.copyfileobj(source, sink)
            store.create_dir(target_path.rpartition("/")[0])
            store.move(temp_path, target_path)
        yield batch.select(["file_path"])


def write_pipe_files(
    df: DataFrame,
    folder: Folder,
    file_path: Column,
    header: Sequence[str],
    order_by: Sequence[Column | str],
) -> int:
    """Write the ``header`` columns of each row to the file given by ``file_path`` and return the file count.

    Existing files with the same name are overwritten; others are kept. Rows are range-partitioned and sorted, so a
    large file is written in parallel and only the final concatenation of its parts runs in a single task.
    """
    line = concat_text(F.concat_ws(_SEPARATOR, *map(_format_field, header)), "\n")
    lines = (
        df.select(
            file_path.alias("file_path"), F.struct(*order_by).alias("position"), *header
        )
        .repartitionByRange("file_path", "position")
        .sortWithinPartitions("file_path", "position")
        .select(
            "file_path", line.alias("line"), F.spark_partition_id().alias("stretch")
        )
    )
    staging = folder.make_own(f"_parts-{uuid.uuid4().hex}")
    write_parts = partial(_write_parts, staging.qualified())
    concat_parts = partial(
        _concat_parts,
        staging.qualified(),
        folder.qualified(),
        _SEPARATOR.join(header) + "\n",
    )
    try:
        return (
            lines.mapInArrow(
                write_parts, "file_path string, stretch bigint, part string"
            )
            # The part list is tiny, so without an explicit partition count Spark would do all copying in one task.
            .repartition(folder.spark.sparkContext.defaultParallelism, "file_path")
            .groupBy("file_path")
            .agg(
                F.sort_array(F.collect_list(F.struct("stretch", "part")))["part"].alias(
                    "parts"
                )
            )
            .mapInArrow(concat_parts, "file_path string")
            .count()
        )
    finally:
        staging.remove()


def _number_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in _group_batches_by_file(batches):
        offset = 0
        for chunk in chunks:
            yield chunk.append_column(
                "pos", pa.array(range(offset + 1, offset + 1 + len(chunk)), pa.int64())
            )
            offset += len(chunk)


def read_pipe_files(folder: Folder, schema: str, depth: int = 1) -> DataFrame:
    """Read well-formed files, adding ``file_path`` (last ``depth`` components) and a 1-based record number ``pos``.

    Spark never splits multiline CSV files, so records can be numbered in read order.
    """
    records = (
        folder.spark.read.schema(schema)
        .options(recursiveFileLookup=True, **_READER_OPTIONS)
        .csv(folder.path)
    )
    url_path = F.substring_index(
        records.metadataColumn("_metadata")["file_path"], "/", -depth
    )
    with_path = records.select(
        F.url_decode(F.replace(url_path, F.lit("+"), F.lit("%2B"))).alias("file_path"),
        "*",
    )
    numbered = with_path.mapInArrow(
        _number_records, f"file_path string, {schema}, pos bigint"
    )
    return numbered.select("file_path", "pos", *records.columns)
