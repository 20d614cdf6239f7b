"""Partition a corpus into passages so that identical byte windows always share a shuffle key.

Every window has an anchor: the minimum hash of the shorter n-grams inside it (winnowing; Schleimer, Wilkerson and
Aiken, 2003). Identical windows have the same anchor, so a window whose anchor occurs in no other document cannot be
duplicated there and is safe to prune. The remaining windows are keyed by the first occurrence of their anchor.
Adjacent windows of a duplicated span therefore share a key and are shuffled together as one passage.

Anchors only select candidates for comparison. A hash collision adds a candidate passage, never a false match.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickertide.llm.buffers import (
    GOLDEN_RATIO_64,
    split_batches,
    byte_view,
    run_start_mask,
    runs,
    mix64,
    stable_argsort,
)
from tickertide.session import SHUFFLE_PARTITIONS, materialize

MIN_WINDOW, MAX_WINDOW = 12, 4096

# A run of consecutive windows in a document that share a key, with its destination bucket.
_RUN = np.dtype(
    [
        ("bucket", "<u4"),
        ("key", "<u4"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<u2"),
        ("crowded", "?"),
    ]
)
_PARCELS = "bucket int, parcel binary"
_PASSAGES = "doc_id bigint, start int, length int, key bigint, passage binary"

_HASHED_AT_ONCE = 1 << 15
_STRETCH = 2048
_FAN_OUT = 2048
_BUCKETS_PER_TASK = 8
# Runs per block above which an anchor is hot ("crowded"): across several documents, and within a single document.
_CROWD, _LONE_CROWD = 32, 1024


def bucket_count(total_bytes: int, bucket_bytes: int) -> int:
    """Return a bucket count that fits ``total_bytes``. It is prime, so ids with a regular stride spread evenly."""
    min_buckets = max(-(-total_bytes // bucket_bytes), 2)
    return next(
        n
        for n in count(min_buckets)
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )


def _group_by_bucket(rows: DataFrame, buckets: int) -> GroupedData:
    """Group rows by bucket. Buckets are equally sized, so round-robin assignment balances tasks better than hashing."""
    n_tasks = min(
        buckets,
        max(
            int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
            buckets // _BUCKETS_PER_TASK,
        ),
    )
    return rows.repartitionById(n_tasks, "bucket").groupBy("bucket")


def group_by_doc_bucket(rows: DataFrame, buckets: int) -> GroupedData:
    return _group_by_bucket(
        rows.withColumn("bucket", F.pmod("doc_id", F.lit(buckets)).cast("int")), buckets
    )


def texts_by_id(texts: pa.Table) -> dict[int, bytes]:
    """Map each id in a bucket to its text, in id order. For duplicate ids, keep the text that sorts last."""
    return dict(sorted(zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist())))


def _serialize_runs(records: np.ndarray, stride: int) -> pa.RecordBatch:
    """Serialize runs into one payload per ``stride`` buckets. A byte-transposed, compressed run takes about 7 bytes."""
    bucket = (records["bucket"] // stride).astype(np.int32)
    order = stable_argsort(bucket)
    record_bytes = records.view(np.uint8).reshape(-1, _RUN.itemsize).take(order, axis=0)
    starts, sizes = runs(run_start_mask(bucket[order]))
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(record_bytes[start : start + size].T.tobytes())
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {"bucket": bucket[order[starts]], "parcel": pa.array(payloads, pa.binary())}
    )


def _deserialize_runs(payloads: pa.Table | pa.RecordBatch) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [b"", *map(decompress, payloads["parcel"].to_pylist())]
    columns = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(_RUN.itemsize, -1)
            for buffer in buffers
        ]
    )
    return np.frombuffer(columns.T.tobytes(), _RUN)


def _initial_stride(buckets: int) -> int:
    return next(
        _FAN_OUT**level for level in count() if _FAN_OUT ** (level + 1) >= buckets
    )


def _shuffle_to_buckets(payloads: DataFrame, buckets: int) -> GroupedData:
    """Shuffle payloads serialized with the initial stride to their destination buckets, and group by bucket.

    Shuffling a block directly to millions of buckets would need one payload per run. Each block instead targets a
    bounded number of bucket ranges, which each further shuffle narrows. One shuffle handles up to 8 GB of text, and
    two handle up to 16 TB.
    """

    def reserialize(
        stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_runs(_deserialize_runs(block), stride)
            for block in split_batches(batches, "parcel", 1 << 22)
        )

    stride = _initial_stride(buckets)
    while stride := stride // _FAN_OUT:
        by_range = payloads.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        payloads = by_range.mapInArrow(partial(reserialize, stride), _PARCELS)
    return _group_by_bucket(payloads, buckets)


def window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor (minimum n-gram hash) of the window at each byte offset."""
    ngram_size = window * 2 // 3
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    span = 8
    while step := min(span, ngram_size - span):
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * span)) + hashes[step:]
        )
        span += step
    while step := min(span - ngram_size + 1, window - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def _find_anchor_runs(
    block: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's runs of consecutive windows that share an anchor, and the anchor of each run."""
    data, offsets = byte_view(block["text"])
    n_windows = max(len(data) - window + 1, 0)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[::_STRETCH] = is_start[offsets] = is_start[
        np.maximum(offsets - window + 1, 0)
    ] = True
    is_start = is_start[:n_windows]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_windows, _HASHED_AT_ONCE):
        chunk_anchors = window_anchors(
            data[chunk_start : chunk_start + _HASHED_AT_ONCE + window - 1], window
        )
        is_start[chunk_start : chunk_start + len(chunk_anchors)] |= run_start_mask(
            chunk_anchors
        )
        anchors.append(
            chunk_anchors[is_start[chunk_start : chunk_start + len(chunk_anchors)]]
        )

    starts, sizes = runs(is_start)
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    within_doc = starts + window <= offsets[row_idx + 1]
    records = np.zeros(np.count_nonzero(within_doc), _RUN)
    records["doc_id"] = block["doc_id"].to_numpy()[row_idx[within_doc]]
    records["start"], records["windows"] = (starts - offsets[row_idx])[
        within_doc
    ], sizes[within_doc]
    return records, mix64(np.concatenate(anchors)[within_doc])


def _route_to_anchor_buckets(
    window: int,
    buckets: int,
    stride: int,
    bucket_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each run to its anchor's bucket, salting hot anchors to avoid skew.

    An anchor that is hot within a block is known to be frequent without a global count. One of its runs goes to the
    anchor's own bucket to flag it there, and the rest are spread over the other buckets.
    """
    for block in split_batches(batches, "text", bucket_bytes):
        records, anchors = _find_anchor_runs(block, window)
        records["key"] = keys = anchors.astype(np.uint32)
        bucket = (anchors >> 32).astype(np.int64)
        order = stable_argsort(keys)
        starts, sizes = runs(run_start_mask(anchors[order]))
        is_single_doc = (
            records["doc_id"][order[starts]]
            == records["doc_id"][order[starts + sizes - 1]]
        )
        is_hot = np.repeat(sizes > np.where(is_single_doc, _LONE_CROWD, _CROWD), sizes)
        records["crowded"][order[is_hot]] = True
        bucket[order[is_hot]] += (np.arange(len(order)) - np.repeat(starts, sizes))[
            is_hot
        ]
        records["bucket"] = bucket % buckets
        yield _serialize_runs(records, stride)


def _route_to_doc_buckets(buckets: int, stride: int, payloads: pa.Table) -> pa.Table:
    """Route runs with a shared anchor to their document's bucket, keyed by its first occurrence (or itself, if hot)."""
    records = _deserialize_runs(payloads)
    order = stable_argsort(records["key"])
    keys = records["key"][order]
    doc_ids = records["doc_id"][order]
    starts, sizes = runs(run_start_mask(keys))
    first_doc = np.minimum.reduceat(doc_ids, starts)
    offsets = np.where(
        doc_ids == np.repeat(first_doc, sizes),
        records["start"][order],
        np.iinfo(np.int32).max,
    )
    first_segment = np.minimum.reduceat(offsets, starts) // _STRETCH
    occurrence_keys = mix64(mix64(first_doc) + first_segment.astype(np.uint64)).astype(
        np.uint32
    )
    is_hot = np.logical_or.reduceat(records["crowded"][order], starts)
    is_shared = is_hot | (np.maximum.reduceat(doc_ids, starts) > first_doc)

    records = records.take(order[np.repeat(is_shared, sizes)])
    records["key"] = np.repeat(
        np.where(is_hot, keys[starts], occurrence_keys)[is_shared], sizes[is_shared]
    )
    records["bucket"] = records["doc_id"] % buckets
    return pa.Table.from_batches([_serialize_runs(records, stride)])


def _extract_passages(window: int, texts: pa.Table, payloads: pa.Table) -> pa.Table:
    """Merge adjacent runs with the same key and extract their bytes, deduplicating passages within the bucket."""
    records = _deserialize_runs(payloads)
    records = records.take(np.lexsort((records["start"], records["doc_id"])))
    ends = records["start"] + records["windows"]
    is_start = run_start_mask(
        records["doc_id"], records["key"], records["start"] // _STRETCH
    )
    is_start[1:] |= records["start"][1:] != ends[:-1]
    first, sizes = runs(is_start)
    doc_ids = records["doc_id"][first]
    starts = records["start"][first]

    doc_texts = texts_by_id(texts)
    first_doc_by_passage = {}
    lengths, passages = [], []
    for doc_id, start, end in zip(
        doc_ids.tolist(),
        starts.tolist(),
        (ends[first + sizes - 1] + window - 1).tolist(),
    ):
        passage = doc_texts[doc_id][start:end]
        lengths.append(len(passage))
        passages.append(
            passage
            if first_doc_by_passage.setdefault(passage, doc_id) == doc_id
            else None
        )
    columns = {
        "doc_id": doc_ids,
        "start": starts,
        "length": pa.array(lengths, pa.int32()),
        "key": records["key"][first].astype(np.int64),
        "passage": pa.array(passages, pa.binary()),
    }
    return pa.table(columns).filter(np.array(lengths) >= window)


def find_candidate_passages(
    texts: DataFrame, window: int, buckets: int, bucket_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``key`` and ``passage`` for each candidate cross-document duplicate.

    ``texts`` has ``doc_id`` and binary ``text``, both non-null. If a window occurs in two documents, all of its
    occurrences lie inside passages with the same key. Passages are deduplicated before the shuffle: a null
    ``passage`` is represented by an identical one from a document with a smaller id.
    """
    # Sort so that a retried task forms the same blocks; otherwise attempts could disagree on which anchors are hot.
    ordered = texts.sortWithinPartitions("doc_id")
    stride = _initial_stride(buckets)
    anchored = ordered.mapInArrow(
        partial(_route_to_anchor_buckets, window, buckets, stride, bucket_bytes),
        _PARCELS,
    )
    keyed = _shuffle_to_buckets(anchored, buckets).applyInArrow(
        lambda rows: _route_to_doc_buckets(buckets, stride, rows), _PARCELS
    )
    cogrouped = group_by_doc_bucket(texts, buckets).cogroup(
        _shuffle_to_buckets(materialize(keyed), buckets)
    )
    return cogrouped.applyInArrow(
        lambda left, right: _extract_passages(window, left, right), _PASSAGES
    )
