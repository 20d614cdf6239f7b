"""Exact substring deduplication: merge suffix arrays to remove long byte spans that occur in an earlier document.

1. :mod:`~tickertide.llm.anchors` splits the corpus into keyed passages so that identical windows share a key.
2. Each task sorts the suffixes of its own passages, one small shard at a time, and shuffles only the shards'
   Burrows-Wheeler transforms (BWTs).
3. The shards of each group of keys are merged by interleave refinement (:mod:`~tickertide.llm.bwt`). In each interval
   of suffixes sharing a window-length prefix, all except those from the smallest ``doc_id`` are duplicates.
4. A hot key that is too large for one merge is salted into parts. Windows that occur first in their part but may have
   a duplicate in another are rekeyed by a hash of the whole window and processed recursively.
5. The duplicate spans are cogrouped with their documents and removed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.anchors import (
    MAX_WINDOW,
    MIN_WINDOW,
    bucket_count,
    group_by_doc_bucket,
    find_candidate_passages,
    texts_by_id,
)
from tickertide.llm.buffers import (
    binary_array,
    split_batches,
    byte_view,
    lengths_to_offsets,
    run_start_mask,
    runs,
)
from tickertide.llm.bwt import MAX_SYMBOLS, BwtShards, transform
from tickertide.llm.corpus import sanitize_text
from tickertide.session import materialize, scratch_scope, session_setting

_PLACE = ("doc_id", "start", "length", "split")
_SHARDS = "group bigint, transform binary, places array<struct<doc_id: bigint, start: int, length: int, split: boolean>>"
_FINDINGS = "doc_id bigint, start int, length int, origin int, model int, key bigint"
_SPAN = ["doc_id", "start", "length"]
_CUT_TEXTS = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, length: int>>, kept binary"

_DROP_USED_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_GROUPS_PER_MERGE = 16
_MERGED_PER_TASK = 1 << 22


def _with_merge_groups(
    passages: DataFrame, total_bytes: int, merge_bytes: int
) -> DataFrame:
    """Assign each passage a merge ``group``: many small keys, one hot key, or one salted part of a ``split`` key."""
    group_bytes = max(merge_bytes // _GROUPS_PER_MERGE, 1)
    n_groups = total_bytes // group_bytes + 1
    key_sizes = (
        passages.groupBy("key")
        .agg(F.sum("length").alias("size"))
        .filter(F.col("size") > group_bytes)
    )
    hot_keys = materialize(
        key_sizes.select("key", F.ceil(F.col("size") / merge_bytes).alias("parts"))
    )
    salted_group = F.xxhash64("key", F.pmod(F.xxhash64("doc_id", "start"), "parts"))
    return passages.join(hot_keys, "key", "left").withColumns(
        {
            "group": F.when(F.col("parts").isNull(), F.col("key") % n_groups).otherwise(
                salted_group
            ),
            "split": F.coalesce(F.col("parts") > 1, F.lit(False)),
        }
    )


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one shard per run of consecutive passages in the same group, holding their BWT and source locations."""
    for batch in split_batches(batches, "passage", MAX_SYMBOLS // 4):
        data, offsets = byte_view(batch["passage"])
        is_start = run_start_mask(batch["group"].to_numpy())
        boundaries = np.append(np.flatnonzero(is_start), len(is_start))
        bwts = binary_array(
            transform(data, offsets, np.cumsum(is_start)),
            offsets[boundaries] + boundaries,
        )
        locations = pa.ListArray.from_arrays(
            boundaries.astype(np.int32), batch.select(_PLACE).to_struct_array()
        )
        yield pa.record_batch(
            {
                "group": batch["group"].filter(is_start),
                "transform": bwts,
                "places": locations,
            }
        )


def _merge_shards(window: int, level: int, group: pa.Table) -> pa.Table:
    """Merge a group's shards and return its duplicate spans, plus the remaining windows of split keys.

    Each remaining window gets a new ``key``. Its ``origin`` is the start offset of its passage, and ``model`` is the
    offset of the canonical copy of that window in the same document.
    """
    locations = pc.list_flatten(group["places"]).combine_chunks()
    doc_ids, starts, lengths, is_split = (
        locations.field(name).to_numpy(zero_copy_only=False) for name in _PLACE
    )
    bwts, offsets = byte_view(group["transform"].combine_chunks())
    shards = BwtShards(bwts, np.diff(offsets), lengths)
    passage_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)

    positions, interval_starts, interval_sizes = shards.repeated_intervals(window)
    match_doc_ids = doc_ids[passage_ids[positions]]
    is_dup = np.zeros(len(bwts), bool)
    is_dup[positions] = match_doc_ids > np.repeat(
        np.minimum.reduceat(match_doc_ids, interval_starts), interval_sizes
    )

    def to_doc_offset(pos: np.ndarray) -> np.ndarray:
        return (pos + (starts - shards.passage_starts[:-1])[passage_ids[pos]]).astype(
            np.int32
        )

    def build_findings(
        pos: np.ndarray, n_windows: np.ndarray, canonical: np.ndarray, keys: pa.Array
    ) -> pa.Table:
        span = [
            doc_ids[passage_ids[pos]],
            to_doc_offset(pos),
            (n_windows + window - 1).astype(np.int32),
        ]
        return pa.table(
            dict(
                zip(_SPAN, span),
                origin=starts[passage_ids[pos]],
                model=to_doc_offset(canonical),
                key=keys,
            )
        )

    run_starts, n_windows = runs(run_start_mask(is_dup))
    run_starts, n_windows = (
        run_starts[is_dup[run_starts]],
        n_windows[is_dup[run_starts]],
    )
    spans = build_findings(
        run_starts, n_windows, run_starts, pa.nulls(len(run_starts), pa.int64())
    )
    if not is_split.any():
        return spans
    pending = np.flatnonzero(is_split[passage_ids] & ~is_dup)
    pending = pending[
        pending + window < shards.passage_starts[passage_ids[pending] + 1]
    ]
    canonical = np.arange(len(bwts))
    text = shards.text().tobytes()
    canonical[positions] = np.repeat(
        np.maximum.reduceat(positions * ~is_dup[positions], interval_starts),
        interval_sizes,
    )
    keys = pa.array(
        (
            xxhash.xxh3_64_intdigest(text[i : i + window], level) >> 1
            for i in pending.tolist()
        ),
        pa.int64(),
    )
    return pa.concat_tables(
        [
            spans,
            build_findings(pending, np.ones(len(pending)), canonical[pending], keys),
        ]
    )


def _cross_document_windows(windows: DataFrame, passages: DataFrame) -> DataFrame:
    """Return windows whose key occurs in multiple documents as passages, keeping only the canonical copy per part."""
    canonical = windows.filter(F.col("start") == F.col("model"))
    doc_id_ranges = canonical.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared = canonical.join(
        materialize(doc_id_ranges.filter(F.col("first") < F.col("last"))),
        "key",
        "left_semi",
    )
    sources = passages.select("doc_id", F.col("start").alias("origin"), "passage")
    content = F.substr("passage", F.col("start") - F.col("origin") + 1, "length").alias(
        "passage"
    )
    candidates = shared.join(sources, ["doc_id", "origin"]).select(
        *_SPAN, "key", content
    )
    return candidates.filter(F.length("passage") == F.col("length")).distinct()


def _repeats(
    passages: DataFrame, window: int, merge_bytes: int, level: int = 0
) -> DataFrame:
    """Return the spans of windows that also occur under the same key in an earlier document.

    Each recursion level reduces a window's copies to one per part, so the next level has far fewer to process.
    """
    total_bytes = passages.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        passages.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _MERGED_PER_TASK,
    )
    grouped = _with_merge_groups(passages, total_bytes, merge_bytes).select(
        "group", "passage", *_PLACE
    )
    shards = (
        grouped.sortWithinPartitions("group")
        .mapInArrow(_build_shards, _SHARDS)
        .repartition(n_partitions, "group")
    )
    shard_groups = shards.groupBy("group")
    merged = materialize(
        shard_groups.applyInArrow(
            lambda group: _merge_shards(window, level, group), _FINDINGS
        )
    )

    spans = merged.filter(F.col("key").isNull()).select(_SPAN)
    windows = merged.filter(F.col("key").isNotNull())
    if windows.isEmpty():
        return spans
    matches = _repeats(
        materialize(_cross_document_windows(windows, grouped.filter("split"))),
        window,
        merge_bytes,
        level + 1,
    )
    duplicates = windows.join(
        matches.withColumnRenamed("start", "model"), ["doc_id", "model"], "left_semi"
    )
    return spans.union(duplicates.select(_SPAN))


def _find_repeated_spans(
    texts: DataFrame, window: int, buckets: int, bucket_bytes: int, merge_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans (``doc_id``, ``start``, ``length``) that exactly cover the repeated windows."""
    with session_setting(
        texts.sparkSession, _DROP_USED_SHUFFLES, "true"
    ), scratch_scope() as keep_spans:
        with scratch_scope() as keep_passages:
            passages = keep_passages(
                find_candidate_passages(texts, window, buckets, bucket_bytes)
            )
        is_known_duplicate = F.col("passage").isNull()
        spans = _repeats(
            passages.filter(~is_known_duplicate),
            window,
            max(merge_bytes, _GROUPS_PER_MERGE * window),
        )
        return keep_spans(
            passages.filter(is_known_duplicate).select(_SPAN).union(spans)
        )


def _remove_spans(texts: pa.Table, spans: pa.Table) -> pa.Table:
    id_to_text = texts_by_id(texts)
    doc_ids = np.array(list(id_to_text), np.int64)
    data, offsets = byte_view(pa.array(id_to_text.values(), pa.large_binary()))

    row = np.searchsorted(doc_ids, spans["doc_id"].to_numpy())
    starts = offsets[row] + spans["start"].to_numpy()
    order = np.argsort(starts)
    row, starts, max_end = (
        row[order],
        starts[order],
        np.maximum.accumulate((starts + spans["length"].to_numpy())[order]),
    )
    is_start = run_start_mask(row)
    is_start[1:] |= starts[1:] > max_end[:-1]
    run_starts, run_lengths = runs(is_start)
    row = row[run_starts]
    starts = starts[run_starts]
    ends = max_end[run_starts + run_lengths - 1]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    kept_sizes = np.diff(offsets) - np.bincount(
        row, ends - starts, len(doc_ids)
    ).astype(np.int64)
    removed = pa.StructArray.from_arrays(
        [(starts - offsets[row]).astype(np.int32), (ends - starts).astype(np.int32)],
        ["start", "length"],
    )
    columns = {
        "doc_id": doc_ids,
        "n_bytes": np.diff(offsets),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(row, np.arange(len(offsets))).astype(np.int32), removed
        ),
        "kept": binary_array(data[keep_mask], lengths_to_offsets(kept_sizes)),
    }
    return pa.table(columns)


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    bucket_bytes: int = 1 << 22,
    merge_bytes: int = 1 << 21,
) -> DataFrame:
    """Remove byte spans that also occur in an earlier document.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (start, length) and the ``kept`` bytes per document.

    A byte of the UTF-8 text is removed if it lies in a ``window``-byte substring that also occurs in a document with a
    smaller id. Matches are computed on the original input and never cross document boundaries. Repeats within a single
    document are retained. A removal can split a multi-byte character, so ``kept`` is binary. Null text is treated as
    empty. Rows with a null id cannot be ordered and are dropped. Rows that share an id are deduplicated to the
    lexicographically greatest text. Texts are never truncated. Empty input returns no rows, and extra columns are
    ignored.

    The two size parameters bound task memory and never affect the result. ``bucket_bytes`` of text are processed at a
    time, and a hot key with more than ``merge_bytes`` of passages, such as boilerplate on a third of all pages, is
    merged in parts.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between {MIN_WINDOW} and {MAX_WINDOW} bytes")
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    texts = valid_docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().cast("binary").alias("text")
    )
    buckets = bucket_count(
        texts.agg(F.sum(F.length("text") + window)).first()[0] or 0, bucket_bytes
    )
    spans = _find_repeated_spans(texts, window, buckets, bucket_bytes, merge_bytes)
    cogrouped = group_by_doc_bucket(texts, buckets).cogroup(
        group_by_doc_bucket(spans, buckets)
    )
    return cogrouped.applyInArrow(_remove_spans, _CUT_TEXTS)
