"""Incremental secret scanning across all file versions, without rescanning identical content.

Each text is content-addressed by its SHA-256 hash, its *blob*. A cache records which rule versions have run on which
blobs, along with their findings. It stores only offsets, never the secrets. Each run scans only the uncached
(blob, rule version) pairs, so a new revision scans only its changed files, and editing a rule reruns only that rule.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.buffers import split_batches
from tickertide.llm.corpus import sanitize_text
from tickertide.llm.secret_rules import DEFAULT_RULES, SecretRule
from tickertide.session import materialize, materialized
from tickertide.sources.folders import Folder
from tickertide.sources.inputs import create_empty_df

_ENTRIES = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
_FINDING = pa.struct({"rule": pa.string(), "start": pa.int32(), "end": pa.int32()})

_BLOCK_BYTES = 1 << 22
# Maximum number of 64-bit words in the blob prefilter's bitset (32 MB).
_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class BlobScanCache:
    """An append-only scan cache. Each entry holds a ``blob``, the ``rules`` run on it, and their ``findings``.

    A scan and its results are stored in the same entry, so an interrupted run never leaves a partial record. Duplicate
    entries written by separate runs are counted once.
    """

    folder: Folder

    def is_new(self) -> bool:
        return not self.folder.child("entries").exists()

    def entries(self, blobs: DataFrame | None = None) -> DataFrame:
        """Read entries, optionally prefiltered to ``blobs`` without a shuffle. The filter allows false positives."""
        if self.is_new():
            return create_empty_df(self.folder.spark, _ENTRIES)
        stored = self.folder.spark.read.schema(_ENTRIES).parquet(
            self.folder.child("entries").path
        )
        return stored if blobs is None else _prefilter_blobs(stored, blobs)

    def add(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(self.folder.child("entries").path)

    def unseen(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each distinct ``blob`` that still needs scanning, with its pending rule versions in ``rules``."""
        seen = (
            self.entries(blobs)
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending = F.array_except(
            _rule_versions(rules), F.coalesce("seen", F.array())
        ).alias("rules")
        return (
            blobs.select("blob")
            .distinct()
            .join(seen, "blob", "left")
            .select("blob", pending)
            .filter(F.size("rules") > 0)
        )

    def secrets(
        self, rules: Sequence[SecretRule], blobs: DataFrame | None = None
    ) -> DataFrame:
        """Return each ``blob`` with findings for these rules, and its ``secrets`` sorted by start, then rule order.

        If ``blobs`` is given, other blobs are filtered out, apart from a few false positives.
        """
        kinds = F.lit([rule.kind for rule in rules])

        def to_sortable_span(finding: Column) -> Column:
            rule_position = F.array_position(
                _rule_versions(rules), finding["rule"]
            ).cast("int")
            return F.struct(
                finding["start"].alias("start"),
                rule_position.alias("place"),
                finding["end"].alias("end"),
            )

        def to_secret(span: Column) -> Column:
            kind = F.element_at(kinds, span["place"])
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        current_spans = F.filter(
            F.transform("findings", to_sortable_span), lambda span: span["place"] > 0
        )
        matches = (
            self.entries(blobs)
            .select("blob", current_spans.alias("spans"))
            .filter(F.size("spans") > 0)
        )
        merged_spans = F.sort_array(F.array_distinct(F.flatten(F.collect_set("spans"))))
        return matches.groupBy("blob").agg(
            F.transform(merged_spans, to_secret).alias("secrets")
        )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _prefilter_blobs(df: DataFrame, blobs: DataFrame) -> DataFrame:
    """Filter ``df`` to the given ``blobs`` with a broadcast bitset of bounded size. False positives are possible."""
    word_index = F.pmod(F.shiftright(F.xxhash64("blob"), 6), F.lit(_FILTER_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(blob) & 63))")
    bitset = blobs.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitset), is_set, "left_semi")


def _scan(
    rules: Sequence[SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run each text's pending rules. Prefilter with RE2 so that spans are extracted only from the few that match."""
    for batch in split_batches(batches, "text", _BLOCK_BYTES):
        texts, pending = batch["text"], batch["rules"]
        parent_indices = pa.array(
            np.repeat(np.arange(len(pending)), pending.value_lengths())
        )
        findings = [[] for _ in range(len(pending))]
        for rule in rules:
            rows = parent_indices.filter(
                pc.equal(pending.flatten(), version := rule.version)
            )
            for row in rows.filter(
                pc.match_substring_regex(texts.take(rows), rule.pattern)
            ).to_pylist():
                findings[row] += [
                    (version, *span) for span in rule.spans(texts[row].as_py())
                ]
        yield pa.record_batch(
            {
                "blob": batch["blob"],
                "rules": pending,
                "findings": pa.array(findings, pa.list_(_FINDING)),
            }
        )


def scan_secrets(
    file_versions: DataFrame,
    cache: BlobScanCache,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the scan cache and return each row's ``keys``, hex-encoded ``blob`` and ``secrets`` (kind, start, end).

    ``file_versions`` has a ``text`` for each version of each file, identified by the ``keys`` columns, such as path and
    revision. Offsets are zero-based code points, ends are exclusive, and spans of different kinds may overlap.

    Null text is treated as empty. Duplicate rows and rows with null keys are processed normally. Texts are never
    truncated. Empty input returns no rows, and extra columns are ignored.

    Cached texts are hashed but not shuffled. New texts are deduplicated map-side and scanned once. The cache is
    prefiltered to roughly the input's own entries before shuffling, so a small revision stays cheap as history grows.
    """
    if not rules or len({rule.version for rule in rules}) < len(rules):
        raise ValueError("there must be at least one rule, and none twice")
    blob = F.unhex(F.sha2(sanitize_text(), 256)).alias("blob")
    paths = materialize(file_versions.select(F.struct(*keys).alias("path"), blob))
    is_first_run = cache.is_new()
    with materialized(cache.unseen(paths, rules)) as cache_misses:
        contents = file_versions.select(blob, sanitize_text().alias("text"))
        candidates = (
            contents if is_first_run else _prefilter_blobs(contents, cache_misses)
        )
        pending = candidates.dropDuplicates(["blob"]).join(cache_misses, "blob")
        cache.add(pending.mapInArrow(partial(_scan, tuple(rules)), _ENTRIES))
    results = paths.join(
        materialize(cache.secrets(rules, None if is_first_run else paths)),
        "blob",
        "left",
    )
    secrets = F.coalesce("secrets", F.array()).alias("secrets")
    return results.select("path.*", F.lower(F.hex("blob")).alias("blob"), secrets)
