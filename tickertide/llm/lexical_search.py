"""Exact BM25 ranking of a corpus for a set of queries, using an inverted index with block skipping.

1. Build a sharded inverted index in one pass. Sharding bounds posting list size, even for a term in every document.
2. Join the posting lists with the query terms and aggregate corpus-wide statistics.
3. Cluster each list into blocks and store it with the block summaries (:mod:`~tickertide.llm.posting_blocks`).
4. Search each shard, skipping blocks ruled out by their score upper bounds, and merge the results.

Only the first step reads document text. Its output is query-independent, so it can be persisted and reused.
All scores are integers, so they do not depend on summation order.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from tickertide.llm.buffers import (
    binary_array,
    split_batches,
    byte_view,
    lengths_to_offsets,
)
from tickertide.llm.corpus import sanitize_text
from tickertide.llm.posting_blocks import (
    Blocks,
    Postings,
    top_k_documents,
    cluster_list,
    coordinates_by_term,
)
from tickertide.operators.ordering import top_n_per_key
from tickertide.session import materialize, scratch_scope

_INVERTED = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.binary(),
        "docs": pa.list_(pa.int16()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_INVERTED_COLUMNS = "shard bigint, term binary, docs array<smallint>, counts array<int>, doc_ids array<bigint>"
_ASKED = ("shard", "batch", "term", "weight", "askers")
_BLOCKED_COLUMNS = (
    "shard bigint, batch bigint, term binary, weight bigint, askers array<bigint>, number bigint, "
    "docs array<int>, impacts array<int>, sizes array<int>, coordinates array<int>, summaries array<int>"
)

SHARD_BYTES = 1 << 24
_MAX_SHARD_DOCUMENTS = 8192
# A shard id is the input split id followed by this many bits for the shard's index within the split.
_SHARD_BITS = 32
# Merge fan-in: the number of per-shard result sets merged in one group for each query.
_MERGED_AT_ONCE = 4096
# Byte normalisation table: lowercases A-Z and maps non-alphanumeric ASCII to 0.
_TERM_BYTES = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with the saturation k1 in tenths and the length normalisation b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    @staticmethod
    def weight(doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency in thousandths."""
        return F.floor(1000 * F.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, lengths: Iterable[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return, for each document, the term frequency (in thousandths) that gives half the maximum impact."""
        norms = [
            100 - self.b_percent + self.b_percent * length * n_docs // n_terms
            for length in lengths
        ]
        return self.k1_tenths * np.array(norms, np.int64)

    @staticmethod
    def impacts(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies in millionths."""
        return (
            np.int64(10**9) * counts // (np.int64(1000) * counts + damping)
        ).astype(np.int32)


@dataclass(frozen=True)
class BlockIndex:
    """A search index of two materialized tables, keyed by document ``shard`` and query ``batch``.

    ``lists`` has one row per term: its ``weight``, the ids of queries containing it (``askers``), its ``docs`` and
    ``impacts`` in block order, and the block ``sizes`` and ``summaries``. ``shards`` holds the ``doc_ids``.
    ``n_splits`` is the number of input splits the shards were built from.
    """

    lists: DataFrame
    shards: DataFrame
    n_shards: int
    n_splits: int
    n_batches: int


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning all UTF-8 terms in order and the number of terms in each text."""
    data, offsets = byte_view(texts)
    normalized = _TERM_BYTES.astype(np.uint8)[data]
    in_term = normalized > 0
    after_boundary = np.append(True, ~in_term)
    after_boundary[offsets] = True
    is_term_start = in_term & after_boundary[:-1]
    terms = binary_array(
        normalized[in_term], np.flatnonzero(np.append(is_term_start[in_term], True))
    )
    return terms, np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))


def _to_list_array(values: np.ndarray | pa.Array, sizes: Iterable[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.fromiter(sizes, np.int64)).astype(np.int32), values
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list offsets, ending with the total length, and the flattened values."""
    combined = lists.combine_chunks()
    return (
        lengths_to_offsets(combined.value_lengths().to_numpy()),
        combined.flatten().to_numpy(),
    )


def _query_terms(queries: DataFrame) -> DataFrame:
    @F.arrow_udf("array<binary>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return _to_list_array(*_split_terms(texts))

    terms = queries.select(
        F.col("item_id").cast("bigint"),
        F.explode_outer(tokenize(sanitize_text())).alias("term"),
    )
    return terms.dropna().distinct()


def _invert_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each shard, yield one row per term and a null-term row with document ids and lengths (in ``counts``)."""
    bounded_batches = (
        batch.slice(start, _MAX_SHARD_DOCUMENTS)
        for batch in batches
        for start in range(0, batch.num_rows, _MAX_SHARD_DOCUMENTS)
    )
    for shard_idx, shard_docs in enumerate(
        split_batches(bounded_batches, "text", shard_bytes)
    ):
        shard_id = shard_docs["split"][0].as_py() << _SHARD_BITS | shard_idx
        terms, lengths = _split_terms(shard_docs["text"])
        metadata_row = {
            "shard": shard_id,
            "counts": lengths.tolist(),
            "doc_ids": shard_docs["doc_id"].to_pylist(),
        }
        yield pa.RecordBatch.from_pylist([metadata_row], _INVERTED)

        terms = terms.dictionary_encode()
        term_doc_keys = terms.indices.to_numpy().astype(np.int64) << 16 | np.repeat(
            np.arange(len(lengths)), lengths
        )
        term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
        sizes = np.bincount(term_doc_keys >> 16)
        lists = [
            _to_list_array(term_doc_keys.astype(np.int16), sizes),
            _to_list_array(counts.astype(np.int32), sizes),
        ]
        null_doc_ids = pa.nulls(len(sizes), pa.list_(pa.int64()))
        yield pa.record_batch(
            [np.full(len(sizes), shard_id), terms.dictionary, *lists, null_doc_ids],
            schema=_INVERTED,
        )


def _term_rows_by_query(lists: pa.Table) -> dict[int, np.ndarray]:
    """Map each query id to the row indices of its terms."""
    rows_by_query = defaultdict(list)
    for row_idx, query_ids in enumerate(lists["askers"].to_pylist()):
        for item_id in query_ids:
            rows_by_query[item_id].append(row_idx)
    return {item_id: np.array(rows) for item_id, rows in rows_by_query.items()}


def _build_posting_blocks(
    lists: pa.Table, damping: np.ndarray, block_size: int
) -> pa.Table:
    lists = lists.sort_by([("size", "ascending"), ("term", "ascending")])
    (offsets, docs), (_, counts), weights = (
        _flatten_lists(lists["docs"]),
        _flatten_lists(lists["counts"]),
        lists["weight"].to_numpy(),
    )
    impacts = Bm25.impacts(counts, damping[docs])
    postings = Postings(offsets, docs, impacts)
    coordinates = coordinates_by_term(_term_rows_by_query(lists).values())

    columns = {name: [] for name in ("docs", "impacts", *Blocks._fields)}
    for term in range(len(lists)):
        order, blocks = cluster_list(
            postings, term, coordinates[term], weights, block_size
        )
        for parts, part in zip(
            columns.values(),
            (docs[offsets[term] + order], impacts[offsets[term] + order], *blocks),
        ):
            parts.append(part.astype(np.int32).ravel())
    block_arrays = {
        name: pa.array(parts, pa.list_(pa.int32())) for name, parts in columns.items()
    }
    return pa.table(
        {name: lists[name] for name in _ASKED}
        | {"number": np.arange(len(lists))}
        | block_arrays
    )


def _search_shard(lists: pa.Table, doc_ids: np.ndarray, k: int) -> pa.Table:
    lists = lists.sort_by("number")
    postings = Postings(
        *_flatten_lists(lists["docs"]), _flatten_lists(lists["impacts"])[1]
    )
    weights = lists["weight"].to_numpy()
    fields = (
        np.split(values, offsets[1:])[:-1]
        for offsets, values in map(_flatten_lists, lists.select(Blocks._fields).columns)
    )
    blocks = [
        Blocks(sizes, coords, summaries.reshape(len(sizes), -1))
        for sizes, coords, summaries in zip(*fields)
    ]

    hits = [np.empty((3, 0), np.int64)]
    for item_id, terms in _term_rows_by_query(lists).items():
        docs, scores = top_k_documents(postings, blocks, terms, weights, k)
        hits.append([np.full(len(docs), item_id), doc_ids[docs], scores])
    return pa.table(list(np.hstack(hits)), ["item_id", "doc_id", "score"])


def _cogroup_by_shard(
    lists: DataFrame, shards: DataFrame, n_splits: int, n_batches: int
) -> PandasCogroupedOps:
    """Cogroup posting lists with shard metadata, using one partition per input split and query batch.

    Tasks stay as balanced as in the input scan, and grow in number rather than in size.
    """
    partition_id = (
        F.shiftright("shard", _SHARD_BITS) * n_batches + F.col("batch")
    ).cast("int")

    def repartition_and_group(df: DataFrame) -> GroupedData:
        keyed = df.withColumn("task", partition_id)
        return keyed.repartitionById(n_splits * n_batches, "task").groupBy(
            "task", "shard", "batch"
        )

    return repartition_and_group(lists).cogroup(repartition_and_group(shards))


def invert_corpus(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build posting lists for all documents with a non-null id, in shards of about ``shard_bytes`` of text.

    No shuffle is required. The result can be written to Parquet and reused by :func:`build_index` with any queries
    and scoring. Shard ids are only unique within one call, so the outputs of separate calls must not be combined.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    texts = valid_docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    # Sort by id so that shard-local indices break ties in id order and a retried task produces the same shards.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "split", F.spark_partition_id()
    )
    return sorted_texts.mapInArrow(
        partial(_invert_shards, shard_bytes), _INVERTED_COLUMNS
    )


def build_index(
    postings: DataFrame,
    queries: DataFrame,
    scoring: Bm25 = Bm25(),
    block_size: int = 16,
    batch_terms: int = 1 << 15,
) -> BlockIndex:
    """Build a block index for ``queries`` (item_id, text) in one scan of the ``postings`` from :func:`invert_corpus`.

    Summaries over the full vocabulary would be quadratic in document length, so the index holds only the posting
    lists and coordinates these queries need. ``block_size`` is the average number of documents per block, and each
    task holds one shard's lists for a query batch of about ``batch_terms`` terms. Neither setting affects the results.
    """
    with scratch_scope() as keep:
        query_terms = materialize(_query_terms(queries))
        n_batches = query_terms.count() // batch_terms + 1
        batched = query_terms.groupBy(
            "term", F.pmod(F.xxhash64("item_id"), F.lit(n_batches)).alias("batch")
        )
        query_vocab = materialize(
            query_terms.select("term", F.lit(True).alias("wanted")).distinct()
        )

        inverted = postings.join(query_vocab, "term", "left")
        inverted = materialize(inverted.where(F.col("wanted") | F.col("term").isNull()))
        lists = inverted.where("wanted").select(
            "shard", "term", "docs", "counts", F.size("docs").alias("size")
        )
        shards = inverted.where(F.col("term").isNull()).select(
            "shard", "doc_ids", F.col("counts").alias("lengths")
        )

        doc_lengths = shards.select(
            "shard", F.posexplode("lengths").alias("number", "length")
        )
        n_shards, n_docs, n_terms, max_shard_id = doc_lengths.agg(
            F.count_if(F.col("number") == 0),
            F.count_if(F.col("length") > 0),
            F.sum("length"),
            F.max("shard"),
        ).first()
        n_splits = ((max_shard_id or 0) >> _SHARD_BITS) + 1
        weights = lists.groupBy("term").agg(
            scoring.weight(F.sum("size"), n_docs).alias("weight")
        )
        terms = materialize(
            batched.agg(F.collect_list("item_id").alias("askers")).join(weights, "term")
        )
        shards = keep(
            shards.withColumn(
                "batch",
                F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_batches - 1))),
            )
        )

        def build_shard_blocks(shard_lists: pa.Table, shard: pa.Table) -> pa.Table:
            damping = scoring.damping(shard["lengths"][0].as_py(), n_docs, n_terms or 1)
            return _build_posting_blocks(shard_lists, damping, block_size)

        by_shard = _cogroup_by_shard(
            lists.join(terms, "term"), shards, n_splits, n_batches
        )
        posting_blocks = keep(
            by_shard.applyInArrow(build_shard_blocks, _BLOCKED_COLUMNS)
        )
        return BlockIndex(
            posting_blocks, shards.drop("lengths"), n_shards, n_splits, n_batches
        )


def search_index(index: BlockIndex, k: int) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for the top ``k`` documents of each indexed query."""
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_group(lists: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(lists, _flatten_lists(shard["doc_ids"])[1], k)

    by_shard = _cogroup_by_shard(
        index.lists, index.shards, index.n_splits, index.n_batches
    )
    hits = by_shard.applyInArrow(
        search_group, "item_id bigint, doc_id bigint, score bigint"
    )
    order = [F.desc("score"), "doc_id"]
    n_groups = index.n_shards
    while (n_groups := n_groups // _MERGED_AT_ONCE) > 1:
        salted_hits = hits.withColumn(
            "group", F.pmod(F.xxhash64("doc_id"), F.lit(n_groups))
        )
        hits = top_n_per_key(salted_hits, ["item_id", "group"], order, k).select(
            hits.columns
        )
    return top_n_per_key(hits, ["item_id"], order, k).select(
        "item_id", F.col("place").alias("rank"), "doc_id", "score"
    )


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    shard_bytes: int = SHARD_BYTES,
    **index_options,
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive score, ranked from 1 with ties broken by ``doc_id``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Query terms are
    deduplicated. Null and empty texts have no terms: such documents are not counted, and such queries return no rows.
    Documents and queries are never truncated. Rows with a null id are dropped, duplicate rows in ``docs`` count as
    separate documents, and rows sharing an ``item_id`` form one query. Empty input returns no rows, and other
    columns are ignored. ``index_options`` are passed to :func:`build_index`.
    """
    return search_index(
        build_index(invert_corpus(docs, shard_bytes), queries, **index_options), k
    )
