"""Tests for posting blocks and their score bounds, and for search results against exhaustive scoring."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import get_physical_plan, generate_text
from tests.support import assert_same_rows, records, values
from tickertide.llm import lexical_search, posting_blocks
from tickertide.llm.lexical_search import (
    build_index,
    invert_corpus,
    rank_documents,
    search_index,
)
from tickertide.llm.posting_blocks import Postings

QUERIES_SCHEMA = "item_id bigint, text string"


def blocked(impacts, queries, weights, block_size):
    """Build posting lists and their blocks from a term-by-document impact matrix."""
    terms, docs = np.nonzero(impacts)
    offsets = np.searchsorted(terms, np.arange(len(impacts) + 1))
    postings = Postings(offsets, docs, impacts[terms, docs])
    coordinates = posting_blocks.coordinates_by_term(queries)
    clusterings = [
        posting_blocks.cluster_list(postings, n, coordinates[n], weights, block_size)
        for n in range(len(impacts))
    ]
    docs = np.concatenate(
        [postings.docs_of(term)[order] for term, (order, _) in enumerate(clusterings)]
    )
    return Postings(offsets, docs, impacts[terms, docs]), [
        blocks for _, blocks in clusterings
    ]


@pytest.fixture
def impacts():
    """Return impacts for 40 terms (rare to common) in 2,000 documents, with few distinct values to force score ties."""
    rng = np.random.default_rng(1)
    return rng.integers(1, 4, (40, 2000)) * (
        rng.random((40, 2000)) < np.geomspace(0.01, 0.9, 40)[:, None]
    )


def test_blocks_group_similar_documents_and_store_max_impacts():
    impacts = np.array([[5] * 6, [9, 0] * 3, [0, 7, 0, 8, 0, 6]])
    postings, (first_term_blocks, *_) = blocked(
        impacts, [np.arange(3)], np.ones(3, np.int64), block_size=3
    )
    assert postings.docs_of(0).tolist() == [0, 2, 4, 1, 3, 5]
    assert (first_term_blocks.sizes.tolist(), first_term_blocks.summaries.tolist()) == (
        [3, 3],
        [[5, 9, 0], [5, 0, 8]],
    )


@pytest.mark.parametrize(
    "reach, block_size, k", [(64, 8, 10), (2, 8, 1), (1, 1, 50), (64, 5000, 3000)]
)
def test_block_skipping_preserves_top_k_including_ties(
    impacts, monkeypatch, reach, block_size, k
):
    monkeypatch.setattr(posting_blocks, "REACH", reach)
    rng = np.random.default_rng(2)
    weights = np.arange(40)[::-1] // 8
    queries = [
        np.sort(rng.choice(40, size, replace=False))
        for size in (1, 1, 2, 2, 3, 5, 9, 20, 40)
    ]
    postings, blocks = blocked(impacts, queries, weights, block_size)
    for terms in queries:
        scores = weights[terms] @ impacts[terms]
        expected_docs = [
            doc for doc in np.argsort(-scores, kind="stable")[:k] if scores[doc]
        ]
        actual = posting_blocks.top_k_documents(postings, blocks, terms, weights, k)
        assert [column.tolist() for column in actual] == [
            expected_docs,
            scores[expected_docs].tolist(),
        ]


def test_block_skipping_avoids_scoring_most_matching_documents(impacts, monkeypatch):
    weights = np.arange(40, 0, -1)
    terms = np.arange(0, 40, 3)
    postings, blocks = blocked(impacts, [np.arange(40)], weights, block_size=8)
    scored_docs, score_fn = [], postings.scores
    monkeypatch.setattr(
        postings,
        "scores",
        lambda docs, *args: scored_docs.extend(docs) or score_fn(docs, *args),
    )
    posting_blocks.top_k_documents(postings, blocks, terms, weights, 10)
    assert (
        len(scored_docs) == len(set(scored_docs)) < impacts[terms].any(axis=0).sum() / 2
    )


def test_ranking_is_independent_of_sharding_batching_and_merging(
    documents, frame, monkeypatch
):
    monkeypatch.setattr(lexical_search, "_MERGED_AT_ONCE", 3)
    rng = random.Random(3)
    texts = [
        f"everywhere {generate_text(n % 100, rng.randint(1, 60))}" for n in range(200)
    ] + ["everywhere the copy"] * 100
    docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(rng.sample(range(-999, 999), 300), texts)
    ]
    items = [
        {"item_id": n, "text": text}
        for n, text in enumerate(
            ["The COPY copy", generate_text(7, 9), generate_text("long", 900)]
        )
    ]
    docs_df = documents(*(tuple(row.values()) for row in docs)).repartition(3)
    queries_df = frame(QUERIES_SCHEMA, *(tuple(row.values()) for row in items))
    ranked_df = rank_documents(
        docs_df, queries_df, block_size=2, shard_bytes=2000, batch_terms=99
    )
    assert_same_rows(records(ranked_df), list(brute_force.best_matches(docs, items)))


def test_persisted_postings_serve_queries_without_source_text(
    spark, documents, frame, tmp_path
):
    docs = [{"doc_id": n, "text": generate_text(n % 40, 5 + n)} for n in range(80)]
    docs_df = documents(*(tuple(row.values()) for row in docs)).repartition(3)
    invert_corpus(docs_df, shard_bytes=2000).repartition(5).write.parquet(
        str(tmp_path / "postings")
    )
    postings_df = spark.read.parquet(str(tmp_path / "postings"))
    for text in (generate_text(3, 6), generate_text(21, 30)):
        ranked_df = search_index(
            build_index(postings_df, frame(QUERIES_SCHEMA, (1, text))), 50
        )
        assert_same_rows(
            records(ranked_df),
            list(brute_force.best_matches(docs, [{"item_id": 1, "text": text}])),
        )


@pytest.mark.parametrize(
    "splits, batch_terms, tasks", [(2, 9, 2), (11, 9, 11), (2, 2, 4)]
)
def test_search_uses_one_task_per_split_and_batch(
    documents, frame, splits, batch_terms, tasks
):
    docs_df = documents(*((n, "a b") for n in range(22))).repartitionById(
        splits, F.col("doc_id").cast("int")
    )
    ranked_df = rank_documents(
        docs_df, frame(QUERIES_SCHEMA, (1, "a"), (2, "b")), k=1, batch_terms=batch_terms
    )
    cogroup_input_plan = get_physical_plan(ranked_df).split("FlatMapCoGroupsInArrow")[1]
    assert re.findall(r"Exchange .*, (\d+)\), ", cogroup_input_plan) == [str(tasks)] * 2
    assert values(ranked_df, "item_id", "doc_id") == [(1, 0), (2, 0)]


def test_ranking_handles_duplicate_rows_and_null_ids_and_texts(documents, frame):
    docs_df = documents(
        (None, "a"),
        (1, "a b"),
        (1, "a b"),
        (2, "É_b"),
        (3, None),
        (4, "--"),
        (5, "é c"),
    )
    queries_df = frame(
        QUERIES_SCHEMA, (1, "A"), (1, "É a"), (2, None), (3, "unknown"), (None, "c")
    )
    assert values(
        rank_documents(docs_df, queries_df), "item_id", "rank", "doc_id", "score"
    ) == [
        (1, 1, 2, 1203 * 333_333),
        (1, 2, 1, 693 * 333_333),
        (1, 3, 1, 693 * 333_333),
    ]


def test_documents_without_terms_match_nothing(documents, frame):
    assert rank_documents(
        documents((1, None), (2, "...")), frame(QUERIES_SCHEMA, (1, "a"))
    ).isEmpty()
