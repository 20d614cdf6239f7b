"""Tests for selecting documents by ID."""

import random

import pytest

from tests.llm.support import get_physical_plan
from tests.support import values
from tickertide.llm.corpus import (
    BLOOM_FILTER_WORDS,
    split_by_bloom_filter,
    select_documents,
)

SELECTION_SCHEMA = "doc_id bigint, copies int"


def test_sums_copies_and_keeps_longest_text_for_duplicate_ids(documents, frame):
    duplicate_id_rows = [(2, None), (2, ""), (3, "the longest"), *[(3, "short")] * 3000]
    docs_df = documents(
        (1, "one"),
        (4, "unwanted"),
        (5, None),
        (6, "not asked for"),
        (None, "no id"),
        *duplicate_id_rows,
    )
    selection_df = frame(
        SELECTION_SCHEMA,
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 2),
        (4, 0),
        (5, 1),
        (7, 1),
        (None, 1),
        (6, None),
    )
    result_df = select_documents(docs_df.repartition(5), selection_df)
    assert result_df.dtypes == docs_df.dtypes
    assert values(result_df, "doc_id", "text") == [
        *[(1, "one")] * 3,
        (2, ""),
        *[(3, "the longest")] * 2,
        (5, None),
    ]


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(documents, frame):
    rows = [(1, "same", None, "a"), (1, "same", "a", None), (1, "same", None, "b")]
    for ordered_rows in (rows, rows[::-1]):
        assert values(
            select_documents(documents(*ordered_rows), frame(SELECTION_SCHEMA, (1, 1))),
            "lang",
            "source",
        ) == [("a", None)]


def test_documents_with_unique_ids_are_not_sorted_or_aggregated(
    spark, documents, frame, tmp_path
):
    documents(*((n, "text") for n in range(100))).write.parquet(str(tmp_path / "docs"))
    result_df = select_documents(
        spark.read.parquet(str(tmp_path / "docs")),
        frame(SELECTION_SCHEMA, (1, 1), (2, 3)),
    )
    plan = get_physical_plan(result_df)
    passthrough_plan = plan.split("FileScan")[0]
    join_plan = plan[plan.index("Generate") :].split("FileScan")[0]
    assert "Exchange" not in passthrough_plan and "ShuffledHashJoin" in join_plan
    assert not any(
        operator in passthrough_plan + join_plan
        for operator in ("Sort", "Window", "Aggregate")
    )
    assert values(result_df, "doc_id") == [1, 2, 2, 2]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(-10_000, 10_000).toDF("doc_id")
    candidate_ids, unmatched_ids = (
        values(df, "doc_id")
        for df in split_by_bloom_filter(ids_df, ids_df.filter("doc_id % 10 = 0"), 256)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(-10_000, 10_000))
    assert all(doc_id % 10 for doc_id in unmatched_ids) and len(unmatched_ids) > 17_000


@pytest.mark.parametrize("filter_words", [0, 1, 16, BLOOM_FILTER_WORDS])
def test_saturated_bloom_filter_does_not_change_selection(
    documents, frame, filter_words
):
    rng = random.Random(4)
    copies_by_id = {
        doc_id: rng.choice([0, 1, 1, 1, 2, 3])
        for doc_id in [-(2**63), *range(-300, 300), 2**63 - 1]
    }
    docs_df = documents(*((doc_id, "text") for doc_id in [*copies_by_id, *range(20)]))
    result_df = select_documents(
        docs_df, frame(SELECTION_SCHEMA, *copies_by_id.items()), filter_words
    )
    assert values(result_df, "doc_id") == [
        doc_id for doc_id, copies in copies_by_id.items() for _ in range(copies)
    ]
