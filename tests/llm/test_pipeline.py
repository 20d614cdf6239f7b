"""Tests for the pipeline stages, both in isolation on synthetic and edge-case rows and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.brute_force import load_reference_tokenizer
from tests.llm.support import SYLLABLES, generate_text, read_table_rows, write_corpus
from tests.support import records, values

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_DOCS = [
    (n, generate_text(n, 300, lang), lang, "web")
    for n, lang in enumerate(sorted(SYLLABLES) * 8)
]
LONG_TEXT = generate_text("long", 40_000)
EDGE_CASE_DOCS = [
    CLEAN_DOCS[0],
    (None, generate_text("no id"), "aa", "web"),
    (100, None, None, "web"),
    (101, "", "aa", None),
    (102, "1 2 3", "aa", "web"),
    (103, CLEAN_DOCS[1][1] + "\n", None, "web"),
    (104, LONG_TEXT, "aa", "web"),
    (105, LONG_TEXT + " edited", "aa", "web"),
]


def ids_except(*dropped_ids):
    return list(
        (
            Counter(row[0] for row in CLEAN_DOCS + EDGE_CASE_DOCS)
            - Counter(dropped_ids)
        ).elements()
    )


@pytest.mark.parametrize(
    "stage, expected",
    [
        ("language_id", ids_except(100, 101, 102)),
        ("exact_dedup", ids_except(0, None, 101, 1)),
        ("simhash_near_dedup", ids_except(0, None, 101, 103, 105)),
        ("source_mixing", ids_except(None, 100, 101)),
        ("sentencepiece", ids_except()),
    ],
)
def test_stage_drops_expected_rows_and_leaves_others_unchanged(
    spark, documents, stage, expected
):
    docs_df = documents(*CLEAN_DOCS, *EDGE_CASE_DOCS)
    result_df = STAGES[stage](spark, docs_df, "unused")
    rows = records(result_df)
    assert Counter(row["doc_id"] for row in rows) == Counter(expected)
    if stage != "sentencepiece":
        input_rows = records(docs_df)
        assert result_df.dtypes == docs_df.dtypes and all(
            row in input_rows for row in rows
        )


def test_pipeline_applies_stages_in_sequence(spark, tmp_path):
    books = [
        (200 + n, generate_text(f"book {n}", 100), "aa", "books") for n in range(3)
    ]
    corpus_dir = write_corpus(
        tmp_path / "corpus",
        CLEAN_DOCS
        + EDGE_CASE_DOCS[2:6]
        + books
        + [(300, books[0][1].upper(), "aa", "books")],
    )
    rows = records(corpus_pipeline.run(spark, corpus_dir))
    copies_by_id = Counter(row["doc_id"] for row in rows)
    assert [
        copies_by_id[doc_id] for doc_id in (100, 101, 102, 1, 300, 200, 201, 202)
    ] == [0] * 5 + [3] * 3
    assert len(rows) == 9 + 22

    tokenizer = load_reference_tokenizer()
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir)}
    assert all(row["ids"] == tokenizer.encode(texts[row["doc_id"]]) for row in rows)


def test_pipeline_handles_empty_corpus(spark, corpora):
    assert values(corpus_pipeline.run(spark, corpora["empty"]), "doc_id") == []
