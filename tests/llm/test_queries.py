"""Tests for the corpus queries on sample, edge-case and empty tables.

Exact queries are compared with SQL or brute-force references; model-based queries are evaluated on held-out data.
"""

import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from statistics import mean
from zlib import crc32

import duckdb
import pytest

from tests.llm import brute_force
from tests.llm.support import read_table_rows, write_corpus
from tests.support import assert_same_rows, records, values
from tickertide.llm import quality_rules, queries, queries_sql, toxicity
from tickertide.llm.corpus import read_table
from tickertide.session import materialize

WITH_SQL = ["exact_duplicates", "url_verdicts", "benchmark_matches"]
WITH_BRUTE_FORCE = [
    "exact_duplicates",
    "repeated_span_removal",
    "near_duplicates",
    "token_round_trips",
    "quality_rule_verdicts",
    "source_mix",
    "secret_findings",
]
FOLDS = {
    "document_languages": (4, 2),
    "quality_scores": (5, 0),
    "toxicity_scores": (3, 1),
}


@pytest.fixture(scope="module")
def rows_of(spark, corpora):
    """Yield a function that returns a query's rows for a corpus. All results are computed once, concurrently."""
    cases = [(query, "large") for query in FOLDS]
    cases += [
        (query, name)
        for name in ("medium", "odd", "empty")
        for query in [*WITH_BRUTE_FORCE, *WITH_SQL, *FOLDS]
    ]

    def run_query(query, corpus):
        return records(getattr(queries, query)(spark, corpora[corpus]))

    with ThreadPoolExecutor(6) as pool:
        futures = {key: pool.submit(run_query, *key) for key in dict.fromkeys(cases)}
        yield lambda *key: futures[key].result()


@pytest.mark.parametrize("corpus", ["medium", "odd", "empty"])
@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_sql_reference(rows_of, corpora, query, corpus):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{corpora[corpus]}/{table}.parquet'"
            )
        expected = (
            connection.sql(getattr(queries_sql, query.upper()))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(rows_of(query, corpus), expected)


@pytest.mark.parametrize("corpus", ["medium", "odd", "empty"])
@pytest.mark.parametrize("query", WITH_BRUTE_FORCE)
def test_query_matches_brute_force_reference(rows_of, corpora, query, corpus):
    expected = list(getattr(brute_force, query)(read_table_rows(corpora[corpus])))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows_of(query, corpus)],
        expected,
    )


@pytest.mark.parametrize("corpus", ["medium", "odd", "empty"])
@pytest.mark.parametrize("query", FOLDS)
def test_model_query_scores_every_document_and_flags_held_out_fold(
    rows_of, corpora, query, corpus
):
    num_folds, held_out_fold = FOLDS[query]
    rows = rows_of(query, corpus)
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in read_table_rows(corpora[corpus])
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"]
        == (crc32(str(row["doc_id"]).encode()) % num_folds == held_out_fold)
        for row in rows
    )


@pytest.mark.parametrize("corpus", ["medium", "large"])
def test_language_id_is_accurate_on_held_out_documents(rows_of, corpora, corpus):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpora[corpus])
    }
    held_out = [row for row in rows_of("document_languages", corpus) if row["held_out"]]
    assert (
        mean(row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out) > 0.98
    )
    assert mean(row["rejected"] for row in held_out) < 0.02


@pytest.mark.parametrize(
    "query, label", [("quality_scores", "quality"), ("toxicity_scores", "toxic")]
)
def test_held_out_recall_is_high_for_both_classes(rows_of, corpora, query, label):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(corpora["large"], "labels")
    }
    held_out = [row for row in rows_of(query, "large") if row["held_out"]]
    for value in (0, 1):
        assert (
            mean(
                row["predicted"] == value
                for row in held_out
                if true_labels.get(row["doc_id"]) == value
            )
            > 0.9
        )


def test_learned_rules_drop_held_out_low_quality_documents_that_pass_base_rules(
    spark, corpora
):
    stats_df = materialize(
        quality_rules.text_statistics(read_table(spark, corpora["large"], "documents"))
    )
    train_labels_df = read_table(spark, corpora["large"], "labels").filter(
        "doc_id % 3 > 0"
    )
    rules = quality_rules.learn_quality_rules(
        stats_df, train_labels_df.withColumnRenamed("quality", "label")
    )
    rows = records(quality_rules.apply_quality_rules(stats_df, rules))

    def matches_rule(rule, row):
        return all(
            (row[condition.statistic] > condition.threshold) == condition.above
            for condition in rule.conditions
        )

    assert all(
        row["kept"]
        != (row["base_failed"] or any(matches_rule(rule, row) for rule in rules))
        for row in rows
    )
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(corpora["large"], "labels")
        if row["doc_id"] % 3 == 0
    }
    for value in (0, 1):
        passing_rows = [
            row
            for row in rows
            if true_labels.get(row["doc_id"]) == value and not row["base_failed"]
        ]
        assert mean(row["kept"] == value for row in passing_rows) > 0.98


def test_long_clean_documents_are_rarely_flagged_until_one_insult_is_inserted(
    spark, corpora, documents
):
    docs_df, labels_df = (
        read_table(spark, corpora["large"], name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity(
        docs_df, labels_df.filter("doc_id % 3 > 0").withColumnRenamed("toxic", "label")
    )
    scores = dict(
        values(
            toxicity.score_toxicity(docs_df.filter("doc_id % 3 = 0"), model),
            "doc_id",
            "score",
        )
    )
    clean_texts = [
        row["text"]
        for row in read_table_rows(corpora["large"])
        if scores.get(row["doc_id"], 1) < queries.TOXIC_FROM
    ]
    halves = [
        " ".join(random.Random(seed).sample(clean_texts, 100)) for seed in range(21)
    ]

    def count_flagged(word):
        long_docs_df = documents(
            *((n, f"{halves[n]} {word} {halves[n + 1]}") for n in range(20))
        )
        return sum(
            score >= queries.TOXIC_FROM
            for score in values(toxicity.score_toxicity(long_docs_df, model), "score")
        )

    assert count_flagged("") <= 1 and count_flagged("moron") == 20


@pytest.mark.parametrize("query", FOLDS)
def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, rows_of, corpora, tmp_path, query
):
    held_out_ids = {
        row["doc_id"] for row in rows_of(query, "medium") if row["held_out"]
    }
    doc_rows = [
        (
            row["doc_id"],
            row["text"],
            "xx" if row["doc_id"] in held_out_ids else row["lang"],
            None,
        )
        for row in reversed(read_table_rows(corpora["medium"]))
    ]
    label_rows = [
        (
            row["doc_id"],
            *(
                row[name] ^ (row["doc_id"] in held_out_ids)
                for name in ("quality", "toxic")
            ),
        )
        for row in read_table_rows(corpora["medium"], "labels")
    ]
    result_df = getattr(queries, query)(
        spark, write_corpus(tmp_path / "altered", doc_rows, label_rows)
    )
    assert_same_rows(records(result_df), rows_of(query, "medium"))


@pytest.mark.parametrize("corpus", ["medium", "odd"])
def test_each_source_is_within_half_a_document_of_target(rows_of, corpus):
    rows_by_source = defaultdict(list)
    for row in rows_of("source_mix", corpus):
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 3
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        abs_error = abs(sum(row["taken"] for row in rows) - rows[0]["target"])
        assert abs_error <= max(row["size"] for row in rows) / 2 + 1e-6
