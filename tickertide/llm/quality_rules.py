"""Rule-based quality filtering: fixed base rules, then an interpretable decision list trained on labelled statistics.

Statistics and rules are evaluated row by row with built-in Spark expressions and need no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.arrays import evaluate_once
from tickertide.llm.corpus import WORD, labelled_sample, sanitize_text
from tickertide.llm.decision_list import Rule, first_matching_rule, learn_rules
from tickertide.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

# Ratios available to rules, mapped to their (numerator, denominator) count columns.
_RATIO_COLUMNS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
RULE_STATISTICS = (*_RATIO_COLUMNS, "n_words")


def _count_covered_words(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, and overlaps count once."""
    indexed = F.transform(
        ngrams,
        lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
    )

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, index - 1)["window"], F.get(ordered, index + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        sizes = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(sizes, F.lit(0), lambda acc, size: acc + size)

    return evaluate_once(
        evaluate_once(F.sort_array(indexed), find_duplicate_starts), count_covered
    )


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )

    def count_repeated(ngrams: Column) -> Column:
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams),
            _count_covered_words(ngrams),
        ).otherwise(0)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), build_ngram
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, evaluate_once(ngrams, count_repeated)
    ).otherwise(0)


def _text_counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, index: word == F.get(words, index + 1))
        ),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, full-text counts and ratios, and ``base_failed`` for every row. Null text has zero counts.

    - ``n_words`` and ``word_chars``: tokens delimited by ASCII whitespace, and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any 8-gram that occurs more than once, including its first occurrence.
    - ``base_failed``: true if there are fewer than 20 words, or more than 30% of them are repeated.
    """
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    parts = F.array(F.struct(words.alias("words"), lines.alias("lines")))
    counts_df = docs.select("doc_id", sanitize_text().alias("text")).select(
        "doc_id",
        F.inline_outer(
            F.transform(
                parts, lambda part: _text_counts(text, part["words"], part["lines"])
            )
        ),
    )
    ratios = {
        name: F.col(numer) / F.greatest(denom, F.lit(1))
        for name, (numer, denom) in _RATIO_COLUMNS.items()
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts_df.withColumns(
        {**ratios, "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive}
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, documents_per_label: int = 10_000
) -> list[Rule]:
    """Learn rules that reject bad documents missed by the base rules, using ``labels`` (doc_id, label: 1 good, 0 bad).

    Rules are fitted on the statistics of at most ``documents_per_label`` documents per class.
    """
    passed = statistics.filter(~F.col("base_failed")).select("doc_id", *RULE_STATISTICS)
    sample = sorted(labelled_sample(passed, labels, documents_per_label).collect())
    features = {
        name: np.array([row[name] for row in sample], float) for name in RULE_STATISTICS
    }
    return learn_rules(features, np.array([row.label == 0 for row in sample], bool))


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` (the first matching learnt rule, for documents that pass the base rules) and the ``kept`` flag."""
    evaluated = statistics.withColumn(
        "rule", F.when(~F.col("base_failed"), first_matching_rule(rules))
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def filter_by_learnt_rules(
    docs: DataFrame, labels: DataFrame, documents_per_label: int = 10_000
) -> DataFrame:
    """Compute :func:`text_statistics`, then learn and apply quality rules, reading each text only once.

    Every row is evaluated, including duplicates and null ids. Null and empty texts fail the base rules. If either class
    is missing from the labels, no rules are learnt and only the base rules apply. Texts are never truncated, and a
    value equal to a threshold does not exceed it. Empty input returns no rows, and extra columns are ignored.
    """
    statistics = materialize(text_statistics(docs))
    return apply_quality_rules(
        statistics, learn_quality_rules(statistics, labels, documents_per_label)
    )
