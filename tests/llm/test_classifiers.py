"""Tests for the language, quality and toxicity models and learned rules. All texts, including insults, are synthetic."""

import math
import random
import re
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    LABELS_SCHEMA,
    SYLLABLES,
    collect_by_id,
    get_physical_plan,
    generate_text,
)
from tests.support import values
from tickertide.llm import language, quality_ranking, quality_rules, toxicity
from tickertide.llm.corpus import stable_sample
from tickertide.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)


def generate_low_quality_text(seed):
    words = generate_text(seed).split()
    return " ".join(
        ["{0} |", "{0}###", "{0} {0} {0}"][seed % 3].format(word) for word in words
    )


@pytest.fixture
def graded(documents, frame):
    """Return a factory for 120 documents (every fourth is low quality) and the labels for the first 90."""
    rows = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_text(n))
        for n in range(120)
    ]
    return lambda *extra_rows: documents(*rows, *extra_rows), frame(
        LABELS_SCHEMA, *((n, int(n % 4 > 0)) for n in range(90))
    )


def test_stable_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "nullif(least(id, 2), 0) AS kind")
    sampled = values(stable_sample(df, "kind", 20), "kind", "doc_id")
    assert [kind for kind, _ in sampled] == [1] + [2] * 20
    assert sampled == values(
        stable_sample(df.repartition(7), "kind", 20), "kind", "doc_id"
    )
    with pytest.raises(ValueError, match="different values"):
        stable_sample(df.withColumn("kind", F.col("doc_id")), "kind", 20)


def test_identifies_languages_and_rejects_ambiguous_texts(documents):
    train_rows = [
        (100 * n + ord(lang[0]), generate_text(n, 400, lang), lang)
        for n in range(30)
        for lang in SYLLABLES
    ]
    dictionaries = language.learn_dictionaries(
        documents(*train_rows, (None, "x", "no"), (1, "42", "no"), (2, "x", None))
    )
    assert sorted(dictionaries) == sorted(SYLLABLES)
    assert dictionaries == language.learn_dictionaries(
        documents(*train_rows[::-1]).repartition(5)
    )

    texts = [
        generate_text("a", 6, "aa"),
        generate_text("b", 80, "bb").upper(),
        generate_text("c", 300, "aa") + generate_text("c", 50_000, "cc"),
    ]
    texts += ["市场情绪回暖" * 9, "12 + 3", "", None]
    predictions_df = language.identify_languages(
        documents(*enumerate(texts), (0, texts[0]), (None, texts[0])), dictionaries
    )
    predictions = values(predictions_df, "doc_id", "lang_pred", "rejected")
    assert predictions[:5] == [
        (None, "aa", False),
        (0, "aa", False),
        (0, "aa", False),
        (1, "bb", False),
        (2, "cc", False),
    ]
    assert predictions[5][1] in SYLLABLES and predictions[5][2]
    assert predictions[6:] == [(4, "und", True), (5, "und", True), (6, "und", True)]
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_predicts_language_with_best_full_text_compression(documents):
    def normalize(text):
        return re.sub(r"\W+", " ", text.lower()).encode()

    dictionaries = {lang: normalize(generate_text(0, 3000, lang)) for lang in SYLLABLES}
    texts = [
        generate_text(1, 370, main_lang) + generate_text(2, 10, other_lang)
        for main_lang in SYLLABLES
        for other_lang in SYLLABLES
    ]
    predictions_df = language.identify_languages(
        documents(*enumerate(texts)), dictionaries
    )
    expected = [
        (n, *brute_force.predict_language(normalize(text), dictionaries))
        for n, text in enumerate(texts)
    ]
    assert values(predictions_df, "doc_id", "lang_pred", "margin") == expected


def test_language_id_handles_tied_single_and_missing_dictionaries(documents):
    dictionary = generate_text(1, 3000).lower().encode()
    docs_df = documents((1, generate_text(2)))

    def predict(**dictionaries):
        return values(
            language.identify_languages(docs_df, dictionaries), "lang_pred", "rejected"
        )

    assert predict(zz=dictionary, aa=dictionary) == [("aa", True)]
    assert predict(aa=dictionary) == [("aa", False)]
    assert predict() == [("und", False)]


def test_fit_preferences_recovers_true_weights():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = quality_ranking.fit_preferences(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_fit_preferences_matches_gradient_descent():
    differences, weights = np.random.default_rng(5).normal(0.3, size=(60, 2)), np.zeros(
        2
    )
    for _ in range(500):
        weights += (
            sum(row / (1 + math.exp(row @ weights)) for row in differences)
            / len(differences)
            - 0.01 * weights
        )
    assert quality_ranking.fit_preferences(differences, ridge=0.01) == pytest.approx(
        weights
    )


def test_document_features_match_hand_computed_ratios(documents):
    ((_, features),) = quality_ranking.document_features(
        documents((1, "Go Go 42!\nGo Go 42!\n(#tags)."))
    ).collect()
    ratios = [
        *(count / 28 for count in (4, 4, 1, 2, 1, 2, 2)),
        22 / 7 / 20,
        6 / 7,
        3 / 7,
        2 / 7,
        1 / 7,
        1 / 3,
    ]
    assert features == pytest.approx(
        [*ratios, *map(math.sqrt, ratios), math.log(7) / 10]
    )


def test_ranking_drops_unlabelled_low_quality_documents_and_scores_edge_cases(graded):
    make_docs, labels_df = graded
    edge_cases = [
        (200, None),
        (201, " \n"),
        (202, generate_text(1)),
        (202, generate_text(1)),
        (None, generate_text(1)),
        (203, "word | " * 100_000),
    ]
    ranked_df = quality_ranking.rank_quality(
        make_docs(*edge_cases), labels_df, passing_score=0.3
    )
    rows = collect_by_id(ranked_df)
    assert ranked_df.count() == 126 and all(
        row["kept"] == (row["score"] >= 0.3) for row in rows.values()
    )
    assert [rows[n]["kept"] for n in range(90, 120)] == [
        n % 4 > 0 for n in range(90, 120)
    ]
    assert rows[200]["score"] == rows[201]["score"] == 0 and not rows[203]["kept"]
    assert rows[1]["score"] == rows[202]["score"] == rows[None]["score"]


@pytest.mark.parametrize("share, dropped", [(0.0, 0), (0.1, 12), (0.6, 72), (1.0, 120)])
def test_quantile_cutoff_drops_expected_fraction_of_corpus(graded, share, dropped):
    make_docs, labels_df = graded
    kept_flags = [
        is_kept
        for _, is_kept in values(
            quality_ranking.rank_quality(make_docs(), labels_df, share),
            "strength",
            "kept",
        )
    ]
    assert (
        kept_flags == sorted(kept_flags)
        and dropped - 2 <= kept_flags.count(False) <= dropped
    )


def test_single_class_labels_fall_back_to_base_rules(documents, frame):
    docs_df = documents(
        (1, generate_text(1)), (2, generate_low_quality_text(3)), (3, None)
    )
    labels_df = frame(LABELS_SCHEMA, (1, 1), (2, None), (None, 0), (2, 7))
    expected = [(1, True), (2, True), (3, False)]
    assert (
        values(quality_ranking.rank_quality(docs_df, labels_df), "doc_id", "kept")
        == expected
    )
    assert (
        values(
            quality_rules.filter_by_learnt_rules(docs_df, labels_df), "doc_id", "kept"
        )
        == expected
    )
    assert (
        values(
            toxicity.score_toxicity(
                docs_df, toxicity.train_toxicity(docs_df, labels_df)
            ),
            "score",
        )
        == [0.5] * 3
    )


def test_sequential_covering_recovers_conjunctions_despite_label_noise(frame):
    rng = np.random.default_rng(2)
    x, y, z = rng.random((3, 6000))
    true_labels = (x > 0.6) & (y <= 0.3) | (z > 0.9)
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.02)
    rules = learn_rules(
        {"x": x[:4000], "y": y[:4000], "z": z[:4000]}, noisy_labels[:4000]
    )
    assert 2 <= len(rules) <= 6

    held_out_df = frame(
        "id int, x double, y double, z double",
        *zip(range(2000), x[4000:], y[4000:], z[4000:]),
    )
    matched_rules = [
        rule for _, rule in values(held_out_df, "id", first_matching_rule(rules))
    ]
    assert (
        mean(
            (rule is not None) == bool(label)
            for rule, label in zip(matched_rules, true_labels[4000:])
        )
        > 0.99
    )
    rule_masks = {
        str(rule): rule.covers({"x": x, "y": y, "z": z})[4000:] for rule in rules
    }
    assert matched_rules == [
        next((rule_text for rule_text, mask in rule_masks.items() if mask[n]), None)
        for n in range(2000)
    ]


def test_above_condition_excludes_threshold_value(frame):
    rules = [Rule((Condition("x", above, 0.5),)) for above in (True, False)]
    assert values(
        frame("x double", (0.5,), (0.51,)), "x", first_matching_rule(rules)
    ) == [(0.5, "x <= 0.5"), (0.51, "x > 0.5")]


def test_rule_filter_reports_matched_rule_and_statistics_avoid_udfs_and_shuffles(
    graded,
):
    make_docs, labels_df = graded
    result_df = quality_rules.filter_by_learnt_rules(
        make_docs((None, generate_low_quality_text(0)), (7, generate_text(7))),
        labels_df,
    )
    rows = collect_by_id(result_df)
    assert result_df.count() == 122 and [rows[n]["kept"] for n in range(120)] == [
        n % 4 > 0 for n in range(120)
    ]
    assert (
        rows[None]["rule"] == rows[0]["rule"]
        and rows[0]["rule"].split()[0] in quality_rules.RULE_STATISTICS
    )
    plan = get_physical_plan(quality_rules.text_statistics(make_docs()))
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("others, failed", [(41, True), (42, False)])
def test_base_rules_allow_at_most_thirty_percent_repeated_words(
    documents, others, failed
):
    text = " ".join([*"abcdefghi", *map(str, range(others)), *"abcdefghi"])
    short_rows = [(count, " ".join(map(str, range(count)))) for count in (19, 20)]
    stats_df = quality_rules.text_statistics(documents((1, text), *short_rows))
    actual = values(stats_df, "doc_id", "n_repeat_words", "base_failed")
    assert actual == [(1, 18, failed), (19, 0, True), (20, 0, False)]


def test_counterfactual_penalty_reduces_identity_bias_and_still_flags_insults(
    documents, frame
):
    """Two identity terms co-occur almost exclusively with insults in these synthetic comments, as in real data."""
    rng = random.Random(4)
    insults = [
        "dunderhead",
        "nincompoop",
        "blockhead",
        *(f"{n}ish" for n in "bcdfghjklm"),
    ]

    def generate_comment(is_toxic):
        identity_term = rng.choice(
            ["gay", "muslim"]
            if rng.random() < (0.9 if is_toxic else 0.02)
            else ["local", "other"]
        )
        descriptor = (
            rng.choice(insults) if is_toxic and rng.random() < 0.9 else "neighbour"
        )
        return f"{generate_text(rng.random(), 8)}. My {identity_term} {descriptor} came by."

    docs_df = documents(*((n, generate_comment(n % 3 == 0)) for n in range(600)))
    labels_df = frame(LABELS_SCHEMA, *((n, int(n % 3 == 0)) for n in range(600)))
    eval_texts = [
        "I am gay.",
        "She is a Muslim.",
        "She is a Christian.",
        "What a DUNDERHEAD!",
        "A gay blockhead.",
    ]

    def train_and_score(**options):
        model = toxicity.train_toxicity(docs_df, labels_df, **options)
        scored_df = toxicity.score_toxicity(documents(*enumerate(eval_texts)), model)
        return [score for _, score in values(scored_df, "doc_id", "score")]

    baseline = train_and_score(fairness=0.0)
    debiased = train_and_score()
    assert min(baseline[:2]) > 0.7 and baseline[2] < 0.3
    assert (
        max(debiased[:3]) < 0.3
        and abs(debiased[1] - debiased[2]) < 0.01
        and min(debiased[3:]) > 0.7
    )


def test_detects_toxicity_at_any_position_and_scores_null_and_empty_text_lowest(
    documents,
):
    model = toxicity.ToxicityModel({" oaf ": 6.0, " blockh": 6.0}, -3.0)
    texts = [
        None,
        "",
        "loaf oafs blockh",
        generate_text(1, 100_000) + "\N{EM DASH}OAF",
        "blockheads",
    ]
    scored_df = toxicity.score_toxicity(
        documents(*enumerate(texts), (4, "blockheads"), (None, "oaf")), model
    )
    low = pytest.approx(1 / (1 + np.exp(3)))
    high = pytest.approx(1 / (1 + np.exp(-3)))
    assert values(scored_df, "doc_id", "score") == [
        (None, high),
        *enumerate([low, low, low, high, high]),
        (4, high),
    ]


def test_toxicity_score_is_max_over_passages(documents):
    rng = random.Random(6)
    model = toxicity.ToxicityModel({" oaf ": 1.0, " lout": 0.7, " louts ": 0.4}, -3.0)
    words = ["fine", "Oaf,", "lout", "louts", "loutish"]
    texts = [
        " ".join(rng.choices(words, [200, 1, 1, 1, 1], k=count))
        for count in range(0, 1500, 50)
    ]
    scored_rows = values(
        toxicity.score_toxicity(documents(*enumerate(texts)), model), "doc_id", "score"
    )
    assert [score for _, score in scored_rows] == pytest.approx(
        [brute_force.toxicity_score(text, model) for text in texts]
    )


def test_toxicity_model_learns_large_insult_vocabulary(documents, frame):
    insults = [
        "".join(chr(ord("a") + int(digit)) for digit in str(number))
        for number in range(1000, 2200)
    ]
    texts = [*insults * 4, *["fine"] * 4800]
    labels_df = frame(
        LABELS_SCHEMA, *((n, int(text != "fine")) for n, text in enumerate(texts))
    )
    model = toxicity.train_toxicity(documents(*enumerate(texts)), labels_df)
    assert (
        model.bias
        < -1
        < 1
        < model.bias + min(model.weights[f" {insult} "] for insult in insults)
    )


def test_toxicity_model_is_constant_without_predictive_terms(documents, frame):
    docs_df = documents((1, "same"), (2, "same"), (2, "same"), (3, None))
    labels_df = frame(LABELS_SCHEMA, (1, 1), (2, 0), (2, 0), (3, 0))
    model = toxicity.train_toxicity(docs_df, labels_df)
    assert model.weights == {} and model.bias == pytest.approx(0, abs=1e-3)
