"""Tests for pivotal sampling and its distributed tree reduction."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import collect_by_id
from tests.support import values
from tickertide.llm.mixing import cyclic_weights, mix_sources, named_weights, pivot


def test_pivot_preserves_total_mass_and_inclusion_probabilities():
    sizes = np.array([0, 1, 1, 5, 40, 7, 300])
    probabilities = np.array([0.0, 0.3, 1.0, 0.5, 0.1, 0.9, 0.4])
    rng, outcomes = np.random.default_rng(1), []
    for _ in range(6000):
        masses, undecided_index = pivot(sizes, sizes * probabilities, rng)
        is_decided = np.arange(len(sizes)) != undecided_index
        assert masses.sum() == pytest.approx(sizes @ probabilities)
        assert ((masses == 0) | (masses == sizes))[is_decided].all()
        outcomes.append(masses)
    assert np.mean(outcomes, axis=0) / np.maximum(sizes, 1) == pytest.approx(
        probabilities, abs=0.025
    )


def test_sampled_word_counts_match_sequential_pivotal_sampling(documents):
    mixed_df = mix_sources(
        documents(*((n, "w " * 8) for n in range(37))), cyclic_weights(1), share=1.25
    )
    row_hashes, word_counts = zip(
        *values(mixed_df, F.xxhash64(F.lit(0), "doc_id", "size"), "taken")
    )
    masses = brute_force.pivotal_sample(
        [8] * 37, [2] * 37, np.random.default_rng([0, row_hashes[0] % 2**64])
    )
    assert list(word_counts) == [16 if mass > 4 else 8 for mass in masses]


@pytest.mark.parametrize("share, copies", [(0.5, 0), (0.51, 1)])
def test_last_undecided_document_rounds_up_only_above_one_half(
    documents, share, copies
):
    assert values(
        mix_sources(documents((1, "a b c d")), cyclic_weights(1), share), "copies"
    ) == [copies]


def test_deep_tree_reduction_meets_targets_and_is_independent_of_partitioning(
    documents,
):
    rng = random.Random(2)
    sources = rng.choices(["hot", "rare", "unwanted"], [20, 1, 1], k=3000)
    rows = [
        (n, "w " * rng.randint(1, 40), None, source) for n, source in enumerate(sources)
    ]
    weight = named_weights({"hot": 1, "rare": 1})
    mixed_df = mix_sources(documents(*rows), weight, share=0.5, fan_in=16)
    assert collect_by_id(mixed_df) == collect_by_id(
        mix_sources(documents(*rows[::-1]).repartition(5), weight, share=0.5, fan_in=16)
    )
    assert collect_by_id(mixed_df) != collect_by_id(
        mix_sources(documents(*rows), weight, share=0.5, fan_in=16, seed=1)
    )

    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    hot, rare, unwanted = sorted(totals_df.collect())
    assert (
        rare.target == rare[3] == 3 * rare.source_size
        and unwanted.target == unwanted[3] == 0
    )
    assert hot.target + rare.target == pytest.approx(
        (hot.source_size + rare.source_size + unwanted.source_size) / 2
    )
    assert abs(hot[3] - hot.target) <= 20 and hot[4:] == (0, 1)


def test_short_documents_offset_rounding_error_of_long_document(documents):
    rows = [(n, "w " * (10 if n else 1000), None, "only") for n in range(401)]
    mixed_df = mix_sources(documents(*rows), cyclic_weights(1), share=0.4)
    assert sum(values(mixed_df, "taken")) == 2000


def test_mixing_handles_duplicate_rows_and_null_ids_texts_and_sources(documents):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "a b", None, "x"),
        (2, None, None, "x"),
    ]
    mixed_df = mix_sources(
        documents(*rows, (3, "", None, "y"), (4, "w " * 12, None, None)),
        cyclic_weights(5, 2, 0),
    )
    assert values(mixed_df, "doc_id", "size", "target", "copies") == [
        (None, 2, 18.0, 3),
        (1, 2, 18.0, 3),
        (1, 2, 18.0, 3),
        (2, 0, 18.0, 0),
        (3, 0, 0.0, 0),
        (4, 12, 0.0, 0),
    ]
