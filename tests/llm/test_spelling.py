"""Test the trie search against a brute-force pairwise comparison, and the resulting spelling forms and roots."""

import random
from collections import Counter
from itertools import product

import pytest

from tests.llm import brute_force
from tests.llm.support import make_edge_case_documents
from tests.support import assert_same_rows, records, values
from tickertide.llm import trie_frontier
from tickertide.llm.spelling import group_spelling_variants, extract_words


@pytest.fixture
def occurrences(frame):
    return lambda **counts: frame(
        "word string, n int",
        *((word, 0) for word in Counter(counts).elements()),
        (None, 0),
    )


def test_trie_search_finds_each_pair_once_in_dense_vocabulary(frame):
    rng = random.Random(1)
    words = {
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("a:\N{TEST TUBE}", repeat=length)
    }
    words |= {"".join(rng.choices("aaé", k=rng.randint(4, 8))) for _ in range(400)}
    pairs_df = trie_frontier.find_one_edit_neighbours(
        frame("word string", *zip([*words, "", None]))
    )
    assert values(pairs_df, "word", "neighbour") == brute_force.near_pairs(words)


def test_very_long_words_are_fully_compared_in_few_trie_levels(frame, monkeypatch):
    levels, build_level = [], trie_frontier.edge_level
    monkeypatch.setattr(
        trie_frontier,
        "edge_level",
        lambda frontier: levels.append(1) or build_level(frontier),
    )
    word = "".join(random.Random(2).choices("abé", k=100_000))
    words = {
        word,
        word[1:],
        word[:-1],
        word[:-2],
        f"{word[:70_000]}x{word[70_001:]}",
        word[:20_000] + word[20_001:],
    }
    pairs_df = trie_frontier.find_one_edit_neighbours(frame("word string", *zip(words)))
    assert (
        values(pairs_df, "word", "neighbour") == brute_force.near_pairs(words)
        and len(levels) <= 3
    )


def test_shared_prefix_node_has_one_edge_per_letter(frame):
    words_df = frame(
        "word string",
        *(("prefix" + "".join(suffix),) for suffix in product("abc", repeat=6)),
    )
    edges_df = trie_frontier.edge_level(
        trie_frontier.build_initial_states(words_df).filter("NOT backward")
    )
    assert values(edges_df, "label", "leaf") == [
        ("a", False),
        ("b", False),
        ("c", False),
    ]


def test_forms_require_double_frequency_and_roots_resolve_transitively(occurrences):
    counts = {
        "aaaaa": 3,
        "aaaab": 6,
        "aaabb": 12,
        "aabbb": 24,
        "abbbb": 48,
        "bbbbb": 95,
        "rare": 99,
        "seldom": 2,
    }
    variants_df = group_spelling_variants(
        occurrences(**counts, tiedx=3, tiedé=9, tiedz=9)
    )
    assert values(variants_df, "word", "form", "root", "n", "n_near", "form_n") == [
        ("aaaaa", "aaaab", "abbbb", 3, 1, 6),
        ("aaaab", "aaabb", "abbbb", 6, 2, 12),
        ("aaabb", "aabbb", "abbbb", 12, 2, 24),
        ("aabbb", "abbbb", "abbbb", 24, 2, 48),
        ("abbbb", None, "abbbb", 48, 2, None),
        ("bbbbb", None, "bbbbb", 95, 1, None),
        ("tiedx", "tiedz", "tiedz", 3, 2, 9),
        ("tiedz", None, "tiedz", 9, 2, None),
        ("tiedé", None, "tiedé", 9, 2, None),
    ]


def test_matches_brute_force_on_edge_cases_duplicates_and_null_ids(documents):
    rows = [
        (doc_id, text and text[:600]) for doc_id, text, *_ in make_edge_case_documents()
    ]
    rows += [(None, "École ÉCOLE×2 écoles Straße_STRASSE āāāāā")] * 3
    variants_df = group_spelling_variants(extract_words(documents(*rows)))
    assert_same_rows(
        records(variants_df),
        list(brute_force.spelling_variants(text for _, text in rows)),
    )


def test_empty_input_returns_no_rows_and_dominance_must_exceed_one(documents):
    assert group_spelling_variants(extract_words(documents())).isEmpty()
    with pytest.raises(ValueError, match="above 1"):
        group_spelling_variants(extract_words(documents()), dominance=1)
