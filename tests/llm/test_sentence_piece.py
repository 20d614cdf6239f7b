"""Test the vectorised tokenizer against the reference SentencePiece library."""

import random
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import load_reference_tokenizer
from tests.llm.support import get_physical_plan
from tests.support import values
from tickertide.llm import piece_merges
from tickertide.llm.sentence_piece import (
    decode_documents,
    encode_documents,
    load_piece_model,
)

FRAGMENTS = [*" ▁a=-\n\r\0é梦🧪", " " * 15, "the", "ing", ");", "<s>", "<0x41>", "12"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer()


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_reference_and_round_trips(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_decode_matches_reference(model, library, id_lists):
    id_lists += [[1, 28705, 272, 2], [198, 1, 172], [35, 272], [0, 272], [1, 2], [272]]
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) or "" for ids in id_lists]


def test_encode_matches_reference_for_all_pieces_and_very_long_words(model, library):
    rng = random.Random(1)
    texts = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    texts += [
        unit * count
        for unit in (" ", "a", "ab", "=")
        for count in (511, 512, 513, 60_000)
    ]
    texts.append("".join(rng.choices("etaoinsr", k=100_000)))
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize("unit", [" ", "a", "=", "the"])
def test_long_repeated_run_inside_text_needs_few_merge_rounds(model, library, unit):
    text = f"x{unit * 120_000}word"
    with patch.object(
        piece_merges, "_due_merges", wraps=piece_merges._due_merges
    ) as merge_round_spy:
        assert model.encode(pa.array([text])).to_pylist() == [library.encode(text)]
    assert merge_round_spy.call_count < 1000


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4),
        st.integers(0, 5),
        min_size=6,
        max_size=20,
    ),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=3),
    st.sampled_from([1, 3, 99]),
)
def test_vectorised_merge_matches_sequential_bpe_for_any_ranks_and_chunk_size(
    ranks, words, chunk_size
):
    def merge_sequentially(parts):
        while candidates := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    ids = {piece: piece_id for piece_id, piece in enumerate(["a", "b", *ranks])}
    merges = [
        (ids[a], ids[b], ids[a + b], ranks[a + b])
        for a in ids
        for b in ids
        if a + b in ranks
    ]
    symbols, word_starts = zip(
        *((ids[letter], pos == 0) for word in words for pos, letter in enumerate(word))
    )
    with patch.object(piece_merges, "_STRETCH", chunk_size):
        merged = piece_merges.merge_words(
            piece_merges.MergeTable.of(merges), np.array(symbols), np.array(word_starts)
        )
    expected = [
        ids[piece] for word in words for piece in merge_sequentially(list(word))
    ]
    assert merged[merged != piece_merges.GONE].tolist() == expected


def test_documents_with_duplicate_or_null_ids_round_trip(spark, documents, model):
    rows = [(None, "No id"), (1, " twice "), (1, " twice "), (2, "")]
    decoded_df = decode_documents(
        encode_documents(documents(*rows, (3, None)), model), model
    )
    assert values(decoded_df, "doc_id", "text") == [
        *rows,
        (3, ""),
    ] and "Exchange" not in get_physical_plan(decoded_df)
    null_tokens_df = spark.createDataFrame(
        [(1, None), (2, [1, None, 272, 2])], "doc_id int, ids array<bigint>"
    )
    assert values(decode_documents(null_tokens_df, model), "text") == ["", "the"]
