"""Encode and decode text with a SentencePiece BPE model, exactly matching the library's output.

The library is only used to load the model file. Each task splits a batch of texts into words, encodes each distinct
word once with vectorised merge rounds (:mod:`~tickertide.llm.piece_merges`), and gathers the token ids for each text.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.buffers import (
    binary_array,
    split_batches,
    byte_view,
    lengths_to_offsets,
)
from tickertide.llm.corpus import sanitize_text
from tickertide.llm.piece_merges import GONE, MergeTable, merge_words, pair_keys

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_BLOCK_BYTES = 1 << 21
_DECODE_BATCH_ROWS = 512
# The library emits one replacement character per invalid UTF-8 byte, and no character can span a control token.
# Bytes 254 and 255 are never valid UTF-8, so both are mapped to 254, which frees 255 to mark control tokens.
_CONTROL_MARKER = b"\xff"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDCFF), "\N{REPLACEMENT CHARACTER}"
) | {0xDCFF: None}
# Inputs that detect a model that normalises text, trims whitespace or does not add a leading space.
_VALIDATION_TEXTS = (
    "The  quick brown foxes jumped, 1234 times. ",
    " ﬁＡé\t\n\N{TEST TUBE}\N{IDEOGRAPHIC SPACE}tokenisation",
)


@dataclass(frozen=True)
class PieceModel:
    """An array-backed BPE model that is serialised with each task, so executors do not need the model file."""

    merges: MergeTable
    character_ids: np.ndarray
    byte_ids: np.ndarray
    neighbours: np.ndarray
    surfaces: pa.Array
    begins_word: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as lists of token ids. Texts must not be null."""
        data, offsets = byte_view(pc.replace_substring(texts, _SPACE_MARK, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(word_offsets, offsets)), encoded.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = byte_view(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = self.character_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        # Out-of-vocabulary characters fall back to byte tokens.
        positions = np.flatnonzero(is_lead_byte | (char_ids == GONE))
        symbols = np.where(char_ids == GONE, self.byte_ids[data], char_ids)[positions]

        # Merges cannot cross characters that are never adjacent in a piece, so split scripts without spaces there.
        is_segment_start = np.ones(len(symbols) + 1, bool)
        mergeable = pc.is_in(
            pair_keys(symbols[:-1], symbols[1:]), pa.array(self.neighbours)
        )
        is_segment_start[1:-1] = ~mergeable.to_numpy(zero_copy_only=False)
        is_segment_start[np.searchsorted(positions, offsets)] = True

        merged = merge_words(self.merges, symbols, is_segment_start[:-1])
        valid = merged != GONE
        return pa.ListArray.from_arrays(
            np.searchsorted(positions[valid], offsets).astype(np.int32), merged[valid]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text. Neither the lists nor the ids may be null."""
        piece_ids = ids.flatten().to_numpy()
        data, piece_offsets = byte_view(self.surfaces.take(piece_ids))
        row_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        # Strip the leading space added during encoding from each row's first non-control piece.
        non_control_indices = np.flatnonzero(
            np.append(data[piece_offsets[:-1]] != ord(_CONTROL_MARKER), True)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, row_offsets[:-1])
        ]
        starts = (
            piece_offsets[first_indices]
            + np.append(self.begins_word[piece_ids], False)[first_indices]
        )
        raw_bytes = data.tobytes()
        ends = piece_offsets[row_offsets[1:]]
        return pa.array(
            [_decode_utf8(raw_bytes[start:end]) for start, end in zip(starts, ends)],
            pa.string(),
        )


def _decode_utf8(raw_bytes: bytes) -> str:
    try:
        return raw_bytes.decode()
    except UnicodeDecodeError:
        return raw_bytes.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def load_piece_model(path: str | None = None) -> PieceModel:
    """Read a model file, by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.

    It must be a BPE model with byte fallback that leaves text unnormalised and has no piece spanning two words.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    sp = sentencepiece.SentencePieceProcessor(model_file=path)
    all_ids = range(sp.get_piece_size())
    special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
    vocab = {
        sp.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
        for piece_id in all_ids
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(sp.is_byte, byte_ids)) or any(
        " " in text.lstrip(" ") for text in vocab
    ):
        raise ValueError(f"{path} has no byte fallback, or pieces that span words")

    rank_by_score = {
        score: rank
        for rank, score in enumerate(
            sorted(set(map(sp.get_score, all_ids)), reverse=True)
        )
    }
    merges = [
        (
            vocab[text[:split_at]],
            vocab[text[split_at:]],
            piece_id,
            rank_by_score[sp.get_score(piece_id)],
        )
        for text, piece_id in vocab.items()
        for split_at in range(1, len(text))
        if text[:split_at] in vocab and text[split_at:] in vocab
    ]
    id_by_code_point = {
        ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
    }
    character_ids = np.full(max(id_by_code_point) + 2, GONE, np.int32)
    character_ids[list(id_by_code_point)] = list(id_by_code_point.values())
    adjacent_pairs = sorted(
        {
            (vocab[left], vocab[right])
            for text in vocab
            for left, right in pairwise(text)
        }
    )
    bytes_by_id = {piece_id: text.encode() for text, piece_id in vocab.items()}
    begins_word = np.array(
        [bytes_by_id.get(piece_id, b"").startswith(b" ") for piece_id in all_ids]
    )
    bytes_by_id |= {
        piece_id: bytes([min(byte, 254)]) for byte, piece_id in enumerate(byte_ids)
    }
    bytes_by_id |= dict.fromkeys(filter(sp.is_control, all_ids), _CONTROL_MARKER)

    model = PieceModel(
        merges=MergeTable.of(merges),
        character_ids=character_ids,
        byte_ids=np.array(byte_ids, np.int32),
        neighbours=pair_keys(*np.array(adjacent_pairs).T),
        surfaces=pa.array(
            [
                bytes_by_id.get(piece_id) or sp.decode([piece_id]).encode()
                for piece_id in all_ids
            ]
        ),
        begins_word=begins_word,
    )
    if model.encode(pa.array(_VALIDATION_TEXTS)).to_pylist() != sp.encode(
        list(_VALIDATION_TEXTS), num_threads=1
    ):
        raise ValueError(f"{path} is not a BPE model that leaves text unnormalised")
    return model


def encode_documents(
    docs: DataFrame, model: PieceModel, with_decoded: bool = False
) -> DataFrame:
    """Tokenise each document without a shuffle, returning ``doc_id`` and ``ids`` with no BOS or EOS tokens.

    ``with_decoded`` adds a ``decoded`` column with the round-tripped text. Null or empty text yields an empty list.
    Duplicate rows and rows with a null id are retained, and text is never truncated. Merge ties go to the leftmost
    pair. Empty input returns no rows, and other columns are ignored.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BLOCK_BYTES):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": model.encode(batch["text"])}
            )
            yield (
                encoded.append_column("decoded", model.decode(encoded["ids"]))
                if with_decoded
                else encoded
            )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, ids array<int>"
    return texts.mapInArrow(
        encode_partition, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` of each row, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string, and null and control ids are skipped. Out-of-vocabulary ids raise an error.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        starts = range(0, len(ids), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [model.decode(ids.slice(start, _DECODE_BATCH_ROWS)) for start in starts]
        )

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return encoded.select("doc_id", decode(ids).alias("text"))
