"""Compression-based language identification: a text compresses best with a dictionary of its own language."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.buffers import encoded_texts, lower_letters, text_slices
from tickertide.llm.corpus import hash_uniform, stable_sample, sanitize_text
from tickertide.session import materialize, scratch_scope

Dictionaries = Mapping[str, bytes]

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_EXCERPT_CHARACTERS = 256
# Compress in independent segments; otherwise a long text mostly matches itself instead of the dictionary.
_SEGMENT_BYTES = 1024
# Frames that barely compress are stored raw, giving the same size for every language. This padding prevents that.
_TAIL_PADDING = b" " * 64
_MARGIN_AT_HALF_SCORE = 0.02


@scratch_scope()
def learn_dictionaries(
    docs: DataFrame, documents_per_language: int = 1000, dictionary_bytes: int = 1 << 17
) -> Dictionaries:
    """Build a raw-content dictionary of at most ``dictionary_bytes`` for each ``lang`` from sampled text.

    Distinct excerpts are sampled by hash from anywhere in up to ``documents_per_language`` documents, so duplicates
    add nothing and the result is deterministic. Rows with no id, no language or no letters contribute no excerpts.
    """
    sample = stable_sample(
        docs.select("doc_id", "lang", sanitize_text().alias("text")),
        "lang",
        documents_per_language,
    )
    excerpt_array = F.regexp_extract_all(
        "text", F.lit(rf"(?s)\p{{L}}.{{0,{_EXCERPT_CHARACTERS - 1}}}"), 0
    )
    excerpts = materialize(
        sample.select("lang", F.explode(excerpt_array).alias("excerpt")).distinct()
    )
    sampled_excerpts = stable_sample(
        excerpts, "lang", -(-dictionary_bytes // _EXCERPT_CHARACTERS), key="excerpt"
    )

    excerpts_by_lang: dict[str, list[str]] = {}
    for lang, _, excerpt in sorted(
        sampled_excerpts.select("lang", hash_uniform("excerpt"), "excerpt").collect()
    ):
        excerpts_by_lang.setdefault(lang, []).append(excerpt)
    return {
        lang: lower_letters(pa.array([" ".join(parts)]))[0]
        .as_py()
        .encode()[:dictionary_bytes]
        for lang, parts in excerpts_by_lang.items()
    }


def _make_compressor(content: bytes, max_dict_size: int) -> zstandard.ZstdCompressor:
    """Create a compressor with the largest dictionary's parameters, so sizes are comparable across languages."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=_SEGMENT_BYTES,
        dict_size=max_dict_size,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per text and one column per compressor."""
    segmented = [
        [
            b" " + text[start : start + _SEGMENT_BYTES] + _TAIL_PADDING
            for start in range(0, len(text), _SEGMENT_BYTES)
        ]
        for text in encoded_texts(lower_letters(texts))
    ]
    sizes = [
        [sum(map(len, map(codec.compress, segments))) for segments in segmented]
        for codec in compressors
    ]
    return np.array(sizes, float).T


def predict_language(
    dictionaries: Dictionaries,
    text: Column | str = "text",
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Predict the language of the full text and return it as a struct column.

    - ``lang_pred``: the language with the smallest compressed size, with ties broken by name.
    - ``margin``: the relative size reduction over the runner-up. If there is only one language, the baseline is
      compression without a dictionary.
    - ``score``: the margin scaled to a confidence between 0 and 1.
    - ``rejected``: whether the margin is below ``min_margin``, e.g. for mixed-language text or unseen scripts.

    Text that is null, empty or has no letters is labelled ``und`` and rejected, with a score and margin of 0. If
    ``dictionaries`` is empty, all other text is also ``und`` but is not rejected, as there is no basis to reject it.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[lang] for lang in languages] + [b""] * (2 - len(languages))

    @F.arrow_udf(
        "struct<lang_pred: string, score: double, margin: double, rejected: boolean>"
    )
    def predict_batch(texts: pa.Array) -> pa.Array:
        compressors = [
            _make_compressor(content, max(map(len, contents))) for content in contents
        ]
        sizes = np.concatenate(
            [_compressed_sizes(chunk, compressors) for chunk in text_slices(texts)]
        )
        best_idx = sizes[:, : max(len(languages), 1)].argmin(axis=1)
        rows = np.arange(len(sizes))
        best_size = sizes[rows, best_idx]
        sizes[rows, best_idx] = np.inf
        runner_up_size = sizes.min(axis=1)

        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        can_predict = has_letters & bool(languages)
        margin = np.where(
            can_predict,
            np.maximum(runner_up_size - best_size, 0) / np.maximum(runner_up_size, 1),
            0.0,
        )
        fields = {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(
                np.where(can_predict, best_idx, len(languages))
            ),
            "score": pa.array(margin / (margin + _MARGIN_AT_HALF_SCORE)),
            "margin": pa.array(margin),
            "rejected": pa.array(~has_letters | can_predict & (margin < min_margin)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return predict_batch(sanitize_text(text))


def identify_languages(
    docs: DataFrame, dictionaries: Dictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id`` and the :func:`predict_language` fields for every row, including duplicates and null ids.

    Texts are never truncated, and no shuffle is required.
    Empty input returns no rows, and other columns are ignored.
    """
    predictions = docs.select(
        "doc_id", predict_language(dictionaries, min_margin=min_margin).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")
