"""Multi-pattern substring matching of dictionary terms against text columns.

Lists maintained by users or exchanges are compiled into Aho-Corasick automata. Each text is scanned once per dictionary
shard, regardless of the number and length of its terms. Shards are bounded in size and processed sequentially, so no
machine holds more than one at a time. Vocabularies learnt from the corpus grow with it and use a join instead.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.clock import timestamp_ntz_literal
from tickertide.session import IterationCheckpointer, materialize

# An automaton uses about 50 bytes per character, so a shard takes about 100 MB and fits dozens of markets' stock names.
SHARD_CHARACTERS = 2_000_000


class Dictionary(NamedTuple):
    """Distinct, non-empty terms that apply to texts timestamped from ``since`` (inclusive) to ``until`` (exclusive)."""

    terms: Iterable[str]
    since: datetime = datetime.min
    until: datetime = datetime.max


_Shard = dict[tuple[datetime, datetime], list[str]]


def _shard_dictionaries(
    dictionaries: Iterable[Dictionary], max_characters: int
) -> Iterator[_Shard]:
    """Split terms into shards of at most ``max_characters``, preserving order and grouping by validity period.

    A term that exceeds the limit gets its own shard.
    """
    shard: _Shard = {}
    size = 0
    for terms, since, until in dictionaries:
        for term in terms:
            if shard and size + len(term) > max_characters:
                yield shard
                shard, size = {}, 0
            shard.setdefault((since, until), []).append(term)
            size += len(term)
    yield shard


def _scan(shard: _Shard, text: Column, timestamp: Column) -> Column:
    automata = {period: ahocorasick.Automaton() for period in shard}
    for period, automaton in automata.items():
        for entry in enumerate(shard[period]):
            automaton.add_word(entry[1], entry)
        automaton.make_automaton()

    @F.arrow_udf("array<string>")
    def scan_texts(texts: pa.Array, timestamps: pa.Array) -> pa.Array:
        text_values = texts.fill_null("").to_numpy(zero_copy_only=False)
        ts_values = timestamps.to_numpy(zero_copy_only=False)
        matches = [()] * len(text_values)
        for (since, until), automaton in automata.items():
            for row_index in np.flatnonzero(
                (ts_values >= np.datetime64(since)) & (ts_values < np.datetime64(until))
            ).tolist():
                matches[row_index] = [
                    term
                    for _, term in sorted(
                        {entry for _, entry in automaton.iter(text_values[row_index])}
                    )
                ]
        return pa.array(matches, pa.list_(pa.string()))

    return scan_texts(F.make_valid_utf8(text), timestamp)


def with_matches(
    df: DataFrame,
    text: Column,
    timestamp: Column,
    dictionaries: Iterable[Dictionary],
    shard_characters: int = SHARD_CHARACTERS,
) -> DataFrame:
    """Add ``matches``: the terms found in ``text`` from the dictionary valid at ``timestamp``, in dictionary order.

    Validity periods must not overlap. ``dictionaries`` is consumed once, lazily, as the shards are built.
    """
    shards = _shard_dictionaries(dictionaries, shard_characters)
    checkpointer = IterationCheckpointer()
    df = df.withColumn("matches", _scan(next(shards), text, timestamp))
    for shard in shards:
        df = checkpointer.advance(df).withColumn(
            "matches", F.concat("matches", _scan(shard, text, timestamp))
        )
    return df


def find_terms(
    texts: DataFrame,
    column: str,
    terms: DataFrame,
    shard_characters: int = SHARD_CHARACTERS,
) -> DataFrame:
    """Return each row of ``texts`` once per term that is a substring of ``column``, including nested matches.

    ``terms`` must have a single column, which is appended to the result.
    """
    (term_col,) = terms.columns
    distinct_terms = (
        row[0]
        for row in terms.filter(F.col(term_col) != "")
        .distinct()
        .toLocalIterator(prefetchPartitions=True)
    )
    matched = with_matches(
        texts,
        F.col(column),
        timestamp_ntz_literal(datetime.min),
        [Dictionary(distinct_terms)],
        shard_characters,
    )
    return matched.select(*texts.columns, F.explode("matches").alias(term_col))


def join_terms(
    texts: DataFrame, column: str, terms: DataFrame, width: int = 4
) -> DataFrame:
    """Return the same rows as :func:`find_terms` for a vocabulary of any size, without collecting it to the driver.

    Character n-grams of up to ``width`` characters are joined to term prefixes, and each candidate is verified with
    a substring check. Candidates are keyed by a hash of the text, so the text itself is shuffled at most once.
    """
    (term_col,) = terms.columns
    term_prefixes = materialize(
        terms.filter(F.col(term_col) != "")
        .distinct()
        .withColumn("_run", F.substring(term_col, 1, width))
    )
    hashed_texts = texts.withColumn("_digest", F.unhex(F.sha2(column, 256)))
    longest_ngrams = F.array_distinct(
        F.regexp_extract_all(column, F.lit(f"(?s)(?=(.{{1,{width}}}))."), 1)
    )
    ngram_prefixes = F.array(
        *(F.substring("_longest", 1, length) for length in range(1, width + 1))
    )
    ngrams = hashed_texts.select(
        "_digest", F.explode_outer(longest_ngrams).alias("_longest")
    )
    candidates = (
        ngrams.withColumn("_run", F.explode(ngram_prefixes))
        .join(term_prefixes, "_run")
        .select("_digest", term_col)
        .distinct()
    )
    return (
        hashed_texts.join(candidates, "_digest")
        .filter(F.contains(column, term_col))
        .select(*texts.columns, term_col)
    )
