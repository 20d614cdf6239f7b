"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.llm.buffers import encoded_texts
from tickertide.llm.corpus import sanitize_text
from tickertide.llm.hamming import find_near_duplicate_edges
from tickertide.llm.pigeonhole import BITS, bit_matrix
from tickertide.operators.graphs import connected_components
from tickertide.session import materialize, scratch_scope

_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += bit_matrix(hash_batch).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the full text's 64-bit SimHash as a bigint. A bit is 1 if set in the XXH64 of over half the shingles.

    Shingles are ``shingle_words`` words joined by a space, with ASCII letters lowercased. Duplicate shingles are
    counted, and a shorter text forms a single shingle. Null text or text without words hashes to 0.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded_texts(texts)],
            pa.int64(),
        )

    return compute_fingerprints(sanitize_text(text))


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, **search_options: int
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Expects materialized rows of ``doc_id`` and ``fingerprint``. Fingerprints are deduplicated before being passed to
    :func:`~tickertide.llm.hamming.find_near_duplicate_edges`.
    """
    with scratch_scope() as persist:
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        components = materialize(
            connected_components(
                find_near_duplicate_edges(nodes, max_distance, **search_options)
            )
        )
        assignments = nodes.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        assignments = assignments.withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        component_ids = materialize(
            assignments.groupBy("component").agg(
                F.min("first_id").alias("component_id")
            )
        )
        component_lookup = persist(
            assignments.join(component_ids, "component").select(
                "fingerprint", "component_id"
            )
        )
    return fingerprints.join(component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    **search_options: int,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` (see :func:`simhash`) and ``component_id``.

    The search is exact: all fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is
    the minimum id in the row's connected component, including its own. Null and empty texts have fingerprint 0 and are
    matched as usual. All rows are retained, including duplicates. Rows with a null id are still matched; a component
    with only null ids has a null ``component_id``. Long texts use every shingle, and a tie for a bit resolves to 0.
    Empty input returns no rows, and other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return fingerprint_components(fingerprints, max_distance, **search_options)
