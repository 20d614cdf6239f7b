"""Corpus table access, plus column expressions and row selection helpers shared across operators."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.operators.ordering import first_row_per_key
from tickertide.session import materialize
from tickertide.sources.inputs import input_path

# ASCII whitespace: space, and tab through carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

MAX_CLASSES = 1000

# An 8 MB filter, which keeps the false positive rate low for up to about ten million ids.
BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_ID = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables.

    The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
    ``pages`` (page_id, url) and ``benchmark`` (item_id, text).
    """
    return spark.read.parquet(input_path(data_dir, name))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def assign_fold(n_folds: int) -> Column:
    """Return a document's evaluation fold: the CRC-32 of its id as a decimal string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def stable_sample(
    df: DataFrame, label: str, limit: int, key: str = "doc_id"
) -> DataFrame:
    """Return a stratified sample of at most ``limit`` rows per ``label`` value, independent of partitioning.

    The rows with the smallest hashes of ``key`` are selected. About twice ``limit`` hashes per class are collected
    to find the cutoff, which is then applied as a filter, so no row is shuffled regardless of class size. Rows with
    a null label or key are dropped. Raises ``ValueError`` if there are more than ``MAX_CLASSES`` distinct labels.
    """
    df = df.dropna(subset=[label, key])
    key_hash = hash_uniform(key)
    class_sizes = dict(df.groupBy(label).count().limit(MAX_CLASSES + 1).collect())
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} different values")

    def lookup_by_class(mapping: Mapping) -> Column:
        return F.create_map(
            *(F.lit(item) for entry in mapping.items() for item in entry)
        )[F.col(label)]

    if not class_sizes:
        return df
    candidates = (
        df.filter(key_hash * lookup_by_class(class_sizes) < 2 * limit + 50)
        .groupBy(label, key_hash)
        .count()
    )
    remaining = dict.fromkeys(class_sizes, limit)
    cutoffs = dict.fromkeys(class_sizes, -1.0)
    for label_value, hash_value, count in sorted(candidates.collect()):
        remaining[label_value] -= count
        if remaining[label_value] >= 0:
            cutoffs[label_value] = hash_value
    return df.filter(key_hash <= lookup_by_class(cutoffs))


def labelled_sample(df: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the rows of at most ``limit`` documents per class, with ``label`` joined from ``labels`` (doc_id, label).

    Labels other than 0 and 1 are ignored, duplicate labels count once, and a document with both labels appears
    in both classes. The sampled labels are broadcast, as there are at most twice ``limit`` of them.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    return df.join(
        F.broadcast(stable_sample(valid_labels, "label", limit).distinct()), "doc_id"
    )


def split_by_bloom_filter(
    df: DataFrame, ids: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``doc_id`` is possibly in ``ids`` and definitely not.

    The ids are aggregated into a blocked Bloom filter, where each sets a few bits of one 64-bit word. The filter is
    broadcast, as it has at most ``filter_words`` rows regardless of the number of ids. A saturated filter rules out
    fewer rows, and ``filter_words=0`` rules out none.
    """
    if not filter_words:
        return df, df.limit(0)
    digest = F.xxhash64(F.col("doc_id").cast("bigint"))
    word_idx = F.shiftrightunsigned(digest, 6 * _BITS_PER_ID) % filter_words
    bit_positions = (
        F.shiftrightunsigned(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_ID)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)

    bloom_filter = ids.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
    probes = df.select(
        F.struct("*").alias("row"), word_idx.alias("word"), mask.alias("mask")
    )
    joined = probes.join(F.broadcast(bloom_filter), "word", "left")
    might_contain = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return joined.filter(might_contain).select("row.*"), joined.filter(
        ~might_contain
    ).select("row.*")


def select_documents(
    docs: DataFrame, selection: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return each document, with all columns, repeated by its total ``copies`` in ``selection`` (doc_id, copies).

    Rows with a null id cannot be selected and are dropped. Rows with the same id are deduplicated by keeping the
    longest text; among identical texts, the row whose JSON sorts first is kept. Duplicate ids are detected from the
    id column alone, and only their rows are compared, first within each task.

    A document with one row and one requested copy skips the shuffle if :func:`split_by_bloom_filter` separates it
    from the others; ``filter_words`` never changes the result. The other texts are shuffled once and never sorted, in
    a hash join whose skewed keys Spark can split.
    """
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    requested = selection.filter(F.col("copies") > 0).select(
        "doc_id", "copies", F.lit(0).alias("rows")
    )
    counts = requested.unionByName(
        rows.select("doc_id", F.lit(0).alias("copies"), F.lit(1).alias("rows"))
    )
    totals = counts.groupBy("doc_id").agg(
        F.sum("copies").cast("int").alias("copies"), F.sum("rows").alias("rows")
    )
    changes = materialize(totals.filter("rows > 1 OR rows = 1 AND copies != 1"))
    candidates, unchanged = split_by_bloom_filter(rows, changes, filter_words)

    duplicates = materialize(
        rows.join(materialize(changes.filter("rows > 1 AND copies > 0")), "doc_id")
    )
    order_by = [
        -F.coalesce(F.octet_length("row.text"), F.lit(-1)),
        F.xxhash64("row.text"),
        F.to_json("row"),
    ]
    joined = candidates.join(changes.hint("shuffle_hash"), "doc_id", "left").fillna(
        1, ["copies", "rows"]
    )
    selected = joined.filter("rows = 1 AND copies > 0").unionByName(
        first_row_per_key(duplicates, ["doc_id"], order_by)
    )
    repeated = selected.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return unchanged.select("row.*").union(repeated.select("row.*"))
