"""Group spelling variants in a corpus by mapping each word to a much more frequent word at edit distance 1.

Neighbours are found by :mod:`~tickertide.llm.trie_frontier`. Only built-in DataFrame functions are used, so words are
never collected to the driver or sent to a Python worker.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.corpus import sanitize_text
from tickertide.llm.trie_frontier import find_one_edit_neighbours
from tickertide.session import IterationCheckpointer, materialize, scratch_scope

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTER = r"[A-Za-z\xC0-\xFF]"
# Shorter words are nearly all one edit away from some unrelated word.
MIN_LENGTH = 5


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing ASCII.

    Null and empty texts produce no rows. Duplicate rows and rows with a null id are processed as usual.
    """
    match = F.explode_outer(
        F.regexp_extract_all(
            sanitize_text(), F.lit(f"{letter_pattern}{{{min_length},}}"), 0
        )
    )
    tokens = docs.select("doc_id", match.alias("run")).filter(F.col("run").isNotNull())
    return tokens.select(
        "doc_id", F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    )


def _with_canonical_forms(vocabulary: DataFrame, dominance: float) -> DataFrame:
    neighbour_counts = find_one_edit_neighbours(vocabulary).join(
        vocabulary.toDF("neighbour", "n"), "neighbour"
    )
    most_frequent = F.min(F.struct((-F.col("n")).alias("minus_n"), "neighbour")).alias(
        "commonest"
    )
    neighbour_stats = neighbour_counts.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent
    )
    form_count = -F.col("commonest.minus_n")
    is_variant = form_count >= dominance * F.col("n")
    return vocabulary.join(neighbour_stats, "word", "left").select(
        "word",
        F.when(is_variant, F.col("commonest.neighbour")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, form_count).alias("form_n"),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` with a non-null ``form`` by pointer jumping, doubling hops each round."""
    checkpointer = IterationCheckpointer()
    roots = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = roots.join(roots.toDF("root", "beyond"), "root", "left")
        updated = checkpointer.advance(
            joined.select("word", F.coalesce("beyond", "root").alias("root"), "beyond")
        )
        roots = updated.drop("beyond")
        if updated.filter(F.col("beyond").isNotNull()).isEmpty():
            return roots


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency and ``n_near`` is the number of words at edit distance 1. ``form`` is the most
    frequent of those, with ties broken lexicographically, if its count ``form_n`` is at least ``dominance * n``;
    otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if ``form`` is null.

    Null words are ignored and long words are never truncated. Empty input returns no rows, and other columns are
    ignored. Counts use map-side aggregation, so even a very frequent word is shuffled only once per task.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    with scratch_scope() as persist:
        counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
        # Combine the filters to prevent predicate pushdown, so length is checked per word rather than per occurrence.
        vocabulary = materialize(
            counts.filter(
                F.when(F.col("n") >= min_count, F.length("word")) >= min_length
            )
        )
        with scratch_scope() as persist_forms:
            forms = persist_forms(_with_canonical_forms(vocabulary, dominance))
        result = forms.join(_resolve_roots(forms), "word", "left")
        return persist(
            result.select(
                "word",
                "form",
                F.coalesce("root", "word").alias("root"),
                "n",
                "n_near",
                "form_n",
            )
        )
