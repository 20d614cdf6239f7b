"""Unsupervised word discovery in unsegmented text, based on character n-gram statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.text import HAN, NON_HAN_WORD
from tickertide.session import materialize

_LETTER_PATTERN = f"[{HAN}A-Za-z]"


def discover_phrases(
    texts: DataFrame,
    max_length: int = 6,
    min_count: int = 5,
    min_cohesion: float = 40.0,
    max_neighbour_share: float = 0.5,
) -> DataFrame:
    """Extract word-like character n-grams from the only column of ``texts`` into a ``phrase`` column.

    An n-gram of up to ``max_length`` characters must pass three checks. Frequency: it occurs at least ``min_count``
    times. Cohesion: for every two-way split, it occurs at least ``min_cohesion`` times as often as expected if the
    parts were independent. Context diversity: no adjacent letter appears in more than ``max_neighbour_share`` of its
    occurrences, which rules out fragments of longer words. Words in space-delimited scripts need only be frequent.
    """
    phrase, count = F.col("phrase"), F.col("count")
    # Every n-gram is a prefix of the longest one at its position, and those repeat enough to be worth pre-aggregating.
    longest_ngrams = F.regexp_extract_all(
        texts.columns[0], F.lit(f"(?=({_LETTER_PATTERN}{{1,{max_length + 1}}}))."), 1
    )
    ngram_counts = materialize(
        texts.select(F.explode(longest_ngrams).alias("longest"))
        .groupBy("longest")
        .count()
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("longest"))))
        .groupBy(F.left("longest", "length").alias("phrase"))
        .agg(F.sum("count").alias("count"))
        .filter(count >= min_count * max_neighbour_share)
    )
    prefix_and_suffix = F.array(
        F.left(phrase, F.length(phrase) - 1), F.substr(phrase, F.lit(2))
    )
    extensions = ngram_counts.select(
        F.explode(prefix_and_suffix).alias("phrase"), count
    )
    max_extension_counts = extensions.groupBy("phrase").agg(F.max(count).alias("bound"))
    total_letters = (
        ngram_counts.filter(F.length(phrase) == 1).agg(F.sum(count)).scalar()
    )
    non_han_words = texts.select(
        F.explode(F.regexp_extract_all(texts.columns[0], F.lit(NON_HAN_WORD), 0)).alias(
            "phrase"
        )
    )
    frequent_words = (
        non_han_words.groupBy("phrase")
        .count()
        .filter(count >= min_count)
        .select("phrase")
    )
    return (
        ngram_counts.filter(
            F.length(phrase).between(2, max_length) & (count >= min_count)
        )
        .join(max_extension_counts, "phrase", "left")
        .filter(F.coalesce("bound", F.lit(0)) <= count * max_neighbour_share)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.length(phrase) - 1)))
        .withColumns(
            {"head": F.left(phrase, "cut"), "tail": F.substr(phrase, F.col("cut") + 1)}
        )
        .join(ngram_counts.toDF("head", "head_count"), "head")
        .join(ngram_counts.toDF("tail", "tail_count"), "tail")
        .groupBy("phrase")
        .agg(F.min(count / F.col("head_count") / F.col("tail_count")).alias("affinity"))
        .filter(F.col("affinity") * total_letters >= min_cohesion)
        .select("phrase")
        .union(frequent_words)
        .distinct()
    )
