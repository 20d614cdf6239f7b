"""Suggest new watch list keywords by comparing phrase distributions across news clusters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.models.topics import (
    NUM_CLUSTERS,
    compute_phrase_distribution,
    discover_topics_and_phrases,
)
from tickertide.operators.keywords import (
    backdate_latest_version,
    build_watch_list_versions,
)
from tickertide.operators.matching import find_terms, join_terms
from tickertide.operators.ordering import top_n_per_key
from tickertide.session import materialize

SUGGESTIONS_PER_KEYWORD = 5


def _build_phrase_profiles(
    assignments: DataFrame, phrases: DataFrame, clusters: int
) -> DataFrame:
    """Compute each phrase's cluster distribution (``spread``), main ``topic`` and feed similarity (``blandness``)."""
    shares = [
        F.max(F.when(F.col("cluster") == i, F.col("share")).otherwise(0.0))
        for i in range(clusters)
    ]
    feed_shares = assignments.groupBy("cluster").agg(
        (F.count("*") / assignments.count()).alias("feed_share")
    )
    return (
        compute_phrase_distribution(assignments, phrases, "topic", "cluster")
        .withColumn(
            "in_topic", F.sum("texts").over(Window.partitionBy("phrase", "topic"))
        )
        .join(feed_shares, "cluster")
        .groupBy("phrase", "total")
        .agg(
            F.array(shares).alias("spread"),
            F.max(F.struct("in_topic", "topic"))["topic"].alias("topic"),
            F.round(F.sum(F.sqrt(F.col("share") * F.col("feed_share"))), 9).alias(
                "blandness"
            ),
        )
    )


def _drop_redundant_phrases(profiles: DataFrame) -> DataFrame:
    """Drop phrases that contain another phrase from the same topic."""
    containing_phrases = profiles.select(F.col("phrase").alias("longer"), "topic")
    substring_matches = join_terms(
        containing_phrases, "longer", profiles.select("phrase")
    ).filter(F.col("longer") != F.col("phrase"))
    redundant = substring_matches.join(
        profiles, ["phrase", "topic"], "left_semi"
    ).select(F.col("longer").alias("phrase"))
    return profiles.join(redundant, "phrase", "left_anti")


def _find_similar_phrases(
    candidates: DataFrame, keywords: pa.Table, n: int, clusters: int
) -> DataFrame:
    """Return each batch's top ``n`` phrases per keyword, by the Bhattacharyya coefficient of their distributions.

    A phrase must share the keyword's topic and be more similar to it than to the overall feed, beyond sampling noise.
    """

    def sqrt_distributions(profiles: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.sqrt(np.array(profiles["spread"].to_pylist()).reshape(-1, clusters))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("total", "descending"), ("phrase", "ascending")])
            phrase_vectors = sqrt_distributions(batch)
            topics = batch["topic"].to_numpy()
            thresholds = (
                batch["blandness"].to_numpy() + batch["total"].to_numpy() ** -0.5
            )
            for keyword, topic, keyword_vector in zip(
                keywords["phrase"],
                keywords["topic"].to_numpy(),
                sqrt_distributions(keywords),
            ):
                similarity = (phrase_vectors @ keyword_vector).round(9)
                eligible_indices = np.flatnonzero(
                    (topics == topic) & (similarity > thresholds)
                )
                top_indices = eligible_indices[
                    np.argsort(-similarity[eligible_indices], kind="stable")[:n]
                ]
                matches = (
                    batch.select(["phrase", "total"])
                    .append_column("similarity", pa.array(similarity))
                    .take(top_indices)
                )
                yield matches.append_column(
                    "keyword", pa.repeat(keyword, len(top_indices))
                )

    matches = candidates.mapInArrow(
        search_partition,
        "phrase string, total bigint, similarity double, keyword string",
    )
    return matches.withColumnsRenamed({"phrase": "suggestion", "total": "texts"})


def suggest_keywords(
    stories: DataFrame,
    keyword_files: DataFrame,
    n: int = SUGGESTIONS_PER_KEYWORD,
    clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Suggest up to ``n`` related, unwatched phrases for each keyword in the latest watch list found in the news.

    Phrases containing a watched keyword or a shorter phrase from the same topic are excluded, as they add no hits.
    """
    latest_watch_list = build_watch_list_versions(
        backdate_latest_version(keyword_files)
    )
    watched = materialize(
        latest_watch_list.select(F.explode("keywords").alias("keyword"))
    )
    assignments, phrases = discover_topics_and_phrases(
        materialize(stories.select("digest")), clusters
    )
    unwatched = phrases.join(
        find_terms(phrases, "phrase", watched), "phrase", "left_anti"
    )
    profiles = materialize(
        _build_phrase_profiles(assignments, unwatched.union(watched), clusters)
    )
    watched_phrases = watched.toDF("phrase")
    keyword_profiles = profiles.join(watched_phrases, "phrase", "left_semi")
    unwatched_profiles = profiles.join(watched_phrases, "phrase", "left_anti")
    candidates = _find_similar_phrases(
        _drop_redundant_phrases(unwatched_profiles),
        keyword_profiles.toArrow(),
        n,
        clusters,
    )
    suggestions = top_n_per_key(
        candidates,
        ["keyword"],
        [F.desc("similarity"), F.desc("texts"), "suggestion"],
        n,
    )
    return suggestions.select("keyword", "place", "suggestion", "similarity", "texts")
