"""Topic modelling and daily focus event detection over the full news feed."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.arrays import collect_in_order, evaluate_once, or_empty
from tickertide.functions.text import NON_HAN_WORD, han_terms, strip
from tickertide.models.clusters import fit_centroids, nearest_centroid
from tickertide.models.phrases import discover_phrases
from tickertide.operators.matching import join_terms
from tickertide.operators.ordering import top_n_per_key, last_row_per_key
from tickertide.session import materialize, run_concurrently
from tickertide.sources.inputs import create_empty_df

NUM_CLUSTERS = 40
FOCUS_EVENTS_PER_DAY = 5
PHRASES_PER_TOPIC = 5

_NUM_FEATURES = 1 << 13
_MIN_TOPICS = 8
_MIN_SIMILARITY = 0.15
_MAX_TOPIC_SHARE = 0.4


def _hash_terms() -> Column:
    """Hash the Chinese character bigrams and non-Han words in ``digest``, falling back to the whole text."""
    terms = F.concat(
        han_terms("digest"),
        F.regexp_extract_all(F.lower("digest"), F.lit(NON_HAN_WORD), 0),
    )
    non_empty_terms = evaluate_once(
        terms,
        lambda tokens: F.when(F.size(tokens) > 0, tokens).otherwise(
            F.array(strip("digest"))
        ),
    )
    return F.sort_array(
        F.array_distinct(
            F.transform(
                non_empty_terms, lambda term: F.pmod(F.hash(term), F.lit(_NUM_FEATURES))
            )
        )
    )


def _collect_bin_counts(df: DataFrame, bin_index: Column, num_bins: int) -> np.ndarray:
    counts = df.groupBy(bin_index).count().toArrow()
    return np.bincount(*(column.to_numpy() for column in counts.columns), num_bins)


def _merge_clusters(
    sizes: np.ndarray, term_counts: np.ndarray, doc_freq: np.ndarray
) -> list[int]:
    """Return a topic ID per cluster by agglomeratively merging clusters with similar overrepresented terms."""
    residuals = (term_counts - np.outer(sizes, doc_freq)) / np.sqrt(doc_freq)
    topics = np.arange(len(sizes))
    while len(topic_ids := np.unique(topics)) > _MIN_TOPICS:
        profiles = np.array(
            [residuals[topics == topic_id].sum(axis=0) for topic_id in topic_ids]
        )
        profiles /= np.linalg.norm(profiles, axis=1, keepdims=True).clip(1e-12)
        shares = np.bincount(topics, sizes)[topic_ids] / sizes.sum()
        similarities = np.triu(profiles @ profiles.T, 1) * (
            np.add.outer(shares, shares) <= _MAX_TOPIC_SHARE
        )
        if similarities.max() < _MIN_SIMILARITY:
            break
        target, source = np.unravel_index(similarities.argmax(), similarities.shape)
        topics[topics == topic_ids[source]] = topic_ids[target]
    return np.unique(topics, return_inverse=True)[1].tolist()


def assign_topics(
    stories: DataFrame, num_clusters: int = NUM_CLUSTERS, max_doc_freq: float = 0.05
) -> DataFrame:
    """Assign each distinct ``digest`` a ``cluster``, its similarity to the centroid (``closeness``) and a ``topic``.

    Clustering uses spherical k-means on TF-IDF vectors. Terms with a relative document frequency above
    ``max_doc_freq`` are treated as boilerplate and get a near-zero weight. K-means splits large topics, so similar
    clusters are merged afterwards. Only blank texts get no topic.
    """
    texts = stories.select("digest").filter(strip("digest") != "").distinct()
    hashed = materialize(texts.withColumn("slots", _hash_terms()))
    if not (num_docs := hashed.count()):
        return create_empty_df(
            stories.sparkSession,
            "digest string, cluster int, closeness double, topic int",
        )

    term_index = F.explode("slots").alias("slot")
    doc_freq = (
        _collect_bin_counts(hashed.select(term_index), F.col("slot"), _NUM_FEATURES) + 1
    ) / (num_docs + 1)
    weights = np.where(doc_freq > max_doc_freq, 0.01, -np.log(doc_freq))
    nearest = nearest_centroid(
        weights, fit_centroids(hashed, weights, num_clusters)
    ).alias("nearest")
    clustered = materialize(
        hashed.select("*", nearest).select("digest", "slots", "nearest.*")
    )

    sizes = _collect_bin_counts(clustered, F.col("cluster"), num_clusters)
    flat_index = F.col("cluster") * _NUM_FEATURES + F.col("slot")
    term_counts = _collect_bin_counts(
        clustered.select("cluster", term_index),
        flat_index,
        num_clusters * _NUM_FEATURES,
    ).reshape(num_clusters, -1)
    cluster_to_topic = np.zeros(num_clusters, int)
    cluster_to_topic[sizes > 0] = _merge_clusters(
        sizes[sizes > 0], term_counts[sizes > 0], doc_freq
    )
    return clustered.drop("slots").withColumn(
        "topic", F.get(F.lit(cluster_to_topic.tolist()), F.col("cluster"))
    )


def discover_topics_and_phrases(
    stories: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> list[DataFrame]:
    """Run topic assignment and phrase discovery concurrently on the stories' distinct texts."""
    return run_concurrently(
        stories.sparkSession,
        lambda: assign_topics(stories, num_clusters),
        lambda: materialize(discover_phrases(stories.select("digest").distinct())),
    )


def compute_phrase_distribution(
    assignments: DataFrame, phrases: DataFrame, *group_cols: str
) -> DataFrame:
    """Count the ``texts`` containing each phrase per group, with each group's ``share`` of the phrase's ``total``."""
    counts = (
        join_terms(assignments, "digest", phrases)
        .groupBy("phrase", *group_cols)
        .agg(F.count("*").alias("texts"))
    )
    with_totals = counts.withColumn(
        "total", F.sum("texts").over(Window.partitionBy("phrase"))
    )
    return with_totals.withColumn("share", F.col("texts") / F.col("total"))


def detect_focus_events(
    stories: DataFrame, n: int = FOCUS_EVENTS_PER_DAY, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each day's top ``n`` trending topics, with their key phrases and that day's most representative story.

    ``surprise`` is the Poisson z-score of a topic's daily story count against the count expected from its overall
    share. Ranking by it prevents consistently large topics from coming first every day.
    """
    stories = materialize(stories.select("day", "item_id", "digest"))
    assignments, phrases = discover_topics_and_phrases(stories, num_clusters)
    phrase_order = [F.desc(F.col("texts") * F.col("share")), "phrase"]
    top_phrases = top_n_per_key(
        compute_phrase_distribution(assignments, phrases, "topic"),
        ["topic"],
        phrase_order,
        PHRASES_PER_TOPIC,
    )
    labels = top_phrases.groupBy("topic").agg(
        collect_in_order(F.col("phrase"), ["place"]).alias("phrases")
    )

    stories_with_topics = stories.join(assignments, "digest")
    events = last_row_per_key(
        stories_with_topics,
        ["day", "topic"],
        ["closeness", -F.col("item_id")],
        F.count("*").alias("stories"),
    )

    def sum_stories(*keys: str) -> Column:
        return F.sum("stories").over(Window.partitionBy(*keys))

    expected = sum_stories("day") / sum_stories() * sum_stories("topic")
    scored = events.withColumn(
        "surprise", (F.col("stories") - expected) / F.sqrt(expected)
    )
    return (
        top_n_per_key(scored, ["day"], [F.desc("surprise"), "topic"], n)
        .join(labels, "topic", "left")
        .withColumn("phrases", or_empty("phrases"))
        .select(
            "day",
            "place",
            "topic",
            "phrases",
            "stories",
            "surprise",
            "item_id",
            "digest",
        )
    )
