"""Forum activity, title novelty and term statistics, derived from the ``forum_titles`` input table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.clock import capture_day
from tickertide.functions.text import han_terms
from tickertide.operators.forum import titles_as_comments
from tickertide.operators.ordering import top_n_per_key
from tickertide.session import materialize

MIN_CROSS_POSTED_STOCKS = 3
TERMS_PER_STOCK = 10

# 2^14 buckets give distinct counts with a standard error of about 0.8%, in at most 16 KB.
_SKETCH_PRECISION = 14


def title_debuts(forum_titles: DataFrame) -> DataFrame:
    """Return the first-seen ``day`` for each stock and title."""
    return (
        titles_as_comments(forum_titles)
        .groupBy("code", "title")
        .agg(F.min("day").alias("day"))
    )


def fresh_titles(
    forum_titles: DataFrame, first_seen: DataFrame | None = None
) -> DataFrame:
    """Count crawls, distinct titles and previously unseen titles per day and stock.

    If ``first_seen`` is :func:`title_debuts` over the full history, ``forum_titles`` only needs to cover the target days.
    """
    title_counts = (
        titles_as_comments(forum_titles)
        .groupBy("day", "code")
        .agg(F.count_distinct("title").alias("titles"))
    )
    first_seen = title_debuts(forum_titles) if first_seen is None else first_seen
    new_title_counts = first_seen.groupBy("day", "code").agg(
        F.count("*").alias("fresh_titles")
    )
    crawl_counts = forum_titles.groupBy(capture_day(), "code").agg(
        F.count_distinct("ingest_ts").alias("crawls")
    )
    return (
        crawl_counts.join(title_counts, ["day", "code"], "left")
        .join(new_title_counts, ["day", "code"], "left")
        .fillna(0, ["titles", "fresh_titles"])
        .withColumn("fresh_share", F.try_divide("fresh_titles", "titles"))
    )


def find_cross_posted_titles(
    forum_titles: DataFrame, min_stocks: int = MIN_CROSS_POSTED_STOCKS
) -> DataFrame:
    """Return the titles seen under at least ``min_stocks`` stocks on the same day.

    Few titles qualify, so candidates are prefiltered by hash before their full text is compared. Hash collisions
    can add false positives to the candidates but cannot cause false negatives.
    """
    hashed_titles = titles_as_comments(forum_titles).withColumn(
        "mark", F.xxhash64("day", "title")
    )
    stock_counts = hashed_titles.groupBy("mark").agg(
        F.count_distinct("code").alias("stocks")
    )
    candidates = hashed_titles.join(
        materialize(stock_counts.filter(F.col("stocks") >= min_stocks)),
        "mark",
        "left_semi",
    )
    occurrences = candidates.select("title_id", "ingest_ts", "code", "title").distinct()
    return (
        occurrences.groupBy(capture_day(), "title")
        .agg(
            F.sort_array(F.collect_set("code")).alias("codes"),
            F.count("*").alias("sightings"),
            F.min("ingest_ts").alias("first_seen"),
        )
        .filter(F.size("codes") >= min_stocks)
        .select(
            "day",
            "title",
            F.size("codes").cast("bigint").alias("stock_count"),
            "codes",
            "sightings",
            "first_seen",
        )
    )


def find_distinctive_terms(
    forum_titles: DataFrame, n: int = TERMS_PER_STOCK
) -> DataFrame:
    """Return each stock's top ``n`` terms by TF-IDF, treating its distinct titles as one document."""
    titles = titles_as_comments(forum_titles)
    term_freq = (
        titles.select("code", "title")
        .distinct()
        .select("code", F.explode(F.array_distinct(han_terms("title"))).alias("term"))
        .groupBy("code", "term")
        .agg(F.count("*").alias("title_count"))
    )
    # Count on the column rather than the rows so both uses of ``term_freq`` share a plan and it is computed once.
    doc_freq = term_freq.groupBy("term").agg(
        F.count_if(F.col("title_count") > 0).alias("stock_count")
    )
    tf_idf = F.col("title_count") * F.log(
        titles.agg(F.count_distinct("code")).scalar() / F.col("stock_count")
    )
    scored_terms = term_freq.join(doc_freq, "term").withColumn("score", tf_idf)
    top_terms = top_n_per_key(
        scored_terms, ["code"], [F.desc(F.round("score", 6)), "term"], n
    )
    return top_terms.select(
        "code", "place", "term", "title_count", "stock_count", "score"
    )


def title_sketches(forum_titles: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the titles per stock and month."""
    month = F.substring(F.col("day").cast("string"), 1, 7).alias("month")
    # Hash titles first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("title"), _SKETCH_PRECISION).alias("sketch")
    return titles_as_comments(forum_titles).groupBy("code", month).agg(sketch)


def estimate_distinct_titles(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct titles per stock and month, with ``ALL`` totals for each dimension."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_titles")
    return sketches.cube("code", "month").agg(estimate).fillna("ALL", ["code", "month"])


def find_frequent_terms(
    forum_titles: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find the terms that make up at least ``min_share`` of each day's term occurrences, using a fixed-size sketch.

    ``estimate`` never undercounts, and overcounts by at most ``max_error`` times the day's ``total_terms``. There are
    therefore no false negatives, and a false positive is at most ``max_error`` below ``min_share``.
    """
    # The sketch's relative error is below 3.5 / map size, and its maximum load factor is 0.75.
    max_items_tracked = math.ceil(3 / max_error)
    k = math.ceil(1 / (min_share - max_error))
    terms = (
        titles_as_comments(forum_titles)
        .select("title_id", "day", "title")
        .distinct()
        .select("day", F.explode(han_terms("title")).alias("term"))
    )
    top_terms = F.call_function(
        "approx_top_k", F.col("term"), F.lit(k), F.lit(max(max_items_tracked, k))
    )
    return (
        terms.groupBy("day")
        .agg(top_terms.alias("leaders"), F.count("*").alias("total_terms"))
        .select("day", F.inline("leaders").alias("term", "estimate"), "total_terms")
        .filter(F.col("estimate") / F.col("total_terms") >= min_share)
    )
