"""Watch list keyword analysis: shadowing, co-occurrence and burst detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.operators.keywords import match_keywords, backdate_latest_version
from tickertide.session import materialize

BASELINE_DAYS = 7


def compute_keyword_shadowing(
    stories: DataFrame, keyword_files: DataFrame
) -> DataFrame:
    """Count story matches per day and keyword: total, top-priority, and shadowed by a keyword earlier in the list."""
    matched_stories = match_keywords(stories, keyword_files)
    matches = matched_stories.select(
        "day", F.posexplode_outer("matches").alias("standing", "keyword")
    )
    return (
        matches.filter(F.col("keyword").isNotNull())
        .groupBy("day", "keyword")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("standing") == 0).alias("wins"),
            F.count_if(F.col("standing") > 0).alias("shadowed"),
        )
    )


def compute_keyword_cooccurrence(
    stories: DataFrame, keyword_files: DataFrame
) -> DataFrame:
    """Compute the story count and ``lift`` for each co-occurring keyword pair in the latest watch list.

    Stories are pre-aggregated by distinct keyword set, so only those sets are exploded. Their size is bounded by the
    watch list, and every generated pair appears in the result.
    """
    matched_stories = match_keywords(stories, backdate_latest_version(keyword_files))
    keyword_sets = materialize(
        matched_stories.groupBy(F.sort_array("matches").alias("keywords")).agg(
            F.count("*").alias("stories")
        )
    )
    exploded = keyword_sets.select(
        "*", F.posexplode("keywords").alias("index", "keyword_a")
    )
    keyword_counts = exploded.groupBy("keyword_a").agg(
        F.sum("stories").alias("count_a")
    )
    remaining_keywords = F.slice("keywords", F.col("index") + 2, F.size("keywords"))
    pair_counts = (
        exploded.select(
            "keyword_a", F.explode(remaining_keywords).alias("keyword_b"), "stories"
        )
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("stories").alias("together"))
    )
    lift = (
        F.col("together")
        / F.col("count_a")
        * keyword_sets.agg(F.sum("stories")).scalar()
        / F.col("count_b")
    )
    return (
        pair_counts.join(keyword_counts, "keyword_a")
        .join(keyword_counts.toDF("keyword_b", "count_b"), "keyword_b")
        .select(
            "keyword_a",
            "keyword_b",
            "together",
            "count_a",
            "count_b",
            lift.alias("lift"),
        )
    )


def score_keyword_bursts(
    frequencies: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the z-score of each keyword's daily frequency against the prior calendar days. Missing days count as 0."""
    baseline_window = (
        Window.partitionBy("target")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    # Use exact integer sums so that a constant baseline has a variance of exactly 0.
    frequency = F.col("frequency").cast("decimal(14,0)")
    total = F.coalesce(F.sum(frequency).over(baseline_window), F.lit(0)).cast(
        "decimal(18,0)"
    )
    sum_squares = F.coalesce(
        F.sum(frequency * frequency).over(baseline_window), F.lit(0)
    )
    variance = (baseline_days * sum_squares - total * total).cast("double") / (
        baseline_days * (baseline_days - 1)
    )
    return frequencies.withColumns(
        {
            "baseline_mean": total.cast("double") / baseline_days,
            "baseline_sd": F.sqrt(variance),
        }
    ).withColumn(
        "z_score",
        F.try_divide(F.col("frequency") - F.col("baseline_mean"), F.col("baseline_sd")),
    )
