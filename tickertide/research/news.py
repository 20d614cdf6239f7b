"""News analysis: stock mentions, rank reactions, co-mention graphs and story threads."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertide.functions.stocks import UNKNOWN_NAME
from tickertide.functions.text import strip
from tickertide.operators.communities import find_communities
from tickertide.operators.graphs import (
    connected_components,
    count_neighbours,
    group_pagerank,
)
from tickertide.operators.matching import find_terms
from tickertide.operators.timeline import asof_join
from tickertide.session import materialize, scratch_scope, run_concurrently

REACTION_DELAY = timedelta(hours=1)
REACTION_HORIZON = timedelta(hours=24)

_SECTOR_COLUMNS = ["code", "sector", "sector_size", "modularity"]


def find_stock_mentions(stories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per story and mentioned stock, with the longest matching name from the ranking history."""
    stock_names = materialize(
        snapshots.select("code", "name")
        .filter(F.col("name") != UNKNOWN_NAME)
        .distinct()
    )
    longest_name = F.min_by("name", F.struct(-F.length("name"), "name")).alias("name")
    return (
        find_terms(
            stories.select("item_id", "day", "ingest_ts", "digest"),
            "digest",
            stock_names.select("name"),
        )
        .join(stock_names, "name")
        .groupBy("item_id", "code", "day", "ingest_ts")
        .agg(longest_name)
    )


def compute_rank_reaction(
    mentions: DataFrame,
    snapshots: DataFrame,
    delay: timedelta = REACTION_DELAY,
    horizon: timedelta = REACTION_HORIZON,
) -> DataFrame:
    """Compare a stock's last rank before each mention with its first rank at least ``delay`` after it.

    Both ranks must fall within ``horizon`` of the mention.
    """
    grouped_ranks = snapshots.filter(F.col("rank").isNotNull()).groupBy(
        "code", "ingest_ts"
    )
    first_last_ranks = grouped_ranks.agg(
        F.max_by("rank", "row_id").alias("last"),
        F.min_by("rank", "row_id").alias("first"),
    )
    mention_keys = mentions.select("item_id", "code", "ingest_ts")
    event_ts = F.col("ingest_ts")
    ranks, events = run_concurrently(
        mentions.sparkSession,
        lambda: materialize(first_last_ranks),
        lambda: materialize(mention_keys),
    )
    ranks_before = asof_join(
        events, ranks, "code", event_ts, ["ingest_ts", "last"], horizon, "before"
    )
    ranks_after = asof_join(
        events,
        ranks,
        "code",
        event_ts + delay,
        ["ingest_ts", "first"],
        horizon - delay,
        "after",
        forward=True,
    )
    return ranks_before.join(ranks_after, events.columns).select(
        *events.columns,
        F.col("before.last").alias("rank_before"),
        F.col("after.first").alias("rank_after"),
        (F.col("before.last") - F.col("after.first")).alias("climb"),
    )


def _count_co_mentions(mentions: DataFrame) -> DataFrame:
    """Return each distinct set of two or more ``codes`` mentioned in a story, with its story count as ``weight``."""
    story_codes = mentions.groupBy("item_id").agg(
        F.sort_array(F.collect_set("code")).alias("codes")
    )
    co_mentions = story_codes.filter(F.size("codes") > 1)
    return co_mentions.groupBy("codes").agg(
        F.min("item_id").alias("group"), F.count("*").alias("weight")
    )


def compute_news_centrality(mentions: DataFrame) -> DataFrame:
    """Compute each stock's degree, strength and PageRank in the co-mention graph."""
    with scratch_scope() as persist_result:
        memberships = materialize(
            _count_co_mentions(mentions).select(
                "group", "weight", F.explode("codes").alias("node")
            )
        )
        node_metrics = group_pagerank(memberships).join(
            count_neighbours(memberships), "node"
        )
        return persist_result(
            node_metrics.select(
                F.col("node").alias("code"), "neighbours", "strength", "centrality"
            )
        )


def detect_sector_groups(mentions: DataFrame) -> DataFrame:
    """Assign each co-mentioned stock a ``sector`` (the smallest code in its community) and ``sector_size``.

    Edges are weighted by the number of stories that mention both stocks, so the edge count is bounded by the number of
    listed stock pairs. ``modularity`` measures how much more weight lies within communities than expected by chance.
    """
    with scratch_scope() as persist_result:
        stock_pairs = (
            _count_co_mentions(mentions)
            .withColumn("a", F.explode("codes"))
            .withColumn("b", F.explode("codes"))
        )
        edges = materialize(
            stock_pairs.filter("a != b")
            .groupBy("a", "b")
            .agg(F.sum("weight").alias("weight"))
        )
        memberships = materialize(find_communities(edges))
        community_edges = edges.join(memberships.toDF("a", "community"), "a").join(
            memberships.toDF("b", "other"), "b"
        )
        sectors = community_edges.groupBy("community").agg(
            F.min("a").alias("sector"),
            F.count_distinct("a").alias("sector_size"),
            F.sum(
                F.when(F.col("community") == F.col("other"), F.col("weight")).otherwise(
                    0
                )
            ).alias("inside"),
            F.sum("weight").alias("strength"),
        )
        global_window = Window.orderBy("sector").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total_weight = F.sum("strength").over(global_window)
        scored_sectors = sectors.withColumn(
            "part",
            F.col("inside") / total_weight - (F.col("strength") / total_weight) ** 2,
        )
        scored_sectors = scored_sectors.withColumn(
            "modularity", F.sum("part").over(global_window)
        )
        return persist_result(
            memberships.toDF("code", "community")
            .join(scored_sectors, "community")
            .select(_SECTOR_COLUMNS)
        )


def assign_story_threads(items: DataFrame) -> DataFrame:
    """Assign each news ID to a thread: its connected component in the graph of IDs linked by identical text."""
    text_hashes = materialize(
        items.filter(F.col("news_id").isNotNull() & (strip("digest") != ""))
        .groupBy("news_id", F.unhex(F.sha2("digest", 256)).alias("text"))
        .agg(F.min("ingest_ts").alias("first_seen"))
    )
    # Link each ID to the smallest ID with the same text, which connects the group with one edge per ID.
    text_groups = text_hashes.groupBy("text").agg(
        F.min("news_id").alias("b"), F.count("*").alias("carriers")
    )
    edges = text_hashes.withColumnRenamed("news_id", "a").join(
        materialize(text_groups.filter(F.col("carriers") > 1)), "text"
    )
    components = connected_components(
        edges.filter(F.col("a") != F.col("b"))
    ).withColumnRenamed("node", "news_id")

    nodes = text_hashes.groupBy("news_id").agg(F.min("first_seen").alias("first_seen"))
    connected_nodes = materialize(nodes.join(components, "news_id"))
    threads = connected_nodes.groupBy("component").agg(
        F.min("news_id").alias("thread_id"),
        F.count("*").alias("thread_size"),
        F.min("first_seen").alias("thread_start"),
    )
    singletons = nodes.join(connected_nodes, "news_id", "left_anti").select(
        "news_id", "news_id", F.lit(1), "first_seen"
    )
    return (
        connected_nodes.join(materialize(threads), "component")
        .drop("component", "first_seen")
        .union(singletons)
    )
