"""Theme analysis: market attention and sentiment for the stocks mentioned in the news with each watched keyword."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.functions.arrays import or_empty

BASKET_DAYS = 7


def compute_theme_attention(
    hits: DataFrame,
    mentions: DataFrame,
    attention: DataFrame,
    sentiment: DataFrame,
    basket_days: int = BASKET_DAYS,
) -> DataFrame:
    """For each day and keyword in ``hits``, collect the ``codes`` its hits mention over the trailing ``basket_days``.

    The window includes that day. ``ranked`` counts the codes in that day's ranking and ``attention`` sums their
    presence. ``judged`` counts those with a verdict the next morning, which covers that day's discussion, and
    ``net_sentiment`` is their mean score.
    """
    theme_keys = ["day", "target"]
    stock_keys = ["day", "code"]
    theme_mentions = (
        mentions.join(hits.select("item_id", "target"), "item_id")
        .select(*theme_keys, "code")
        .distinct()
    )
    membership_day = F.explode(
        F.sequence("day", F.date_add("day", basket_days - 1))
    ).alias("day")
    baskets = (
        theme_mentions.select(membership_day, "target", "code")
        .distinct()
        .join(attention.select(*stock_keys, "presence"), stock_keys, "left")
        .join(
            sentiment.select(F.date_sub("report_day", 1).alias("day"), "code", "score"),
            stock_keys,
            "left",
        )
        .groupBy(theme_keys)
        .agg(
            F.sort_array(F.collect_list("code")).alias("codes"),
            F.count("presence").alias("ranked"),
            F.sum("presence").alias("attention"),
            F.count("score").alias("judged"),
            F.avg("score").alias("net_sentiment"),
        )
    )
    themes = (
        hits.groupBy(theme_keys)
        .agg(F.count("*").alias("hits"))
        .join(baskets, theme_keys, "left")
    )
    return themes.withColumn("codes", or_empty("codes")).fillna(
        0, ["ranked", "attention", "judged"]
    )
