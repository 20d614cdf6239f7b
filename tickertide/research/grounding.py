"""Grounding checks that compare LLM-generated text with the source news provided to the model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.arrays import or_empty
from tickertide.functions.text import han_terms
from tickertide.session import materialize

_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)*+"


def _extract_terms(text_col: str) -> Column:
    return F.array_distinct(han_terms(text_col))


def _extract_numbers(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(_NUMBER_PATTERN), 0)


def match_focus_sources(focus: DataFrame, recent_news: DataFrame) -> DataFrame:
    """Match each focus text to the most similar news item for its report day, and list numbers found in no source.

    The best match shares the most Chinese character bigrams with the text; ties go to the latest item. ``support``
    is the fraction of the text's bigrams found in that item; if it is 0, ``item_id`` and ``target`` are null.
    Numbers are compared as strings for ``unsourced_figures``. Each day has few sources, so they are collected into
    one row to avoid join fan-out.
    """
    source_struct = F.struct(
        "place", "item_id", "target", _extract_terms("content").alias("terms")
    )
    daily_sources = recent_news.groupBy("report_day").agg(
        F.collect_list(source_struct).alias("sources"),
        F.flatten(F.collect_list(_extract_numbers("content"))).alias("figures"),
    )

    def score_source(source: Column) -> Column:
        overlap = F.size(F.array_intersect("terms", source["terms"])).alias("shared")
        return F.struct(
            overlap,
            *(source[name].alias(name) for name in ("place", "item_id", "target"))
        )

    best_match = F.array_max(
        F.filter(
            F.transform("sources", score_source), lambda match: match["shared"] > 0
        )
    )
    focus_with_sources = focus.withColumn("terms", _extract_terms("focus_text")).join(
        materialize(daily_sources), "report_day", "left"
    )
    return focus_with_sources.withColumn("closest", best_match).select(
        "reply_id",
        "pos",
        "report_day",
        "closest.item_id",
        "closest.target",
        F.coalesce(F.try_divide("closest.shared", F.size("terms")), F.lit(0.0)).alias(
            "support"
        ),
        F.sort_array(
            F.array_except(_extract_numbers("focus_text"), or_empty("figures"))
        ).alias("unsourced_figures"),
    )
