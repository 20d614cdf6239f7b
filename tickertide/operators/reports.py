"""Render the two HTML report layouts and build their email messages. All data values are HTML-escaped.

Styles are inline, because many email clients strip style sheets.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.arrays import or_empty
from tickertide.functions.clock import format_day_label
from tickertide.functions.text import concat_text, escape_html, has_text
from tickertide.operators.briefing import collect_records, assign_next_report_day
from tickertide.operators.news import rank_keywords
from tickertide.operators.replies import (
    NO_SUMMARY_PLACEHOLDER,
    parse_analysis,
    sentiment_colour,
)

# The sender's display name ("financial intelligence") and the subject text around the date ("morning paper ... market
# intelligence"). Subscribers' email filters depend on these values.
SENDER_NAME = "金融情报"
SUBJECT_PREFIX = "【早报】"
SUBJECT_SUFFIX = " 市场情报"

# "There are no focus items today."
NO_FOCUS_NOTICE = "今日暂无焦点快讯。"


def _html_element(tag: str, *content: Column | str, style: str = "") -> Column:
    return concat_text(
        f'<{tag} style="{style}">' if style else f"<{tag}>", *content, f"</{tag}>"
    )


def _render_each(records: Column | str, render: Callable[[Column], Column]) -> Column:
    return F.array_join(F.transform(records, lambda record: render(record)), "\n")


def _render_numbered(records: str, render: Callable[[Column], Column]) -> Column:
    def render_entry(record: Column, index: Column) -> Column:
        return _html_element(
            "div", _html_element("b", (index + 1).cast("string")), ". ", render(record)
        )

    return F.array_join(F.transform(records, render_entry), "\n")


def _render_bullets(texts: Column | str) -> Column:
    return _html_element(
        "ul", _render_each(texts, lambda text: _html_element("li", escape_html(text)))
    )


def _render_stock(stock: Column) -> Column:
    return concat_text(
        _html_element("b", escape_html(stock["name"])),
        " ",
        _html_element("code", escape_html(stock["code"])),
    )


def _render_section(heading: str, *content: Column) -> Column:
    return concat_text(
        "\n",
        _html_element(
            "section",
            _html_element("h2", heading, style="border-bottom:thin solid"),
            *content,
        ),
    )


def _render_page(title: str, *sections: Column) -> Column:
    heading = _html_element("h1", f"{title} ", format_day_label("report_day"))
    body = _html_element(
        "body",
        heading,
        *sections,
        style="font-family:sans-serif;max-width:42em;margin:auto",
    )
    return concat_text(
        '<!DOCTYPE html>\n<html lang="zh"><head><meta charset="utf-8"></head>',
        body,
        "</html>\n",
    )


def _render_verdict_card(verdict: Column) -> Column:
    colour = sentiment_colour(verdict["sentiment"])
    return concat_text(
        concat_text(
            '<div class="card ',
            colour,
            '" style="padding-left:1em;border-left:thick solid ',
            colour,
            '">',
        ),
        _html_element("p", _render_stock(verdict)),
        _html_element("p", escape_html(verdict["reason"])),
        _html_element("p", _html_element("em", escape_html(verdict["tag"]))),
        "</div>",
    )


def _render_commentary(text: Column) -> Column:
    lines = F.replace(escape_html(text), F.lit("\n"), F.lit("<br>"))
    return _html_element("blockquote", lines, style="background:whitesmoke;padding:1em")


def parse_answers(responses: DataFrame) -> DataFrame:
    """Parse each response ``body``. Rows where ``asked`` is false get the status ``skipped`` instead of ``error``."""
    was_requested = F.col("asked")
    return parse_analysis(responses).withColumns(
        {
            "status": F.when(was_requested, F.col("status")).otherwise("skipped"),
            "market_summary": F.when(was_requested, F.col("market_summary")).otherwise(
                NO_SUMMARY_PLACEHOLDER
            ),
        }
    )


def render_sentiment_reports(analyses: DataFrame) -> DataFrame:
    """Render the morning report (focus, hot stocks, verdicts) as ``html`` from each day's analysis and ``hot`` list."""
    focus = F.when(
        F.size("news_summary") > 0, _render_bullets("news_summary")
    ).otherwise(_html_element("p", NO_FOCUS_NOTICE))
    page = _render_page(
        "市场晨报",
        _render_section("焦点快讯", focus),
        _render_section("人气榜", _render_numbered("hot", _render_stock)),
        _render_section(
            "论坛情绪",
            _html_element("p", escape_html(F.col("market_summary"))),
            _render_each("stocks", _render_verdict_card),
        ),
    )
    return analyses.withColumns(
        {
            "focus_count": F.size("news_summary"),
            "verdict_count": F.size("stocks"),
            "hot_codes": F.col("hot.code"),
            "html": page,
        }
    )


def render_digest_reports(
    analyses: DataFrame, keyword_summary: DataFrame, comment_blocks: DataFrame
) -> DataFrame:
    """Render each analysed day's digest: the hot list plus the previous day's keyword table and titles per stock."""
    table_fields = ["target", "frequency", "latest_content"]
    keywords = collect_records(
        assign_next_report_day(rank_keywords(keyword_summary)), table_fields, "keywords"
    )
    discussed_stocks = collect_records(
        assign_next_report_day(comment_blocks),
        ["code", "name", "titles"],
        "discussed",
        order="code",
    )
    report_data = (
        analyses.join(keywords, "report_day", "left")
        .join(discussed_stocks, "report_day", "left")
        .withColumns(
            {"keywords": or_empty("keywords"), "discussed": or_empty("discussed")}
        )
    )

    def render_table_row(keyword: Column) -> Column:
        return _html_element(
            "tr",
            *(
                _html_element("td", escape_html(keyword[field]))
                for field in table_fields
            ),
        )

    table = _html_element(
        "table",
        "<tr><th>关键词</th><th>条数</th><th>最近一条</th></tr>\n",
        _render_each("keywords", render_table_row),
    )
    titles = _render_numbered(
        "discussed",
        lambda stock: concat_text(
            _render_stock(stock), _render_bullets(stock["titles"])
        ),
    )
    page = _render_page(
        "市场摘要",
        _render_section(
            "关键词统计", table, _render_commentary(F.array_join("news_summary", "\n"))
        ),
        _render_section(
            "人气榜",
            _render_numbered("hot", _render_stock),
            _render_commentary(F.lit("")),
        ),
        _render_section(
            "论坛标题", titles, _render_commentary(F.col("market_summary"))
        ),
    )
    title_count = F.aggregate(
        "discussed",
        F.lit(0).cast("bigint"),
        lambda total, stock: total + F.size(stock["titles"]),
    )
    return report_data.select(
        "report_day",
        F.col("keywords.target").alias("targets"),
        F.col("keywords.frequency").alias("frequencies"),
        F.col("hot.code").alias("hot_codes"),
        F.size("discussed").alias("stock_count"),
        title_count.alias("title_count"),
        F.col("market_summary").alias("market_note"),
        page.alias("html"),
    )


def validate_routes(routes: DataFrame) -> DataFrame:
    """Add ``reason``, naming a subscription's first missing required field; null if the subscription is valid."""
    required_fields = ("smtp_server", "sender_email", "receiver_email")
    return routes.withColumn(
        "reason",
        F.coalesce(
            *(F.when(~has_text(field), f"no_{field}") for field in required_fields)
        ),
    )


def address_reports(reports: DataFrame, routes: DataFrame) -> DataFrame:
    """Build one message per report and valid subscription, deduplicating subscriptions by sender and receiver.

    Subscriptions are exploded over the array of report dates (four bytes per day) and then joined to the reports by
    date, so neither side has to be broadcast or fit in a single partition.
    """
    subscriptions = (
        validate_routes(routes)
        .filter(F.col("reason").isNull())
        .groupBy("sender_email", "receiver_email")
        .agg(F.min("route_id").alias("route_id"))
    )
    report_days = reports.agg(F.collect_set("report_day")).scalar()
    deliveries = subscriptions.withColumn("report_days", report_days).withColumn(
        "report_day", F.explode("report_days")
    )
    return deliveries.join(reports.select("report_day", "html"), "report_day").select(
        "report_day",
        "route_id",
        concat_text(f"{SENDER_NAME} <", F.col("sender_email"), ">").alias("sender"),
        F.col("receiver_email").alias("recipient"),
        concat_text(
            SUBJECT_PREFIX, format_day_label("report_day"), SUBJECT_SUFFIX
        ).alias("subject"),
        "html",
    )
