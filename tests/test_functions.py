"""Tests for column expressions, covering edge cases that the equivalent built-ins mishandle."""

import sys
import time
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import extract_anchors
from tests.odd_inputs import ANCHORS
from tests.support import at, day
from tickertide.functions import clock, payloads, stocks, text
from tickertide.functions.pages import AnchorRule, select_anchors


@pytest.fixture
def check(frame):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        df = frame(f"given {data_type}", *zip(cases))
        assert dict(df.select("given", expression(F.col("given"))).collect()) == cases

    return assert_cases


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


def test_strip_preserves_inner_whitespace(check):
    check(
        text.strip,
        {
            f"{text.WHITE_SPACE}🚀 涨\n停{text.WHITE_SPACE}": "🚀 涨\n停",
            text.WHITE_SPACE: "",
            None: None,
        },
    )


def test_ngrams_count_code_points(check):
    check(
        lambda value: text.ngrams(value, 2),
        {"a🚀\n涨": ["a🚀", "🚀\n", "\n涨"], "🚀": [], "": []},
    )
    check(text.han_terms, {"涨涨涨，跌a停": ["涨涨", "涨涨"]})


def test_number_parsing_is_strict(check):
    check(
        text.whole_number,
        {"07": 7, "-3": -3, " 7": None, "7.0": None, "７": None, "99999999999": None},
    )
    check(
        text.decimal_number,
        {
            "1.5": 1.5,
            "-.5": -0.5,
            "1.0E7": 1e7,
            "--": None,
            "NaN": None,
            "1f": None,
            "1\n": None,
        },
    )


def test_html_escaping(check):
    check(
        text.escape_html,
        {
            '<a href="x">\'&amp;': "&lt;a href=&quot;x&quot;&gt;&#x27;&amp;amp;",
            None: "",
        },
    )


def test_stock_code_validation_and_symbol_conversion(check):
    check(
        stocks.is_code,
        {
            "002131": True,
            "002131\n": False,
            "００２１３１": False,
            "2131": False,
            None: False,
        },
    )
    check(
        stocks.quote_symbol,
        {
            "600519": "sh600519",
            "300001": "sz300001",
            "430001": "bj430001",
            "900901": None,
        },
    )
    padded = {
        "2131": "sz002131",
        "830799": "bj830799",
        "900901": "900901",
        "6000001": "sh6000001",
    }
    check(lambda code: stocks.forum_symbol(stocks.pad_code(code)), padded)
    check(
        stocks.code_of,
        {"sz002131": "002131", "900901": "900901", "SH600519": "SH600519"},
    )


def test_timestamps_ignore_session_time_zone_dst_gap(check):
    gap_ts = at(10, "02:30:15.999999")
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 58, 500000)
    truncated = {
        gap_ts: at(10, "02:30:15"),
        pre_epoch_ts: pre_epoch_ts.replace(microsecond=0),
    }
    check(clock.to_second, truncated, "timestamp_ntz")
    check(clock.clock_text, {gap_ts: "02:30:15"}, "timestamp_ntz")
    check(
        lambda value: clock.from_event_time(clock.to_event_time(value)),
        {gap_ts: gap_ts},
        "timestamp_ntz",
    )


def test_date_and_timestamp_parsing_is_strict(check):
    timestamps = {
        "2024-03-10 02:30:00": at(10, "02:30"),
        "2024-03-10T02:30:00": None,
        "2024-03-10 24:00:00": None,
    }
    check(
        clock.parse_moment,
        timestamps | {"2024-03-10 23:59:60": None, "2024-03-10 02:30:00\n": None},
    )
    check(
        clock.parse_day_label,
        {"2024_03_01": day(1), "2024_02_30": None, "2024_3_1": None},
    )


def test_json_must_be_exactly_one_object(check):
    invalid = [
        '{"a":1};x={}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1',
        "{'a':1}",
        '[{"a":1}]',
        '{"a":1,"b":NaN}',
        "",
        "null",
    ]
    valid = {' {"a":1,"other":[{}]}\n': 1, '{"a":0,"a":1}': 1}
    check(
        lambda body: payloads.parse_json_object(body, "a int")["a"],
        valid | dict.fromkeys(invalid),
    )


def test_non_object_array_elements_parse_as_null(check):
    cases = {
        '{"data":[{"a":12},7,null,{"a":"x"}]}': ["12", None, None, "x"],
        '{"data":{"a":1}}': None,
        '{"data":[]}': [],
    }
    check(
        lambda body: payloads.parse_json_records(body, "data", "a string")["a"], cases
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            '<td><a href="tid">表</a></td><div class=tit_01><a><b>粗</b></a></div>',
            [("A", None)],
        ),
        (
            "<div class=tit_01><a>甲<!-- x -->乙</i>丙<br>丁</a></div>",
            [("A", "甲乙丙")],
        ),
        ("<div class=tit_01><a>甲<a>乙</div><a>丙</a>", [("A", "甲"), ("A", "乙")]),
        ("<div class=tit_01><p>段<div>内</div><a>1 < 2 &lt; 3", [("A", "1 < 2 < 3")]),
        (
            "<tr><td>一<td>二</td><a href=tid>外</a><td><a HREF=?TID=1>大写</a><a href=?&#116;id>内</a>",
            [("B", "内")],
        ),
        (
            "<div title='class=\"tit_01\"'><a>甲</a></div><STYLE><div class=tit_01><a>乙</a></style>",
            [],
        ),
        ('<div class=tit_01><a>甲</a><a href="cut off', [("A", "甲")]),
        (
            '<div class=tit_01><span/><a name="top"/>外<a href=/post/>甲</a></div>',
            [("A", None), ("A", "甲")],
        ),
        ("<textarea><div class=tit_01><a>草稿</a></div></textarea>", []),
        pytest.param(
            f"<div class=tit_01><a>&#{'9' * 5000};&lt;",
            [("A", "\N{REPLACEMENT CHARACTER}<")],
            id="endless number",
        ),
    ],
)
def test_select_anchors_handles_malformed_html(html, expected):
    assert select_anchors(html) == expected


def test_select_anchors_accepts_custom_rules():
    actual = select_anchors(
        "<ul><li><a href=/a>一</a><li><a href=/b>二</a>",
        [AnchorRule("nav", "li", href="b")],
    )
    assert actual == [("nav", "二")]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.sampled_from(ANCHORS), st.text("涨跌 \n>;1", max_size=6))))
def test_select_anchors_matches_full_html_parser(posts):
    html = "".join(template.format(title) for template, title in posts)
    assert select_anchors(html) == extract_anchors(html)


@pytest.mark.parametrize(
    "piece", ["<div>", "<!--", "<script>", '<a x="', "<a ", "<b></i>", "<"]
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    select_anchors(piece * 100_000)
    assert time.process_time() - start_time < 5
