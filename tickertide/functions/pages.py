"""Arrow UDFs for decoding and parsing forum pages.

These need Python: Spark's ``decode`` rejects GBK and malformed bytes, and its ``xpath`` requires well-formed XML.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_CHARSET = "gbk"


class AnchorRule(NamedTuple):
    """Selects links by parent tag, a substring of the parent's class and a substring of the link's href."""

    name: str
    parent: str
    parent_class: str = ""
    href: str = ""


# Post title selectors in priority order: the forum's list layout, then its older table layout.
TITLE_RULES = (
    AnchorRule("A", "div", parent_class="tit_01"),
    AnchorRule("B", "td", href="tid"),
)

# Matches one markup token and its trailing text. Every branch consumes the rest of the page if the token is
# unterminated, so malformed pages still parse in linear time.
_MARKUP = re.compile(
    r"""<(?: (?P<raw>script|style|textarea)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?P<whole>>?)
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+>? )
        (?P<text>[^<]*+(?:<(?![a-z!?/])[^<]*+)*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_OVERSIZED_NUMERIC_ENTITY = re.compile(r"&#[0-9]{100,};?")

# From the HTML standard: void elements, and the open elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    **dict.fromkeys(
        "div p table ul ol dl form hr pre blockquote h1 h2 h3 h4 h5 h6".split(), ("p",)
    ),
    **dict.fromkeys(("td", "th"), ("td", "th", "p", "a")),
    "tr": ("tr", "td", "th", "p", "a"),
    "li": ("li", "p"),
    "a": ("a",),
}


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first replacing oversized numeric ones that could exceed Python's integer digit limit."""
    return (
        unescape(_OVERSIZED_NUMERIC_ENTITY.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _get_attribute(attributes: str, attribute_name: str) -> str:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            return _decode_entities("".join(value_groups))
    return ""


def _iter_links(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (parent tag, parent attributes, link attributes, text before the first child element) for each link."""
    stack, open_counts = [("", "")], defaultdict(int)
    link, text = None, ""
    for (
        raw_text_tag,
        is_end_tag,
        tag,
        attributes,
        is_terminated,
        trailing_text,
    ) in _MARKUP.findall(html):
        tag = is_terminated and tag.lower()
        if link and (raw_text_tag or (tag and (not is_end_tag or open_counts[tag]))):
            yield (*link, text)
            link = None
        if is_end_tag:
            target_count = open_counts[tag] - 1
            while open_counts[tag] > target_count >= 0:
                open_counts[stack.pop()[0]] -= 1
        elif tag:
            while stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                open_counts[stack.pop()[0]] -= 1
            is_self_closing = attributes[-2:] in ("/", " /", '"/', "'/")
            if tag == "a" and is_self_closing:
                yield (*stack[-1], attributes, "")
            elif tag == "a":
                link, text = (*stack[-1], attributes), ""
            if tag not in _VOID_TAGS and not is_self_closing:
                stack.append((tag, attributes))
                open_counts[tag] += 1
        if link:
            text += _decode_entities(trailing_text)
    if link:
        yield (*link, text)


def select_anchors(
    html: str, rules: Sequence[AnchorRule] = TITLE_RULES
) -> list[tuple[str, str | None]]:
    """Return (rule name, text) for each link selected by the first matching rule, in document order."""
    links = list(_iter_links(html))
    for rule in rules:
        matches = [
            (rule.name, text or None)
            for parent, parent_attributes, attributes, text in links
            if parent == rule.parent
            and (
                not rule.parent_class
                or rule.parent_class in _get_attribute(parent_attributes, "class")
            )
            and (not rule.href or rule.href in _get_attribute(attributes, "href"))
        ]
        if matches:
            return matches
    return []


def page_text(body: Column | str, charset: str = PAGE_CHARSET) -> Column:
    """Decode a page with ``charset``, ignoring its declared encoding. Undecodable bytes become U+FFFD."""

    @F.arrow_udf("string")
    def decode_page(bodies: pa.Array) -> pa.Array:
        pages = [
            None if raw is None else raw.decode(charset, "replace")
            for raw in bodies.to_pylist()
        ]
        return pa.array(pages, pa.string())

    return decode_page(body)


def extract_page_anchors(
    body: Column | str,
    rules: Sequence[AnchorRule] = TITLE_RULES,
    charset: str = PAGE_CHARSET,
) -> Column:
    """Extract title links as an array of (rule, text). One UDF decodes and parses, so only titles return to the JVM."""

    @F.arrow_udf("array<struct<rule: string, text: string>>")
    def find_anchors(bodies: pa.Array) -> pa.Array:
        anchors = [
            select_anchors((raw or b"").decode(charset, "replace"), rules)
            for raw in bodies.to_pylist()
        ]
        return pa.array(
            anchors, pa.list_(pa.struct([("rule", pa.string()), ("text", pa.string())]))
        )

    return find_anchors(body)
