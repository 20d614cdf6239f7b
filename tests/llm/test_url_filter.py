"""Tests for the range join between URLs and filter rules. All URLs are synthetic."""

import random

from tests.support import values
from tickertide.llm.url_filter import filter_urls

PAGES_SCHEMA = "page_id bigint, url string, host string, verdict string, key string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_matches_brute_force_with_nested_rules_and_skewed_host(frame):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(rng.choices("x/y", k=rng.randrange(4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [(random_host() if i % 2 else "a.b", random_path()) for i in range(3000)]

    def match_rule(url_host, url_path):
        matching_rules = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{url_host}".endswith(f".{host}") and url_path.startswith(path)
        ]
        return max(matching_rules, default=(0, 0, "block", None))[2:]

    df = frame(
        PAGES_SCHEMA,
        *(
            (i, f"http://{host}{path}?q=/x", "x", "x", "x")
            for i, (host, path) in enumerate(urls)
        ),
    )
    result = filter_urls(df, frame(RULES_SCHEMA, *rules), default="block")
    assert values(result, "page_id", "verdict", "rule") == [
        (i, *match_rule(*url)) for i, url in enumerate(urls)
    ]
    assert max(map(len, result.rdd.glom().collect())) < len(urls) / 4


def test_handles_edge_case_rules_and_duplicate_or_null_page_ids(frame):
    rules = [
        ("A.example", None, "block"),
        ("a.example", "", "allow"),
        (None, "/", "block"),
        ("example", "/", "maybe"),
    ]
    urls = [
        (1, "x://a.example"),
        (1, "x://a.example"),
        (None, "x://b.example/"),
        (2, None),
    ]
    result = filter_urls(
        frame(PAGES_SCHEMA, *((*url, None, None, None) for url in urls)),
        frame(RULES_SCHEMA, *rules),
    )
    blocked = (1, "a.example", "block")
    assert values(result, "page_id", "rule", "verdict") == [
        (None, None, "allow"),
        blocked,
        blocked,
        (2, None, "allow"),
    ]
