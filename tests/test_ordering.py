"""Test the skew-resistant operators against plain Python implementations on data with a single hot key."""

import random
from datetime import timedelta
from functools import partial
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.brute_force import pagerank
from tests.support import assert_same_rows, at, records, values
from tickertide.functions.clock import time_bucket
from tickertide.operators import graphs, ordering, timeline
from tickertide.operators.matching import find_terms, join_terms
from tickertide.session import session_setting

EVENTS_SCHEMA = "key string, moment timestamp_ntz, id bigint"


def generate_events(seed, count):
    rng = random.Random(seed)
    return [
        (rng.choice("hhhhab"), at(9) + timedelta(minutes=20 * rng.randrange(150)), i)
        for i in range(count)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_distinct_top_n_per_key_ignores_duplicates(frame, partitions):
    events = generate_events(1, 200)
    df = frame(EVENTS_SCHEMA, *events, *events[::2], *[min(events)] * 100).repartition(
        partitions
    )
    expected = [
        (*row, rank)
        for key in "abh"
        for rank, row in enumerate(sorted(r for r in events if r[0] == key)[:5], 1)
    ]
    assert (
        values(
            ordering.distinct_top_n_per_key(df, ["key"], ["moment", "id"], 5),
            "key",
            "moment",
            "id",
            "place",
        )
        == expected
    )


def test_latest_version_is_not_padded_with_older_rows(frame):
    df = frame(
        EVENTS_SCHEMA,
        ("a", at(1), 1),
        ("a", at(1), 2),
        ("a", at(2), 4),
        ("a", at(2), 4),
        ("a", at(2), 3),
    )
    assert values(
        ordering.top_n_of_latest_version(df, ["key"], ["moment"], ["id"], 3),
        "id",
        "place",
    ) == [(3, 1), (4, 2)]
    assert values(
        ordering.filter_latest_version(df, ["key"], ["moment"], "id"), "id"
    ) == [3, 4]


def test_running_total_accumulates_across_time_buckets(frame):
    rows = sorted(generate_events(2, 300))
    totals_df = timeline.running_total(
        frame(EVENTS_SCHEMA, *rows),
        ["key"],
        ["moment", "id"],
        time_bucket("moment"),
        F.col("id"),
    )
    expected = []
    for key in "abh":
        ids = [row[2] for row in rows if row[0] == key]
        expected += [
            (i, running_total, sum(ids))
            for i, running_total in zip(ids, accumulate(ids))
        ]
    assert values(totals_df, "id", "running", "total") == sorted(expected)


def test_previous_event_is_found_across_time_buckets(frame):
    rows = generate_events(3, 120)
    ordered_ids = [None, *(row[2] for row in sorted(rows, key=lambda row: row[1:]))]
    lagged_df = timeline.with_previous_event(
        frame(EVENTS_SCHEMA, *rows), "moment", "id"
    )
    assert values(lagged_df, "id", "previous.id") == sorted(
        (curr, prev) for prev, curr in pairwise(ordered_ids)
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(frame, forward):
    left_rows = generate_events(4, 200) + [("lonely", at(9), 200)]
    right_rows = generate_events(5, 120)
    tolerance = timedelta(hours=3)

    def find_nearest_id(key, ts):
        start, end = (ts, ts + tolerance) if forward else (ts - tolerance, ts)
        candidates = [
            row for row in right_rows if row[0] == key and start <= row[1] <= end
        ]
        return (min if forward else max)(candidates)[2] if candidates else None

    left_df = frame(EVENTS_SCHEMA, *left_rows)
    right_df = frame(EVENTS_SCHEMA, *right_rows)
    joined_df = timeline.asof_join(
        left_df,
        right_df,
        "key",
        F.col("moment"),
        ["moment", "id"],
        tolerance,
        "found",
        forward,
    )
    assert values(joined_df, "id", "found.id") == [
        (i, find_nearest_id(key, ts)) for key, ts, i in left_rows
    ]


@pytest.mark.parametrize(
    "find",
    [
        partial(find_terms, shard_characters=4),
        find_terms,
        partial(join_terms, width=2),
        join_terms,
    ],
    ids=["many shards", "one shard", "join on beginnings", "join on whole terms"],
)
def test_finds_all_terms_regardless_of_dictionary_size(frame, find):
    texts = [
        "甲银行与甲银",
        "*ST乙 .* 🚀辛",
        "",
        None,
        "x" * 5000 + "甲",
        "a\nb",
        "a\nb",
    ]
    terms = [
        "甲银行",
        "甲银",
        "甲",
        "甲",
        "银行业",
        ".*",
        "*ST乙",
        "🚀辛",
        "a\nb",
        "?",
        "",
        None,
    ]
    matches_df = find(
        frame("id int, body string", *enumerate(texts)),
        "body",
        frame("term string", *zip(terms)),
    )
    expected = {
        (i, term)
        for i, body in enumerate(texts)
        for term in terms
        if body and term and term in body
    }
    assert values(matches_df, "id", "term") == sorted(expected)


def test_connected_components_of_chain_and_star_across_arrow_batches(spark, frame):
    chain = [f"c{i:03}" for i in range(300)]
    spokes = [f"s{i}" for i in range(200)]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        ("x", "y"),
        ("y", "x"),
    ]
    random.Random(6).shuffle(edges)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"):
        labelled_df = graphs.connected_components(frame("a string, b string", *edges))
        components_df = labelled_df.groupBy("component").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        )
        assert values(components_df, "nodes") == [
            chain,
            sorted(["hub", *spokes]),
            ["x", "y"],
        ]


def test_pagerank_on_path_pair_and_clique(frame):
    groups = [
        *pairwise("abcdefg"),
        ("a", "b"),
        ("x", "y"),
        ("g", *(f"n{i}" for i in range(150))),
    ]
    memberships = [
        (group_id, 1, node) for group_id, group in enumerate(groups) for node in group
    ]
    members_df = frame("group bigint, weight bigint, node string", *memberships)
    ranked_df = graphs.group_pagerank(members_df).join(
        graphs.count_neighbours(members_df), "node"
    )
    assert_same_rows(
        records(ranked_df.withColumnRenamed("node", "code")), pagerank(groups)
    )
