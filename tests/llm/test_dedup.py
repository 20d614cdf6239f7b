"""Tests for exact, repeated-span and near-duplicate deduplication: building blocks, skew handling and edge cases."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import collect_by_id, make_edge_case_documents, generate_text
from tests.support import values
from tickertide.llm import anchors, bwt, pigeonhole, repeated_spans
from tickertide.llm.buffers import byte_view
from tickertide.llm.exact_dedup import content_chunks, find_exact_duplicates
from tickertide.llm.hamming import find_near_duplicate_edges
from tickertide.llm.repeated_spans import remove_repeated_spans
from tickertide.llm.simhash import find_near_duplicates, fingerprint_components


def test_chunks_reconstruct_text_and_are_stable_after_prefix_insertion(documents):
    rng = random.Random(1)
    text = "".join(
        chr(rng.choice([rng.randrange(33, 127), rng.randrange(0x4E00, 0x9000)]))
        for _ in range(20_000)
    )
    chunks_df = documents((1, text), (2, "inserted" + text)).select(
        "doc_id", content_chunks(F.col("text"), 64, 2000)
    )
    original, edited = (chunks for _, chunks in sorted(chunks_df.collect()))
    assert "".join(original).encode("latin-1") == text.encode()
    assert all(64 <= len(chunk) <= 2000 for chunk in original[:-1])
    assert len(set(edited) - set(original)) <= 3 < len(original) / 10


def test_hash_collisions_do_not_merge_distinct_chunks(documents):
    docs_df = documents(
        *(row for row in make_edge_case_documents() if len(row[1] or "") < 10_000)
    )
    result_df = find_exact_duplicates(
        docs_df, min_bytes=32, max_bytes=64, digest_bits=1
    )
    assert collect_by_id(result_df) == collect_by_id(find_exact_duplicates(docs_df))


def test_exact_dedup_is_sensitive_to_chunk_order(documents):
    docs_df = documents(
        (1, "aaaaaaaabbbbbbbb"),
        (2, "bbbbbbbbaaaaaaaa"),
        (3, "aaaaaaaa"),
        (4, "aaaaaaaaaaaaaaaa"),
    )
    assert (
        values(find_exact_duplicates(docs_df, min_bytes=4, max_bytes=8), "group_size")
        == [1] * 4
    )


def test_exact_dedup_keeps_one_row_per_group_with_duplicate_and_null_ids(documents):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "a\tb"),
        (7, "ab "),
        (1, "ab"),
        (None, "c"),
        (2, None),
        (3, ""),
        (4, "A b"),
    ]
    assert values(
        find_exact_duplicates(documents(*rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, None, 1, True),
        (None, 5, 5, False),
        (1, 5, 5, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 1, True),
        (5, 5, 5, False),
        (5, 5, 5, True),
        (7, 5, 5, False),
    ]


PASSAGES = st.text("ab\0", min_size=1, max_size=30).map(str.encode)


@settings(deadline=None)
@given(
    st.lists(st.lists(PASSAGES, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 10),
)
def test_merged_bwt_shards_find_same_repeats_as_full_suffix_sort(shards, length):
    passages = [passage for shard in shards for passage in shard]
    data, offsets = byte_view(pa.array(passages))
    transforms = bwt.transform(
        data, offsets, np.repeat(np.arange(len(shards)), list(map(len, shards)))
    )
    merged = bwt.BwtShards(
        transforms,
        np.array([sum(map(len, shard)) + len(shard) for shard in shards]),
        np.diff(offsets),
    )
    text = b"".join(passage + b"\xff" for passage in passages)
    assert merged.text().tobytes() == text

    starts_by_window = defaultdict(list)
    for start in range(len(text)):
        starts_by_window[text[start : start + length]].append(start)
    expected = [
        starts
        for window, starts in sorted(starts_by_window.items())
        if len(starts) > 1 and b"\xff" not in window
    ]
    positions, starts, sizes = merged.repeated_intervals(length)
    assert [
        sorted(positions[start : start + size]) for start, size in zip(starts, sizes)
    ] == expected


@pytest.mark.parametrize("window", [12, 13, 50, 200])
def test_anchor_depends_only_on_its_window(window):
    data = np.frombuffer(generate_text(1).encode(), np.uint8)
    expected = [
        anchors.window_anchors(data[start : start + window], window)[0]
        for start in range(len(data) - window + 1)
    ]
    assert anchors.window_anchors(data, window).tolist() == expected


@pytest.mark.parametrize(
    "window, bucket_bytes, merge_bytes",
    [(50, 1 << 22, 1 << 21), (50, 30_000, 2000), (12, 4000, 900)],
)
def test_span_removal_finds_all_repeats_with_skewed_and_split_keys(
    documents, monkeypatch, window, bucket_bytes, merge_bytes
):
    monkeypatch.setattr(anchors, "_FAN_OUT", 3)
    rng = random.Random(2)
    boilerplate = generate_text("notice", 6)
    original = generate_text("original", 60)

    def generate_noise():
        return "".join(rng.choices("xyé", k=rng.randrange(14)))

    texts = [generate_noise() + boilerplate + generate_noise() for _ in range(400)] + [
        "z" * 70_000,
        "z" * 49,
        "z" * 51,
    ]
    texts += [
        original[: (cut := rng.randrange(len(original)))]
        + generate_noise()
        + original[cut:]
        for _ in range(80)
    ]
    ids = rng.sample(range(-999, 999), len(texts))
    cut = collect_by_id(
        remove_repeated_spans(
            documents(*zip(ids, texts)).repartition(3),
            window,
            bucket_bytes,
            merge_bytes,
        )
    )

    encoded = {doc_id: text.encode() for doc_id, text in zip(ids, texts)}
    for doc_id, mask in brute_force.removed_byte_masks(encoded, window).items():
        removed_offsets = [
            offset
            for span in cut[doc_id]["removed"]
            for offset in range(span["start"], span["start"] + span["length"])
        ]
        assert removed_offsets == [
            offset for offset, is_removed in enumerate(mask) if is_removed
        ]
        assert cut[doc_id]["kept"] == bytes(
            byte for byte, is_removed in zip(encoded[doc_id], mask) if not is_removed
        )


def test_windows_around_common_phrase_are_resolved_by_extra_merge_levels(
    documents, monkeypatch
):
    merge_calls = []
    original_repeats = repeated_spans._repeats
    monkeypatch.setattr(
        repeated_spans,
        "_repeats",
        lambda *args: merge_calls.append(1) or original_repeats(*args),
    )
    rng = random.Random(7)
    phrase = "a phrase that falls five bytes short of fifty"

    def generate_noise():
        return "".join(rng.choices("abcdefgh", k=9))

    texts = [
        generate_noise()
        + phrase
        + (generate_noise() if n % 3 else "usual" + generate_noise())
        for n in range(1500)
    ]
    texts += [f"{n}{phrase}twice and {phrase}twice" for n in range(2)]
    rows_by_id = collect_by_id(
        remove_repeated_spans(documents(*enumerate(texts)), merge_bytes=1000)
    )
    expected = brute_force.repeated_span_removal(
        {"doc_id": n, "text": text} for n, text in enumerate(texts)
    )
    assert [brute_force.sha256(rows_by_id[n]["kept"]) for n in range(len(texts))] == [
        row["kept_sha256"] for row in expected
    ]
    assert len(merge_calls) >= 3


def test_partition_count_scales_with_bucket_count(frame):
    def count_partitions(num_buckets):
        grouped = anchors.group_by_doc_bucket(frame("doc_id bigint", (1,)), num_buckets)
        return grouped.count().rdd.getNumPartitions()

    assert count_partitions(800) == 2 * count_partitions(400)


def test_span_removal_handles_duplicate_and_null_ids(documents):
    text_a = "a" + generate_text(1, 30)
    text_b = "b" + generate_text(2, 15, "bb")
    rows = [
        (None, text_b),
        (1, text_a * 2),
        (1, text_a * 2),
        (2, text_a),
        (2, text_b),
        (3, text_b + "!"),
        (4, None),
    ]
    deduped_texts = {
        doc_id: row["kept"].decode()
        for doc_id, row in collect_by_id(
            remove_repeated_spans(documents(*rows))
        ).items()
    }
    assert deduped_texts == {1: text_a * 2, 2: text_b, 3: "!", 4: ""}


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(3).random((3, 5, 200))
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert thresholds.min() == -1 and (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    valid_allocations = [
        units for units in product(range(5), repeat=3) if sum(units) == 4
    ]
    for row in range(200):
        assert tuple(thresholds[:, row] + 1) == min(
            valid_allocations, key=lambda units: costs[range(3), units, row].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(4).integers(0, 2, (3000, 64))
    bits[:, 3::7] = bits[:, [3]]
    groups = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(sum(groups, [])) == list(range(64)) and set(range(3, 64, 7)) <= set(
        groups[0]
    )
    assert [pigeonhole.partition_count(size, 3) for size in (10**5, 10**10)] == [3, 2]


def clustered_fingerprints():
    """Return fingerprints by ID: a dense cluster, chains with steps around the Hamming threshold, and outliers."""
    rng = random.Random(5)

    def flip_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    centre = rng.getrandbits(64)
    fingerprints = {
        flip_bits(centre, rng.randint(1, 9), range(0, 64, 3)) for _ in range(700)
    } | {0, 7, 2**63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        fingerprints |= {
            value := flip_bits(value, rng.choice([1, 2, 3, 3, 4, 5, 30]))
            for _ in range(10)
        }
    return {
        doc_id: value - (value >> 63 << 64)
        for doc_id, value in enumerate(sorted(fingerprints, key=str))
    }


@pytest.mark.parametrize(
    "max_distance, search",
    [
        (3, {}),
        (3, {"partitions": 2, "bucket_size": 60}),
        (4, {"partitions": 5}),
        (0, {}),
    ],
)
def test_components_match_brute_force_across_search_configs(
    frame, max_distance, search
):
    fingerprints = clustered_fingerprints()
    fingerprints_df = frame("doc_id bigint, fingerprint bigint", *fingerprints.items())
    components = values(
        fingerprint_components(fingerprints_df, max_distance, **search),
        "doc_id",
        "component_id",
    )
    assert dict(components) == brute_force.connected_components(
        fingerprints, max_distance
    )


def test_search_plan_skips_skewed_bit_partition(frame):
    rng = random.Random(6)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | correlated_mask * (n % 2)
        for n in range(10_000)
    ]
    plan = pigeonhole.plan_search(frame("fingerprint bigint", *zip(fingerprints)), 3)
    assert sorted(plan.partitions[0]) == list(range(0, 63, 3))
    assert (plan.thresholds(np.array(fingerprints)).T == [-1, 1, 1]).all()


def test_dense_cluster_produces_bounded_edge_count(frame):
    cluster = [sum((n >> bit & 1) << 5 * bit for bit in range(11)) for n in range(2048)]
    assert (
        len(cluster) - 1
        <= find_near_duplicate_edges(
            frame("fingerprint bigint", *zip(cluster)), 3
        ).count()
        < 10 * len(cluster)
    )


def test_near_dedup_handles_duplicate_and_null_ids(documents):
    text = generate_text(1, 3000)
    rows = [
        (None, text),
        (4, text + " more"),
        (4, text + " more"),
        (9, text.upper()),
        (None, "x"),
        (7, None),
        (6, " "),
    ]
    components = values(
        find_near_duplicates(documents(*rows)), "doc_id", "component_id"
    )
    assert components == [
        (None, None),
        (None, 4),
        (4, 4),
        (4, 4),
        (6, 6),
        (7, 6),
        (9, 4),
    ]
