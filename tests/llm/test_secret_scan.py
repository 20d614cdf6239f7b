"""Tests for secret detection rules and the scan cache that avoids rescans. All credentials here are fake."""

from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pytest

from tests.llm.support import write_corpus
from tests.support import values
from tickertide.llm import queries, secret_scan
from tickertide.llm.secret_rules import BASE_RULES, DEFAULT_RULES
from tickertide.llm.secret_scan import BlobScanCache, scan_secrets
from tickertide.sources.folders import Folder

HISTORY_SCHEMA = "path string, revision int, text string"
ASSIGN, ACCESS, HEX = BASE_RULES
DIGITS = "0123456789abcdef01234567"


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobScanCache(Folder(spark, str(tmp_path / "ledger")))


def collect_secrets(scanned_df, *keys):
    return [
        (*key, list(map(tuple, secrets)))
        for *key, secrets in values(scanned_df, *keys, "secrets")
    ]


@pytest.mark.parametrize(
    "text, found",
    [
        ("API_KEY'  = 'made.up' passwd:short", {"assign": ["made.up"]}),
        ("token=token: swallowed, to\N{KELVIN SIGN}en=notascii, secret\t=tabbed", {}),
        ("AKIA" + "X" * 15 + " xAKIA" + "Y" * 16, {"access": ["AKIA" + "Y" * 16]}),
        (f"{DIGITS[1:]} {DIGITS.upper()} x{DIGITS}x", {"hex": [DIGITS]}),
        (
            "-----BEGIN EC PRIVATE KEY-----" + "\nMADEUP" * 5 + "-----END",
            {"private_key": ["\nMADEUP" * 5]},
        ),
        (
            "(" + "eyJmadeupup." * 2 + "madeup" * 3 + ")",
            {"web_token": ["eyJmadeupup." * 2 + "madeup" * 3]},
        ),
        (
            "Bearer of news, Bearer made-up-made-up-made-up=",
            {"bearer": ["made-up-made-up-made-up="]},
        ),
        (
            "https://host.example:8080/@me db://me:madeup@host.example",
            {"url_password": ["madeup"]},
        ),
    ],
)
def test_rules_match_secrets_and_ignore_near_misses(text, found):
    secrets = {
        rule.kind: [text[start:end] for start, end in rule.spans(text)]
        for rule in DEFAULT_RULES
    }
    assert {kind: matches for kind, matches in secrets.items() if matches} == found


def test_assignment_findings_span_name_through_value(spark, tmp_path):
    cases = [
        ("\N{TEST TUBE} API_KEY' = 'madeup'", (1, 0, 0), "assign:2:20", ""),
        (
            f"token={DIGITS} ://me:madeup@host",
            (1, 0, 1),
            "assign:0:30,hex:6:30",
            ",url_password:37:43",
        ),
        (
            f"{DIGITS}apikey:AKIA{'X' * 16}",
            (1, 1, 1),
            "hex:0:25,assign:24:51,access:31:51",
            "",
        ),
        ("password = short, token=token: swallowed", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    corpus = write_corpus(
        tmp_path / "corpus",
        [(doc_id, case[0], None, None) for doc_id, case in enumerate(cases)],
    )
    findings_df = queries.secret_findings(spark, corpus)
    assert values(
        findings_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    ) == [
        (
            doc_id,
            *counts,
            sha256(base_spans.encode()).hexdigest(),
            base_spans + extra_spans,
        )
        for doc_id, (_, counts, base_spans, extra_spans) in enumerate(cases)
    ]


def test_whole_match_creates_new_rule_version_without_invalidating_cache(
    documents, ledger
):
    docs_df = documents((1, "token=madeup"))
    whole_match_rule = replace(ASSIGN, whole_match=True)
    assert collect_secrets(scan_secrets(docs_df, ledger, [ASSIGN]), "doc_id") == [
        (1, [("assign", 6, 12)])
    ]
    assert collect_secrets(
        scan_secrets(docs_df, ledger, [whole_match_rule]), "doc_id"
    ) == [(1, [("assign", 0, 12)])]
    assert ASSIGN.version == "dfec1e10b3428936"


def test_scans_only_uncached_blob_and_rule_version_pairs(frame, ledger):
    leak = f"token={DIGITS}"
    clean = "nothing here"
    other = f"{DIGITS}89"

    def run_scan(history, rules):
        before_df = ledger.entries()
        findings = collect_secrets(
            scan_secrets(frame(HISTORY_SCHEMA, *history), ledger, rules, keys), *keys
        )
        text_by_hash = {
            sha256(text.encode()).digest(): text for text in (leak, clean, other)
        }
        new_entries = values(ledger.entries().exceptAll(before_df), "blob", "rules")
        return findings, sorted(
            (text_by_hash[bytes(blob)], versions) for blob, versions in new_entries
        )

    keys = ("path", "revision")
    leak_spans = [("assign", 6, 30), ("hex", 6, 30)]
    initial_history = [("a", 1, leak), ("copy", 1, leak), ("a", 2, clean)]
    findings, scans = run_scan(initial_history, [ASSIGN, HEX])
    assert findings == [("a", 1, leak_spans), ("a", 2, []), ("copy", 1, leak_spans)]
    assert scans == [
        (clean, [ASSIGN.version, HEX.version]),
        (leak, [ASSIGN.version, HEX.version]),
    ]

    strict_hex = replace(HEX, min_length=25)
    findings, scans = run_scan(
        [("moved", 3, leak), ("b", 3, other)], [ASSIGN, strict_hex]
    )
    assert findings == [("b", 3, [("hex", 0, 26)]), ("moved", 3, leak_spans[:1])]
    assert scans == [
        (other, [ASSIGN.version, strict_hex.version]),
        (leak, [strict_hex.version]),
    ]

    ledger.add(ledger.entries())
    assert run_scan(initial_history[:1], [HEX, ASSIGN]) == (
        [("a", 1, leak_spans[::-1])],
        [],
    )
    assert not any(
        DIGITS.encode() in file.read_bytes()
        for file in Path(ledger.folder.path).rglob("*.parquet")
    )


@pytest.mark.parametrize(
    "filter_words, entries_moved",
    [(1 << 21, [2]), (1, range(3, 500))],
    ids=["roomy", "crowded"],
)
def test_small_incremental_scan_prunes_most_cache_entries(
    documents, ledger, monkeypatch, filter_words, entries_moved
):
    def spy_entries(*args):
        counts.append((entries_df := original_entries(*args)).count())
        return entries_df

    scan_secrets(
        documents(*((doc_id, f"{DIGITS} {doc_id}") for doc_id in range(5000))), ledger
    )
    counts = []
    original_entries = BlobScanCache.entries
    monkeypatch.setattr(secret_scan, "_FILTER_WORDS", filter_words)
    monkeypatch.setattr(BlobScanCache, "entries", spy_entries)
    scanned_df = scan_secrets(
        documents((1, f"{DIGITS} 7"), (2, f"new {DIGITS}")), ledger
    )
    assert collect_secrets(scanned_df, "doc_id") == [
        (1, [("hex", 0, 24)]),
        (2, [("hex", 4, 28)]),
    ]
    assert max(counts) in entries_moved and original_entries(ledger).count() == 5001


def test_handles_edge_case_rows_and_scans_duplicates_once(documents, ledger):
    long_text = "\N{TEST TUBE}" * 2_000_000 + DIGITS
    rows = [(None, DIGITS), (1, None), (2, ""), (3, long_text), *[(4, DIGITS)] * 3000]
    match_at_start = [("hex", 0, 24)]
    assert collect_secrets(
        scan_secrets(documents(*rows).repartition(4), ledger), "doc_id"
    ) == [
        (None, match_at_start),
        (1, []),
        (2, []),
        (3, [("hex", 2_000_000, 2_000_024)]),
        *[(4, match_at_start)] * 3000,
    ]
    assert ledger.entries().count() == 3


@pytest.mark.parametrize("rules", [[], [ACCESS, ACCESS]])
def test_rejects_empty_or_duplicate_rules(documents, ledger, rules):
    with pytest.raises(ValueError, match="none twice"):
        scan_secrets(documents(), ledger, rules)
