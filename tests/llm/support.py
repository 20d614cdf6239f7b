"""Small test corpora. All text, addresses, credentials and insults are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import arrow_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, label int"

SYLLABLES = {
    "aa": "th er an in on the and ing ed".split(),
    "bb": "sch ung ei ä keit zu der lich".split(),
    "cc": "ción ado ñ que os la mente ez".split(),
}


def generate_text(seed, n_words=120, lang="aa"):
    """Generate deterministic text in one of three synthetic languages."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ". ", ".\n"]) for word in words
    ).capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two words",
    "two  WORDS",
    "12345 ,.;",
    "\N{NO-BREAK SPACE}\N{LINE SEPARATOR}\x1c\x85",
    "nul \0 inside \0\0",
    "É é İ ß \N{TEST TUBE} e\N{COMBINING ACUTE ACCENT} " * 9,
    "市场情绪回暖，成交量放大。" * 12,
    "line one\nline one\n\n \n\nline one\r\nline one\r\n# * $ % & | < >",
    "\N{TEST TUBE} Token = '"
    + "0a" * 12
    + "' apikey:AKIA"
    + "MADEUP" * 3
    + " secret=secret=x",
    "a" * 3000,
    "a" * 70 + " " * 40,
    "ab " * 2000,
    generate_text("long", 60_000),
]


def make_edge_case_documents():
    """Build duplicated edge-case texts plus prose with duplicates, near duplicates and boilerplate. Ids are random and signed."""
    boilerplate = generate_text("notice", 70)
    texts = EDGE_CASE_TEXTS[:-1] + EDGE_CASE_TEXTS
    for i in range(60):
        text = generate_text(i, 40 + 9 * i, sorted(SYLLABLES)[i % 3])
        texts += [
            text + boilerplate * (i % 2),
            *[text.replace(" ", "  ", 3), text + "edited"] * (i % 5 == 0),
        ]
    ids = random.Random(0).sample(range(-500, 500), len(texts) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    sources = [None, "", "b", "a", "a", "a", "Z", "é", "\N{TEST TUBE}", "ｚ"]
    return [
        (ids[n], text, [None, "aa", "bb"][n % 3], sources[n % len(sources)])
        for n, text in enumerate(texts)
    ]


EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://example.org",
    "https://example.org?x=/es/",
    "HTTPS://WWW.Example.ORG/es/Á",
    "https://example.org/ES/",
    "https://example.org/en/1#/es/",
    "https://example.org/en/2",
    "https://example.org:80/es/",
    "https://example.org./es/",
    "https://notexample.org/es/",
    "https://example-x.org/es/",
    "https://É.example.org/es/\nsecond",
    "https://org/",
    "https://.com/de/",
    "https://a..com/de/x://b.com/fr/",
    "https://xcom/de/",
    "https://" + "a." * 3000 + "com/de/" + "b" * 50_000,
]


def write_corpus(folder, documents=(), labels=(), urls=(), items=()):
    folder.mkdir()
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, documents),
        folder / "documents.parquet",
        row_group_size=20,
    )
    pq.write_table(
        arrow_table("doc_id bigint, quality int, toxic int", labels),
        folder / "labels.parquet",
    )
    pq.write_table(
        arrow_table("page_id bigint, url string", list(enumerate(urls))),
        folder / "pages.parquet",
    )
    pq.write_table(
        arrow_table("item_id bigint, text string", list(enumerate(items))),
        folder / "benchmark.parquet",
    )
    return str(folder)


def read_table_rows(folder, name="documents"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_by_id(df):
    """Collect a DataFrame's rows as dicts, keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in pa.table(df.toArrow()).to_pylist()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
