import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    EDGE_CASE_URLS,
    make_edge_case_documents,
    write_corpus,
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row score label rule kept copies size key bucket length start group ids features verdict fingerprint place "
    "sample_place target source_size name chunk recipe n_words ticket col word run blob path rules term shard split"
).split()


@pytest.fixture(scope="session")
def corpora(datasets, tmp_path_factory):
    """Map each corpus name to its input directory."""
    corpora_dir = tmp_path_factory.mktemp("corpora")
    edge_case_docs = make_edge_case_documents()
    labels = [
        (row[0], [0, 1, 1, None][n % 4], [0, 1, None][n % 3])
        for n, row in enumerate(edge_case_docs)
    ]
    return {
        "medium": datasets["medium"],
        "large": datasets["large"],
        "odd": write_corpus(
            corpora_dir / "odd", edge_case_docs, labels, EDGE_CASE_URLS, EDGE_CASE_TEXTS
        ),
        "empty": write_corpus(corpora_dir / "empty"),
    }


@pytest.fixture
def documents(frame):
    """Return a factory that builds documents from (doc_id, text[, lang[, source]]) rows, adding conflicting columns."""

    def build(*rows):
        padded = [(*row, None, None)[:4] for row in rows]
        return frame(DOCUMENTS_SCHEMA, *padded).withColumns(
            {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
        )

    return build
