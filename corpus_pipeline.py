"""Corpus pipeline: language identification, exact and near deduplication, source mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, regardless of their names. Empty input produces empty output, and texts are never
truncated. Stages that select documents by id drop rows with a null id and treat rows that share an id as one
document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm import exact_dedup, language, mixing, sentence_piece, simhash
from tickertide.llm.corpus import read_table, select_documents
from tickertide.llm.queries import SOURCE_WEIGHTS
from tickertide.session import IterationCheckpointer, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose language cannot be identified, using dictionaries trained on documents that have a ``lang``.

    Texts that are null, empty, contain no letters or tie between two languages are dropped. If no document has a
    ``lang``, every text containing a letter is kept. Duplicate rows and null ids get no special handling.
    """
    return docs.filter(
        ~language.predict_language(language.learn_dictionaries(docs))["rejected"]
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null text counts as empty."""
    retained_df = exact_dedup.find_exact_duplicates(
        docs.filter(F.col("doc_id").isNotNull())
    ).filter("kept")
    return select_documents(docs, retained_df.withColumn("copies", F.lit(1)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash connected component. Texts without words form a single component."""
    components_df = simhash.find_near_duplicates(docs, shingle_words=3, max_distance=3)
    retained_df = components_df.select(F.col("component_id").alias("doc_id")).distinct()
    return select_documents(docs, retained_df.withColumn("copies", F.lit(1)))


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting zero to three copies of each document.

    A null source is treated as its own source. Null texts and texts without words are dropped, and the copy counts
    of duplicate rows are summed.
    """
    mixed_df = mixing.mix_sources(
        docs.filter(F.col("doc_id").isNotNull()), mixing.cyclic_weights(*SOURCE_WEIGHTS)
    )
    # Mixing changes the row count of most documents, so a prefilter would add a second scan for little benefit.
    return select_documents(docs, mixed_df, filter_words=0)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and the decoded text's SHA-256 for every row, including duplicates.

    Null or empty text produces no token ids.
    """
    encoded_df = sentence_piece.encode_documents(
        docs, sentence_piece.load_piece_model(), with_decoded=True
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "ids", n_tokens, F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_source_weights),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
