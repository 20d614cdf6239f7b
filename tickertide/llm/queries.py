"""Queries that run each corpus operator on its full input table. Each takes ``(spark, data_dir)``.

Model-based queries exclude one fold of documents from training and flag it as ``held_out`` so that accuracy can be
measured. Large outputs such as texts and token ids are reduced to counts and SHA-256 digests.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertide.llm import (
    exact_dedup,
    language,
    lexical_search,
    mixing,
    quality_ranking,
    quality_rules,
    repeated_spans,
    secret_scan,
    sentence_piece,
    simhash,
    toxicity,
    url_filter,
)
from tickertide.llm.corpus import assign_fold, read_table
from tickertide.llm.secret_rules import BASE_RULES, FORMAT_RULES
from tickertide.session import create_scratch_folder

PASSING_QUALITY = 0.3
TOXIC_FROM = 0.7
SOURCE_WEIGHTS = (5, 2, 1)

# The crawl's URL policy, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# The base rules report the full match, so an assignment's span covers both its name and its value.
SECRET_RULES = (
    *(replace(rule, whole_match=True) for rule in BASE_RULES),
    *FORMAT_RULES,
)


def _is_held_out(n_folds: int, test_fold: int) -> Column:
    return assign_fold(n_folds).eqNullSafe(test_fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a compression-based classifier trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = language.identify_languages(
        docs, language.learn_dictionaries(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a pairwise ranking model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    labels = _read_training_labels(spark, data_dir, "quality", held_out)
    ranked = quality_ranking.rank_quality(docs, labels, passing_score=PASSING_QUALITY)
    return _select_predictions(ranked, held_out, PASSING_QUALITY)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = toxicity.train_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, TOXIC_FROM
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document, and summarise the result per document."""
    deduplicated = repeated_spans.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and URL policy verdict. URLs that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the smallest id in its connected component.

    Two documents are connected if their fingerprints have a Hamming distance of at most 3.
    """
    clusters = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = sentence_piece.encode_documents(
        docs, sentence_piece.load_piece_model(), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, with the results of the base and learnt rules."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    evaluated = quality_rules.filter_by_learnt_rules(
        read_table(spark, data_dir, "documents"), labels
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with cyclic source weights of 5, 2, 1 and upsampling capped at 3x."""
    mixed = mixing.mix_sources(
        read_table(spark, data_dir, "documents"), mixing.cyclic_weights(*SOURCE_WEIGHTS)
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _format_spans(secrets: Column) -> Column:
    return F.array_join(
        F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with per-kind counts and a digest of the base rule findings."""
    cache = secret_scan.BlobScanCache(create_scratch_folder(spark, "ledger"))
    scanned = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), cache, SECRET_RULES
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item, as candidates for benchmark contamination."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return lexical_search.rank_documents(docs, items, k=50)
