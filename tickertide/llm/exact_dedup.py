"""Exact deduplication by content-defined chunking, using only Spark built-in functions.

Texts are split at content-defined boundaries, each distinct chunk gets an identifier, and a document is represented
by its recipe: the ordered list of its chunk identifiers. Chunks are shuffled once, as small, evenly sized records, to
check for hash collisions. Full texts are never shuffled, and all later steps operate on the recipes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.arrays import collect_in_order
from tickertide.llm.corpus import SPACE, sanitize_text
from tickertide.session import materialize, scratch_scope

# A chunk ends after four bytes with these remainders modulo 4, which occurs about once per 256 bytes in any script.
_BOUNDARY_REMAINDERS = (1, 2, 0, 1)


def content_chunks(text: Column, min_bytes: int, max_bytes: int) -> Column:
    """Split the text's UTF-8 bytes into chunks ending at the first boundary after ``min_bytes`` or at ``max_bytes``.

    Each byte is represented as one character. A boundary depends only on the bytes just before it, so an edit leaves
    later chunks unchanged.
    """
    boundary = "".join(
        "[" + "".join(rf"\x{byte:02x}" for byte in range(remainder, 256, 4)) + "]"
        for remainder in _BOUNDARY_REMAINDERS
    )
    slack = max_bytes - min_bytes
    pattern = rf"(?s).{{1,{min_bytes}}}+(?:.{{0,{slack - len(_BOUNDARY_REMAINDERS)}}}?{boundary}|.{{0,{slack}}})"
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(pattern), 0
    )


def _explode_chunks(
    docs: DataFrame, min_bytes: int, max_bytes: int, digest_bits: int
) -> DataFrame:
    """Return one row per chunk, or one null chunk for an empty text. ``row`` distinguishes rows with the same id."""
    # Most whitespace is spaces, and a literal replace removes them much faster than a regex.
    normalised = F.regexp_replace(F.replace(F.col("text"), F.lit(" ")), SPACE, "")
    texts = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    stripped = texts.select(
        "row", "doc_id", F.length("text").alias("length"), normalised.alias("text")
    )
    chunks = stripped.withColumn("text_sha256", F.sha2("text", 256)).select(
        "row",
        "doc_id",
        "length",
        "text_sha256",
        F.posexplode_outer(content_chunks(F.col("text"), min_bytes, max_bytes)).alias(
            "position", "chunk"
        ),
    )
    return chunks.withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - digest_bits)
    )


def _with_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Add a collision-free ``identifier``: the digest plus the chunk's index among distinct chunks with that digest."""
    chunks_by_digest = chunks.groupBy("digest").agg(
        F.collect_set("chunk").alias("chunks")
    )
    collisions = chunks_by_digest.filter(F.size("chunks") > 1).select(
        "digest", F.posexplode(F.sort_array("chunks")).alias("variant", "chunk")
    )
    with_variants = chunks.join(materialize(collisions), ["digest", "chunk"], "left")
    variant = F.when(F.col("position").isNull(), -1).otherwise(
        F.coalesce("variant", F.lit(0))
    )
    return with_variants.withColumn(
        "identifier", F.struct("digest", variant.alias("variant"))
    )


def chunk_recipes(
    docs: DataFrame, min_bytes: int = 768, max_bytes: int = 4096, digest_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, the text ``length``, and the normalised text's ``text_sha256`` and ``recipe`` per ``row``.

    Two recipes are equal if and only if the normalised texts are, regardless of chunk size and digest width.
    """
    with scratch_scope() as keep:
        chunks = _with_chunk_ids(
            materialize(_explode_chunks(docs, min_bytes, max_bytes, digest_bits))
        )
        recipe = collect_in_order(F.col("identifier"), ["position"])
        return keep(
            chunks.groupBy("row", "doc_id", "length", "text_sha256").agg(
                recipe.alias("recipe")
            )
        )


def find_exact_duplicates(docs: DataFrame, **chunk_options: int) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. Each group
    keeps the row with the most code points in its original text, breaking ties by smallest id, nulls last. Repeated
    rows each count towards ``group_size``, and only one row per group is kept. Long texts just produce longer
    recipes. Empty input returns no rows, and other columns are ignored.

    Groups are partially aggregated before the shuffle, and the result is joined back so that Spark can split skewed
    keys.
    """
    recipes = chunk_recipes(docs, **chunk_options)
    sort_key = F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = recipes.groupBy("recipe").agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("keeper")
    )
    joined = recipes.join(
        materialize(groups.filter(F.col("group_size") > 1)), "recipe", "left"
    )
    is_unique = F.col("keeper").isNull()
    return joined.select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("keeper.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("keeper.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )
