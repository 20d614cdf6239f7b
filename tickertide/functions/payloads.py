"""Column expressions for captured HTTP responses and their JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertide.functions.arrays import evaluate_once
from tickertide.functions.text import concat_text, has_text

HTTP_OK = 200

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def is_http_ok() -> Column:
    """Check whether a captured response has HTTP status 200."""
    return F.col("http_status") == HTTP_OK


def call_failure() -> Column:
    """Return a captured call's failure reason (``timeout``, ``refused`` or ``empty_body``), or null on success."""
    return (
        F.when(F.col("http_status").isNull(), "timeout")
        .when(~is_http_ok(), "refused")
        .when(~has_text("body"), "empty_body")
    )


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON object into a struct with schema ``fields_ddl``; return null for any other input.

    A type mismatch in a declared field also returns null. ``from_json`` ignores trailing content after the first
    value, so the text is wrapped in an array and followed by a sentinel derived from its hash. The sentinel is
    parsed as the second element only if the object has no trailing content.
    """

    def parse(json_text: Column) -> Column:
        sentinel = F.xxhash64(json_text)
        wrapped_json = concat_text(
            '{"pair":[', json_text, ',{"_seal":', sentinel.cast("string"), "}]}"
        )
        schema = f"pair array<struct<{fields_ddl}, _seal bigint>>, flaw string"

        def validate_and_unwrap(parsed: Column) -> Column:
            is_valid = parsed["flaw"].isNull() & (
                F.get(parsed["pair"], 1)["_seal"] == sentinel
            )
            return F.when(is_valid, F.get(parsed["pair"], 0).dropFields("_seal"))

        return evaluate_once(
            F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), validate_and_unwrap
        )

    return evaluate_once(text, parse)


def parse_json_records(text: Column, key: str, fields_ddl: str) -> Column:
    """Parse the array under ``key`` in a JSON object into structs; return null if the text is not such an object.

    Non-object elements keep their position as empty records. The element-wise fallback parse runs only for
    input that the direct parse rejects.
    """
    records = parse_json_object(text, f"{key} array<struct<{fields_ddl}>>")[key]
    raw_elements = parse_json_object(text, f"{key} array<string>")[key]
    return F.coalesce(
        records,
        F.transform(raw_elements, lambda element: F.from_json(element, fields_ddl)),
    )


def is_json_text(value: Column) -> Column:
    """Check whether a variant holds a JSON string. Never returns null."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def is_json_null(value: Column) -> Column:
    """Check whether a variant is SQL null or JSON null, which are equivalent in all feeds."""
    return value.isNull() | F.is_variant_null(value)
