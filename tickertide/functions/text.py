"""Text expressions. Lengths and positions are measured in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separator control characters. Spark's default trim removes only plain spaces.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

HAN = r"[\u4e00-\u9fff]"
# Matches two or more non-Han letters: a word in scripts that use word separators.
NON_HAN_WORD = rf"[\p{{L}}\p{{M}}&&[^{HAN}]]{{2,}}"

_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Check whether a string or binary value is neither null nor empty. Never returns null."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def remove_all(text: Column | str, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and strings, treating Python strings as literals rather than column names."""
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))


def escape_html(text: Column) -> Column:
    """Cast to string and escape HTML special characters. Null becomes an empty string."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for character, entity in _HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def ngrams(text: Column | str, size: int, char_class: str = ".") -> Column:
    """Extract all overlapping n-grams of ``size`` characters from the regex class ``char_class`` in a single pass."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=({char_class}{{{size}}}))."), 1)


def han_terms(text: Column | str) -> Column:
    """Extract Chinese character bigrams, the usual substitute for word tokens in unsegmented text."""
    return ngrams(text, 2, HAN)


def whole_number(text: Column) -> Column:
    """Parse the text as an int without trimming, returning null if it is invalid."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def decimal_number(text: Column, exponent: bool = True) -> Column:
    """Parse decimal text as a double, or return null. A plain cast would also accept NaN, 1f and padded values."""
    exponent_pattern = r"(?:[eE][+-]?[0-9]++)?" if exponent else ""
    return F.when(
        text.rlike(rf"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++){exponent_pattern}\z"),
        text.try_cast("double"),
    )
