"""Column expressions for stock codes, exchanges and symbols. Codes are strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading digits of the codes listed in Shanghai, Shenzhen and Beijing.
MARKET_DIGITS = {"sh": ("6",), "sz": ("0", "3"), "bj": ("4", "8")}
OTHER_MARKET = "other"
MARKETS = (*MARKET_DIGITS, OTHER_MARKET)

# Placeholder name stored when a lookup fails ("unknown stock").
UNKNOWN_NAME = "未知股票"

CODE_LENGTH = 6


def is_code(code: Column) -> Column:
    """Check whether the code is exactly six ASCII digits. Never returns null."""
    return F.coalesce(code.rlike(rf"\A[0-9]{{{CODE_LENGTH}}}\z"), F.lit(False))


def market_of(code: Column) -> Column:
    """Return the code's exchange (``sh``, ``sz`` or ``bj``), or null if it is unknown."""
    first_digit = F.substring(code, 1, 1)
    return F.coalesce(
        *(
            F.when(first_digit.isin(*digits), market)
            for market, digits in MARKET_DIGITS.items()
        )
    )


def market_or_other(code: Column) -> Column:
    """Return the exchange as a grouping key, defaulting to ``other`` if it is unknown."""
    return F.coalesce(market_of(code), F.lit(OTHER_MARKET))


def quote_symbol(code: Column) -> Column:
    """Prefix the code with its exchange. Return null if the exchange is unknown, as no quote can be requested."""
    return F.concat(market_of(code), code)


def forum_symbol(code: Column) -> Column:
    """Prefix the code with its exchange if known; otherwise return the bare code, which the forum also accepts."""
    return F.coalesce(quote_symbol(code), code)


def pad_code(code: Column) -> Column:
    """Restore missing leading zeros. Unlike plain ``lpad``, this never truncates a longer code."""
    return F.when(
        F.length(code) < CODE_LENGTH, F.lpad(code, CODE_LENGTH, "0")
    ).otherwise(code)


def code_of(symbol: Column) -> Column:
    """Strip the exchange prefix from a symbol, if present."""
    has_market_prefix = F.substring(symbol, 1, 2).isin(*MARKET_DIGITS)
    return F.when(has_market_prefix, F.substr(symbol, F.lit(3))).otherwise(symbol)
