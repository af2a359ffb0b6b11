"""Map exchange symbols such as ``ABCUSDT`` to canonical markets such as ``abc-usd``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, lower, right, when

QUOTE_LENGTH = 4
MARKET_QUOTE = "usd"


def has_quote(symbol: Column | str) -> Column:
    return length(symbol) >= QUOTE_LENGTH


def symbol_base(symbol: Column | str) -> Column:
    """Return the base asset (all but the last four characters), or null if the symbol is too short."""
    return when(has_quote(symbol), left(symbol, length(symbol) - QUOTE_LENGTH))


def symbol_quote(symbol: Column | str) -> Column:
    """Return the quote asset (the last four characters), or null if the symbol is too short."""
    return when(has_quote(symbol), right(symbol, lit(QUOTE_LENGTH)))


def market_name(base: Column | str) -> Column:
    """Return the market name for a base asset. The quote asset is ignored, so several symbols can share a market."""
    return concat(lower(base), lit(f"-{MARKET_QUOTE}"))
