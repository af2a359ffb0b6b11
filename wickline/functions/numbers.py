"""Strict parsing of the numbers that exchanges send as strings.

A plain cast is too permissive: it trims whitespace, accepts ``1.5d`` and turns ``1e400`` into infinity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

from wickline.functions.columns import all_of, as_column

_NON_FINITE_PATTERN = r"(?i)\A(nan|[+-]?inf|[+-]?infinity)\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_finite(column: str) -> Column:
    """Parse decimal or hexadecimal float strings as doubles. Return null on invalid input or overflow."""
    # Every invalid string the cast accepts starts with whitespace or ends in something other than a digit or a dot.
    # Checking the first and last characters is much faster than matching a regex for the full grammar.
    has_valid_boundaries = (
        f"`{column}` >= '+' AND right(`{column}`, 1) BETWEEN '.' AND '9'"
    )
    value = f"try_cast(IF({has_valid_boundaries}, `{column}`, NULL) AS DOUBLE)"
    return expr(f"IF({value} - {value} = 0, {value}, NULL)")


def parse_number(column: str) -> Column:
    """Like :func:`parse_finite`, but also accept ``nan`` and optionally signed ``inf``/``infinity``, ignoring case."""
    return coalesce(
        parse_finite(column),
        expr(
            f"IF(`{column}` RLIKE r'{_NON_FINITE_PATTERN}', double(`{column}`), NULL)"
        ),
    )


def parse_integer(text: str) -> str:
    """Build SQL that parses optionally signed ASCII digits as a bigint, or null on invalid input or overflow."""
    return f"try_cast(regexp_substr({text}, r'{_INTEGER_PATTERN}') AS BIGINT)"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = as_column(value)
    return when(value > 0, value)


def all_positive(*values: Column | str) -> Column:
    return all_of(as_column(value) > 0 for value in values)


def relative_change(before: Column | str, after: Column | str) -> Column:
    """Return ``(after - before) / before``, or null if ``before`` is not positive."""
    return (as_column(after) - as_column(before)) / positive_or_null(before)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
