"""Small helpers for composing expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [lit(False)])


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def lookup(key: Column | str, values: Mapping[str, object]) -> Column:
    """Return the literal or expression that ``key`` maps to, or null if there is no match."""
    return coalesce(
        *(when(as_column(key) == name, value) for name, value in values.items())
    )
