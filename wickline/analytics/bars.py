"""Hourly bars and their log returns, the common input to all analytics and models.

A *bar* is the latest version of a wide-table row, with non-finite measures treated as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import ln

from wickline.functions.clock import ALL_TIME, HOUR_MS, TimeRange
from wickline.functions.numbers import positive_or_null
from wickline.operators.series import Series, value_at
from wickline.operators.wide import get_current_bars
from wickline.schemas import AGGREGATES
from wickline.sources.tables import Warehouse

MARKET_KEY = ("exchange", "market")
HOURLY_SERIES = Series(MARKET_KEY, "agg_timestamp")

# Minimum sample size for per-market return statistics: one day of hourly returns.
MIN_RETURNS = 24


def read_bars(
    spark: SparkSession, data_dir: str, *measures: str, span: TimeRange = ALL_TIME
) -> DataFrame:
    """Read bars from the wide table in ``data_dir``, selecting only the requested measures."""
    return get_current_bars(
        Warehouse(spark, data_dir).read(AGGREGATES, span), *measures
    )


def add_log_return(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``log_return`` relative to the close exactly one hour earlier; null unless both closes are positive."""
    close = positive_or_null("price_close")
    return bars.withColumn("log_return", ln(close / value_at(close, window, -HOUR_MS)))


def with_returns(bars: DataFrame) -> DataFrame:
    """Return all bars with a nullable ``log_return`` column added."""
    return HOURLY_SERIES.look_around(bars, add_log_return, before=HOUR_MS)


def compute_returns(bars: DataFrame) -> DataFrame:
    """Compute ``log_return`` per exchange, market and ``agg_timestamp``, dropping null returns."""
    return (
        with_returns(bars)
        .filter("log_return IS NOT NULL")
        .select(*MARKET_KEY, "agg_timestamp", "log_return")
    )


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_returns(read_bars(spark, data_dir, "price_close"))
