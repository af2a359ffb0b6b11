"""Aggregate sparse events into wide hourly rows, and convert stored wide rows into bars for analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wickline.functions.numbers import finite_or_null
from wickline.operators.versions import latest_value, get_latest_rows
from wickline.schemas import DOUBLE, MEASURE_TYPES, MEASURES, WIDE_KEY, WRITE_TIME
from wickline.session import limit_file_split_size

WIDE_VALUE_COLUMNS = ("base", "quot", *MEASURES)


def group_by_hour_and_market(events_df: DataFrame, *extra_keys: Column) -> GroupedData:
    """Group events by hour, exchange, market and ``extra_keys`` for :func:`latest_value`.

    Also limits the file split size, because that aggregate makes each task sort its entire input.
    """
    limit_file_split_size(events_df.sparkSession)
    return events_df.groupBy(
        col("event_timestamp").alias("agg_timestamp"), "exchange", "market", *extra_keys
    )


def latest_values() -> list[Column]:
    """Build aggregates for the latest non-null value of base, quot and each measure."""
    return [latest_value(name).alias(name) for name in WIDE_VALUE_COLUMNS]


def build_wide_rows(events_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events into one row per hour, exchange and market, with their latest write time.

    Versions are resolved and event types are merged in a single aggregation, so only one shuffle is needed.
    """
    return group_by_hour_and_market(events_df).agg(
        *latest_values(), F.max(WRITE_TIME).alias(WRITE_TIME)
    )


def get_current_bars(aggregates_df: DataFrame, *measures: str) -> DataFrame:
    """Return the key and ``measures`` of each wide row's latest version, replacing NaN and infinity with null."""
    # Keys are never null, but an explicit filter keeps both sides of a later self-join identical, allowing scan reuse.
    filtered_df = aggregates_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in WIDE_KEY)
    )
    latest_df = get_latest_rows(filtered_df, WIDE_KEY, needed=[*WIDE_KEY, *measures])
    bars_df = latest_df.selectExpr("exchange", "market", "agg_timestamp", *measures)
    return bars_df.withColumns(
        {
            name: finite_or_null(name)
            for name in measures
            if MEASURE_TYPES[name] == DOUBLE
        }
    )
