"""Transform raw rows into typed events.

The intermediate form is a *reading*: the latest version of a raw row with its numbers parsed into measure columns. If
any source value of an event is invalid, its measures are null and it has an entry in the reading's ``dropped`` array.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wickline.feeds import FEEDS, Feed
from wickline.functions.clock import floor_hour
from wickline.functions.numbers import parse_number
from wickline.functions.symbols import MARKET_QUOTE, market_name
from wickline.operators.frames import join_summary
from wickline.operators.versions import get_latest_raw_rows
from wickline.schemas import (
    EVENT_HEADER,
    EVENT_MEASURES,
    MEASURE_TYPES,
    MEASURES,
    TEXT,
    WRITE_TIME,
)

SOURCE_KEY = ("symbol", "source_timestamp")
EVENT_ID_COLUMNS = ("event", "event_timestamp", "exchange", "market", *SOURCE_KEY)

_MARKET_HOUR_KEY = ("event_timestamp", "exchange", "base")

RAW_EVENTS = tuple(
    event for event in EVENT_MEASURES if any(event in feed.events for feed in FEEDS)
)
RAW_MEASURES = tuple(name for event in RAW_EVENTS for name in EVENT_MEASURES[event])

# SQL predicate per event type that is true when a reading produces that event.
HAS_EVENT_SQL = {
    event: f"{EVENT_MEASURES[event][0]} IS NOT NULL" for event in RAW_EVENTS
}

# Taker sell volume is not reported, so derive it as total volume minus taker buy volume.
_TAKER_SELL_INPUTS = {
    "volume_base_sell_taker": ("volume_base", "volume_base_buy_taker"),
    "volume_quot_sell_taker": ("volume_quot", "volume_quot_buy_taker"),
}


def source_columns(feed: Feed) -> list[str]:
    """Return the raw columns that a feed's events are derived from, in table order."""
    used_columns = {
        column for sources in feed.events.values() for column in sources.values()
    }
    return [column for column in feed.table.columns if column in used_columns]


def parse_latest_readings(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Parse the latest version of each raw row into a reading, with no fallback to older versions if parsing fails."""
    return parse_readings(
        feed, get_latest_raw_rows(feed, raw_df, ["base", *source_columns(feed)])
    )


def parse_readings(feed: Feed, latest_df: DataFrame) -> DataFrame:
    """Parse deduplicated raw rows into readings. Column names must match the output of :func:`get_latest_raw_rows`."""
    text_columns = [
        column
        for column in source_columns(feed)
        if feed.table.schema[column].dataType == TEXT
    ]
    parsed_names = {column: f"{column}_number" for column in text_columns}
    parsed_df = latest_df.withColumns(
        {alias: parse_number(column) for column, alias in parsed_names.items()}
    )

    measure_exprs, error_exprs = {}, []
    for event, sources in feed.events.items():
        is_invalid = {
            column: f"{parsed_names[column]} IS NULL"
            for column in text_columns
            if column in sources.values()
        }
        is_dropped = " OR ".join(is_invalid.values()) or "false"
        measure_exprs |= {
            name: f"IF({is_dropped}, NULL, {parsed_names.get(column, column)})"
            for name, column in sources.items()
        }
        cases = [
            f"WHEN {condition} THEN struct('{event}' AS event, '{column}' AS bad_column, {column} AS bad_text)"
            for column, condition in is_invalid.items()
        ]
        if cases:
            error_exprs.append(f"CASE {' '.join(cases)} END")
    for sell_column, (total_column, buy_column) in _TAKER_SELL_INPUTS.items():
        if buy_column in measure_exprs:
            measure_exprs[sell_column] = (
                f"{measure_exprs[total_column]} - {measure_exprs[buy_column]}"
            )

    readings_df = parsed_df.selectExpr(
        "exchange",
        *SOURCE_KEY,
        "source_timestamp AS event_timestamp",
        "lower(base) AS base",
        *_measure_expressions(measure_exprs),
        WRITE_TIME,
        f"array({', '.join(error_exprs)}) AS dropped",
    )
    return (
        floor_event_times(readings_df) if feed.kind == "open_interest" else readings_df
    )


def floor_event_times(readings_df: DataFrame) -> DataFrame:
    """Floor event times to the hour. Snapshots always need this; candles and settlements only if loaded externally."""
    return readings_df.withColumn("event_timestamp", floor_hour("event_timestamp"))


def to_sparse_events(
    readings_df: DataFrame,
    predicates: Mapping[str, str] = HAS_EVENT_SQL,
    stamp: str = WRITE_TIME,
) -> DataFrame:
    """Explode each reading into one row per event type whose SQL predicate holds, keeping the raw row's key.

    ``stamp`` is the SQL expression for the event's write time.
    """
    event_types = ", ".join(
        f"IF({condition}, '{event}', NULL)" for event, condition in predicates.items()
    )
    measure_exprs = {
        name: f"IF(event = '{event}', {name}, NULL)"
        for event in predicates
        for name in EVENT_MEASURES[event]
    }
    return (
        _with_market(readings_df)
        .withColumn("event", expr(f"explode(array({event_types}))"))
        .filter("event IS NOT NULL")
        .selectExpr(
            "event",
            *EVENT_HEADER,
            *_measure_expressions(measure_exprs),
            f"{stamp} AS {WRITE_TIME}",
            *SOURCE_KEY,
        )
    )


def find_rejected_events(readings_df: DataFrame) -> DataFrame:
    """Return one row per dropped event, with the first column that failed to parse."""
    return readings_df.selectExpr(
        "exchange", *SOURCE_KEY, "inline_outer(dropped)"
    ).filter("event IS NOT NULL")


def merge_hourly_readings(readings_df: DataFrame) -> DataFrame:
    """Merge readings into one row per hour, exchange and market, ignoring those that produce no event.

    Events of the same type collide when symbols share a base or snapshots share an hour. The latest source timestamp
    wins, with ties broken by the greatest symbol.
    """
    aggregates = []
    for event, has_event in HAS_EVENT_SQL.items():
        candidate = (
            f"struct(source_timestamp, symbol, {', '.join(EVENT_MEASURES[event])})"
        )
        aggregates.append(
            expr(f"max(IF({has_event}, {candidate}, NULL)) AS best_{event}")
        )
    merged_df = (
        floor_event_times(readings_df).groupBy(*_MARKET_HOUR_KEY).agg(*aggregates)
    )
    return merged_df.filter(
        " OR ".join(f"best_{event} IS NOT NULL" for event in RAW_EVENTS)
    ).selectExpr(
        *_MARKET_HOUR_KEY,
        *_measure_expressions(
            {
                name: f"best_{event}.{name}"
                for event in RAW_EVENTS
                for name in EVENT_MEASURES[event]
            }
        ),
    )


def readings_to_wide_rows(merged_df: DataFrame) -> DataFrame:
    """Project merged readings onto the wide table's schema, without the write time."""
    wide_df = _with_market(merged_df).selectExpr(*EVENT_HEADER, *MEASURES)
    return wide_df.withColumnRenamed("event_timestamp", "agg_timestamp")


def to_ranked_events(readings_df: DataFrame, write_time: int) -> DataFrame:
    """Return every event once, floored to the hour. Superseded events get a write time one millisecond earlier.

    Stored events have no symbol or source timestamp, so consumers can only identify the winner by its write time.
    """
    readings_df = floor_event_times(readings_df)
    sort_key = "struct(source_timestamp, symbol)"
    winners_df = readings_df.groupBy(*_MARKET_HOUR_KEY).agg(
        *(
            expr(f"max(IF({has_event}, {sort_key}, NULL)) AS winner_{event}")
            for event, has_event in HAS_EVENT_SQL.items()
        )
    )
    winner_cases = " ".join(
        f"WHEN '{event}' THEN winner_{event}" for event in RAW_EVENTS
    )
    write_time_sql = (
        f"{write_time:d}L - IF({sort_key} = CASE event {winner_cases} END, 0, 1)"
    )
    return to_sparse_events(
        join_summary(readings_df, winners_df, _MARKET_HOUR_KEY), stamp=write_time_sql
    )


def _with_market(readings_df: DataFrame) -> DataFrame:
    return readings_df.withColumns(
        {"market": market_name("base"), "quot": lit(MARKET_QUOTE)}
    )


def _measure_expressions(exprs: Mapping[str, str]) -> list[str]:
    """Build a typed SQL expression for every measure column, using NULL for those missing from ``exprs``."""
    return [
        f"CAST({exprs.get(name, 'NULL')} AS {MEASURE_TYPES[name].simpleString()}) AS {name}"
        for name in MEASURES
    ]
