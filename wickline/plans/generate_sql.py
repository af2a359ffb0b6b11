"""DuckDB reference queries for the event generators."""

from __future__ import annotations

from wickline.operators.fragments_sql import (
    HOUR_MS_SQL,
    RAW_TIME_COLUMNS,
    latest_raw_rows,
    format_each,
    union_raw_tables,
    floor_to_hour,
    parse_double,
)
from wickline.schemas import MEASURES

_PRICE_COLUMN_MAP = {
    "open": "price_open",
    "high": "price_high",
    "low": "price_low",
    "close": "price_close",
}

# Raw column to measure mappings, keyed by (exchange, kind, event). Columns are listed in table order.
_EVENT_COLUMN_MAPS = {
    ("binance", "kline", "price"): _PRICE_COLUMN_MAP,
    ("binance", "kline", "volume"): {
        "volume": "volume_base",
        "quot_asset_volume": "volume_quot",
        "taker_buy_base_asset_volume": "volume_base_buy_taker",
        "taker_buy_quot_asset_volume": "volume_quot_buy_taker",
    },
    ("binance", "kline", "trades"): {},
    ("binance", "funding", "funding_rate"): {
        "rate": "funding_rate",
        "mark_price": "funding_price",
    },
    ("binance", "open_interest", "oi"): {"open_interest": "oi_open"},
    ("bybit", "kline", "price"): _PRICE_COLUMN_MAP,
    ("bybit", "kline", "volume"): {"volume": "volume_base", "turnover": "volume_quot"},
    ("bybit", "funding", "funding_rate"): {"rate": "funding_rate"},
    ("bybit", "open_interest", "oi"): {"open_interest": "oi_open"},
}

EVENT_COLUMNS = (
    f"event, event_timestamp, exchange, market, base, quot, {format_each('{0}')}"
)


def _candidate_event_sql(exchange: str, kind: str, event: str, prefix: str) -> str:
    col_map = _EVENT_COLUMN_MAPS[exchange, kind, event]
    time_col = RAW_TIME_COLUMNS[kind]
    measure_exprs = {
        name: "NULL::BIGINT" if name.endswith("_count") else "NULL::DOUBLE"
        for name in MEASURES
    }
    measure_exprs |= {
        measure: parse_double(f'"{column}"') for column, measure in col_map.items()
    }
    measure_exprs["volume_base_sell_taker"] = "volume_base - volume_base_buy_taker"
    measure_exprs["volume_quot_sell_taker"] = "volume_quot - volume_quot_buy_taker"
    if event == "trades":
        measure_exprs["trades_count"] = "trade_num"
    checks = "".join(
        f"""IF({name} IS NULL, ['{column}', "{column}"], NULL), """
        for column, name in col_map.items()
    )
    return f"""
        SELECT '{event}' AS event, {floor_to_hour(time_col) if event == "oi" else time_col} AS event_timestamp,
            '{exchange}' AS exchange, lower(base) || '-usd' AS market, lower(base) AS base, 'usd' AS quot,
            {", ".join(f"{expr} AS {name}" for name, expr in measure_exprs.items())},
            lower(symbol) AS symbol, {time_col} AS source_timestamp, updated_timestamp,
            coalesce({checks} NULL::VARCHAR[]) AS fault
        FROM {latest_raw_rows(f"{prefix}_{exchange}_{kind}", time_col)}
    """


def candidate_events(*feed: str, prefix: str = "raw") -> str:
    """Build SQL for candidate events from the latest raw rows of one feed or all. Rejects have a non-null ``fault``."""
    event_keys = [key for key in _EVENT_COLUMN_MAPS if key[: len(feed)] == feed]
    return "({})".format(
        " UNION ALL ".join(_candidate_event_sql(*key, prefix) for key in event_keys)
    )


def in_lookback(run_time: str) -> str:
    """Build a SQL predicate matching raw rows in the lookback window of a scheduled run at ``run_time``."""
    return f"source_timestamp BETWEEN {floor_to_hour(run_time)} - 2 * {HOUR_MS_SQL} AND {floor_to_hour(run_time)}"


def _valid_events_sql(exchange: str, kind: str) -> str:
    return f"SELECT {EVENT_COLUMNS} FROM {candidate_events(exchange, kind)} WHERE fault IS NULL"


GENERATE_BINANCE_KLINE_EVENTS = _valid_events_sql("binance", "kline")
GENERATE_BINANCE_FUNDING_EVENTS = _valid_events_sql("binance", "funding")
GENERATE_BINANCE_OPEN_INTEREST_EVENTS = _valid_events_sql("binance", "open_interest")
GENERATE_BYBIT_KLINE_EVENTS = _valid_events_sql("bybit", "kline")
GENERATE_BYBIT_FUNDING_EVENTS = _valid_events_sql("bybit", "funding")
GENERATE_BYBIT_OPEN_INTEREST_EVENTS = _valid_events_sql("bybit", "open_interest")

GENERATE_EVENTS_LOOKBACK = f"""
    WITH run AS (SELECT max(updated_timestamp) FROM ({union_raw_tables("SELECT updated_timestamp FROM {table}")}))
    SELECT {EVENT_COLUMNS}, (FROM run) AS updated_timestamp
    FROM {candidate_events()} WHERE fault IS NULL AND {in_lookback("(FROM run)")}
"""

EXTRACTION_REJECTS = f"""
    SELECT exchange, symbol, source_timestamp, event, fault[1] AS bad_column, fault[2] AS bad_text
    FROM {candidate_events()} WHERE fault IS NOT NULL
"""
