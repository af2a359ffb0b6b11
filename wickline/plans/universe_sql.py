"""DuckDB reference queries for the listing and symbol reports."""

from wickline.operators.fragments_sql import (
    HOUR_MS_SQL,
    union_raw_tables,
    floor_to_hour,
)

LATEST_LISTINGS = """(
    SELECT * FROM instruments QUALIFY fetched_timestamp = max(fetched_timestamp) OVER (PARTITION BY exchange)
)"""

FEED_SYMBOLS = f"""(
    SELECT DISTINCT exchange, kind, symbol
    FROM (SELECT *, unnest(['kline', 'funding', 'open_interest']) AS kind FROM {LATEST_LISTINGS})
    WHERE NOT contains(symbol, '_') AND (
        exchange = 'binance'
        OR exchange = 'bybit' AND NOT contains(symbol, '-')
            AND NOT (kind = 'open_interest' AND ends_with(symbol, 'PERP'))
    )
)"""

MARKET_UNIVERSE = f"""
    SELECT *, IF(length(symbol) >= 4, symbol[:-5], NULL) AS base, IF(length(symbol) >= 4, symbol[-4:], NULL) AS quot,
        lower(base) || '-usd' AS market
    FROM {FEED_SYMBOLS}
"""

PLAN_SCHEDULED_FETCH = f"""
    WITH run AS (SELECT {floor_to_hour("max(fetched_timestamp)")} AS this_hour FROM instruments)
    SELECT *, (FROM run) - IF(exchange = 'binance' AND kind = 'kline', 2, 1) * {HOUR_MS_SQL} AS start_timestamp,
        (FROM run) AS end_timestamp
    FROM {FEED_SYMBOLS}
"""

LISTING_HISTORY = """
    WITH sightings AS (
        SELECT *, dense_rank() OVER (PARTITION BY exchange ORDER BY fetched_timestamp)
            - row_number() OVER (PARTITION BY exchange, symbol ORDER BY fetched_timestamp) AS run
        FROM (SELECT DISTINCT exchange, symbol, fetched_timestamp FROM instruments)
    ), periods AS (
        SELECT exchange, symbol, min(fetched_timestamp) AS listed_from, max(fetched_timestamp) AS last_seen,
            count(*) AS listing_count
        FROM sightings GROUP BY exchange, symbol, run
    )
    SELECT exchange, symbol, listed_from, last_seen, (
            SELECT min(fetched_timestamp) FROM instruments
            WHERE instruments.exchange = periods.exchange AND fetched_timestamp > last_seen
        ) AS removed_at, listing_count
    FROM periods
"""

_SYMBOLS = union_raw_tables(
    "SELECT '{exchange}' AS exchange, '{kind}' AS kind, lower(symbol) AS symbol FROM {table}"
)

SYMBOL_MARKET_MAP = f"""
    WITH symbols AS (
        SELECT exchange, symbol, symbol[:-5] AS base, symbol[-4:] AS real_quot, symbol[:-5] || '-usd' AS market,
            count(DISTINCT kind)::INTEGER AS feed_count, count(*) AS row_count
        FROM ({_SYMBOLS})
        WHERE length(symbol) >= 4 GROUP BY exchange, symbol
    )
    SELECT *, count(*) OVER (PARTITION BY exchange, market) AS symbols_in_market,
        count(DISTINCT exchange) OVER (PARTITION BY market) = 2 AS on_both_exchanges
    FROM symbols
"""
