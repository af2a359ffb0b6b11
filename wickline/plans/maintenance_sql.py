"""DuckDB reference queries for the maintenance jobs."""

from wickline.operators.fragments_sql import format_each, latest_values

COMPACT_RAW_KLINES = """
    SELECT * REPLACE (lower(symbol) AS symbol, lower(base) AS base, lower(quot) AS quot),
        count(*) OVER candle AS version_count
    FROM raw_binance_kline AS version
    WINDOW candle AS (PARTITION BY lower(symbol), kline_timestamp)
    QUALIFY row_number() OVER (candle ORDER BY updated_timestamp DESC, version DESC) = 1
"""

LATEST_EVENTS_PER_KIND = f"""
    SELECT event, event_timestamp, exchange, market, {latest_values()}, max(updated_timestamp) AS updated_timestamp
    FROM exchange_events_1h GROUP BY 1, 2, 3, 4
"""

EXPORT_EVENT_RANGE = """
    SELECT * FROM exchange_events_1h
    WHERE event_timestamp BETWEEN epoch_ms(TIMESTAMP '2024-03-01 02:00') AND epoch_ms(TIMESTAMP '2024-03-03 00:00')
"""

_MEASURE_VALUES_TEMPLATE = """
    SELECT event_timestamp, exchange, market, '{0}' AS measure, updated_timestamp AS valid_from,
        max({0})::DOUBLE AS measure_value
    FROM exchange_events_1h WHERE {0} IS NOT NULL GROUP BY ALL
"""

EVENT_VERSION_HISTORY = f"""
    SELECT event_timestamp, exchange, market, measure, (row_number() OVER changes)::INTEGER AS version_number,
        measure_value, valid_from, lead(valid_from) OVER changes AS valid_to
    FROM (
        SELECT * FROM ({format_each(_MEASURE_VALUES_TEMPLATE, separator=" UNION ALL ")})
        QUALIFY measure_value IS DISTINCT FROM
            lag(measure_value) OVER (PARTITION BY event_timestamp, exchange, market, measure ORDER BY valid_from)
    )
    WINDOW changes AS (PARTITION BY event_timestamp, exchange, market, measure ORDER BY valid_from)
"""
