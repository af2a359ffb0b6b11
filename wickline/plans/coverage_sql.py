"""DuckDB reference queries for the coverage reports."""

from wickline.operators.fragments_sql import (
    HOUR_MS_SQL,
    union_raw_tables,
    floor_to_hour,
)
from wickline.plans.backfill_sql import PAGE_LIMIT
from wickline.plans.universe_sql import FEED_SYMBOLS, LATEST_LISTINGS

_RAW_ROWS = "({})".format(
    union_raw_tables(
        "SELECT '{exchange}' AS exchange, '{kind}' AS kind, lower(symbol) AS symbol, {time} AS moment, "
        f"{floor_to_hour('{time}')} AS h, updated_timestamp FROM {{table}}"
    )
)

_SERIES = f"""(
    SELECT exchange, kind, symbol, min(h) AS first_hour, max(h) AS last_hour, count(DISTINCT h) AS present_hours,
        max(max(h)) OVER (PARTITION BY exchange, kind) AS table_end
    FROM {_RAW_ROWS} WHERE kind <> 'funding' GROUP BY 1, 2, 3
)"""

_MISSING_SERIES_HOURS = f"""(
    SELECT * FROM (SELECT *, unnest(generate_series(first_hour, table_end, {HOUR_MS_SQL})) AS h FROM {_SERIES})
    ANTI JOIN {_RAW_ROWS} USING (exchange, kind, symbol, h)
)"""

HISTORY_COVERAGE = f"""
    SELECT * EXCLUDE (table_end), (table_end - first_hour) // {HOUR_MS_SQL} + 1 AS expected_hours,
        100 * present_hours / expected_hours AS coverage_percent
    FROM {_SERIES}
"""

MISSING_HOURS = f"""
    WITH candles AS (FROM {_RAW_ROWS} WHERE kind = 'kline')
    SELECT exchange, symbol, unnest(generate_series(first_hour, table_end, {HOUR_MS_SQL})) AS hour_timestamp
    FROM (SELECT DISTINCT exchange, lower(symbol) AS symbol FROM {FEED_SYMBOLS} WHERE kind = 'kline')
    JOIN (
        SELECT exchange, lower(symbol) AS symbol, {floor_to_hour("min(fetched_timestamp)")} AS first_hour
        FROM instruments GROUP BY 1, 2
    ) USING (exchange, symbol)
    JOIN (SELECT exchange, max(h) AS table_end FROM candles GROUP BY 1) USING (exchange)
    EXCEPT SELECT exchange, symbol, h FROM candles
"""

MISSING_RUNS = f"""
    SELECT exchange, kind, symbol, min(h) AS gap_start, max(h) AS gap_end, count(*) AS gap_hours,
        bool_or(h = table_end) AS is_open
    FROM (
        SELECT *, h - {HOUR_MS_SQL} * row_number() OVER (PARTITION BY exchange, kind, symbol ORDER BY h) AS run FROM {_MISSING_SERIES_HOURS}
    )
    GROUP BY exchange, kind, symbol, run
"""

GAP_REFETCH_PLAN = f"""
    WITH RECURSIVE missing AS (
        SELECT exchange, symbol, h, {PAGE_LIMIT} * {HOUR_MS_SQL} AS reach FROM {_MISSING_SERIES_HOURS} WHERE kind = 'kline'
    ), requests AS (
        SELECT exchange, symbol, min(h) AS start_timestamp FROM missing GROUP BY 1, 2
        UNION ALL
        SELECT exchange, symbol, min(h) FROM requests JOIN missing USING (exchange, symbol)
        WHERE h >= start_timestamp + reach GROUP BY 1, 2
    )
    SELECT exchange, symbol, start_timestamp, max(h) AS end_timestamp, count(*) AS gap_hours
    FROM requests JOIN missing USING (exchange, symbol)
    WHERE h >= start_timestamp AND h < start_timestamp + reach GROUP BY 1, 2, 3
"""

FEED_FRESHNESS = f"""
    WITH series AS (
        SELECT exchange, kind, symbol, max(moment) AS last_data_timestamp,
            max(updated_timestamp) AS last_write_timestamp,
            max(max(updated_timestamp)) OVER () - max(moment) AS lag_ms
        FROM {_RAW_ROWS} GROUP BY 1, 2, 3
    )
    SELECT *, lag_ms > IF(kind = 'funding', 10, 2) * {HOUR_MS_SQL} AS is_stale,
        EXISTS (
            FROM {LATEST_LISTINGS} AS listed
            WHERE listed.exchange = series.exchange AND lower(listed.symbol) = series.symbol
        ) AS is_listed
    FROM series
"""

FUNDING_SCHEDULE_GAPS = f"""
    WITH gaps AS (
        SELECT *, moment - lag(moment) OVER (PARTITION BY exchange, symbol ORDER BY moment) AS gap
        FROM (SELECT DISTINCT exchange, symbol, moment FROM {_RAW_ROWS} WHERE kind = 'funding')
    ), usual AS (
        SELECT exchange, symbol, gap AS usual_gap_ms FROM gaps WHERE gap IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY exchange, symbol ORDER BY count(*) DESC, gap) = 1
    )
    SELECT exchange, symbol, count(*) AS settlement_count, usual_gap_ms,
        count(*) FILTER (gap > usual_gap_ms) AS longer_gaps, count(*) FILTER (gap < usual_gap_ms) AS shorter_gaps,
        max(gap) AS longest_gap_ms, arg_max(gap, moment) AS last_gap_ms
    FROM gaps LEFT JOIN usual USING (exchange, symbol) GROUP BY ALL
"""
