"""DuckDB reference queries for profiling: expected results for exact metrics, ground truth for approximate ones."""

from wickline.operators.fragments_sql import date_of

HEAVY_MARKETS = """
    SELECT market, count(*) AS estimated_rows, (SELECT count(*) FROM exchange_events_1h) AS total_rows
    FROM exchange_events_1h GROUP BY market HAVING 50 * count(*) >= (SELECT count(*) FROM exchange_events_1h)
"""

SORTED_WRITE_LAGS = """
    SELECT exchange, event, list_sort(list(updated_timestamp - event_timestamp)) AS lags
    FROM exchange_events_1h GROUP BY 1, 2
"""

EXACT_DISTINCT_KEYS = f"""
    WITH dated AS (SELECT *, {date_of("event_timestamp")} AS utc_date FROM exchange_events_1h)
    SELECT utc_date, exchange, count(*) AS row_count,
        count(DISTINCT (event, event_timestamp, market)) AS distinct_events,
        count(DISTINCT market) AS distinct_markets, (
            SELECT count(DISTINCT market) FROM dated AS past
            WHERE past.exchange = dated.exchange AND past.utc_date <= dated.utc_date
        ) AS markets_to_date
    FROM dated GROUP BY utc_date, exchange
"""
