"""DuckDB reference queries for the provenance reports."""

from wickline.operators.fragments_sql import floor_to_hour
from wickline.plans.generate_sql import candidate_events
from wickline.plans.ingest_sql import DATA_PAGES, parsed_pages_sql

WIDE_ROW_LINEAGE = f"""
    SELECT * EXCLUDE (source), source.symbol AS source_symbol, source.time AS source_timestamp,
        source.written AS source_written,
        coalesce(source.symbol <> lag(source.symbol IGNORE NULLS) OVER in_order, false) AS symbol_changed
    FROM (
        SELECT event, event_timestamp, exchange, market, count(*) - count(fault) AS valid_offers,
            count(fault) AS dropped_offers,
            max({{time: source_timestamp, symbol: symbol, written: updated_timestamp}}) FILTER (fault IS NULL) AS source
        FROM {candidate_events()} GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY event, exchange, market ORDER BY event_timestamp)
"""

FETCH_CALL_AUDIT = f"""
    WITH calls AS (
        SELECT DISTINCT * EXCLUDE (page_id, records, times), records IS NULL AS has_failed
        FROM (FROM {DATA_PAGES} UNION ALL {parsed_pages_sql("binance", "ratio")} UNION ALL {parsed_pages_sql("bybit", "ratio")})
    )
    SELECT exchange, kind, {floor_to_hour("fetched_timestamp")} AS hour_timestamp, count(*) AS call_count,
        count(*) FILTER (has_failed) AS failed_calls, count(wait) AS recovered_calls, max(wait) AS max_recovery_ms,
        max(rate) AS peak_rate, count(*) FILTER (rate > 7) AS over_limit_calls
    FROM (
        SELECT *, count(*) OVER (PARTITION BY exchange, kind ORDER BY fetched_timestamp RANGE 999 PRECEDING) AS rate,
            IF(has_failed, min(fetched_timestamp) FILTER (NOT has_failed) OVER retries - fetched_timestamp, NULL)
                AS wait
        FROM calls
        WINDOW retries AS (
            PARTITION BY exchange, kind, task_id, asked_start, asked_end
            ORDER BY fetched_timestamp RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        )
    )
    GROUP BY 1, 2, 3
"""
