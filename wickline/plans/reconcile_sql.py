"""DuckDB reference queries for the reconciliation reports."""

from wickline.operators.fragments_sql import (
    CURRENT_AGGREGATES,
    DELIVERIES,
    HOUR_MS_SQL,
    date_of,
    format_each,
    wide_rows_sql,
)
from wickline.plans.chain_sql import REBUILD_AGGREGATES_FROM_RAW

QUEUE_DEAD_LETTERS = f"""
    SELECT message_id, publish_timestamp, reason, body, count(*) AS deliveries
    FROM {DELIVERIES} WHERE reason IS NOT NULL GROUP BY ALL
"""

LATE_EVENT_REPORT = f"""
    SELECT {date_of("event_timestamp")} AS utc_date, exchange, event, count(*) AS row_count,
        count(*) FILTER (is_late) AS late_rows, count(DISTINCT slot) FILTER (is_late) AS late_keys,
        count(DISTINCT slot) - count(DISTINCT slot) FILTER (NOT is_late) AS lost_keys, max(lag_ms) AS max_lag_ms
    FROM (
        SELECT *, updated_timestamp - event_timestamp AS lag_ms, lag_ms >= 3 * {HOUR_MS_SQL} AS is_late,
            (market, event_timestamp) AS slot
        FROM exchange_events_1h
    )
    GROUP BY 1, 2, 3
"""

RECONCILE_RAW_TO_EVENTS = f"""
    SELECT agg_timestamp AS event_timestamp, exchange, market,
        {format_each("IF(expected.{0} IS NOT NULL AND found.{0} IS NULL, 1, 0)", separator=" + ")} AS missing_measures,
        {format_each("IF(expected.{0} <> found.{0}, 1, 0)", separator=" + ")} AS differing_measures
    FROM ({REBUILD_AGGREGATES_FROM_RAW}) AS expected
    LEFT JOIN {wide_rows_sql("exchange_events_1h")} AS found USING (agg_timestamp, exchange, market)
    WHERE missing_measures + differing_measures > 0
"""

RECONCILE_EVENTS_TO_AGGREGATES = f"""
    SELECT agg_timestamp, exchange, market, IF(is_missing, 'missing', 'stale') AS status,
        IF(is_missing, NULL, differing) AS differing_measures
    FROM (
        SELECT agg_timestamp, exchange, market, found.updated_timestamp IS NULL AS is_missing,
            concat_ws(',', {format_each("IF(expected.{0} IS DISTINCT FROM found.{0}, '{0}', NULL)")}) AS differing
        FROM {wide_rows_sql("exchange_events_1h")} AS expected
        LEFT JOIN {CURRENT_AGGREGATES} AS found USING (agg_timestamp, exchange, market)
    )
    WHERE is_missing OR differing <> ''
"""
