"""DuckDB queries for the final output tables of the streaming jobs, independent of micro-batch boundaries."""

from wickline.operators.fragments_sql import (
    COLLECTED_EVENTS,
    DELIVERIES,
    HOUR_MS_SQL,
    collected_events,
    decoded_deliveries,
    format_each,
    floor_to_hour,
    wide_rows_sql,
)
from wickline.plans.generate_sql import candidate_events
from wickline.plans.ingest_sql import DATA_PAGES, parsed_pages_sql, text_field
from wickline.schemas import EVENT_MEASURES

_NOW = f"(SELECT max(updated_timestamp) FROM {COLLECTED_EVENTS})"

COLLECT_EVENTS = f"SELECT * FROM {COLLECTED_EVENTS}"

_REPAIR_ATTEMPTS = decoded_deliveries(
    "(SELECT repair_id AS message_id, 0 AS publish_timestamp, body FROM message_repairs)"
)

_REPAIRED_MESSAGES = f"""(
    SELECT message_id, publish_timestamp, first(body ORDER BY submitted_timestamp, repair_id) AS body
    FROM message_repairs
    JOIN (SELECT message_id, publish_timestamp FROM {DELIVERIES} WHERE reason IS NOT NULL) USING (message_id)
    WHERE repair_id IN (SELECT message_id FROM {_REPAIR_ATTEMPTS} WHERE reason IS NULL)
    GROUP BY 1, 2
)"""

REPLAY_DEAD_LETTERS = (
    f"FROM {COLLECTED_EVENTS} UNION ALL FROM {collected_events(_REPAIRED_MESSAGES)}"
)

STREAM_DELIVERY_STATS = f"""
    SELECT {floor_to_hour("publish_timestamp")} AS publish_hour, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
        sum(copies - 1)::BIGINT AS redeliveries, count(reason) AS undecodable_messages,
        sum(strlen(body))::BIGINT AS message_bytes
    FROM (SELECT message_id, publish_timestamp, body, reason, count(*) AS copies FROM {DELIVERIES} GROUP BY ALL)
    GROUP BY 1
"""

STREAM_HOURLY_AGGREGATES = f"SELECT * FROM {wide_rows_sql(COLLECTED_EVENTS)}"

STREAM_CLOSED_HOURS = f"""
    SELECT * EXCLUDE (updated_timestamp)
    FROM {wide_rows_sql(f"(FROM {COLLECTED_EVENTS} WHERE updated_timestamp - 3 * {HOUR_MS_SQL} < event_timestamp)")}
    WHERE agg_timestamp <= {_NOW} - 3 * {HOUR_MS_SQL}
"""

STREAM_INGEST_PAGES = f"""
    SELECT exchange, kind, lower(symbol) AS symbol, {floor_to_hour("moment")} AS hour_timestamp, count(*) AS version_count,
        min(fetched_timestamp) AS first_write, max(fetched_timestamp) AS last_write
    FROM (SELECT exchange, kind, symbol, fetched_timestamp, unnest(times) AS moment FROM {DATA_PAGES})
    WHERE kind <> 'open_interest' AND length(symbol) >= 4 AND moment IS NOT NULL GROUP BY 1, 2, 3, 4
"""

STREAM_OPEN_INTEREST_RATIOS = f"""
    WITH ratios AS (
        SELECT *, {text_field("long_account", "records[1]")} AS longs,
            {text_field("short_account", "records[1]")} AS shorts
        FROM {parsed_pages_sql("binance", "ratio")}
        UNION ALL
        SELECT *, {text_field("buyRatio", "records[1]")}, {text_field("sellRatio", "records[1]")}
        FROM {parsed_pages_sql("bybit", "ratio")}
    )
    SELECT oi.page_id, oi.exchange, oi.symbol, oi.times[1] AS oi_timestamp,
        {text_field("open_interest", "oi.records[1]")} AS open_interest, ratios.page_id AS ratio_page_id,
        coalesce(longs, '') AS long_share, coalesce(shorts, '') AS short_share
    FROM {DATA_PAGES} AS oi LEFT JOIN ratios
        ON ratios.exchange = oi.exchange AND ratios.task_id = oi.task_id AND len(ratios.records) > 0
        AND ratios.fetched_timestamp - oi.fetched_timestamp BETWEEN 0 AND 10000
    WHERE oi.kind = 'open_interest' AND oi.times[1] IS NOT NULL AND length(oi.symbol) >= 4
    QUALIFY row_number() OVER (PARTITION BY oi.page_id ORDER BY ratios.fetched_timestamp, ratios.page_id) = 1
"""

STREAM_KLINE_EVENTS = f"""
    SELECT symbol, event, event_timestamp, market, {format_each("{0}", EVENT_MEASURES["price"] + EVENT_MEASURES["volume"])},
        trades_count, updated_timestamp
    FROM {candidate_events("binance", "kline")} WHERE fault IS NULL
"""

STREAM_SILENT_MARKETS = f"""
    SELECT * FROM (
        SELECT *, coalesce(resumed_at, {_NOW}) - silent_from AS silent_ms
        FROM (
            SELECT *, lead(silent_from) OVER (PARTITION BY exchange, market ORDER BY silent_from) AS resumed_at
            FROM (
                SELECT DISTINCT exchange, market, publish_timestamp AS silent_from
                FROM {DELIVERIES} WHERE reason IS NULL AND has_price
            )
        )
    )
    WHERE silent_ms > 90 * 60000
"""

STREAM_PRICE_DIVERGENCE = f"""
    WITH closes AS (FROM {wide_rows_sql(COLLECTED_EVENTS)} WHERE price_close > 0)
    SELECT market, agg_timestamp AS event_timestamp, binance.price_close AS binance_close,
        bybit.price_close AS bybit_close, round(10000 * (bybit_close - binance_close) / binance_close, 6) AS spread_bps
    FROM closes AS binance JOIN closes AS bybit USING (market, agg_timestamp)
    WHERE binance.exchange = 'binance' AND bybit.exchange = 'bybit' AND abs(spread_bps) > 50
"""
