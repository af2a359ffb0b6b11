"""DuckDB reference queries for the multi-stage pipeline jobs."""

from wickline.operators.fragments_sql import (
    COLLECTED_EVENTS,
    format_each,
    floor_to_hour,
    wide_rows_sql,
)
from wickline.plans import ingest_sql
from wickline.plans.generate_sql import EVENT_COLUMNS, candidate_events, in_lookback


def _rebuild_sql(prefix: str, condition: str = "true") -> str:
    return f"""
        SELECT agg_timestamp, exchange, market, base, quot, {format_each("max({0}) AS {0}")}
        FROM (
            SELECT *, {floor_to_hour("event_timestamp")} AS agg_timestamp
            FROM {candidate_events(prefix=prefix)} WHERE fault IS NULL AND {condition}
            QUALIFY row_number() OVER (
                PARTITION BY event, agg_timestamp, exchange, market ORDER BY source_timestamp DESC, symbol DESC
            ) = 1
        )
        GROUP BY 1, 2, 3, 4, 5
    """


REBUILD_AGGREGATES_FROM_RAW = _rebuild_sql("raw")

_WITH_LOADED_PAGES = f"""
    WITH all_binance_kline AS (FROM raw_binance_kline UNION ALL {ingest_sql.INGEST_BINANCE_KLINE}),
    all_binance_funding AS (FROM raw_binance_funding UNION ALL {ingest_sql.INGEST_BINANCE_FUNDING}),
    all_binance_open_interest AS (FROM raw_binance_open_interest UNION ALL {ingest_sql.INGEST_BINANCE_OPEN_INTEREST}),
    all_bybit_kline AS (FROM raw_bybit_kline UNION ALL {ingest_sql.INGEST_BYBIT_KLINE}),
    all_bybit_funding AS (FROM raw_bybit_funding UNION ALL {ingest_sql.INGEST_BYBIT_FUNDING}),
    all_bybit_open_interest AS (FROM raw_bybit_open_interest UNION ALL {ingest_sql.INGEST_BYBIT_OPEN_INTEREST})
"""

PAGES_TO_AGGREGATES = _WITH_LOADED_PAGES + _rebuild_sql("all")

_LATEST_FETCH_TIME = "(SELECT max(fetched_timestamp) FROM fetch_pages)"

HOURLY_CYCLE = f"""
    {_WITH_LOADED_PAGES}
    SELECT *, {_LATEST_FETCH_TIME} AS updated_timestamp FROM ({_rebuild_sql("all", in_lookback(_LATEST_FETCH_TIME))})
"""

COLLECT_PUBLISHED_EVENTS = (
    f"SELECT {EVENT_COLUMNS} FROM {candidate_events()} WHERE fault IS NULL"
)

COLLECT_AND_AGGREGATE = f"""
    SELECT * EXCLUDE (updated_timestamp) FROM {wide_rows_sql(f"(FROM exchange_events_1h UNION ALL FROM {COLLECTED_EVENTS})")}
"""
