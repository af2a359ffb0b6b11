"""DuckDB reference queries for the page loaders."""

from __future__ import annotations

from wickline.operators.fragments_sql import (
    latest_raw_rows,
    format_each,
    floor_to_hour,
    json_type_matches,
)

# The (integer, text) record fields of each response type. The first field listed is the timestamp.
_RECORD_FIELDS = {
    ("binance", "kline"): (
        "open_time close_time trade_num",
        "open high low close volume quote_asset_volume taker_buy_base taker_buy_quote",
    ),
    ("binance", "funding"): ("funding_time", "funding_rate mark_price"),
    ("binance", "open_interest"): ("time", "open_interest"),
    ("binance", "ratio"): ("timestamp", "long_short_ratio long_account short_account"),
    ("bybit", "kline"): ("", "start_time open high low close volume turnover"),
    ("bybit", "funding"): ("", "funding_rate_timestamp funding_rate"),
    ("bybit", "open_interest"): ("", "timestamp open_interest"),
    ("bybit", "ratio"): ("", "timestamp symbol buyRatio sellRatio"),
}


def parsed_pages_sql(exchange: str, kind: str) -> str:
    """Build SQL that parses pages of one kind into JSON ``records`` and valid ``times``, both null if parsing fails."""
    int_fields, text_fields = (
        names.split() for names in _RECORD_FIELDS[exchange, kind]
    )
    type_checks = [json_type_matches("r", name, "integer") for name in int_fields] + [
        json_type_matches("r", name, "text") for name in text_fields
    ]
    json_path = "$.result.list" if (exchange, kind) == ("bybit", "ratio") else "$.rows"
    time_expr = f"(r ->> '$.{(int_fields + text_fields)[0]}')"
    return f"""(
        SELECT *,
            [IF(regexp_full_match({time_expr}, '[+-]?[0-9]+'), TRY_CAST({time_expr} AS BIGINT), NULL) FOR r IN records] AS times
        FROM (
            SELECT * EXCLUDE (doc), CASE
                WHEN json_type(doc, '{json_path}') = 'ARRAY' AND len([
                    r FOR r IN json_extract(doc, '{json_path}[*]')
                    IF NOT coalesce(json_type(r) = 'OBJECT' AND {" AND ".join(type_checks)}, false)
                ]) = 0 THEN json_extract(doc, '{json_path}[*]') END AS records
            FROM (
                SELECT *, TRY_CAST(body AS JSON) AS doc FROM fetch_pages
                WHERE exchange = '{exchange}' AND kind = '{kind}'
            )
        )
    )"""


def text_field(name: str, record: str = "record") -> str:
    return f"coalesce({record} ->> '$.{name}', '')"


def _ingest_query(exchange: str, kind: str, columns: str) -> str:
    record_slice = "[1:1]" if kind == "open_interest" else ""
    return f"""
        SELECT symbol, symbol[:-5] AS base, symbol[-4:] AS quot, {columns}, fetched_timestamp AS updated_timestamp
        FROM (
            SELECT task_id, symbol, fetched_timestamp,
                unnest(records{record_slice}) AS record, unnest(times{record_slice}) AS moment
            FROM {parsed_pages_sql(exchange, kind)}
        )
        LEFT JOIN (
            SELECT task_id, first(records[1] ORDER BY fetched_timestamp DESC, page_id DESC) AS ratio
            FROM {parsed_pages_sql(exchange, "ratio")} WHERE len(records) > 0 GROUP BY task_id
        ) USING (task_id)
        WHERE length(symbol) >= 4 AND moment IS NOT NULL
    """


_CANDLE_COLUMNS = format_each(
    f'{text_field("{0}")} AS "{{0}}"', ("open", "high", "low", "close", "volume")
)

DATA_PAGES = "({})".format(
    " UNION ALL ".join(
        f"SELECT * FROM {parsed_pages_sql(*key)}"
        for key in _RECORD_FIELDS
        if key[1] != "ratio"
    )
)

INGEST_BINANCE_KLINE = _ingest_query(
    "binance",
    "kline",
    f"""{floor_to_hour("moment")} AS kline_timestamp, moment AS open_time,
        coalesce((record ->> '$.close_time')::BIGINT, 0) AS close_time, {_CANDLE_COLUMNS},
        coalesce((record ->> '$.trade_num')::BIGINT, 0) AS trade_num,
        {text_field("quote_asset_volume")} AS quot_asset_volume,
        {text_field("taker_buy_base")} AS taker_buy_base_asset_volume,
        {text_field("taker_buy_quote")} AS taker_buy_quot_asset_volume""",
)
INGEST_BINANCE_FUNDING = _ingest_query(
    "binance",
    "funding",
    f"""{floor_to_hour("moment")} AS funding_timestamp, {text_field("funding_rate")} AS rate,
        {text_field("mark_price")} AS mark_price""",
)
INGEST_BINANCE_OPEN_INTEREST = _ingest_query(
    "binance",
    "open_interest",
    f"""moment AS oi_timestamp, {text_field("open_interest")} AS open_interest,
        {text_field("long_short_ratio", "ratio")} AS long_short_ratio,
        {text_field("long_account", "ratio")} AS long_account,
        {text_field("short_account", "ratio")} AS short_account""",
)
INGEST_BYBIT_KLINE = _ingest_query(
    "bybit",
    "kline",
    f"""{floor_to_hour("moment")} AS kline_timestamp, {text_field("start_time")} AS start_time, {_CANDLE_COLUMNS},
        {text_field("turnover")} AS turnover""",
)
INGEST_BYBIT_FUNDING = _ingest_query(
    "bybit",
    "funding",
    f"{floor_to_hour('moment')} AS funding_timestamp, {text_field('funding_rate')} AS rate",
)
INGEST_BYBIT_OPEN_INTEREST = _ingest_query(
    "bybit",
    "open_interest",
    f"""{floor_to_hour("moment")} AS oi_timestamp, {text_field("open_interest")} AS open_interest,
        {text_field("buyRatio", "ratio")} AS buy_ratio, {text_field("sellRatio", "ratio")} AS sell_ratio""",
)

UPSERT_RAW_KLINES = f"""
    WITH old AS {latest_raw_rows("raw_bybit_kline", "kline_timestamp")},
        merged AS {latest_raw_rows(f"(SELECT * FROM raw_bybit_kline UNION ALL {INGEST_BYBIT_KLINE})", "kline_timestamp")}
    SELECT merged.* REPLACE (lower(merged.symbol) AS symbol, lower(merged.base) AS base, lower(merged.quot) AS quot),
        CASE WHEN old.symbol IS NULL THEN 'inserted' WHEN old = merged THEN 'kept' ELSE 'updated' END AS action
    FROM merged LEFT JOIN old
        ON lower(old.symbol) = lower(merged.symbol) AND old.kline_timestamp = merged.kline_timestamp
"""

PAGE_REJECTS = f"""
    WITH judged AS (
        SELECT *, CASE WHEN body IS NULL THEN 'failed' WHEN records IS NULL THEN 'unreadable'
            WHEN length(symbol) < 4 THEN 'short_symbol'
            WHEN kind = 'open_interest' AND len(records) = 0 THEN 'no_value' END AS reason
        FROM {DATA_PAGES}
    )
    SELECT page_id, -1 AS record_index, exchange, kind, symbol, reason FROM judged WHERE reason IS NOT NULL
    UNION ALL
    SELECT page_id, (place - 1)::INTEGER, exchange, kind, symbol, 'bad_time'
    FROM (SELECT *, unnest(times) AS moment, generate_subscripts(times, 1) AS place FROM judged WHERE reason IS NULL)
    WHERE moment IS NULL AND (kind <> 'open_interest' OR place = 1)
"""
