"""DuckDB reference queries for the data quality reports."""

from wickline.operators.fragments_sql import (
    BARS,
    HOUR_MS_SQL,
    latest_raw_rows,
    format_each,
    parse_finite_double,
)
from wickline.schemas import EVENT_MEASURES


def parsed_candles_sql(binance_table: str, bybit_table: str) -> str:
    """Union both candle tables in SQL, parsing ``o``, ``h``, ``l``, ``c``, ``v``, ``q``, ``taker`` as finite values."""
    column_by_alias = {
        "o": "open",
        "h": "high",
        "l": "low",
        "c": "close",
        "v": "volume",
    }
    common_columns = (
        "lower(symbol) AS symbol, base, kline_timestamp, updated_timestamp, "
        + ", ".join(
            f"{parse_finite_double(f'candle.{column}')} AS {alias}"
            for alias, column in column_by_alias.items()
        )
    )
    return f"""(
        SELECT 'binance' AS exchange, {common_columns}, {parse_finite_double("quot_asset_volume")} AS q,
            {parse_finite_double("taker_buy_base_asset_volume")} AS taker
        FROM {binance_table} AS candle
        UNION ALL SELECT 'bybit', {common_columns}, {parse_finite_double("turnover")}, NULL FROM {bybit_table} AS candle
    )"""


CURRENT_CANDLES = parsed_candles_sql(
    latest_raw_rows("raw_binance_kline", "kline_timestamp"),
    latest_raw_rows("raw_bybit_kline", "kline_timestamp"),
)

CANDLE_RULE_VIOLATIONS = f"""
    SELECT * FROM (
        SELECT exchange, symbol, kline_timestamp, unnest([
            IF(o + h + l + c IS NOT NULL AND (o <= 0 OR h <= 0 OR l <= 0 OR c <= 0), 'price_not_positive', NULL),
            IF(o + h + l + c IS NOT NULL AND (o < l OR o > h OR c < l OR c > h), 'outside_range', NULL),
            IF(v < 0, 'negative_volume', NULL),
            IF(taker > v, 'taker_above_total', NULL)
        ]) AS violation
        FROM {CURRENT_CANDLES}
    )
    WHERE violation IS NOT NULL
"""

UNFINISHED_CANDLES = f"""
    SELECT exchange, symbol, kline_timestamp, updated_timestamp, updated_timestamp - kline_timestamp AS observed_ms,
        kline_timestamp < max(kline_timestamp) OVER (PARTITION BY exchange, symbol) AS has_later_candle
    FROM {CURRENT_CANDLES}
    QUALIFY observed_ms < {HOUR_MS_SQL} AND kline_timestamp < max(kline_timestamp) OVER (PARTITION BY exchange)
"""

CANDLE_REVISIONS = f"""
    SELECT exchange, symbol, count(*) AS candle_count,
        count(*) FILTER (closes[1] <> closes[-1] OR volumes[1] <> volumes[-1]) AS revised_candles,
        max(IF(closes[1] > 0, abs(closes[-1] - closes[1]) / closes[1], NULL)) AS max_close_change,
        max(IF(volumes[1] > 0, abs(volumes[-1] - volumes[1]) / volumes[1], NULL)) AS max_volume_change
    FROM (
        SELECT exchange, symbol, list(c ORDER BY updated_timestamp, c, v) AS closes,
            list(v ORDER BY updated_timestamp, c, v) AS volumes
        FROM {parsed_candles_sql("raw_binance_kline", "raw_bybit_kline")}
        WHERE updated_timestamp >= kline_timestamp + {HOUR_MS_SQL} AND c IS NOT NULL AND v IS NOT NULL
        GROUP BY exchange, symbol, kline_timestamp
    )
    GROUP BY 1, 2
"""

AGGREGATE_COMPLETENESS = f"""
    SELECT utc_date, exchange, count(*) AS bar_count, count(DISTINCT market) AS market_count,
        count(*) FILTER (has_price) AS with_price, count(*) FILTER (has_volume) AS with_volume,
        count(oi_open) AS with_oi, count(trades_count) AS with_trades,
        count(coalesce({format_each("{0}", EVENT_MEASURES["liquidations"])})) AS with_liquidations,
        count(funding_rate) AS with_funding, count(oi_open) FILTER (has_price AND has_volume) AS complete_bars
    FROM (
        SELECT *, {format_each("{0} IS NOT NULL", EVENT_MEASURES["price"], " AND ")} AS has_price,
            volume_base IS NOT NULL AND volume_quot IS NOT NULL AS has_volume
        FROM {BARS}
    )
    GROUP BY 1, 2
"""
