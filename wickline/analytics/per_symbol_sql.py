"""DuckDB reference queries for the per-symbol analytics over the raw tables."""

from wickline.operators.fragments_sql import (
    latest_raw_rows,
    parse_finite_double,
    floor_to_hour,
)
from wickline.plans.quality_sql import CURRENT_CANDLES

_SNAPSHOTS = " UNION ALL ".join(
    f"""
    SELECT '{exchange}' AS exchange, lower(symbol) AS symbol, oi_timestamp AS moment,
        {parse_finite_double("open_interest")} AS interest, {parse_finite_double(long_column)} AS longs, {parse_finite_double(short_column)} AS shorts
    FROM {latest_raw_rows(f"raw_{exchange}_open_interest", "oi_timestamp")}
    """
    for exchange, long_column, short_column in [
        ("binance", "long_account", "short_account"),
        ("bybit", "buy_ratio", "sell_ratio"),
    ]
)

_SETTLEMENTS = " UNION ALL ".join(f"""
    SELECT '{exchange}' AS exchange, lower(symbol) AS symbol, funding_timestamp, {parse_finite_double("rate")} AS funding_rate
    FROM {latest_raw_rows(f"raw_{exchange}_funding", "funding_timestamp")}
    """ for exchange in ("binance", "bybit"))

COMBINED_QUOTE_VOLUME = f"""
    SELECT exchange, lower(base) || '-usd' AS market, kline_timestamp, count(*) AS symbol_count, sum(v) AS volume_base,
        sum(q) AS volume_quot, first(symbol ORDER BY q DESC, symbol DESC) AS main_symbol,
        max(q) / nullif(sum(q), 0) AS main_share
    FROM {CURRENT_CANDLES} WHERE v >= 0 AND q >= 0 GROUP BY 1, 2, 3
"""

LATEST_OPEN_INTEREST_WITH_RATIO = f"""
    WITH snapshots AS ({_SNAPSHOTS})
    SELECT * FROM (
        SELECT DISTINCT ON (exchange, symbol) exchange, symbol, moment AS oi_timestamp, interest AS open_interest
        FROM snapshots WHERE interest IS NOT NULL ORDER BY moment DESC
    )
    LEFT JOIN (
        SELECT DISTINCT ON (exchange, symbol) exchange, symbol, moment AS ratio_timestamp, longs AS long_share,
            shorts AS short_share
        FROM snapshots WHERE longs IS NOT NULL AND shorts IS NOT NULL ORDER BY moment DESC
    ) USING (exchange, symbol)
"""

LONG_SHORT_POSITIONING = f"""
    WITH shares AS (
        SELECT exchange, symbol, {floor_to_hour("moment")} AS hour_timestamp, arg_max(longs, moment) AS long_share
        FROM ({_SNAPSHOTS}) WHERE longs IS NOT NULL GROUP BY 1, 2, 3
    )
    SELECT shares.*, funding_timestamp, funding_rate
    FROM shares ASOF LEFT JOIN (FROM ({_SETTLEMENTS}) WHERE funding_rate IS NOT NULL) AS settled
        ON settled.exchange = shares.exchange AND settled.symbol = shares.symbol AND hour_timestamp >= funding_timestamp
"""
