"""DuckDB reference queries for the cross-market analytics."""

from wickline.operators.fragments_sql import BARS, RETURNS

CONSOLIDATED_HOURLY = f"""
    SELECT market, agg_timestamp, count(*) AS exchange_count,
        sum(price_close * volume_quot) FILTER (price_close > 0 AND volume_quot > 0)
            / sum(volume_quot) FILTER (price_close > 0 AND volume_quot > 0) AS price_close,
        sum(volume_quot) FILTER (volume_quot > 0) AS volume_quot,
        sum(oi_open * price_open) FILTER (oi_open > 0 AND price_open > 0) AS oi_value
    FROM {BARS} GROUP BY 1, 2
"""

EXCHANGE_PRICE_SPREAD = f"""
    WITH priced AS (FROM {BARS} WHERE price_close > 0), spreads AS (
        SELECT market, utc_date, 10000 * abs(bybit.price_close - binance.price_close) / binance.price_close AS bps,
            bybit.price_close > binance.price_close AS is_higher
        FROM priced AS binance JOIN priced AS bybit USING (market, agg_timestamp, utc_date)
        WHERE binance.exchange = 'binance' AND bybit.exchange = 'bybit'
    )
    SELECT market, utc_date, count(*) AS hour_count, avg(bps) AS mean_bps, median(bps) AS median_bps,
        max(bps) AS max_bps, count(*) FILTER (is_higher) AS bybit_higher_hours
    FROM spreads GROUP BY 1, 2
"""

FUNDING_CARRY_DAILY = f"""
    SELECT market, utc_date, binance_settlements, bybit_settlements, round(binance, 10) AS binance_rate,
        round(bybit, 10) AS bybit_rate, round(binance - bybit, 10) AS rate_difference,
        round(sum(binance - bybit) OVER (PARTITION BY market ORDER BY utc_date), 10) AS cumulative_difference
    FROM (
        SELECT market, utc_date, count(*) FILTER (exchange = 'binance') AS binance_settlements,
            count(*) FILTER (exchange = 'bybit') AS bybit_settlements,
            sum(funding_rate) FILTER (exchange = 'binance') AS binance,
            sum(funding_rate) FILTER (exchange = 'bybit') AS bybit
        FROM {BARS} WHERE exchange IN ('binance', 'bybit') AND funding_rate IS NOT NULL GROUP BY 1, 2
    )
"""

TOP_MARKETS_DAILY = f"""
    WITH ranked AS (
        SELECT exchange, utc_date,
            (row_number() OVER (PARTITION BY exchange, utc_date ORDER BY volume DESC, market))::INTEGER AS volume_rank,
            market, volume AS volume_quot, volume / sum(volume) OVER (PARTITION BY exchange, utc_date) AS volume_share
        FROM (
            SELECT exchange, utc_date, market, sum(volume_quot) AS volume FROM {BARS} WHERE volume_quot > 0 GROUP BY ALL
        )
    )
    SELECT today.*, yesterday.volume_rank AS previous_rank
    FROM ranked AS today LEFT JOIN ranked AS yesterday
        ON yesterday.exchange = today.exchange AND yesterday.market = today.market
        AND yesterday.utc_date = today.utc_date - 1
    WHERE today.volume_rank <= 10
"""

MARKET_BETA = f"""
    SELECT exchange, market, count(*) AS return_count,
        IF(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
        IF(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
    FROM (SELECT *, log_return AS y, avg(log_return) OVER (PARTITION BY exchange, agg_timestamp) AS x FROM {RETURNS})
    GROUP BY 1, 2 HAVING count(*) >= 24
"""

LEADER_CORRELATIONS = f"""
    WITH moves AS {RETURNS}, leaders AS (
        SELECT exchange, market FROM {BARS} WHERE volume_quot > 0 GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY exchange ORDER BY sum(volume_quot) DESC, market) <= 5
    )
    SELECT exchange, market, leader, count(*) AS hour_count,
        IF(min(x) < max(x) AND min(log_return) < max(log_return), corr(log_return, x), NULL) AS correlation
    FROM moves JOIN (
        SELECT exchange, agg_timestamp, market AS leader, log_return AS x
        FROM moves JOIN leaders USING (exchange, market)
    ) USING (exchange, agg_timestamp)
    WHERE market <> leader GROUP BY 1, 2, 3 HAVING count(*) >= 24
"""
