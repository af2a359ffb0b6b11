"""DuckDB reference queries for the single-market analytics."""

from wickline.operators.fragments_sql import BARS, HOUR_MS_SQL, RETURNS, format_each

DAILY_CANDLES = f"""
    SELECT exchange, market, utc_date, count(*) AS bar_count, arg_min(price_open, agg_timestamp) AS price_open,
        arg_max(price_close, agg_timestamp) AS price_close, max(price_high) AS price_high, min(price_low) AS price_low,
        sum(volume_base) AS volume_base, sum(volume_quot) AS volume_quot, arg_min(oi_open, agg_timestamp) AS oi_open,
        sum(trades_count)::BIGINT AS trades_count
    FROM {BARS} GROUP BY 1, 2, 3
"""

DENSE_HOURLY_SERIES = f"""
    WITH bars AS (FROM {BARS} WHERE agg_timestamp % {HOUR_MS_SQL} = 0), hours AS (
        SELECT exchange, market,
            unnest(generate_series(min(agg_timestamp), max(agg_timestamp), {HOUR_MS_SQL})) AS agg_timestamp
        FROM bars GROUP BY 1, 2
    )
    SELECT exchange, market, agg_timestamp, utc_date IS NULL AS is_filled,
        {format_each("last_value(bars.{0} IGNORE NULLS) OVER past AS {0}", ("price_close", "oi_open", "funding_rate"))},
        volume_quot,
        (agg_timestamp - max(IF(bars.price_close IS NULL, NULL, agg_timestamp)) OVER past) // {HOUR_MS_SQL} AS price_age_hours
    FROM hours LEFT JOIN bars USING (exchange, market, agg_timestamp)
    WINDOW past AS (PARTITION BY exchange, market ORDER BY agg_timestamp)
"""

ROLLING_MARKET_STATS = f"""
    SELECT exchange, market, agg_timestamp, log_return, count(log_return) OVER recent AS return_count,
        stddev_samp(log_return) OVER recent AS volatility_24h,
        sum(volume_quot) FILTER (has_traded) OVER recent AS volume_quot_24h,
        volume_quot_24h / sum(volume_base) FILTER (has_traded) OVER recent AS average_price_24h
    FROM (SELECT *, volume_base > 0 AND volume_quot > 0 AS has_traded FROM {BARS})
    LEFT JOIN {RETURNS} USING (exchange, market, agg_timestamp)
    WINDOW recent AS (PARTITION BY exchange, market ORDER BY agg_timestamp RANGE 23 * {HOUR_MS_SQL} PRECEDING)
"""

EWMA_VOLATILITY = f"""
    SELECT *,
        log_return / nullif(lag(volatility) OVER (PARTITION BY exchange, market ORDER BY agg_timestamp), 0) AS shock
    FROM (
        SELECT *, sqrt(list_reduce(
            list(log_return * log_return) OVER (PARTITION BY exchange, market ORDER BY agg_timestamp),
            lambda variance, squared: 0.94 * variance + 0.06 * squared
        )) AS volatility
        FROM {RETURNS}
    )
"""

TAKER_FLOW = f"""
    SELECT exchange, market, agg_timestamp, round(buy - sell, 2) AS net_flow,
        (buy - sell) / nullif(buy + sell, 0) AS imbalance,
        round(sum(round(buy - sell, 2)) OVER (PARTITION BY exchange, market ORDER BY agg_timestamp), 2)
            AS cumulative_flow
    FROM (SELECT *, volume_quot_buy_taker AS buy, volume_quot_sell_taker AS sell FROM {BARS})
    WHERE buy >= 0 AND sell >= 0
"""

OPEN_INTEREST_CHANGES = f"""
    WITH bars AS (FROM {BARS} WHERE oi_open > 0)
    SELECT exchange, market, agg_timestamp, (oi_close - oi_open) / oi_open AS oi_change,
        (price_close - price_open) / price_open AS price_change, oi_open * price_open AS oi_value,
        CASE WHEN oi_change = 0 OR price_change = 0 THEN 'flat'
            WHEN oi_change > 0 AND price_change > 0 THEN 'long_buildup' WHEN oi_change > 0 THEN 'short_buildup'
            WHEN price_change > 0 THEN 'short_covering' ELSE 'long_unwinding' END AS regime
    FROM bars JOIN (SELECT exchange, market, agg_timestamp - {HOUR_MS_SQL} AS agg_timestamp, oi_open AS oi_close FROM bars)
        USING (exchange, market, agg_timestamp)
    WHERE price_open > 0 AND price_close > 0
"""

LIQUIDATION_EPISODES = f"""
    SELECT * EXCLUDE (opened, closed), IF(opened > 0 AND closed > 0, (closed - opened) / opened, NULL) AS price_change
    FROM (
        SELECT exchange, market, min(agg_timestamp) AS start_timestamp, max(agg_timestamp) AS end_timestamp,
            count(*) AS hour_count,
            {format_each("sum(coalesce(liquidations_{0}_count, 0))::BIGINT AS {0}_count", ("shorts", "longs"))},
            {format_each("sum(coalesce(liquidations_{0}_quot_volume, 0)) AS {0}_quot_volume", ("shorts", "longs"))},
            first(price_open ORDER BY agg_timestamp) AS opened, last(price_close ORDER BY agg_timestamp) AS closed
        FROM (
            SELECT *, agg_timestamp - {HOUR_MS_SQL} * row_number() OVER (
                PARTITION BY exchange, market, agg_timestamp % {HOUR_MS_SQL} ORDER BY agg_timestamp
            ) AS run
            FROM {BARS} WHERE coalesce(liquidations_shorts_count, 0) + coalesce(liquidations_longs_count, 0) > 0
        )
        GROUP BY exchange, market, run
    )
"""
