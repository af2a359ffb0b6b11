"""DuckDB reference query for the backtest."""

from wickline.operators.fragments_sql import BARS

FUNDING_CARRY_BACKTEST = f"""
    WITH days AS (
        SELECT exchange, market, utc_date, arg_max(price_close, agg_timestamp) FILTER (price_close > 0) AS close,
            round(sum(funding_rate), 10) AS funding
        FROM {BARS} GROUP BY ALL
    ), tilts AS (
        SELECT exchange, market, utc_date + 1 AS utc_date, close AS close_before,
            IF(min(funding) OVER day = max(funding) OVER day, 0, avg(funding) OVER day - funding) AS tilt
        FROM days WHERE close IS NOT NULL AND funding IS NOT NULL WINDOW day AS (PARTITION BY exchange, utc_date)
    ), weights AS (
        SELECT *, coalesce(tilt / nullif(sum(abs(tilt)) OVER (PARTITION BY exchange, utc_date), 0), 0) AS weight
        FROM tilts
    ), totals AS (
        SELECT exchange, utc_date, count(weight) AS market_count,
            coalesce(sum(weight * (close / close_before - 1)), 0) AS price,
            coalesce(sum(-weight * funding), 0) AS carry,
            sum(abs(coalesce(weight, 0) - coalesce(weight_before, 0))) AS traded
        FROM weights
        LEFT JOIN days USING (exchange, market, utc_date)
        FULL JOIN (SELECT exchange, market, utc_date + 1 AS utc_date, weight AS weight_before FROM weights)
            USING (exchange, market, utc_date)
        GROUP BY 1, 2
    )
    SELECT exchange, utc_date, market_count, round(price, 12) AS price_pnl, round(carry, 12) AS funding_pnl,
        round(traded, 12) AS turnover,
        round(sum(price + carry) OVER (PARTITION BY exchange ORDER BY utc_date), 12) AS cumulative_pnl
    FROM totals
    WHERE market_count > 0 AND utc_date <= (SELECT max(utc_date) FROM days WHERE days.exchange = totals.exchange)
"""
