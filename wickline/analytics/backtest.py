"""Backtest a simple trading strategy on the stored bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    lit,
    max_by,
    try_divide,
    when,
)

from wickline.analytics.bars import MARKET_KEY, read_bars
from wickline.functions.clock import DAY_MS, floor_div
from wickline.functions.numbers import positive_or_null
from wickline.operators.frames import join_summary
from wickline.session import checkpoint_dataframe

_RATE_DECIMALS = 10
_RESULT_DECIMALS = 12


def funding_carry_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily PnL per exchange for a portfolio that is long low-funding markets and short high-funding markets.

    A market is eligible if it has a close and a funding rate on the previous day. Its weight is the mean rate across
    eligible markets minus its own, normalized so that absolute weights sum to 1. PnL is split into price and funding
    components, with null terms treated as 0. Days with no eligible markets or after the last bar are omitted.
    """
    day = col("day")
    funding = col("funding")
    close = positive_or_null("price_close")
    exchange_day_key = ["exchange", "day"]
    daily_df = checkpoint_dataframe(
        read_bars(spark, data_dir, "price_close", "funding_rate")
        .groupBy(*MARKET_KEY, floor_div("agg_timestamp", DAY_MS).alias("day"))
        .agg(
            max_by(close, when(close.isNotNull(), col("agg_timestamp"))).alias("close"),
            F.round(F.sum("funding_rate"), _RATE_DECIMALS).alias("funding"),
        )
    )
    eligible_df = daily_df.filter("close IS NOT NULL AND funding IS NOT NULL")
    # Averaging equal rates can introduce floating-point error, which normalization would amplify into full positions.
    mean_funding = when(F.min(funding) == F.max(funding), F.min(funding)).otherwise(
        avg(funding)
    )
    with_mean_df = join_summary(
        eligible_df,
        eligible_df.groupBy(*exchange_day_key).agg(mean_funding.alias("mean")),
        exchange_day_key,
    )
    raw_weight = col("mean") - funding
    scales_df = with_mean_df.groupBy(*exchange_day_key).agg(
        F.sum(F.abs(raw_weight)).alias("scale")
    )
    weights_df = join_summary(with_mean_df, scales_df, exchange_day_key).withColumn(
        "weight", _coalesce_zero(try_divide(raw_weight, "scale"))
    )

    holdings_df = weights_df.select(
        *MARKET_KEY,
        (day + 1).alias("day"),
        "weight",
        col("close").alias("close_before"),
    )
    previous_holdings_df = weights_df.select(
        *MARKET_KEY, (day + 2).alias("day"), col("weight").alias("weight_before")
    )
    weight = col("weight")
    market_day_key = [*MARKET_KEY, "day"]
    positions_df = (
        daily_df.withColumn("traded_day", day)
        .join(holdings_df, market_day_key, "full")
        .join(previous_holdings_df, market_day_key, "full")
    )
    totals_df = positions_df.groupBy(*exchange_day_key).agg(
        count(weight).alias("market_count"),
        _coalesce_zero(F.sum(weight * (col("close") / col("close_before") - 1))).alias(
            "price_pnl"
        ),
        _coalesce_zero(F.sum(-weight * funding)).alias("funding_pnl"),
        F.sum(F.abs(_coalesce_zero(weight) - _coalesce_zero("weight_before"))).alias(
            "turnover"
        ),
        F.max("traded_day").alias("traded_day"),
    )

    # After aggregation there is one row per exchange and day, so each window partition fits in a single task.
    exchange_window = Window.partitionBy("exchange")
    cumulative_pnl = F.sum(col("price_pnl") + col("funding_pnl")).over(
        exchange_window.orderBy(day)
    )
    metric_columns = ("price_pnl", "funding_pnl", "turnover", "cumulative_pnl")
    return (
        totals_df.withColumns(
            {
                "cumulative_pnl": cumulative_pnl,
                "last_day": F.max("traded_day").over(exchange_window),
            }
        )
        .filter("market_count > 0 AND day <= last_day")
        .select(
            "exchange",
            date_from_unix_date(day.try_cast("int")).alias("utc_date"),
            "market_count",
            *(F.round(name, _RESULT_DECIMALS).alias(name) for name in metric_columns),
        )
    )


def _coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0.0))
