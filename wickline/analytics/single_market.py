"""Time-series analytics computed independently for each exchange and market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from wickline.analytics.bars import (
    HOURLY_SERIES,
    MARKET_KEY,
    add_log_return,
    read_bars,
    read_returns,
)
from wickline.functions.clock import (
    ALL_TIME,
    DAY_MS,
    HOUR_MS,
    WEEK_MS,
    TimeRange,
    floor_div,
    utc_date,
)
from wickline.functions.numbers import all_positive, positive_or_null, relative_change
from wickline.operators.series import forward_fill, lead_value, running_sum, value_at
from wickline.schemas import DATE, DOUBLE, LONG, TEXT, TableSpec, make_schema
from wickline.sources.tables import Table

DAILY_CANDLES = TableSpec(
    "daily_candles",
    make_schema(
        exchange=TEXT,
        market=TEXT,
        utc_date=DATE,
        bar_count=LONG,
        price_open=DOUBLE,
        price_close=DOUBLE,
        price_high=DOUBLE,
        price_low=DOUBLE,
        volume_base=DOUBLE,
        volume_quot=DOUBLE,
        oi_open=DOUBLE,
        trades_count=LONG,
    ),
    key=("utc_date",),
)

VARIANCE_DECAY = 0.94

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def daily_candles(
    spark: SparkSession,
    data_dir: str,
    span: TimeRange = ALL_TIME,
    target: str | None = None,
) -> DataFrame:
    """Aggregate bars into daily candles for every day overlapping ``span`` and upsert them into ``target`` by date."""
    bars = read_bars(
        spark, data_dir, *DAILY_CANDLES.columns[4:], span=span.whole_days()
    )
    non_null_timestamps = {
        name: when(col(name).isNotNull(), col("agg_timestamp")) for name in bars.columns
    }
    candles = bars.groupBy(
        *MARKET_KEY, utc_date("agg_timestamp").alias("utc_date")
    ).agg(
        count("*").alias("bar_count"),
        min_by("price_open", non_null_timestamps["price_open"]).alias("price_open"),
        max_by("price_close", non_null_timestamps["price_close"]).alias("price_close"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        min_by("oi_open", non_null_timestamps["oi_open"]).alias("oi_open"),
        *(
            F.sum(name).alias(name)
            for name in ("volume_base", "volume_quot", "trades_count")
        ),
    )
    table = Table.output(spark, DAILY_CANDLES, target)
    table.upsert(candles)
    return table.read()


def dense_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hour from a market's first bar to its last, forward-filling price, open interest and funding rate.

    The forward fill runs on the existing bars only; each bar is then exploded into one row per hour up to the next bar.
    """
    timestamp = col("agg_timestamp")
    close = col("price_close")
    fill_columns = ("price_close", "oi_open", "funding_rate")
    bars = read_bars(spark, data_dir, *fill_columns, "volume_quot").filter(
        timestamp % HOUR_MS == 0
    )
    filled = HOURLY_SERIES.scan(
        bars,
        next_bar=lead_value(timestamp),
        priced_at=forward_fill(when(close.isNotNull(), timestamp)),
        **{name: forward_fill(name) for name in fill_columns},
    )
    last_hour = coalesce(col("next_bar") - HOUR_MS, timestamp)
    weekly_chunks = filled.withColumn(
        "week", explode(sequence(timestamp, last_hour, lit(WEEK_MS)))
    )
    hours = sequence(
        "week", least(col("week") + WEEK_MS - HOUR_MS, last_hour), lit(HOUR_MS)
    )
    hour = col("hour")
    return weekly_chunks.withColumn("hour", explode(hours)).select(
        *MARKET_KEY,
        hour.alias("agg_timestamp"),
        (hour != timestamp).alias("is_filled"),
        *fill_columns,
        when(hour == timestamp, col("volume_quot")).alias("volume_quot"),
        floor_div(hour - col("priced_at"), HOUR_MS).alias("price_age_hours"),
    )


def rolling_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's log return and its trailing 24-hour volatility, volume and volume-weighted average price."""

    def add_rolling_stats(bars: DataFrame, window: WindowSpec) -> DataFrame:
        window_24h = window.rangeBetween(HOUR_MS - DAY_MS, 0)
        has_volume = all_positive("volume_base", "volume_quot")
        base_volume, quote_volume = (
            F.sum(when(has_volume, col(name))).over(window_24h)
            for name in ("volume_base", "volume_quot")
        )
        return add_log_return(bars, window).withColumns(
            {
                "return_count": count("log_return").over(window_24h),
                "volatility_24h": stddev_samp("log_return").over(window_24h),
                "volume_quot_24h": quote_volume,
                "average_price_24h": quote_volume / base_volume,
            }
        )

    measures = ("price_close", "volume_base", "volume_quot")
    return HOURLY_SERIES.look_around(
        read_bars(spark, data_dir, *measures), add_rolling_stats, before=DAY_MS
    ).drop(*measures)


def ewma_volatility(
    spark: SparkSession, data_dir: str, decay: float = VARIANCE_DECAY
) -> DataFrame:
    """Compute EWMA volatility over each market's full history, and standardize each return by the prior volatility."""
    log_return = col("log_return")
    return HOURLY_SERIES.exponential_mean(
        read_returns(spark, data_dir), log_return * log_return, decay
    ).select(
        *MARKET_KEY,
        "agg_timestamp",
        log_return,
        sqrt("mean").alias("volatility"),
        try_divide(log_return, sqrt("previous_mean")).alias("shock"),
    )


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate tail quantiles of each market's hourly returns, for risk limits."""
    levels = {"p01": 0.01, "p05": 0.05, "p95": 0.95, "p99": 0.99}
    quantiles = percentile_approx(
        "log_return", list(levels.values()), _QUANTILE_ACCURACY
    )
    by_market = read_returns(spark, data_dir).groupBy(*MARKET_KEY)
    return by_market.agg(
        count("*").alias("return_count"),
        F.min("log_return").alias("min_return"),
        *(quantiles[index].alias(name) for index, name in enumerate(levels)),
        F.max("log_return").alias("max_return"),
    )


def taker_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net taker flow (buy minus sell quote volume), its imbalance ratio and its running total."""
    buy_volume = col("volume_quot_buy_taker")
    sell_volume = col("volume_quot_sell_taker")
    bars = read_bars(spark, data_dir, "volume_quot_buy_taker", "volume_quot_sell_taker")
    flows = bars.filter((buy_volume >= 0) & (sell_volume >= 0)).select(
        *MARKET_KEY,
        "agg_timestamp",
        F.round(buy_volume - sell_volume, 2).alias("net_flow"),
        try_divide(buy_volume - sell_volume, buy_volume + sell_volume).alias(
            "imbalance"
        ),
    )
    totals = HOURLY_SERIES.scan(flows, cumulative_flow=running_sum("net_flow"))
    return totals.withColumn("cumulative_flow", F.round("cumulative_flow", 2))


def open_interest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour into a regime by the direction of its open-interest and price changes."""

    def add_oi_close(bars: DataFrame, window: WindowSpec) -> DataFrame:
        return bars.withColumn("oi_close", value_at("oi_open", window, HOUR_MS))

    measures = ("price_open", "price_close", "oi_open")
    hourly = HOURLY_SERIES.look_around(
        read_bars(spark, data_dir, *measures), add_oi_close, after=HOUR_MS
    )
    oi_change = relative_change("oi_open", "oi_close")
    price_change = relative_change("price_open", "price_close")
    regime = (
        when((oi_change == 0) | (price_change == 0), "flat")
        .when(
            oi_change > 0,
            when(price_change > 0, "long_buildup").otherwise("short_buildup"),
        )
        .otherwise(when(price_change > 0, "short_covering").otherwise("long_unwinding"))
    )
    return hourly.filter(all_positive(*measures, "oi_close")).select(
        *MARKET_KEY,
        "agg_timestamp",
        oi_change.alias("oi_change"),
        price_change.alias("price_change"),
        (col("oi_open") * col("price_open")).alias("oi_value"),
        regime.alias("regime"),
    )


def liquidation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours with liquidations into episodes, with their totals and open-to-close price change."""
    metrics = ("shorts_count", "longs_count", "shorts_quot_volume", "longs_quot_volume")
    bars = read_bars(
        spark,
        data_dir,
        "price_open",
        "price_close",
        *(f"liquidations_{name}" for name in metrics),
    )
    hourly = bars.select(
        *MARKET_KEY,
        "agg_timestamp",
        lit(1).alias("hour_count"),
        *(coalesce(f"liquidations_{name}", lit(0)).alias(name) for name in metrics),
        struct("agg_timestamp", "price_open").alias("first"),
        struct("agg_timestamp", "price_close").alias("last"),
    )
    active_hours = hourly.filter(col("shorts_count") + col("longs_count") > 0)
    episodes = HOURLY_SERIES.runs(
        active_hours,
        HOUR_MS,
        first=F.min,
        last=F.max,
        **dict.fromkeys(("hour_count", *metrics), F.sum),
    )
    return episodes.select(
        *MARKET_KEY,
        col("run_start").alias("start_timestamp"),
        col("run_end").alias("end_timestamp"),
        "hour_count",
        *metrics,
        relative_change("first.price_open", positive_or_null("last.price_close")).alias(
            "price_change"
        ),
    )
