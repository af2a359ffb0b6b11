"""Cross-market analytics that compare one market across exchanges, or markets within one exchange."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    date_add,
    desc,
    median,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wickline.analytics.bars import (
    MARKET_KEY,
    MIN_RETURNS,
    read_bars,
    read_returns,
    compute_returns,
)
from wickline.feeds import EXCHANGES
from wickline.functions.clock import DAY_MS, floor_to, utc_date
from wickline.functions.numbers import all_positive, positive_or_null
from wickline.operators.frames import join_summary, top_n_per_key
from wickline.operators.series import Series, running_sum
from wickline.session import checkpoint_dataframe

_RATE_DECIMALS = 10


def consolidated_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume-weighted close, total volume and open-interest value across exchanges per market and hour."""
    bars = read_bars(
        spark, data_dir, "price_open", "price_close", "volume_quot", "oi_open"
    )
    weight = when(all_positive("price_close", "volume_quot"), col("volume_quot"))
    return bars.groupBy("market", "agg_timestamp").agg(
        F.count("*").alias("exchange_count"),
        (F.sum(weight * col("price_close")) / F.sum(weight)).alias("price_close"),
        F.sum(positive_or_null("volume_quot")).alias("volume_quot"),
        F.sum(positive_or_null("oi_open") * positive_or_null("price_open")).alias(
            "oi_value"
        ),
    )


def exchange_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the absolute spread between the two exchanges' hourly closes per market and day, in basis points."""
    closes = [
        F.max(_when_exchange(exchange, positive_or_null("price_close"))).alias(exchange)
        for exchange in EXCHANGES
    ]
    hourly = (
        read_bars(spark, data_dir, "price_close")
        .groupBy("market", "agg_timestamp")
        .agg(*closes)
    )
    binance, bybit = col("binance"), col("bybit")
    spreads = hourly.withColumn(
        "bps", 10_000 * F.abs(bybit - binance) / binance
    ).filter(col("bps").isNotNull())
    return spreads.groupBy("market", utc_date("agg_timestamp").alias("utc_date")).agg(
        F.count("*").alias("hour_count"),
        avg("bps").alias("mean_bps"),
        median("bps").alias("median_bps"),
        F.max("bps").alias("max_bps"),
        count_if(bybit > binance).alias("bybit_higher_hours"),
    )


def funding_carry_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each exchange's settled funding rates per market and day, with the daily and cumulative difference."""
    rate = col("funding_rate")
    bars = read_bars(spark, data_dir, "funding_rate")
    settlements = bars.filter(col("exchange").isin(*EXCHANGES) & rate.isNotNull())
    daily = settlements.groupBy(
        "market", floor_to("agg_timestamp", DAY_MS).alias("day")
    ).agg(
        *(
            F.count(_when_exchange(exchange, rate)).alias(f"{exchange}_settlements")
            for exchange in EXCHANGES
        ),
        *(
            F.sum(_when_exchange(exchange, rate)).alias(f"{exchange}_rate")
            for exchange in EXCHANGES
        ),
    )
    daily = daily.withColumn("rate_difference", col("binance_rate") - col("bybit_rate"))
    totals = Series(("market",), "day", 64 * DAY_MS).scan(
        daily, cumulative_difference=running_sum("rate_difference")
    )
    rate_columns = (
        "binance_rate",
        "bybit_rate",
        "rate_difference",
        "cumulative_difference",
    )
    return totals.select(
        "market",
        utc_date("day").alias("utc_date"),
        "binance_settlements",
        "bybit_settlements",
        *(F.round(name, _RATE_DECIMALS).alias(name) for name in rate_columns),
    )


def top_markets_daily(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` markets by quote volume per exchange and day, with volume share and previous-day rank.

    To avoid a full sort of each day, the previous rank is computed as one plus the number of higher-ranked markets.
    """
    day_key = ["exchange", "utc_date"]
    volume = col("volume_quot")
    traded_bars = read_bars(spark, data_dir, "volume_quot").filter(volume > 0)
    by_day = traded_bars.groupBy(
        *MARKET_KEY, utc_date("agg_timestamp").alias("utc_date")
    )
    volumes = checkpoint_dataframe(by_day.agg(F.sum(volume).alias("volume_quot")))
    top_n = top_n_per_key(
        volumes, day_key, [volume.desc(), "market"], count, "volume_rank"
    )

    prev_day = volumes.select(
        *MARKET_KEY, date_add("utc_date", 1).alias("utc_date"), volume.alias("before")
    )
    peers = prev_day.withColumnsRenamed({"market": "rival", "before": "rival_before"})
    prev_volume = col("before")
    peer_volume = col("rival_before")
    is_outranked = (peer_volume > prev_volume) | (
        (peer_volume == prev_volume) & (col("rival") < col("market"))
    )
    top_n = top_n.join(prev_day, [*day_key, "market"], "left")
    # Spark splits a skewed day only in an inner join whose partitioning is not reused; the struct key prevents reuse.
    peer_counts = (
        top_n.join(peers, day_key)
        .filter(is_outranked)
        .groupBy(struct(*day_key, "market").alias("entry"))
        .count()
    )
    peer_counts = peer_counts.selectExpr("entry.*", "count AS beaten_by")
    ranked = top_n.join(peer_counts, [*day_key, "market"], "left").fillna(
        0, "beaten_by"
    )
    return ranked.join(
        volumes.groupBy(*day_key).agg(F.sum(volume).alias("total")), day_key
    ).select(
        *day_key,
        "volume_rank",
        "market",
        volume,
        (volume / col("total")).alias("volume_share"),
        when(prev_volume.isNotNull(), col("beaten_by") + 1)
        .cast("int")
        .alias("previous_rank"),
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's beta and correlation against the equal-weighted mean return of its exchange."""
    returns = read_returns(spark, data_dir)
    hour_key = ["exchange", "agg_timestamp"]
    index_returns = returns.groupBy(*hour_key).agg(
        avg("log_return").alias("index_return")
    )
    market_stats = (
        join_summary(returns, index_returns, hour_key)
        .groupBy(*MARKET_KEY)
        .agg(
            F.count("*").alias("return_count"),
            try_divide(
                covar_pop("log_return", "index_return"), _variance("index_return")
            ).alias("beta"),
            _correlation("log_return", "index_return").alias("correlation"),
        )
    )
    return market_stats.filter(col("return_count") >= MIN_RETURNS)


def leader_correlations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Correlate each market's returns with its exchange's top ``count`` markets by quote volume, to find hedges."""
    bars = read_bars(spark, data_dir, "price_close", "volume_quot")
    volumes = (
        bars.filter(col("volume_quot") > 0)
        .groupBy(*MARKET_KEY)
        .agg(F.sum("volume_quot").alias("volume"))
    )
    leaders = top_n_per_key(volumes, ["exchange"], [desc("volume"), "market"], count)

    returns = compute_returns(bars)
    leader_returns = returns.join(
        leaders, list(MARKET_KEY), "left_semi"
    ).withColumnsRenamed({"market": "leader", "log_return": "leader_return"})
    pair_stats = (
        returns.join(leader_returns, ["exchange", "agg_timestamp"])
        .filter(col("market") != col("leader"))
        .groupBy(*MARKET_KEY, "leader")
        .agg(
            F.count("*").alias("hour_count"),
            _correlation("log_return", "leader_return").alias("correlation"),
        )
    )
    return pair_stats.filter(col("hour_count") >= MIN_RETURNS)


def _when_exchange(exchange: str, value: Column) -> Column:
    return when(col("exchange") == exchange, value)


def _variance(column: str) -> Column:
    """Return the population variance, or null for a constant column to avoid dividing by rounding error."""
    return when(F.min(column) < F.max(column), var_pop(column))


def _correlation(left: str, right: str) -> Column:
    return try_divide(covar_pop(left, right), sqrt(_variance(left) * _variance(right)))
