"""Per-symbol analytics that read the raw tables, because the wide table merges symbols and omits account shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, try_divide, when

from wickline.feeds import (
    ACCOUNT_SHARE_COLUMNS,
    FUNDING_FEEDS,
    KLINE_FEEDS,
    OPEN_INTEREST_FEEDS,
    Feed,
)
from wickline.functions.clock import floor_hour
from wickline.functions.numbers import parse_finite
from wickline.functions.symbols import market_name
from wickline.operators.frames import union_all
from wickline.operators.series import Series, forward_fill
from wickline.operators.versions import get_latest_raw_rows
from wickline.sources.tables import Warehouse

_SYMBOL_KEY = ("exchange", "symbol")


def combined_quote_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum volume across symbols per exchange, market and hour, and identify the top symbol by quote volume."""
    source = Warehouse(spark, data_dir)
    candles = union_all(
        _read_latest_numeric_rows(
            source,
            feed,
            volume_base="volume",
            volume_quot=feed.events["volume"]["volume_quot"],
        )
        for feed in KLINE_FEEDS
    )
    top_symbol = F.max(struct("volume_quot", "symbol"))
    return (
        candles.filter((col("volume_base") >= 0) & (col("volume_quot") >= 0))
        .groupBy(
            "exchange",
            market_name("base").alias("market"),
            col("source_timestamp").alias("kline_timestamp"),
        )
        .agg(
            count("*").alias("symbol_count"),
            F.sum("volume_base").alias("volume_base"),
            F.sum("volume_quot").alias("volume_quot"),
            top_symbol["symbol"].alias("main_symbol"),
            try_divide(top_symbol["volume_quot"], F.sum("volume_quot")).alias(
                "main_share"
            ),
        )
    )


def latest_open_interest_with_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest valid open interest and latest valid account shares, whose timestamps may differ."""
    timestamp = col("source_timestamp")
    oi_timestamp = when(col("open_interest").isNotNull(), timestamp)
    ratio_timestamp = when(
        col("long_share").isNotNull() & col("short_share").isNotNull(), timestamp
    )
    latest_by_symbol = (
        _read_open_interest_snapshots(Warehouse(spark, data_dir))
        .groupBy(*_SYMBOL_KEY)
        .agg(
            F.max(oi_timestamp).alias("oi_timestamp"),
            max_by("open_interest", oi_timestamp).alias("open_interest"),
            F.max(ratio_timestamp).alias("ratio_timestamp"),
            max_by("long_share", ratio_timestamp).alias("long_share"),
            max_by("short_share", ratio_timestamp).alias("short_share"),
        )
    )
    return latest_by_symbol.filter(col("oi_timestamp").isNotNull())


def long_short_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's hourly share of long accounts, with the latest funding rate settled as of that hour.

    The as-of join is implemented by unioning shares and settlements, then forward-filling the settlements.
    """
    source = Warehouse(spark, data_dir)
    timestamp = col("source_timestamp")
    share = col("long_share")
    rate = col("rate")
    shares = _read_open_interest_snapshots(source).withColumn(
        "hour_timestamp", floor_hour(timestamp)
    )
    rates = union_all(
        _read_latest_numeric_rows(source, feed, rate="rate") for feed in FUNDING_FEEDS
    )
    timeline = (
        shares.unionByName(
            rates.withColumn("hour_timestamp", timestamp), allowMissingColumns=True
        )
        .groupBy(*_SYMBOL_KEY, "hour_timestamp")
        .agg(
            max_by(share, when(share.isNotNull(), timestamp)).alias("long_share"),
            F.max(rate).alias("rate"),
        )
    )
    filled = Series(_SYMBOL_KEY, "hour_timestamp").scan(
        timeline,
        funding_timestamp=forward_fill(when(rate.isNotNull(), col("hour_timestamp"))),
        funding_rate=forward_fill(rate),
    )
    return filled.filter(share.isNotNull()).drop("rate")


def _read_latest_numeric_rows(
    source: Warehouse, feed: Feed, **columns: str
) -> DataFrame:
    """Read the feed's latest row versions, parsing ``columns`` (alias -> raw column) as finite numbers."""
    latest_rows = get_latest_raw_rows(
        feed, source.read(feed.table), ["base", *columns.values()]
    )
    numeric_columns = [
        parse_finite(column).alias(alias) for alias, column in columns.items()
    ]
    return latest_rows.select(
        *_SYMBOL_KEY, "base", "source_timestamp", *numeric_columns
    )


def _read_open_interest_snapshots(source: Warehouse) -> DataFrame:
    def read_feed(feed: Feed) -> DataFrame:
        long_column, short_column = ACCOUNT_SHARE_COLUMNS[feed.exchange]
        return _read_latest_numeric_rows(
            source,
            feed,
            open_interest="open_interest",
            long_share=long_column,
            short_share=short_column,
        )

    return union_all(map(read_feed, OPEN_INTEREST_FEEDS))
