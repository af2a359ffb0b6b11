"""Data quality reports for invalid, unfinished or revised candles and incomplete wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    struct,
    when,
)

from wickline.feeds import KLINE_FEEDS, Feed
from wickline.functions.clock import HOUR_MS, utc_date
from wickline.functions.columns import all_of, any_of
from wickline.functions.numbers import parse_finite, relative_change
from wickline.operators.frames import join_summary, union_all
from wickline.operators.versions import get_latest_raw_rows
from wickline.operators.wide import get_current_bars
from wickline.schemas import (
    AGGREGATES,
    EVENT_MEASURES,
    LONG,
    MEASURES,
    TEXT,
    WRITE_TIME,
    TableSpec,
    make_schema,
)
from wickline.sources.raw import read_raw_timestamps
from wickline.sources.tables import Warehouse, stored

CANDLE_VIOLATIONS = TableSpec(
    "candle_violations",
    make_schema(exchange=TEXT, symbol=TEXT, kline_timestamp=LONG, violation=TEXT),
)

_PRICE_COLUMNS = ("open", "high", "low", "close")
_CANDLE_KEY = ("kline_timestamp", "exchange", "symbol")


def candle_rule_violations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the parsed values of each candle's latest version and write one row per violation to ``target``."""
    source = Warehouse(spark, data_dir)
    violations = union_all(
        _find_violations(feed, source.read(feed.table)) for feed in KLINE_FEEDS
    )
    return stored(violations, CANDLE_VIOLATIONS, target)


def unfinished_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candles last written before their hour ended, excluding each table's latest hour, which is still open."""
    versions = _read_candle_versions(Warehouse(spark, data_dir))
    hour = col("kline_timestamp")
    candles = versions.groupBy(*_CANDLE_KEY).agg(F.max(WRITE_TIME).alias(WRITE_TIME))
    unfinished = candles.withColumn("observed_ms", col(WRITE_TIME) - hour).filter(
        col("observed_ms") < HOUR_MS
    )
    max_hour_by_symbol = versions.groupBy("exchange", "symbol").agg(
        F.max(hour).alias("symbol_end")
    )
    max_hour_by_exchange = versions.groupBy("exchange").agg(
        F.max(hour).alias("table_end")
    )
    stale_candles = unfinished.join(broadcast(max_hour_by_exchange), "exchange").filter(
        hour < col("table_end")
    )
    return join_summary(
        stale_candles, max_hour_by_symbol, ["exchange", "symbol"]
    ).select(
        "exchange",
        "symbol",
        hour,
        WRITE_TIME,
        "observed_ms",
        (hour < col("symbol_end")).alias("has_later_candle"),
    )


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per symbol, how often and by how much close and volume changed after a candle closed."""
    versions = _read_candle_versions(Warehouse(spark, data_dir))
    after_close = versions.filter(col(WRITE_TIME) - HOUR_MS >= col("kline_timestamp"))
    parsed = after_close.withColumns(
        {name: parse_finite(name) for name in ("close", "volume")}
    )
    version = when(
        _all_not_null("close", "volume"), struct(WRITE_TIME, "close", "volume")
    )
    candles = parsed.groupBy(*_CANDLE_KEY).agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )

    first, last = col("first"), col("last")
    is_revised = (first["close"] != last["close"]) | (first["volume"] != last["volume"])
    return (
        candles.filter(first.isNotNull())
        .groupBy("exchange", "symbol")
        .agg(
            count("*").alias("candle_count"),
            count_if(is_revised).alias("revised_candles"),
            F.max(F.abs(relative_change(first["close"], last["close"]))).alias(
                "max_close_change"
            ),
            F.max(F.abs(relative_change(first["volume"], last["volume"]))).alias(
                "max_volume_change"
            ),
        )
    )


def aggregate_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wide rows with each measure type populated, per day and exchange. Complete rows have price, volume, OI."""
    checks = {
        "with_price": _all_not_null(*EVENT_MEASURES["price"]),
        "with_volume": _all_not_null("volume_base", "volume_quot"),
        "with_oi": _all_not_null("oi_open"),
        "with_trades": _all_not_null("trades_count"),
        "with_liquidations": any_of(
            _all_not_null(name) for name in EVENT_MEASURES["liquidations"]
        ),
        "with_funding": _all_not_null("funding_rate"),
    }
    checks["complete_bars"] = (
        checks["with_price"] & checks["with_volume"] & checks["with_oi"]
    )
    counts_by_market = (
        get_current_bars(Warehouse(spark, data_dir).read(AGGREGATES), *MEASURES)
        .groupBy(utc_date("agg_timestamp").alias("utc_date"), "exchange", "market")
        .agg(
            count("*").alias("bars"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )
    return counts_by_market.groupBy("utc_date", "exchange").agg(
        F.sum("bars").alias("bar_count"),
        count("*").alias("market_count"),
        *(F.sum(name).alias(name) for name in checks),
    )


def _all_not_null(*columns: str) -> Column:
    return all_of(col(name).isNotNull() for name in columns)


def _read_candle_versions(source: Warehouse) -> DataFrame:
    return read_raw_timestamps(
        source, KLINE_FEEDS, ["close", "volume"]
    ).withColumnRenamed("time", "kline_timestamp")


def _find_violations(feed: Feed, raw_rows: DataFrame) -> DataFrame:
    """Return one row per rule violation. A rule applies only where all of its inputs are valid, finite numbers."""
    is_out_of_range = (least("open", "close") < col("low")) | (
        greatest("open", "close") > col("high")
    )
    columns = [*_PRICE_COLUMNS, "volume"]
    rules = {
        "price_not_positive": _all_not_null(*_PRICE_COLUMNS)
        & (least(*_PRICE_COLUMNS) <= 0),
        "outside_range": _all_not_null(*_PRICE_COLUMNS) & is_out_of_range,
        "negative_volume": col("volume") < 0,
    }
    if taker_buy_col := feed.events["volume"].get("volume_base_buy_taker"):
        columns.append(taker_buy_col)
        rules["taker_above_total"] = col(taker_buy_col) > col("volume")

    candles = get_latest_raw_rows(feed, raw_rows, columns).withColumns(
        {name: parse_finite(name) for name in columns}
    )
    violation = explode(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    rule_results = candles.select(
        "exchange",
        "symbol",
        col("source_timestamp").alias("kline_timestamp"),
        violation.alias("violation"),
    )
    return rule_results.filter(col("violation").isNotNull())
