"""The symbol universe: exchange listings, symbols fetched per feed, and symbol-to-market mappings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from wickline.feeds import EXCHANGES, FEEDS, Feed
from wickline.functions.clock import Instant, TimeRange, millis_or_now
from wickline.functions.columns import lookup
from wickline.functions.symbols import has_quote, market_name, symbol_base, symbol_quote
from wickline.operators.series import Series, lead_value, running_sum
from wickline.schemas import FETCH_TASKS, INSTRUMENTS
from wickline.session import checkpoint_dataframe
from wickline.sources.raw import read_raw_timestamps
from wickline.sources.tables import Table, Warehouse, build_run_label

_LISTINGS_PER_SLICE = 128


def get_latest_listings(instruments: DataFrame) -> DataFrame:
    """Return the rows of the latest listing for each supported exchange."""
    supported = instruments.filter(col("exchange").isin(*EXCHANGES))
    latest_timestamps = supported.groupBy("exchange").agg(
        F.max("fetched_timestamp").alias("fetched_timestamp")
    )
    return supported.join(
        broadcast(latest_timestamps), ["exchange", "fetched_timestamp"], "left_semi"
    )


def get_feed_symbols(
    instruments: Table,
    feeds: Sequence[Feed] = FEEDS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the (exchange, kind, symbol) combinations fetched by ``feeds``.

    Symbols come from the latest listing, excluding dated futures and any others that a feed skips. An explicit
    ``symbols`` list overrides the listing and bypasses these filters.
    """
    if symbols is not None:
        requested = [
            (feed.exchange, feed.kind, symbol)
            for feed in feeds
            for symbol in dict.fromkeys(symbols)
        ]
        return instruments.spark.createDataFrame(
            requested, "exchange string, kind string, symbol string"
        )
    kinds = [
        when(
            (col("exchange") == feed.exchange)
            & ~col("symbol").rlike(feed.skipped_symbols),
            feed.kind,
        )
        for feed in feeds
    ]
    listed_symbols = (
        get_latest_listings(instruments.read()).select("exchange", "symbol").distinct()
    )
    return listed_symbols.select(
        "exchange", explode(array_compact(array(*kinds))).alias("kind"), "symbol"
    )


def plan_fetch(
    instruments: Table,
    tasks: Table,
    *,
    feeds: Sequence[Feed] = FEEDS,
    run_time: Instant | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
    symbols: Sequence[str] | None = None,
) -> None:
    """Append one fetch task per feed and symbol, using the feed's lookback unless ``start`` or ``end`` overrides it.

    The task ID is a hash of the task's parameters. Planning the same run again is a no-op.
    """
    run_time = millis_or_now(run_time)
    ranges = {
        feed.name: TimeRange.lookback(run_time, feed.lookback_hours).override(
            start, end
        )
        for feed in feeds
    }
    feed_name = concat_ws("_", "exchange", "kind")
    planned_tasks = get_feed_symbols(instruments, feeds, symbols).withColumns(
        {
            "run_timestamp": lit(run_time).cast("bigint"),
            "start_timestamp": lookup(
                feed_name, {name: span.start for name, span in ranges.items()}
            ).cast("bigint"),
            "end_timestamp": lookup(
                feed_name, {name: span.end for name, span in ranges.items()}
            ).cast("bigint"),
        }
    )
    label = build_run_label("plan", run_time, ranges, symbols)
    tasks.append(
        planned_tasks.withColumn("task_id", xxhash64(*planned_tasks.columns)), label
    )


def market_universe(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return the symbols fetched by each feed, with their base, quote and market."""
    base = symbol_base("symbol")
    feed_symbols = get_feed_symbols(
        Warehouse(spark, data_dir).table(INSTRUMENTS), symbols=symbols
    )
    return feed_symbols.withColumns(
        {"base": base, "quot": symbol_quote("symbol"), "market": market_name(base)}
    )


def plan_scheduled_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch tasks for the hourly run due at the latest listing timestamp."""
    instruments = Warehouse(spark, data_dir).table(INSTRUMENTS)
    tasks = Warehouse.scratch(spark, "plan").table(FETCH_TASKS)
    plan_fetch(
        instruments,
        tasks,
        run_time=instruments.read().agg(F.max("fetched_timestamp")).first()[0],
    )
    return tasks.read().drop("task_id", "run_timestamp")


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's contiguous listing periods. Relisting a delisted symbol starts a new period."""
    instruments = Warehouse(spark, data_dir).read(INSTRUMENTS)
    time = col("fetched_timestamp")
    listings = instruments.select("exchange", time).distinct()
    by_exchange = Series(("exchange",), "fetched_timestamp")
    listings = by_exchange.scan(
        listings, number=running_sum(lit(1)), next_listing=lead_value(time)
    )

    symbol_listings = instruments.select("exchange", "symbol", time).distinct()
    symbol_listings = symbol_listings.join(
        listings, ["exchange", "fetched_timestamp"]
    ).withColumns(
        {
            "listed_from": time,
            "last": struct(
                time.alias("last_seen"), col("next_listing").alias("removed_at")
            ),
        }
    )
    periods = Series(("exchange", "symbol"), "number", _LISTINGS_PER_SLICE).runs(
        symbol_listings, step=1, listed_from=F.min, last=F.max
    )
    listing_count = col("run_end") - col("run_start") + 1
    return periods.select(
        "exchange",
        "symbol",
        "listed_from",
        "last.*",
        listing_count.alias("listing_count"),
    )


def symbol_market_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored symbols to markets, showing where symbols with different quote currencies share a market."""
    feed_counts = (
        read_raw_timestamps(Warehouse(spark, data_dir))
        .groupBy("exchange", "kind", "symbol")
        .count()
    )
    symbols = checkpoint_dataframe(
        feed_counts.groupBy("exchange", "symbol")
        .agg(
            count("*").cast("int").alias("feed_count"),
            F.sum("count").alias("row_count"),
        )
        .filter(has_quote("symbol"))
        .withColumn("base", symbol_base("symbol"))
    )
    exchange_counts = [
        count_if(col("exchange") == exchange).alias(exchange) for exchange in EXCHANGES
    ]
    return symbols.join(symbols.groupBy("base").agg(*exchange_counts), "base").select(
        "exchange",
        "symbol",
        "base",
        symbol_quote("symbol").alias("real_quot"),
        market_name("base").alias("market"),
        "feed_count",
        "row_count",
        lookup("exchange", {exchange: col(exchange) for exchange in EXCHANGES}).alias(
            "symbols_in_market"
        ),
        (least(*EXCHANGES) > 0).alias("on_both_exchanges"),
    )
