"""Coverage reports for the raw tables: missing hours, outages, stale feeds and missed funding settlements.

A row counts as present even if its numeric values are invalid. Symbols are compared in lowercase.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    getbit,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)

from wickline.feeds import FUNDING_FEEDS, KLINE_FEEDS, OPEN_INTEREST_FEEDS, Feed
from wickline.functions.clock import (
    HOUR_MS,
    WEEK_MS,
    floor_div,
    floor_hour,
    floor_to,
    hours_spanned,
)
from wickline.functions.columns import lookup
from wickline.operators.intervals import plan_gap_requests
from wickline.operators.series import Series, lead_value, lag_value
from wickline.plans.backfill import page_span_ms
from wickline.plans.universe import get_feed_symbols, get_latest_listings
from wickline.schemas import INSTRUMENTS, LONG, TEXT, WRITE_TIME, TableSpec, make_schema
from wickline.session import checkpoint_dataframe
from wickline.sources.raw import read_raw_timestamps
from wickline.sources.tables import Warehouse, stored

REFETCH_TASKS = TableSpec(
    "refetch_tasks",
    make_schema(
        exchange=TEXT,
        symbol=TEXT,
        start_timestamp=LONG,
        end_timestamp=LONG,
        gap_hours=LONG,
    ),
)

HOURLY_FEEDS = KLINE_FEEDS + OPEN_INTEREST_FEEDS

# Funding settlements can be up to eight hours apart, so funding has a higher staleness threshold.
STALE_AFTER_MS = {
    "kline": 2 * HOUR_MS,
    "funding": 10 * HOUR_MS,
    "open_interest": 2 * HOUR_MS,
}

_SERIES_KEY = ("exchange", "kind", "symbol")
_BLOCK_MS = 64 * HOUR_MS


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of hours present per feed and symbol, from its first hour to its table's last hour."""
    source = Warehouse(spark, data_dir)
    series_df = (
        _read_present_hours(source, HOURLY_FEEDS)
        .groupBy(*_SERIES_KEY)
        .agg(
            F.min(array_min("present")).alias("first_hour"),
            F.max(array_max("present")).alias("last_hour"),
            F.sum(size("present")).alias("present_hours"),
        )
    )
    expected_hours = hours_spanned("first_hour", "table_end")
    metrics = {
        "expected_hours": expected_hours,
        "coverage_percent": 100 * col("present_hours") / expected_hours,
    }
    return (
        _with_table_end(series_df, source, HOURLY_FEEDS)
        .withColumns(metrics)
        .drop("table_end")
    )


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing candle hours for each listed symbol, from its first listing to its table's last hour.

    The set difference is computed per block, so the expected hours are never shuffled.
    """
    source = Warehouse(spark, data_dir)
    lower_symbol = lower("symbol").alias("symbol")
    listed_df = (
        get_feed_symbols(source.table(INSTRUMENTS), KLINE_FEEDS)
        .select("exchange", "kind", lower_symbol)
        .distinct()
    )
    first_hour = floor_hour(F.min("fetched_timestamp")).alias("first_hour")
    first_listed_df = (
        source.read(INSTRUMENTS).groupBy("exchange", lower_symbol).agg(first_hour)
    )
    spans_df = listed_df.join(first_listed_df, ["exchange", "symbol"])
    spans_df = _with_table_end(spans_df, source, KLINE_FEEDS).filter(
        col("first_hour") <= col("table_end")
    )
    block_starts = sequence(
        floor_to("first_hour", _BLOCK_MS), "table_end", lit(_BLOCK_MS)
    )
    blocks_df = spans_df.withColumn("block", explode(block_starts))
    blocks_df = blocks_df.join(
        _read_present_hours(source, KLINE_FEEDS), [*_SERIES_KEY, "block"], "left"
    )

    block_end = least(col("block") + _BLOCK_MS - HOUR_MS, "table_end")
    expected = sequence(greatest("block", "first_hour"), block_end, lit(HOUR_MS))
    missing = array_except(expected, coalesce("present", array()))
    return blocks_df.select(
        "exchange", "symbol", explode(missing).alias("hour_timestamp")
    )


def missing_runs(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = HOURLY_FEEDS
) -> DataFrame:
    """Find gaps of consecutive missing hours per feed and symbol. An open gap extends to its table's last hour.

    Gaps are detected by comparing each present hour with the next, so the cost is independent of gap length.
    """
    source = Warehouse(spark, data_dir)
    hour_pairs = transform(
        "present",
        lambda hour, index: struct(
            hour.alias("hour"), get("present", index + 1).alias("next_hour")
        ),
    )
    candidate_gaps = F.filter(
        hour_pairs, lambda pair: ~pair["next_hour"].eqNullSafe(pair["hour"] + HOUR_MS)
    )
    blocks_df = _read_present_hours(source, feeds).select(
        *_SERIES_KEY,
        "block",
        array_min("present").alias("first_hour"),
        candidate_gaps.alias("breaks"),
    )
    with_next_block_df = Series(_SERIES_KEY, "block", 128 * _BLOCK_MS).scan(
        blocks_df, after_block=lead_value("first_hour")
    )
    hours_df = with_next_block_df.select(
        *_SERIES_KEY, "after_block", inline_outer("breaks")
    )
    hours_df = hours_df.withColumn("next_hour", coalesce("next_hour", "after_block"))

    start = col("hour") + HOUR_MS
    end = coalesce(col("next_hour") - HOUR_MS, "table_end")
    gaps_df = _with_table_end(hours_df, source, feeds).filter(start <= end)
    return gaps_df.select(
        *_SERIES_KEY,
        start.alias("gap_start"),
        end.alias("gap_end"),
        hours_spanned(start, end).alias("gap_hours"),
        col("next_hour").isNull().alias("is_open"),
    )


def gap_refetch_plan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Plan the fewest page requests needed to backfill all missing candle hours and write them to ``target``."""
    requests_df = plan_gap_requests(
        missing_runs(spark, data_dir, KLINE_FEEDS),
        ("exchange", "symbol"),
        page_span_ms(),
    )
    return stored(requests_df, REFETCH_TASKS, target)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag and listing status per feed and symbol. Lag is relative to the latest write to any raw table."""
    source = Warehouse(spark, data_dir)
    series_df = checkpoint_dataframe(
        read_raw_timestamps(source)
        .groupBy(*_SERIES_KEY)
        .agg(
            F.max("time").alias("last_data_timestamp"),
            F.max(WRITE_TIME).alias("last_write_timestamp"),
        )
    )
    latest_write_time = series_df.agg(F.max("last_write_timestamp")).first()[0]
    lag_df = series_df.withColumn(
        "lag_ms", lit(latest_write_time) - col("last_data_timestamp")
    )
    listed_df = get_latest_listings(source.read(INSTRUMENTS)).select(
        "exchange", lower("symbol").alias("symbol"), lit(True).alias("listed")
    )
    return lag_df.join(listed_df.distinct(), ["exchange", "symbol"], "left").select(
        *lag_df.columns,
        (col("lag_ms") > lookup("kind", STALE_AFTER_MS)).alias("is_stale"),
        col("listed").isNotNull().alias("is_listed"),
    )


def funding_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each symbol's funding interval from its most frequent gap, and count the gaps that deviate from it."""
    keys = ("exchange", "symbol")
    time = col("time")
    gap = col("gap")
    settlements_df = (
        read_raw_timestamps(Warehouse(spark, data_dir), FUNDING_FEEDS)
        .select(*keys, time)
        .distinct()
    )
    gap_counts_df = checkpoint_dataframe(
        Series(keys, "time", slice_size=4 * WEEK_MS)
        .scan(settlements_df, before=lag_value(time))
        .groupBy(*keys, (time - col("before")).alias("gap"))
        .agg(count("*").alias("times"), F.max(time).alias("last_time"))
    )
    most_frequent_gap = F.min(when(gap.isNotNull(), struct(-col("times"), gap)))["gap"]
    schedules_df = gap_counts_df.groupBy(*keys).agg(
        F.sum("times").alias("settlement_count"),
        most_frequent_gap.alias("usual_gap_ms"),
        F.max(gap).alias("longest_gap_ms"),
        max_by(gap, "last_time").alias("last_gap_ms"),
    )
    deviations = {
        "longer_gaps": gap > col("usual_gap_ms"),
        "shorter_gaps": gap < col("usual_gap_ms"),
    }
    return (
        gap_counts_df.join(schedules_df, list(keys))
        .groupBy(*schedules_df.columns)
        .agg(
            *(
                F.sum(when(condition, col("times")).otherwise(0)).alias(name)
                for name, condition in deviations.items()
            )
        )
        .select(
            *keys,
            "settlement_count",
            "usual_gap_ms",
            *deviations,
            "longest_gap_ms",
            "last_gap_ms",
        )
    )


def _read_present_hours(source: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return the sorted ``present`` hours per series and 64-hour ``block``. Hours are shuffled as a compact bitmask."""
    bit_index = floor_div(pmod("time", lit(_BLOCK_MS)), HOUR_MS).cast("int")
    bitmask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    ).alias("bits")
    blocks_df = (
        read_raw_timestamps(source, feeds)
        .groupBy(*_SERIES_KEY, floor_to("time", _BLOCK_MS).alias("block"))
        .agg(bitmask)
    )
    hours = sequence("block", col("block") + _BLOCK_MS - HOUR_MS, lit(HOUR_MS))
    present_hours = F.filter(hours, lambda _, index: getbit("bits", index) == 1)
    return blocks_df.select(*_SERIES_KEY, "block", present_hours.alias("present"))


def _with_table_end(
    df: DataFrame, source: Warehouse, feeds: Sequence[Feed]
) -> DataFrame:
    table_end = floor_hour(F.max("time")).alias("table_end")
    table_ends_df = (
        read_raw_timestamps(source, feeds).groupBy("exchange", "kind").agg(table_end)
    )
    return df.join(broadcast(table_ends_df), ["exchange", "kind"])
