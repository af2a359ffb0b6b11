"""Lightweight profiling of the event table, for sizing the lookback window and deciding when to compact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from wickline.functions.clock import utc_date
from wickline.schemas import EVENTS, WRITE_TIME
from wickline.sources.tables import Warehouse

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# 2 ** 15 HyperLogLog (HLL) registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def write_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate write lag quantiles per exchange and event type, measured from the start of the event's hour."""
    lag = col(WRITE_TIME) - col("event_timestamp")
    probabilities = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    quantiles = percentile_approx(lag, list(probabilities.values()), _QUANTILE_ACCURACY)
    by_event_type = Warehouse(spark, data_dir).read(EVENTS).groupBy("exchange", "event")
    return by_event_type.agg(
        count("*").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max(lag).alias("max_lag_ms"),
    )


def distinct_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct events and markets per day and exchange, to gauge compaction savings.

    Only fixed-size sketches are shuffled, and the running count merges one sketch per day.
    """
    daily_sketches = (
        Warehouse(spark, data_dir)
        .read(EVENTS)
        .groupBy(utc_date("event_timestamp").alias("utc_date"), "exchange")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(
                xxhash64("event", "event_timestamp", "market"), _SKETCH_BITS
            ).alias("events"),
            # Hash first, because HLL sketches ignore empty strings.
            hll_sketch_agg(xxhash64("market"), _SKETCH_BITS).alias("markets"),
        )
    )
    cumulative_window = (
        Window.partitionBy("exchange")
        .orderBy("utc_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_sketches.withColumn(
        "to_date", hll_union_agg("markets").over(cumulative_window)
    ).select(
        "utc_date",
        "exchange",
        "row_count",
        _estimate_distinct_count("events").alias("distinct_events"),
        _estimate_distinct_count("markets").alias("distinct_markets"),
        _estimate_distinct_count("to_date").alias("markets_to_date"),
    )


def heavy_markets(
    spark: SparkSession, data_dir: str, min_percent: float = 2
) -> DataFrame:
    """Return the markets that account for at least ``min_percent`` of all event rows.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch here.
    """
    events = Warehouse(spark, data_dir).read(EVENTS)
    counts = events.groupBy("market").agg(count("*").alias("estimated_rows"))
    with_total = counts.withColumn("total_rows", lit(events.count()).cast("bigint"))
    return with_total.filter(
        100 * col("estimated_rows") >= min_percent * col("total_rows")
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate a sketch's cardinality, merging it with itself first so the result is independent of input order."""
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
