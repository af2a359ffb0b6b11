"""Data provenance reports: an audit of fetch calls, and lineage from raw rows to wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    expr,
    isnull,
    sha2,
    struct,
    when,
)

from wickline.feeds import FEEDS
from wickline.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS, floor_hour
from wickline.operators.events import HAS_EVENT_SQL, to_sparse_events
from wickline.operators.pages import decode_pages, get_feed_replies
from wickline.operators.series import Series, latest_before
from wickline.plans.generate import load_readings
from wickline.schemas import FETCH_PAGES, WRITE_TIME
from wickline.sources.tables import Warehouse

MAX_CALLS_PER_SECOND = 7


def wide_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source raw row for each event type, timestamp and market, flagging changes from the previous symbol.

    Each latest raw row yields one candidate per event type of its feed; candidates with an invalid number are dropped.
    The latest valid candidate is selected, with ties broken by greatest symbol. The source is null if none is valid.
    """
    series_key = ("event", "exchange", "market")
    predicates = {
        event: f"{sql} OR array_contains(dropped.event, '{event}')"
        for event, sql in HAS_EVENT_SQL.items()
    }
    is_valid = expr(" OR ".join(HAS_EVENT_SQL.values()))
    sources = (
        to_sparse_events(load_readings(Warehouse(spark, data_dir)), predicates)
        .groupBy(*series_key, "event_timestamp")
        .agg(
            count_if(is_valid).alias("valid_offers"),
            count_if(~is_valid).alias("dropped_offers"),
            F.max(
                when(is_valid, struct("source_timestamp", "symbol", WRITE_TIME))
            ).alias("source"),
        )
    )
    with_previous = Series(series_key, "event_timestamp").scan(
        sources, symbol_before=latest_before("source.symbol")
    )
    return with_previous.selectExpr(
        "event",
        "event_timestamp",
        "exchange",
        "market",
        "valid_offers",
        "dropped_offers",
        "source.symbol AS source_symbol",
        "source.source_timestamp",
        f"source.{WRITE_TIME} AS source_written",
        "coalesce(source.symbol <> symbol_before, false) AS symbol_changed",
    )


def fetch_call_audit(
    spark: SparkSession, data_dir: str, max_rate: int = MAX_CALLS_PER_SECOND
) -> DataFrame:
    """Summarize calls, failures, recoveries, recovery time and rate limit violations per feed and hour.

    Duplicate responses count as one call. A call fails if it has no parseable body, and is recovered by the next
    successful call for the same request. Its rate is the feed's call count over a trailing one-second window.
    """
    feed_key = ("exchange", "kind")
    fetched_at = col("fetched_timestamp")
    request_key = (*feed_key, "task_id", "asked_start", "asked_end")
    # Deduplicate on a hash of the body to avoid shuffling response bodies.
    fingerprint = struct("symbol", "failure", sha2("body", 256).alias("digest"))
    pages = (
        Warehouse(spark, data_dir).read(FETCH_PAGES).withColumn("reply", fingerprint)
    )
    decoded = decode_pages(pages, get_feed_replies(FEEDS), times_only=True)
    calls = decoded.select(
        *request_key, fetched_at, "reply", isnull("records").alias("has_failed")
    ).distinct()
    counts = calls.groupBy(*request_key, fetched_at).agg(
        count("*").alias("calls"), count_if("has_failed").alias("failed")
    )

    success_time = when(col("failed") < col("calls"), fetched_at)
    time_reversed = counts.withColumn("age", bitwise_not(fetched_at))
    with_next_success = Series(request_key, "age", HOUR_MS).scan(
        time_reversed, next_success=latest_before(success_time)
    )
    recovery_ms = when(col("failed") > 0, col("next_success") - fetched_at)
    stats_per_ms = with_next_success.groupBy(*feed_key, fetched_at).agg(
        F.sum("calls").alias("calls"),
        F.sum("failed").alias("failed"),
        F.sum(when(recovery_ms.isNotNull(), col("failed")).otherwise(0)).alias(
            "recovered"
        ),
        F.max(recovery_ms).alias("wait"),
    )

    def add_rate(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "rate", F.sum("calls").over(window.rangeBetween(1 - SECOND_MS, 0))
        )

    with_rate = Series(feed_key, "fetched_timestamp", MINUTE_MS).look_around(
        stats_per_ms, add_rate, before=SECOND_MS - 1
    )
    return with_rate.groupBy(
        *feed_key, floor_hour(fetched_at).alias("hour_timestamp")
    ).agg(
        F.sum("calls").alias("call_count"),
        F.sum("failed").alias("failed_calls"),
        F.sum("recovered").alias("recovered_calls"),
        F.max("wait").alias("max_recovery_ms"),
        F.max("rate").alias("peak_rate"),
        F.sum(when(col("rate") > max_rate, col("calls")).otherwise(0)).alias(
            "over_limit_calls"
        ),
    )
