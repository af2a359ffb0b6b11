"""Streaming alerts on the event queue: gaps in a market's price feed and price divergence between exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import MINUTE_MS, floor_div
from wickline.functions.numbers import all_positive
from wickline.operators.messages import filter_accepted, decode_deliveries
from wickline.operators.versions import latest_value
from wickline.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TableSpec, make_schema
from wickline.sources.queue import MAX_IN_FLIGHT
from wickline.sources.tables import Warehouse, build_upsert_action
from wickline.streaming.collector import stream_queue_backlog
from wickline.streaming.runner import computed, start_stream

# Prices are published hourly; allow extra time for a slow run.
MAX_SILENCE_MS = 90 * MINUTE_MS
MAX_SPREAD_BPS = 50

_MARKET_KEY = ["exchange", "market"]
_INTERVALS_PER_TASK = 100_000

SILENCE_ALERTS = TableSpec(
    "silence_alerts",
    make_schema(
        exchange=TEXT, market=TEXT, silent_from=LONG, resumed_at=LONG, silent_ms=LONG
    ),
    key=("exchange", "market", "silent_from"),
)
PRICE_TIMES = TableSpec(
    "price_times",
    make_schema(
        exchange=TEXT, market=TEXT, first=LONG, last=LONG, heard=LONG, is_silent=BOOLEAN
    ),
)
DIVERGENCE_ALERTS = TableSpec(
    "divergence_alerts",
    make_schema(
        market=TEXT,
        event_timestamp=LONG,
        binance_close=DOUBLE,
        bybit_close=DOUBLE,
        spread_bps=DOUBLE,
    ),
    "event_timestamp",
    key=("event_timestamp", "market"),
)


def start_silence_alerts(
    deliveries: DataFrame,
    target: Warehouse,
    write_interval: str | None = None,
    max_silence_ms: int = MAX_SILENCE_MS,
) -> StreamingQuery:
    """Open an alert when a market has published no price for ``max_silence_ms``, and close it when prices resume.

    The current time is the maximum publish time seen so far. Messages may arrive in any order: a price within a
    recorded gap shortens, splits or deletes its alert. Apart from the alerts, the only state is one row per market.
    That row also tracks whether an alert is open, so stored alerts are read only when a price arrives out of order.
    """
    alerts_sink = target.sink(SILENCE_ALERTS)
    state_table = target.table(PRICE_TIMES)
    price_time = when(col("has_price"), col("publish_timestamp"))
    time_bucket = floor_div("publish_timestamp", max_silence_ms)
    aggs = [
        F.min(price_time).alias("first"),
        F.max(price_time).alias("last"),
        F.max("publish_timestamp").alias("heard"),
    ]

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Gaps within a bucket are too short to trigger an alert, so only its first and last price times are needed.
        buckets_df = batch_df.groupBy(*_MARKET_KEY, time_bucket).agg(*aggs)
        intervals_df = buckets_df.selectExpr(
            *_MARKET_KEY,
            "first",
            "last",
            "heard",
            "false AS is_silent",
            "true AS is_new",
        )
        if state_table.is_written():
            intervals_df = intervals_df.union(
                state_table.read().selectExpr("*", "false")
            )
        with computed(intervals_df, _INTERVALS_PER_TASK) as active_intervals_df:
            markets_df = active_intervals_df.groupBy(*_MARKET_KEY).agg(
                expr("min(first) AS first"),
                expr("max(last) AS last"),
                expr("max(heard) AS heard"),
                expr("min(IF(is_new, first, NULL)) AS first_new"),
                expr("max(IF(is_new, NULL, last)) AS last_known"),
            )
            now, has_late_price = markets_df.selectExpr(
                "max(heard)", "bool_or(first_new < last_known)"
            ).first()
            # A row with a null is_silent may have an open alert.
            boundaries_df = _get_interval_boundaries(
                active_intervals_df, "first", "last", was_alert="is_silent IS NOT FALSE"
            )
            if has_late_price:
                affected_alerts_df = (
                    alerts_sink.read()
                    .join(markets_df, _MARKET_KEY)
                    .filter("resumed_at > first_new")
                )
                boundaries_df = boundaries_df.union(
                    _get_interval_boundaries(
                        affected_alerts_df,
                        "resumed_at",
                        "silent_from",
                        was_alert="true",
                    )
                )
            # Write alerts first, so a retried batch can see its own state update only after its alerts are committed.
            alerts_sink.upsert(
                _compute_alert_changes(boundaries_df, now, max_silence_ms), label
            )
            state_table.replace(
                markets_df.withColumn(
                    "is_silent", lit(now) - col("last") > max_silence_ms
                ),
                label,
            )

    messages_df = filter_accepted(decode_deliveries(deliveries)).select(
        "exchange", "market", "publish_timestamp", "has_price"
    )
    return start_stream(
        messages_df, write_batch, target.checkpoint("silence_alerts"), write_interval
    )


def start_divergence_alerts(
    deliveries: DataFrame,
    target: Warehouse,
    write_interval: str | None = None,
    max_spread_bps: float = MAX_SPREAD_BPS,
) -> StreamingQuery:
    """Maintain a table of hours in which the Binance and Bybit close prices differ by more than ``max_spread_bps``.

    The state holds both latest closes for every hour, so a correction updates or deletes a row however late it arrives.
    """
    prices_df = filter_accepted(decode_deliveries(deliveries)).filter(
        "price_close IS NOT NULL"
    )
    closes_df = prices_df.groupBy("event_timestamp", "market").agg(
        latest_value("price_close", "exchange = 'binance'").alias("binance_close"),
        latest_value("price_close", "exchange = 'bybit'").alias("bybit_close"),
    )
    binance = col("binance_close")
    bybit = col("bybit_close")
    spread_bps = when(
        all_positive(binance, bybit), F.round(10_000 * (bybit - binance) / binance, 6)
    )
    spreads_df = closes_df.filter(binance.isNotNull() & bybit.isNotNull()).withColumn(
        "spread_bps", spread_bps
    )
    changes_df = spreads_df.select(
        "*", build_upsert_action(F.abs("spread_bps") > max_spread_bps)
    )
    checkpoint = target.checkpoint("divergence")
    return start_stream(
        changes_df,
        target.sink(DIVERGENCE_ALERTS).upsert,
        checkpoint,
        write_interval,
        "update",
    )


def stream_silent_markets(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Replay the stored queue in publish order and return the silence alerts, both open and closed."""
    scratch = Warehouse.scratch(spark, "silence")
    deliveries = stream_queue_backlog(data_dir, scratch, max_in_flight, in_order=True)
    start_silence_alerts(deliveries, scratch).awaitTermination()
    return scratch.read(SILENCE_ALERTS)


def stream_price_divergence(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Drain the stored queue and return the hours with diverging close prices."""
    scratch = Warehouse.scratch(spark, "divergence")
    start_divergence_alerts(
        stream_queue_backlog(data_dir, scratch, max_in_flight), scratch
    ).awaitTermination()
    return scratch.read(DIVERGENCE_ALERTS)


def _get_interval_boundaries(
    df: DataFrame, start_col: str, stop_col: str, was_alert: str
) -> DataFrame:
    """Unpivot each row into the times prices start and stop. ``was_alert`` flags stops that have a stored alert."""
    stack_expr = f"stack(2, {start_col}, 1, false, {stop_col}, -1, {was_alert}) AS (time, opens, was_alert)"
    return df.selectExpr(*_MARKET_KEY, stack_expr).filter("time IS NOT NULL")


def _compute_alert_changes(
    boundaries_df: DataFrame, now: int | None, max_silence_ms: int
) -> DataFrame:
    """Find gaps between each market's active intervals with a sweep line, and return the alerts to upsert or delete."""
    over_clause = f"OVER (PARTITION BY {', '.join(_MARKET_KEY)} ORDER BY time)"
    return (
        boundaries_df.groupBy(*_MARKET_KEY, "time")
        .agg(expr("sum(opens) AS opens"), expr("bool_or(was_alert) AS was_alert"))
        .selectExpr(
            "*",
            f"lead(time) {over_clause} AS resumed_at",
            f"sum(opens) {over_clause} AS depth",
        )
        .withColumn("silent_ms", coalesce("resumed_at", lit(now)) - col("time"))
        .selectExpr(
            "*",
            "time AS silent_from",
            f"depth = 0 AND silent_ms > {max_silence_ms} AS is_alert",
        )
        .filter("is_alert OR was_alert")
        .select("*", build_upsert_action(col("is_alert")))
    )
