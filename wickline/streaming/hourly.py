"""Aggregate the queue into wide hourly rows, either upserted continuously or emitted once when their hour closes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import HOUR_MS, LOOKBACK_HOURS, MINUTE_MS, TimeRange
from wickline.functions.columns import first_matching_name
from wickline.operators.messages import (
    filter_accepted,
    decode_deliveries,
    filter_rejected,
)
from wickline.operators.wide import (
    group_by_hour_and_market,
    latest_values,
    build_wide_rows,
)
from wickline.schemas import (
    AGGREGATES,
    EVENTS,
    LONG,
    REJECTED_DELIVERIES,
    WRITE_TIME,
    TableSpec,
    make_schema,
)
from wickline.session import run_concurrently
from wickline.sources.queue import MAX_IN_FLIGHT
from wickline.sources.tables import Warehouse
from wickline.streaming.collector import stream_queue_backlog
from wickline.streaming.runner import start_stream

CLOSED_HOURS = TableSpec("closed_hours", AGGREGATES.schema[:-1], "agg_timestamp")
CLOSED_HOURS_REJECTS = TableSpec("closed_hours_rejects", REJECTED_DELIVERIES.schema)
CLOSED_HOURS_WATERMARK = TableSpec("closed_through", make_schema(event_timestamp=LONG))
ON_TIME_EVENTS = TableSpec("on_time_events", EVENTS.schema, EVENTS.time)
LIVE_AGGREGATES_REJECTS = TableSpec(
    "live_aggregates_rejects", REJECTED_DELIVERIES.schema
)

HOUR_CLOSE_DELAY_MS = (LOOKBACK_HOURS + 1) * HOUR_MS
MAX_OUT_OF_ORDER_MS = 10 * MINUTE_MS


def start_live_aggregates(
    deliveries: DataFrame, target: Warehouse, write_interval: str | None = None
) -> StreamingQuery:
    """Upsert the rows changed by each micro-batch into the wide table of ``target``.

    There is no watermark: the state keeps each measure's value with its publish time, so a correction applies however
    late it arrives and an older message never overwrites a newer value.
    """
    aggregates_sink = target.sink(AGGREGATES)
    rejects_sink = target.sink(LIVE_AGGREGATES_REJECTS)
    # Pass each undecodable message through the aggregation as its own group to avoid parsing bodies twice.
    reject_key = when(
        col("reason").isNotNull(), struct(*REJECTED_DELIVERIES.columns)
    ).alias("aside")
    grouped = group_by_hour_and_market(decode_deliveries(deliveries), reject_key)
    aggregated_df = grouped.agg(
        *latest_values(), F.max(WRITE_TIME).alias(WRITE_TIME)
    ).select(*AGGREGATES.columns, "aside.*")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            target.spark,
            partial(aggregates_sink.upsert, filter_accepted(batch_df), label),
            partial(rejects_sink.append, filter_rejected(batch_df), label),
        )

    return start_stream(
        aggregated_df,
        write_batch,
        target.checkpoint("live_aggregates"),
        write_interval,
        "update",
    )


def start_closed_hours(
    deliveries: DataFrame,
    target: Warehouse,
    write_interval: str | None = None,
    disorder_ms: int = MAX_OUT_OF_ORDER_MS,
) -> StreamingQuery:
    """Append each wide row once, when the maximum publish time is ``disorder_ms`` past its hour's close.

    Every message is either accepted or recorded as rejected: ``late`` if it was published at or after the close, or
    ``overtaken`` if it was on time but delivered after its hour was emitted. Accepted events are buffered in a table,
    from which only newly closed hours are read. Spark's built-in watermark would silently drop ``overtaken`` messages.
    """
    closed_hours_sink = target.sink(CLOSED_HOURS)
    rejects_sink = target.sink(CLOSED_HOURS_REJECTS)
    buffer_table = target.table(ON_TIME_EVENTS)
    watermark_table = target.table(CLOSED_HOURS_WATERMARK)
    event_hour = col("event_timestamp")
    publish_time = col("publish_timestamp")
    is_late = try_subtract(publish_time, lit(HOUR_CLOSE_DELAY_MS)) >= event_hour

    def write_batch(batch_df: DataFrame, label: str) -> None:
        prev_watermark = (
            watermark_table.read().first()[0] if watermark_table.is_written() else None
        )
        batch_watermark = try_subtract(
            F.max(publish_time), lit(HOUR_CLOSE_DELAY_MS + disorder_ms)
        )
        watermark = (
            filter_accepted(batch_df)
            .agg(greatest(batch_watermark, lit(prev_watermark)))
            .first()[0]
        )
        lateness_rules = {
            "late": is_late,
            "overtaken": event_hour <= lit(prev_watermark),
        }
        classified_df = batch_df.withColumn(
            "reason", coalesce("reason", first_matching_name(lateness_rules))
        )
        run_concurrently(
            target.spark,
            partial(buffer_table.append, filter_accepted(classified_df), label),
            partial(rejects_sink.append, filter_rejected(classified_df), label),
        )
        if watermark != prev_watermark or not closed_hours_sink.is_written():
            closed_spans = (
                [
                    TimeRange(
                        None if prev_watermark is None else prev_watermark + 1,
                        watermark,
                    )
                ]
                if watermark != prev_watermark
                else []
            )
            closed_hours_sink.append(
                build_wide_rows(buffer_table.read_for_sorting(closed_spans)), label
            )
        # Advance the watermark last: if a retried batch sees the new value, all its other writes are already committed.
        if watermark != prev_watermark:
            watermark_table.replace(
                target.spark.sql(f"SELECT {watermark:d}L AS event_timestamp"), label
            )

    return start_stream(
        decode_deliveries(deliveries),
        write_batch,
        target.checkpoint("closed_hours"),
        write_interval,
    )


def stream_hourly_aggregates(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Drain the stored queue and return the wide table of live aggregates."""
    scratch = Warehouse.scratch(spark, "live")
    start_live_aggregates(
        stream_queue_backlog(data_dir, scratch, max_in_flight), scratch
    ).awaitTermination()
    return scratch.read(AGGREGATES)


def stream_closed_hours(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Replay the stored queue in publish order and return the wide rows for the hours that closed."""
    scratch = Warehouse.scratch(spark, "closed")
    deliveries = stream_queue_backlog(data_dir, scratch, max_in_flight, in_order=True)
    start_closed_hours(deliveries, scratch, disorder_ms=0).awaitTermination()
    return scratch.read(CLOSED_HOURS)
