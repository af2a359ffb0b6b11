"""Ingest the event queue into the sparse event table and compute delivery statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import floor_hour
from wickline.operators.messages import (
    filter_accepted,
    decode_deliveries,
    filter_rejected,
)
from wickline.schemas import (
    EVENT_QUEUE,
    EVENTS,
    LONG,
    REJECTED_DELIVERIES,
    TableSpec,
    make_schema,
)
from wickline.session import run_concurrently
from wickline.sources.queue import MAX_IN_FLIGHT
from wickline.sources.replay import replay
from wickline.sources.tables import Warehouse
from wickline.streaming.runner import start_stream

DELIVERY_STATS = TableSpec(
    "delivery_stats",
    make_schema(
        publish_hour=LONG,
        deliveries=LONG,
        messages=LONG,
        redeliveries=LONG,
        undecodable_messages=LONG,
        message_bytes=LONG,
    ),
    key=("publish_hour",),
)


def start_collector(
    deliveries: DataFrame,
    target: Warehouse,
    write_interval: str | None = None,
    job: str = "collector",
) -> StreamingQuery:
    """Append deliveries to the event table of ``target``, routing undecodable ones to its rejected deliveries table.

    Late messages are never dropped. Redeliveries are stored as duplicate versions and deduplicated on read.
    Each queue needs its own ``job`` name, which determines the checkpoint location.
    """
    events_sink = target.sink(EVENTS)
    rejects_sink = target.sink(REJECTED_DELIVERIES)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            target.spark,
            partial(events_sink.append, filter_accepted(batch_df), label),
            partial(rejects_sink.append, filter_rejected(batch_df), label),
        )

    decoded_df = decode_deliveries(deliveries).withColumn(
        "body", when(col("reason").isNotNull(), col("body"))
    )
    return start_stream(decoded_df, write_batch, target.checkpoint(job), write_interval)


def start_delivery_stats(
    deliveries: DataFrame, target: Warehouse, write_interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of deliveries, distinct messages, redeliveries and undecodable messages per publish hour.

    The state holds every message ID, so redeliveries are detected after any delay. Counts are updated incrementally.
    """
    stats_table = target.table(DELIVERY_STATS)
    count_cols = DELIVERY_STATS.columns[1:]
    publish_hour = floor_hour("publish_timestamp").alias("publish_hour")
    decoded_df = decode_deliveries(deliveries).select(
        "message_id",
        publish_hour,
        col("reason").isNotNull().alias("is_bad"),
        octet_length("body").alias("bytes"),
    )
    # Count every delivery as a redelivery, then subtract one per distinct message.
    deduped_df = decoded_df.dropDuplicates(["message_id"]).selectExpr(
        "publish_hour", "0", "1", "-1", "int(is_bad)", "bytes"
    )
    deltas_df = (
        deliveries.select(publish_hour, *map(lit, (1, 0, 1, 0, 0)))
        .toDF(*DELIVERY_STATS.columns)
        .union(deduped_df)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if stats_table.is_written():
            batch_df = batch_df.union(
                stats_table.read().join(
                    batch_df.select("publish_hour").distinct(),
                    "publish_hour",
                    "left_semi",
                )
            )
        stats_table.upsert(
            batch_df.groupBy("publish_hour").agg(
                *(F.sum(name).alias(name) for name in count_cols)
            ),
            label,
        )

    return start_stream(
        deltas_df, write_batch, target.checkpoint("delivery_stats"), write_interval
    )


def stream_queue_backlog(
    data_dir: str, scratch: Warehouse, max_in_flight: int, in_order: bool = False
) -> DataFrame:
    """Replay the queue stored in ``data_dir`` as a stream, in publish order if ``in_order`` is set."""
    queue = Warehouse(scratch.spark, data_dir).table(EVENT_QUEUE)
    return replay(
        queue,
        scratch,
        order_by=["publish_timestamp"] if in_order else (),
        max_rows=max_in_flight,
    )


def collect_events(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Drain the stored queue into a new event table, at most ``max_in_flight`` messages at a time, and return it."""
    scratch = Warehouse.scratch(spark, "collect")
    start_collector(
        stream_queue_backlog(data_dir, scratch, max_in_flight), scratch
    ).awaitTermination()
    return scratch.read(EVENTS)


def stream_delivery_stats(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Drain the stored queue and return the hourly delivery counts."""
    scratch = Warehouse.scratch(spark, "deliveries")
    start_delivery_stats(
        stream_queue_backlog(data_dir, scratch, max_in_flight), scratch
    ).awaitTermination()
    return scratch.read(DELIVERY_STATS)
