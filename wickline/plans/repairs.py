"""Reprocess quarantined messages that the collector could not decode, once a corrected body has been submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wickline.operators.frames import top_n_per_key
from wickline.operators.messages import is_decodable
from wickline.schemas import (
    EVENT_QUEUE,
    EVENTS,
    MESSAGE_REPAIRS,
    REJECTED_DELIVERIES,
    TableSpec,
)
from wickline.sources.queue import MAX_IN_FLIGHT, MESSAGES_PER_FILE, publish, subscribe
from wickline.sources.tables import Warehouse, build_upsert_action
from wickline.streaming.collector import stream_queue_backlog, start_collector
from wickline.streaming.runner import WRITE_INTERVAL

REPAIRED_QUEUE = TableSpec("repaired_queue", EVENT_QUEUE.schema)


def replay_repairs(
    repairs: DataFrame,
    warehouse: Warehouse,
    max_in_flight: int = MAX_IN_FLIGHT,
    write_interval: str = WRITE_INTERVAL,
) -> None:
    """Ingest each quarantined message's earliest decodable repair exactly once, then remove it from quarantine.

    A repair keeps the original publish time, so it never supersedes a newer version. Repairs use a dedicated queue
    that also records what has been published, so a run is idempotent and can be resumed at any point. Messages
    without a decodable repair stay quarantined, and repairs for non-quarantined messages are ignored.
    """
    quarantine = warehouse.table(REJECTED_DELIVERIES)
    queue = warehouse.table(REPAIRED_QUEUE)
    pending = (
        quarantine.read()
        .groupBy("message_id")
        .agg(F.min("publish_timestamp").alias("publish_timestamp"))
    )
    if queue.is_written():
        pending = pending.join(queue.read(), "message_id", "left_anti")
    valid_repairs = repairs.select(*MESSAGE_REPAIRS.columns).filter(
        is_decodable("body")
    )
    earliest_repairs = top_n_per_key(
        valid_repairs, ["message_id"], ["submitted_timestamp", "repair_id"], 1
    )
    rows_per_file = min(MESSAGES_PER_FILE, max_in_flight)
    publish(
        pending.join(earliest_repairs, "message_id"),
        queue,
        messages_per_file=rows_per_file,
    )

    collector = start_collector(
        subscribe(queue, max_in_flight, rows_per_file),
        warehouse,
        write_interval,
        "repairs",
    )
    try:
        collector.processAllAvailable()
    finally:
        collector.stop()
    repaired_ids = (
        quarantine.read()
        .select("message_id")
        .distinct()
        .join(queue.read(), "message_id", "left_semi")
    )
    quarantine.upsert(
        repaired_ids.to(REJECTED_DELIVERIES.schema).select(
            "*", build_upsert_action(lit(False))
        )
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Ingest the queue backlog, replay the stored repairs and return the resulting event table."""
    scratch = Warehouse.scratch(spark, "repair")
    start_collector(
        stream_queue_backlog(data_dir, scratch, max_in_flight), scratch
    ).awaitTermination()
    replay_repairs(
        Warehouse(spark, data_dir).read(MESSAGE_REPAIRS), scratch, max_in_flight
    )
    return scratch.read(EVENTS)
