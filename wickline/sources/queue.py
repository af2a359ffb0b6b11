"""The event queue: an append-only table of ``(message_id, publish_timestamp, body)`` in files of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftleft, unix_millis

from wickline.sources.tables import Table

MAX_IN_FLIGHT = 100_000
MESSAGES_PER_FILE = 12_500

_OFFSET_BITS = 47


def to_queue_messages(df: DataFrame) -> DataFrame:
    """Conform messages to the queue schema by adding a null ``nan_measures`` column if it is missing."""
    if "nan_measures" in df.columns:
        return df
    return df.withColumn("nan_measures", lit(None).cast("array<string>"))


def publish(
    messages: DataFrame,
    queue: Table,
    label: str | None = None,
    messages_per_file: int = MESSAGES_PER_FILE,
) -> None:
    """Atomically append messages to the queue. Publishing again with the same label is a no-op."""
    queue.append(to_queue_messages(messages), label, rows_per_file=messages_per_file)


def subscribe(
    queue: Table,
    max_in_flight: int = MAX_IN_FLIGHT,
    messages_per_file: int = MESSAGES_PER_FILE,
) -> DataFrame:
    """Read the queue as a stream with at most ``max_in_flight`` deliveries per micro-batch.

    A file is never split across batches, so ``messages_per_file`` must match the limit used by publishers.
    """
    if max_in_flight < messages_per_file:
        raise ValueError(
            f"Files of {messages_per_file} messages cannot be read {max_in_flight} messages at a time."
        )
    return queue.read_stream(max_files=max_in_flight // messages_per_file)


def kafka_records_to_deliveries(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to deliveries that any queue consumer can read.

    Use the source's ``maxOffsetsPerTrigger`` option to limit the number of in-flight messages.
    """
    deliveries = records.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        unix_millis("timestamp").alias("publish_timestamp"),
        coalesce(col("value").cast("string"), lit("")).alias("body"),
    )
    return to_queue_messages(deliveries)
