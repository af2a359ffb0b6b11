"""Shared streaming utilities: trigger configuration and idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline.session import cached, session_settings

WRITE_INTERVAL = "3 seconds"

_QUERY_ID_KEY = "sql.streaming.queryId"
_MIN_STATE_PARTITIONS = 16

_STREAMING_SETTINGS = {
    # Jobs that accept arbitrarily late corrections never evict keys, so store state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def computed(rows: DataFrame, rows_per_task: int) -> Iterator[DataFrame]:
    """Cache and materialize ``rows``, coalescing small inputs into partitions of about ``rows_per_task`` rows."""
    with cached(rows):
        yield rows.coalesce(rows.count() // rows_per_task + 1)


def start_stream(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    write_interval: str | None,
    output_mode: str = "append",
    rows_per_task: int = 12_500,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch(batch_df, batch_label)`` for each micro-batch.

    The query triggers every ``write_interval`` if set; otherwise it processes all available data and stops.

    Spark commits a batch only after ``write_batch`` returns, and retries an uncommitted batch with the same label on
    restart. Tables skip labels they have already committed, so an interruption between two table writes causes no
    data loss or duplicates.
    Small batches are coalesced into partitions of about ``rows_per_task`` rows to limit the number of output files.
    """
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so labels stay unique when a new checkpoint restarts batch IDs at 0.
        query_id = spark.sparkContext.getLocalProperty(_QUERY_ID_KEY).replace("-", "")
        # Materializing the batch also updates state exactly once, whether several tables read it or all skip it.
        with computed(batch_df, rows_per_task) as cached_df:
            write_batch(cached_df, f"{query_id}_{batch_id}")

    trigger = (
        {"processingTime": write_interval} if write_interval else {"availableNow": True}
    )
    writer = (
        rows.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    # State partitions are never coalesced and each has its own RocksDB instance, so default to one per core.
    num_partitions = max(_MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    with session_settings(
        spark,
        _STREAMING_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return writer.option("checkpointLocation", checkpoint_path).start()
