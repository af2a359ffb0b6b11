"""Multi-stage pipeline jobs. Each can be restarted after an interruption and skips completed work."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.feeds import FEEDS
from wickline.functions.clock import (
    ALL_TIME,
    Instant,
    TimeRange,
    millis_or_now,
    to_millis,
)
from wickline.operators.events import (
    EVENT_ID_COLUMNS,
    find_rejected_events,
    merge_hourly_readings,
    readings_to_wide_rows,
    to_ranked_events,
)
from wickline.operators.messages import encode_events
from wickline.operators.versions import with_write_time
from wickline.plans.aggregate import aggregate_events
from wickline.plans.generate import generate_events, load_readings
from wickline.plans.ingest import load_pages
from wickline.schemas import (
    AGGREGATES,
    EVENT_QUEUE,
    EVENTS,
    EXTRACTION_REJECTS,
    FETCH_PAGES,
    PAGE_REJECTS,
    WRITE_TIME,
)
from wickline.session import cached, run_concurrently
from wickline.sources.queue import MAX_IN_FLIGHT, MESSAGES_PER_FILE, publish, subscribe
from wickline.sources.tables import Table, Warehouse, build_run_label
from wickline.streaming.collector import stream_queue_backlog, start_collector


def rebuild_from_raw(
    source: Warehouse, target: Warehouse, write_time: Instant | None = None
) -> None:
    """Rebuild all events and wide rows from the raw tables in ``source`` and append them to ``target``."""
    write_time = millis_or_now(write_time)
    label = build_run_label("rebuild", source.root, write_time)
    with _cache_readings_and_write_rejects(
        source, target, ALL_TIME, label
    ) as readings_df:
        wide_df = with_write_time(
            readings_to_wide_rows(merge_hourly_readings(readings_df)), write_time
        )
        run_concurrently(
            target.spark,
            partial(
                target.table(EVENTS).append,
                to_ranked_events(readings_df, write_time),
                label,
            ),
            partial(target.table(AGGREGATES).append, wide_df, label),
        )


def drain_and_aggregate(
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    span: TimeRange = ALL_TIME,
    write_time: Instant | None = None,
) -> None:
    """Drain ``deliveries_df`` into the event table, wait for completion, then write the wide rows for ``span``."""
    start_collector(deliveries_df, warehouse).awaitTermination()
    aggregate_events(
        warehouse.table(EVENTS), warehouse.table(AGGREGATES), span, write_time
    )


def run_hourly_cycle(
    pages: Table,
    warehouse: Warehouse,
    run_time: Instant,
    max_in_flight: int = MAX_IN_FLIGHT,
) -> None:
    """Run all stages over the lookback window. This is the scheduled hourly job."""
    run_all_stages(
        pages, warehouse, run_time, max_in_flight, TimeRange.lookback(run_time)
    )


def run_all_stages(
    pages: Table,
    warehouse: Warehouse,
    run_time: Instant,
    max_in_flight: int = MAX_IN_FLIGHT,
    span: TimeRange = ALL_TIME,
) -> None:
    """Process new pages through the raw tables, queue, event table and wide table of ``warehouse``.

    Only raw rows in ``span`` are published. ``run_time`` identifies the run: reuse it to resume an interrupted run.
    """
    run_time = to_millis(run_time)
    messages_per_file = min(MESSAGES_PER_FILE, max_in_flight)
    queue = warehouse.table(EVENT_QUEUE)
    label = build_run_label("publish", run_time, span)
    if not queue.batch_path(label):
        load_pages(
            pages,
            {feed: warehouse.table(feed.table) for feed in FEEDS},
            warehouse.table(PAGE_REJECTS),
        )
        with _cache_readings_and_write_rejects(
            warehouse, warehouse, span, label
        ) as readings_df:
            publish(
                encode_events(
                    to_ranked_events(readings_df, run_time), EVENT_ID_COLUMNS
                ),
                queue,
                label,
                messages_per_file,
            )
    drain_and_aggregate(
        subscribe(queue, max_in_flight, messages_per_file), warehouse, span, run_time
    )


def rebuild_aggregates_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide rows rebuilt from the full history of the six raw tables."""
    scratch = Warehouse.scratch(spark, "rebuild")
    rebuild_from_raw(Warehouse(spark, data_dir), scratch)
    return scratch.read(AGGREGATES).drop(WRITE_TIME)


def collect_and_aggregate(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Drain the queue backlog into a working copy of the event table and return the aggregated wide rows."""
    scratch = Warehouse(spark, data_dir).working_copy(EVENTS)
    drain_and_aggregate(stream_queue_backlog(data_dir, scratch, max_in_flight), scratch)
    return scratch.read(AGGREGATES).drop(WRITE_TIME)


def pages_to_aggregates(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Run all stages on the fetched pages, using working copies of the raw tables, and return the wide rows."""
    source = Warehouse(spark, data_dir)
    scratch = source.working_copy(*(feed.table for feed in FEEDS))
    run_all_stages(
        source.table(FETCH_PAGES), scratch, millis_or_now(None), max_in_flight
    )
    return scratch.read(AGGREGATES).drop(WRITE_TIME)


def hourly_cycle(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Run the hourly job as of the latest fetch time on working copies of the raw tables and return the wide rows."""
    source = Warehouse(spark, data_dir)
    scratch = source.working_copy(*(feed.table for feed in FEEDS))
    latest_fetch_time = (
        source.read(FETCH_PAGES).agg(F.max("fetched_timestamp")).first()[0]
    )
    run_hourly_cycle(
        source.table(FETCH_PAGES),
        scratch,
        millis_or_now(latest_fetch_time),
        max_in_flight,
    )
    return scratch.read(AGGREGATES)


def collect_published_events(
    spark: SparkSession, data_dir: str, max_in_flight: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Return the events from all six raw tables after a queue round trip, which must preserve every value."""
    scratch = Warehouse.scratch(spark, "publish")
    generate_events(
        Warehouse(spark, data_dir),
        scratch.table(EVENT_QUEUE),
        scratch.table(EXTRACTION_REJECTS),
    )
    start_collector(
        subscribe(scratch.table(EVENT_QUEUE), max_in_flight), scratch
    ).awaitTermination()
    return scratch.read(EVENTS).drop(WRITE_TIME)


@contextmanager
def _cache_readings_and_write_rejects(
    source: Warehouse, target: Warehouse, span: TimeRange, label: str
) -> Iterator[DataFrame]:
    with cached(load_readings(source, span=span)) as readings_df:
        target.table(EXTRACTION_REJECTS).upsert(
            find_rejected_events(readings_df), label
        )
        yield readings_df
