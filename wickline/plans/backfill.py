"""Plan and track historical backfills: split requested intervals and reconcile them with the fetched pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from wickline.feeds import HISTORY_FEEDS, PAGE_LIMITS
from wickline.functions.clock import HOUR_MS, floor_div, floor_hour
from wickline.functions.columns import lookup
from wickline.operators.intervals import (
    compute_covered_length,
    bisect_if_longer,
    interval,
    split_intervals,
    tile_intervals,
)
from wickline.operators.pages import decode_page_times, decode_pages
from wickline.schemas import (
    FETCH_PAGES,
    FETCH_TASKS,
    LONG,
    TEXT,
    TableSpec,
    make_schema,
)
from wickline.sources.tables import Warehouse, stored

OPEN_TASKS = TableSpec(
    "open_tasks",
    make_schema(
        task_id=LONG,
        exchange=TEXT,
        kind=TEXT,
        symbol=TEXT,
        start_timestamp=LONG,
        end_timestamp=LONG,
        failed_calls=LONG,
    ),
)

_TASK_COLUMNS = ("task_id", "exchange", "kind", "symbol")
_BOUND_COLUMNS = ("start_timestamp", "end_timestamp")


def page_span_ms() -> Column:
    """Return the duration in milliseconds of a full page for the row's exchange, or null for an unknown exchange."""
    return lookup("exchange", PAGE_LIMITS).cast("bigint") * HOUR_MS


def with_page_extents(decoded_df: DataFrame) -> DataFrame:
    """Add the ``record_count``, ``page_start``, ``page_end`` and ``is_last`` columns.

    ``record_count`` and ``is_last`` are null for unreadable pages. Exchanges return the latest records in an interval,
    so older records can remain only if a history page is full.
    """
    record_times = col("records.time")
    record_count = array_size("records")
    is_full = col("kind").isin("kline", "funding") & (
        record_count >= lookup("exchange", PAGE_LIMITS)
    )
    return decoded_df.withColumns(
        {
            "record_count": record_count,
            "page_start": coalesce(floor_hour(array_min(record_times)), "asked_start"),
            "page_end": coalesce(floor_hour(array_max(record_times)), "asked_end"),
            "is_last": when(is_full, False).when(record_count.isNotNull(), True),
        }
    )


def tile_fetch_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each requested interval into page-sized tiles that can be fetched in parallel."""
    tiles_df = tile_intervals(
        Warehouse(spark, data_dir).read(FETCH_TASKS), page_span_ms()
    )
    return tiles_df.select(*_TASK_COLUMNS, "tile_index", "tile_start", "tile_end")


def split_fetch_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively bisect each requested interval until no subinterval is longer than two pages."""
    subintervals_df = split_intervals(
        Warehouse(spark, data_dir).read(FETCH_TASKS), 2 * page_span_ms()
    )
    return subintervals_df.select(*_TASK_COLUMNS, "piece_start", "piece_end", "depth")


def page_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour range of each readable history page and whether it is the last page of its interval."""
    pages_df = Warehouse(spark, data_dir).read(FETCH_PAGES)
    extents_df = with_page_extents(
        decode_pages(pages_df, [feed.reply for feed in HISTORY_FEEDS], times_only=True)
    )
    readable_df = extents_df.filter(col("records").isNotNull())
    return readable_df.select(
        "page_id", *_TASK_COLUMNS, "record_count", "page_start", "page_end", "is_last"
    )


def resume_fetch_queue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find the intervals still pending after an interrupted backfill and write them to ``target``.

    A task requires its own interval plus the older remainder of each full page, bisected if longer than two pages.
    An unfetched or failed interval stays pending until a request with exactly its bounds returns a readable page.
    """
    source = Warehouse(spark, data_dir)
    tasks_df = source.read(FETCH_TASKS)
    request_start = col("asked_start")
    page_start = col("page_start")
    requested = array(interval(request_start, col("asked_end")))
    remainder = bisect_if_longer(request_start, page_start - 1, 2 * page_span_ms())
    intervals = when(
        ~col("is_last") & (request_start < page_start), concat(requested, remainder)
    ).otherwise(requested)
    state = (
        when(col("position") > 0, "wanted")
        .when(col("is_last").isNull(), "failed")
        .otherwise("done")
    )

    page_intervals_df = _read_page_extents(source).select(
        "task_id", "is_last", posexplode(intervals).alias("position", "bounds")
    )
    task_intervals_df = _filter_valid_tasks(tasks_df).select(
        "task_id", *_BOUND_COLUMNS, lit("wanted").alias("state")
    )
    counts_df = (
        task_intervals_df.unionByName(
            page_intervals_df.select("task_id", "bounds.*", state.alias("state"))
        )
        .groupBy("task_id", *_BOUND_COLUMNS)
        .agg(
            *(
                count_if(col("state") == name).alias(name)
                for name in ("wanted", "done", "failed")
            )
        )
    )
    pending_df = counts_df.filter(
        (col("wanted") > 0) & (col("done") == 0)
    ).withColumnRenamed("failed", "failed_calls")
    return stored(
        pending_df.join(tasks_df.select(*_TASK_COLUMNS), "task_id"), OPEN_TASKS, target
    )


def fetch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backfill progress per run and feed, counting overlapping page ranges only once."""
    source = Warehouse(spark, data_dir)
    tasks_df = _filter_valid_tasks(source.read(FETCH_TASKS))
    covered_start = when(col("is_last"), col("asked_start")).otherwise(
        greatest("asked_start", "page_start")
    )
    readable_df = _read_page_extents(source).filter(col("records").isNotNull())
    fetched_df = readable_df.groupBy("task_id", "asked_end").agg(
        F.min(covered_start).alias("reach")
    )
    clipped_df = fetched_df.join(tasks_df, "task_id").select(
        "task_id",
        greatest("reach", "start_timestamp").alias("start_timestamp"),
        least("asked_end", "end_timestamp").alias("end_timestamp"),
    )

    requested_ms = col("end_timestamp") - col("start_timestamp") + 1
    covered_ms = coalesce("covered_ms", lit(0))
    runs_df = (
        tasks_df.join(compute_covered_length(clipped_df, "task_id"), "task_id", "left")
        .groupBy("run_timestamp", "exchange", "kind")
        .agg(
            count("*").alias("task_count"),
            count_if(covered_ms == requested_ms).alias("complete_tasks"),
            F.sum(requested_ms).alias("requested_ms"),
            F.sum(covered_ms).alias("fetched_ms"),
        )
    )
    percent_done = floor_div(
        col("fetched_ms").cast("decimal(20,0)") * 100, col("requested_ms")
    )
    return runs_df.withColumn("percent_done", percent_done.cast("int"))


def _filter_valid_tasks(tasks_df: DataFrame) -> DataFrame:
    return tasks_df.filter(col("start_timestamp") <= col("end_timestamp"))


def _read_page_extents(source: Warehouse) -> DataFrame:
    return with_page_extents(decode_page_times(source.read(FETCH_PAGES)))
