"""Replay a stored backlog as a stream of bounded micro-batches.

A file stream cannot split a file across micro-batches and only orders data at the file level. Files that are too large
for a batch, or whose rows must be ordered, are therefore rewritten as segments first. All others are read in place.
No rows are added, modified or dropped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log2, spark_partition_id

from wickline.operators.frames import union_all
from wickline.schemas import TableSpec
from wickline.sources.folders import Folder
from wickline.sources.queue import MAX_IN_FLIGHT
from wickline.sources.tables import Table, Warehouse

DEFAULT_NUM_BATCHES = 3

#: Spark already splits large files across tasks, so the segment count does not need to scale with cluster size.
_SEGMENTS_PER_BATCH = 8


def replay(
    backlog: Table,
    scratch: Warehouse,
    *,
    order_by: Sequence[str] = (),
    batches: int = DEFAULT_NUM_BATCHES,
    max_rows: int = MAX_IN_FLIGHT,
) -> DataFrame:
    """Stream ``backlog`` in micro-batches of at most ``max_rows``. A small backlog yields about ``batches`` batches.

    With ``order_by``, rows are ordered across batches, but not necessarily within a batch. Segments are written to
    ``scratch`` only once, so a stream restarted with the same ``scratch`` and backlog resumes where it stopped.
    """
    df = backlog.read_files()
    file_size = col("_metadata.file_size")
    file_stats = df.groupBy("_metadata.file_path", file_size.alias("size")).count()
    # Bucket files by log2 of their row count to bound the data collected to the driver.
    buckets = file_stats.groupBy(ceil(log2("count"))).agg(
        F.sum("count").alias("rows"),
        F.max("count").alias("most_rows"),
        F.min("size").alias("least_size"),
    )
    buckets = buckets.collect()
    batch_rows = min(
        max_rows, math.ceil(sum(bucket.rows for bucket in buckets) / batches)
    )
    small_buckets = [
        bucket
        for bucket in buckets
        if not order_by and 2 * bucket.most_rows <= batch_rows
    ]
    max_file_rows = max((bucket.most_rows for bucket in small_buckets), default=1)
    if len(small_buckets) == len(buckets):
        return backlog.read_stream(max(1, batch_rows // max_file_rows))

    needs_rewrite = file_size >= min(
        bucket.least_size for bucket in buckets if bucket not in small_buckets
    )
    in_place = (
        [backlog.read_stream(batch_rows // 2 // max_file_rows).filter(~needs_rewrite)]
        if small_buckets
        else []
    )
    num_sources = len(in_place) + 1
    segment_rows = math.ceil(batch_rows // num_sources / _SEGMENTS_PER_BATCH)
    segments = scratch.table(
        TableSpec(f"{backlog.spec.name}_segments", backlog.spec.schema)
    )
    _write_segments(df.filter(needs_rewrite), segments, order_by, segment_rows)
    return union_all(
        [
            segments.read_stream(
                min(_SEGMENTS_PER_BATCH, max_rows // num_sources // segment_rows)
            ),
            *in_place,
        ]
    )


def _write_segments(
    df: DataFrame, segments: Table, order_by: Sequence[str], segment_rows: int
) -> None:
    if order_by:
        # Break ties by input partition ID to avoid skew when many rows share the same sort key.
        df = df.withColumn("_part", spark_partition_id()).orderBy(*order_by, "_part")
    segments.append(df, "replay", rows_per_file=segment_rows)
    if order_by:
        folder = Folder(segments.spark, segments.batch_path("replay"))
        folder.date_in_order(sorted(folder.names("part-*"), key=_part_file_sort_key))


def _part_file_sort_key(name: str) -> tuple[int, int]:
    """Parse the task and file counter from ``part-<task>-<job>-c<counter>.<suffix>``.

    Both can exceed their zero-padded width, so they must be sorted numerically.
    """
    parts = name.split(".")[0].split("-")
    return int(parts[1]), int(parts[-1].removeprefix("c"))
