"""Track incremental loads into a raw table, so a run's cost scales with new pages rather than the full history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from wickline.feeds import Feed
from wickline.operators.frames import union_all
from wickline.schemas import LONG, TEXT, TableSpec, make_schema
from wickline.sources.tables import Table

LOADED_FILES = TableSpec("_loaded_files", make_schema(run=TEXT, path=TEXT))
LOADED_PAGES = TableSpec(
    "_loaded_pages",
    make_schema(
        run=TEXT, page_id=LONG, task_id=LONG, kind=TEXT, fetched_timestamp=LONG
    ),
)


class IngestLedger:
    """Track the processed landing files and loaded pages of a raw table.

    A run writes its ledger entries first. They are committed only once the raw batch with the same run label exists,
    so a run that fails at any point can be retried without losing or duplicating pages.
    """

    def __init__(self, raw_table: Table) -> None:
        self._raw = raw_table

    def entries(self, spec: TableSpec) -> DataFrame | None:
        """Return the entries of committed runs, or ``None`` if no run has written any entries."""
        table = self._table(spec)
        if not table.is_written():
            return None
        return (
            table.read()
            .filter(~col("run").isin(sorted(table.labels() - self._raw.labels())))
            .drop("run")
        )

    def record(self, spec: TableSpec, entries: DataFrame, run_label: str) -> None:
        self._table(spec).append(entries.withColumn("run", lit(run_label)), run_label)

    def unread(self, files: DataFrame) -> DataFrame:
        """Filter ``files`` to those not yet fully processed for this table."""
        processed_files = self.entries(LOADED_FILES)
        return (
            files
            if processed_files is None
            else files.join(processed_files, "path", "left_anti")
        )

    def _table(self, spec: TableSpec) -> Table:
        return Table(self._raw.spark, spec, f"{self._raw.path}/{spec.name}")


def read_unprocessed_pages(
    pages: Table, unprocessed_files: Mapping[Feed, DataFrame]
) -> tuple[DataFrame, list[Feed]]:
    """Return pages from the oldest unprocessed file onward and the feeds with such files. Older files are not read."""
    files = union_all(
        feed_files.withColumn("feed", lit(feed.name))
        for feed, feed_files in unprocessed_files.items()
    )
    min_mtime_by_feed = dict(
        files.groupBy("feed").agg(unix_micros(F.min("modificationTime"))).collect()
    )
    cutoff = timestamp_micros(
        lit(min(min_mtime_by_feed.values(), default=None)).cast("bigint")
    )
    recent_pages = pages.read_files().filter(
        col("_metadata.file_modification_time") >= cutoff
    )
    return recent_pages, [
        feed for feed in unprocessed_files if feed.name in min_mtime_by_feed
    ]
