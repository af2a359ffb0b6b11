"""Parquet tables with atomic, idempotent writes.

Each write is staged in a hidden directory, recorded in the table's log and committed by a single rename to
``batch=<label>``. The label identifies the run, and writing an already committed label is a no-op. Data files are
never modified or deleted: an upsert or overwrite adds a new batch, which is merged with earlier ones on read. An
interruption therefore never loses committed rows, and an upsert's cost scales with the change, not the table size.

Every eight small batches are compacted into one hidden batch that is read instead, and so on for each higher tier.
Reads therefore open few directories regardless of the number of writes, and skip those outside their time range.

*Sinks* are tables that a stream writes to often but rarely reads. They store each batch as it arrives and defer
time partitioning until compaction, which merges 64 batches at a time.

Externally written Parquet files can also be read as a table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, xxhash64
from pyspark.sql.types import StructType

from wickline.functions.clock import (
    ALL_TIME,
    TimeRange,
    clamp_timestamp,
    utc_date,
    utc_month,
)
from wickline.functions.columns import all_of, any_of
from wickline.operators.frames import union_all
from wickline.schemas import DATE, INT, TEXT, TableSpec, make_schema
from wickline.session import read_with_small_splits, new_scratch_path
from wickline.sources.batch_log import APPEND, REPLACE, UPSERT, Batch, BatchLog
from wickline.sources.folders import Folder, escape_glob_path

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
UPSERTED = "upserted"
DELETED = "deleted"
KEPT = "kept"

# The rename already marks a batch as complete, so no _SUCCESS file is needed.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_COMPACTED_PREFIX = "_folded/"
_FOLD_WIDTH = 8
_SINK_COMPACTION_FAN_IN = 64
#: Hive's partition value for null. Holds rows that have not been partitioned by time yet.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Batches of at least this size are large enough to be excluded from further compaction.
_FULL_BATCH_BYTES = 1 << 30
_PARTITION_TRANSFORMS = {"utc_month": utc_month, "utc_date": utc_date}
_PARTITION_TYPES = {"utc_month": INT, "utc_date": DATE}


def build_run_label(job: str, *args: object) -> str:
    """Build a deterministic batch label from ``job`` and its arguments."""
    return f"{job}_{hashlib.sha256(repr(args).encode()).hexdigest()[:16]}"


def build_upsert_action(condition: Column) -> Column:
    """Build an ``action`` column that upserts rows matching ``condition`` and deletes the keys of the rest."""
    return when(condition, UPSERTED).otherwise(DELETED).alias(ACTION)


def build_partitioned_writer(rows: DataFrame, spec: TableSpec) -> DataFrameWriter:
    """Build a writer for time-partitioned, sorted files sized by AQE, or a plain writer if there is no time column."""
    if not spec.time:
        return rows.write
    by_day_df = (
        rows.withColumn("_day", utc_date(clamp_timestamp(spec.time)))
        .hint("rebalance", "_day")
        .drop("_day")
    )
    with_period_df = by_day_df.withColumn(
        spec.period, _PARTITION_TRANSFORMS[spec.period](spec.time)
    )
    return with_period_df.sortWithinPartitions(
        spec.period, spec.time, *spec.order
    ).write.partitionBy(spec.period)


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. Concurrent writes are safe unless they overwrite it or upsert the same keys.

    If ``base`` is set, this is a working copy: it starts with that table's rows and stores only changes at ``path``.
    """

    spark: SparkSession
    spec: TableSpec
    path: str
    base: Table | None = None
    is_sink: bool = False

    @classmethod
    def output(cls, spark: SparkSession, spec: TableSpec, path: str | None) -> Table:
        """Return the table at ``path``, defaulting to a new table in the cluster's shared scratch directory."""
        return cls(spark, spec, path or new_scratch_path(spark, spec.name))

    def read(self, span: TimeRange = ALL_TIME) -> DataFrame:
        """Read the rows in the time range ``span``, pruning directories and Parquet row groups."""
        return self.read_spans([span])

    def read_spans(self, spans: Sequence[TimeRange]) -> DataFrame:
        """Read the rows in any of the time ranges in ``spans``."""
        return self._current(spans).drop(ACTION)

    def read_for_sorting(self, spans: Sequence[TimeRange] = (ALL_TIME,)) -> DataFrame:
        """Like :meth:`read_spans`, but with splits small enough to sort in memory (at least one row group each)."""
        return read_with_small_splits(
            self.spark, lambda session: self._opened_in(session).read_spans(spans)
        )

    def read_with_actions(self) -> DataFrame:
        """Read all rows, each with the ``action`` of the upsert that wrote it, or ``kept`` if it was not upserted."""
        return self._current([ALL_TIME]).fillna(KEPT, ACTION)

    def read_files(self) -> DataFrame:
        """Read an append-only table from its original, uncompacted files, so that ``_metadata`` describes them."""
        reader = self.spark.read.schema(self.spec.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob_path(self.path))

    def list_files(self) -> DataFrame:
        """List the ``path`` and ``modificationTime`` of the files :meth:`read_files` reads, without opening them."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(escape_glob_path(self.path))
        )
        return files_df.select("path", "modificationTime")

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """Read an append-only table as a stream, with at most ``max_files`` files per micro-batch."""
        # By default Spark skips files that are a week older than the newest, such as a restored backlog.
        reader = self.spark.readStream.schema(self.spec.schema).options(
            recursiveFileLookup=True, maxFileAge="1000000d"
        )
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(escape_glob_path(self.path))

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Append ``rows``. As in all writes, columns are selected by name and extra columns are dropped."""
        self._commit(rows.selectExpr(*self.spec.columns), APPEND, label, rows_per_file)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert ``rows``, replacing all existing rows with the same keys.

        An ``action`` column is preserved if present. A ``deleted`` row is a tombstone that only removes its key.
        """
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key to upsert by.")
        action_expr = ACTION if ACTION in rows.columns else f"'{UPSERTED}' AS {ACTION}"
        self._commit(rows.selectExpr(*self.spec.columns, action_expr), UPSERT, label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(rows.selectExpr(*self.spec.columns), REPLACE, label)

    def compact(self) -> None:
        """Rewrite the table as one batch of large files in time order, so that reads have no upserts to apply."""
        df = self.read()
        if self.spec.time:
            self.replace(
                df.repartitionByRange(self.spec.time, xxhash64(*self.spec.columns))
            )
        else:
            self.replace(df.hint("rebalance"))

    def is_written(self) -> bool:
        has_own_data = (
            any(self._finished(self._log.read())) or self._folder.holds_data()
        )
        return has_own_data or (self.base is not None and self.base.is_written())

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {name.removeprefix("batch=") for name in self._folder.names("batch=*")}

    def batch_path(self, label: str) -> str | None:
        """Return the batch directory for ``label``, or None if it has not been committed."""
        return (
            f"{self.path}/batch={label}" if self._folder.has(f"batch={label}") else None
        )

    def obsolete_paths(self) -> list[str]:
        """List overwritten or compacted batches. Their files may be deleted, but the directories must be kept."""
        folders = {
            *self._folder.names("batch=*"),
            *(
                _COMPACTED_PREFIX + name
                for name in self._folder.names(f"{_COMPACTED_PREFIX}*")
            ),
        }
        active_folders = {
            batch.folder for batch in self._since_replacement(self._log.read())
        }
        return sorted(f"{self.path}/{folder}" for folder in folders - active_folders)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _log(self) -> BatchLog:
        return BatchLog(Folder(self.spark, f"{self.path}/_log"))

    def _opened_in(self, session: SparkSession) -> Table:
        return replace(
            self, spark=session, base=self.base and self.base._opened_in(session)
        )

    def _finished(self, batches: Iterable[Batch]) -> Iterator[Batch]:
        return (batch for batch in batches if self._folder.has(batch.folder))

    def _since_replacement(self, batches: list[Batch]) -> list[Batch]:
        replace_indices = (
            i
            for i, batch in enumerate(batches)
            if batch.mode == REPLACE and self._folder.has(batch.folder)
        )
        return batches[max(replace_indices, default=0) :]

    def _within(self, rows: DataFrame, spans: Sequence[TimeRange]) -> DataFrame:
        if not self.spec.time or ALL_TIME in spans:
            return rows
        if self.spec.period in rows.columns:
            partition_filter = any_of(
                _build_partition_filter(span, self.spec.period) for span in spans
            )
            rows = rows.filter(partition_filter | isnull(self.spec.period))
        return rows.filter(any_of(span.contains(self.spec.time) for span in spans))

    def _scan(self, batches: Sequence[Batch], spans: Sequence[TimeRange]) -> DataFrame:
        """Read one or more batches without applying upserts, including each row's action and batch label."""
        partition_fields = (
            {self.spec.period: _PARTITION_TYPES[self.spec.period]}
            if self.spec.time
            else {}
        )
        schema = StructType(
            [
                *self.spec.schema,
                *make_schema(action=TEXT, batch=TEXT, **partition_fields),
            ]
        )
        scans = []
        for parent in {batch.parent for batch in batches}:
            paths = [
                escape_glob_path(f"{self.path}/{batch.folder}")
                for batch in batches
                if batch.parent == parent
            ]
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.path}/{parent}"
            )
            scans.append(self._within(reader.parquet(*paths), spans))
        return union_all(scans).selectExpr(*self.spec.columns, ACTION, "batch")

    def _current(self, spans: Sequence[TimeRange]) -> DataFrame:
        logged_batches = self._since_replacement(self._log.read())
        first_committed = next(self._finished(logged_batches), None)
        batches_to_scan = list(
            self._finished(
                batch for batch in logged_batches if any(map(batch.may_reach, spans))
            )
        )
        if self.base is not None and not (
            first_committed and first_committed.mode == REPLACE
        ):
            base_dfs = [self.base.read_spans(spans)]
        elif first_committed is None:
            external_df = self.spark.read.schema(self.spec.schema).parquet(
                escape_glob_path(self.path)
            )
            base_dfs = [self._within(external_df.select(*self.spec.columns), spans)]
        else:
            base_dfs = (
                []
                if batches_to_scan
                else [self.spark.range(0).drop("id").to(self.spec.schema)]
            )
        merged_df = self._overlaid(
            list(map(_as_initial_batch, base_dfs)), batches_to_scan, spans
        )
        has_upserts = any(batch.mode == UPSERT for batch in batches_to_scan)
        return (
            merged_df.filter(f"{ACTION} IS DISTINCT FROM '{DELETED}'")
            if has_upserts
            else merged_df
        )

    def _overlaid(
        self,
        base_dfs: list[DataFrame],
        batches: list[Batch],
        spans: Sequence[TimeRange],
    ) -> DataFrame:
        """Merge ``batches`` onto ``base_dfs``, dropping rows superseded by a later upsert. Tombstones are retained."""
        df = union_all([*base_dfs, self._scan(batches, spans)] if batches else base_dfs)
        upsert_batches = [
            batch for batch in batches[0 if base_dfs else 1 :] if batch.mode == UPSERT
        ]
        if not upsert_batches:
            return df.drop("batch")
        position_expr = f"array_position(array({', '.join(repr(batch.label) for batch in batches)}), batch)"
        key_exprs = {f"_key{i}": expr for i, expr in enumerate(self.spec.key)}
        upserts_df = self._scan(upsert_batches, spans).filter(f"{ACTION} IS NOT NULL")
        keys_df = upserts_df.selectExpr(
            "batch", *(f"{expr} AS {alias}" for alias, expr in key_exprs.items())
        )
        latest_df = keys_df.groupBy(*key_exprs).agg(
            F.expr(f"max({position_expr}) AS _newest")
        )
        keys_match = " AND ".join(
            f"{expr} = {alias}" for alias, expr in key_exprs.items()
        )
        return df.join(
            latest_df,
            F.expr(f"{keys_match} AND _newest > {position_expr}"),
            "left_anti",
        ).drop("batch")

    def _commit(
        self,
        rows: DataFrame,
        mode: str,
        label: str | None,
        rows_per_file: int | None = None,
    ) -> None:
        label = uuid4().hex if label is None else label
        if not label.replace("_", "").isalnum():
            raise ValueError(
                f"A label may hold only letters, digits and underscores: {label!r}"
            )
        if self.batch_path(label):
            return
        if not self._folder.has("_log") and self._folder.holds_data():
            raise ValueError(
                f"{self.path} was written by something else. Copy it into a new table to write to it."
            )

        staging_folder = f"_staging-{uuid4().hex}"
        if self.is_sink and self.spec.time:
            folder = f"{staging_folder}/{self.spec.period}={_NULL_PARTITION}"
            writer = rows.write
        else:
            folder = staging_folder
            writer = build_partitioned_writer(rows, self.spec)
        if rows_per_file is not None:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.options(**_NO_SUCCESS_FILE).parquet(f"{self.path}/{folder}")
        new_batch = Batch(f"batch={label}", mode, self._folder.size(staging_folder))
        # An interrupted attempt may already have logged a batch with this label.
        batches = self._log.update(
            lambda log: [
                *(b for b in self._since_replacement(log) if b.label != label),
                new_batch,
            ]
        )
        self._folder.rename(staging_folder, new_batch.folder)

        if new_batch.size >= _FULL_BATCH_BYTES:
            self._exchange([new_batch], new_batch)
        else:
            self._fold(batches)

    def _fold(self, batches: list[Batch]) -> None:
        """Compact the latest batches into one, repeating while there are enough small batches in the same tier."""
        while candidates := self._foldable(batches):
            folder = f"{_COMPACTED_PREFIX}batch={uuid4().hex}"
            merged_df = self._overlaid([], candidates, [ALL_TIME])
            writer = (
                build_partitioned_writer(merged_df, self.spec)
                if self.spec.time
                else merged_df.hint("rebalance").write
            )
            writer.parquet(f"{self.path}/{folder}")
            mode = (
                UPSERT if any(batch.mode == UPSERT for batch in candidates) else APPEND
            )
            batches = self._exchange(
                candidates,
                Batch(folder, mode, self._folder.size(folder), candidates[0].tier + 1),
            )

    def _foldable(self, batches: list[Batch]) -> list[Batch]:
        """Return the latest small, committed batches of the same tier, or an empty list if too few to compact."""
        fan_in = _SINK_COMPACTION_FAN_IN if self.is_sink else _FOLD_WIDTH
        candidates = list(
            takewhile(
                lambda b: b.tier == batches[-1].tier and b.size < _FULL_BATCH_BYTES,
                reversed(batches),
            )
        )
        if len(candidates) >= fan_in:
            candidates = list(
                takewhile(
                    lambda b: b.mode != REPLACE and self._folder.has(b.folder),
                    candidates,
                )
            )
        return candidates[::-1] if len(candidates) >= fan_in else []

    def _exchange(self, run: list[Batch], batch: Batch) -> list[Batch]:
        """Replace ``run`` in the log with ``batch`` and its min/max timestamps, unless another job changed ``run``."""
        if time_col := self.spec.time:
            min_time, max_time = (
                self._scan([batch], [ALL_TIME])
                .agg(F.min(time_col), F.max(time_col))
                .first()
            )
            batch = batch._replace(first=min_time, last=max_time)

        def replace_entries(batches: list[Batch]) -> list[Batch]:
            start = batches.index(run[0]) if run[0] in batches else 0
            end = start + len(run)
            return (
                [*batches[:start], batch, *batches[end:]]
                if batches[start:end] == run
                else batches
            )

        return self._log.update(replace_entries)


@dataclass(frozen=True)
class Warehouse:
    """A directory that stores each table as ``<name>.parquet``, unless ``paths`` overrides its location."""

    spark: SparkSession
    root: str
    paths: Mapping[str, str] = field(default_factory=dict)
    bases: Mapping[str, Table] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def working_copy(self, *specs: TableSpec, root: str | None = None) -> Warehouse:
        """Create a warehouse at ``root``, or in scratch, that overlays the given tables without modifying them.

        No data is copied, so testing a job on a large table costs only what the job writes.
        """
        bases = {spec.name: self.table(spec) for spec in specs}
        return Warehouse(
            self.spark,
            root or new_scratch_path(self.spark, "working-copy"),
            bases=bases,
        )

    def table(self, spec: TableSpec) -> Table:
        path = self.paths.get(spec.name, f"{self.root}/{spec.name}.parquet")
        return Table(self.spark, spec, path, self.bases.get(spec.name))

    def sink(self, spec: TableSpec) -> Table:
        """Return the table as a sink, which makes each write cheaper for a stream that rarely reads it."""
        return replace(self.table(spec), is_sink=True)

    def read(self, spec: TableSpec, span: TimeRange = ALL_TIME) -> DataFrame:
        return self.table(spec).read(span)

    def store(self, spec: TableSpec, rows: DataFrame) -> Table:
        """Overwrite a table with ``rows`` and return the table."""
        table = self.table(spec)
        table.replace(rows)
        return table

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job that writes to this warehouse."""
        return f"{self.root}/checkpoints/{job}"


def stored(rows: DataFrame, spec: TableSpec, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` by overwriting the table at ``path``, or a new scratch table, and reading it back."""
    table = Table.output(rows.sparkSession, spec, path)
    table.replace(rows)
    return table.read()


def _as_initial_batch(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", f"string(NULL) AS {ACTION}", "'' AS batch")


def _build_partition_filter(span: TimeRange, period: str) -> Column:
    predicates = []
    if span.start is not None:
        predicates.append(col(period) >= _PARTITION_TRANSFORMS[period](lit(span.start)))
    if span.end is not None:
        predicates.append(col(period) <= _PARTITION_TRANSFORMS[period](lit(span.end)))
    return all_of(predicates)
