"""Maintenance jobs for the versioned tables: compaction, export and version history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower
from pyspark.sql.types import StructType

from wickline.functions.clock import ALL_TIME, HOUR_MS, Instant, TimeRange
from wickline.operators.series import Series, lead_value, lag_value, running_sum
from wickline.operators.versions import lower_case_names, latest_row
from wickline.operators.wide import latest_values
from wickline.schemas import (
    EVENTS,
    LONG,
    MEASURES,
    RAW_BINANCE_KLINE,
    WRITE_TIME,
    make_schema,
)
from wickline.session import new_scratch_path, materialize_scratch_table
from wickline.sources.snapshots import write_snapshot
from wickline.sources.tables import Table, Warehouse, stored

EVENT_EXPORT = replace(
    EVENTS, name="event_export", period="utc_date", order=("market",)
)

_EVENT_KEY = ("event_timestamp", "exchange", "market")
_SHORT_HISTORY_ROWS = 100_000


def compact_raw(raw_table: Table, target: str | None = None) -> DataFrame:
    """Write the latest full row per symbol and timestamp of a raw table to ``target``, with its ``version_count``."""
    by_key = raw_table.read().groupBy(raw_table.spec.time, lower("symbol"))
    latest_rows = by_key.agg(
        latest_row(raw_table.spec.columns).alias("row"),
        count("*").alias("version_count"),
    )
    spec = replace(
        raw_table.spec,
        schema=StructType([*raw_table.spec.schema, *make_schema(version_count=LONG)]),
    )
    return stored(
        lower_case_names(latest_rows.select("row.*", "version_count")), spec, target
    )


def compact_raw_klines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact Binance candles to one row per symbol and hour in ``target``. The source is not modified."""
    return compact_raw(Warehouse(spark, data_dir).table(RAW_BINANCE_KLINE), target)


def latest_events_per_kind(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact events to one row per event type, hour and market in ``target``. The source is not modified."""
    by_event_type = (
        Warehouse(spark, data_dir)
        .table(EVENTS)
        .read_for_sorting()
        .groupBy(*_EVENT_KEY, "event")
    )
    return stored(
        by_event_type.agg(*latest_values(), F.max(WRITE_TIME).alias(WRITE_TIME)),
        EVENTS,
        target,
    )


def export_events(events: Table, target: str, span: TimeRange) -> str:
    """Export every version of the events in ``span`` to ``<target>/current``, replacing any previous export.

    Return that path. The export is partitioned by UTC date, with files sorted by timestamp and market.
    """
    return write_snapshot(events.read(span), EVENT_EXPORT, target)


def export_event_range(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2024-03-01T02:00",
    end: Instant = "2024-03-03T00:00",
) -> DataFrame:
    """Export the events from ``start`` to ``end`` (both UTC and inclusive) and read the export back."""
    events = Warehouse(spark, data_dir).table(EVENTS)
    export_path = export_events(
        events, new_scratch_path(spark, "export"), ALL_TIME.override(start, end)
    )
    return Table(spark, EVENT_EXPORT, export_path).read()


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each hourly measure: every value with its validity interval."""
    return build_version_history(Warehouse(spark, data_dir).read(EVENTS))


def build_version_history(
    events: DataFrame, skew_threshold: int = _SHORT_HISTORY_ROWS
) -> DataFrame:
    """Return one row per value change for each measure, hour and market. ``skew_threshold`` only affects performance.

    Keys with at most ``skew_threshold`` events are shuffled once, before being unpivoted by measure. Skewed keys are
    aggregated to one version per millisecond and sorted in hourly buckets, which bounds the rows per task.
    """
    key = list(_EVENT_KEY)
    series = Series((*_EVENT_KEY, "measure"), "valid_from", HOUR_MS)
    events = events.dropna(subset=key)
    skewed_keys = materialize_scratch_table(
        events.groupBy(key).count().filter(col("count") > skew_threshold),
        "crowded-hours",
    )
    unskewed = _detect_value_changes(
        events.join(skewed_keys, key, "left_anti").repartition(*key), series.scan_short
    )
    if skewed_keys.isEmpty():
        return unskewed
    return unskewed.union(
        _detect_value_changes(events.join(skewed_keys, key, "left_semi"), series.scan)
    )


def _detect_value_changes(
    events: DataFrame, scan: Callable[..., DataFrame]
) -> DataFrame:
    by_write = events.groupBy(*_EVENT_KEY, col(WRITE_TIME).alias("valid_from"))
    max_values = by_write.agg(
        expr(
            f"array({', '.join(f'double(max({name}))' for name in MEASURES)}) AS greatest"
        )
    )
    # Identify measures by index during the shuffle and sort, and map them back to names at the end.
    unpivoted = max_values.selectExpr(
        *_EVENT_KEY,
        "valid_from",
        "posexplode_outer(greatest) AS (measure, measure_value)",
    )

    value = col("measure_value")
    with_previous = scan(unpivoted.filter(value.isNotNull()), before=lag_value(value))
    changes = with_previous.filter(~value.eqNullSafe(col("before")))
    versions = scan(
        changes, number=running_sum(lit(1)), valid_to=lead_value("valid_from")
    )
    version_number = col("number").cast("int").alias("version_number")
    measure_name = lit(list(MEASURES))[col("measure")].alias("measure")
    return versions.select(
        *_EVENT_KEY, measure_name, version_number, value, "valid_from", "valid_to"
    )
