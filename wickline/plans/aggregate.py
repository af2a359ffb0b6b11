"""Aggregate sparse, versioned events into one wide row per hour, exchange and market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from wickline.functions.clock import (
    ALL_TIME,
    HOUR_MS,
    Instant,
    TimeRange,
    millis_or_now,
)
from wickline.operators.intervals import compute_covering_ranges
from wickline.operators.versions import latest_value, get_latest_rows, with_write_time
from wickline.operators.wide import (
    WIDE_VALUE_COLUMNS,
    group_by_hour_and_market,
    build_wide_rows,
)
from wickline.schemas import AGGREGATES, EVENTS, MEASURES, WIDE_KEY, WRITE_TIME
from wickline.sources.tables import (
    ACTION,
    INSERTED,
    UPDATED,
    Table,
    Warehouse,
    build_run_label,
)


def aggregate_events(
    events: Table,
    target: Table,
    span: TimeRange = ALL_TIME,
    write_time: Instant | None = None,
) -> None:
    """Aggregate the events in ``span`` and append the wide rows to ``target`` as new versions at ``write_time``."""
    write_time = millis_or_now(write_time)
    wide_df = with_write_time(
        build_wide_rows(events.read_for_sorting([span])), write_time
    )
    target.append(wide_df, build_run_label("aggregate", span, write_time))


def upsert_lookback(
    events: Table,
    target: Table,
    run_time: Instant | None = None,
    start: Instant | None = None,
    end: Instant | None = None,
) -> None:
    """Recompute a scheduled run's lookback window, or ``start`` to ``end``, and upsert the rows into ``target``."""
    run_time = millis_or_now(run_time)
    span = TimeRange.lookback(run_time).override(start, end)
    recomputed_df = with_write_time(
        build_wide_rows(events.read_for_sorting([span])), run_time
    )
    existing_df = target.read(span) if target.is_written() else recomputed_df.limit(0)
    target.upsert(
        _with_actions(recomputed_df, existing_df),
        build_run_label("lookback", span, run_time),
    )


def catch_up(events: Table, target: Table) -> None:
    """Incrementally recompute wide rows of any age that have events written after the high-water mark.

    The high-water mark is the latest write time in ``target``. Recomputed rows inherit their events' write time, so
    the upsert atomically stores the rows and advances the mark.
    """
    high_water_mark = (
        target.read().agg(F.max(WRITE_TIME)).first()[0] if target.is_written() else None
    )
    is_new = lit(True) if high_water_mark is None else col(WRITE_TIME) > high_water_mark
    spans = compute_covering_ranges(events.read().filter(is_new), "event_timestamp")
    if spans:
        recomputed_df = build_wide_rows(events.read_for_sorting(spans)).filter(is_new)
        existing_df = (
            recomputed_df.limit(0)
            if high_water_mark is None
            else target.read_spans(spans)
        )
        target.upsert(_with_actions(recomputed_df, existing_df))


def aggregate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one wide row per hour, exchange and market, with each measure's latest non-null value."""
    target = Warehouse.scratch(spark, "aggregate").table(AGGREGATES)
    aggregate_events(Warehouse(spark, data_dir).table(EVENTS), target)
    return target.read().drop(WRITE_TIME)


def aggregate_lookback_upsert(
    spark: SparkSession, data_dir: str, run_time: Instant = "2024-03-01T06:10"
) -> DataFrame:
    """Run the lookback upsert at ``run_time`` on a working copy and return each wide row with its upsert action."""
    scratch = Warehouse(spark, data_dir).working_copy(EVENTS, AGGREGATES)
    upsert_lookback(scratch.table(EVENTS), scratch.table(AGGREGATES), run_time)
    return get_latest_rows(
        scratch.table(AGGREGATES).read_with_actions(), WIDE_KEY
    ).selectExpr(*AGGREGATES.columns, ACTION)


def aggregate_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental catch-up on a working copy and return each wide row with its upsert action."""
    scratch = Warehouse(spark, data_dir).working_copy(EVENTS, AGGREGATES)
    catch_up(scratch.table(EVENTS), scratch.table(AGGREGATES))
    return get_latest_rows(
        scratch.table(AGGREGATES).read_with_actions(), WIDE_KEY
    ).selectExpr(*AGGREGATES.columns, ACTION)


def current_aggregates(
    spark: SparkSession, data_dir: str, span: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the latest version of each wide row. Nulls are not filled from older versions."""
    return get_latest_rows(Warehouse(spark, data_dir).read(AGGREGATES, span), WIDE_KEY)


def aggregates_point_in_time(
    spark: SparkSession, data_dir: str, known_within_ms: int = 2 * HOUR_MS
) -> DataFrame:
    """Return point-in-time wide rows for backtesting, flagging those that were later revised.

    The cutoff is ``known_within_ms`` after the start of each hour, which defaults to one hour after its close.
    """
    is_on_time = f"{WRITE_TIME} - {known_within_ms:d} < event_timestamp"
    wide_df = group_by_hour_and_market(
        Warehouse(spark, data_dir).table(EVENTS).read_for_sorting()
    ).agg(
        *(latest_value(name, is_on_time).alias(name) for name in WIDE_VALUE_COLUMNS),
        *(
            latest_value(name, f"NOT {is_on_time}").alias(f"late_{name}")
            for name in MEASURES
        ),
        bool_or(expr(is_on_time)).alias("was_known"),
    )
    # A late-arriving value is newer than every on-time value, so it is the final value whenever it exists.
    was_revised = " OR ".join(
        f"coalesce(late_{name}, {name}) IS DISTINCT FROM {name}" for name in MEASURES
    )
    return wide_df.filter("was_known").selectExpr(
        *WIDE_KEY, *WIDE_VALUE_COLUMNS, f"{was_revised} AS was_revised"
    )


def _with_actions(recomputed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    existing_keys_df = (
        existing_df.select(*WIDE_KEY).distinct().withColumn(ACTION, lit(UPDATED))
    )
    return recomputed_df.join(existing_keys_df, list(WIDE_KEY), "left").fillna(
        INSERTED, ACTION
    )
