"""Reconcile each pipeline stage against its upstream source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wickline.functions.clock import HOUR_MS, LOOKBACK_HOURS, utc_date
from wickline.operators.events import (
    RAW_MEASURES,
    merge_hourly_readings,
    readings_to_wide_rows,
)
from wickline.operators.messages import decode_deliveries
from wickline.operators.wide import build_wide_rows
from wickline.plans.aggregate import current_aggregates
from wickline.plans.generate import load_readings
from wickline.schemas import (
    EVENT_QUEUE,
    EVENTS,
    LONG,
    MEASURES,
    TEXT,
    WIDE_KEY,
    WRITE_TIME,
    TableSpec,
    make_schema,
)
from wickline.sources.tables import Warehouse, stored

DEAD_LETTERS = TableSpec(
    "dead_letters",
    make_schema(
        message_id=LONG, publish_timestamp=LONG, reason=TEXT, body=TEXT, deliveries=LONG
    ),
)


def queue_dead_letters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return undecodable queue messages with their bodies and delivery counts, writing them to ``target``."""
    decoded = decode_deliveries(Warehouse(spark, data_dir).read(EVENT_QUEUE))
    rejects = decoded.filter(col("reason").isNotNull()).groupBy(
        "message_id", "publish_timestamp", "reason", "body"
    )
    return stored(rejects.agg(count("*").alias("deliveries")), DEAD_LETTERS, target)


def late_event_report(
    spark: SparkSession, data_dir: str, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Summarize late-arriving events by day, exchange and event type.

    An event is late if it was written after the last scheduled run that covers its hour. A key counts as lost if all
    of its rows are late, because none of them reaches the wide table.
    """
    lag = col(WRITE_TIME) - col("event_timestamp")
    key_stats = (
        Warehouse(spark, data_dir)
        .read(EVENTS)
        .groupBy("event_timestamp", "exchange", "event", "market")
        .agg(
            count("*").alias("rows"),
            count_if(lag >= (lookback_hours + 1) * HOUR_MS).alias("late"),
            F.max(lag).alias("lag"),
        )
    )
    return key_stats.groupBy(
        utc_date("event_timestamp").alias("utc_date"), "exchange", "event"
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("late").alias("late_rows"),
        count_if(col("late") > 0).alias("late_keys"),
        count_if(col("late") == col("rows")).alias("lost_keys"),
        F.max("lag").alias("max_lag_ms"),
    )


def reconcile_raw_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours where event measures are missing or differ from those recomputed from the raw tables."""
    source = Warehouse(spark, data_dir)
    expected_df = readings_to_wide_rows(merge_hourly_readings(load_readings(source)))
    joined = _join_for_comparison(
        expected_df,
        build_wide_rows(source.table(EVENTS).read_for_sorting()),
        RAW_MEASURES,
    )
    missing_count = " + ".join(
        f"int({name} IS NOT NULL AND found_{name} IS NULL)" for name in RAW_MEASURES
    )
    differing_count = " + ".join(
        f"IF({name} <> found_{name}, 1, 0)" for name in RAW_MEASURES
    )
    has_mismatch = " OR ".join(
        f"{name} IS NOT NULL AND {name} IS DISTINCT FROM found_{name}"
        for name in RAW_MEASURES
    )
    return joined.filter(has_mismatch).selectExpr(
        "agg_timestamp AS event_timestamp",
        "exchange",
        "market",
        f"{missing_count} AS missing_measures",
        f"{differing_count} AS differing_measures",
    )


def reconcile_events_to_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide rows that are missing or stale relative to the event table, listing any stale measures."""
    expected_df = build_wide_rows(
        Warehouse(spark, data_dir).table(EVENTS).read_for_sorting()
    )
    joined = _join_for_comparison(
        expected_df, current_aggregates(spark, data_dir), MEASURES
    )
    diff_conditions = {
        name: f"{name} IS DISTINCT FROM found_{name}" for name in MEASURES
    }
    diff_names_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in diff_conditions.items()
    )
    return joined.filter(
        " OR ".join(["is_found IS NULL", *diff_conditions.values()])
    ).selectExpr(
        *WIDE_KEY,
        "IF(is_found, 'stale', 'missing') AS status",
        f"IF(is_found, concat_ws(',', {diff_names_sql}), NULL) AS differing_measures",
    )


def _join_for_comparison(
    expected_df: DataFrame, actual_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Left join expected rows to actual rows, adding ``found_<measure>`` and ``is_found`` (null if unmatched)."""
    renamed = actual_df.selectExpr(
        *WIDE_KEY, "true AS is_found", *(f"{name} AS found_{name}" for name in measures)
    )
    return expected_df.join(renamed, list(WIDE_KEY), "left")
