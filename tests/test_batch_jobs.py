"""Batch job tests covering scheduled runs, explicit arguments, reruns and recovery after interruption."""

import math
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    HOUR,
    MINUTE,
    T0,
    arrow_table,
    assert_same_rows,
    run_sql,
    values,
)
from tests.rows import add, make_candle, make_event
from wickline import schemas
from wickline.analytics.single_market import daily_candles
from wickline.feeds import BINANCE_KLINE, BYBIT_FUNDING, BYBIT_KLINE, FEEDS
from wickline.functions.clock import TimeRange
from wickline.operators.wide import build_wide_rows
from wickline.plans import (
    aggregate,
    chain,
    chain_sql,
    generate,
    generate_sql,
    maintenance,
    universe,
)
from wickline.schemas import (
    AGGREGATES,
    EVENT_QUEUE,
    EVENTS,
    EXTRACTION_REJECTS,
    FETCH_PAGES,
    PAGE_REJECTS,
    WRITE_TIME,
)
from wickline.sources.queue import subscribe
from wickline.sources.tables import Table, Warehouse
from wickline.streaming.collector import start_collector


def test_explicit_symbols_and_times_override_fetch_plan_defaults(work):
    tasks_table = work.table(schemas.FETCH_TASKS)
    for _ in range(2):
        universe.plan_fetch(
            work.table(schemas.INSTRUMENTS),
            tasks_table,
            feeds=[BINANCE_KLINE, BYBIT_FUNDING],
            run_time=T0 + 10 * MINUTE,
            start="2024-02-29",
            symbols=["ABC_240426", "ABC_240426"],
        )
    assert values(tasks_table.read().drop("task_id", "run_timestamp")) == [
        ("binance", "kline", "ABC_240426", T0 - 24 * HOUR, T0),
        ("bybit", "funding", "ABC_240426", T0 - 24 * HOUR, T0),
    ]
    assert tasks_table.read().select("task_id").distinct().count() == 2


def test_invalid_field_in_latest_version_rejects_only_affected_event(work):
    latest_candle = make_candle(
        "abcusdt",
        2,
        high="n/a",
        close="",
        volume="10",
        taker_buy_base_asset_volume="4",
        trade_num=7,
    )
    add(
        work,
        BINANCE_KLINE.table,
        make_candle("ABCUSDT", 1),
        latest_candle,
        make_candle("ABCUSDT", 1, hour=T0 + HOUR),
    )
    for write_time in (100, 100, 200):
        generate.generate_events(
            work,
            work.table(EVENTS),
            work.table(EXTRACTION_REJECTS),
            feeds=[BINANCE_KLINE],
            span=TimeRange(T0, T0 + HOUR - 1),
            write_time=write_time,
        )
    assert values(
        work.read(EVENTS),
        WRITE_TIME,
        "event",
        "market",
        "volume_base_sell_taker",
        "trades_count",
    ) == [
        (expected_write_time, *row)
        for expected_write_time in (100, 200)
        for row in [("trades", "abc-usd", None, 7), ("volume", "abc-usd", 6, None)]
    ]
    assert values(work.read(EXTRACTION_REJECTS)) == [
        ("binance", "abcusdt", T0, "price", "high", "n/a")
    ]


def test_separate_feed_runs_preserve_rejects_from_other_feeds(spark, hostile_dir, work):
    for feeds in (FEEDS[:2], FEEDS[2:]):
        generate.generate_events(
            Warehouse(spark, hostile_dir),
            work.table(EVENTS),
            work.table(EXTRACTION_REJECTS),
            feeds=feeds,
        )
    assert_same_rows(
        work.read(EXTRACTION_REJECTS),
        run_sql(hostile_dir, generate_sql.EXTRACTION_REJECTS),
    )


def test_queue_and_table_sinks_produce_identical_events(spark, hostile_dir, work):
    direct_table = Table(spark, EVENTS, f"{work.root}/direct")
    for sink in (direct_table, work.table(EVENT_QUEUE)):
        generate.generate_events(
            Warehouse(spark, hostile_dir),
            sink,
            work.table(EXTRACTION_REJECTS),
            write_time=T0,
        )
    start_collector(subscribe(work.table(EVENT_QUEUE)), work).awaitTermination()

    assert repr(values(work.read(EVENTS))) == repr(values(direct_table.read()))
    assert {repr(value) for (value,) in values(direct_table.read(), "price_open")} >= {
        "nan",
        "inf",
        "-inf",
    }
    assert (
        work.read(EVENT_QUEUE).select("message_id").distinct().count()
        == direct_table.read().count()
    )


def test_aggregation_uses_latest_non_null_value_per_measure(work):
    add(
        work,
        EVENTS,
        make_event(T0, 1, price_open=1.0, price_close=9.0, price_high=1.0),
        make_event(T0, 2, price_close=2.0, price_high=5.0),
        make_event(T0, 2, price_close=3.0, price_high=math.nan),
        make_event(T0, 3, trades_count=4),
    )
    for _ in range(2):
        aggregate.aggregate_events(
            work.table(EVENTS), work.table(AGGREGATES), write_time=77
        )
    actual = values(
        work.read(AGGREGATES),
        *schemas.EVENT_MEASURES["price"],
        "trades_count",
        WRITE_TIME,
    )
    assert repr(actual) == "[(1.0, 3.0, nan, None, 4, 77)]"


def test_scheduled_upsert_modifies_only_lookback_window(work, stop_before_commit):
    add(
        work,
        AGGREGATES,
        make_event(T0, 1, oi_open=1.0),
        make_event(T0 + 4 * HOUR, 1, oi_open=1.0),
    )
    add(
        work,
        EVENTS,
        *(make_event(T0 + hours * HOUR, 2, price_open=2.0) for hours in (0, 4, 6, 7)),
    )
    rows_before = values(work.read(AGGREGATES))
    tables = (work.table(EVENTS), work.table(AGGREGATES))
    with stop_before_commit("aggregates_1h.parquet"):
        aggregate.upsert_lookback(*tables, "2024-03-01T06:10")
    assert values(work.read(AGGREGATES)) == rows_before

    for _ in range(2):
        aggregate.upsert_lookback(*tables, "2024-03-01T06:10")
    assert values(
        work.table(AGGREGATES).read_with_actions(),
        "agg_timestamp",
        "oi_open",
        "price_open",
        "action",
    ) == [
        (T0, 1.0, None, "kept"),
        (T0 + 4 * HOUR, None, 2.0, "updated"),
        (T0 + 6 * HOUR, None, 2.0, "inserted"),
    ]


def test_catch_up_advances_watermark_only_on_commit(work, stop_before_commit):
    events_table = work.table(EVENTS)
    aggregates_table = work.table(AGGREGATES)
    add(
        work,
        EVENTS,
        make_event(0, 10, price_open=1.0),
        make_event(T0, 20, price_open=1.0),
    )
    aggregate.catch_up(events_table, aggregates_table)
    add(work, EVENTS, make_event(0, 30, price_close=2.0))
    with stop_before_commit("aggregates_1h.parquet"):
        aggregate.catch_up(events_table, aggregates_table)
    for _ in range(2):
        aggregate.catch_up(events_table, aggregates_table)
    assert values(aggregates_table.read(), WRITE_TIME, "price_open", "price_close") == [
        (20, 1.0, None),
        (30, 1.0, 2.0),
    ]
    assert len(aggregates_table.labels()) == 2


def test_rebuild_produces_consistent_events_and_aggregates(spark, hostile_dir, work):
    for write_time in (T0, T0 + HOUR):
        chain.rebuild_from_raw(Warehouse(spark, hostile_dir), work, write_time)
    expected = run_sql(hostile_dir, chain_sql.REBUILD_AGGREGATES_FROM_RAW)
    assert_same_rows(
        aggregate.current_aggregates(spark, work.root).drop(WRITE_TIME), expected
    )
    assert_same_rows(build_wide_rows(work.read(EVENTS)).drop(WRITE_TIME), expected)
    assert (
        work.read(EVENTS).count()
        == 2 * run_sql(hostile_dir, chain_sql.COLLECT_PUBLISHED_EVENTS).num_rows
    )


def test_hourly_cycle_uses_one_symbol_per_event_kind_and_limits_batch_size(work):
    usdc_candle = make_candle(
        "ABCUSDC",
        1,
        volume="100",
        taker_buy_base_asset_volume="10",
        open="9",
        close="1",
    )
    usdt_candle = make_candle(
        "ABCUSDT", 1, volume="80", taker_buy_base_asset_volume="70", open="2", close="3"
    )
    add(work, BINANCE_KLINE.table, usdc_candle, usdt_candle)
    add(work, FETCH_PAGES)
    chain.run_hourly_cycle(work.table(FETCH_PAGES), work, T0 + HOUR, max_in_flight=4)
    columns = (
        "volume_base",
        "volume_base_buy_taker",
        "volume_base_sell_taker",
        "price_open",
        "price_close",
    )
    assert values(work.read(AGGREGATES), *columns) == [(80, 70, 10, 2, 3)]
    assert values(
        work.spark.read.parquet(work.table(EVENTS).path).groupBy("batch").count(),
        "count",
    ) == [(2,), (4,)]


def test_pipeline_resumes_after_interruption_in_each_stage(
    spark, hostile_dir, stop_before_commit
):
    source = Warehouse(spark, hostile_dir)
    warehouse = source.working_copy(*(feed.table for feed in FEEDS))
    stage_specs = [BYBIT_KLINE.table, EVENT_QUEUE, EVENTS, AGGREGATES]
    for spec in stage_specs:
        with stop_before_commit(f"{spec.name}.parquet"):
            chain.run_all_stages(source.table(FETCH_PAGES), warehouse, T0)
    chain.run_all_stages(source.table(FETCH_PAGES), warehouse, T0)

    assert_same_rows(
        warehouse.read(AGGREGATES).drop(WRITE_TIME),
        run_sql(hostile_dir, chain_sql.PAGES_TO_AGGREGATES),
    )
    assert {
        len(warehouse.table(spec).labels())
        for spec in (*stage_specs, BINANCE_KLINE.table, EXTRACTION_REJECTS)
    } == {1}


def test_event_compaction_does_not_change_wide_rows(spark, sample_dir):
    actual_df = build_wide_rows(maintenance.latest_events_per_kind(spark, sample_dir))
    assert_same_rows(
        actual_df, build_wide_rows(Warehouse(spark, sample_dir).read(EVENTS))
    )


def test_compaction_is_idempotent(spark, hostile_dir, work):
    candles_df = maintenance.compact_raw_klines(
        spark, hostile_dir, work.table(BINANCE_KLINE.table).path
    )
    recompacted_df = maintenance.compact_raw_klines(spark, work.root)
    assert_same_rows(
        recompacted_df.drop("version_count"), candles_df.drop("version_count")
    )
    events_df = maintenance.latest_events_per_kind(
        spark, hostile_dir, work.table(EVENTS).path
    )
    assert_same_rows(maintenance.latest_events_per_kind(spark, work.root), events_df)


def test_version_history_skips_unchanged_values_across_time_slices(spark, work):
    versions = [
        (0, 1.0),
        (1, 1.0),
        (HOUR, None),
        (2 * HOUR, 2.0),
        (2 * HOUR, 3.0),
        (9 * HOUR, 3.0),
        (50 * HOUR, 1.0),
    ]
    add(
        work,
        EVENTS,
        *(
            make_event(T0, write_time, price_open=value)
            for write_time, value in versions
        ),
    )
    history_df = maintenance.event_version_history(spark, work.root)
    assert values(
        history_df, "version_number", "measure_value", "valid_from", "valid_to"
    ) == [
        (1, 1.0, 0, 2 * HOUR),
        (2, 3.0, 2 * HOUR, 50 * HOUR),
        (3, 1.0, 50 * HOUR, None),
    ]


def test_export_writes_sorted_daily_partitions_and_overwrites_previous_export(
    spark, hostile_dir, tmp_path
):
    events_table = Warehouse(spark, hostile_dir).table(EVENTS)
    target = str(tmp_path / "export")
    time_range = TimeRange(T0 + HOUR, T0 + 48 * HOUR)
    first_export_path = maintenance.export_events(
        events_table, target, TimeRange(0, T0)
    )
    export_dir = Path(maintenance.export_events(events_table, target, time_range))

    assert sorted(partition.name for partition in export_dir.glob("utc_date=*")) == [
        "utc_date=2024-03-01",
        "utc_date=2024-03-03",
    ]
    for file in export_dir.glob("*/*.parquet"):
        table = pq.ParquetFile(file).read()
        sort_keys = list(
            zip(
                table["event_timestamp"].to_pylist(),
                table["market"].to_pylist(),
                strict=True,
            )
        )
        assert (table.column_names, sort_keys) == (EVENTS.columns, sorted(sort_keys))
    assert_same_rows(
        spark.read.parquet(first_export_path).drop("utc_date"),
        events_table.read(time_range),
    )


def test_daily_candles_rerun_overwrites_affected_days_in_full(spark, work):
    target = f"{work.root}/daily"
    next_day = T0 + 24 * HOUR
    add(
        work,
        AGGREGATES,
        make_event(T0, 1, trades_count=1),
        make_event(next_day, 1, "gone-usd", trades_count=1),
    )
    daily_candles(spark, work.root, target=target)
    corrected_rows = [
        make_event(hour, 2, trades_count=5)
        for hour in (T0, next_day, next_day + 9 * HOUR)
    ]
    work.store(
        AGGREGATES, spark.createDataFrame(arrow_table(AGGREGATES, corrected_rows))
    )
    daily_df = daily_candles(
        spark, work.root, TimeRange(next_day + HOUR, next_day + HOUR), target
    )
    assert values(daily_df, "market", "trades_count") == [
        ("abc-usd", 1),
        ("abc-usd", 10),
    ]
