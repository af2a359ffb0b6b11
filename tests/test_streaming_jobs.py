"""Test streaming jobs across micro-batches and restarts, using synthetic messages."""

import os
from functools import partial
from pathlib import Path

import pytest

from tests.helpers import (
    HOUR,
    MINUTE,
    T0,
    assert_same_rows,
    run_sql,
    values,
    write_table,
)
from tests.rows import add, make_candle, make_page, make_price_message
from wickline import schemas
from wickline.functions.clock import TimeRange
from wickline.operators.wide import build_wide_rows
from wickline.plans import ingest_sql, repairs
from wickline.schemas import (
    AGGREGATES,
    EVENT_QUEUE,
    EVENTS,
    FETCH_PAGES,
    RAW_BINANCE_KLINE,
    REJECTED_DELIVERIES,
)
from wickline.sources.replay import replay
from wickline.sources.tables import Table, Warehouse
from wickline.streaming import alerts, collector, drained_sql, hourly, landing


def start_closed_hours(deliveries, target):
    return hourly.start_closed_hours(deliveries, target, disorder_ms=0)


def deliver(work, start, *rows, source=EVENT_QUEUE):
    """Append ``rows`` to the source and restart the job to process them as a separate micro-batch."""
    add(work, source, *rows)
    start(work.table(source).read_stream(), work).awaitTermination()


def list_parquet_files(work, spec):
    return list(Path(work.table(spec).path).rglob("*.parquet"))


# Each case is (job, source table, table whose second write is interrupted, output table, SQL for the expected rows).
RESTART_CASES = [
    (
        collector.start_collector,
        EVENT_QUEUE,
        REJECTED_DELIVERIES,
        EVENTS,
        drained_sql.COLLECT_EVENTS,
    ),
    (
        collector.start_delivery_stats,
        EVENT_QUEUE,
        *[collector.DELIVERY_STATS] * 2,
        drained_sql.STREAM_DELIVERY_STATS,
    ),
    (
        hourly.start_live_aggregates,
        EVENT_QUEUE,
        hourly.LIVE_AGGREGATES_REJECTS,
        AGGREGATES,
        drained_sql.STREAM_HOURLY_AGGREGATES,
    ),
    (
        start_closed_hours,
        EVENT_QUEUE,
        *[hourly.CLOSED_HOURS] * 2,
        drained_sql.STREAM_CLOSED_HOURS,
    ),
    (
        alerts.start_silence_alerts,
        EVENT_QUEUE,
        alerts.PRICE_TIMES,
        alerts.SILENCE_ALERTS,
        drained_sql.STREAM_SILENT_MARKETS,
    ),
    (
        alerts.start_divergence_alerts,
        EVENT_QUEUE,
        *[alerts.DIVERGENCE_ALERTS] * 2,
        drained_sql.STREAM_PRICE_DIVERGENCE,
    ),
    (
        landing.start_page_loader,
        FETCH_PAGES,
        schemas.RAW_BYBIT_FUNDING,
        schemas.RAW_BYBIT_KLINE,
        ingest_sql.INGEST_BYBIT_KLINE,
    ),
    (
        landing.start_ratio_pairing,
        FETCH_PAGES,
        landing.OPEN_INTEREST_REPLIES,
        landing.OPEN_INTEREST_PAIRS,
        drained_sql.STREAM_OPEN_INTEREST_RATIOS,
    ),
    (
        landing.start_candle_events,
        RAW_BINANCE_KLINE,
        *[landing.CANDLE_EVENTS] * 2,
        drained_sql.STREAM_KLINE_EVENTS,
    ),
]


@pytest.mark.parametrize("case", RESTART_CASES, ids=lambda case: case[0].__name__)
def test_restart_after_mid_batch_failure_produces_same_result(
    spark, hostile_dir, work, stop_before_commit, case
):
    start, source, interrupted_spec, output_spec, expected_sql = case

    def run_to_completion():
        sort_columns = (
            ["publish_timestamp"]
            if start in (start_closed_hours, alerts.start_silence_alerts)
            else []
        )
        stream = replay(
            Warehouse(spark, hostile_dir).table(source),
            work,
            order_by=sort_columns,
            batches=4,
        )
        start(stream, work).awaitTermination()

    with stop_before_commit(f"{interrupted_spec.name}.parquet", after=1):
        run_to_completion()
    run_to_completion()
    assert_same_rows(work.read(output_spec), run_sql(hostile_dir, expected_sql))


def test_long_running_collector_ingests_new_messages_and_rejects_invalid_ones(work):
    add(work, EVENT_QUEUE, make_price_message(1))
    query = collector.start_collector(
        work.table(EVENT_QUEUE).read_stream(), work, write_interval="1 second"
    )
    try:
        query.processAllAvailable()
        add(
            work, EVENT_QUEUE, make_price_message(2), make_price_message(3, close="n/a")
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(work.read(EVENTS), "updated_timestamp") == [(1,), (2,)]
    assert values(work.read(REJECTED_DELIVERIES), "publish_timestamp", "reason") == [
        (3, "wrong_type")
    ]


def test_multi_month_batch_writes_one_file_and_supports_range_reads(work):
    hours = [T0 + month * 31 * 24 * HOUR for month in range(12)]
    deliver(
        work,
        collector.start_collector,
        *(make_price_message(1, hour=hour) for hour in hours),
    )
    assert len(list_parquet_files(work, EVENTS)) == 1
    assert values(
        work.read(EVENTS, TimeRange(hours[3], hours[4])), "event_timestamp"
    ) == [(hours[3],), (hours[4],)]


def test_hourly_window_is_emitted_once_when_publish_time_reaches_close(work):
    close_time = T0 + 3 * HOUR
    deliver(
        work,
        start_closed_hours,
        make_price_message(T0, 1.0),
        make_price_message(close_time - 1, 2.0),
        make_price_message(close_time + HOUR, close="n/a"),
    )
    assert values(work.read(hourly.CLOSED_HOURS)) == []
    extreme_time_messages = [
        make_price_message(close_time, hour=2**63 - 1),
        make_price_message(close_time, hour=-(2**63)),
    ]
    deliver(
        work,
        start_closed_hours,
        make_price_message(close_time, 3.0),
        *extreme_time_messages,
    )
    assert values(work.read(hourly.CLOSED_HOURS), "agg_timestamp", "price_close") == [
        (T0, 2.0)
    ]
    assert values(work.read(hourly.CLOSED_HOURS_REJECTS), "reason") == [
        ("late",),
        ("late",),
        ("wrong_type",),
    ]


def test_late_message_alone_closes_hourly_window(work):
    deliver(work, start_closed_hours, make_price_message(T0, 1.0))
    deliver(work, start_closed_hours, make_price_message(T0 + 3 * HOUR, 3.0))
    assert values(work.read(hourly.CLOSED_HOURS), "price_close") == [(1.0,)]


def test_hourly_window_waits_for_out_of_order_messages(work):
    close_time = T0 + 3 * HOUR
    deliver(
        work,
        hourly.start_closed_hours,
        make_price_message(T0, 1.0),
        make_price_message(close_time + 9 * MINUTE, hour=close_time),
    )
    deliver(
        work,
        hourly.start_closed_hours,
        make_price_message(close_time - 1, 2.0),
        make_price_message(close_time + 10 * MINUTE, hour=close_time),
    )
    assert values(work.read(hourly.CLOSED_HOURS), "price_close") == [(2.0,)]


def test_silence_alert_opens_during_gap_and_closes_on_next_price(work):
    def read_alerts():
        return values(
            work.read(alerts.SILENCE_ALERTS).filter("market = 'abc-usd'"),
            "silent_from",
            "resumed_at",
            "silent_ms",
        )

    deliver(work, alerts.start_silence_alerts, make_price_message(T0, close="n/a"))
    deliver(
        work,
        alerts.start_silence_alerts,
        make_price_message(T0),
        make_price_message(T0 + 90 * MINUTE, market="busy-usd"),
    )
    assert read_alerts() == []
    deliver(
        work,
        alerts.start_silence_alerts,
        make_price_message(T0 + 91 * MINUTE, market="busy-usd"),
    )
    deliver(work, alerts.start_silence_alerts, make_price_message(T0 - 9 * HOUR))
    assert read_alerts() == [(T0 - 9 * HOUR, T0, 9 * HOUR), (T0, None, 91 * MINUTE)]
    deliver(work, alerts.start_silence_alerts, make_price_message(T0 + 2 * HOUR))
    assert read_alerts()[1:] == [(T0, T0 + 2 * HOUR, 2 * HOUR)]
    deliver(
        work,
        alerts.start_silence_alerts,
        make_price_message(T0 + HOUR),
        make_price_message(T0 - 2 * HOUR),
    )
    assert read_alerts() == [
        (T0 - 9 * HOUR, T0 - 2 * HOUR, 7 * HOUR),
        (T0 - 2 * HOUR, T0, 2 * HOUR),
    ]


def test_in_order_prices_open_and_close_alerts_without_reading_alert_table(
    work, monkeypatch
):
    original_read, tables_read = Table.read, []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *args: tables_read.append(table.spec)
        or original_read(table, *args),
    )
    active_market_message = make_price_message(T0 + 2 * HOUR, market="busy-usd")
    deliver(
        work,
        alerts.start_silence_alerts,
        make_price_message(T0),
        make_price_message(T0, market="slow-usd"),
        active_market_message,
    )
    deliver(
        work,
        alerts.start_silence_alerts,
        make_price_message(T0 + 2 * HOUR),
        make_price_message(T0 + HOUR, market="slow-usd"),
    )
    assert alerts.SILENCE_ALERTS not in tables_read
    assert values(work.read(alerts.SILENCE_ALERTS)) == [
        ("bybit", "abc-usd", T0, T0 + 2 * HOUR, 2 * HOUR)
    ]


def test_silence_alerts_are_independent_of_delivery_order(spark, hostile_dir, work):
    unordered_stream = (
        Warehouse(spark, hostile_dir).table(EVENT_QUEUE).read_stream(max_files=1)
    )
    alerts.start_silence_alerts(unordered_stream, work).awaitTermination()
    assert_same_rows(
        work.read(alerts.SILENCE_ALERTS),
        run_sql(hostile_dir, drained_sql.STREAM_SILENT_MARKETS),
    )


def test_every_unordered_delivery_is_accepted_or_rejected(spark, hostile_dir, work):
    queue = Warehouse(spark, hostile_dir).table(EVENT_QUEUE)
    start_closed_hours(queue.read_stream(max_files=1), work).awaitTermination()
    on_time_df = work.read(hourly.ON_TIME_EVENTS)
    rejected_df = work.read(hourly.CLOSED_HOURS_REJECTS)
    assert on_time_df.count() + rejected_df.count() == queue.read().count()
    assert ("overtaken",) in values(rejected_df, "reason")
    closed_events_df = on_time_df.filter(f"event_timestamp <= {T0 + 48 * HOUR}")
    assert_same_rows(
        work.read(hourly.CLOSED_HOURS),
        build_wide_rows(closed_events_df).drop(schemas.WRITE_TIME),
    )


def test_restored_file_is_ingested_regardless_of_modification_time(work):
    queue = work.table(EVENT_QUEUE)
    deliver(work, collector.start_collector, make_price_message(1))
    processed_files = set(Path(queue.path).rglob("*.parquet"))
    add(work, EVENT_QUEUE, make_price_message(2))
    for restored_file in set(Path(queue.path).rglob("*.parquet")) - processed_files:
        os.utime(restored_file, (1, 1))
    collector.start_collector(queue.read_stream(), work).awaitTermination()
    assert values(work.read(EVENTS), "updated_timestamp") == [(1,), (2,)]


def test_unknown_fields_are_ignored(work):
    bodies = [
        '{"oi":{"oi_open":1},"non_finite":{"price_close":5}}',
        '{"non_finite":{"a":1,"a":2},"nan_measures":7}',
    ]
    deliver(
        work,
        collector.start_collector,
        *({"publish_timestamp": 1, "body": body} for body in bodies),
    )
    assert values(work.read(EVENTS), "event", "oi_open", "price_close") == [
        ("oi", 1.0, None),
        ("price", None, None),
    ]


@pytest.mark.parametrize(
    "start",
    [hourly.start_live_aggregates, start_closed_hours],
    ids=lambda start: start.__name__,
)
def test_hourly_jobs_read_each_delivery_once(work, start):
    add(work, EVENT_QUEUE, make_price_message(T0), make_price_message(T0, close="n/a"))
    query = start(work.table(EVENT_QUEUE).read_stream(), work)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2


@pytest.mark.parametrize(
    "stopped",
    [repairs.REPAIRED_QUEUE, EVENTS, REJECTED_DELIVERIES],
    ids=lambda spec: spec.name,
)
def test_repair_is_ingested_exactly_once_across_restart_before_reject_is_deleted(
    work, stop_before_commit, stopped
):
    valid = make_price_message(1)
    repairable = make_price_message(2, close="n/a")
    unrepairable = make_price_message(3, close="n/a")
    deliver(
        work, collector.start_collector, valid, repairable, repairable, unrepairable
    )
    attempts = [(repairable, 0, "no"), (repairable, 1, 5.0), (repairable, 1, 6.0)]
    attempts += [
        (valid, 0, 7.0),
        (unrepairable, 0, "no"),
        (make_price_message(4), 0, 8.0),
    ]
    repair_rows = [
        message
        | {
            "repair_id": repair_id,
            "submitted_timestamp": submitted_at,
            "body": make_price_message(0, close)["body"],
        }
        for repair_id, (message, submitted_at, close) in enumerate(attempts)
    ]
    add(work, schemas.MESSAGE_REPAIRS, *reversed(repair_rows))
    run_repairs = partial(
        repairs.replay_repairs,
        work.read(schemas.MESSAGE_REPAIRS),
        work,
        write_interval="100 milliseconds",
    )

    with stop_before_commit(f"{stopped.name}.parquet"):
        run_repairs()
    assert values(work.read(REJECTED_DELIVERIES), "publish_timestamp") == [
        (2,),
        (2,),
        (3,),
    ]
    run_repairs()
    assert values(work.read(EVENTS), "updated_timestamp", "price_close") == [
        (1, 1.0),
        (2, 5.0),
    ]
    assert values(work.read(REJECTED_DELIVERIES), "publish_timestamp") == [(3,)]


def test_divergence_alert_is_retracted_by_correction_but_not_by_stale_message(work):
    deliver(
        work,
        alerts.start_divergence_alerts,
        make_price_message(10, 100.0, exchange="binance"),
        make_price_message(10, 101.0),
    )
    deliver(work, alerts.start_divergence_alerts, make_price_message(5, 100.0))
    assert values(work.read(alerts.DIVERGENCE_ALERTS)) == [
        ("abc-usd", T0, 100.0, 101.0, 100.0)
    ]
    deliver(
        work,
        alerts.start_divergence_alerts,
        make_price_message(T0 + 9999 * HOUR, 100.5),
    )
    assert values(work.read(alerts.DIVERGENCE_ALERTS)) == []


def test_newer_invalid_candle_deletes_event_and_stale_version_does_not_restore_it(work):
    for version in (
        make_candle("ABCUSDT", 2),
        make_candle("abcusdt", 3, low="-"),
        make_candle("ABCUSDT", 1),
    ):
        deliver(work, landing.start_candle_events, version, source=RAW_BINANCE_KLINE)
    assert values(work.read(landing.CANDLE_EVENTS), "event", "updated_timestamp") == [
        ("trades", 3),
        ("volume", 3),
    ]


def test_snapshot_is_emitted_immediately_and_joins_earliest_ratio_in_any_arrival_order(
    work,
):
    def ingest_page(page):
        deliver(work, landing.start_ratio_pairing, page, source=FETCH_PAGES)
        return values(
            work.read(landing.OPEN_INTEREST_PAIRS), "ratio_page_id", "long_share"
        )

    def make_ratio_page(page_id, delay_ms):
        return make_page(
            page_id,
            "ratio",
            {"result": {"list": [{"buyRatio": str(delay_ms)}]}},
            fetched=T0 - 1 + delay_ms,
        )

    assert ingest_page(
        make_page(1, "open_interest", {"rows": [{"timestamp": "0"}]}, fetched=T0 - 1)
    ) == [(None, "")]
    assert ingest_page(make_ratio_page(2, 10_000)) == [(2, "10000")]
    assert ingest_page(make_ratio_page(3, 4)) == [(3, "4")]
    assert ingest_page(make_ratio_page(4, 5)) == [(3, "4")]


def test_multi_month_backfill_page_writes_one_file(work):
    hours = [T0 + month * 31 * 24 * HOUR for month in range(12)]
    records = [{"funding_rate_timestamp": str(hour)} for hour in hours]
    deliver(
        work,
        landing.start_page_loader,
        make_page(1, "funding", {"rows": records}),
        source=FETCH_PAGES,
    )
    assert len(list_parquet_files(work, schemas.RAW_BYBIT_FUNDING)) == 1
    assert values(work.read(schemas.RAW_BYBIT_FUNDING), "funding_timestamp") == [
        (hour,) for hour in hours
    ]


def test_pairing_skips_earlier_responses_from_other_tasks(work, monkeypatch):
    snapshots = [
        make_page(
            task_id, "open_interest", {"rows": [{"timestamp": "0"}]}, task_id=task_id
        )
        for task_id in range(20)
    ]
    deliver(work, landing.start_ratio_pairing, *snapshots, source=FETCH_PAGES)
    original_changed_pairs = landing._changed_pairs
    input_counts = []
    monkeypatch.setattr(
        landing,
        "_changed_pairs",
        lambda df: input_counts.append(df.count()) or original_changed_pairs(df),
    )
    deliver(
        work,
        landing.start_ratio_pairing,
        make_page(99, "ratio", {"result": {"list": [{}]}}),
        source=FETCH_PAGES,
    )
    assert input_counts == [2]
    assert values(
        work.read(landing.OPEN_INTEREST_PAIRS).filter("ratio_page_id = 99"), "page_id"
    ) == [(1,)]


def test_ratio_read_before_failure_joins_snapshot_after_restart(
    work, stop_before_commit
):
    ingest_page = partial(
        deliver, work, landing.start_ratio_pairing, source=FETCH_PAGES
    )
    ingest_page(make_page(1, "open_interest", {"rows": [{"timestamp": "0"}]}))
    with stop_before_commit(f"{landing.OPEN_INTEREST_PAIRS.name}.parquet"):
        ingest_page(make_page(2, "ratio", {"result": {"list": [{}]}}))
    ingest_page(make_page(3, "ratio", None))
    assert values(
        work.read(landing.OPEN_INTEREST_PAIRS), "page_id", "ratio_page_id"
    ) == [(1, 2)]


def test_collector_writes_each_event_once_across_nine_batches(work, tmp_path):
    data_dir = write_table(
        tmp_path,
        EVENT_QUEUE,
        [make_price_message(timestamp) for timestamp in range(9)],
        files=9,
    )
    deliveries = (
        Warehouse(work.spark, data_dir).table(EVENT_QUEUE).read_stream(max_files=1)
    )
    collector.start_collector(deliveries, work).awaitTermination()
    assert len(list_parquet_files(work, EVENTS)) == 9
    assert values(work.read(EVENTS), "updated_timestamp") == [
        (timestamp,) for timestamp in range(9)
    ]


def test_nine_candle_batches_are_upserted_without_rewriting_earlier_batches(
    work, tmp_path
):
    data_dir = write_table(
        tmp_path,
        RAW_BINANCE_KLINE,
        [make_candle("ABCUSDT", timestamp) for timestamp in range(9)],
        files=9,
    )
    candle_stream = (
        Warehouse(work.spark, data_dir)
        .table(RAW_BINANCE_KLINE)
        .read_stream(max_files=1)
    )
    landing.start_candle_events(candle_stream, work).awaitTermination()
    assert len(list_parquet_files(work, landing.CANDLE_EVENTS)) == 9
    assert values(work.read(landing.CANDLE_EVENTS), "updated_timestamp") == [(8,)] * 3
