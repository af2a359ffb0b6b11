"""Convert the latest version of each raw row into typed events for the event table or the event queue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.feeds import (
    BINANCE_FUNDING,
    BINANCE_KLINE,
    BINANCE_OPEN_INTEREST,
    BYBIT_FUNDING,
    BYBIT_KLINE,
    BYBIT_OPEN_INTEREST,
    FEEDS,
    Feed,
)
from wickline.functions.clock import (
    ALL_TIME,
    LOOKBACK_HOURS,
    Instant,
    TimeRange,
    millis_or_now,
)
from wickline.operators.events import (
    EVENT_ID_COLUMNS,
    parse_latest_readings,
    find_rejected_events,
    to_sparse_events,
)
from wickline.operators.frames import union_all
from wickline.operators.messages import encode_events
from wickline.operators.versions import with_write_time
from wickline.schemas import EVENT_QUEUE, EVENTS, EXTRACTION_REJECTS, WRITE_TIME
from wickline.session import cached
from wickline.sources.queue import publish
from wickline.sources.raw import read_raw_timestamps
from wickline.sources.tables import Table, Warehouse, build_run_label, stored


def load_readings(
    source: Warehouse, feeds: Sequence[Feed] = FEEDS, span: TimeRange = ALL_TIME
) -> DataFrame:
    """Read and parse the latest version of each feed's raw rows whose source timestamp falls within ``span``."""
    return union_all(
        parse_latest_readings(feed, source.read(feed.table, span)) for feed in feeds
    )


def generate_events(
    source: Warehouse,
    sink: Table,
    rejects: Table,
    *,
    feeds: Sequence[Feed] = FEEDS,
    span: TimeRange = ALL_TIME,
    write_time: Instant | None = None,
) -> None:
    """Generate events from the raw rows in ``span`` and write them to ``sink``, an event table or an event queue.

    Events dropped because of an unparseable number go to ``rejects``. Reruns with the same write time are idempotent;
    a later write time appends newer versions of the same events.
    """
    write_time = millis_or_now(write_time)
    run_label = build_run_label(
        "generate", [feed.name for feed in feeds], span, write_time
    )
    _write_events(
        load_readings(source, feeds, span), sink, rejects, write_time, run_label
    )


def generate_lookback(
    source: Warehouse,
    sink: Table,
    rejects: Table,
    run_time: Instant | None = None,
    hours: int = LOOKBACK_HOURS,
) -> None:
    """Run the scheduled job for all six feeds, reprocessing the lookback window to correct unfinished candles."""
    run_time = millis_or_now(run_time)
    readings = load_readings(source, span=TimeRange.lookback(run_time, hours))
    _write_events(
        readings, sink, rejects, run_time, build_run_label("lookback", run_time, hours)
    )


def generate_binance_kline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate price, volume and trades events for all Binance candles."""
    return _generate_into_scratch(spark, data_dir, BINANCE_KLINE)


def generate_binance_funding_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate funding events for all Binance settlements that have both a rate and a mark price."""
    return _generate_into_scratch(spark, data_dir, BINANCE_FUNDING)


def generate_binance_open_interest_events(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Generate one hourly open-interest event for each Binance snapshot."""
    return _generate_into_scratch(spark, data_dir, BINANCE_OPEN_INTEREST)


def generate_bybit_kline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate price and volume events for all Bybit candles."""
    return _generate_into_scratch(spark, data_dir, BYBIT_KLINE)


def generate_bybit_funding_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate funding events for all Bybit settlements."""
    return _generate_into_scratch(spark, data_dir, BYBIT_FUNDING)


def generate_bybit_open_interest_events(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Generate one hourly open-interest event for each Bybit snapshot."""
    return _generate_into_scratch(spark, data_dir, BYBIT_OPEN_INTEREST)


def generate_events_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled lookback job as of the latest raw write time and return its events."""
    source = Warehouse(spark, data_dir)
    scratch = Warehouse.scratch(spark, "generate")
    latest_write_time = read_raw_timestamps(source).agg(F.max(WRITE_TIME)).first()[0]
    generate_lookback(
        source,
        scratch.table(EVENTS),
        scratch.table(EXTRACTION_REJECTS),
        latest_write_time,
    )
    return scratch.read(EVENTS)


def extraction_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find the events rejected for an unparseable number across all six feeds and write them to ``target``."""
    return stored(
        find_rejected_events(load_readings(Warehouse(spark, data_dir))),
        EXTRACTION_REJECTS,
        target,
    )


def _write_events(
    readings: DataFrame, sink: Table, rejects: Table, write_time: int, run_label: str
) -> None:
    with cached(readings):
        rejects.upsert(find_rejected_events(readings), run_label)
        events = to_sparse_events(with_write_time(readings, write_time))
        if sink.spec is EVENT_QUEUE:
            publish(encode_events(events, EVENT_ID_COLUMNS), sink, run_label)
        else:
            sink.append(events, run_label)


def _generate_into_scratch(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    scratch = Warehouse.scratch(spark, "generate")
    generate_events(
        Warehouse(spark, data_dir),
        scratch.table(EVENTS),
        scratch.table(EXTRACTION_REJECTS),
        feeds=[feed],
    )
    return scratch.read(EVENTS).drop(WRITE_TIME)
