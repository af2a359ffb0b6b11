"""Explicit schemas and storage layouts for all tables. Schemas are never inferred from files.

All timestamps are UTC epoch milliseconds. An hour is identified by its start time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import types
from pyspark.sql.types import DataType, StructField, StructType

TEXT = types.StringType()
INT = types.IntegerType()
LONG = types.LongType()
DOUBLE = types.DoubleType()
DATE = types.DateType()
BOOLEAN = types.BooleanType()

WRITE_TIME = "updated_timestamp"


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema and storage layout.

    Range reads filter on the ``time`` column. Rows are partitioned by its ``period`` and sorted by ``time``, then
    ``order``. Upserts match on the SQL expressions in ``key``, which include ``time`` if the table has one.
    """

    name: str
    schema: StructType
    time: str | None = None
    key: tuple[str, ...] = ()
    period: Literal["utc_month", "utc_date"] = "utc_month"
    order: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# The six event types and their measures, both in column order.
EVENT_MEASURES = {
    "price": ("price_open", "price_close", "price_high", "price_low"),
    "volume": (
        "volume_base",
        "volume_quot",
        "volume_base_buy_taker",
        "volume_quot_buy_taker",
        "volume_base_sell_taker",
        "volume_quot_sell_taker",
    ),
    "oi": ("oi_open",),
    "trades": ("trades_count",),
    "liquidations": (
        "liquidations_shorts_count",
        "liquidations_longs_count",
        "liquidations_shorts_base_volume",
        "liquidations_longs_base_volume",
        "liquidations_shorts_quot_volume",
        "liquidations_longs_quot_volume",
    ),
    "funding_rate": ("funding_rate", "funding_price"),
}
MEASURES = tuple(
    measure for measures in EVENT_MEASURES.values() for measure in measures
)
MEASURE_TYPES = {
    measure: LONG if measure.endswith("_count") else DOUBLE for measure in MEASURES
}

_MARKET_FIELDS = {"exchange": TEXT, "market": TEXT, "base": TEXT, "quot": TEXT}
EVENT_HEADER = {"event_timestamp": LONG, **_MARKET_FIELDS}
WIDE_KEY = ("agg_timestamp", "exchange", "market")


def _build_raw_table_spec(
    name: str, time_col: str, **value_cols: DataType
) -> TableSpec:
    schema = make_schema(
        symbol=TEXT,
        base=TEXT,
        quot=TEXT,
        **{time_col: LONG},
        **value_cols,
        updated_timestamp=LONG,
    )
    return TableSpec(name, schema, time_col, key=("lower(symbol)", time_col))


RAW_BINANCE_KLINE = _build_raw_table_spec(
    "raw_binance_kline",
    "kline_timestamp",
    open_time=LONG,
    close_time=LONG,
    open=TEXT,
    high=TEXT,
    low=TEXT,
    close=TEXT,
    volume=TEXT,
    trade_num=LONG,
    quot_asset_volume=TEXT,
    taker_buy_base_asset_volume=TEXT,
    taker_buy_quot_asset_volume=TEXT,
)
RAW_BINANCE_FUNDING = _build_raw_table_spec(
    "raw_binance_funding", "funding_timestamp", rate=TEXT, mark_price=TEXT
)
RAW_BINANCE_OPEN_INTEREST = _build_raw_table_spec(
    "raw_binance_open_interest",
    "oi_timestamp",
    open_interest=TEXT,
    long_short_ratio=TEXT,
    long_account=TEXT,
    short_account=TEXT,
)
RAW_BYBIT_KLINE = _build_raw_table_spec(
    "raw_bybit_kline",
    "kline_timestamp",
    start_time=TEXT,
    open=TEXT,
    high=TEXT,
    low=TEXT,
    close=TEXT,
    volume=TEXT,
    turnover=TEXT,
)
RAW_BYBIT_FUNDING = _build_raw_table_spec(
    "raw_bybit_funding", "funding_timestamp", rate=TEXT
)
RAW_BYBIT_OPEN_INTEREST = _build_raw_table_spec(
    "raw_bybit_open_interest",
    "oi_timestamp",
    open_interest=TEXT,
    buy_ratio=TEXT,
    sell_ratio=TEXT,
)

INSTRUMENTS = TableSpec(
    "instruments",
    make_schema(symbol=TEXT, exchange=TEXT, status=TEXT, fetched_timestamp=LONG),
    "fetched_timestamp",
)
FETCH_TASKS = TableSpec(
    "fetch_tasks",
    make_schema(
        task_id=LONG,
        run_timestamp=LONG,
        exchange=TEXT,
        kind=TEXT,
        symbol=TEXT,
        start_timestamp=LONG,
        end_timestamp=LONG,
    ),
    "run_timestamp",
)
FETCH_PAGES = TableSpec(
    "fetch_pages",
    make_schema(
        page_id=LONG,
        task_id=LONG,
        exchange=TEXT,
        kind=TEXT,
        symbol=TEXT,
        asked_start=LONG,
        asked_end=LONG,
        fetched_timestamp=LONG,
        body=TEXT,
        failure=TEXT,
    ),
    "fetched_timestamp",
)
# Publishers that never send NaN can omit ``nan_measures``.
EVENT_QUEUE = TableSpec(
    "event_queue",
    make_schema(
        message_id=LONG,
        publish_timestamp=LONG,
        body=TEXT,
        nan_measures=types.ArrayType(TEXT),
    ),
)
MESSAGE_REPAIRS = TableSpec(
    "message_repairs",
    make_schema(repair_id=LONG, message_id=LONG, submitted_timestamp=LONG, body=TEXT),
)
EVENTS = TableSpec(
    "exchange_events_1h",
    make_schema(event=TEXT, **EVENT_HEADER, **MEASURE_TYPES, updated_timestamp=LONG),
    "event_timestamp",
)
AGGREGATES = TableSpec(
    "aggregates_1h",
    make_schema(
        agg_timestamp=LONG, **_MARKET_FIELDS, **MEASURE_TYPES, updated_timestamp=LONG
    ),
    "agg_timestamp",
    key=WIDE_KEY,
)

PAGE_REJECTS = TableSpec(
    "page_rejects",
    make_schema(
        page_id=LONG,
        record_index=INT,
        exchange=TEXT,
        kind=TEXT,
        symbol=TEXT,
        reason=TEXT,
    ),
    key=("page_id",),
)
EXTRACTION_REJECTS = TableSpec(
    "extraction_rejects",
    make_schema(
        exchange=TEXT,
        symbol=TEXT,
        source_timestamp=LONG,
        event=TEXT,
        bad_column=TEXT,
        bad_text=TEXT,
    ),
    key=("exchange", "symbol", "source_timestamp", "event"),
)
REJECTED_DELIVERIES = TableSpec(
    "rejected_deliveries",
    make_schema(message_id=LONG, publish_timestamp=LONG, reason=TEXT, body=TEXT),
    key=("message_id",),
)
