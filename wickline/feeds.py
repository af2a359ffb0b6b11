"""Declarative definitions of the six feeds: response formats, raw tables and event mappings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DataType

from wickline import schemas
from wickline.schemas import LONG, TEXT, TableSpec

# The number of records on a full history page, by exchange.
PAGE_LIMITS = {"binance": 1000, "bybit": 200}
EXCHANGES = tuple(PAGE_LIMITS)


@dataclass(frozen=True, eq=False)
class ResponseSpec:
    """Record layout of one kind of landed JSON response.

    ``text`` and ``integers`` map raw columns to their source fields in the record.
    ``unstored`` lists string fields that are validated but not stored.
    """

    exchange: str
    kind: str
    time_field: str
    time_type: DataType
    text: Mapping[str, str]
    integers: Mapping[str, str] = field(default_factory=dict)
    unstored: tuple[str, ...] = ()
    list_path: tuple[str, ...] = ("rows",)


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for one kind of data from one exchange.

    ``events`` maps each event kind to its measures, and each measure to the raw column that it is parsed from.
    ``skipped_symbols`` is a regex matching the listed symbols that the feed does not fetch.
    ``ratio_reply`` describes the response to an open-interest feed's second request, for long/short account shares.
    """

    table: TableSpec
    reply: ResponseSpec
    events: Mapping[str, Mapping[str, str]]
    skipped_symbols: str
    ratio_reply: ResponseSpec | None = None
    stores_exact_time: bool = False
    lookback_hours: int = 1

    @property
    def exchange(self) -> str:
        return self.reply.exchange

    @property
    def kind(self) -> str:
        return self.reply.kind

    @property
    def name(self) -> str:
        return f"{self.exchange}_{self.kind}"


_PRICE_MEASURES = {
    "price_open": "open",
    "price_close": "close",
    "price_high": "high",
    "price_low": "low",
}
_CANDLE_FIELDS = {name: name for name in ("open", "high", "low", "close", "volume")}

BINANCE_KLINE = Feed(
    schemas.RAW_BINANCE_KLINE,
    ResponseSpec(
        "binance",
        "kline",
        "open_time",
        LONG,
        text={
            **_CANDLE_FIELDS,
            "quot_asset_volume": "quote_asset_volume",
            "taker_buy_base_asset_volume": "taker_buy_base",
            "taker_buy_quot_asset_volume": "taker_buy_quote",
        },
        integers={
            "open_time": "open_time",
            "close_time": "close_time",
            "trade_num": "trade_num",
        },
    ),
    events={
        "price": _PRICE_MEASURES,
        "volume": {
            "volume_base": "volume",
            "volume_quot": "quot_asset_volume",
            "volume_base_buy_taker": "taker_buy_base_asset_volume",
            "volume_quot_buy_taker": "taker_buy_quot_asset_volume",
        },
        "trades": {"trades_count": "trade_num"},
    },
    skipped_symbols="_",
    lookback_hours=2,
)
BINANCE_FUNDING = Feed(
    schemas.RAW_BINANCE_FUNDING,
    ResponseSpec(
        "binance",
        "funding",
        "funding_time",
        LONG,
        text={"rate": "funding_rate", "mark_price": "mark_price"},
    ),
    events={"funding_rate": {"funding_rate": "rate", "funding_price": "mark_price"}},
    skipped_symbols="_",
)
BINANCE_OPEN_INTEREST = Feed(
    schemas.RAW_BINANCE_OPEN_INTEREST,
    ResponseSpec(
        "binance",
        "open_interest",
        "time",
        LONG,
        text={"open_interest": "open_interest"},
    ),
    events={"oi": {"oi_open": "open_interest"}},
    skipped_symbols="_",
    ratio_reply=ResponseSpec(
        "binance",
        "ratio",
        "timestamp",
        LONG,
        text={
            "long_short_ratio": "long_short_ratio",
            "long_account": "long_account",
            "short_account": "short_account",
        },
    ),
    stores_exact_time=True,
)
BYBIT_KLINE = Feed(
    schemas.RAW_BYBIT_KLINE,
    ResponseSpec(
        "bybit",
        "kline",
        "start_time",
        TEXT,
        text={"start_time": "start_time", **_CANDLE_FIELDS, "turnover": "turnover"},
    ),
    events={
        "price": _PRICE_MEASURES,
        "volume": {"volume_base": "volume", "volume_quot": "turnover"},
    },
    skipped_symbols="[_-]",
)
BYBIT_FUNDING = Feed(
    schemas.RAW_BYBIT_FUNDING,
    ResponseSpec(
        "bybit",
        "funding",
        "funding_rate_timestamp",
        TEXT,
        text={"rate": "funding_rate"},
    ),
    events={"funding_rate": {"funding_rate": "rate"}},
    skipped_symbols="[_-]",
)
BYBIT_OPEN_INTEREST = Feed(
    schemas.RAW_BYBIT_OPEN_INTEREST,
    ResponseSpec(
        "bybit",
        "open_interest",
        "timestamp",
        TEXT,
        text={"open_interest": "open_interest"},
    ),
    events={"oi": {"oi_open": "open_interest"}},
    skipped_symbols=r"[_-]|PERP\z",
    ratio_reply=ResponseSpec(
        "bybit",
        "ratio",
        "timestamp",
        TEXT,
        text={"buy_ratio": "buyRatio", "sell_ratio": "sellRatio"},
        unstored=("symbol",),
        list_path=("result", "list"),
    ),
)

KLINE_FEEDS = (BINANCE_KLINE, BYBIT_KLINE)
FUNDING_FEEDS = (BINANCE_FUNDING, BYBIT_FUNDING)
OPEN_INTEREST_FEEDS = (BINANCE_OPEN_INTEREST, BYBIT_OPEN_INTEREST)
HISTORY_FEEDS = KLINE_FEEDS + FUNDING_FEEDS
FEEDS = HISTORY_FEEDS + OPEN_INTEREST_FEEDS

# The raw columns that hold the shares of long and of short accounts, by exchange.
ACCOUNT_SHARE_COLUMNS = {
    "binance": ("long_account", "short_account"),
    "bybit": ("buy_ratio", "sell_ratio"),
}
