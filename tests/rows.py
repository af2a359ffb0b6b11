"""Test helpers for building synthetic table rows."""

import json
from itertools import count

from tests.helpers import T0, arrow_table
from wickline.schemas import RAW_BINANCE_KLINE, TEXT, WRITE_TIME

_MESSAGE_IDS = count()


def add(warehouse, spec, *rows):
    warehouse.table(spec).append(
        warehouse.spark.createDataFrame(arrow_table(spec, rows)).coalesce(1)
    )


def make_page(page_id, kind, body, symbol="ABCUSDT", task_id=1, fetched=T0):
    metadata = {
        "page_id": page_id,
        "task_id": task_id,
        "exchange": "bybit",
        "kind": kind,
        "symbol": symbol,
    }
    return metadata | {"fetched_timestamp": fetched, "body": body and json.dumps(body)}


def make_funding_page(page_id, rate, **page_kwargs):
    records = [
        {"funding_rate_timestamp": str(T0 + 5), "funding_rate": rate},
        {"funding_rate_timestamp": "soon"},
    ]
    return make_page(page_id, "funding", {"rows": records}, **page_kwargs)


def make_candle(symbol, written, hour=T0, **overrides):
    defaults = {
        field.name: "1" if field.dataType == TEXT else 1
        for field in RAW_BINANCE_KLINE.schema
    }
    return (
        defaults
        | {
            "symbol": symbol,
            "base": symbol[:-4],
            "kline_timestamp": hour,
            WRITE_TIME: written,
        }
        | overrides
    )


def make_event(hour, written, market="abc-usd", **measures):
    dimensions = {
        "event": "price",
        "exchange": "bybit",
        "market": market,
        "base": "abc",
        "quot": "usd",
    }
    return (
        dimensions
        | {"event_timestamp": hour, "agg_timestamp": hour, WRITE_TIME: written}
        | measures
    )


def make_price_message(
    publish_time, close=1.0, hour=T0, exchange="bybit", market="abc-usd"
):
    body = {
        "event_timestamp": hour,
        "exchange": exchange,
        "market": market,
        "price": {"price_close": close},
    }
    return {
        "message_id": next(_MESSAGE_IDS),
        "publish_timestamp": publish_time,
        "body": json.dumps(body),
    }
