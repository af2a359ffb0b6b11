"""Generate small synthetic tables of edge-case rows from a random seed.

Values have low cardinality, so ties and duplicates are common. Rows are shuffled across several files so that related
rows are read by different tasks. The data is skewed, with one symbol accounting for about a third of the rows. Time
series span several weeks with gaps, and a substantial share of the JSON is deliberately malformed.
"""

from __future__ import annotations

import json
import math
from pathlib import Path
from random import Random

from tests.helpers import HOUR, MINUTE, T0, write_table
from wickline import schemas
from wickline.feeds import FEEDS, PAGE_LIMITS, ResponseSpec
from wickline.operators.pages import get_feed_replies
from wickline.schemas import EVENT_MEASURES, MEASURES, TEXT

FILES = 3
SYMBOLS = ["HOTUSDT"] * 5 + [
    "hotusdt",
    "HOTUSDC",
    "HOTPERP",
    "ÖLUSDT",
    "ölUSDT",
    "USDT",
    "AB",
    "币安😀USDT",
    " PADUSDT ",
]
MARKETS = ["hot-usd"] * 2 + ["HOT-usd", "öl-usd", "😀-usd", ""]
VALID_NUMBERS = [
    "1",
    "1.0",
    "2.5",
    "+2",
    ".5",
    "5.",
    "1.2E+03",
    "0x1p-2",
    "0",
    "-3",
    "10",
    "9",
    "0." + "3" * 400,
]
EDGE_CASE_NUMBERS = [
    "nan",
    "-Inf",
    "INFINITY",
    "",
    "n/a",
    "1e400",
    "1.5d",
    " 1",
    "1\n",
    "１２",
    "1,5",
    "-",
    "-nan",
]
DOUBLES = [0.0, -1.5, 1.0, 1.004, 1.25, 2.0, 1e-7, 12345.5]
LAGS = [
    0,
    5 * MINUTE,
    HOUR - 1,
    HOUR,
    2 * HOUR - 1,
    2 * HOUR,
    3 * HOUR - 1,
    3 * HOUR,
    50 * HOUR,
]


def write_adversarial_tables(data_dir: Path, seed: int) -> str:
    rng = Random(seed)
    tasks = _generate_tasks(rng)
    write_table(data_dir, schemas.FETCH_TASKS, tasks)
    write_table(data_dir, schemas.FETCH_PAGES, _generate_pages(rng, tasks), FILES)
    rows_by_table = {
        feed.table: _generate_raw_rows(rng, feed.table) for feed in FEEDS
    } | {
        schemas.INSTRUMENTS: _generate_instruments(rng),
        schemas.EVENT_QUEUE: _generate_deliveries(rng),
        schemas.EVENTS: _generate_events(rng),
        schemas.AGGREGATES: _generate_aggregates(rng),
    }
    for spec, rows in rows_by_table.items():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        write_table(data_dir, spec, rows, FILES)
    write_table(
        data_dir,
        schemas.MESSAGE_REPAIRS,
        _generate_repairs(rng, rows_by_table[schemas.EVENT_QUEUE]),
        FILES,
    )
    return str(data_dir)


def _random_numeric_string(rng: Random) -> str:
    return rng.choice(EDGE_CASE_NUMBERS if rng.random() < 0.12 else VALID_NUMBERS)


def _random_measure(rng: Random, name: str, finite: bool = False) -> float | int | None:
    non_finite_values = [] if finite else [math.nan, math.inf, -math.inf]
    return rng.choice(
        [
            None,
            None,
            *(
                [0, 1, 7, 2**40]
                if name.endswith("_count")
                else DOUBLES + non_finite_values
            ),
        ]
    )


def _corrupt_json(rng: Random, text: str) -> str:
    corrupted_variants = [
        text[:-1],
        text + " x",
        f"[{text}]",
        f"{text},{text}",
        text + text,
    ]
    return rng.choice(["", "<html>", "null", "17", *corrupted_variants])


def _generate_instruments(rng: Random) -> list[dict]:
    symbols = [
        *dict.fromkeys(SYMBOLS),
        "HOTUSDT_240426",
        "HOT-26APR24",
        "NEWUSDT",
        "hotperp",
        "LINEPERP\n",
    ]
    return [
        {
            "symbol": symbol,
            "exchange": exchange,
            "status": rng.choice(["trading", None]),
            "fetched_timestamp": ts,
        }
        for exchange_index, exchange in enumerate(["binance", "bybit", "other"])
        for ts in range(
            T0 - 900 * HOUR + exchange_index * 7 * MINUTE, T0 + 10 * HOUR, 6 * HOUR
        )
        for symbol in symbols
        if rng.random() < (0.995 if symbol == "HOTUSDT" else 0.85)
    ]


def _generate_tasks(rng: Random) -> list[dict]:
    durations = [
        -1,
        0,
        HOUR,
        200 * HOUR - 1,
        200 * HOUR,
        400 * HOUR,
        400 * HOUR + 1,
        800 * HOUR + 2,
        9001 * HOUR + 5,
    ]
    tasks = []
    for task_id in range(70):
        end_ts = T0 + rng.choice([0, 17])
        tasks.append(
            {
                "task_id": task_id,
                "run_timestamp": T0 + rng.randrange(2) * HOUR,
                "exchange": rng.choice(["binance", "bybit"] * 8 + ["Bybit"]),
                "kind": rng.choice(["kline", "funding", "open_interest"]),
                "symbol": rng.choice(SYMBOLS),
                "start_timestamp": end_ts - rng.choice(durations),
                "end_timestamp": end_ts,
            }
        )
    return tasks


def _generate_response_body(
    rng: Random, spec: ResponseSpec, latest_ts: int, num_records: int
) -> str | None:
    records = []
    for age_hours in range(num_records):
        ts = (
            latest_ts - age_hours * HOUR
            if num_records > 3 or rng.random() < 0.9
            else -5
        )
        record = {name: _random_numeric_string(rng) for name in spec.text.values()}
        record |= {name: rng.randrange(3) for name in spec.integers.values()}
        edge_case_strings = [f"+{ts}", f" {ts}", "", "1e3", "9" * 19, f"{ts}\n"]
        edge_case_timestamps = (
            [None, *edge_case_strings] if spec.time_type == TEXT else [None]
        )
        valid_ts = str(ts) if spec.time_type == TEXT else ts
        record[spec.time_field] = (
            rng.choice(edge_case_timestamps) if rng.random() < 0.15 else valid_ts
        )
        records.append(
            {name: value for name, value in record.items() if rng.random() < 0.97}
            | {"note": [1, {}]}
        )
    if records and rng.random() < 0.08:
        records[-1][rng.choice([spec.time_field, *spec.text.values()])] = rng.choice(
            [1.5, True, [], {}]
        )
    body = rng.choice([records] * 25 + [None, {}, [*records, 3], [*records, None]])
    for name in reversed(spec.list_path):
        body = {name: body}
    text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
    return rng.choice([text] * 12 + [None, _corrupt_json(rng, text)])


def _generate_pages(rng: Random, tasks: list[dict]) -> list[dict]:
    response_specs = {
        (spec.exchange, spec.kind): spec for spec in get_feed_replies(FEEDS)
    }
    pages = []
    for task in [*tasks, {**tasks[0], "task_id": -1}]:
        if task["exchange"] not in PAGE_LIMITS:
            continue
        limit = PAGE_LIMITS[task["exchange"]]
        end_ts = task["end_timestamp"]
        is_snapshot = task["kind"] == "open_interest"
        for _ in range(rng.randrange(9 if is_snapshot else 4)):
            kind = rng.choice([task["kind"], "ratio"]) if is_snapshot else task["kind"]
            is_full = end_ts - task[
                "start_timestamp"
            ] > limit * HOUR and rng.random() < (0.1 if is_snapshot else 0.6)
            body = _generate_response_body(
                rng,
                response_specs[task["exchange"], kind],
                end_ts,
                limit if is_full else rng.randrange(4),
            )
            fetched_ts = T0 + rng.choice(
                [-10_000, -1, 0, 0, 1, 10_000, 10_001, 5 * MINUTE]
            )
            request = {
                "asked_start": task["start_timestamp"],
                "asked_end": end_ts,
                "fetched_timestamp": fetched_ts,
            }
            pages.append(
                {**task, **request, "page_id": len(pages), "kind": kind, "body": body}
            )
            if is_full and rng.random() < 0.7:
                end_ts = (end_ts // HOUR - limit + 1) * HOUR - 1
    rng.shuffle(pages)
    return pages


def _generate_raw_rows(rng: Random, spec: schemas.TableSpec) -> list[dict]:
    hour_offsets = [
        *range(-8, 4),
        *range(-8, 4),
        -150,
        -151,
        -349,
        -350,
        -352,
        -700,
        -1400,
        -2600,
    ]
    rows = []
    for _ in range(300):
        symbol = rng.choice(SYMBOLS)
        ts = T0 + rng.choice(hour_offsets) * HOUR
        if spec is schemas.RAW_BINANCE_OPEN_INTEREST or rng.random() < 0.05:
            ts += rng.choice([0, 1, 30 * MINUTE])
        row = {
            field.name: (
                _random_numeric_string(rng)
                if field.dataType == TEXT
                else rng.randrange(3)
            )
            for field in spec.schema
        }
        updated_ts = min(ts + rng.choice(LAGS), T0 + 3 * HOUR + 7)
        symbol_fields = {
            "symbol": symbol,
            "base": rng.choice([symbol[:-4]] * 30 + ["Other"]),
            "quot": symbol[-4:],
        }
        rows.append(
            row | symbol_fields | {spec.time: ts, "updated_timestamp": updated_ts}
        )
    return rows


def _generate_event_header(rng: Random) -> dict:
    return {
        "event_timestamp": rng.choice(
            [0, -HOUR, *range(T0, T0 + 8 * HOUR, HOUR), T0 + 48 * HOUR, T0 + 49 * HOUR]
        ),
        "exchange": rng.choice(["binance", "bybit"] * 5 + [""]),
        "market": rng.choice(MARKETS),
        "base": rng.choice(["hot", "öl", "", "1000"]),
        "quot": rng.choice(["usd", 'u"s\\d']),
    }


def _generate_events(rng: Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        event_type = rng.choice(list(EVENT_MEASURES))
        header = _generate_event_header(rng)
        measure_names = MEASURES if rng.random() < 0.02 else EVENT_MEASURES[event_type]
        updated_ts = header["event_timestamp"] + rng.choice(LAGS)
        measures = {name: _random_measure(rng, name) for name in measure_names}
        rows.append(
            {"event": event_type, **header, **measures, "updated_timestamp": updated_ts}
        )
    return rows


def _generate_deliveries(rng: Random) -> list[dict]:
    rows = []
    for message_id in range(900):
        message = _generate_event_header(rng)
        publish_ts = min(
            max(message["event_timestamp"], T0) + rng.choice([*LAGS, 90 * MINUTE]),
            T0 + 51 * HOUR,
        )
        for event_type in rng.choices(
            ["price", "price", *EVENT_MEASURES], k=rng.choice([0, 1, 1, 1, 2])
        ):
            measure_names = EVENT_MEASURES[event_type]
            payload = {
                name.removeprefix("trades_"): _random_measure(rng, name, finite=True)
                for name in measure_names
            }
            if rng.random() < 0.04:
                payload[rng.choice(list(payload))] = rng.choice(
                    ["n/a", "NaN", "1", "", 1.5, True, [1]]
                )
            message[event_type] = rng.choice([payload] * 8 + [{}, None])
        if rng.random() < 0.08:
            edge_case_value = rng.choice(["x", 2.5, False, [], None])
            message[rng.choice([*message, "processed_timestamp", "extra"])] = (
                edge_case_value
            )
        if rng.random() < 0.05:
            del message[rng.choice(list(message))]
        text = json.dumps(
            message, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
        )
        body = _corrupt_json(rng, text) if rng.random() < 0.06 else text
        rows.append(
            {"message_id": message_id, "publish_timestamp": publish_ts, "body": body}
        )
    return rows


def _generate_repairs(rng: Random, deliveries: list[dict]) -> list[dict]:
    return [
        {
            "repair_id": repair_id,
            "message_id": rng.randrange(-10, 900),
            "submitted_timestamp": T0 + rng.randrange(2),
            "body": rng.choice(
                [body := rng.choice(deliveries)["body"], _corrupt_json(rng, body)]
            ),
        }
        for repair_id in rng.sample(range(10**6), 2500)
    ]


def _generate_aggregates(rng: Random) -> list[dict]:
    rows = []
    common_returns = [rng.gauss(0, 0.01) for _ in range(420)]
    markets = [
        *dict.fromkeys(MARKETS),
        "flat-usd",
        *(f"m{index}-usd" for index in range(8)),
    ]
    for exchange in ("binance", "bybit", "other"):
        for market in markets[:2] if exchange == "other" else markets:
            price = 100.0
            for age_hours in reversed(range(rng.choice([420, 220, 60, 60, 20]))):
                log_return = (
                    0
                    if market == "flat-usd"
                    else common_returns[age_hours] + rng.gauss(0, 0.01)
                )
                open_price = price
                price = price * math.exp(log_return)
                if rng.random() < 0.05 or (market == "öl-usd" and 30 < age_hours < 380):
                    continue
                ts = (
                    T0
                    + (5 - age_hours) * HOUR
                    + (
                        30 * MINUTE
                        if 10 <= age_hours <= 13 and market == "hot-usd"
                        else 0
                    )
                )
                for _ in range(rng.choice([1, 1, 2, 6 if market == "hot-usd" else 1])):
                    row = {name: _random_measure(rng, name) for name in MEASURES}
                    if market == "flat-usd" or rng.random() < 0.92:
                        row |= {"price_open": open_price, "price_close": price}
                    if market == "hot-usd":
                        row["liquidations_longs_count"] = 3
                    key = {"agg_timestamp": ts, "exchange": exchange, "market": market}
                    updated_ts = ts + rng.choice(LAGS[:2])
                    rows.append(
                        key
                        | row
                        | {
                            "base": rng.choice("aab"),
                            "quot": "usd",
                            "updated_timestamp": updated_ts,
                        }
                    )
    return rows
