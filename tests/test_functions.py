"""Tests for column expressions on hand-picked and fuzzed strings. All malformed input is synthetic."""

import json
import math
import re
from datetime import date, datetime, timedelta, timezone
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import ArrayType

from tests.helpers import HOUR, T0
from wickline.functions.clock import (
    TimeRange,
    floor_hour,
    to_millis,
    utc_date,
    utc_month,
)
from wickline.functions.numbers import parse_finite, parse_integer, parse_number
from wickline.functions.strict_json import (
    is_object,
    unwrap_envelope,
    parse_envelope,
    parse_object,
)
from wickline.functions.symbols import market_name, symbol_base, symbol_quote
from wickline.schemas import DOUBLE, LONG, TEXT, make_schema


def evaluate_expression(spark, inputs, expression):
    """Evaluate the expression with the inputs as column ``x`` and return ``{input: result}``."""
    rows = (
        spark.createDataFrame(pa.table({"x": list(inputs)}))
        .select("x", expression)
        .collect()
    )
    return dict(rows)


def reference_parse_number(text):
    if re.fullmatch(r"nan|[+-]?inf(inity)?", text, re.IGNORECASE | re.ASCII):
        return float(text)
    try:
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return float(text) if math.isfinite(float(text)) else None
        if re.fullmatch(
            r"[+-]?0x([0-9a-f]+\.?[0-9a-f]*|\.[0-9a-f]+)p[+-]?[0-9]+",
            text,
            re.IGNORECASE,
        ):
            return float.fromhex(text)
    except OverflowError:
        pass
    return None


def test_parses_valid_numbers(spark):
    expected = {
        "-1.5": -1.5,
        "+2": 2.0,
        ".5": 0.5,
        "5.": 5.0,
        "1.2E+03": 1200.0,
        "0x1p-2": 0.25,
        "1e-400": 0.0,
    }
    expected |= {"inf": math.inf, "-INFINITY": -math.inf, "0." + "3" * 400: 1 / 3}
    assert evaluate_expression(spark, expected, parse_number("x")) == expected
    assert math.isnan(evaluate_expression(spark, ["NaN"], parse_number("x"))["NaN"])


def test_invalid_numbers_parse_to_null(spark):
    texts = [
        "",
        "n/a",
        "null",
        "-",
        ".",
        "1e400",
        "1.5d",
        "1.5f",
        "1,5",
        " 1",
        "1 ",
        "1\n",
        "１２",
    ]
    texts += ["0x10", "-nan", "1_0"]
    assert set(evaluate_expression(spark, texts, parse_number("x")).values()) == {None}
    assert set(
        evaluate_expression(
            spark, ["nan", "inf", "Infinity"], parse_finite("x")
        ).values()
    ) == {None}


def test_parse_number_matches_reference_on_fuzzed_input(spark):
    rng = Random(0)
    tokens = [
        *"0119..eE+-xpPfdDa_, \n\t\x00٣",
        "0x",
        "0X1",
        "308",
        "1024",
        "nan",
        "NaN",
        "inf",
        "Infinity",
        "İnf",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(40_000)}
    for _ in range(40_000):
        valid = rng.choice(
            [
                "-12.5",
                ".5e-7",
                "+3.E308",
                "0x1.8p3",
                "-0X.aP+1023",
                "Infinity",
                "-inf",
                "nan",
            ]
        )
        position = rng.randrange(len(valid) + 1)
        inserted = "".join(rng.choices(tokens, k=rng.randrange(3)))
        texts.add(valid[:position] + inserted + valid[position + rng.randrange(2) :])
    parsed = evaluate_expression(spark, texts, parse_number("x"))
    assert sum(value is not None for value in parsed.values()) > 500
    assert [
        text
        for text in texts
        if repr(parsed[text]) != repr(reference_parse_number(text))
    ] == []


def test_parse_integer_accepts_only_valid_int64(spark):
    expected = {"17": 17, "+17": 17, "-007": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        ["", "+", " 17", "17\n", "1.0", "1e3", "１７", str(2**63)]
    )
    assert evaluate_expression(spark, expected, expr(parse_integer("x"))) == expected


def test_symbols_split_by_character_position(spark):
    parts = struct(symbol_base("x"), symbol_quote("x"), market_name(symbol_base("x")))
    assert evaluate_expression(
        spark, ["ABCUSDT", "Ö😀PERP", "USDT", "ABCBTC", "DON"], parts
    ) == {
        "ABCUSDT": ("ABC", "USDT", "abc-usd"),
        "Ö😀PERP": ("Ö😀", "PERP", "ö😀-usd"),
        "USDT": ("", "USDT", "-usd"),
        "ABCBTC": ("AB", "CBTC", "ab-usd"),
        "DON": (None, None, None),
    }


def test_hours_and_dates_use_utc_including_before_epoch(spark):
    assert evaluate_expression(
        spark, [T0 - 1, T0, -1], struct(floor_hour("x"), utc_date("x"))
    ) == {
        T0 - 1: (T0 - HOUR, date(2024, 2, 29)),
        T0: (T0, date(2024, 3, 1)),
        -1: (-HOUR, date(1969, 12, 31)),
    }


def test_utc_month_clamps_out_of_range_timestamps(spark):
    expected = {T0 - 1: 202402, T0: 202403, 2**63 - 1: 210001, -(2**63): 197001}
    assert evaluate_expression(spark, expected, utc_month("x")) == expected


def test_timestamp_conversion_and_time_ranges():
    assert (
        to_millis("2024-03-01")
        == to_millis(datetime(2024, 3, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == T0
    )
    assert TimeRange.lookback("2024-03-01T06:10") == TimeRange(
        T0 + 4 * HOUR, T0 + 6 * HOUR
    )
    assert TimeRange.lookback(T0).override(0, None) == TimeRange(0, T0)
    assert TimeRange(T0 + 5, T0 + 24 * HOUR).whole_days() == TimeRange(
        T0, T0 + 48 * HOUR - 1
    )


SCHEMA = make_schema(
    text=TEXT,
    count=LONG,
    inner=make_schema(number=DOUBLE),
    items=ArrayType(make_schema(text=TEXT)),
)

VALID_OBJECTS = [
    {},
    {"text": None, "inner": None},
    {"text": "1", "other": [1]},
    {"inner": {"number": 1}},
    {"items": [{}]},
]
VALID_OBJECTS += [
    {"text": text} for text in ("name", "true", "[1]", "-1e5", '"', " ", "")
]
WRONG_TYPE_OBJECTS = [
    *({"text": value} for value in (1, -1.5e-30, 10**40, {}, ["name"], True, False)),
    {"count": 1.0},
    {"count": "1"},
    {"count": 2**63},
    {"inner": []},
    {"inner": ""},
    {"inner": {"number": "NaN"}},
    {"items": {}},
    {"items": [None]},
    {"items": [{"text": "a"}, {"text": 1.5}]},
]
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "3",
    '"{}"',
    "[]",
    "[{}]",
    "{",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]}",
    "{},null",
]
MALFORMED_JSON += [
    "{},null]}<html>",
    '{},null],"x":[1',
    '{}],"items":[{}',
    '{},{"x":[1',
]
MALFORMED_JSON += [
    "{'text':'a'}",
    '{"count":1,}',
    '{"count":01}',
    '{"other":NaN}',
    '{"text":"a\nb"}',
]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([*map(json.dumps, VALID_OBJECTS), ' {\n"count" : 1 }\n'], (True, True)),
        (
            [
                *map(json.dumps, WRONG_TYPE_OBJECTS),
                '{"\\u0074ext":1}',
                '{"text":1e999}',
                '{"text":-1e999}',
            ],
            (True, False),
        ),
        (MALFORMED_JSON, (False, False)),
    ],
    ids=["fitting", "wrong_type", "malformed"],
)
def test_json_parsing_never_returns_partial_results(spark, texts, expected):
    validity_flags = struct(
        expr(is_object("x")), expr(parse_object("x", SCHEMA)).isNotNull()
    )
    assert evaluate_expression(spark, texts, validity_flags) == dict.fromkeys(
        texts, expected
    )
    fast_path_valid = expr(
        unwrap_envelope(parse_envelope("x", SCHEMA), "x", SCHEMA)
    ).isNotNull()
    assert evaluate_expression(spark, texts, fast_path_valid) == dict.fromkeys(
        texts, expected[1]
    )


def test_is_object_matches_stdlib_json_on_fuzzed_input(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    rng, texts = Random(2), set()
    tokens = [
        *'{}[]",: \n\\1',
        "null",
        ",null]}",
        "],",
        '"x":[',
        '"items":[',
        "{}",
        "true",
        "NaN",
        "/**/",
        "-",
        "\0",
    ]
    for _ in range(6000):
        valid = json.dumps(rng.choice(VALID_OBJECTS + WRONG_TYPE_OBJECTS))
        position = rng.choice([0, len(valid), rng.randrange(len(valid))])
        texts.add(
            valid[:position]
            + "".join(rng.choices(tokens, k=rng.randrange(5)))
            + valid[position:]
        )
    actual = evaluate_expression(spark, texts, expr(is_object("x")))
    assert [text for text in texts if actual[text] != is_json_object(text)] == []
