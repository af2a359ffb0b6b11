"""Test reports against hand-computed results on synthetic data, covering ties, boundary values and nulls."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import accumulate

import pytest

from tests.helpers import HOUR, MINUTE, T0, assert_same_values, values, write_table
from tests.rows import make_candle, make_event, make_page
from wickline import schemas
from wickline.analytics import backtest, cross_market, per_symbol
from wickline.feeds import FEEDS
from wickline.plans import (
    aggregate,
    backfill,
    coverage,
    generate,
    provenance,
    quality,
    reconcile,
    universe,
)
from wickline.schemas import (
    AGGREGATES,
    EVENT_QUEUE,
    EVENTS,
    FETCH_PAGES,
    FETCH_TASKS,
    INSTRUMENTS,
)

CANDLES = schemas.RAW_BINANCE_KLINE
FUNDING = schemas.RAW_BINANCE_FUNDING
SNAPSHOTS = schemas.RAW_BINANCE_OPEN_INTEREST
TABLES = [
    *(feed.table for feed in FEEDS),
    AGGREGATES,
    EVENT_QUEUE,
    EVENTS,
    FETCH_PAGES,
    FETCH_TASKS,
    INSTRUMENTS,
]
EXAMPLES = {}


def register_example(report, input_tables, columns, *expected_rows):
    """Register a test case: given only ``input_tables``, the report's ``columns`` must equal ``expected_rows``."""
    EXAMPLES[report] = input_tables, columns.split(), list(expected_rows)


def at_hour(hour_offset):
    return T0 + hour_offset * HOUR


def march_date(day):
    return date(2024, 3, day)


def make_bar(hour_offset, market="a", exchange="bybit", written=1, **measures):
    return make_event(
        at_hour(hour_offset), written, market, exchange=exchange, **measures
    )


def make_raw_row(timestamp, symbol="AUSDT", written=1, **overrides):
    timestamps = {
        "funding_timestamp": timestamp,
        "oi_timestamp": timestamp,
        "updated_timestamp": written,
    }
    defaults = dict.fromkeys(
        ["rate", "mark_price", "open_interest", "long_account", "short_account"], ""
    )
    return {
        "symbol": symbol,
        "base": symbol[:-4],
        **timestamps,
        **defaults,
        **overrides,
    }


def make_instruments(fetched_at, *symbols):
    return [
        {"symbol": symbol, "exchange": "binance", "fetched_timestamp": fetched_at}
        for symbol in symbols
    ]


def make_candles(symbol, *hours):
    return [make_candle(symbol, 1, at_hour(hour)) for hour in hours]


def make_oscillating_bars(market, log_return, returns=24, volume=None):
    log_closes = accumulate(
        (log_return * (-1) ** hour for hour in range(returns)), initial=0
    )
    return [
        make_bar(hour, market, price_close=math.exp(log_close), volume_quot=volume)
        for hour, log_close in enumerate(log_closes)
    ]


register_example(
    quality.candle_rule_violations,
    {
        CANDLES: [
            make_candle("FLAT", 1, volume="0", taker_buy_base_asset_volume="0.0"),
            make_candle("ZERO", 1, low="0", volume="-1"),
            make_candle("UNTESTED", 1, low="0", high="inf"),
            make_candle("MENDED", 1, close="10"),
            make_candle("mended", 2),
            make_candle("TIED", 1, close="10", high="9"),
            make_candle("TIED", 1, close="10", high="11"),
        ]
    },
    "symbol violation",
    ("tied", "outside_range"),
    ("zero", "negative_volume"),
    ("zero", "price_not_positive"),
    ("zero", "taker_above_total"),
)
register_example(
    quality.unfinished_candles,
    {
        CANDLES: [
            make_candle("A", at_hour(1) - 1),
            make_candle("a", at_hour(1), at_hour(1)),
            make_candle("B", at_hour(1)),
            make_candle("C", T0 + 5),
        ]
    },
    "symbol observed_ms has_later_candle",
    ("a", HOUR - 1, True),
    ("c", 5, False),
)
register_example(
    quality.candle_revisions,
    {
        CANDLES: [
            make_candle("A", at_hour(1) - 1, close="99"),
            make_candle("A", at_hour(1), close="8", volume="0"),
            make_candle("a", at_hour(2), close="9"),
            make_candle("A", at_hour(2), close="10"),
            make_candle("B", at_hour(1)),
            make_candle("B", at_hour(2), close="1.0"),
            make_candle("B", at_hour(3), close="nan"),
        ]
    },
    "symbol candle_count revised_candles max_close_change max_volume_change",
    ("a", 1, 1, 0.25, None),
    ("b", 1, 0, 0.0, 0.0),
)
register_example(
    quality.aggregate_completeness,
    {
        AGGREGATES: [
            make_bar(0, oi_open=0.0, volume_base=1.0, liquidations_longs_count=0),
            make_bar(23, oi_open=math.nan, funding_rate=-1.0),
            make_bar(24, oi_open=1.0),
            make_bar(24, written=2),
        ]
    },
    "utc_date bar_count market_count with_volume with_oi with_liquidations with_funding complete_bars",
    (march_date(1), 2, 1, 0, 1, 1, 1, 0),
    (march_date(2), 1, 1, 0, 0, 0, 0, 0),
)
register_example(
    reconcile.late_event_report,
    {
        EVENTS: [
            make_event(T0, at_hour(3) - 1),
            make_event(T0, at_hour(3)),
            *[make_event(T0, at_hour(4), "lost")] * 2,
        ]
    },
    "row_count late_rows late_keys lost_keys max_lag_ms",
    (4, 3, 2, 1, 4 * HOUR),
)
register_example(
    reconcile.reconcile_raw_to_events,
    {
        CANDLES: [make_candle("AUSDT", 1, open="nan")],
        EVENTS: [
            make_bar(
                0,
                "a-usd",
                "binance",
                price_open=math.nan,
                price_close=1.0,
                price_high=1.0,
                oi_open=7.0,
            ),
            make_bar(0, "a-usd", "binance", price_high=2.0, trades_count=1),
        ],
    },
    "market missing_measures differing_measures",
    ("a-usd", 7, 1),
)
register_example(
    reconcile.reconcile_events_to_aggregates,
    {
        EVENTS: [
            make_bar(0, "same", oi_open=math.nan),
            make_bar(0, "stale", oi_open=1.0),
            make_bar(0, "new"),
        ],
        AGGREGATES: [
            make_bar(0, "same", oi_open=math.nan),
            make_bar(0, "stale", price_low=1.0),
            make_bar(0, "old"),
        ],
    },
    "market status differing_measures",
    ("new", "missing", None),
    ("stale", "stale", "price_low,oi_open"),
)
register_example(
    reconcile.queue_dead_letters,
    {
        EVENT_QUEUE: [
            {"message_id": len(body), "publish_timestamp": 0, "body": body}
            for body in [
                "",
                "",
                "{}",
                '{"oi":1}',
                "{},null]}<html>",
                '{"oi":null, "unknown":[]}',
            ]
        ]
    },
    "body reason deliveries",
    ("", "malformed", 2),
    ('{"oi":1}', "wrong_type", 1),
    ("{},null]}<html>", "malformed", 1),
)

TABLES_WITH_GAPS = {
    CANDLES: [*make_candles("A", 0, 0, 3), *make_candles("a", 4), *make_candles("B", 7)]
}
register_example(
    coverage.history_coverage,
    TABLES_WITH_GAPS,
    "symbol first_hour last_hour present_hours expected_hours coverage_percent",
    ("a", at_hour(0), at_hour(4), 3, 8, 37.5),
    ("b", at_hour(7), at_hour(7), 1, 1, 100.0),
)
register_example(
    coverage.missing_runs,
    TABLES_WITH_GAPS,
    "symbol gap_start gap_end gap_hours is_open",
    ("a", at_hour(1), at_hour(2), 2, False),
    ("a", at_hour(5), at_hour(7), 3, True),
)
register_example(
    coverage.missing_hours,
    TABLES_WITH_GAPS
    | {
        INSTRUMENTS: make_instruments(at_hour(6) + MINUTE, "A", "b")
        + make_instruments(at_hour(7), "B", "NEW", "DATED_24")
    },
    "symbol hour_timestamp",
    ("b", at_hour(6)),
    ("new", at_hour(7)),
)
register_example(
    coverage.gap_refetch_plan,
    {CANDLES: make_candles("A", 0, 2, 1003)},
    "start_timestamp end_timestamp gap_hours",
    (at_hour(1), at_hour(1000), 999),
    (at_hour(1001), at_hour(1002), 2),
)
register_example(
    coverage.feed_freshness,
    {
        FUNDING: [
            make_raw_row(at_hour(0), "A", written=at_hour(10)),
            make_raw_row(at_hour(0) - 1, "B"),
        ],
        SNAPSHOTS: [make_raw_row(at_hour(8), "A"), make_raw_row(at_hour(8) - 1, "B")],
        INSTRUMENTS: make_instruments(1, "B") + make_instruments(2, "a"),
    },
    "kind symbol lag_ms is_stale is_listed",
    ("funding", "a", 10 * HOUR, False, True),
    ("funding", "b", 10 * HOUR + 1, True, False),
    ("open_interest", "a", 2 * HOUR, False, True),
    ("open_interest", "b", 2 * HOUR + 1, True, False),
)
register_example(
    coverage.funding_schedule_gaps,
    {
        FUNDING: [
            *(make_raw_row(at_hour(hour), "A") for hour in (0, 0, 8, 16, 20, 24, 25)),
            make_raw_row(T0, "ONCE"),
        ]
    },
    "symbol settlement_count usual_gap_ms longer_gaps shorter_gaps longest_gap_ms last_gap_ms",
    ("a", 6, 4 * HOUR, 2, 1, 8 * HOUR, HOUR),
    ("once", 1, None, 0, 0, None, None),
)
register_example(
    cross_market.consolidated_hourly,
    {
        AGGREGATES: [
            make_bar(0, price_close=10.0, volume_quot=1.0, price_open=2.0, oi_open=3.0),
            make_bar(0, exchange="binance", price_close=20.0, volume_quot=3.0),
            make_bar(0, exchange="other", price_close=math.inf, volume_quot=4.0),
            make_bar(1, price_close=10.0, volume_quot=0.0),
        ]
    },
    "exchange_count price_close volume_quot oi_value",
    (1, None, None, None),
    (3, 17.5, 8.0, 6.0),
)
register_example(
    cross_market.exchange_price_spread,
    {
        AGGREGATES: [
            *(
                make_bar(hour, exchange="binance", price_close=100.0)
                for hour in range(6)
            ),
            *(
                make_bar(hour, price_close=close)
                for hour, close in enumerate([100.0, 101.0, 98.0, 109.0, 0.0])
            ),
        ]
    },
    "hour_count mean_bps median_bps max_bps bybit_higher_hours",
    (4, 300.0, 150.0, 900.0, 2),
)
register_example(
    cross_market.funding_carry_daily,
    {
        AGGREGATES: [
            *(make_bar(hour, funding_rate=0.1) for hour in (0, 24, 32, 48)),
            make_bar(24, exchange="binance", funding_rate=0.3),
            make_bar(48, exchange="binance", funding_rate=math.nan),
        ]
    },
    "utc_date binance_settlements bybit_rate rate_difference cumulative_difference",
    (march_date(1), 0, 0.1, None, None),
    (march_date(2), 1, 0.2, 0.1, 0.1),
    (march_date(3), 0, 0.1, None, 0.1),
)
register_example(
    cross_market.top_markets_daily,
    {
        AGGREGATES: [
            *(make_bar(0, market, volume_quot=1.0) for market in "abcdefghijkl"),
            *(
                make_bar(24, market, volume_quot=volume)
                for market, volume in {"l": 3.0, "new": 1.0, "a": 0.0}.items()
            ),
        ]
    },
    "utc_date volume_rank market previous_rank volume_share",
    *(
        (march_date(1), rank, market, None, 1 / 12)
        for rank, market in enumerate("abcdefghij", 1)
    ),
    (march_date(2), 1, "l", 12, 0.75),
    (march_date(2), 2, "new", None, 0.25),
)
register_example(
    cross_market.market_beta,
    {
        AGGREGATES: [
            *make_oscillating_bars("up", 0.04),
            *make_oscillating_bars("down", -0.01),
            *make_oscillating_bars("flat", 0),
            *(
                row | {"exchange": "binance"}
                for row in make_oscillating_bars("short", 0.01, returns=23)
            ),
        ]
    },
    "market return_count beta correlation",
    ("down", 24, -1.0, -1.0),
    ("flat", 24, 0.0, None),
    ("up", 24, 4.0, 1.0),
)
register_example(
    cross_market.leader_correlations,
    {
        AGGREGATES: [
            *(make_bar(0, market, volume_quot=99.0) for market in "wxyz"),
            *make_oscillating_bars("fifth", 0.01, volume=1.0),
            *make_oscillating_bars("sixth", -0.02, volume=1.0),
            *make_oscillating_bars("flat", 0),
            *make_oscillating_bars("short", 0.01, returns=23),
        ]
    },
    "market leader hour_count correlation",
    ("flat", "fifth", 24, None),
    ("sixth", "fifth", 24, -1.0),
)
register_example(
    backtest.funding_carry_backtest,
    {
        AGGREGATES: [
            make_bar(0, "low", price_close=100.0, funding_rate=0.01),
            make_bar(1, "low", price_close=0.0),
            make_bar(0, "high", price_close=100.0, funding_rate=0.03),
            make_bar(24, "high", funding_rate=0.5),
            *(
                make_bar(24, market, price_close=120.0, funding_rate=0.1)
                for market in ("low", "same", "alike")
            ),
            make_bar(48, "low", price_close=60.0, funding_rate=0.2),
        ]
    },
    "utc_date market_count price_pnl funding_pnl turnover cumulative_pnl",
    (march_date(2), 2, 0.1, 0.2, 1.0, 0.3),
    (march_date(3), 3, 0.0, 0.0, 1.0, 0.3),
)
register_example(
    per_symbol.combined_quote_volume,
    {
        CANDLES: [
            make_candle("AUSDC", 1, volume="2"),
            make_candle("AUSDT", 1),
            make_candle("APERP", 1),
            make_candle("APERP", 2, volume="-1"),
            make_candle("BUSDT", 1, quot_asset_volume="0"),
        ]
    },
    "market symbol_count main_symbol volume_base main_share",
    ("a-usd", 2, "ausdt", 3.0, 0.5),
    ("b-usd", 1, "busdt", 1.0, None),
)

POSITIONING_TABLES = {
    SNAPSHOTS: [
        make_raw_row(at_hour(0), long_account="0.5", short_account="0.5"),
        make_raw_row(at_hour(900), open_interest="5", long_account="0.6"),
        make_raw_row(at_hour(900) + 1, open_interest="inf", long_account="0.7"),
        make_raw_row(at_hour(0), "BUSDT", open_interest="1"),
    ],
    FUNDING: [
        make_raw_row(at_hour(1), rate="0.1"),
        make_raw_row(at_hour(900), rate="nan"),
        make_raw_row(at_hour(900) + 1, rate="0.3"),
    ],
}
register_example(
    per_symbol.latest_open_interest_with_ratio,
    POSITIONING_TABLES,
    "symbol oi_timestamp ratio_timestamp open_interest long_share",
    ("ausdt", at_hour(900), at_hour(0), 5.0, 0.5),
    ("busdt", at_hour(0), None, 1.0, None),
)
register_example(
    per_symbol.long_short_positioning,
    POSITIONING_TABLES,
    "hour_timestamp funding_timestamp long_share funding_rate",
    (at_hour(0), None, 0.5, None),
    (at_hour(900), at_hour(1), 0.7, 0.1),
)
register_example(
    aggregate.aggregates_point_in_time,
    {
        EVENTS: [
            make_bar(0, "revised", written=at_hour(2) - 1, oi_open=1.0),
            make_bar(0, "revised", written=at_hour(2), price_low=1.0),
            *(
                make_bar(0, "confirmed", written=written, oi_open=math.nan)
                for written in (at_hour(0), at_hour(9))
            ),
            make_bar(0, "unknown", written=at_hour(2), oi_open=1.0),
        ]
    },
    "market was_revised oi_open price_low",
    ("confirmed", False, math.nan, None),
    ("revised", True, 1.0, None),
)

FULL_PAGE = {"rows": [{"start_time": str(at_hour(hour))} for hour in range(402, 602)]}
TASK = {
    "exchange": "bybit",
    "kind": "kline",
    "symbol": "AUSDT",
    "start_timestamp": at_hour(0),
    "end_timestamp": at_hour(601),
}
register_example(
    backfill.resume_fetch_queue,
    {
        FETCH_TASKS: [
            TASK | {"task_id": 1},
            TASK | {"task_id": 2},
            TASK | {"task_id": 3, "end_timestamp": 0},
        ],
        FETCH_PAGES: [
            make_page(1, "kline", FULL_PAGE)
            | {"asked_start": at_hour(0), "asked_end": at_hour(601)},
            make_page(2, "kline", None)
            | {"asked_start": at_hour(201), "asked_end": at_hour(402) - 1},
        ],
    },
    "task_id start_timestamp end_timestamp failed_calls",
    (1, at_hour(0), at_hour(201) - 1, 0),
    (1, at_hour(201), at_hour(402) - 1, 1),
    (2, at_hour(0), at_hour(601), 0),
)
register_example(
    universe.listing_history,
    {
        INSTRUMENTS: make_instruments(1, "A", "A")
        + make_instruments(2, "A")
        + make_instruments(3, "a")
        + make_instruments(at_hour(0), "A")
    },
    "symbol listed_from last_seen removed_at listing_count",
    ("A", 1, 2, 3, 2),
    ("A", at_hour(0), at_hour(0), None, 1),
    ("a", 3, 3, at_hour(0), 1),
)
register_example(
    universe.symbol_market_map,
    {
        CANDLES: [
            make_candle(symbol, 1)
            for symbol in ("AUSDT", "ausdt", "AUSDC", "USDT", "USD")
        ],
        FUNDING: [make_raw_row(T0)],
        schemas.RAW_BYBIT_FUNDING: [make_raw_row(T0, "APERP")],
    },
    "exchange symbol market feed_count row_count symbols_in_market on_both_exchanges",
    ("binance", "ausdc", "a-usd", 1, 1, 2, True),
    ("binance", "ausdt", "a-usd", 2, 3, 2, True),
    ("binance", "usdt", "-usd", 1, 1, 1, False),
    ("bybit", "aperp", "a-usd", 1, 1, 1, True),
)
register_example(
    generate.generate_events_lookback,
    {
        FUNDING: [
            make_raw_row(timestamp, written=at_hour(2) + 5, rate="1", mark_price="1")
            for timestamp in (at_hour(0) - 1, at_hour(0) + 7, at_hour(2))
        ],
        SNAPSHOTS: [
            make_raw_row(timestamp, open_interest="1")
            for timestamp in (at_hour(1) + 7, at_hour(2) + 1)
        ],
    },
    "event event_timestamp",
    ("funding_rate", at_hour(0) + 7),
    ("funding_rate", at_hour(2)),
    ("oi", at_hour(1)),
)
register_example(
    provenance.wide_row_lineage,
    {
        SNAPSHOTS: [
            make_raw_row(at_hour(0), "AUSDT", open_interest="1"),
            make_raw_row(at_hour(0) + 1, "AUSDC", written=7, open_interest="1"),
            make_raw_row(at_hour(1), "AUSDT", open_interest="1"),
            make_raw_row(at_hour(1), "ausdt", written=2),
            *(
                make_raw_row(at_hour(999), symbol, open_interest="nan")
                for symbol in ("AUSDC", "AUSDT")
            ),
        ]
    },
    "event_timestamp valid_offers dropped_offers source_symbol source_timestamp source_written symbol_changed",
    (at_hour(0), 2, 0, "ausdc", at_hour(0) + 1, 7, False),
    (at_hour(1), 0, 1, None, None, None, False),
    (at_hour(999), 2, 0, "ausdt", at_hour(999), 1, True),
)

FETCH_CALLS = [(1, None, T0 - 999)] * 2 + [
    (1, {"rows": []}, T0 - 999),
    (1, {"rows": []}, at_hour(5)),
]
FETCH_CALLS += [(2, {"rows": []}, T0 - 1000)] + [
    (task_id, {"no": "rows"}, T0) for task_id in range(2, 8)
]
register_example(
    provenance.fetch_call_audit,
    {
        FETCH_PAGES: [
            make_page(page_id, "kline", body, task_id=task_id, fetched=fetched_at)
            | {"asked_start": 0, "asked_end": 1}
            for page_id, (task_id, body, fetched_at) in enumerate(FETCH_CALLS)
        ]
    },
    "hour_timestamp call_count failed_calls recovered_calls max_recovery_ms peak_rate over_limit_calls",
    (at_hour(-1), 3, 1, 1, 5 * HOUR + 999, 3, 0),
    (at_hour(0), 6, 6, 0, None, 8, 6),
    (at_hour(5), 1, 0, 0, None, 1, 0),
)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Map each selected report to a future. These small jobs mostly wait, so they run concurrently in one session."""
    reports = [
        item.callspec.params["report"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_report(report, data_dir):
        for spec in TABLES:
            write_table(data_dir, spec, EXAMPLES[report][0].get(spec, []))
        return report(spark, str(data_dir)).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        report: pool.submit(run_report, report, tmp_path_factory.mktemp("example"))
        for report in reports
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", EXAMPLES, ids=lambda report: report.__name__)
def test_report_matches_hand_computed_result(results, report):
    _, columns, expected = EXAMPLES[report]
    assert_same_values(values(results[report].result(), *columns), expected)
