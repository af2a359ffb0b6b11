"""Run the market-data jobs on a warehouse folder. Times are epoch milliseconds or ISO 8601, by default in UTC."""

from __future__ import annotations

import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from wickline import schemas
from wickline.feeds import FEEDS, Feed
from wickline.functions.clock import ALL_TIME, TimeRange, millis_or_now, to_millis
from wickline.plans import (
    aggregate,
    chain,
    generate,
    ingest,
    maintenance,
    repairs,
    universe,
)
from wickline.reports import REPORTS
from wickline.schemas import AGGREGATES, EVENT_QUEUE, EVENTS, FETCH_PAGES, TableSpec
from wickline.session import build_session
from wickline.sources.queue import MAX_IN_FLIGHT, subscribe
from wickline.sources.snapshots import write_snapshot
from wickline.sources.tables import Warehouse
from wickline.streaming import alerts, collector, hourly, landing
from wickline.streaming.runner import WRITE_INTERVAL

_FEEDS = {feed.name: feed for feed in FEEDS}

_STREAMING_JOBS = {
    "collector": (collector.start_collector, EVENT_QUEUE),
    "delivery-stats": (collector.start_delivery_stats, EVENT_QUEUE),
    "live-aggregates": (hourly.start_live_aggregates, EVENT_QUEUE),
    "closed-hours": (hourly.start_closed_hours, EVENT_QUEUE),
    "silence-alerts": (alerts.start_silence_alerts, EVENT_QUEUE),
    "divergence-alerts": (alerts.start_divergence_alerts, EVENT_QUEUE),
    "page-loader": (landing.start_page_loader, FETCH_PAGES),
    "ratio-pairing": (landing.start_ratio_pairing, FETCH_PAGES),
    "candle-events": (landing.start_candle_events, schemas.RAW_BINANCE_KLINE),
}

_COMPACTABLE_TABLES = {
    spec.name: spec
    for spec in (
        *(feed.table for feed in FEEDS),
        EVENTS,
        AGGREGATES,
        schemas.PAGE_REJECTS,
        schemas.EXTRACTION_REJECTS,
        schemas.REJECTED_DELIVERIES,
        collector.DELIVERY_STATS,
        hourly.CLOSED_HOURS,
        alerts.SILENCE_ALERTS,
        alerts.DIVERGENCE_ALERTS,
        landing.OPEN_INTEREST_REPLIES,
        landing.OPEN_INTEREST_PAIRS,
        landing.CANDLE_EVENTS,
    )
}

_OPTIONS = {
    "--feeds": {
        "nargs": "+",
        "choices": list(_FEEDS),
        "default": list(_FEEDS),
        "help": "default: all six",
    },
    "--symbols": {
        "nargs": "+",
        "help": "only these symbols, spelled as the exchange does",
    },
    "--run-time": {
        "type": to_millis,
        "help": "stamps and identifies the run; default: now",
    },
    "--start": {"type": to_millis, "help": "first time of the range, included"},
    "--end": {"type": to_millis, "help": "last time of the range, included"},
    "--sink": {
        "choices": ["table", "queue"],
        "default": "table",
        "help": "where the events go",
    },
    "--upsert": {
        "action": "store_true",
        "help": "replace stored rows instead of appending new versions",
    },
    "--resident": {"action": "store_true", "help": "keep running instead of draining"},
    "--write-interval": {
        "default": WRITE_INTERVAL,
        "help": f"time between writes; default: {WRITE_INTERVAL}",
    },
    "--disorder-ms": {
        "type": int,
        "default": hourly.MAX_OUT_OF_ORDER_MS,
        "help": "how long closed-hours waits for stragglers",
    },
    "--max-in-flight": {
        "type": int,
        "default": MAX_IN_FLIGHT,
        "help": "queue messages per micro-batch",
    },
    "--max-files": {
        "type": int,
        "default": 1000,
        "help": "files per micro-batch, for sources other than the queue",
    },
    "--output": {
        "help": "write the result to OUTPUT/current instead of printing its first rows"
    },
    "job": {"choices": list(_STREAMING_JOBS)},
    "report": {
        "choices": list(REPORTS),
        "metavar": "report",
        "help": ", ".join(REPORTS),
    },
    "name": {
        "choices": list(_COMPACTABLE_TABLES),
        "metavar": "name",
        "help": ", ".join(_COMPACTABLE_TABLES),
    },
    "folder": {"help": "where the export goes"},
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    start_time = time.monotonic()
    args.run(
        Warehouse(
            build_session(f"wickline {args.command}"), args.warehouse, dict(args.table)
        ),
        args,
    )
    print(f"{args.command} finished in {time.monotonic() - start_time:.1f} s")


def _plan(warehouse: Warehouse, args: Namespace) -> None:
    """Write one fetch task per feed and listed symbol, by default over each feed's lookback window."""
    universe.plan_fetch(
        warehouse.table(schemas.INSTRUMENTS),
        warehouse.table(schemas.FETCH_TASKS),
        feeds=_select_feeds(args),
        run_time=args.run_time,
        start=args.start,
        end=args.end,
        symbols=args.symbols,
    )


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Append newly landed pages to the raw tables, skipping pages that are already loaded."""
    targets = {feed: warehouse.table(feed.table) for feed in _select_feeds(args)}
    ingest.load_pages(
        warehouse.table(FETCH_PAGES),
        targets,
        warehouse.table(schemas.PAGE_REJECTS),
        args.symbols,
    )


def _merge(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the newly landed pages into raw tables that keep one row per symbol and timestamp."""
    for feed in _select_feeds(args):
        ingest.merge_new_pages(
            feed, warehouse.table(FETCH_PAGES), warehouse.table(feed.table)
        )


def _generate(warehouse: Warehouse, args: Namespace) -> None:
    """Generate events from raw rows, by default over the two-hour lookback window."""
    run_time = millis_or_now(args.run_time)
    generate.generate_events(
        warehouse,
        warehouse.table(EVENT_QUEUE if args.sink == "queue" else EVENTS),
        warehouse.table(schemas.EXTRACTION_REJECTS),
        feeds=_select_feeds(args),
        span=TimeRange.lookback(run_time).override(args.start, args.end),
        write_time=run_time,
    )


def _aggregate(warehouse: Warehouse, args: Namespace) -> None:
    """Aggregate events into wide hourly rows, by default over the two-hour lookback window."""
    events = warehouse.table(EVENTS)
    target = warehouse.table(AGGREGATES)
    run_time = millis_or_now(args.run_time)
    if args.upsert:
        aggregate.upsert_lookback(events, target, run_time, args.start, args.end)
    else:
        span = TimeRange.lookback(run_time).override(args.start, args.end)
        aggregate.aggregate_events(events, target, span, run_time)


def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute the wide rows affected by new events since the wide table was last written."""
    aggregate.catch_up(warehouse.table(EVENTS), warehouse.table(AGGREGATES))


def _rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the events and wide rows from the full raw history."""
    chain.rebuild_from_raw(warehouse, warehouse, args.run_time)


def _run_hourly(warehouse: Warehouse, args: Namespace) -> None:
    """Run every stage from landed pages to wide rows over the two-hour lookback window."""
    chain.run_hourly_cycle(
        warehouse.table(FETCH_PAGES),
        warehouse,
        millis_or_now(args.run_time),
        args.max_in_flight,
    )


def _run_full_history(warehouse: Warehouse, args: Namespace) -> None:
    """Run every stage from landed pages to wide rows over the full history."""
    run_time = millis_or_now(args.run_time)
    print(f"After a stop, resume with --run-time {run_time}", flush=True)
    chain.run_all_stages(
        warehouse.table(FETCH_PAGES), warehouse, run_time, args.max_in_flight
    )


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job until its source is drained, or continuously with --resident."""
    start_query, source = _STREAMING_JOBS[args.job]
    table = warehouse.table(source)
    stream = (
        subscribe(table, args.max_in_flight)
        if source is EVENT_QUEUE
        else table.read_stream(args.max_files)
    )
    options = (
        {"disorder_ms": args.disorder_ms}
        if start_query is hourly.start_closed_hours
        else {}
    )
    start_query(
        stream, warehouse, args.write_interval if args.resident else None, **options
    ).awaitTermination()


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Replay quarantined messages that have a valid replacement body, and release them from quarantine."""
    repairs.replay_repairs(
        warehouse.read(schemas.MESSAGE_REPAIRS),
        warehouse,
        args.max_in_flight,
        args.write_interval,
    )


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export all event versions in a time range, partitioned by date, and print the output path."""
    print(
        maintenance.export_events(
            warehouse.table(EVENTS),
            args.folder,
            ALL_TIME.override(args.start, args.end),
        )
    )


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a table into one batch and print the obsolete paths. No job may be writing to or streaming from it."""
    table = warehouse.table(_COMPACTABLE_TABLES[args.name])
    table.compact()
    print(*table.obsolete_paths(), sep="\n")


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report, an analysis or a model over the tables in the warehouse folder."""
    result = REPORTS[args.report](warehouse.spark, warehouse.root)
    if args.output is None:
        result.show(truncate=False)
    else:
        print(
            write_snapshot(result, TableSpec(args.report, result.schema), args.output)
        )


def _select_feeds(args: Namespace) -> list[Feed]:
    return [feed for name, feed in _FEEDS.items() if name in args.feeds]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wickline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Warehouse, Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, table=[])
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
        if handler is not _report:
            subparser.add_argument(
                "--table",
                nargs=2,
                action="append",
                metavar=("NAME", "PATH"),
                help="keep this table somewhere else",
            )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    add_command("plan", _plan, "--feeds", "--symbols", "--run-time", "--start", "--end")
    add_command("ingest", _ingest, "--feeds", "--symbols")
    add_command("merge", _merge, "--feeds")
    add_command(
        "generate", _generate, "--feeds", "--sink", "--run-time", "--start", "--end"
    )
    add_command(
        "stream",
        _stream,
        "job",
        "--resident",
        "--write-interval",
        "--max-in-flight",
        "--max-files",
        "--disorder-ms",
    )
    add_command("repair", _repair, "--max-in-flight", "--write-interval")
    add_command("aggregate", _aggregate, "--upsert", "--run-time", "--start", "--end")
    add_command("catch-up", _catch_up)
    add_command("rebuild", _rebuild, "--run-time")
    add_command("hourly", _run_hourly, "--run-time", "--max-in-flight")
    add_command("run-all", _run_full_history, "--run-time", "--max-in-flight")
    add_command("export", _export, "folder", "--start", "--end")
    add_command("compact", _compact, "name")
    add_command("report", _report, "report", "--output")
    return parser
