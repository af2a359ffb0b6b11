"""Streaming ingestion jobs for fetched pages and raw records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    last,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wickline.feeds import (
    ACCOUNT_SHARE_COLUMNS,
    BINANCE_KLINE,
    HISTORY_FEEDS,
    OPEN_INTEREST_FEEDS,
    Feed,
)
from wickline.functions.clock import MINUTE_MS, SECOND_MS
from wickline.functions.columns import lookup
from wickline.functions.symbols import has_quote
from wickline.operators.events import (
    HAS_EVENT_SQL,
    parse_readings,
    source_columns,
    to_sparse_events,
)
from wickline.operators.intervals import compute_covering_ranges
from wickline.operators.pages import (
    decode_pages,
    extract_raw_rows,
    get_feed_replies,
    find_skipped_records,
)
from wickline.operators.series import Series
from wickline.operators.versions import latest_row
from wickline.schemas import (
    EVENT_MEASURES,
    FETCH_PAGES,
    LONG,
    MEASURE_TYPES,
    PAGE_REJECTS,
    TEXT,
    WRITE_TIME,
    TableSpec,
    make_schema,
)
from wickline.session import run_concurrently
from wickline.sources.queue import MAX_IN_FLIGHT
from wickline.sources.raw import read_raw_timestamps
from wickline.sources.replay import replay
from wickline.sources.tables import Warehouse, build_upsert_action
from wickline.streaming.runner import computed, start_stream

RATIO_JOIN_TOLERANCE_MS = 10 * SECOND_MS

_PAGES_PER_TASK = 500
_PAGES_PER_BATCH = 20_000
_RESPONSES_PER_TASK = 50_000
_TASK_KEY = ["exchange", "task_id"]
_SNAPSHOT_FIELDS = {
    "page_id": LONG,
    "exchange": TEXT,
    "symbol": TEXT,
    "oi_timestamp": LONG,
    "open_interest": TEXT,
}
OPEN_INTEREST_REPLIES = TableSpec(
    "open_interest_replies",
    make_schema(
        **_SNAPSHOT_FIELDS,
        long_share=TEXT,
        short_share=TEXT,
        kind=TEXT,
        task_id=LONG,
        fetched_timestamp=LONG,
        run=TEXT,
    ),
    "fetched_timestamp",
)
OPEN_INTEREST_PAIRS = TableSpec(
    "open_interest_pairs",
    make_schema(
        **_SNAPSHOT_FIELDS, ratio_page_id=LONG, long_share=TEXT, short_share=TEXT
    ),
    key=("page_id",),
)
CANDLE_EVENTS = TableSpec(
    "current_candle_events",
    make_schema(
        symbol=TEXT,
        event=TEXT,
        event_timestamp=LONG,
        market=TEXT,
        **{
            name: MEASURE_TYPES[name]
            for event in BINANCE_KLINE.events
            for name in EVENT_MEASURES[event]
        },
        updated_timestamp=LONG,
    ),
    "event_timestamp",
    key=("event_timestamp", "symbol", "event"),
)


def start_page_loader(
    pages: DataFrame, target: Warehouse, write_interval: str | None = None
) -> StreamingQuery:
    """Stream fetched pages into the four raw candle and funding tables, routing skipped records to the rejects table.

    Progress is tracked in the streaming checkpoint, not the batch loader's ledger, so use only one loader per table.
    """
    raw_tables = {feed: target.sink(feed.table) for feed in HISTORY_FEEDS}
    rejects_table = target.sink(PAGE_REJECTS)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        def append_raw_rows(feed: Feed) -> None:
            raw_tables[feed].append(extract_raw_rows(feed, batch_df), batch_label)

        append_tasks = [partial(append_raw_rows, feed) for feed in raw_tables]
        run_concurrently(
            target.spark,
            *append_tasks,
            lambda: rejects_table.append(find_skipped_records(batch_df), batch_label),
        )

    # Repartition to avoid skew: large backfill pages cluster in one file, which a single task would otherwise parse.
    repartitioned_df = pages.repartition(
        target.spark.sparkContext.defaultParallelism, "page_id"
    )
    decoded_df = decode_pages(repartitioned_df, get_feed_replies(HISTORY_FEEDS))
    checkpoint_path = target.checkpoint("page_loader")
    return start_stream(
        decoded_df,
        write_batch,
        checkpoint_path,
        write_interval,
        rows_per_task=_PAGES_PER_TASK,
    )


def start_ratio_pairing(
    pages: DataFrame, target: Warehouse, write_interval: str | None = None
) -> StreamingQuery:
    """Upsert open-interest snapshots, each joined to its fetch task's first ratio reply in the next ten seconds.

    A snapshot is written immediately and updated when a better match arrives; the two may arrive in either order.
    Earlier replies are stored in a history table, which each batch filters to its own tasks and time ranges, so no
    state timeout can cause a missed match.
    """
    history_table = target.table(OPEN_INTEREST_REPLIES)
    pairs_table = target.sink(OPEN_INTEREST_PAIRS)
    first_record = get("records", 0)
    is_valid = when(col("kind") == "ratio", first_record.isNotNull()).otherwise(
        first_record["time"].isNotNull() & has_quote("symbol")
    )
    value_columns = {
        "oi_timestamp": first_record["time"],
        "open_interest": first_record["open_interest"],
        "long_share": lookup(
            "exchange",
            {
                exchange: first_record[long]
                for exchange, (long, _) in ACCOUNT_SHARE_COLUMNS.items()
            },
        ),
        "short_share": lookup(
            "exchange",
            {
                exchange: first_record[short]
                for exchange, (_, short) in ACCOUNT_SHARE_COLUMNS.items()
            },
        ),
    }
    valid_df = decode_pages(pages, get_feed_replies(OPEN_INTEREST_FEEDS)).filter(
        is_valid
    )

    def upsert_pairs(batch_df: DataFrame, batch_label: str) -> None:
        replies = batch_df.selectExpr("*", "true AS is_new")
        if history_table.is_written():
            history_df = history_table.read_spans(
                compute_covering_ranges(
                    batch_df, "fetched_timestamp", RATIO_JOIN_TOLERANCE_MS
                )
            )
            # Exclude the current batch, which may already have been appended to the history table.
            prior_df = history_df.filter(~col("run").eqNullSafe(batch_label)).drop(
                "run"
            )
            same_task_df = prior_df.join(
                batch_df.selectExpr(*_TASK_KEY), _TASK_KEY, "left_semi"
            )
            replies = replies.unionByName(
                same_task_df.selectExpr("*", "false AS is_new")
            )
        with computed(replies, _RESPONSES_PER_TASK) as cached_df:
            pairs_table.upsert(_changed_pairs(cached_df), batch_label)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        append_history = partial(
            history_table.append,
            batch_df.withColumn("run", lit(batch_label)),
            batch_label,
        )
        run_concurrently(
            target.spark, partial(upsert_pairs, batch_df, batch_label), append_history
        )

    replies = valid_df.withColumns(value_columns).select(
        *OPEN_INTEREST_REPLIES.columns[:-1]
    )
    return start_stream(
        replies, write_batch, target.checkpoint("ratio_pairing"), write_interval
    )


def start_candle_events(
    raw: DataFrame, target: Warehouse, write_interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of events derived from the latest version of each Binance candle.

    The state store holds the latest version, so a newer invalid version deletes an event and an older one is a no-op.
    """
    feed = BINANCE_KLINE
    events_table = target.sink(CANDLE_EVENTS)
    by_candle = raw.groupBy(
        col(feed.table.time).alias("source_timestamp"), lower("symbol").alias("symbol")
    )
    latest_df = by_candle.agg(latest_row(feed.table.columns).alias("row")).select(
        lit(feed.exchange).alias("exchange"),
        "symbol",
        "source_timestamp",
        *(f"row.{name}" for name in ("base", *source_columns(feed), WRITE_TIME)),
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        events_df = to_sparse_events(batch_df, dict.fromkeys(feed.events, "true"))
        has_event = expr(" OR ".join(HAS_EVENT_SQL.values()))
        events_table.upsert(
            events_df.select("*", build_upsert_action(has_event)), batch_label
        )

    readings_df = parse_readings(feed, latest_df).drop("dropped")
    return start_stream(
        readings_df,
        write_batch,
        target.checkpoint("candle_events"),
        write_interval,
        "update",
    )


def stream_ingest_pages(
    spark: SparkSession, data_dir: str, max_pages: int = _PAGES_PER_BATCH
) -> DataFrame:
    """Replay fetched pages into four new raw tables and return version counts per feed, symbol and hour."""
    scratch_warehouse = Warehouse.scratch(spark, "landing")
    pages = replay(
        Warehouse(spark, data_dir).table(FETCH_PAGES),
        scratch_warehouse,
        max_rows=max_pages,
    )
    start_page_loader(pages, scratch_warehouse).awaitTermination()
    versions_df = read_raw_timestamps(
        scratch_warehouse, HISTORY_FEEDS
    ).withColumnRenamed("time", "hour_timestamp")
    return versions_df.groupBy("exchange", "kind", "symbol", "hour_timestamp").agg(
        count("*").alias("version_count"),
        F.min(WRITE_TIME).alias("first_write"),
        F.max(WRITE_TIME).alias("last_write"),
    )


def stream_open_interest_ratios(
    spark: SparkSession, data_dir: str, max_pages: int = _PAGES_PER_BATCH
) -> DataFrame:
    """Replay fetched pages as a stream and return the open-interest snapshots joined to their ratio replies."""
    scratch_warehouse = Warehouse.scratch(spark, "pairing")
    pages = replay(
        Warehouse(spark, data_dir).table(FETCH_PAGES),
        scratch_warehouse,
        max_rows=max_pages,
    )
    start_ratio_pairing(pages, scratch_warehouse).awaitTermination()
    return scratch_warehouse.read(OPEN_INTEREST_PAIRS)


def stream_kline_events(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_IN_FLIGHT
) -> DataFrame:
    """Replay the raw table as a stream and return the current events for every Binance candle."""
    scratch_warehouse = Warehouse.scratch(spark, "candles")
    raw = replay(
        Warehouse(spark, data_dir).table(BINANCE_KLINE.table),
        scratch_warehouse,
        max_rows=max_rows,
    )
    start_candle_events(raw, scratch_warehouse).awaitTermination()
    return scratch_warehouse.read(CANDLE_EVENTS)


def _changed_pairs(replies: DataFrame) -> DataFrame:
    """Return snapshots that are new or match a new ratio. Ratios are first deduplicated by task and fetch time."""
    join_keys = ["exchange", "task_id", "fetched_timestamp"]
    is_ratio = col("kind") == "ratio"
    matched_ratio = col("partner")
    ratio = when(
        is_ratio,
        struct("page_id", "fetched_timestamp", "long_share", "short_share", "is_new"),
    )
    fetch_times_df = (
        replies.groupBy(*join_keys)
        .agg(F.min(ratio).alias("ratio"))
        .withColumn("age", -col("fetched_timestamp"))
    )

    def match_next_ratio(df: DataFrame, descending_window: WindowSpec) -> DataFrame:
        next_ratio = last("ratio", ignorenulls=True).over(
            descending_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        is_within_tolerance = (
            matched_ratio["fetched_timestamp"] - col("fetched_timestamp")
            <= RATIO_JOIN_TOLERANCE_MS
        )
        return df.withColumn("partner", next_ratio).withColumn(
            "partner", when(is_within_tolerance, matched_ratio)
        )

    matches_df = Series(("exchange", "task_id"), "age", MINUTE_MS).look_around(
        fetch_times_df, match_next_ratio, RATIO_JOIN_TOLERANCE_MS
    )
    changed_df = (
        replies.filter(~is_ratio)
        .join(matches_df, join_keys)
        .filter(col("is_new") | matched_ratio["is_new"])
    )
    share_columns = {
        name: coalesce(matched_ratio[name], lit(""))
        for name in ("long_share", "short_share")
    }
    return changed_df.withColumns(
        {"ratio_page_id": matched_ratio["page_id"], **share_columns}
    )
