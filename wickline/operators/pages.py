"""Parse landed JSON responses into raw rows, and report why pages or records were skipped."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from wickline.feeds import FEEDS, Feed, ResponseSpec
from wickline.functions.clock import HOUR_MS, floor_hour
from wickline.functions.columns import first_matching_name
from wickline.functions.numbers import parse_integer
from wickline.functions.strict_json import parse_object
from wickline.functions.symbols import has_quote, symbol_base, symbol_quote
from wickline.operators.frames import with_pushdown_barrier, join_summary
from wickline.schemas import LONG, PAGE_REJECTS, TEXT, WRITE_TIME, make_schema

WHOLE_PAGE_INDEX = -1


def is_reply(*replies: ResponseSpec) -> Column:
    """Check whether a page matches any of the response specs in ``replies``."""
    return expr(" OR ".join(map(_reply_predicate, replies)))


def get_feed_replies(feeds: Iterable[Feed]) -> list[ResponseSpec]:
    """Return all response specs for the feeds, including those for ratio responses."""
    return [
        reply for feed in feeds for reply in (feed.reply, feed.ratio_reply) if reply
    ]


def decode_pages(
    pages_df: DataFrame, replies: Sequence[ResponseSpec], times_only: bool = False
) -> DataFrame:
    """Decode the pages that match ``replies``, replacing ``body`` with ``failed`` and ``records``.

    Each body is parsed with its own response schema in a single pass. ``records`` is null for an unreadable page. Each
    record has ``time`` (null if invalid) and the raw columns of all ``replies``, which default to ``''`` or 0.
    """
    column_types: dict[str, DataType] = {}
    for reply in () if times_only else replies:
        column_types |= dict.fromkeys(reply.text, TEXT) | dict.fromkeys(
            reply.integers, LONG
        )
    return _with_records(pages_df.filter(is_reply(*replies)), replies, column_types)


def decode_page_times(pages_df: DataFrame) -> DataFrame:
    """Decode only the record timestamps of all non-ratio pages. Records from an unknown feed get a null timestamp."""
    generic_records_sql = (
        parse_object("body", make_schema(rows=ArrayType(make_schema()))) + ".rows"
    )
    fallback_sql = f"transform({generic_records_sql}, record -> named_struct('time', bigint(NULL)))"
    return _with_records(
        pages_df.filter("kind <> 'ratio'"),
        [feed.reply for feed in FEEDS],
        {},
        otherwise=fallback_sql,
    )


def extract_raw_rows(feed: Feed, decoded_df: DataFrame) -> DataFrame:
    """Extract rows for a feed's raw table from decoded pages, using the fetch time as the write time.

    A history page yields one row per record with a valid timestamp. An open-interest page is a snapshot: only its first
    record is used, enriched with the account shares from the latest usable ratio response of the same task.
    """
    pages_df = decoded_df.filter(is_reply(feed.reply) & has_quote("symbol"))
    records_df = pages_df.select(
        "task_id",
        "symbol",
        "fetched_timestamp",
        inline(_limit_snapshot_records(col("records"))),
    )
    valid_df = records_df.filter(col("time").isNotNull())
    if feed.ratio_reply:
        ratio_columns = list(feed.ratio_reply.text)
        ratios_df = _get_latest_ratios(feed.ratio_reply, decoded_df)
        valid_df = join_summary(
            valid_df.drop(*ratio_columns), ratios_df, ["task_id"], "left"
        ).fillna("", ratio_columns)
    derived_columns = {
        "base": symbol_base("symbol"),
        "quot": symbol_quote("symbol"),
        feed.table.time: col("time") if feed.stores_exact_time else floor_hour("time"),
        WRITE_TIME: col("fetched_timestamp"),
    }
    return valid_df.withColumns(derived_columns).select(*feed.table.columns)


def find_skipped_records(decoded_df: DataFrame) -> DataFrame:
    """Return the pages and records that :func:`extract_raw_rows` skips.

    Whole pages are reported with the first matching reason. Individual records are reported for invalid timestamps.
    """
    page_reason = first_matching_name(
        {
            "failed": col("failed"),
            "unreadable": col("records").isNull(),
            "short_symbol": ~has_quote("symbol"),
            "no_value": (col("kind") == "open_interest") & (size("records") == 0),
        }
    )
    pages_df = decoded_df.filter(col("kind") != "ratio").withColumn(
        "reason", page_reason
    )
    timestamps = when(
        col("reason").isNull(), _limit_snapshot_records(col("records.time"))
    ).otherwise(array(lit(None)))
    skipped_df = pages_df.select(
        "*", posexplode(timestamps).alias("position", "time")
    ).filter(col("time").isNull())
    return skipped_df.withColumns(
        {
            "record_index": when(col("reason").isNull(), col("position")).otherwise(
                WHOLE_PAGE_INDEX
            ),
            "reason": coalesce("reason", lit("bad_time")),
        }
    ).select(*PAGE_REJECTS.columns)


def _reply_predicate(reply: ResponseSpec) -> str:
    return f"exchange = '{reply.exchange}' AND kind = '{reply.kind}'"


def _with_records(
    pages_df: DataFrame,
    replies: Sequence[ResponseSpec],
    column_types: Mapping[str, DataType],
    otherwise: str = "NULL",
) -> DataFrame:
    cases = " ".join(
        f"WHEN {_reply_predicate(reply)} THEN {_records_sql(reply, column_types)}"
        for reply in replies
    )
    decoded_df = with_pushdown_barrier(
        pages_df, "records", expr(f"CASE {cases} ELSE {otherwise} END")
    )
    return decoded_df.withColumn("failed", isnull("body")).drop("body", "failure")


def _limit_snapshot_records(records: Column) -> Column:
    return when(col("kind") == "open_interest", F.slice(records, 1, 1)).otherwise(
        records
    )


def _get_latest_ratios(reply: ResponseSpec, decoded_df: DataFrame) -> DataFrame:
    first_record = get("records", 0)
    latest_ratio = F.max(
        struct(
            "fetched_timestamp",
            "page_id",
            *(first_record[name].alias(name) for name in reply.text),
        )
    )
    ratios_df = (
        decoded_df.filter(is_reply(reply) & first_record.isNotNull())
        .groupBy("task_id")
        .agg(latest_ratio.alias("ratio"))
    )
    return ratios_df.select("task_id", *(f"ratio.{name}" for name in reply.text))


def _body_schema(reply: ResponseSpec) -> StructType:
    field_types = dict.fromkeys(
        [*reply.text.values(), *reply.unstored], TEXT
    ) | dict.fromkeys(reply.integers.values(), LONG)
    records_type = ArrayType(
        make_schema(**{**field_types, reply.time_field: reply.time_type})
    )
    return reduce(
        lambda inner_type, name: make_schema(**{name: inner_type}),
        reversed(reply.list_path),
        records_type,
    )


def _records_sql(reply: ResponseSpec, column_types: Mapping[str, DataType]) -> str:
    time_sql = f"record.`{reply.time_field}`"
    if reply.time_type == TEXT:
        time_sql = parse_integer(f"string({time_sql})")
    # Flooring a timestamp near the minimum bigint to the hour would overflow. Null it out instead of failing the job.
    struct_fields = [f"'time', try_subtract({time_sql}, {HOUR_MS}) + {HOUR_MS}"]
    source_fields = {**reply.text, **reply.integers}
    for name, data_type in column_types.items():
        value_sql = (
            f"record.`{source_fields[name]}`" if name in source_fields else "NULL"
        )
        coalesced_sql = (
            f"coalesce(string({value_sql}), '')"
            if data_type == TEXT
            else f"coalesce({value_sql}, 0L)"
        )
        struct_fields.append(f"'{name}', {coalesced_sql}")
    records_sql = ".".join(
        [parse_object("body", _body_schema(reply)), *reply.list_path]
    )
    return (
        f"transform({records_sql}, record -> named_struct({', '.join(struct_fields)}))"
    )
