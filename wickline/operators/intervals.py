"""Arithmetic on intervals of epoch milliseconds. Both interval bounds are inclusive."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from wickline.functions.clock import (
    HOUR_MS,
    TimeRange,
    hours_spanned,
    clamp_timestamp,
    utc_date,
)
from wickline.operators.series import Series, running_sum

_START, _END = "start_timestamp", "end_timestamp"


def interval(start: Column, end: Column) -> Column:
    return struct(start.alias(_START), end.alias(_END))


def compute_covering_ranges(
    df: DataFrame, time_column: str, margin: int = 0, at_most: int = 8
) -> list[TimeRange]:
    """Return up to ``at_most`` ranges covering every timestamp plus or minus ``margin``, split at the widest gaps.

    Jobs use the ranges for file pruning, reading only files near the new rows. Regardless of input size, this collects
    at most one row per day of the clamped timestamp range to the driver.
    """
    daily_bounds = (
        df.groupBy(utc_date(clamp_timestamp(time_column)))
        .agg(F.min(time_column), F.max(time_column))
        .collect()
    )
    bounds = sorted((first - margin, last + margin) for _, first, last in daily_bounds)
    if not bounds:
        return []
    ranked_gap_indices = sorted(
        range(1, len(bounds)), key=lambda index: bounds[index - 1][1] - bounds[index][0]
    )
    split_indices = [0, *sorted(ranked_gap_indices[: at_most - 1]), len(bounds)]
    return [
        TimeRange(bounds[first][0], bounds[stop - 1][1])
        for first, stop in pairwise(split_indices)
    ]


def bisect_if_longer(start: Column, end: Column, max_span: Column) -> Column:
    """Return an array of the interval's two halves if ``end - start`` exceeds ``max_span``, else of just the interval."""
    midpoint = start + shiftright(end - start, 1)
    halves = array(interval(start, midpoint), interval(midpoint + 1, end))
    return when(end - start > max_span, halves).otherwise(array(interval(start, end)))


def tile_intervals(intervals_df: DataFrame, step: Column) -> DataFrame:
    """Explode intervals into tiles of length ``step``, the last of which may be shorter.

    Adds ``tile_index``, ``tile_start`` and ``tile_end``.
    """
    tile_starts = when(col(_START) <= col(_END), sequence(_START, _END, step))
    tiles_df = intervals_df.select(
        "*", posexplode(tile_starts).alias("tile_index", "tile_start")
    )
    return tiles_df.withColumn(
        "tile_end", least(col("tile_start") + step - 1, col(_END))
    )


def split_intervals(intervals_df: DataFrame, max_span: Column) -> DataFrame:
    """Bisect intervals until none exceeds ``max_span``, adding ``piece_start``, ``piece_end`` and ``depth``.

    The interval length determines the recursion depth, so all levels are expanded in one pass without a shuffle.
    """
    start, end = col(_START), col(_END)

    def build_piece(bounds: Column, depth: Column) -> Column:
        return struct(
            bounds[_START].alias("piece_start"),
            bounds[_END].alias("piece_end"),
            depth.alias("depth"),
        )

    def split_once(parent: Column) -> Column:
        piece_start = parent["piece_start"]
        piece_end = parent["piece_end"]
        depth = parent["depth"] + (piece_end - piece_start > max_span).cast("int")
        return transform(
            bisect_if_longer(piece_start, piece_end, max_span),
            lambda child: build_piece(child, depth),
        )

    num_levels = (
        when(end - start > max_span, ceil(log2((end - start) / max_span)) + 1)
        .otherwise(0)
        .cast("int")
    )
    pieces = aggregate(
        array_repeat(lit(0), num_levels),
        array(build_piece(interval(start, end), lit(0))),
        lambda acc, _: flatten(transform(acc, split_once)),
    )
    return intervals_df.filter((start <= end) & max_span.isNotNull()).select(
        "*", inline(pieces)
    )


def compute_covered_length(intervals_df: DataFrame, key: str) -> DataFrame:
    """Compute ``covered_ms`` per key: the length of the union of its intervals, in milliseconds.

    A sweep line over the endpoints tracks the number of open intervals. A covered range starts when that count rises
    from zero and ends when it returns to zero.
    """
    endpoints = array(
        struct(col(_START).alias("point"), lit(1).alias("change")),
        struct((col(_END) + 1).alias("point"), lit(-1).alias("change")),
    )
    points_df = intervals_df.filter(col(_START) <= col(_END)).select(
        key, inline(endpoints)
    )
    changes_df = (
        points_df.groupBy(key, "point")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    open_counts_df = Series((key,), "point").scan(
        changes_df, open=running_sum("change")
    )
    point = col("point").cast("decimal(20,0)")
    signed_point = when(col("open") == 0, point).when(
        col("open") == col("change"), -point
    )
    return open_counts_df.groupBy(key).agg(
        F.sum(signed_point).cast("bigint").alias("covered_ms")
    )


def plan_gap_requests(
    gaps_df: DataFrame, keys: tuple[str, ...], page_ms: Column
) -> DataFrame:
    """Plan the fewest requests, each spanning less than ``page_ms``, that cover every hour of each key's gaps.

    Gaps run from ``gap_start`` to ``gap_end``. Each request starts at the earliest uncovered hour, so it depends on the
    previous one and a key's gaps are collected and folded in order. The array size is bounded by the time span, not the
    stored row count: gaps are separated by whole hours, so there are at most twelve per day.
    """
    request_type = f"struct<{_START}: bigint, {_END}: bigint, gap_hours: bigint>"
    empty_array = array().cast(f"array<{request_type}>")

    def add_gap(plan: Column, gap: Column) -> Column:
        pending = plan["pending"]
        gap_start = gap["gap_start"]
        gap_end = gap["gap_end"]

        def build_request(start: Column) -> Column:
            end = least(gap_end, start + page_ms - HOUR_MS)
            prior_hours = when(
                start == pending[_START], pending["gap_hours"]
            ).otherwise(0)
            gap_hours = prior_hours + hours_spanned(greatest(start, gap_start), end)
            return struct(
                start.alias(_START), end.alias(_END), gap_hours.alias("gap_hours")
            )

        first_start = when(
            gap_start < pending[_START] + page_ms, pending[_START]
        ).otherwise(gap_start)
        last_start = gap_end - pmod(gap_end - first_start, page_ms)
        flushed = when(first_start != pending[_START], array(pending)).otherwise(
            empty_array
        )
        full_pages = when(
            first_start < last_start,
            transform(sequence(first_start, last_start - 1, page_ms), build_request),
        ).otherwise(empty_array)
        done = when(last_start == pending[_START], plan["done"]).otherwise(
            concat(plan["done"], flushed, full_pages)
        )
        return struct(done.alias("done"), build_request(last_start).alias("pending"))

    grouped_df = gaps_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("gap_start", "gap_end"))).alias("gaps")
    )
    empty_plan = struct(
        empty_array.alias("done"), lit(None).cast(request_type).alias("pending")
    )
    requests = aggregate(
        "gaps",
        empty_plan,
        add_gap,
        lambda plan: concat(plan["done"], array(plan["pending"])),
    )
    return grouped_df.select(*keys, inline(requests))
