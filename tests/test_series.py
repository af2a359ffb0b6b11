"""Tests for series and interval operators against Python loops. Small slices put most rows on a slice boundary."""

from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.helpers import HOUR, T0, values
from wickline.functions.clock import TimeRange
from wickline.operators.intervals import (
    plan_gap_requests,
    compute_covered_length,
    compute_covering_ranges,
    split_intervals,
    tile_intervals,
)
from wickline.operators.series import (
    Series,
    forward_fill,
    lead_value,
    lag_value,
    running_sum,
    value_at,
)

SLICE_SIZES = [1, 7, 10**15]


@pytest.fixture(scope="module")
def points():
    """Return ``{time: value}`` per key in time order, with negative times, long gaps, nulls and a single-row series."""
    rng = Random(3)
    times_by_key = {
        "dense": rng.sample(range(-60, 60), 95),
        "sparse": rng.sample(range(-500, 500), 25),
        "single": [4],
    }
    series = {
        key: {t: rng.choice([None, None, 0, 1, -4]) for t in sorted(ts)}
        for key, ts in times_by_key.items()
    }
    return series | {"nulls": {1: None, 20: None}}


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(dict(zip(columns, zip(*rows, strict=True), strict=True)))
    )


@pytest.fixture(scope="module")
def rows(spark, points):
    records = [
        (key, time, value)
        for key, series in points.items()
        for time, value in series.items()
    ]
    return make_df(
        spark, Random(0).sample(records, len(records)), "key", "time", "value"
    )


@pytest.mark.parametrize("slice_size", SLICE_SIZES)
def test_scans_match_python_reference(rows, points, slice_size):
    scans = {
        "total": running_sum("value"),
        "carried": forward_fill("value"),
        "before": lag_value("time"),
        "after": lead_value("time"),
    }
    expected = []
    for key, series in sorted(points.items()):
        totals = accumulate(
            series.values(),
            lambda total, value: total if value is None else (total or 0) + value,
        )
        filled = accumulate(
            series.values(),
            lambda last_value, value: last_value if value is None else value,
        )
        expected += [
            (key, *row)
            for row in zip(
                series,
                totals,
                filled,
                [None, *series][:-1],
                [*series, None][1:],
                strict=True,
            )
        ]
    assert (
        values(
            Series(("key",), "time", slice_size).scan(rows, **scans),
            "key",
            "time",
            *scans,
        )
        == expected
    )


@pytest.mark.parametrize("slice_size", SLICE_SIZES)
def test_look_around_crosses_slice_boundaries(rows, points, slice_size):
    def add_offset_values(padded_df, window):
        return padded_df.withColumns(
            {
                "back": value_at("value", window, -9),
                "ahead": value_at("value", window, 2),
            }
        )

    result_df = Series(("key",), "time", slice_size).look_around(
        rows, add_offset_values, before=9, after=2
    )
    expected = [
        (key, t, series.get(t - 9), series.get(t + 2))
        for key, series in sorted(points.items())
        for t in series
    ]
    assert values(result_df, "key", "time", "back", "ahead") == expected


@pytest.mark.parametrize("slice_size", SLICE_SIZES)
@pytest.mark.parametrize("step", [1, 2])
def test_consecutive_runs_are_merged_across_slices(rows, points, slice_size, step):
    expected = []
    for key, series in sorted(points.items()):
        for start in (time for time in series if time - step not in series):
            end = start
            while end + step in series:
                end += step
            expected.append((key, start, end, (end - start) // step + 1))
    runs_df = Series(("key",), "time", slice_size).runs(
        rows.withColumn("size", lit(1)), step, size=F.sum
    )
    assert values(runs_df) == expected


@pytest.mark.parametrize(
    ("slice_size", "decay"), [(1, 0.5), (168, 0.94), (10**15, 0.94)]
)
def test_exponential_mean_matches_recurrence_on_long_series(spark, slice_size, decay):
    rng = Random(5)
    inputs = (
        [0.0, 0.0, 3.0]
        + [0.0] * 600
        + [rng.random() ** 8 for _ in range(20_000 if decay > 0.9 else 1500)]
    )
    expected = list(
        accumulate(inputs, lambda mean, value: decay * mean + (1 - decay) * value)
    )
    df = make_df(
        spark,
        [("a", 3 * time, value) for time, value in enumerate(inputs)],
        "key",
        "time",
        "value",
    )

    actual = values(
        Series(("key",), "time", slice_size).exponential_mean(df, col("value"), decay)
    )
    assert [row[3] for row in actual] == pytest.approx(expected, rel=1e-10, abs=0)
    assert actual[0][4] is None
    assert [row[4] for row in actual[1:]] == pytest.approx(
        expected[:-1], rel=1e-10, abs=0
    )


def make_intervals_df(spark, rows):
    return make_df(spark, rows, "key", "start_timestamp", "end_timestamp")


def test_split_and_tile_intervals_match_reference_for_small_lengths(spark):
    def bisect_interval(start, end, depth):
        if end - start <= 6:
            return [(start, end, depth)]
        midpoint = start + (end - start) // 2
        return bisect_interval(start, midpoint, depth + 1) + bisect_interval(
            midpoint + 1, end, depth + 1
        )

    bounds = [(length, -50, length - 51) for length in range(-2, 130)]
    intervals = make_intervals_df(spark, bounds)
    size = lit(6).cast("bigint")
    assert values(
        split_intervals(intervals, size), "key", "piece_start", "piece_end", "depth"
    ) == [
        (key, *split)
        for key, start, end in bounds
        if start <= end
        for split in bisect_interval(start, end, 0)
    ]
    assert values(tile_intervals(intervals, size), "key", "tile_start", "tile_end") == [
        (key, tile_start, min(tile_start + 5, end))
        for key, start, end in bounds
        for tile_start in range(start, end + 1, 6)
    ]


def test_covered_length_counts_overlaps_once(spark):
    rng, day_ms = Random(7), 24 * HOUR
    starts = [
        (key, start) for key in range(20) for start in rng.choices(range(90), k=key + 1)
    ]
    day_ranges = [(key, start, start + rng.randrange(12)) for key, start in starts]
    intervals = make_intervals_df(
        spark,
        [
            (key, start * day_ms, (end + 1) * day_ms - 1)
            for key, start, end in day_ranges
        ],
    )
    covered_days = {
        (key, day) for key, start, end in day_ranges for day in range(start, end + 1)
    }
    assert values(compute_covered_length(intervals, "key")) == [
        (key, day_ms * sum(covered_key == key for covered_key, _ in covered_days))
        for key in range(20)
    ]


def test_gap_requests_match_greedy_reference(spark):
    rng, gaps, expected = Random(11), [], []
    for key in range(40):
        missing_hours, end = [], 0
        for _ in range(rng.randrange(1, 12)):
            start = end + rng.choice([2, 2, 3, 9, 10, 11, 40])
            end = start + rng.choice([0, 0, 1, 8, 9, 10, 29, 30])
            gaps.append((key, start * HOUR, end * HOUR))
            missing_hours += range(start, end + 1)
        while missing_hours:
            batch = [hour for hour in missing_hours if hour < missing_hours[0] + 10]
            expected.append((key, batch[0] * HOUR, batch[-1] * HOUR, len(batch)))
            missing_hours = missing_hours[len(batch) :]
    requests_df = plan_gap_requests(
        make_df(spark, gaps, "key", "gap_start", "gap_end"),
        ("key",),
        lit(10 * HOUR).cast("bigint"),
    )
    assert values(requests_df) == expected


def test_covering_ranges_exclude_largest_gaps(spark):
    times = make_df(spark, [(0,), (T0,), (T0 + 30 * HOUR,), (T0 + 900 * HOUR,)], "time")
    assert compute_covering_ranges(times, "time", margin=1, at_most=3) == [
        TimeRange(-1, 1),
        TimeRange(T0 - 1, T0 + 30 * HOUR + 1),
        TimeRange(T0 + 900 * HOUR - 1, T0 + 900 * HOUR + 1),
    ]
    assert compute_covering_ranges(times.limit(0), "time") == []
