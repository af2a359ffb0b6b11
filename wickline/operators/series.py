"""Window computations over time series that avoid processing a whole series in one task.

A window partitioned by market sorts that market's entire history in a single task. Here each series is partitioned into
time slices that are processed in parallel. State crosses slice boundaries through one summary row per slice, or by
replicating boundary rows into neighbouring slices. The results match those of a regular window.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from wickline.functions.clock import WEEK_MS, floor_div, floor_to
from wickline.functions.columns import as_column

_SLICE_COLUMN = "_slice"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Scan:
    """A window function over ``value`` that :meth:`Series.scan` can compute slice by slice.

    ``over(value, window, frame)`` runs within each slice, then across the per-slice ``summarise(value, time)`` results.
    ``merge`` combines the two into the final value.
    """

    value: Column
    over: Callable[[Column, WindowSpec, tuple[int, int]], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column] = coalesce


def running_sum(value: Column | str) -> Scan:
    """Build a scan for the cumulative sum up to and including the current row. Null until the first non-null value."""
    return Scan(
        as_column(value),
        over=lambda values, window, frame: F.sum(values).over(
            window.rowsBetween(*frame)
        ),
        summarise=lambda values, _: F.sum(values),
        merge=lambda slice_sum, prior_sum: coalesce(
            slice_sum + prior_sum, slice_sum, prior_sum
        ),
    )


def forward_fill(value: Column | str) -> Scan:
    """Build a scan for the latest non-null value at or before the current row, with unbounded lookback."""
    return Scan(
        as_column(value),
        over=lambda values, window, frame: last(values, ignorenulls=True).over(
            window.rowsBetween(*frame)
        ),
        summarise=lambda values, time: max_by(values, when(values.isNotNull(), time)),
    )


def latest_before(value: Column | str) -> Scan:
    """Build a scan for the latest non-null value strictly before the current row, with unbounded lookback."""
    return replace(
        forward_fill(value),
        over=lambda values, window, _: last(values, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def lag_value(value: Column | str) -> Scan:
    """Build a scan for the previous row's value. ``value`` must be non-null in every row."""
    return Scan(
        as_column(value),
        over=lambda values, window, _: lag(values).over(window),
        summarise=max_by,
    )


def lead_value(value: Column | str) -> Scan:
    """Build a scan for the next row's value. ``value`` must be non-null in every row."""
    return Scan(
        as_column(value),
        over=lambda values, window, _: lead(values).over(window),
        summarise=min_by,
    )


def value_at(value: Column | str, window: WindowSpec, offset: int) -> Column:
    """Return the value at exactly ``offset`` from the current row's time, for use with :meth:`Series.look_around`."""
    return first(value).over(window.rangeBetween(offset, offset))


@dataclass(frozen=True)
class Series:
    """A time series identified by ``keys`` and ordered by the integer column ``time``, which is unique per series.

    Keys and time must not be null. ``slice_size`` uses the same unit as ``time``.
    """

    keys: tuple[str, ...]
    time: str
    slice_size: int = WEEK_MS

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add the result of each scan as a column named after its keyword argument."""
        row_window = self._window(_SLICE_COLUMN, order=self.time)
        summary_window = self._window(order=_SLICE_COLUMN)
        summary_exprs = []
        carry_exprs = {}
        result_exprs = {}
        for name, scan in scans.items():
            carry_column = f"_outside_{name}"
            summary_exprs.append(
                scan.summarise(scan.value, col(self.time)).alias(carry_column)
            )
            carry_exprs[carry_column] = scan.over(
                col(carry_column), summary_window, _PRECEDING_FRAME
            )
            result_exprs[name] = scan.merge(
                scan.over(scan.value, row_window, _CUMULATIVE_FRAME), col(carry_column)
            )
        sliced_df = rows.withColumn(_SLICE_COLUMN, self._slice_of(col(self.time)))
        summary_df = (
            sliced_df.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*summary_exprs)
            .withColumns(carry_exprs)
        )
        return (
            sliced_df.join(summary_df, [*self.keys, _SLICE_COLUMN])
            .withColumns(result_exprs)
            .drop(_SLICE_COLUMN, *carry_exprs)
        )

    def scan_short(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Apply scans like :meth:`scan`, but without slices or summaries, for series known to fit in one task."""
        window = self._window(order=self.time)
        return rows.withColumns(
            {
                name: scan.over(scan.value, window, _CUMULATIVE_FRAME)
                for name, scan in scans.items()
            }
        )

    def look_around(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Apply ``transform(rows, window)`` with a total lookback of up to ``before`` and lookahead of up to ``after``.

        Both limits apply to range frames. Rows near a slice boundary are replicated into the neighbouring slice, and the
        copies are dropped afterwards.
        """
        time = col(self.time)
        target_slices = sequence(
            self._slice_of(time - after), self._slice_of(time + before)
        )
        result_df = transform(
            rows.withColumn(_SLICE_COLUMN, explode(target_slices)),
            self._window(_SLICE_COLUMN, order=self.time),
        )
        return result_df.filter(col(_SLICE_COLUMN) == self._slice_of(time)).drop(
            _SLICE_COLUMN
        )

    def runs(self, rows: DataFrame, step: int, **aggregates: Aggregate) -> DataFrame:
        """Collapse each maximal run of rows spaced ``step`` apart into one row (gaps and islands).

        The result has the keys, ``run_start``, ``run_end`` and the aggregated columns. Each aggregate is applied to the
        column of the same name and then to its partial results, so it must support re-aggregation, like ``sum`` or ``max``.
        """
        time = col(self.time)
        start, end = col("run_start"), col("run_end")
        agg_exprs = [
            aggregate(col(name)).alias(name) for name, aggregate in aggregates.items()
        ]

        def merge_adjacent(partial_runs_df: DataFrame) -> DataFrame:
            window = self._window("_phase", _SLICE_COLUMN, order="run_start")
            is_contiguous = (lag(end).over(window) + step).eqNullSafe(start)
            numbered_df = partial_runs_df.withColumn(
                "_run",
                count_if(~is_contiguous).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
            )
            by_run = numbered_df.groupBy(*self.keys, "_phase", _SLICE_COLUMN, "_run")
            return by_run.agg(
                F.min(start).alias("run_start"), F.max(end).alias("run_end"), *agg_exprs
            )

        initial_columns = {
            "run_start": time,
            "run_end": time,
            "_phase": pmod(time, step),
            _SLICE_COLUMN: self._slice_of(time),
        }
        partial_runs_df = merge_adjacent(rows.withColumns(initial_columns))
        # Only the two runs at a slice's boundaries can continue into another slice, so only those are grouped together.
        is_interior = self._slice_of(start - step) == self._slice_of(end + step)
        runs_df = merge_adjacent(
            partial_runs_df.withColumn(
                _SLICE_COLUMN, when(is_interior, col(_SLICE_COLUMN))
            )
        )
        return runs_df.drop("_phase", _SLICE_COLUMN, "_run")

    def exponential_mean(
        self, rows: DataFrame, value: Column, decay: float
    ) -> DataFrame:
        """Add the exponential moving average as ``mean``, and its prior value as ``previous_mean``.

        ``mean`` is ``decay * previous_mean + (1 - decay) * value``. It is seeded with the first value, whose
        ``previous_mean`` is null. The recurrence is linear, so each block of rows is summed independently of its initial
        mean, which is decayed and added afterwards.
        """
        # Within a block the weights grow by at most 1e100. Beyond the horizon they underflow a double.
        block_size = int(math.log(1e-100) / math.log(decay)) + 1
        horizon = int(math.log(math.ulp(0.0)) / math.log(decay)) + 1

        def decay_factor(steps: Column) -> Column:
            return F.pow(lit(decay), steps)

        position = row_number().over(self._window(_SLICE_COLUMN, order=self.time)) - 1
        indexed_df = rows.withColumn(
            _SLICE_COLUMN, self._slice_of(col(self.time))
        ).withColumn("_position", position)
        blocks_df = indexed_df.withColumn("_block", floor_to("_position", block_size))
        offset = col("_position") - col("_block")
        weighted_value = (1 - decay) * value / decay_factor(offset + 1)

        summary_df = blocks_df.groupBy(*self.keys, _SLICE_COLUMN, "_block").agg(
            count("*").alias("_rows"),
            min_by(value, self.time).alias("_first"),
            (F.sum(weighted_value) * decay_factor(count("*"))).alias("_added"),
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN, "_block")
        cumulative_df = summary_df.withColumns(
            {
                "_through": F.sum("_rows").over(summary_window),
                "_seed": first("_first").over(summary_window),
            }
        )
        rows_before = col("_through") - col("_rows")
        lookback_window = self._window(order="_through").rangeBetween(
            -horizon - block_size, -1
        )
        initial_mean = F.aggregate(
            "_recent",
            col("_seed") * decay_factor(rows_before),
            lambda acc, block: acc
            + block["_added"] * decay_factor(rows_before - block["_through"]),
        )
        initial_means_df = cumulative_df.withColumn(
            "_recent", collect_list(struct("_through", "_added")).over(lookback_window)
        ).select(
            *self.keys,
            _SLICE_COLUMN,
            "_block",
            rows_before.alias("_rows_before"),
            initial_mean.alias("_opening"),
        )

        prefix_sum = F.sum(weighted_value).over(
            self._window(_SLICE_COLUMN, "_block", order=self.time).rowsBetween(
                *_PRECEDING_FRAME
            )
        )
        joined_df = blocks_df.withColumn("_earlier", prefix_sum).join(
            initial_means_df, [*self.keys, _SLICE_COLUMN, "_block"]
        )
        previous_mean = decay_factor(offset) * (
            col("_opening") + coalesce("_earlier", lit(0.0))
        )
        lagged_df = joined_df.withColumn(
            "previous_mean", when(col("_rows_before") + offset > 0, previous_mean)
        )
        mean = coalesce(decay * col("previous_mean") + (1 - decay) * value, value)
        return lagged_df.select(*rows.columns, mean.alias("mean"), "previous_mean")

    def _slice_of(self, time: Column) -> Column:
        # Keep this non-nullable. Otherwise a join pushes a null check down only one side, which prevents scan reuse.
        return coalesce(floor_div(time, self.slice_size), lit(0))

    def _window(self, *partition_columns: str, order: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *partition_columns).orderBy(order)
