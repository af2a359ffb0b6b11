"""Forecast each market's traded volume one hour ahead.

A single model covers all markets, because it predicts the deviation of log volume from each market's own baseline.
Features are the time of day and the deviations over the previous 24 hours, excluding the target hour.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import avg, col, cos, lit, ln, pmod, sin

from wickline.analytics.bars import HOURLY_SERIES, MARKET_KEY, read_bars
from wickline.functions.clock import DAY_MS, HOUR_MS, Instant, to_millis
from wickline.models.linear import LinearModel
from wickline.schemas import DOUBLE, TEXT, TableSpec, make_schema
from wickline.session import new_scratch_path
from wickline.sources.tables import Warehouse

BASELINES = TableSpec(
    "baselines", make_schema(exchange=TEXT, market=TEXT, baseline=DOUBLE)
)

# Each feature is the mean log volume over an inclusive (start, end) window, in hours before the current bar.
_LOOKBACKS = {
    "last_hour": (1, 1),
    "last_six_hours": (6, 1),
    "last_day": (24, 1),
    "same_hour_yesterday": (24, 24),
}


@dataclass(frozen=True)
class VolumeModel:
    """Per-market baselines (mean log volume in training) and a regression that predicts deviations from them."""

    baselines: DataFrame
    regression: LinearModel

    @classmethod
    def fit(cls, bars: DataFrame, warehouse: Warehouse) -> VolumeModel:
        """Fit on ``bars`` and save the model in ``warehouse``."""
        means = (
            _compute_log_volumes(bars)
            .groupBy(*MARKET_KEY)
            .agg(avg("actual").alias("baseline"))
        )
        baselines = warehouse.store(BASELINES, means).read()
        regression = LinearModel.fit(
            _build_examples(bars, baselines),
            _build_features(),
            col("actual") - col("baseline"),
        )
        regression.save(warehouse)
        return cls(baselines, regression)

    @classmethod
    def load(cls, warehouse: Warehouse) -> VolumeModel:
        return cls(warehouse.read(BASELINES), LinearModel.load(warehouse))

    def score(self, bars: DataFrame) -> DataFrame:
        """Return ``actual``, ``baseline`` and ``predicted`` log volume for each traded bar of a market seen in training."""
        predicted = col("baseline") + self.regression.predict(_build_features())
        examples = _build_examples(bars, self.baselines)
        return examples.select(
            *MARKET_KEY,
            "agg_timestamp",
            "actual",
            "baseline",
            predicted.alias("predicted"),
        )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    train_until: Instant = "2024-02-29",
    model_dir: str | None = None,
) -> DataFrame:
    """Fit on the bars before ``train_until``, save the model in ``model_dir``, and forecast all later bars."""
    bars = read_bars(spark, data_dir, "volume_quot")
    is_training = col("agg_timestamp") < to_millis(train_until)
    model = VolumeModel.fit(
        bars.filter(is_training),
        Warehouse(spark, model_dir or new_scratch_path(spark, "volume")),
    )
    recent_bars = bars.filter(col("agg_timestamp") >= to_millis(train_until) - DAY_MS)
    return model.score(recent_bars).filter(~is_training)


def _compute_log_volumes(bars: DataFrame) -> DataFrame:
    return bars.filter(col("volume_quot") > 0).select(
        *MARKET_KEY, "agg_timestamp", ln("volume_quot").alias("actual")
    )


def _build_examples(bars: DataFrame, baselines: DataFrame) -> DataFrame:
    def add_rolling_means(df: DataFrame, window: WindowSpec) -> DataFrame:
        means = {
            name: avg("actual").over(
                window.rangeBetween(-max_lag * HOUR_MS, -min_lag * HOUR_MS)
            )
            for name, (max_lag, min_lag) in _LOOKBACKS.items()
        }
        return df.withColumns(means)

    return HOURLY_SERIES.look_around(
        _compute_log_volumes(bars), add_rolling_means, before=DAY_MS
    ).join(baselines, list(MARKET_KEY))


def _build_features() -> dict[str, Column]:
    angle = 2 * math.pi * pmod("agg_timestamp", lit(DAY_MS)) / DAY_MS
    deviations = {name: col(name) - col("baseline") for name in _LOOKBACKS}
    return {**deviations, "time_of_day_sin": sin(angle), "time_of_day_cos": cos(angle)}
