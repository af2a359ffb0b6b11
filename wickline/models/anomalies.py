"""Compute an anomaly score for each bar to detect bad data.

Each bar is described by features that are independent of the market's price level. Training estimates each feature's
median and spread per market from quartiles, which are robust to outliers, and the covariance of the standardised
features across all markets. The score is the Mahalanobis distance, so a large move with a wide range and high volume
is less anomalous than the same move without them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    ln,
    percentile_approx,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from wickline.analytics.bars import HOURLY_SERIES, MARKET_KEY, read_bars
from wickline.functions.clock import HOUR_MS
from wickline.functions.numbers import finite_or_null
from wickline.operators.series import value_at
from wickline.schemas import DOUBLE, EVENT_MEASURES, TEXT, TableSpec, make_schema
from wickline.session import cached, new_scratch_path
from wickline.sources.tables import Warehouse

INPUT_MEASURES = (
    *EVENT_MEASURES["price"],
    "volume_base",
    "volume_quot",
    "oi_open",
    "funding_rate",
)
ANOMALY_THRESHOLD = 15.0

# Minimum spread per feature. Without this floor, any tick in a very quiet market would be an outlier.
_MIN_SPREADS = {
    "price_move": 1e-3,
    "opening_gap": 2e-3,
    "price_range": 1e-3,
    "outside_range": 1e-4,
    "volume": 0.25,
    "traded_price": 1e-3,
    "open_interest_move": 2e-3,
    "funding_rate": 1e-4,
}
_QUARTILE_ACCURACY = 200
_IQR_IN_SIGMAS = 1.349
_INLIER_MAX_SIGMAS = 6.0
_COVARIANCE_RIDGE = 0.25

_PROFILE_FIELDS = {
    f"{name}_{statistic}": DOUBLE
    for name in _MIN_SPREADS
    for statistic in ("median", "spread")
}
PROFILES = TableSpec(
    "profiles", make_schema(exchange=TEXT, market=TEXT, **_PROFILE_FIELDS)
)
COVARIANCE = TableSpec("covariance", make_schema(matrix=ArrayType(ArrayType(DOUBLE))))


@dataclass(frozen=True)
class AnomalyModel:
    """Per-market median and spread of each feature, and the covariance of the standardised features of inlier bars."""

    profiles: DataFrame
    covariance: np.ndarray

    @classmethod
    def fit(cls, bars: DataFrame, warehouse: Warehouse) -> AnomalyModel:
        """Fit on ``bars``, which may contain anomalies, and save the model in ``warehouse``."""
        with cached(_compute_features(bars)) as features:
            profiles = warehouse.store(PROFILES, _compute_profiles(features)).read()
            is_inlier = greatest(*map(F.abs, _MIN_SPREADS)) <= _INLIER_MAX_SIGMAS
            inliers = _standardise_features(features, profiles).filter(is_inlier)
            pairs = combinations_with_replacement(_MIN_SPREADS, 2)
            moments = inliers.selectExpr(
                *(f"coalesce(avg({left} * {right}), 0)" for left, right in pairs)
            ).first()
        upper = np.zeros((len(_MIN_SPREADS), len(_MIN_SPREADS)))
        upper[np.triu_indices_from(upper)] = moments
        covariance = (
            upper + np.triu(upper, 1).T + _COVARIANCE_RIDGE * np.eye(len(upper))
        )
        warehouse.store(
            COVARIANCE,
            warehouse.spark.createDataFrame(
                pa.table({"matrix": [covariance.tolist()]})
            ),
        )
        return cls(profiles, covariance)

    @classmethod
    def load(cls, warehouse: Warehouse) -> AnomalyModel:
        return cls(
            warehouse.read(PROFILES),
            np.array(warehouse.read(COVARIANCE).first()["matrix"]),
        )

    def score(self, bars: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
        """Return each bar's ``anomaly_score``, whether it exceeds ``threshold``, and its most extreme feature.

        A feature missing from the bar or its market's profile gets a z-score of 0.
        """
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        components = [
            sum(
                weight * col(name)
                for weight, name in zip(row, _MIN_SPREADS, strict=True)
                if weight
            )
            for row in np.tril(whitening).tolist()
        ]
        magnitudes = [
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in _MIN_SPREADS
        ]
        top_feature = greatest(*magnitudes)
        scored = _standardise_features(_compute_features(bars), self.profiles).select(
            *MARKET_KEY,
            "agg_timestamp",
            sqrt(sum(component * component for component in components)).alias(
                "anomaly_score"
            ),
            when(top_feature["size"] > 0, top_feature["name"]).alias("strongest_sign"),
        )
        return scored.withColumn("is_anomaly", col("anomaly_score") > threshold)


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit the anomaly model on all bars, save it in ``model_dir``, and score every bar."""
    bars = read_bars(spark, data_dir, *INPUT_MEASURES)
    return AnomalyModel.fit(
        bars, Warehouse(spark, model_dir or new_scratch_path(spark, "anomalies"))
    ).score(bars)


def _log(name: str) -> Column:
    """Return the natural log, mapping non-positive values to a large negative number so they become outliers, not nulls."""
    return ln(when(col(name) <= 0, 1e-30).otherwise(col(name)))


def _compute_features(bars: DataFrame) -> DataFrame:
    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_columns = {
            f"{name}_before": value_at(name, window, -HOUR_MS)
            for name in ("price_close", "oi_open")
        }
        return df.withColumns(lag_columns)

    log_open, log_close, log_high, log_low = map(_log, EVENT_MEASURES["price"])
    # An hour without trades is valid, and an invalid value in the previous hour should not penalise the current bar.
    has_no_trades = (col("volume_base") == 0) & (col("volume_quot") == 0)
    features = {
        "price_move": log_close - log_open,
        "opening_gap": log_open - ln("price_close_before"),
        "price_range": log_high - log_low,
        "outside_range": greatest(
            log_open - log_high,
            log_close - log_high,
            log_low - log_open,
            log_low - log_close,
            lit(0.0),
        ),
        "volume": when(has_no_trades, None).otherwise(_log("volume_quot")),
        "traded_price": when(
            ~has_no_trades,
            _log("volume_quot") - _log("volume_base") - (log_open + log_close) / 2,
        ),
        "open_interest_move": _log("oi_open") - ln("oi_open_before"),
        "funding_rate": col("funding_rate"),
    }
    with_lags = HOURLY_SERIES.look_around(bars, add_lag_columns, before=HOUR_MS)
    return with_lags.select(
        *MARKET_KEY,
        "agg_timestamp",
        *(finite_or_null(expr).alias(name) for name, expr in features.items()),
    )


def _compute_profiles(features: DataFrame) -> DataFrame:
    aggregates = []
    for name, min_spread in _MIN_SPREADS.items():
        quartiles = percentile_approx(name, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
        spread = greatest(
            (quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS, lit(min_spread)
        )
        aggregates += [
            quartiles[1].alias(f"{name}_median"),
            spread.alias(f"{name}_spread"),
        ]
    return features.groupBy(*MARKET_KEY).agg(*aggregates)


def _standardise_features(features: DataFrame, profiles: DataFrame) -> DataFrame:
    z_scores = [
        f"coalesce(({name} - {name}_median) / {name}_spread, 0) AS {name}"
        for name in _MIN_SPREADS
    ]
    return features.join(profiles, list(MARKET_KEY), "left").selectExpr(
        *MARKET_KEY, "agg_timestamp", *z_scores
    )
