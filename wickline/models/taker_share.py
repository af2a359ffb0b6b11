"""Impute the taker buy share of volume where an exchange does not report it.

Taker buying pushes the price up, so the share is learned from the shape of the candle alone. The share is bounded while
returns are not, so returns are transformed with tanh at several scales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, ln, tanh, try_divide, when

from wickline.analytics.bars import MARKET_KEY, read_bars
from wickline.functions.clock import Instant, to_millis
from wickline.functions.numbers import all_positive, clamp, positive_or_null
from wickline.models.linear import LinearModel
from wickline.schemas import EVENT_MEASURES
from wickline.session import new_scratch_path
from wickline.sources.tables import Warehouse

_RETURN_SCALES = {"small_move": 0.002, "medium_move": 0.01, "large_move": 0.05}


def predicted_share(model: LinearModel) -> Column:
    """Predict the taker buy share from a row's OHLC prices. Use :meth:`LinearModel.load` to load a saved model."""
    return clamp(model.predict(_build_features()), 0.0, 1.0)


def taker_share_imputation(
    spark: SparkSession,
    data_dir: str,
    train_until: Instant = "2024-02-29",
    model_dir: str | None = None,
) -> DataFrame:
    """Fit on the reported shares before ``train_until``, save the model in ``model_dir``, and score all other bars.

    ``row_role`` is ``test`` for later bars with a reported share and ``imputed`` for any bar without one.
    """
    bars = read_bars(
        spark,
        data_dir,
        *EVENT_MEASURES["price"],
        "volume_quot",
        "volume_quot_buy_taker",
    )
    reported_share = try_divide("volume_quot_buy_taker", "volume_quot")
    traded_bars = bars.filter(all_positive("price_open", "price_close", "volume_quot"))
    shares = traded_bars.withColumn(
        "actual_share", when(reported_share.between(0, 1), reported_share)
    )
    is_reported = col("actual_share").isNotNull()
    is_training = is_reported & (col("agg_timestamp") < to_millis(train_until))

    model = LinearModel.fit(
        shares.filter(is_training), _build_features(), col("actual_share"), prior=0.5
    )
    model.save(Warehouse(spark, model_dir or new_scratch_path(spark, "taker-share")))
    return shares.filter(~is_training).select(
        *MARKET_KEY,
        "agg_timestamp",
        when(is_reported, "test").otherwise("imputed").alias("row_role"),
        "actual_share",
        predicted_share(model).alias("predicted_share"),
    )


def _build_features() -> dict[str, Column]:
    price_open = col("price_open")
    price_close = col("price_close")
    returns = {
        name: tanh(ln(price_close / price_open) / scale)
        for name, scale in _RETURN_SCALES.items()
    }
    return {
        **returns,
        "body": clamp(
            (price_close - price_open)
            / positive_or_null(col("price_high") - col("price_low")),
            -1.0,
            1.0,
        ),
    }
