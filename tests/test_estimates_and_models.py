"""Tests with no exact SQL reference: approximation error bounds, and models on held-out rows and injected anomalies."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import HOUR, T0, assert_same_rows, run_sql, values, write_table
from wickline.analytics.bars import read_bars
from wickline.analytics.single_market import return_quantiles
from wickline.models import anomalies, factors, taker_share, volume
from wickline.models.linear import LinearModel
from wickline.operators import spectral
from wickline.operators.fragments_sql import BARS, CURRENT_AGGREGATES, RETURNS
from wickline.plans import profiling, profiling_sql
from wickline.schemas import AGGREGATES, EVENT_MEASURES, EVENTS
from wickline.session import session_settings

TRAIN_UNTIL = T0 - 24 * HOUR
KEY = ["exchange", "market", "agg_timestamp"]


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, levels, sorted_values, slack):
    def at_rank(rank):
        return sorted_values[min(max(rank, 1), len(sorted_values)) - 1]

    assert list(estimates) == sorted(estimates)
    for estimate, q in zip(estimates, levels, strict=True):
        low = at_rank(math.floor((q - slack) * len(sorted_values)))
        high = at_rank(math.ceil((q + slack) * len(sorted_values)))
        assert low - 1e-12 <= estimate <= high + 1e-12


def write_closes(output_dir, returns_by_market):
    rows = [
        {
            "exchange": "bybit",
            "market": market,
            "agg_timestamp": hour * HOUR,
            "price_close": close,
            "volume_quot": 5.0,
        }
        for market, returns in returns_by_market.items()
        for hour, close in enumerate(np.exp(np.cumsum([0, *returns])))
    ]
    return write_table(output_dir, AGGREGATES, rows)


def test_write_lag_quantiles_are_within_rank_error(spark, data_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(data_dir, profiling_sql.SORTED_WRITE_LAGS).to_pylist()
    )
    for row, (exchange, event, lags) in zip(
        values(profiling.write_lag_quantiles(spark, data_dir)), exact, strict=True
    ):
        assert (*row[:3], row[-1]) == (exchange, event, len(lags), lags[-1])
        assert_quantiles(row[3:6], [0.5, 0.9, 0.99], lags, slack=0.002)


def test_return_quantiles_are_within_rank_error(spark, data_dir):
    returns_by_market = (
        run_sql(data_dir, f"FROM {RETURNS}").to_pandas().groupby(KEY[:2])["log_return"]
    )
    for row, (market, returns) in zip(
        values(return_quantiles(spark, data_dir)), returns_by_market, strict=True
    ):
        assert row[:3] == (*market, len(returns))
        assert (row[3], row[-1]) == pytest.approx((returns.min(), returns.max()))
        assert_quantiles(
            row[4:8], [0.01, 0.05, 0.95, 0.99], sorted(returns), slack=0.005
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = values(run_sql(data_dir, profiling_sql.EXACT_DISTINCT_KEYS))
    for row, exact in zip(
        values(profiling.distinct_event_keys(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert row[:3] == exact[:3]
        assert row[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_high_cardinality_distinct_counts_ignore_duplicates_and_partitioning(
    spark, work
):
    def estimate_distinct_counts(copies, num_partitions):
        events_df = spark.range(0, 90_000 * copies, 1, num_partitions).selectExpr(
            "'oi' AS event",
            "'bybit' AS exchange",
            "string(id % 90000) AS market",
            "id % 2 * 86400000 AS event_timestamp",
        )
        work.store(EVENTS, events_df.to(EVENTS.schema))
        return values(profiling.distinct_event_keys(spark, work.root).drop("row_count"))

    baseline = estimate_distinct_counts(copies=1, num_partitions=1)
    assert baseline[1][2:] == pytest.approx((45_000, 45_000, 90_000), rel=0.03)
    assert estimate_distinct_counts(copies=3, num_partitions=5) == baseline


def assert_leading_singular_vector(loadings_df, data_dir):
    returns = run_sql(data_dir, f"FROM {RETURNS}").to_pandas()
    matrix = returns.pivot(
        index="agg_timestamp", columns=KEY[:2], values="log_return"
    ).sort_index(axis=1)
    matrix = matrix.loc[:, (matrix.count() >= 24) & (matrix.abs().max() > 0)]
    filled = matrix.fillna(0).to_numpy()
    _, singular_values, vt = np.linalg.svd(
        filled / np.linalg.norm(filled, axis=0), full_matrices=False
    )

    rows = values(loadings_df)
    assert [row[:3] for row in rows] == [
        (*market, count) for market, count in matrix.count().items()
    ]
    assert [row[3] for row in rows] == pytest.approx(
        vt[0] * np.sign(vt[0].sum()), abs=1e-8
    )
    assert [row[4] for row in rows] == pytest.approx(
        [singular_values[0] ** 2 / len(rows)] * len(rows)
    )


def test_factor_loadings_match_dense_svd(spark, data_dir):
    assert_leading_singular_vector(
        factors.return_factor_loadings(spark, data_dir), data_dir
    )


def test_close_singular_values_converge_across_restarts_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(spectral, "_MAX_BASIS", 8)
    monkeypatch.setattr(spectral, "_MAX_PASSES", 20)
    u, _, vt = np.linalg.svd(
        np.random.default_rng(0).normal(size=(40, 30)), full_matrices=False
    )
    matrix = u * [1, 0.999, *np.linspace(0.4, 0.1, 28)] @ vt
    entries = [
        (row, column, float(value)) for (row, column), value in np.ndenumerate(matrix)
    ]
    entries = spark.createDataFrame(entries, "line int, column int, value double")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        vector, singular_value = spectral.leading_singular_vector(entries)
    assert singular_value == pytest.approx(1)
    assert [weight for _, weight in values(vector)] == pytest.approx(
        vt[0] * np.sign(vt[0].sum()), abs=1e-7
    )


def test_segments_are_compact_clusters_ordered_by_volume(spark, data_dir):
    actual = factors.market_segments(spark, data_dir).toArrow()
    features_sql = f"""
        SELECT exchange, market, ln(stddev_samp(log_return)) AS log_volatility,
            ln(avg(volume_quot) FILTER (volume_quot > 0)) AS log_volume
        FROM {BARS} LEFT JOIN {RETURNS} USING (exchange, market, agg_timestamp) GROUP BY 1, 2
        HAVING count(log_return) >= 24 AND min(log_return) < max(log_return) AND max(volume_quot) > 0
    """
    assert_same_rows(actual.drop_columns("segment"), run_sql(data_dir, features_sql))

    points, segments = (
        np.column_stack([actual["log_volatility"], actual["log_volume"]]),
        actual["segment"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(3)]
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_fewer_markets_than_segments(spark, tmp_path):
    data_dir = write_closes(
        tmp_path, {"only": [0.01, -0.01] * 12, "too short": [0.01, -0.01]}
    )
    assert values(factors.market_segments(spark, data_dir), "market", "segment") == [
        ("only", 0)
    ]


def test_volume_forecast_covers_held_out_bars_of_markets_seen_in_training(
    spark, data_dir
):
    holdout_sql = f"""
        WITH traded AS (
            SELECT exchange, market, agg_timestamp, ln(volume_quot) AS actual FROM {BARS} WHERE volume_quot > 0
        )
        FROM traded JOIN (
            SELECT exchange, market, avg(actual) AS baseline
            FROM traded WHERE agg_timestamp < {TRAIN_UNTIL} GROUP BY 1, 2
        ) USING (exchange, market)
        WHERE agg_timestamp >= {TRAIN_UNTIL}
    """
    forecast = volume.volume_forecast(spark, data_dir).toArrow()
    assert_same_rows(forecast.drop_columns("predicted"), run_sql(data_dir, holdout_sql))
    assert np.isfinite(forecast["predicted"]).all()


def test_volume_forecast_beats_baseline_without_lookahead_bias(spark, sample_dir, work):
    forecast_df = volume.volume_forecast(spark, sample_dir, model_dir=work.root)
    mae = forecast_df.selectExpr(
        "avg(abs(predicted - actual))", "avg(abs(baseline - actual))"
    ).first()
    assert mae[0] < mae[1]

    time_col = col("agg_timestamp")
    cutoff = TRAIN_UNTIL + 5 * HOUR
    bars = read_bars(spark, sample_dir, "volume_quot")
    perturbed_df = bars.withColumn(
        "volume_quot", col("volume_quot") * when(time_col >= cutoff, 1000).otherwise(1)
    )
    rescored_df = (
        volume.VolumeModel.load(work)
        .score(perturbed_df)
        .where(time_col.between(TRAIN_UNTIL, cutoff))
    )
    assert_same_rows(
        rescored_df.drop("actual"), forecast_df.where(time_col <= cutoff).drop("actual")
    )


_SHARES = f"""(
    SELECT exchange, market, agg_timestamp, volume_quot_buy_taker / volume_quot AS reported,
        IF(reported BETWEEN 0 AND 1, 'test', 'imputed') AS row_role,
        IF(row_role = 'test', reported, NULL) AS actual_share,
        row_role = 'test' AND agg_timestamp < {TRAIN_UNTIL} AS is_training
    FROM {BARS} WHERE price_open > 0 AND price_close > 0 AND volume_quot > 0
)"""


def test_taker_shares_are_predicted_for_all_non_training_bars(spark, data_dir):
    actual = taker_share.taker_share_imputation(spark, data_dir).toArrow()
    expected = run_sql(
        data_dir,
        f"SELECT * EXCLUDE (reported, is_training) FROM {_SHARES} WHERE NOT is_training",
    )
    assert_same_rows(actual.drop_columns("predicted_share"), expected)
    assert all(0 <= share <= 1 for share in actual["predicted_share"].to_pylist())


def test_taker_share_model_beats_mean_on_held_out_bars_and_is_saved(
    spark, sample_dir, work
):
    [(mean,)] = values(
        run_sql(
            sample_dir, f"SELECT avg(actual_share) FROM {_SHARES} WHERE is_training"
        )
    )
    shares_df = taker_share.taker_share_imputation(
        spark, sample_dir, model_dir=work.root
    )
    mae = shares_df.selectExpr(
        "avg(abs(predicted_share - actual_share))", f"avg(abs({mean} - actual_share))"
    ).first()
    assert mae[0] <= 0.9 * mae[1]

    bars = read_bars(spark, sample_dir, *EVENT_MEASURES["price"]).join(
        shares_df, KEY, "left_semi"
    )
    rescored_df = bars.select(
        *KEY,
        taker_share.predicted_share(LinearModel.load(work)).alias("predicted_share"),
    )
    assert_same_rows(rescored_df, shares_df.select(*KEY, "predicted_share"))


def test_every_bar_gets_a_finite_anomaly_score(spark, hostile_dir):
    scores = anomalies.bar_anomaly_scores(spark, hostile_dir).toArrow()
    assert values(scores, *KEY) == values(run_sql(hostile_dir, f"FROM {BARS}"), *KEY)
    assert np.isfinite(scores["anomaly_score"]).all()


def test_injected_anomalies_are_flagged_with_few_false_positives(
    spark, sample_dir, tmp_path, work
):
    bars = run_sql(sample_dir, f"FROM {CURRENT_AGGREGATES} ORDER BY ALL").to_pylist()
    # Inject synthetic corruptions: a misplaced decimal point, wrong units, a zeroed value, a flipped sign.
    faults = [
        ("price_close", 10),
        ("price_low", 0),
        ("volume_base", 1000),
        ("volume_quot", -1),
        ("price_high", 0.8),
    ]
    complete_bars = [bar for bar in bars if all(bar[column] for column, _ in faults)]
    corrupted_keys = set()
    for bar, (column, factor) in zip(
        Random(2).sample(complete_bars, 40), faults * 8, strict=True
    ):
        bar[column] *= factor
        corrupted_keys.add(tuple(bar[key_col] for key_col in KEY))
    data_dir = write_table(tmp_path / "faulty", AGGREGATES, bars)

    scores_df = anomalies.bar_anomaly_scores(spark, data_dir, model_dir=work.root)
    flagged_keys = set(values(scores_df.where("is_anomaly"), *KEY))
    assert corrupted_keys <= flagged_keys
    assert len(flagged_keys - corrupted_keys) <= 0.02 * len(bars)
    saved_model = anomalies.AnomalyModel.load(work)
    assert_same_rows(
        saved_model.score(read_bars(spark, data_dir, *anomalies.INPUT_MEASURES)),
        scores_df,
    )
