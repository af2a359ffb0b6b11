"""Cross-market models: common return factor loadings and market segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    ln,
    monotonically_increasing_id,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from wickline.analytics.bars import (
    MARKET_KEY,
    MIN_RETURNS,
    read_bars,
    read_returns,
    with_returns,
)
from wickline.functions.numbers import positive_or_null
from wickline.operators.spectral import leading_singular_vector
from wickline.session import cached, checkpoint_dataframe

NUM_SEGMENTS = 3

# A residual variance ratio above this may indicate a poor local optimum, so k-means is rerun with other seeds.
_TARGET_RESIDUAL_RATIO = 0.5
_MAX_KMEANS_RUNS = 8


def return_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's loading on the leading common factor of hourly returns, and its explained variance ratio.

    The factor is the leading singular vector of the uncentred hours-by-markets return matrix, with missing returns
    treated as 0 and each market scaled to unit L2 norm.
    """
    log_return = col("log_return")
    with cached(read_returns(spark, data_dir)) as returns:
        market_stats = returns.groupBy(*MARKET_KEY).agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("length"),
        )
        eligible_markets = market_stats.filter(
            (col("return_count") >= MIN_RETURNS) & (col("length") > 0)
        )
        # Checkpoint to keep the column ids stable, since a recomputed task could assign different ones.
        markets = checkpoint_dataframe(
            eligible_markets.withColumn("column", monotonically_increasing_id())
        )
        entries = returns.join(markets, list(MARKET_KEY)).select(
            col("agg_timestamp").alias("line"),
            "column",
            (log_return / col("length")).alias("value"),
        )
        loadings, explained_variance = leading_singular_vector(entries)
    explained_share = try_divide(lit(explained_variance), lit(markets.count()))
    return markets.join(loadings, "column").select(
        *MARKET_KEY,
        "return_count",
        col("weight").alias("loading"),
        explained_share.alias("explained_share"),
    )


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster markets into three k-means segments on standardised log volatility and log volume, numbered by ascending volume."""
    feature_cols = ("log_volatility", "log_volume")
    has_volatility = (count("log_return") >= MIN_RETURNS) & (
        F.min("log_return") < F.max("log_return")
    )
    markets = checkpoint_dataframe(
        with_returns(read_bars(spark, data_dir, "price_close", "volume_quot"))
        .groupBy(*MARKET_KEY)
        .agg(
            when(has_volatility, ln(stddev_samp("log_return"))).alias("log_volatility"),
            ln(avg(positive_or_null("volume_quot"))).alias("log_volume"),
        )
        .dropna()
    )
    stats = markets.agg(
        *(array(avg(name), stddev_pop(name)).alias(name) for name in feature_cols),
        count("*").alias("markets"),
        count_distinct(*feature_cols).alias("points"),
    ).first()
    if stats["points"] < 2:
        return markets.withColumn("segment", lit(0))

    standardised = [
        (col(name) - stats[name][0]) / (stats[name][1] or 1.0) for name in feature_cols
    ]
    points = markets.withColumn("features", array_to_vector(array(*standardised)))
    model = _fit_best_kmeans(
        points,
        min(NUM_SEGMENTS, stats["points"]),
        total_variance=len(feature_cols) * stats["markets"],
    )
    centres = [tuple(reversed(centre)) for centre in model.clusterCenters()]
    segment_ids = array(*(lit(sorted(centres).index(centre)) for centre in centres))
    return model.transform(points).select(
        *MARKET_KEY, *feature_cols, segment_ids[col("prediction")].alias("segment")
    )


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, total_variance: float
) -> KMeansModel:
    models = []
    for seed in range(_MAX_KMEANS_RUNS):
        models.append(
            KMeans(k=num_clusters, seed=seed, maxIter=100, solver="row").fit(points)
        )
        if models[-1].summary.trainingCost <= _TARGET_RESIDUAL_RATIO * total_variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
