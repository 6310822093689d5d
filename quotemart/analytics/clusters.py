"""K-means clustering of cash-market tickers by liquidity."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, log, percentile_approx, stddev_pop

from quotemart.analytics.bars import daily_bars
from quotemart.operators.kmeans import Centroids, fit_centroids, nearest_centroid
from quotemart.schema import CLOSE, TICKER, TRADES, VOLUME, Table
from quotemart.scratch import materialize
from quotemart.sources.warehouse import Warehouse

FEATURES = {"log_volume": VOLUME, "log_trades": TRADES, "log_price": CLOSE}

# Single-row table. Features are scaled as (value - mean) * weight, and centroids are in scaled units.
CLUSTER_MODEL = Table(
    "liquidity_model",
    {
        "means": "array<double>",
        "weights": "array<double>",
        "centres": "array<array<double>>",
    },
)

_SCALED_COLUMNS = [f"scaled_{feature}" for feature in FEATURES]


def liquidity_features(stage: DataFrame) -> DataFrame:
    """Compute each ticker's mean log volume, log trades and log close over bars with trading activity."""
    traded_bars = daily_bars(stage, VOLUME, TRADES).filter(
        f"{VOLUME} > 0 AND {TRADES} > 0"
    )
    return traded_bars.groupBy(TICKER).agg(
        *(avg(log(column)).alias(name) for name, column in FEATURES.items())
    )


def _scale_features(
    features: DataFrame, means: list[float], weights: list[float]
) -> DataFrame:
    scaled = [
        (col(name) - mean) * weight
        for name, mean, weight in zip(FEATURES, means, weights)
    ]
    return features.withColumns(dict(zip(_SCALED_COLUMNS, scaled)))


@dataclass(frozen=True)
class LiquidityModel:
    """Feature scaling parameters and cluster centroids."""

    means: list[float]
    weights: list[float]
    centres: Centroids

    @classmethod
    def fit(cls, features: DataFrame, k: int = 4) -> LiquidityModel:
        """Scale features to unit variance and run k-means, initialised from `k` volume quantile buckets."""
        means, stddevs, quantiles = features.agg(
            array(*map(avg, FEATURES)),
            array(*map(stddev_pop, FEATURES)),
            percentile_approx("log_volume", [bucket / k for bucket in range(1, k)]),
        ).first()
        if quantiles is None:
            origin = [0.0] * len(FEATURES)
            return cls(origin, origin, [tuple(origin)])
        # Use a tolerance: rounding in the per-ticker means can give a constant feature a tiny nonzero variance.
        weights = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
        volume_bucket = sum(
            (col("log_volume") > quantile).cast("int") for quantile in quantiles
        )
        return cls(
            means,
            weights,
            fit_centroids(
                _scale_features(features, means, weights),
                _SCALED_COLUMNS,
                volume_bucket,
                k,
            ),
        )

    @classmethod
    def load(cls, warehouse: Warehouse) -> LiquidityModel:
        means, weights, centroids = warehouse.read(CLUSTER_MODEL).first()
        return cls(means, weights, list(map(tuple, centroids)))

    def save(self, warehouse: Warehouse) -> None:
        model_df = warehouse.spark.createDataFrame(pa.Table.from_pylist([vars(self)]))
        with warehouse.transaction() as transaction:
            transaction.replace(CLUSTER_MODEL, model_df)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the index of the nearest centroid as `cluster`."""
        cluster = nearest_centroid(_SCALED_COLUMNS, self.centres).cluster
        return _scale_features(features, self.means, self.weights).select(
            *features.columns, cluster.alias("cluster")
        )


def cluster_tickers(warehouse: Warehouse, stage: DataFrame, k: int = 4) -> DataFrame:
    """Fit and save a model with `k` clusters, and return each ticker's features and cluster."""
    features = materialize(liquidity_features(stage))
    model = LiquidityModel.fit(features, k)
    model.save(warehouse)
    return model.assign(features)
