"""Forecast next-session volume for cash-market tickers.

Log volume is noisy around a slowly moving level. The model starts from the ticker's long-run mean
and adjusts it towards the previous session and recent moving averages, with weights fitted across all tickers.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    least,
    lit,
    log,
    row_number,
    try_divide,
)

from quotemart.analytics.bars import daily_bars, ticker_window
from quotemart.schema import DATE, TICKER, VOLUME, Table
from quotemart.sources.warehouse import Warehouse

MIN_HISTORY = 5
VOLUME_MODEL = Table(
    "volume_model", {"term": "string", "weight": "double"}, key=("term",)
)

_LOOKBACK_BARS = (5, 20, 60)
_TERMS = {
    "intercept": "1D",
    "last": "baseline - level",
    **{f"mean_{n}": f"mean_{n} - level" for n in _LOOKBACK_BARS},
}
# Keeps the system solvable, and predictions near the long-run mean, when there are few training bars.
_RIDGE_PENALTY = 10.0


def build_volume_features(stage: DataFrame) -> DataFrame:
    """Return each traded bar's log volume (`actual`) with features built only from the ticker's earlier bars."""
    window = ticker_window()
    bars = (
        daily_bars(stage, VOLUME)
        .filter(f"{VOLUME} > 0")
        .select(TICKER, DATE, log(VOLUME).alias("actual"))
    )
    lagged = bars.withColumns(
        {
            "baseline": lag("actual").over(window),
            "n_earlier": row_number().over(window) - 1,
            "sum_earlier": F.sum("actual").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    means = {"level": try_divide("sum_earlier", "n_earlier")}
    for n in _LOOKBACK_BARS:
        rolling_sum = col("sum_earlier") - coalesce(
            lag("sum_earlier", n).over(window), lit(0.0)
        )
        means[f"mean_{n}"] = try_divide(rolling_sum, least("n_earlier", lit(n)))
    return lagged.withColumns(means).filter(col("n_earlier") >= MIN_HISTORY)


@dataclass(frozen=True)
class VolumeModel:
    """Linear model of log volume with one weight per term."""

    weights: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> VolumeModel:
        """Fit a ridge regression via the normal equations, computed in a single aggregation."""
        terms_and_target = [*_TERMS.values(), "actual - level"]
        product_aggs = (
            f"coalesce(sum(({x}) * ({y})), 0)"
            for x in _TERMS.values()
            for y in terms_and_target
        )
        cross_products = np.reshape(
            features.selectExpr(*product_aggs).first(),
            (len(_TERMS), len(terms_and_target)),
        )
        weights = np.linalg.solve(
            cross_products[:, :-1] + _RIDGE_PENALTY * np.eye(len(_TERMS)),
            cross_products[:, -1],
        )
        # Round for reproducibility: the last digits depend on the summation order across tasks.
        return cls(dict(zip(_TERMS, weights.round(6).tolist())))

    @classmethod
    def load(cls, warehouse: Warehouse) -> VolumeModel:
        return cls(dict(warehouse.read(VOLUME_MODEL).collect()))

    def save(self, warehouse: Warehouse) -> None:
        weights = pa.table(
            {"term": list(self.weights), "weight": list(self.weights.values())}
        )
        with warehouse.transaction() as transaction:
            transaction.replace(
                VOLUME_MODEL, warehouse.spark.createDataFrame(weights).coalesce(1)
            )

    def predict(self, features: DataFrame) -> DataFrame:
        """Return each bar's `predicted` and `actual` log volume, with the previous bar's as `baseline`."""
        predicted = col("level") + sum(
            expr(term) * self.weights[name] for name, term in _TERMS.items()
        )
        return features.select(
            TICKER, DATE, "actual", "baseline", predicted.alias("predicted")
        )


def forecast_volumes(
    warehouse: Warehouse, stage: DataFrame, start_date: date
) -> DataFrame:
    """Fit and save a model on bars before `start_date`, and predict every bar on or after it."""
    model = VolumeModel.fit(build_volume_features(stage.filter(col(DATE) < start_date)))
    model.save(warehouse)
    return model.predict(build_volume_features(stage).filter(col(DATE) >= start_date))
