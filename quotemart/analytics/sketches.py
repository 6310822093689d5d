"""Approximate aggregates using sketches, whose size does not depend on the number of quotes or tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    year,
)

from quotemart.functions.predicates import all_not_null
from quotemart.schema import COMPANY, DATE, MARKET, TICKER, VOLUME, Table
from quotemart.sources.warehouse import Warehouse

# 2^15 HyperLogLog registers: a standard error of 0.6% in 32 KB.
_HLL_PRECISION = 15
# A KLL sketch of this size has a rank error below 0.1% of the row count.
_KLL_SIZE = 4_096
# A frequent-items sketch of this size has a count error below 0.05% of the row count.
_MAX_TRACKED_NAMES = 8_192
_NAME_COUNT_ERROR = 0.0005

TICKER_SKETCHES = Table(
    "monthly_ticker_sketches",
    {"year": "int", "month": "int", "n_quotes": "bigint", "tickers": "binary"},
    key=("year", "month"),
)


def store_ticker_sketches(warehouse: Warehouse, stage: DataFrame) -> None:
    """Store each month's quote count and a HyperLogLog sketch of its distinct tickers."""
    monthly_sketches = (
        stage.filter(all_not_null(TICKER, DATE))
        .groupBy(year(DATE).alias("year"), month(DATE).alias("month"))
        .agg(
            count("*").alias("n_quotes"),
            hll_sketch_agg(TICKER, _HLL_PRECISION).alias("tickers"),
        )
    )
    with warehouse.transaction() as transaction:
        transaction.replace(TICKER_SKETCHES, monthly_sketches)


def estimate_active_tickers(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct tickers per month (yyyy-MM), year (yyyy) and overall ('all')."""
    periods = "array(format_string('%04d-%02d', year, month), format_string('%04d', year), 'all')"
    return (
        sketches.selectExpr(f"explode({periods}) AS period", "n_quotes", "tickers")
        .groupBy("period")
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("approx_tickers"),
        )
    )


def estimate_volume_quantiles(
    stage: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of volume per quote, by year and market. Each estimate is an observed value.

    `percentile_approx` would not guarantee that, as it loses precision converting large bigints to doubles.
    """
    sketches = (
        stage.filter(all_not_null(DATE, MARKET, VOLUME))
        .groupBy(year(DATE).alias("year"), MARKET)
        .agg(
            count("*").alias("n_quotes"),
            kll_sketch_agg_bigint(VOLUME, _KLL_SIZE).alias("volumes"),
        )
    )
    quantiles = {
        f"p{p}": kll_sketch_get_quantile_bigint("volumes", lit(p / 100))
        for p in percentiles
    }
    return sketches.withColumns(quantiles).drop("volumes")


def find_frequent_companies(stage: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find companies with at least `min_share` of a year's quotes. May include false positives just below it."""
    if min_share <= 2 * _NAME_COUNT_ERROR:
        raise ValueError(f"min_share must be above {2 * _NAME_COUNT_ERROR}")
    cutoff = min_share - _NAME_COUNT_ERROR
    n_candidates = min(int(1 / (cutoff - _NAME_COUNT_ERROR)) + 1, _MAX_TRACKED_NAMES)
    return (
        stage.filter(all_not_null(DATE, COMPANY))
        .groupBy(year(DATE).alias("year"))
        .agg(
            count("*").alias("year_quotes"),
            expr(
                f"approx_top_k({COMPANY}, {n_candidates}, {_MAX_TRACKED_NAMES}) AS names"
            ),
        )
        .selectExpr(
            "year", "year_quotes", f"inline(names) AS ({COMPANY}, approx_quotes)"
        )
        .filter(col("approx_quotes") >= cutoff * col("year_quotes"))
        .select("year", COMPANY, "year_quotes", "approx_quotes")
    )
