"""Co-movement of cash-market tickers: breadth, betas, correlations and common factors."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    desc,
    expr,
    product,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from quotemart.analytics.bars import (
    close_ratio,
    daily_bars,
    compute_log_returns,
    number_sessions,
)
from quotemart.functions.numbers import exact_total
from quotemart.operators.joins import broadcast_daily
from quotemart.operators.order_statistics import compute_daily_median
from quotemart.operators.svd import leading_singular_vectors
from quotemart.schema import DATE, TICKER, VOLUME, Table
from quotemart.scratch import materialize, scratch_scope
from quotemart.session import run_concurrently
from quotemart.sources.warehouse import Warehouse

MIN_RETURNS = 20

FACTORS = Table(
    "return_factors",
    {"factor": "int", "singular_value": "double", "explained_share": "double"},
    ("factor",),
)
# Each series has unit norm. A ticker's loading is the projection of its standardised returns onto the series.
FACTOR_SERIES = Table(
    "factor_series",
    {"factor": "int", DATE: "date", "value": "double"},
    ("factor", DATE),
)
FACTOR_LOADINGS = Table(
    "factor_loadings",
    {TICKER: "string", "factor": "int", "loading": "double"},
    (TICKER, "factor"),
)


def _has_variance(column: str) -> Column:
    # Compare min and max: merging partial aggregates can give a constant column a nonzero variance.
    return F.min(column) < F.max(column)


def _correlation(x: str, y: str) -> Column:
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(_has_variance(x) & _has_variance(y), pearson)


def compute_breadth_index(stage: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Count advancing, declining and unchanged tickers per session, and chain median close ratios into an index."""
    ratios = (
        daily_bars(stage)
        .select(DATE, close_ratio().alias("ratio"))
        .filter("ratio IS NOT NULL")
    )
    breadth = ratios.groupBy(DATE).agg(
        expr("count_if(ratio > 1) AS advancing"),
        expr("count_if(ratio < 1) AS declining"),
        expr("count_if(ratio = 1) AS unchanged"),
    )
    index_level = product("median_ratio").over(Window.orderBy(DATE)) * base_level
    medians = compute_daily_median(ratios, DATE, "ratio", "median_ratio")
    return breadth.join(medians, DATE).withColumn("index_level", index_level)


def compute_market_betas(stage: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit an OLS regression of each ticker's log returns on the daily median log return."""
    returns = compute_log_returns(daily_bars(stage))
    market_returns = compute_daily_median(returns, DATE, "log_return", "market")
    beta = when(
        _has_variance("market"),
        try_divide(covar_pop("log_return", "market"), var_pop("market")),
    )
    return (
        returns.join(broadcast_daily(market_returns), DATE)
        .groupBy(TICKER)
        .agg(
            count("*").alias("n_returns"),
            beta.alias("beta"),
            (avg("log_return") - beta * avg("market")).alias("alpha"),
            (_correlation("log_return", "market") ** 2).alias("r_squared"),
        )
        .filter(col("n_returns") >= min_returns)
    )


def compute_top_ticker_correlations(
    stage: DataFrame, top_n: int = 20, min_days: int = MIN_RETURNS
) -> DataFrame:
    """Correlate every ticker's log returns with those of each of the `top_n` tickers by volume.

    The top tickers' returns (at most `top_n` rows per calendar day) are broadcast. The aggregation
    reuses the returns' existing partitioning by ticker, so the joined pairs are never shuffled.
    """
    volumes = (
        daily_bars(stage, VOLUME)
        .groupBy(TICKER)
        .agg(exact_total(VOLUME).alias("total_volume"))
    )
    top_tickers = (
        volumes.orderBy(desc("total_volume"), TICKER).limit(top_n).select(TICKER)
    )
    bars = daily_bars(stage)
    top_returns = compute_log_returns(bars.join(broadcast(top_tickers), TICKER)).toDF(
        "leader", DATE, "leader_return"
    )
    return (
        compute_log_returns(bars)
        .join(broadcast_daily(top_returns), DATE)
        .filter(f"{TICKER} <> leader")
        .groupBy(TICKER, "leader")
        .agg(
            count("*").alias("n_days"),
            _correlation("log_return", "leader_return").alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def compute_standardised_returns(
    stage: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Convert log returns to per-ticker z-scores (`z`), dropping tickers with too few or constant returns."""
    window = Window.partitionBy(TICKER)
    log_return = col("log_return")
    is_eligible = (count("*").over(window) >= min_returns) & (
        F.min(log_return).over(window) < F.max(log_return).over(window)
    )
    z_score = when(
        is_eligible,
        try_divide(
            log_return - avg(log_return).over(window),
            stddev_pop(log_return).over(window),
        ),
    )
    return (
        compute_log_returns(daily_bars(stage))
        .select(TICKER, DATE, z_score.alias("z"))
        .filter("z IS NOT NULL")
    )


@scratch_scope()
def fit_factor_model(
    warehouse: Warehouse, stage: DataFrame, n_factors: int = 5
) -> None:
    """Run a truncated SVD on the ticker-by-date matrix of standardised returns, treating missing values as 0.

    Saves the factors' singular values and explained variance, their daily series and every ticker's loadings.
    """
    spark = warehouse.spark
    z_scores = materialize(compute_standardised_returns(stage))
    n_sessions, sum_of_squares = z_scores.agg(
        count_distinct(DATE), expr("sum(z * z)")
    ).first()
    sessions = broadcast_daily(number_sessions(z_scores))
    matrix = (
        z_scores.join(sessions, DATE)
        .groupBy(TICKER)
        .agg(collect_list(struct("session", "z")).alias("row"))
        .selectExpr("row.session AS positions", "row.z AS entries")
    )
    singular_values, singular_vectors = leading_singular_vectors(
        matrix, n_sessions, n_factors
    )

    factor_data = {
        "factor": pa.array(range(1, len(singular_values) + 1), pa.int32()),
        "singular_value": singular_values,
        "explained_share": singular_values**2 / (sum_of_squares or 1),
        "series": pa.array(list(singular_vectors.T), pa.list_(pa.float64())),
    }
    factors = spark.createDataFrame(pa.table(factor_data))
    series = factors.selectExpr(
        "factor", "posexplode(series) AS (session, value)"
    ).join(sessions, "session")
    projections = z_scores.join(broadcast_daily(series), DATE).groupBy(TICKER, "factor")
    with warehouse.transaction() as transaction:
        run_concurrently(
            spark,
            lambda: transaction.replace(FACTORS, factors.coalesce(1)),
            lambda: transaction.replace(FACTOR_SERIES, series),
            lambda: transaction.replace(
                FACTOR_LOADINGS, projections.agg(expr("sum(z * value) AS loading"))
            ),
        )
