"""Market analytics on a dataset's staged quotes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemart.analytics import (
    adjustments,
    anomalies,
    clusters,
    derivatives,
    forecast,
    lineage,
    market,
    momentum,
    prices,
    sketches,
    volumes,
)
from quotemart.queries import inputs


def market_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trading totals by market and calendar period, with subtotals and a grand total."""
    return volumes.build_market_rollup(inputs.read_fact(spark, data_dir))


def category_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bulletin category's share of yearly volume."""
    return volumes.compute_category_shares(inputs.read_fact(spark, data_dir))


def monthly_company_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most traded companies per month, with their previous month's rank."""
    return volumes.get_monthly_top_companies(
        inputs.read_fact(spark, data_dir), inputs.read_companies(spark, data_dir)
    )


def company_yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session, ticker and trade counts, volume and growth per company and year."""
    return volumes.compute_company_yearly_activity(
        inputs.read_fact(spark, data_dir), inputs.read_companies(spark, data_dir)
    )


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure volume concentration across tickers per market and year."""
    return volumes.compute_volume_concentration(inputs.read_fact(spark, data_dir))


def top_priced_tickers_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three tickers by unit price in each share class."""
    return prices.get_top_unit_prices(inputs.read_stage(spark, data_dir))


def ticker_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading frequency, median volume and median spread per cash ticker and year."""
    return prices.compute_ticker_liquidity(inputs.read_stage(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly OHLCV bars for each cash ticker."""
    return prices.build_monthly_bars(inputs.read_stage(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative returns for each cash ticker."""
    return prices.compute_daily_returns(inputs.read_stage(spark, data_dir))


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-session moving average and volatility and the 52-week range for each daily bar."""
    return prices.compute_rolling_statistics(inputs.read_stage(spark, data_dir))


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-session and 26-session exponential moving averages for each daily bar."""
    return prices.compute_exponential_moving_averages(
        inputs.read_stage(spark, data_dir)
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and its recovery for each cash ticker."""
    return prices.compute_max_drawdown(inputs.read_stage(spark, data_dir))


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closing prices for every session in each cash ticker's active date range."""
    return prices.forward_fill_closes(inputs.read_stage(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust each cash ticker's closing prices for splits and distributions."""
    return adjustments.compute_adjusted_closes(inputs.read_stage(spark, data_dir))


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers per session and build an index from the median return."""
    return market.compute_breadth_index(inputs.read_stage(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cash ticker's beta, alpha and goodness of fit against the median market return."""
    return market.compute_market_betas(inputs.read_stage(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cash ticker's return correlation with the twenty most traded tickers."""
    return market.compute_top_ticker_correlations(inputs.read_stage(spark, data_dir))


def return_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five common factors of daily returns and their explained variance."""
    warehouse = inputs.create_empty_warehouse(spark)
    market.fit_factor_model(warehouse, inputs.read_stage(spark, data_dir))
    return warehouse.read(market.FACTORS)


def put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the put/call ratio per underlying and session."""
    return derivatives.compute_put_call_ratios(inputs.read_stage(spark, data_dir))


def option_moneyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each option quote's moneyness and intrinsic value at the latest spot price."""
    return derivatives.compute_option_moneyness(inputs.read_stage(spark, data_dir))


def option_implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute implied volatility from each option's closing price."""
    return derivatives.compute_implied_volatilities(inputs.read_stage(spark, data_dir))


def forward_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward premium over spot by month and term."""
    return derivatives.compute_forward_premiums(inputs.read_stage(spark, data_dir))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker counts per month, per year and overall from stored monthly sketches."""
    warehouse = inputs.create_empty_warehouse(spark)
    sketches.store_ticker_sketches(warehouse, inputs.read_stage(spark, data_dir))
    return sketches.estimate_active_tickers(warehouse.read(sketches.TICKER_SKETCHES))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of volume by year and market."""
    return sketches.estimate_volume_quantiles(inputs.read_stage(spark, data_dir))


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company names that account for at least one percent of a year's quotes."""
    return sketches.find_frequent_companies(inputs.read_stage(spark, data_dir))


def security_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into families connected by shared ISINs."""
    return lineage.ticker_families(inputs.read_stage(spark, data_dir))


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cash tickers into four segments by volume, trade count and price."""
    return clusters.cluster_tickers(
        inputs.create_empty_warehouse(spark), inputs.read_stage(spark, data_dir)
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2023, 1, 1)
) -> DataFrame:
    """Forecast next-session volume from `first_day` onward, using a model trained on earlier data."""
    return forecast.forecast_volumes(
        inputs.create_empty_warehouse(spark),
        inputs.read_stage(spark, data_dir),
        first_day,
    )


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's anomaly score relative to its security, with the reason for the score."""
    return anomalies.score_quotes(
        inputs.create_empty_warehouse(spark), inputs.read_stage(spark, data_dir)
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest five monthly rebalanced portfolios of cash tickers ranked by trailing one-year price return."""
    return momentum.momentum_portfolios(inputs.read_stage(spark, data_dir))
