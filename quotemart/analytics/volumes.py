"""Traded volume by market, category and company, over the fact rows that have a date.

Every report pre-aggregates the fact table by ticker or code, so a dominant company, market or year
does not cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    dayofyear,
    desc,
    expr,
    grouping_id,
    trunc,
    year,
)

from quotemart.functions.codes import category_label
from quotemart.functions.dates import date_parts
from quotemart.functions.numbers import exact_sum, exact_total, ratio
from quotemart.operators.order_statistics import compute_rank_statistics
from quotemart.operators.picking import get_top_k_per_group
from quotemart.schema import CATEGORY, COMPANY, DATE, MARKET, TICKER, TRADES, VOLUME
from quotemart.scratch import materialize

# A bitmap with one bit per day of the year needs six bigints.
_DAY_MASK_COLUMNS = [f"days_{word}" for word in range(6)]


def _add_period_columns(fact: DataFrame) -> DataFrame:
    periods = {"year": year(DATE), "month_start": trunc(DATE, "month")}
    return fact.filter(col(DATE).isNotNull()).withColumns(periods)


def trading_total_aggs() -> list[Column]:
    """Return the `n_quotes`, `total_trades` and `total_volume` aggregates, treating nulls as 0."""
    return [
        count("*").alias("n_quotes"),
        exact_total(TRADES).alias("total_trades"),
        exact_total(VOLUME).alias("total_volume"),
    ]


def _sum_aggs(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def build_market_rollup(fact: DataFrame) -> DataFrame:
    """Roll up quotes, distinct tickers, trades and volume by market, year, quarter and month, with a grand total."""
    hierarchy = [MARKET, "year", "quarter", "month"]
    monthly = (
        _add_period_columns(fact)
        .groupBy(MARKET, "month_start", TICKER)
        .agg(*trading_total_aggs())
    )
    return (
        monthly.select("*", *date_parts("month_start"))
        .rollup(*hierarchy)
        .agg(
            (len(hierarchy) - bit_count(grouping_id())).alias("level"),
            count_distinct(TICKER).alias("n_tickers"),
            *_sum_aggs("n_quotes", "total_trades", "total_volume"),
        )
        .select(
            "level", *hierarchy, "n_quotes", "n_tickers", "total_trades", "total_volume"
        )
    )


def compute_category_shares(fact: DataFrame) -> DataFrame:
    """Compute each bulletin category's share of yearly volume."""
    totals = (
        _add_period_columns(fact).groupBy("year", CATEGORY).agg(*trading_total_aggs())
    )
    year_volume = F.sum("total_volume").over(Window.partitionBy("year"))
    return totals.select(
        "year",
        CATEGORY,
        category_label(CATEGORY).alias("desc_cod_bdi"),
        "n_quotes",
        "total_volume",
        ratio("total_volume", year_volume).alias("volume_share"),
    )


def get_monthly_top_companies(
    fact: DataFrame, companies: DataFrame, k: int = 10
) -> DataFrame:
    """Return each month's top `k` companies by volume, with their previous month's rank among all companies."""
    per_ticker = (
        _add_period_columns(fact)
        .groupBy(TICKER, "month_start")
        .agg(exact_total(VOLUME).alias("total_volume"))
    )
    with_company = per_ticker.join(companies.filter(col(COMPANY).isNotNull()), TICKER)
    totals = materialize(
        with_company.groupBy("month_start", COMPANY).agg(*_sum_aggs("total_volume"))
    )
    top_companies = get_top_k_per_group(
        totals, ["month_start"], [desc("total_volume")], k
    )

    previous_totals = totals.toDF("previous_month", COMPANY, "previous_volume")
    previous_ranks = compute_rank_statistics(
        previous_totals, ["previous_month"], "previous_volume"
    )
    return (
        top_companies.withColumn("previous_month", add_months("month_start", -1))
        .join(previous_totals, ["previous_month", COMPANY], "left")
        .join(previous_ranks, ["previous_month", "previous_volume"], "left")
        .select(*top_companies.columns, expr("int(n_larger + 1) AS previous_ranking"))
    )


def compute_company_yearly_activity(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute distinct sessions and tickers, trades, volume and volume growth per company and year.

    Sessions are encoded as a day-of-year bitmap, so an exact distinct count needs one row
    per ticker and year instead of one per ticker and day.
    """
    day_mask_aggs = [
        expr(f"bit_or(IF(day div 64 = {word}, shiftleft(1L, day % 64), 0L)) AS {mask}")
        for word, mask in enumerate(_DAY_MASK_COLUMNS)
    ]
    with_day_of_year = _add_period_columns(fact).withColumn("day", dayofyear(DATE))
    per_ticker = with_day_of_year.groupBy(TICKER, "year").agg(
        *day_mask_aggs, *trading_total_aggs()
    )
    yearly = (
        per_ticker.join(companies, TICKER)
        .groupBy(COMPANY, "year")
        .agg(
            sum(bit_count(bit_or(mask)) for mask in _DAY_MASK_COLUMNS)
            .cast("bigint")
            .alias("n_sessions"),
            count("*").alias("n_tickers"),
            *_sum_aggs("total_trades", "total_volume"),
        )
    )
    previous_volume = F.max("total_volume").over(
        Window.partitionBy(COMPANY).orderBy("year").rangeBetween(-1, -1)
    )
    return yearly.withColumn(
        "volume_growth", ratio(col("total_volume") - previous_volume, previous_volume)
    )


def compute_volume_concentration(fact: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, top-ten share and ticker count covering 80% of volume, per year and market."""
    keys = ["year", MARKET]
    totals = (
        _add_period_columns(fact)
        .groupBy(*keys, TICKER)
        .agg(exact_sum(VOLUME).alias("total"))
        .filter("total > 0")
    )
    share = ratio("total", "sum_all")
    n_in_top_ten = expr("least(n_equal, greatest(10 - n_larger, 0))")
    # Volume still needed to reach 80% after the larger tickers, scaled by 5 to keep it an integer.
    shortfall = "(4 * sum_all - 5 * sum_larger)"
    n_tickers_needed = expr(f"""
        CASE WHEN {shortfall} <= 0 THEN 0
             WHEN {shortfall} >= 5 * total * n_equal THEN n_equal
             ELSE ({shortfall} - 1) div (5 * total) + 1 END
    """)
    return (
        compute_rank_statistics(totals, keys, "total")
        .groupBy(*keys)
        .agg(
            F.sum("n_equal").alias("n_tickers"),
            F.sum(col("n_equal") * share * share).alias("herfindahl"),
            F.sum(n_in_top_ten * share).alias("top_ten_share"),
            F.sum(n_tickers_needed).alias("tickers_for_80"),
        )
    )
