"""Backtest of momentum portfolios rebalanced monthly on past price returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    expr,
    max_by,
    month,
    product,
    trunc,
    year,
)

from quotemart.analytics.bars import daily_bars
from quotemart.functions.numbers import to_cents, exact_ratio_sort_key
from quotemart.operators.joins import broadcast_daily
from quotemart.operators.numbering import assign_row_numbers
from quotemart.schema import CLOSE, DATE, TICKER
from quotemart.scratch import frees_scratch, materialize


def _close_at_month_offset(offset: int) -> Column:
    """Return the ticker's close `offset` calendar months from the current row, or null if missing."""
    month_number = year("month") * 12 + month("month")
    return F.max("close").over(
        Window.partitionBy(TICKER).orderBy(month_number).rangeBetween(offset, offset)
    )


def _build_candidates(stage: DataFrame) -> DataFrame:
    """Return eligible tickers per `month_start`, with point-in-time `momentum` and realised gross return (`ratio`)."""
    monthly_closes = materialize(
        daily_bars(stage)
        .groupBy(TICKER, trunc(DATE, "month").alias("month"))
        .agg(max_by(to_cents(CLOSE), DATE).alias("close"))
    )
    return (
        monthly_closes.withColumns(
            {
                "year_before": _close_at_month_offset(-12),
                "month_before": _close_at_month_offset(-1),
                "month_after": _close_at_month_offset(1),
            }
        )
        .dropna(subset=["year_before", "month_before"])
        .filter(col("month") < monthly_closes.agg(F.max("month")).scalar())
        .select(
            add_months("month", 1).alias("month_start"),
            exact_ratio_sort_key("month_before", "year_before").alias("momentum"),
            TICKER,
            expr("coalesce(month_after / close, 1) AS ratio"),
        )
    )


@frees_scratch
def momentum_portfolios(stage: DataFrame, n_portfolios: int = 5) -> DataFrame:
    """Return `n_tickers`, `mean_ratio` and compounded `wealth` per month and `quintile` (1 is lowest momentum).

    Tickers need closes at months t-1, t-2 and t-13, and are ranked by close(t-2) / close(t-13), so there is
    no look-ahead bias. A ticker that does not trade in the month has zero return. Prices are unadjusted, and
    months with fewer candidates than portfolios are skipped. No month is sorted in a single task.
    """
    ranked = assign_row_numbers(
        _build_candidates(stage), ["month_start", "momentum", TICKER], "place"
    ).rows
    month_stats = ranked.groupBy("month_start").agg(
        F.min("place").alias("first_place"), count("*").alias("n")
    )
    quintile = expr(
        f"int(1 + {n_portfolios} * (place - first_place) div n) AS quintile"
    )
    return (
        ranked.join(
            broadcast_daily(month_stats.filter(col("n") >= n_portfolios)), "month_start"
        )
        .groupBy("month_start", quintile)
        .agg(count("*").alias("n_tickers"), avg("ratio").alias("mean_ratio"))
        .withColumn(
            "wealth",
            product("mean_ratio").over(
                Window.partitionBy("quintile").orderBy("month_start")
            ),
        )
    )
