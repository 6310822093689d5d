"""Back-adjust closing prices for splits, reverse splits and payouts.

A quote's distribution number increases with each corporate action but gives neither its type nor
its size. Both are inferred by comparing the market-adjusted return across the event with the
ticker's expected volatility over a trading gap of the same length. Nothing is adjusted unless the
distribution number increases, so crashes and mistyped prices are never misclassified as splits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    exp,
    expr,
    first,
    floor,
    greatest,
    lag,
    last,
    lit,
    log,
    log2,
    min_by,
    product,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from quotemart.analytics.bars import daily_bars, ticker_window
from quotemart.operators.joins import broadcast_daily
from quotemart.schema import (
    AVERAGE,
    CLOSE,
    DATE,
    DISTRIBUTION,
    OPEN,
    QUOTE_FACTOR,
    TICKER,
)
from quotemart.scratch import materialize

# New shares per old share. A split that matches none of these is sized from its observed return.
COMMON_SPLIT_RATIOS = (2, 3, 4, 5, 8, 10, 20, 25, 50, 100, 1_000)

# Prior for each ticker's daily volatility: 2%, weighted as ten days of observations.
_USUAL_MOVE, _USUAL_MOVE_DAYS = 0.02, 10
# Most events are payouts, so a single event is a split only if the likelihood ratio against noise exceeds
# these odds. Reverse splits need stronger evidence, as they are rarely small enough to resemble drift.
_ODDS_AGAINST_SPLIT = 30
_ODDS_AGAINST_REVERSE_SPLIT = 100_000
# A price drop is attributed to a payout if it exceeds this many standard deviations.
_Z_SCORE_THRESHOLD = 3
# The market return is the mean of the non-outlier returns since the previous session, shrunk towards
# zero when few tickers trade. With this many tickers it gets half weight.
_MARKET_HALF_WEIGHT, _MARKET_MAX_MOVE = 3, 0.3


def _compute_price_changes(stage: DataFrame) -> DataFrame:
    """Compute each bar's per-unit log return (`move`) and event count (`n_events`) since the previous bar."""
    window = ticker_window()
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    factor = expr(f"IF({QUOTE_FACTOR} > 0, {QUOTE_FACTOR}, NULL)")
    units = coalesce(
        last(factor, True).over(running_window),
        first(factor, True).over(full_window),
        lit(1),
    )
    # The median of three prices is robust to one mistyped value.
    prices = [
        expr(f"double(IF({price} > 0, {price}, {CLOSE}))")
        for price in (OPEN, AVERAGE, CLOSE)
    ]
    return (
        daily_bars(stage, OPEN, AVERAGE, QUOTE_FACTOR, DISTRIBUTION)
        .withColumn("units", units)
        .withColumn("level", log(sort_array(array(*prices))[1] / col("units")))
        .select(
            TICKER,
            DATE,
            CLOSE,
            (last("units").over(full_window) / col("units")).alias("to_present_units"),
            (col("level") - lag("level").over(window)).alias("move"),
            datediff(DATE, lag(DATE).over(window)).alias("gap_days"),
            (
                col(DISTRIBUTION).cast("double")
                - last(DISTRIBUTION, True).over(preceding_window)
            ).alias("n_events"),
        )
        .withColumn("is_event", expr("n_events > 0 IS TRUE"))
    )


def _subtract_market_return(returns: DataFrame) -> DataFrame:
    inlier_return = expr(
        f"IF(NOT is_event AND abs(move) < {_MARKET_MAX_MOVE}, move, NULL)"
    )
    weight = count(inlier_return) ** 2 / (
        count(inlier_return) ** 2 + _MARKET_HALF_WEIGHT**2
    )
    returns_by_gap = returns.groupBy(DATE, "gap_days").agg(
        (avg(inlier_return) * weight).alias("move")
    )
    # Use each date's shortest gap, as returns over longer gaps would double-count earlier sessions.
    daily_return = coalesce(min_by("move", "gap_days"), lit(0.0))
    market = returns_by_gap.groupBy(DATE).agg(
        F.sum(daily_return).over(Window.orderBy(DATE)).alias("market")
    )
    market_return = col("market") - lag("market").over(ticker_window())
    return returns.join(broadcast_daily(market), DATE).withColumn(
        "move", col("move") - market_return
    )


def _add_expected_variance(returns: DataFrame) -> DataFrame:
    """Add each return's expected `variance` in the absence of a corporate action.

    This is the ticker's daily variance times the effective gap length in days. That length is estimated
    from all event-free gaps of similar size, with the actual day count as one extra observation.
    """
    ticker_partition = Window.partitionBy(TICKER)
    daily_vol = expr("IF(is_event, NULL, abs(move) / sqrt(gap_days))") * math.sqrt(
        math.pi / 2
    )
    vol_sum = (
        coalesce(F.sum(daily_vol).over(ticker_partition), lit(0.0))
        + _USUAL_MOVE * _USUAL_MOVE_DAYS
    )
    ticker_vol = vol_sum / (count(daily_vol).over(ticker_partition) + _USUAL_MOVE_DAYS)
    binned = materialize(
        returns.withColumns(
            {"deviation": ticker_vol, "gap_class": floor(log2("gap_days"))}
        )
    )

    drift = expr("IF(is_event, NULL, abs(move) / deviation)") * math.sqrt(math.pi / 2)
    gap_stats = binned.groupBy("gap_class").agg(
        F.sum(drift).alias("drift"), count(drift).alias("n_pauses")
    )
    # The longest gaps nearly always contain an event, so a bin with no samples falls back to the next shorter bin.
    fallback_window = Window.orderBy("gap_class").rangeBetween(-1, 0)
    nearest_stats = last(
        when(col("n_pauses") > 0, struct("drift", "n_pauses")), True
    ).over(fallback_window)
    filled_gap_stats = gap_stats.select("gap_class", nearest_stats.alias("seen"))
    gap_scale = expr(
        "(coalesce(seen.drift, 0) + sqrt(gap_days)) / (coalesce(seen.n_pauses, 0) + 1)"
    )
    # Safe to broadcast: there is one bin per doubling of the gap, so the date range bounds the row count.
    joined = binned.join(broadcast_daily(filled_gap_stats), "gap_class", "left")
    return joined.withColumn("variance", (col("deviation") * gap_scale) ** 2)


def _nearest_split_log_return() -> Column:
    """Return the log return of the common split or reverse split closest to `move`."""
    candidates = ", ".join(
        f"(abs(abs(move) - ln({ratio})), ln({ratio}))" for ratio in COMMON_SPLIT_RATIOS
    )
    return expr(f"signum(move) * least({candidates}).col2")


def _classify_corporate_actions(returns: DataFrame) -> DataFrame:
    """Add each bar's corporate action type (`event`) and its price multiplier (`event_factor`)."""
    log_return = col("move")
    variance = col("variance")
    split_return = col("nearest_split")
    odds_per_event = when(log_return < 0, _ODDS_AGAINST_SPLIT).otherwise(
        _ODDS_AGAINST_REVERSE_SPLIT
    )
    odds = greatest(try_divide(odds_per_event, "n_events"), lit(1))
    is_split = (log_return**2 - (log_return - split_return) ** 2) / (
        2 * variance
    ) > log(odds)
    event_type = (
        when(~is_split, "payout")
        .when(log_return < 0, "split")
        .otherwise("reverse_split")
    )
    split_size = when(
        (log_return - split_return) ** 2 < _Z_SCORE_THRESHOLD**2 * variance,
        split_return,
    ).otherwise(log_return)

    # Small payouts are individually indistinguishable from noise, but their per-ticker mean may be significant.
    ticker_partition = Window.partitionBy(TICKER)
    is_significant = log_return < -_Z_SCORE_THRESHOLD * sqrt(variance)
    weight = when((col("event") == "payout") & ~is_significant, 1 / variance)
    mean_return = F.sum(weight * log_return).over(ticker_partition) / F.sum(
        weight
    ).over(ticker_partition)
    is_mean_significant = (
        mean_return * sqrt(F.sum(weight).over(ticker_partition)) < -_Z_SCORE_THRESHOLD
    )
    payout_size = (
        when(is_significant, log_return)
        .when(is_mean_significant, mean_return)
        .otherwise(0.0)
    )

    log_factor = (
        when(~col("is_event"), 0.0)
        .when(col("event") == "payout", payout_size)
        .otherwise(split_size)
    )
    return (
        returns.withColumn(
            "nearest_split", when(col("is_event"), _nearest_split_log_return())
        )
        .withColumn("event", when(col("is_event"), event_type))
        .withColumn("event_factor", exp(log_factor))
    )


def compute_adjusted_closes(stage: DataFrame) -> DataFrame:
    """Return daily bars with closes adjusted to the ticker's latest share basis and quotation unit.

    `event` ('split', 'reverse_split' or 'payout') marks the first bar after a corporate action, and
    `event_factor` is its price multiplier: 0.5 for a two-for-one split, 1 for a payout too small
    to measure. `adjustment_factor` compounds all later events, so the latest close is unchanged.
    """
    future_window = (
        Window.partitionBy(TICKER)
        .orderBy(desc(DATE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment = coalesce(product("event_factor").over(future_window), lit(1.0)) * col(
        "to_present_units"
    )
    events = _classify_corporate_actions(
        _add_expected_variance(_subtract_market_return(_compute_price_changes(stage)))
    )
    return events.withColumn("adjustment_factor", adjustment).selectExpr(
        TICKER,
        DATE,
        f"{CLOSE} AS close_price",
        "event",
        "event_factor",
        "adjustment_factor",
        f"{CLOSE} * adjustment_factor AS adjusted_close",
    )
