"""Price series of cash-market tickers. Prices are taken as quoted, without adjustment."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    first,
    lag,
    lead,
    lit,
    log,
    max_by,
    median,
    min_by,
    sequence,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
)

from quotemart.analytics.bars import (
    filter_cash_quotes,
    close_ratio,
    daily_bars,
    number_sessions,
    ticker_window,
)
from quotemart.functions.numbers import to_cents, exact_ratio_sort_key, exact_total
from quotemart.functions.predicates import all_not_null
from quotemart.operators.joins import broadcast_daily
from quotemart.operators.picking import last_per_key, get_top_k_per_group
from quotemart.operators.windows import (
    add_exponential_moving_average,
    add_rolling_min_max,
)
from quotemart.schema import (
    ASK,
    BID,
    CLOSE,
    DATE,
    DIMENSION_KEYS,
    HIGH,
    LOW,
    OPEN,
    QUOTE_FACTOR,
    SHARE_CLASS,
    TICKER,
    VOLUME,
)

SESSIONS_PER_YEAR = 252


def build_monthly_bars(stage: DataFrame) -> DataFrame:
    """Aggregate daily bars into OHLCV bars per ticker and calendar month."""
    return (
        daily_bars(stage, OPEN, HIGH, LOW, VOLUME)
        .groupBy(TICKER, trunc(DATE, "month").alias("month_start"))
        .agg(
            count("*").alias("n_sessions"),
            min_by(OPEN, when(col(OPEN).isNotNull(), col(DATE))).alias("open_price"),
            F.max(HIGH).alias("high_price"),
            F.min(LOW).alias("low_price"),
            max_by(CLOSE, DATE).alias("close_price"),
            exact_total(VOLUME).alias("total_volume"),
        )
    )


def compute_daily_returns(stage: DataFrame) -> DataFrame:
    """Compute each bar's return since the ticker's previous bar and cumulative growth since its first."""
    window = ticker_window()
    return daily_bars(stage).select(
        TICKER,
        DATE,
        col(CLOSE).alias("close_price"),
        datediff(DATE, lag(DATE).over(window)).alias("gap_days"),
        (close_ratio() - 1).alias("daily_return"),
        (to_cents(CLOSE) / first(to_cents(CLOSE)).over(window)).alias("growth"),
    )


def compute_rolling_statistics(
    stage: DataFrame, n_bars: int = 20, n_weeks: int = 52
) -> DataFrame:
    """Compute the close's moving average and annualised volatility over `n_bars`, and its range over `n_weeks`."""
    rolling_window = ticker_window().rowsBetween(1 - n_bars, 0)
    row_number = F.row_number().over(ticker_window())
    moving_average = F.sum(to_cents(CLOSE)).over(rolling_window) / (100 * n_bars)
    volatility = stddev_samp("log_return").over(rolling_window) * math.sqrt(
        SESSIONS_PER_YEAR
    )
    rolling = (
        daily_bars(stage)
        .withColumn("log_return", log(close_ratio()))
        .select(
            TICKER,
            DATE,
            CLOSE,
            when(row_number >= n_bars, moving_average).alias(f"average_{n_bars}"),
            when(row_number > n_bars, volatility).alias(f"volatility_{n_bars}"),
        )
    )
    with_min_max = add_rolling_min_max(
        rolling, TICKER, DATE, CLOSE, 7 * n_weeks, f"high_{n_weeks}w", f"low_{n_weeks}w"
    )
    return with_min_max.drop(CLOSE)


def compute_exponential_moving_averages(
    stage: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute an exponential moving average of the close for each span, over each ticker's full history."""
    bars = daily_bars(stage).withColumnRenamed(CLOSE, "close_price")
    for span in spans:
        bars = add_exponential_moving_average(
            bars, TICKER, DATE, "close_price", span, f"ema_{span}"
        )
    return bars


def _find_drawdown_periods(bars: DataFrame) -> DataFrame:
    """Split bars into periods that start at each close equal to the running peak, and find each trough."""
    cumulative_window = ticker_window().rowsBetween(Window.unboundedPreceding, 0)
    period_window = Window.partitionBy(TICKER).orderBy("start")
    is_new_peak = ~lag("peak").over(period_window).eqNullSafe(col("peak"))
    return (
        bars.withColumn("close", to_cents(CLOSE))
        .withColumn("peak", F.max("close").over(cumulative_window))
        .withColumn(
            "start",
            F.max(expr(f"IF(close = peak, {DATE}, NULL)")).over(cumulative_window),
        )
        .groupBy(TICKER, "start", "peak")
        .agg(F.min(struct("close", DATE)).alias("trough"))
        .withColumns(
            {
                "recovery_date": lead("start").over(period_window),
                "is_new_peak": is_new_peak,
            }
        )
        .withColumn(
            "peak_date", F.max(expr("IF(is_new_peak, start, NULL)")).over(period_window)
        )
    )


def compute_max_drawdown(stage: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates. Ties go to the earliest."""
    depth = expr("(peak - trough.close) / peak").alias("max_drawdown")
    drawdown = struct(
        depth, "peak_date", col(f"trough.{DATE}").alias("trough_date"), "recovery_date"
    )
    sort_key = when(
        expr("trough.close < peak"),
        struct(exact_ratio_sort_key("trough.close", "peak"), "start"),
    )
    max_drawdowns = (
        _find_drawdown_periods(daily_bars(stage))
        .groupBy(TICKER)
        .agg(min_by(drawdown, sort_key).alias("dip"))
    )
    return max_drawdowns.select(TICKER, "dip.*").fillna({"max_drawdown": 0.0})


def forward_fill_closes(stage: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close over the missing sessions between its first and last bar."""
    sessions = broadcast_daily(number_sessions(filter_cash_quotes(stage)))
    n_missing_sessions = coalesce(
        lead("session").over(ticker_window()) - col("session") - 1, lit(0)
    )
    return (
        daily_bars(stage)
        .join(sessions, DATE)
        .withColumn("n_idle", n_missing_sessions)
        .withColumnsRenamed({DATE: "quote_date", CLOSE: "close_price"})
        .withColumn("stale_sessions", explode(sequence(lit(0), "n_idle")))
        .withColumn("session", expr("session + stale_sessions"))
        .join(sessions, "session")
        .select(TICKER, DATE, "close_price", "quote_date", "stale_sessions")
    )


def compute_ticker_liquidity(stage: DataFrame) -> DataFrame:
    """Compute the share of sessions quoted, median volume and median relative spread per ticker and year."""
    year = F.year(DATE).alias("year")
    session_counts = (
        filter_cash_quotes(stage)
        .groupBy(year)
        .agg(count_distinct(DATE).alias("all_sessions"))
    )
    bid, ask = to_cents(BID), to_cents(ASK)
    spread = when((bid > 0) & (ask >= bid), 2 * (ask - bid) / (ask + bid))
    return (
        daily_bars(stage, VOLUME, BID, ASK)
        .groupBy(TICKER, year)
        .agg(
            count("*").alias("n_sessions"),
            median(VOLUME).alias("median_volume"),
            median(spread).alias("median_spread"),
        )
        .join(broadcast_daily(session_counts), "year")
        .selectExpr(
            TICKER,
            "year",
            "n_sessions",
            "n_sessions / all_sessions AS presence",
            "median_volume",
            "median_spread",
        )
    )


def get_top_unit_prices(stage: DataFrame, k: int = 3) -> DataFrame:
    """Return each share class's top `k` tickers by peak unit price in any market, with the earliest peak date."""
    keys = [SHARE_CLASS, TICKER]
    valid_quotes = stage.filter(all_not_null(*DIMENSION_KEYS, DATE, HIGH)).filter(
        f"{QUOTE_FACTOR} > 0"
    )
    # Reduce to the highest price per quote factor first, so the exact ratio comparison runs on few rows.
    per_factor = (
        valid_quotes.withColumns(
            {"high": to_cents(HIGH), "earliness": -unix_date(DATE)}
        )
        .select(*keys, QUOTE_FACTOR, DATE, "high", "earliness")
        .transform(last_per_key, [*keys, QUOTE_FACTOR], ["high", "earliness"])
        .withColumn("unit_price", exact_ratio_sort_key("high", QUOTE_FACTOR))
    )
    peaks = last_per_key(per_factor, keys, ["unit_price", "earliness"])
    return get_top_k_per_group(
        peaks, [SHARE_CLASS], [desc("unit_price"), TICKER], k, "position"
    ).selectExpr(
        SHARE_CLASS,
        "position",
        TICKER,
        f"high / {QUOTE_FACTOR} / 100 AS peak_unit_price",
        f"{DATE} AS peak_date",
    )
