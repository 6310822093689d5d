"""Options and forwards, set against the cash price of the share whose ISIN they carry.

One share's options can be a large part of all quotes, so they meet their spot price through
`lookup`, which spreads frequent keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, max_by, trunc

from quotemart.analytics.bars import filter_cash_quotes
from quotemart.functions.black_scholes import implied_volatility
from quotemart.functions.codes import CALL, FORWARD, PUT
from quotemart.functions.dates import parse_compact_date
from quotemart.functions.numbers import exact_total, ratio
from quotemart.functions.predicates import all_not_null
from quotemart.operators.joins import as_of_join, lookup
from quotemart.operators.picking import last_per_key
from quotemart.schema import (
    AVERAGE,
    CLOSE,
    DATE,
    EXPIRY,
    ID,
    ISIN,
    MARKET,
    STRIKE,
    TERM,
    TICKER,
    VOLUME,
)

NO_EXPIRY = "99991231"


def spot_prices(stage: DataFrame) -> DataFrame:
    """The last loaded cash close of each ISIN and date, as `spot`."""
    return (
        filter_cash_quotes(stage, ISIN)
        .groupBy(ISIN, DATE)
        .agg(max_by(CLOSE, ID).alias("spot"))
    )


def _filter_options(stage: DataFrame) -> DataFrame:
    return stage.filter(f"{MARKET} IN ({CALL}, {PUT})")


def _intrinsic_value() -> Column:
    gain = f"IF({MARKET} = {CALL}, spot - {STRIKE}, {STRIKE} - spot)"
    return expr(f"CAST(IF({gain} < 0, 0, {gain}) AS decimal(13,2))")


def compute_put_call_ratios(stage: DataFrame) -> DataFrame:
    """Put and call trading per underlying and session, each series counted in its last version."""
    quotes = (
        _filter_options(stage)
        .filter(all_not_null(TICKER, DATE, ISIN))
        .select(TICKER, MARKET, DATE, ID, ISIN, VOLUME)
    )
    return (
        last_per_key(quotes, [TICKER, MARKET, DATE], [ID])
        .groupBy(ISIN, DATE)
        .agg(
            expr(f"count_if({MARKET} = {CALL}) AS n_calls"),
            expr(f"count_if({MARKET} = {PUT}) AS n_puts"),
            exact_total(f"IF({MARKET} = {CALL}, {VOLUME}, 0)").alias("call_volume"),
            exact_total(f"IF({MARKET} = {PUT}, {VOLUME}, 0)").alias("put_volume"),
        )
        .withColumn("put_call_ratio", ratio("put_volume", "call_volume"))
    )


def compute_option_moneyness(stage: DataFrame) -> DataFrame:
    """Each option quote with the latest spot on or before its date, its moneyness and intrinsic value."""
    options = (
        _filter_options(stage)
        .filter(f"{STRIKE} > 0")
        .select(ID, TICKER, DATE, ISIN, MARKET, STRIKE)
    )
    spots = spot_prices(stage).withColumn("spot_date", col(DATE))
    return as_of_join(options, spots, ISIN, DATE).select(
        ID,
        TICKER,
        DATE,
        "spot_date",
        col("spot").alias("spot_price"),
        ratio("spot", STRIKE).alias("moneyness"),
        _intrinsic_value().alias("intrinsic_value"),
    )


def compute_implied_volatilities(stage: DataFrame) -> DataFrame:
    """The Black-Scholes volatility that each unexpired option's close implies at that day's spot."""
    days_to_expiry = datediff(parse_compact_date(EXPIRY), DATE).alias("days_to_expiry")
    options = (
        _filter_options(stage)
        .filter(f"{STRIKE} > 0 AND {EXPIRY} <> '{NO_EXPIRY}'")
        .select(ID, ISIN, DATE, MARKET, STRIKE, CLOSE, days_to_expiry)
        .filter("days_to_expiry > 0")
    )
    volatility = implied_volatility(
        col(CLOSE) - _intrinsic_value(),
        col("spot"),
        col(STRIKE),
        col("days_to_expiry") / 365,
    )
    priced = lookup(options, spot_prices(stage), [ISIN, DATE], "inner")
    return priced.select(
        ID, "spot", "days_to_expiry", volatility.alias("implied_volatility")
    )


def compute_forward_premiums(stage: DataFrame) -> DataFrame:
    """Per month and term, how forwards' average prices compare with the same day's spot."""
    quotes = stage.filter(f"{MARKET} = {FORWARD} AND {AVERAGE} > 0").filter(
        all_not_null(TICKER, DATE, TERM)
    )
    forwards = last_per_key(
        quotes.select(TICKER, DATE, TERM, ID, ISIN, AVERAGE), [TICKER, DATE, TERM], [ID]
    )
    premium = ratio(AVERAGE, "spot")
    return (
        lookup(forwards, spot_prices(stage), [ISIN, DATE], "inner")
        .groupBy(trunc(DATE, "month").alias("month_start"), TERM)
        .agg(
            count("*").alias("n_quotes"),
            avg(premium).alias("mean_ratio"),
            F.min(premium).alias("min_ratio"),
            F.max(premium).alias("max_ratio"),
        )
    )
