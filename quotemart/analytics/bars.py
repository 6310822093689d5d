"""Daily bars: valid cash-market quotes deduplicated to one row per ticker and date.

The staging table contains duplicates and restatements, so its rows per ticker are unbounded. A ticker
has at most one bar per calendar day, which makes windows partitioned by ticker safe at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, lag, log, row_number

from quotemart.functions.codes import CASH
from quotemart.functions.numbers import to_cents
from quotemart.schema import CLOSE, DATE, ID, MARKET, TICKER


def filter_cash_quotes(stage: DataFrame, key: str = TICKER) -> DataFrame:
    """Return cash-market rows with a non-null `key`, a non-null date and a positive close."""
    return stage.filter(
        f"{MARKET} = {CASH} AND {key} IS NOT NULL AND {DATE} IS NOT NULL AND {CLOSE} > 0"
    )


def last_loaded_aggs(*columns: str) -> list[Column]:
    """Build aggregates that take `columns` from the row with the highest id, including nulls."""
    return [expr(f"max_by({column}, {ID}) AS {column}") for column in columns]


def daily_bars(stage: DataFrame, *columns: str) -> DataFrame:
    """Return the close and any extra `columns` from the last loaded cash quote per ticker and date."""
    return (
        filter_cash_quotes(stage)
        .groupBy(TICKER, DATE)
        .agg(*last_loaded_aggs(CLOSE, *columns))
    )


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy(TICKER).orderBy(DATE)


def close_ratio() -> Column:
    """Return the close divided by the ticker's previous close, or null for its first bar."""
    return to_cents(CLOSE) / lag(to_cents(CLOSE)).over(ticker_window())


def compute_log_returns(bars: DataFrame) -> DataFrame:
    """Compute `log_return` per bar, dropping each ticker's first bar."""
    return bars.select(TICKER, DATE, log(close_ratio()).alias("log_return")).filter(
        "log_return IS NOT NULL"
    )


def number_sessions(df: DataFrame) -> DataFrame:
    """Assign each distinct date a zero-based `session` index. The date range bounds the unpartitioned window."""
    return (
        df.select(DATE)
        .distinct()
        .withColumn("session", row_number().over(Window.orderBy(DATE)) - 1)
    )
