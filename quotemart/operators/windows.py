"""Time-series window functions that Spark lacks, or whose built-in cost grows with the window size.

Both expect one row per key and day, so the number of rows per key is bounded by the date range.
They only sort within data partitioned by key, and share that single shuffle with other windows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    last,
    least,
    lit,
    row_number,
    unix_date,
    when,
)

# Weights within a block reach e^600, so multiplying by any price cannot overflow a double.
_MAX_EXPONENT = 600


def add_exponential_moving_average(
    df: DataFrame,
    key_col: str,
    date_col: str,
    value_col: str,
    span: int,
    output_col: str,
) -> DataFrame:
    """Add an exponential moving average with smoothing factor 2 / (span + 1), seeded with the first value.

    The recurrence unrolls to a running sum with geometrically increasing weights. To avoid
    overflow, the sum is computed in long blocks, each carrying over the previous block's result.
    Contributions from earlier blocks have decayed far below double precision.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    decay = 1 - 2 / (span + 1)
    block_length = int(_MAX_EXPONENT / -math.log(decay))
    key_window = Window.partitionBy(key_col).orderBy(date_col)
    block_window = Window.partitionBy(
        key_col, expr(f"_row div {block_length}")
    ).orderBy(date_col)

    block_offset = col("_row") % block_length
    weighted_value = (
        when(col("_row") == 0, 1.0).otherwise(1 - decay)
        * col(value_col)
        / F.pow(decay, block_offset)
    )
    block_result = when(
        block_offset == block_length - 1, col("_sum") * decay**block_length
    )
    carryover = last(block_result, ignorenulls=True).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_row", row_number().over(key_window) - 1)
        .withColumn(
            "_sum",
            F.sum(weighted_value).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            output_col,
            (col("_sum") + coalesce(carryover, lit(0.0))) * F.pow(decay, block_offset),
        )
        .drop("_row", "_sum")
    )


def add_rolling_min_max(
    df: DataFrame,
    key_col: str,
    date_col: str,
    value_col: str,
    n_days: int,
    max_col: str,
    min_col: str,
) -> DataFrame:
    """Add the rolling maximum and minimum over the `n_days` calendar days ending on each row's date.

    A sliding frame would be rescanned for every row. Splitting time into blocks of `n_days` turns
    each frame into a prefix of the current block plus a suffix of the previous one, both of which
    are running aggregates. For the suffix, each row is duplicated `n_days` later and the block is
    scanned in reverse.
    """
    block_window = Window.partitionBy(key_col, floor(col("_day") / n_days)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("_day")
    suffix_window = block_window.orderBy(desc("_day"), "_delay")
    shifted_value = when(col("_delay") > 0, col(value_col))
    return (
        df.withColumn("_delay", explode(lit([0, n_days])))
        .withColumn("_day", unix_date(date_col) + col("_delay"))
        .withColumns(
            {
                max_col: F.max(shifted_value).over(suffix_window),
                min_col: F.min(shifted_value).over(suffix_window),
            }
        )
        .filter("_delay = 0")
        .withColumns(
            {
                max_col: greatest(max_col, F.max(value_col).over(prefix_window)),
                min_col: least(min_col, F.min(value_col).over(prefix_window)),
            }
        )
        .drop("_delay", "_day")
    )
