"""Exact medians and ranks for groups that are too large for a single task.

Spark's `median` collects a group's values in one task, as does a window partitioned by the group.
These operators first assign values to narrow log-scale buckets. The number of buckets per group is
bounded, so windows over bucket totals stay small and values are only sorted within a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from quotemart.operators.joins import broadcast_daily


def _value_bucket(value_col: str, buckets_per_unit: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in the value."""
    value_expr = f"CAST(`{value_col}` AS double)"
    return expr(
        f"floor(signum({value_expr}) * log1p(abs({value_expr})) * {buckets_per_unit})"
    )


def _exclusive_running_sum(
    column: Column | str, group_cols: Sequence[str], order_col: Column | str
) -> Column:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def _filter_median_buckets(
    bucket_counts: DataFrame, date_col: str, bucket_col: str
) -> DataFrame:
    """Keep the one or two buckets that contain each day's middle values.

    `_start` is the number of that day's values that precede the input buckets.
    """
    start_offset = F.min("_start").over(
        Window.partitionBy(date_col)
    ) + _exclusive_running_sum("count", [date_col], bucket_col)
    return bucket_counts.withColumn("_start", start_offset).filter(
        "2 * _start <= _all AND _all <= 2 * (_start + count)"
    )


def compute_daily_median(
    df: DataFrame, date_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per day, ignoring null dates and values.

    The first pass finds the buckets containing each day's middle values, the second narrows them by
    a factor of 4,096, and the third sorts the remaining distinct values, which agree to about seven digits.
    """
    coarse_bucket = _value_bucket(value_col, 2**11)
    fine_bucket = _value_bucket(value_col, 2**23)
    bucketed = (
        df.select(date_col, value_col)
        .dropna()
        .withColumns({"_coarse": coarse_bucket, "_fine": fine_bucket})
    )
    initial_bounds = {
        "_start": lit(0),
        "_all": F.sum("count").over(Window.partitionBy(date_col)),
    }
    median_buckets = _filter_median_buckets(
        bucketed.groupBy(date_col, "_coarse").count().withColumns(initial_bounds),
        date_col,
        "_coarse",
    )
    for bucket_col, finer_col in (("_coarse", "_fine"), ("_fine", value_col)):
        candidates = bucketed.join(
            broadcast_daily(median_buckets.drop("count")), [date_col, bucket_col]
        )
        median_buckets = _filter_median_buckets(
            candidates.groupBy(date_col, "_start", "_all", finer_col).count(),
            date_col,
            finer_col,
        )
    return median_buckets.groupBy(date_col).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias(output_col)
    )


def compute_rank_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute descending rank statistics for each distinct value in each group.

    Returns the row counts `n_equal` and `n_larger`, `sum_larger`, and the group total `sum_all`.
    Group keys and values must not be null.
    """
    value_totals = df.groupBy(*group_cols, value_col).agg(
        count("*").alias("n_equal"), F.sum(value_col).alias("_sum")
    )
    bucketed = value_totals.withColumn("_band", _value_bucket(value_col, 256))
    bucket_key = [*group_cols, "_band"]
    bucket_offsets = (
        bucketed.groupBy(*bucket_key)
        .agg(F.sum("n_equal").alias("n_equal"), F.sum("_sum").alias("_sum"))
        .select(
            *bucket_key,
            _exclusive_running_sum("n_equal", group_cols, desc("_band")).alias(
                "_n_above"
            ),
            _exclusive_running_sum("_sum", group_cols, desc("_band")).alias(
                "_sum_above"
            ),
            F.sum("_sum").over(Window.partitionBy(*group_cols)).alias("sum_all"),
        )
    )
    return bucketed.join(bucket_offsets, bucket_key).select(
        *group_cols,
        value_col,
        "n_equal",
        (
            col("_n_above")
            + _exclusive_running_sum("n_equal", bucket_key, desc(value_col))
        ).alias("n_larger"),
        (
            col("_sum_above")
            + _exclusive_running_sum("_sum", bucket_key, desc(value_col))
        ).alias("sum_larger"),
        "sum_all",
    )
