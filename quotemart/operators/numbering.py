"""Consecutive row numbering in a given sort order, without moving all rows to a single partition.

Rows are range-partitioned on the sort columns. Each partition is numbered independently and offset
by the total size of the preceding partitions. The partitioned data is materialized first, so the
offsets stay consistent with the rows when tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from quotemart.scratch import materialize

# The low bits of `monotonically_increasing_id`, which hold the row's position within its partition.
_POSITION_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """A numbered DataFrame and the total count of numbers assigned."""

    rows: DataFrame
    count: int


def _compute_partition_offsets(
    partitioned_df: DataFrame, size_agg: Column
) -> tuple[Column, int]:
    """Return each row's partition offset and the total size. Collects one value per partition to the driver."""
    sizes = dict(partitioned_df.groupBy("_range").agg(size_agg).collect())
    offsets = list(
        accumulate(
            (sizes.get(n, 0) for n in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    offsets_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return offsets_array[col("_range")], offsets[-1]


def add_tie_breaker(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a unique id so that even exact duplicates can be distributed across partitions.

    Rows that tie on `order_by` must be exact duplicates. Sorting first keeps the ids stable across task retries.
    """
    return df.sortWithinPartitions(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> NumberedRows:
    """Assign row numbers starting at 1, sorted by `order_by`.

    Rows that tie must be exact duplicates, and get consecutive numbers. Even a very large group of
    duplicates is distributed across partitions.
    """
    partitioned_df = materialize(
        add_tie_breaker(df, order_by, "_origin")
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    offset, count = _compute_partition_offsets(partitioned_df, F.count("*"))
    row_number = offset + col("_place").bitwiseAND(_POSITION_MASK) + 1
    return NumberedRows(
        partitioned_df.withColumn(output_col, row_number).drop("_range", "_place"),
        count,
    )


def assign_number_ranges(
    df: DataFrame, order_by: Sequence[str], size_col: str, output_col: str
) -> NumberedRows:
    """Allocate `size_col` consecutive numbers to each row and store the first in `output_col`.

    Numbering starts at 1. The `order_by` columns must uniquely identify each row.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offset, count = _compute_partition_offsets(partitioned_df, F.sum(size_col))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_start = offset + F.sum(size_col).over(running_window) - col(size_col) + 1
    return NumberedRows(
        partitioned_df.withColumn(output_col, range_start).drop("_range"), count
    )
