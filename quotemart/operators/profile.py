"""Exact profiling statistics for every column of a table."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit


def _profile_same_type_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile columns of the same type by unpivoting them into (position, value) pairs."""
    stack_args = ", ".join(
        f"{position}, `{column}`" for position, column in enumerate(columns)
    )
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (position, value)"
    )
    value_counts = unpivoted.groupBy("position", "value").count()
    # Zero-count placeholders ensure one output row per column even when the table is empty.
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    return (
        value_counts.union(placeholders)
        .groupBy(lit(columns)[col("position")].alias("column_name"))
        .agg(
            F.sum("count").alias("n_rows"),
            expr("sum(IF(value IS NULL, count, 0)) AS n_null"),
            count("value").alias("n_distinct"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact row, null and distinct counts, and its min and max as strings.

    Each column is scanned once, and value counts are partially aggregated before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for column, sql_type in df.dtypes:
        columns_by_type[sql_type].append(column)
    return reduce(
        DataFrame.union,
        (
            _profile_same_type_columns(df, columns)
            for columns in columns_by_type.values()
        ),
    )
