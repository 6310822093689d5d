"""Checks for primary-key and foreign-key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, shiftright, when

from quotemart.functions.predicates import all_not_null
from quotemart.scratch import materialize


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], nullable: Collection[str] = ()
) -> DataFrame:
    """Return null or duplicate keys as the key columns, `problem` and `n_rows`.

    `nullable` lists the key columns that may be null. Nulls compare equal when detecting duplicates.
    """
    is_complete = all_not_null(
        *(column for column in key_cols if column not in nullable)
    )
    problem = when(~is_complete, "null_key").when(col("n_rows") > 1, "repeated")
    counts_df = df.groupBy(*key_cols).agg(count("*").alias("n_rows"))
    return counts_df.select(*key_cols, problem.alias("problem"), "n_rows").filter(
        "problem IS NOT NULL"
    )


def _count_id_buckets(
    df: DataFrame, id_col: str, *group_cols: Column | str
) -> DataFrame:
    return df.groupBy(shiftright(id_col, 6).alias("span"), *group_cols).agg(
        count("*").alias("n_rows"),
        expr(f"bit_count(bit_or(shiftleft(1L, int({id_col} & 63)))) AS n_ids"),
        expr(f"concat(min({id_col}), '..', max({id_col})) AS value"),
    )


def count_keys(
    df: DataFrame, id_col: str, foreign_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute the counts for both `find_id_violations` and `find_orphan_keys` in a single pass over `df`.

    Each row is counted once per group in `foreign_keys`, so low-cardinality columns should share a group.
    """
    groups = [[id_col], *foreign_keys]
    # Emulate grouping sets, since native ones would shuffle the id aggregates with every foreign-key value.
    exploded_df = df.withColumn(
        "_group", explode(lit(list(range(len(groups)))))
    ).withColumns(
        {
            key: when(col("_group") == group_id, col(key))
            for group_id, keys in enumerate(groups)
            for key in keys
        }
    )
    return materialize(
        _count_id_buckets(
            exploded_df, id_col, expr("_group = 0 AS is_span"), *chain(*foreign_keys)
        )
    )


def find_id_violations(df: DataFrame, id_col: str, counted: bool = False) -> DataFrame:
    """Return null or duplicate values of a sequential id as `value`, `problem` and `n_rows`.

    Consecutive ids are stored together, so each bucket of 64 is aggregated into a bitmap before the
    shuffle. Duplicates are therefore reported as a short id range, formatted as 'first..last'.
    Set `counted` if `df` is the output of `count_keys`.
    """
    buckets_df = df.filter("is_span") if counted else _count_id_buckets(df, id_col)
    problem = "IF(n_ids IS NULL, 'null_key', 'repeated') AS problem"
    return buckets_df.filter("NOT n_ids <=> n_rows").selectExpr(
        "value", problem, "n_rows"
    )


def find_orphan_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame], counted: bool = False
) -> DataFrame:
    """Return non-null foreign keys missing from their dimension table as `column_name`, `value` and `n_rows`.

    `dimensions` maps each foreign-key column to its dimension table, whose first column is the key.
    Rows are pre-aggregated by value for all columns in one pass, so a hot key is joined only once.
    Set `counted` if `df` is the output of `count_keys`; each value is then joined once per partial count.
    """
    grouping_sets = [[column] for column in dimensions]
    counts_df = (
        df
        if counted
        else df.groupingSets(grouping_sets, *dimensions).agg(count("*").alias("n_rows"))
    )
    string_keys_df = counts_df.withColumns(
        {column: col(column).cast("string") for column in dimensions}
    )
    fact_keys_df = string_keys_df.unpivot(
        "n_rows", list(dimensions), "column_name", "value"
    )
    dim_key_dfs = (
        dim_df.selectExpr(
            f"'{column}' AS column_name", f"string(`{dim_df.columns[0]}`) AS value"
        )
        for column, dim_df in dimensions.items()
    )
    orphans_df = fact_keys_df.dropna().join(
        reduce(DataFrame.union, dim_key_dfs), ["column_name", "value"], "left_anti"
    )
    return orphans_df.groupBy("column_name", "value").agg(
        F.sum("n_rows").alias("n_rows")
    )
