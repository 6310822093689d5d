"""Joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    pmod,
    struct,
    xxhash64,
)

ROWS_PER_SALT = 10_000
# A key is considered hot if its row count requires at least this many salts.
_MIN_SALTS = 5
# Using more salts than the job has partitions would not reduce skew any further.
_MAX_SALTS = 1_000_000
# Caps the broadcast list of hot keys. Any key beyond the cap has less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_daily(table: DataFrame) -> DataFrame:
    """Broadcast a table with a fixed number of rows per day.

    Its size is bounded by the number of days (36,525 per century), regardless of daily quote volume.
    """
    return broadcast(table)


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    n_salts = expr(f"least(ceil(count(*) / {rows_per_salt}), {_MAX_SALTS}) AS _n_salts")
    hot_keys_df = (
        rows.groupBy(xxhash64(*keys).alias("_hot_key"))
        .agg(n_salts)
        .filter(f"_n_salts >= {_MIN_SALTS}")
    )
    return hot_keys_df.orderBy(desc("_n_salts"), "_hot_key").limit(_MAX_HOT_KEYS)


def _add_salt(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, salt: Column
) -> DataFrame:
    joined_df = df.join(
        broadcast(hot_keys_df), xxhash64(*keys) == col("_hot_key"), "left"
    )
    return joined_df.withColumn("_salt", salt).drop(*hot_keys_df.columns)


def star_join(
    rows: DataFrame,
    tables: Mapping[tuple[str, ...], DataFrame],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to several lookup tables, each of which must be unique on its join keys.

    Small tables are broadcast. Larger ones use a salted join: each hot key, including null, gets a
    number of salts proportional to its row count, and only the lookup rows for hot keys are replicated.
    The salt is a hash of the `salt_by` columns, or of the whole row, so partitioning is deterministic
    across task retries. Exact duplicates get the same salt, so rows should have an id or be
    deduplicated first.
    """
    row_salt = coalesce(
        pmod(xxhash64(*(salt_by or rows.columns)), col("_n_salts")), lit(0)
    )
    all_salts = expr("explode(sequence(0, coalesce(_n_salts, 1) - 1))")
    df = rows
    for keys, table in tables.items():
        if fits_broadcast(table):
            df = df.join(broadcast(table), list(keys), how)
        else:
            hot_keys_df = _find_hot_keys(rows, keys, rows_per_salt)
            salted_df = _add_salt(df, keys, hot_keys_df, row_salt)
            replicated_df = _add_salt(table, keys, hot_keys_df, all_salts)
            df = salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
    return df


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to a single lookup table using `star_join`."""
    return star_join(rows, {tuple(keys): table}, how, salt_by=salt_by)


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = other.selectExpr(*(f"`{key}` AS `_other_{key}`" for key in keys))
    return rows.join(
        other_keys_df,
        expr(" AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)),
        how,
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with a matching key in `other`, using null-safe equality."""
    return _null_safe_join(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in `other`, using null-safe equality."""
    return _null_safe_join(rows, other, keys, "left_anti")


def as_of_join(
    rows: DataFrame, series_df: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Join each row to the latest `series_df` row for its key on or before its date. Unmatched rows get nulls.

    `series_df` must have one row per non-null key and date. Only the distinct dates of `rows` are sorted
    with it, so each key's window partition is bounded by the number of days rather than its row count.
    """
    value_cols = [
        column for column in series_df.columns if column not in (key_col, date_col)
    ]
    lookup_keys_df = (
        rows.select(key_col, date_col)
        .dropna()
        .distinct()
        .withColumn("_asked", lit(True))
    )
    history_df = series_df.select(
        key_col,
        date_col,
        lit(False).alias("_asked"),
        struct(*value_cols).alias("_values"),
    )
    running_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled_df = (
        history_df.unionByName(lookup_keys_df, allowMissingColumns=True)
        .withColumn("_values", last("_values", ignorenulls=True).over(running_window))
        .filter("_asked")
        .select(key_col, date_col, "_values.*")
    )
    return lookup(rows, forward_filled_df, [key_col, date_col])
