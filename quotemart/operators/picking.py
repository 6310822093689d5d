"""Select the first, last or top-k rows of each group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def _select_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    non_key_cols = [column for column in rows.columns if column not in keys]
    selected_row = agg_func(struct(*non_key_cols), struct(*order))
    return rows.groupBy(*keys).agg(selected_row.alias("_row")).select(*keys, "_row.*")


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`, preserving nulls. Partially aggregates before the shuffle."""
    return _select_per_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, preserving nulls. Partially aggregates before the shuffle."""
    return _select_per_key(rows, keys, order, max_by)


def get_top_k_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "ranking",
) -> DataFrame:
    """Return the rows with rank at most `k` in their group, along with the rank. Ties share a rank.

    Filtering directly on the rank lets Spark apply the limit in each task before the shuffle,
    so no single task receives all the rows of a large group.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(col(rank_col) <= k)
