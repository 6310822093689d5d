"""Row-level predicates over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def any_longer_than(limit: int, columns: Iterable[str]) -> Column:
    """Return true if any string column exceeds `limit` code points, including trailing spaces. Never null."""
    # Check the byte length first: it needs no string scan and short-circuits nearly every row.
    checks = (
        f"IF(octet_length(`{column}`) > {limit}, length(`{column}`) > {limit}, false)"
        for column in columns
    )
    return expr(" OR ".join(checks))


def first_matching_case(cases: Mapping[str, Column], otherwise: str) -> Column:
    """Return the name of the first true condition, or `otherwise`. Null conditions are treated as false."""
    return coalesce(
        *(when(condition, name) for name, condition in cases.items()), lit(otherwise)
    )
