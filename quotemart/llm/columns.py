"""Shared column expressions for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Match any whitespace sequence except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each sequence of ASCII whitespace with a single space. Null is treated as empty."""
    return regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def word_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def doc_id_sort_key(*tie_breakers: Column | str) -> Column:
    """Build a struct that sorts by `doc_id` (nulls last), then by `tie_breakers`."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", *tie_breakers)


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_cols`."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack(packed: DataFrame, *results: str) -> DataFrame:
    """Restore the original columns and append `results`, replacing any columns with the same name."""
    original_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in original_cols), *results
    )


def packed_row_hash() -> Column:
    """Hash the packed `row` struct, casting it to a string to support any column type."""
    return xxhash64(col("row").cast("string"))
