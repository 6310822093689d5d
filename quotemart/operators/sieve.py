"""A fixed-size bitmap prefilter that reduces shuffle volume when only a few rows of a table are needed.

The filter has no false negatives. Its false positive rate rises as the bitmap saturates, which
increases the data shuffled downstream but never changes the downstream result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull

# Maximum number of rows in the broadcast bitmap, each holding one 64-bit word.
SIEVE_WORDS = 2**19


def _join_bitmap(
    rows: DataFrame, lookup_keys: DataFrame, key: str, how: str
) -> DataFrame:
    word_index = f"pmod(shiftright({key}, 6), {SIEVE_WORDS})"
    bit_mask = f"shiftleft(1L, int({key} & 63))"
    bitmap = lookup_keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        broadcast(bitmap),
        expr(f"{word_index} = _word AND (_bits & {bit_mask}) <> 0"),
        how,
    )


def filter_possible_matches(
    rows: DataFrame, lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose hash `key` occurs in `lookup_keys`, possibly with false positives."""
    return _join_bitmap(rows, lookup_keys, key, "left_semi")


def filter_definite_non_matches(
    rows: DataFrame, lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Return the rows that `filter_possible_matches` excludes."""
    return _join_bitmap(rows, lookup_keys, key, "left_anti")


def flag_possible_matches(
    rows: DataFrame, lookup_keys: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column `name` that is true for the rows `filter_possible_matches` would keep."""
    return (
        _join_bitmap(rows, lookup_keys, key, "left")
        .withColumn(name, isnotnull("_bits"))
        .drop("_word", "_bits")
    )
