"""Deterministic shuffle into equally sized shards, using only built-in DataFrame functions.

Rows are numbered in id order, and a keyed Feistel network permutes the row numbers (Black and
Rogaway, "Ciphers with arbitrary finite domains", 2002). Shard and slot are computed arithmetically
from the permuted number, so no shard is ever sorted or counted in a single task.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quotemart.llm.columns import doc_id_sort_key, pack_rows, packed_row_hash, unpack
from quotemart.operators.numbering import assign_row_numbers

FEISTEL_ROUNDS = 6


def _feistel_permute(index: Column, radix: int, seed: int) -> Column:
    """Permute the integers below `radix` squared with a Feistel network over their two base-`radix` digits."""
    base = lit(radix).cast("long")

    def pack_digits(high: Column, low: Column) -> Column:
        return struct(high.alias("high"), low.alias("low"))

    def apply_round(pair: Column, round_number: Column) -> Column:
        return pack_digits(
            pair.low,
            (pair.high + pmod(xxhash64(lit(seed), round_number, pair.low), base))
            % base,
        )

    initial_pair = pack_digits(call_function("div", index, base), index % base)
    rounds = sequence(lit(1), lit(FEISTEL_ROUNDS))
    return aggregate(
        rounds, initial_pair, apply_round, lambda pair: pair.high * base + pair.low
    )


def permute(index: Column, count: int, seed: int) -> Column:
    """Map `index` to its position in a seeded permutation of 0 to `count` - 1.

    Uses cycle walking: an out-of-range result is re-encrypted until it falls within range. The walk
    visits each out-of-range value at most once, so the number of such values, about 2 * sqrt(`count`),
    is an exact bound on its length.
    """
    radix = isqrt(max(count - 1, 0)) + 1
    n_out_of_range = radix * radix - count

    def cycle_walk(position: Column, _: Column) -> Column:
        return when(position < count, position).otherwise(
            _feistel_permute(position, radix, seed)
        )

    initial_position = _feistel_permute(index.cast("long"), radix, seed)
    walk_steps = array_repeat(
        lit(True), when(initial_position < count, 0).otherwise(n_out_of_range)
    )
    return aggregate(walk_steps, initial_position, cycle_walk)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard, both numbered consecutively from 0.

    Shard row counts differ by at most one. The result depends on the data and the seed, not on the
    partitioning: rows are ordered by `doc_id` (nulls last) and then by content hash. Duplicate rows
    get distinct slots. Existing `shard` and `slot` columns are overwritten; all other columns pass
    through unchanged, including null, empty or long values. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    packed_df = pack_rows(docs, id=doc_id_sort_key()).withColumn(
        "content", packed_row_hash()
    )
    numbered_df, count = assign_row_numbers(packed_df, ["id", "content"], "number")
    permuted_df = numbered_df.select(
        "row", permute(col("number") - 1, count, seed).alias("position")
    )
    sharded_df = permuted_df.selectExpr(
        "row",
        f"int(position % {n_shards}) AS shard",
        f"position div {n_shards} AS slot",
    )
    return unpack(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a new `shard=<n>` directory, with a contiguous range of slots in each Parquet file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
