import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from quotemart.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpus import sort_rows, create_documents_df, with_conflicting_columns


def collect_permutation(spark, count, seed=0):
    return [
        position
        for (position,) in spark.range(count)
        .select(permute(col("id"), count, seed))
        .collect()
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 1025])
def test_cycle_walking_produces_permutation_of_any_size(spark, count):
    assert sorted(collect_permutation(spark, count)) == list(range(count))


def test_permutation_is_pseudorandom_and_depends_on_seed(spark):
    first, second = (collect_permutation(spark, 5000, seed) for seed in (1, 2))
    assert (
        np.abs(
            np.corrcoef([range(5000), first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.06
    )


def test_positions_stay_in_range_for_large_counts(spark):
    count = 10**12 + 1
    positions = [
        p
        for (p,) in spark.range(count - 200, count)
        .select(permute(col("id"), count, 0))
        .collect()
    ]
    assert len(set(positions)) == 200 and 0 <= min(positions) and max(positions) < count


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, as_if_large
):
    rows = [(n % 90, f"text {n}") for n in range(100)] + [
        (None, None),
        (5, ""),
        (5, ""),
        (6, "long " * 200_000),
    ]
    first, second = (
        sort_rows(
            assign_shards(create_documents_df(spark, input_rows, n), 7)
            .select("shard", "slot", "doc_id", "text")
            .collect()
        )
        for input_rows, n in ((rows, 2), (rows[::-1], 5))
    )
    assert first == second
    assert [row[:2] for row in first] == sorted(
        (n % 7, n // 7) for n in range(len(rows))
    )
    assert sort_rows(row[2:] for row in first) == sort_rows(rows)


def test_overwrites_existing_output_columns_and_preserves_others(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "a")]), "Shard", "slot"
    )
    (row,) = assign_shards(docs, 8).collect()
    assert (row.shard, row.slot, row["a.b"], row.number) == (
        0,
        0,
        {"made": "up"},
        {"made": "up"},
    )
    assert len(row) == len(docs.columns)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 8).count() == 0


def test_writes_shards_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, [(n, "a") for n in range(50)]), 2),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(25))
