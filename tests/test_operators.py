"""Tests for the generic operators on skewed data, long series and other edge cases."""

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
    when,
)

from quotemart.functions.numbers import exact_ratio_sort_key, exact_sum
from quotemart.operators.components import connected_components
from quotemart.operators.constraints import find_id_violations
from quotemart.operators.joins import star_join
from quotemart.operators.kmeans import fit_centroids
from quotemart.operators.numbering import assign_row_numbers, assign_number_ranges
from quotemart.operators.order_statistics import (
    compute_daily_median,
    compute_rank_statistics,
)
from quotemart.operators.svd import leading_singular_vectors
from quotemart.operators.windows import (
    add_exponential_moving_average,
    add_rolling_min_max,
)
from tests.support.compare import collect_tuples

MAX_LONG = 2**63 - 1


def largest_share(values) -> float:
    counts = Counter(values)
    return max(counts.values()) / counts.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    fact_df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 100 END AS key", "id"
    )
    dim_df = spark.range(50).selectExpr("id AS key", "id * 2 AS value")
    joined_df = star_join(fact_df, {("key",): dim_df}, how, rows_per_salt=20)
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(fact_df.join(dim_df, "key", how))
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    skewed_df = spark.range(4_000).withColumn(
        "key", when(col("id") > 50, hot_key).otherwise(col("id"))
    )
    joined_df = star_join(
        skewed_df, {("key",): spark.range(50).toDF("key")}, rows_per_salt=20
    )
    assert largest_share(collect_tuples(joined_df.select(spark_partition_id()))) < 0.35


@pytest.mark.parametrize("n_partitions", [1, 16])
def test_row_numbers_are_consecutive_when_most_rows_are_duplicates(
    spark, as_if_large, n_partitions
):
    skewed_df = spark.range(4_000, numPartitions=n_partitions).selectExpr(
        "IF(id % 4 = 0, hash(id), 0) AS key"
    )
    numbered_df, count = assign_row_numbers(skewed_df, ["key"], "number")
    keys = [key for (key,) in collect_tuples(skewed_df, "key")]
    assert count == 4_000 and collect_tuples(numbered_df, "number", "key") == list(
        enumerate(keys, 1)
    )
    assert largest_share(collect_tuples(numbered_df.select(input_file_name()))) < 0.4


def test_number_ranges_are_contiguous(spark, as_if_large):
    ranges_df = (
        spark.range(500).selectExpr("-id AS key", "id % 7 AS size").repartition(5)
    )
    numbered_df, count = assign_number_ranges(ranges_df, ["key"], "size", "first")
    _, sizes, starts = zip(*collect_tuples(numbered_df, "key", "size", "first"))
    assert [*starts, count + 1] == list(accumulate(sizes, initial=1))


def test_find_id_violations_detects_duplicate_and_null_ids(spark):
    ids_df = spark.range(-200, 200)
    assert find_id_violations(ids_df, "id").isEmpty()
    invalid_df = ids_df.union(
        spark.createDataFrame([(-1,), (127,), (None,)], "id long")
    )
    assert collect_tuples(
        find_id_violations(invalid_df, "id"), "value", "problem", "n_rows"
    ) == [
        (None, "null_key", 1),
        ("-64..-1", "repeated", 65),
        ("64..127", "repeated", 65),
    ]


def test_connected_components_on_long_path_star_and_cycle_graphs(spark):
    components = [range(1_000), range(2_000, 2_500), range(3_000, 3_003)]
    edges = [(n, n + 1) for n in components[0][:-1]] + [
        (n, 2_000) for n in components[1]
    ] * 2
    edges += [(3_000, 3_001), (3_001, 3_002), (3_002, 3_000), (9_999, 9_999)]
    labels = dict(
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    )
    assert sorted(labels) == [node for component in components for node in component]
    for component in components:
        (label,) = {labels[node] for node in component}
        assert label in component


def test_daily_median_is_exact_within_and_across_buckets(spark):
    rng = Random(1)
    populations = [
        [1.0],
        [-3.0, 0.0, 5.0],
        [1 + n * 1e-9 for n in range(9)],
        [rng.gauss(0, 1) for _ in range(99)],
    ]
    samples = [
        rng.choices(population, k=size)
        for population in populations
        for size in (1, 2, 3, 4, 50, 51)
    ]
    rows = [
        (day, value) for day, values in enumerate(samples) for value in [*values, None]
    ]
    medians_df = compute_daily_median(
        spark.createDataFrame(rows, "day int, value double"), "day", "value", "median"
    )
    assert dict(collect_tuples(medians_df)) == dict(enumerate(map(median, samples)))


def test_rank_statistics_count_ties_and_larger_values(spark):
    values = Random(2).choices([-9, -1, 0, 1, 2, 10**17, 10**17 + 1, 10**17 + 2], k=60)
    result_df = compute_rank_statistics(
        spark.createDataFrame([(1, v) for v in values], "g int, v long"), ["g"], "v"
    )
    assert sorted(collect_tuples(result_df)) == [
        (
            1,
            v,
            values.count(v),
            sum(x > v for x in values),
            sum(x for x in values if x > v),
            sum(values),
        )
        for v in sorted(set(values))
    ]


@pytest.mark.parametrize("span", [2, 12, 26])
def test_ema_matches_recursive_formula_over_long_series(spark, span):
    values = Random(3).choices([0.01, 1.0, 1e11], [200, 50, 1], k=16_000)
    series_df = spark.createDataFrame(
        [("A", n, v) for n, v in enumerate(values)], "key string, day int, v double"
    )
    result = collect_tuples(
        add_exponential_moving_average(series_df, "key", "day", "v", span, "average"),
        "day",
        "average",
    )
    expected = accumulate(
        values, lambda ema, value: ema + 2 / (span + 1) * (value - ema)
    )
    assert [ema for _, ema in result] == pytest.approx(list(expected), rel=1e-11)


def test_rolling_min_max_uses_calendar_day_window(spark):
    rng = Random(4)
    values = {
        date(1970, 1, 1) + timedelta(n): rng.randrange(99)
        for n in rng.sample(range(-99, 99), 90)
    }
    series_df = spark.createDataFrame(
        [("A", *entry) for entry in values.items()], "key string, day date, v int"
    )
    windows = {
        day: [v for other_day, v in values.items() if 0 <= (day - other_day).days < 7]
        for day in values
    }
    result_df = add_rolling_min_max(series_df, "key", "day", "v", 7, "high", "low")
    assert collect_tuples(result_df, "day", "high", "low") == sorted(
        (d, max(w), min(w)) for d, w in windows.items()
    )


def test_kmeans_reinitializes_empty_clusters(spark):
    points_df = spark.range(40).selectExpr("double(id div 10 * 100 + id % 2) AS x")
    assert sorted(fit_centroids(points_df, ["x"], lit(0), 4)) == [
        (0.5,),
        (100.5,),
        (200.5,),
        (300.5,),
    ]
    assert sorted(fit_centroids(points_df.filter("x < 2"), ["x"], lit(0), 4)) == [
        (0.0,),
        (1.0,),
    ]


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError):
        fit_centroids(
            spark.range(100).selectExpr("double(id) AS x"),
            ["x"],
            expr("int(x > 97)"),
            2,
            max_steps=2,
        )


@pytest.mark.parametrize(("rank", "n_columns"), [(2, 12), (12, 12), (100, 5_100)])
def test_singular_values_match_numpy(spark, rank, n_columns):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(120, rank)) @ rng.normal(size=(rank, n_columns))
    rows = [(list(range(n_columns))[::-1], row[::-1].tolist()) for row in matrix]
    sparse_df = spark.createDataFrame(
        rows, "positions array<int>, entries array<double>"
    )
    values, vectors = leading_singular_vectors(sparse_df, n_columns, 5)
    assert values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[: min(rank, 5)]
    )
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(values)


def test_sums_are_exact_beyond_64_bits(spark):
    groups = [
        [MAX_LONG] * 3 + [None],
        [-MAX_LONG - 1] * 3,
        [MAX_LONG, -1, -65_536, 65_535],
    ]
    rows = [
        (n, value) for n, values in enumerate([*groups, [None]]) for value in values
    ]
    sums_df = (
        spark.createDataFrame(rows, "g int, v long").groupBy("g").agg(exact_sum("v"))
    )
    assert dict(collect_tuples(sums_df)) == {
        0: 3 * MAX_LONG,
        1: -3 * MAX_LONG - 3,
        2: MAX_LONG - 2,
        3: None,
    }


def test_ratio_sort_key_is_exact_beyond_double_precision(spark):
    pairs = [
        (num, denom)
        for num in (-MAX_LONG, -7, 0, 1, 2, MAX_LONG - 2, MAX_LONG - 1)
        for denom in (1, 3, 6, MAX_LONG - 1, MAX_LONG)
    ]
    keyed_df = spark.createDataFrame(pairs, "a long, b long").select(
        exact_ratio_sort_key("a", "b"), "a", "b"
    )
    sorted_ratios = sorted(
        {(tuple(key), Fraction(a, b)) for key, a, b in collect_tuples(keyed_df)}
    )
    assert [fraction for _, fraction in sorted_ratios] == sorted(
        {Fraction(*pair) for pair in pairs}
    )
    assert len({key for key, _ in sorted_ratios}) == len(sorted_ratios)
