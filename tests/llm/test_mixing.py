from collections import Counter
from random import Random

import pytest

from quotemart.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import sort_rows, create_documents_df, with_conflicting_columns


def make_weights_df(spark, weights):
    return spark.createDataFrame(
        [(source, float(w)) for source, w in weights], "source string, weight double"
    )


def compute_expected_targets(sizes, weights, max_epochs=3):
    targets, budget = {}, sum(sizes.values())
    while remaining_sources := sizes.keys() - targets.keys():
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_targets = {
            s: max_epochs * sizes[s]
            for s in remaining_sources
            if scale * weights[s] > max_epochs * sizes[s]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in remaining_sources
        }
    return targets


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = create_documents_df(
        spark, [(1, "a", None, source) for source in ("b", None, "Z", "é", "b", "")]
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "": 5,
        "Z": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_excess_from_capped_sources_and_meets_targets(spark, as_if_large):
    rng = Random(1)
    weights = {"tiny": 5, "small": 2, "hot": 1, None: 2}
    sources = ["tiny"] * 3 + ["small"] * 32 + ["hot"] * 290 + [None] * 75
    rows = [
        (n, "w " * rng.randint(1, 40), None, source) for n, source in enumerate(sources)
    ]
    plan_rows = plan_mix(
        create_documents_df(spark, rows), make_weights_df(spark, weights.items())
    ).collect()

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        sizes[row.source] += len(row.text.split())
        sampled_sizes[row.source] += row.size * row.copies
    targets = compute_expected_targets(sizes, weights)
    assert targets["small"] == 3 * sizes["small"] > 0.2 * sizes.total()
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 20
        assert row.copies <= 3 and 0 <= row.copies - row.target // row.source_size <= 1

    mixed_df = mix_sources(
        create_documents_df(spark, rows[::-1], 5),
        make_weights_df(spark, weights.items()),
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in plan_rows}
    )


def test_different_seeds_sample_different_documents(spark):
    docs = create_documents_df(spark, [(n, "w", None, "s") for n in range(60)])
    first, second = (
        {
            row.doc_id
            for row in mix_sources(
                docs, make_weights_df(spark, [("s", 1)]), 0.5, seed=seed
            ).collect()
        }
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 30 and first != second


def test_handles_edge_case_rows_and_weights_with_infeasible_budget(spark):
    rows = [
        (None, "a b", None, "s"),
        (1, "c", None, "s"),
        (1, "c", None, "s"),
        (2, "w\n" * 300_000, None, "s"),
    ]
    rows += [
        (3, None, None, "empty"),
        (4, "", None, "empty"),
        (5, "d", None, "unlisted"),
        (6, "e", None, "negative"),
    ]
    weights_df = make_weights_df(
        spark, [("s", 1), ("s", 2), ("empty", 9), ("negative", -1)]
    )
    plan_df = plan_mix(
        with_conflicting_columns(create_documents_df(spark, rows), "target", "draw"),
        weights_df,
        budget_share=10,
    )
    assert sort_rows(plan_df.select("doc_id", "size", "copies").collect()) == [
        (1, 1, 3),
        (1, 1, 3),
        (2, 300_000, 3),
        (3, 0, 0),
        (4, 0, 0),
        (5, 1, 0),
        (6, 1, 0),
        (None, 2, 3),
    ]
    assert dict(plan_df.dtypes)["draw"] == "map<string,string>"


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).count() == 0
