"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from math import log
from random import Random

import numpy as np
import pytest

from quotemart.llm.decontamination import (
    K1,
    B,
    build_bm25_postings,
    drop_contaminated,
    find_leaks,
    items_from_texts,
)
from quotemart.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def create_benchmark_items_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, question string, answer string")


@pytest.mark.parametrize("block_size", [1, 3, 64])
@pytest.mark.parametrize("threshold", [0.2, 1.5, 4])
def test_wand_matches_brute_force_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    weights = rng.random((60, 300)) ** 3 * (
        rng.random((60, 300)) < rng.random((60, 1)) ** 2
    )
    query_matrix = rng.random((80, 60)) < rng.random((80, 1))
    terms, entries = np.nonzero(weights)
    index = BlockMaxIndex(terms, entries, weights[terms, entries], block_size)
    queries, query_terms = np.nonzero(query_matrix)
    positions, posting_lists = index.find_terms(query_terms)
    hits = index.search(queries[positions], posting_lists, threshold)

    scores = query_matrix @ weights
    expected = {
        (query, entry): scores[query, entry]
        for query, entry in np.argwhere(scores >= threshold).tolist()
    }
    assert len(hits) == len(expected) > 0
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


def test_bm25_weights_are_normalized_per_item(spark):
    items = create_benchmark_items_df(
        spark, [(1, "a b a", "b"), (2, "b a c", "")]
    ).withColumnRenamed("item_id", "item_no")
    saturation = K1 * (1 - B + B * 3 / 2.5)
    rare_term_weight = log(2) * 2 / (2 + saturation)
    common_term_weight = log(1.2) / (1 + saturation)
    actual = sorted(
        row.weight for row in build_bm25_postings(items).filter("item_no = 1").collect()
    )
    assert actual == pytest.approx(
        np.array([common_term_weight, rare_term_weight])
        / (common_term_weight + rare_term_weight)
    )


def test_uses_last_sentence_of_multi_sentence_text_as_answer(spark):
    texts = [
        (1, "One. Why?  Because. "),
        (2, "Just 3.5 words."),
        (3, None),
        (4, "Line\nnext"),
    ]
    items = items_from_texts(spark.createDataFrame(texts, "item_id long, text string"))
    assert [row[1:] for row in items.collect()] == [
        ("One. Why? ", " Because. "),
        ("Just 3.5 words.", ""),
        ("", None),
        ("Line\n", "next"),
    ]


@pytest.mark.parametrize("shard_bytes", [2**24, 8_000])
def test_detects_injected_items_at_any_position_without_false_positives(
    spark, shard_bytes
):
    rng = Random(1)
    items = [
        (n, generate_text(rng, rng.choice([12, 40, 250])), generate_text(rng, 6))
        for n in range(30)
    ]

    def inject_passage(passage, n_prefix_words):
        return f"{generate_text(rng, n_prefix_words)} {passage} {generate_text(rng, rng.choice([0, 70]))}"

    exact_leaks = {
        n: inject_passage(f"{question} {answer}", 7 * n)
        for n, question, answer in items
    }
    question, answer = next(item[1:] for item in items if len(item[1].split()) == 40)
    fuzzy_leaks = {
        100: inject_passage(
            f"Q: “{question.upper().replace(' ', ',  ')}”\nThe answer is: {answer}",
            150_000,
        ),
        101: inject_passage(question, 30),
        102: inject_passage(
            " ".join(
                "other" if n % 9 == 8 else word
                for n, word in enumerate(question.split())
            ),
            30,
        ),
    }
    clean_texts = {200 + n: generate_text(rng, 400) for n in range(50)}
    clean_texts[300] = " ".join(rng.sample(question.split(), 40))
    clean_texts[301] = inject_passage(answer, 30)

    docs = create_documents_df(spark, (exact_leaks | fuzzy_leaks | clean_texts).items())
    results = {
        row.doc_id: row
        for row in find_leaks(
            docs, create_benchmark_items_df(spark, items), shard_bytes=shard_bytes
        ).collect()
    }
    assert {
        n for n, row in results.items() if row.contaminated
    } == exact_leaks.keys() | fuzzy_leaks.keys()
    assert all(
        list(map(tuple, results[n].leaks)) == [(n, 1, 1, 1)] for n in exact_leaks
    )
    assert [results[n].leaks[0][2:] for n in (100, 101)] == [(1, 1), (1, 0)]


def test_handles_nulls_duplicates_ties_and_conflicting_columns(spark):
    leak = "which river flows past the made up town"
    items = [
        (2, leak, None),
        (2, leak, None),
        (None, leak, ""),
        (3, None, None),
        (4, "river", None),
        (5, "a b", "c"),
    ]
    rows = [
        (None, leak),
        (1, None),
        (2, ""),
        (3, "river"),
        (3, "river"),
        (4, "a b"),
        (5, "a b c"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "contaminated")
    result = find_leaks(docs, create_benchmark_items_df(spark, items))
    assert [[leak.item_id for leak in row.leaks] for row in result.collect()] == [
        [None, 2],
        [],
        [],
        [],
        [],
        [],
        [5],
    ]
    assert "Exchange" not in get_executed_plan(result)
    assert (
        drop_contaminated(docs, create_benchmark_items_df(spark, items)).collect()
        == docs.collect()[1:-1]
    )


@pytest.mark.parametrize("items", [[], [(1, "word", None)]])
def test_empty_index_flags_no_documents(spark, items):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "word word")]),
            create_benchmark_items_df(spark, items),
        ).count()
        == 1
    )
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_items_df(spark, items)
        ).collect()
        == []
    )
