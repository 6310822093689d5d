from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemart.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from quotemart.llm.partenum import Similarity, generate_signatures
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def compute_groups_brute_force(texts, similarity):
    n = similarity.shingle_words
    words = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n, 0) + 1)} if w else set()
        for w in words
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= similarity.threshold * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (n, len(shingles[n]), root, roots.count(root)) for n, root in enumerate(roots)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 600), st.integers(50, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_meet_minimum_signature_overlap(
    n_common, percent, split, seed
):
    similarity = Similarity(threshold=Fraction(percent, 100))
    union = np.random.default_rng(seed).integers(
        0, 2**64, n_common * 100 // percent, np.uint64
    )
    n_first_only = int(split * (len(union) - n_common))
    first, second = (
        {
            band: (n_shared, set(signatures.tolist()))
            for band, n_shared, signatures in generate_signatures(elements, similarity)
        }
        for elements in (union[: n_first_only + n_common], union[n_first_only:])
    )
    assert first.keys() & second.keys()
    for band in first.keys() & second.keys():
        assert len(first[band][1] & second[band][1]) >= max(
            first[band][0], second[band][0], 1
        )


@pytest.mark.parametrize(
    ("similarity", "tile_sets"),
    [(Similarity(4, Fraction(85, 100)), 512), (Similarity(), 7)],
)
def test_groups_match_brute_force(spark, as_if_large, similarity, tile_sets):
    rng = Random(tile_sets)
    boilerplate = generate_text(rng, 60)
    texts = [
        f"{boilerplate} {generate_text(rng, rng.randint(0, 30))}" for _ in range(30)
    ]
    for n_words, n_variants in [
        (120, 110),
        (3, 8),
        (9, 15),
        (25, 15),
        (400, 12),
        *[(70, 3)] * 15,
        *[(50, 0)] * 20,
    ]:
        cluster = [generate_text(rng, n_words)]
        for _ in range(n_variants):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(0, 1 + n_words // 25)
                )
            )
        texts += cluster
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), similarity, tile_sets
    )
    assert sort_rows(result_df.collect()) == compute_groups_brute_force(
        texts, similarity
    )


def edge_case_documents(spark):
    words = [f"w{n}" for n in range(24)]
    long_text = generate_text(Random(1), 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (4, "Ab É"),
        (5, "aB\tÉ "),
        (6, "ab é"),
        (None, "ab é"),
    ]
    rows += [(7, " ".join(words)), (8, " ".join(words[:20])), (9, " ".join(words[5:]))]
    rows += [(10, "same"), (10, "same"), (10, "other"), (None, "alone")]
    rows += [
        (11, long_text),
        (12, f"new {long_text}"),
        (13, long_text[: len(long_text) // 2]),
    ]
    return with_conflicting_columns(
        create_documents_df(spark, rows), "component_id", "stays", "content"
    )


def test_handles_nulls_duplicates_ties_long_texts_and_conflicting_columns(spark):
    actual = sort_rows(
        find_near_duplicates(edge_case_documents(spark)).drop("n_shingles").collect()
    )
    assert actual[:7] == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
        (3, 3, 1),
        (4, 4, 2),
        (5, 4, 2),
        (6, 6, 2),
    ]
    assert actual[7:13] == [
        (7, 7, 2),
        (8, 7, 2),
        (9, 9, 1),
        (10, 10, 1),
        (10, 10, 2),
        (10, 10, 2),
    ]
    assert actual[13:] == [
        (11, 11, 2),
        (12, 11, 2),
        (13, 13, 1),
        (None, 6, 2),
        (None, None, 1),
    ]


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [n for (n,) in sort_rows(deduplicated_df.select("doc_id").collect())] == [
        1,
        2,
        3,
        3,
        4,
        6,
        7,
        9,
        10,
        10,
        11,
        13,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
