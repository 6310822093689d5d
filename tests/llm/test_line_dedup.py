from fractions import Fraction
from random import Random

import pytest

from quotemart.llm import line_dedup
from quotemart.llm.line_dedup import remove_similar_lines
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    apply_random_edits,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup_lines(texts, threshold):
    seen_word_sets, cleaned_rows = [], []
    for doc_id, text in enumerate(texts):
        retained_lines, removed_line_numbers = [], []
        for line_no, line in enumerate(text.split("\n")):
            words = set(line.lower().split())
            if words and any(
                len(words & other) >= threshold * len(words | other)
                for other in seen_word_sets
            ):
                removed_line_numbers.append(line_no)
            else:
                retained_lines.append(line)
            seen_word_sets.append(words)
        cleaned_rows.append((doc_id, "\n".join(retained_lines), removed_line_numbers))
    return cleaned_rows


def make_divergent_variants(n_variants):
    """Generate variants of a synthetic line, many edited so heavily that they match few or no other variants."""
    rng = Random(2)
    original = generate_text(rng, 60)
    return [
        apply_random_edits(rng, original, rng.randint(1, 10)) for _ in range(n_variants)
    ]


@pytest.mark.parametrize(
    ("threshold", "n_cells"), [(Fraction(4, 5), 4096), (Fraction(3, 5), 7)]
)
def test_removed_lines_match_brute_force(spark, as_if_large, threshold, n_cells):
    rng = Random(n_cells)
    lines = ["", " \t"] * 5 + ["Made-up NOTICE", "notice  made-up\r"] * 40
    for n_words, n_variants in [
        (30, 300),
        (2, 10),
        (5, 25),
        (600, 6),
        *[(12, 5)] * 20,
        *[(20, 0)] * 60,
    ]:
        original = generate_text(rng, n_words)
        lines += [original] + [
            apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 3))
            for _ in range(n_variants)
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 9]) for start in range(0, len(lines), 9)]
    cleaned_df = remove_similar_lines(
        create_documents_df(spark, list(enumerate(texts))[::-1]), threshold, n_cells
    )
    actual = sort_rows(cleaned_df.select("doc_id", "text", "removed_lines").collect())
    assert actual == brute_force_dedup_lines(texts, threshold)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    pair_counts = []
    original_verify = line_dedup._later_matches
    monkeypatch.setattr(line_dedup, "_later_matches", count_and_verify)
    original = generate_text(Random(1), 60)
    variants = [(n, f"{original} common{n % 9} rare{n}") for n in range(2_000)]
    assert (
        remove_similar_lines(create_documents_df(spark, variants), n_cells=4096)
        .filter("text <> ''")
        .count()
        == 1
    )
    assert sum(pair_counts) < 30 * len(variants)


def test_candidate_pairs_scale_linearly_for_divergent_variants(spark, monkeypatch):
    def count_and_verify(pairs_df, *args):
        pair_counts[-1] += pairs_df.count()
        return original_verify(pairs_df, *args)

    pair_counts = []
    original_verify = line_dedup._later_matches
    monkeypatch.setattr(line_dedup, "_later_matches", count_and_verify)
    for n_variants in (1_500, 6_000):
        pair_counts.append(0)
        remove_similar_lines(
            create_documents_df(
                spark, list(enumerate(make_divergent_variants(n_variants)))
            )
        )
    assert pair_counts[1] < 6 * pair_counts[0]


def test_multiple_sampling_rounds_over_few_documents_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_SAMPLE_GROWTH", 8)
    lines = make_divergent_variants(900)
    ids = [-7, 3, None]
    texts = ["\n".join(lines[start::3]) for start in range(3)]
    cleaned_df = remove_similar_lines(create_documents_df(spark, list(zip(ids, texts))))
    actual = sort_rows(cleaned_df.select("doc_id", "text", "removed_lines").collect())
    assert actual == [
        (ids[n], *result)
        for n, *result in brute_force_dedup_lines(texts, Fraction(4, 5))
    ]


def test_word_frequencies_are_not_collected_inlined_in_plans_or_copied_into_rows(
    spark, monkeypatch
):
    def record_plan_and_materialize(df, *args):
        plans.append(get_executed_plan(df))
        return original_materialize(df, *args)

    plans = []
    original_materialize = line_dedup.materialize
    docs = create_documents_df(spark, [(1, "a b c d e"), (2, "a b c d\nf g")])
    with monkeypatch.context() as patch:
        patch.setattr(line_dedup, "materialize", record_plan_and_materialize)
        patch.setattr(
            type(docs), "collect", lambda _: pytest.fail("Rows were collected")
        )
        cleaned_df = remove_similar_lines(docs)
    assert max(map(len, plans)) < 100_000
    assert not any("levels#" in plan for plan in plans)
    assert sort_rows(cleaned_df.select("doc_id", "text").collect()) == [
        (1, "a b c d e"),
        (2, "f g"),
    ]


def test_frequency_levels_store_log_count_per_populated_bucket(spark):
    hashes_df = spark.createDataFrame(
        [([0] * 4 + [1] + [5] * 9 + [-1, 15],)], "hashes array<int>"
    )
    (levels,) = (
        spark.range(1).select(line_dedup._frequency_levels(hashes_df, 16)).first()
    )
    assert [levels[bucket] for bucket in (0, 1, 5, 15)] == [2, 0, 3, 1]


def test_splits_words_on_ascii_whitespace(spark):
    text = "\n".join(
        f"One{space}two"
        for space in [" ", "\t", "\v", "\f", "\r", " \t\r ", "\N{NO-BREAK SPACE}"]
    )
    assert remove_similar_lines(
        create_documents_df(spark, [(1, text)])
    ).first().removed_lines == [1, 2, 3, 4, 5]


def test_handles_nulls_duplicates_ties_long_texts_and_conflicting_columns(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        (None, "a b c d\nnew"),
        (1, None),
        (2, ""),
        (3, "a b c d e\n\nx\nX"),
        (3, "a b c d e\n\nx\nX"),
    ]
    rows += [(4, f"{long_text}\n7 line"), (5, "tie\none"), (5, "tie\ntwo")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "removed_lines", "no_id", "line"
    )
    cleaned_df = remove_similar_lines(docs)
    actual = sort_rows(cleaned_df.select("doc_id", "removed_lines", "text").collect())
    assert actual[:5] == [
        (1, [], None),
        (2, [], ""),
        *[(3, [3], "a b c d e\n\nx")] * 2,
        (4, [20_000], long_text),
    ]
    assert [row[:2] for row in actual[5:7]] == [(5, []), (5, [0])]
    assert actual[7] == (None, [0], "new")
    assert sorted(cleaned_df.columns) == sorted(
        docs.columns
    ) and "Python" not in get_executed_plan(cleaned_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_similar_lines(create_documents_df(spark, []), n_cells=8).collect() == []
    )
