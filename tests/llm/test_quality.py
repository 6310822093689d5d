from random import Random

import numpy as np
import pytest

from quotemart.llm.quality import fit_quality_model, score_quality
from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def make_corrupted_text(rng):
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(rng, rng.randint(40, 400)).split()
    return rng.choice(
        [
            "!! ".join(words).upper(),
            "### ".join(words),
            " | ".join(words),
            f"{words[0]} " * 200,
        ]
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_labelled_texts(rng, count):
    return [
        (
            (make_corrupted_text(rng), 0)
            if n % 4 == 0
            else (generate_text(rng, rng.randint(40, 400)), 1)
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labelled_texts(Random(1), 600))
    edge_case_labels = [(None, 1), (3, None), (3, 1), (5, 7), (9999, 0)]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), (1, texts[1]), (None, None)]),
        "quality",
    )
    return fit_quality_model(
        docs,
        make_labels_df(spark, [*enumerate(labels), *edge_case_labels]),
        max_rows_per_class=200,
    )


def score_texts(spark, model, texts):
    return np.array(
        [
            row.score
            for row in score_quality(
                create_documents_df(spark, enumerate(texts)), model
            ).collect()
        ]
    )


def test_classifies_held_out_texts_with_calibrated_scores(spark, model):
    texts, labels = zip(*make_labelled_texts(Random(2), 300))
    scores = score_texts(spark, model, texts)
    assert np.mean((scores >= 0.3) == labels) >= 0.97
    assert scores.mean() == pytest.approx(0.75, abs=0.04)


def test_scores_long_text_without_truncation(spark, model):
    rng = Random(3)
    prefix = generate_text(rng, 2000)
    clean_score, corrupted_score = score_texts(
        spark,
        model,
        [
            prefix + generate_text(rng, 60_000),
            prefix + "### ".join(prefix.split()) * 30,
        ],
    )
    assert clean_score > 0.8 and corrupted_score < 0.2


def test_scores_edge_case_rows_without_shuffle(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "ka ri"),
        (2, "ka ri"),
        (3, "ka ri", "lo", "other source"),
    ]
    scored_df = score_quality(
        with_conflicting_columns(create_documents_df(spark, rows), "score", "margin"),
        model,
    )
    scores = [row.score for row in scored_df.collect()]
    assert (
        scores[:2] == [0, 0]
        and len(set(scores[2:])) == 1
        and all(0 <= score <= 1 for score in scores)
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_falls_back_to_class_prior_when_a_class_is_missing(spark):
    docs = create_documents_df(spark, [(1, "ka"), (2, None), (3, "mo")])
    single_class_model = fit_quality_model(
        docs, make_labels_df(spark, [(1, 1), (2, 1), (3, 1)])
    )
    assert score_texts(spark, single_class_model, ["ka", "###"]) == pytest.approx(
        [0.8, 0.8]
    )

    empty_model = fit_quality_model(
        create_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert score_texts(spark, empty_model, ["ka"]) == pytest.approx([0.5])
    assert not len(score_texts(spark, empty_model, []))
