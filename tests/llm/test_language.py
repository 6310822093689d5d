from random import Random

import numpy as np
import pytest

from quotemart.llm.language import (
    fit_language_model,
    identify_languages,
    infer_mixture,
    filter_known_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

UNKNOWN_SCRIPT = "αβγ δεζη θικ λμνξ οπρ στυφ χψω " * 9


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (n, generate_text(rng, 300, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 5 + ["ka"] * 30)
    ]
    edge_case_rows = [
        (None, None, "ka"),
        (99, UNKNOWN_SCRIPT, None),
        (100, "123", "digits"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_documents_df(spark, rows + edge_case_rows), "cell"
        )
    )


def predict_languages(spark, model, texts):
    return identify_languages(
        create_documents_df(spark, enumerate(texts)), model
    ).collect()


def test_identifies_language_of_monolingual_held_out_texts(spark, model):
    rng, langs = Random(2), [*SYLLABLES] * 40
    predictions = predict_languages(
        spark,
        model,
        [generate_text(rng, rng.randint(3, 80), lang).upper() for lang in langs],
    )
    assert model.languages == ("ka", "lo", "zh")
    assert [(row.lang_pred, row.score, len(row.languages)) for row in predictions] == [
        (lang, 1, 1) for lang in langs
    ]


def test_language_proportions_cover_entire_long_text(spark, model):
    rng = Random(3)
    parts = {
        lang: generate_text(rng, n_words, lang)
        for lang, n_words in (("ka", 9_000), ("zh", 1_000), ("lo", 30_000))
    }
    (row,) = predict_languages(spark, model, ["\n".join(parts.values())])
    assert [lang for lang, _ in row.languages] == ["lo", "ka", "zh"]
    assert dict(row.languages) == pytest.approx(
        {lang: len(part) / len(row.text) for lang, part in parts.items()}, abs=0.01
    )


def test_em_finds_maximum_likelihood_proportions():
    rng = np.random.default_rng(4)
    samples = np.concatenate([rng.normal(0, 1, 700), rng.normal(2.5, 1, 300)])
    log_likelihoods = -((samples[:, None] - np.array([0, 2.5, -9])) ** 2) / 2
    grid = np.linspace(0, 1, 2001)
    best_weight = grid[
        np.log(np.exp(log_likelihoods[:, :2]) @ np.array([grid, 1 - grid]))
        .sum(axis=0)
        .argmax()
    ]
    assert infer_mixture(log_likelihoods) == pytest.approx(
        [best_weight, 1 - best_weight, 0], abs=0.002
    )


@pytest.mark.parametrize(("evidence", "n_languages"), [(8, 1), (40, 2)])
def test_adds_language_only_when_likelihood_gain_exceeds_penalty(evidence, n_languages):
    assert (
        np.count_nonzero(infer_mixture(np.array([[0.0, -30]] * 20 + [[-evidence, 0]])))
        == n_languages
    )


def test_handles_edge_case_rows_without_shuffle(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "12 ½ — 3!"),
        (3, UNKNOWN_SCRIPT),
        (4, "kari mo", "zh"),
        (4, "kari mo", "zh"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "languages"
    )
    predictions_df = identify_languages(docs, model)
    predictions = [(row.lang_pred, row.score) for row in predictions_df.collect()]
    assert predictions[:3] == [("und", 0)] * 3 and predictions[4:] == [("ka", 1)] * 2
    assert predictions[3][0] in model.languages and predictions[3][1] == 0
    assert "Exchange" not in get_executed_plan(predictions_df)
    assert filter_known_languages(docs, model).collect() == docs.collect()[4:]


def test_breaks_ties_by_language_label(spark):
    tied_model = fit_language_model(
        create_documents_df(spark, [(1, "kari mo", "b"), (2, "kari mo", "a")])
    )
    assert predict_languages(spark, tied_model, ["kari"])[0].lang_pred == "a"


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert predict_languages(spark, empty_model, ["kari"])[
        0
    ].lang_pred == "und" and not predict_languages(spark, empty_model, [])
    assert [
        row.doc_id
        for row in filter_known_languages(
            create_documents_df(spark, [(1, "é"), (2, "1")]), empty_model
        ).collect()
    ] == [1]


def test_raises_when_label_count_exceeds_max_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            create_documents_df(spark, [(n, "ka", str(n)) for n in range(4)]),
            max_languages=3,
        )
