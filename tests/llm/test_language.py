"""Tests for language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import numpy as np
import pytest

from eventlens.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_language,
    filter_languages,
)
from tests.llm.support import (
    SYLLABLES,
    collect_sorted_by_id,
    generate_text,
    table,
    make_texts_df,
)

TRAINING_SCHEMA = "text string, lang string"
LABELLED_TEXTS = [
    (generate_text(seed, 40, lang), lang) for lang in SYLLABLES for seed in range(60)
]
LABELLED_TEXTS += [(None, "aa"), ("123", "digits"), (generate_text(0, 30), None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, LABELLED_TEXTS, TRAINING_SCHEMA))


def collect_predictions(spark, model, texts) -> list[tuple[str, float]]:
    return [
        tuple(row["language"].values())
        for row in collect_sorted_by_id(
            identify_language(make_texts_df(spark, texts), model)
        )
    ]


def test_identifies_held_out_texts_as_short_as_three_words(spark, model):
    held_out = [
        (generate_text(seed, size, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 130)
        for size in (3, 80)
    ]
    predictions = collect_predictions(spark, model, [text for text, _ in held_out])
    assert [lang for lang, _ in predictions] == [lang for _, lang in held_out]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_long_texts_are_not_truncated(spark, model):
    [(lang, _)] = collect_predictions(
        spark,
        model,
        [f"{generate_text(0, 300, 'aa')} {generate_text(0, 200_000, 'cc')}"],
    )
    assert lang == "cc"


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        collect_predictions(spark, model, [None, "", "12 34!", "🙂 ²"])
        == [("und", 0.0)] * 4
    )


def test_filter_keeps_requested_languages_and_rejects_unknown_scripts(spark, model):
    docs_df = make_texts_df(
        spark,
        [
            generate_text(200, 20, "aa"),
            generate_text(200, 20, "bb"),
            "これは日本語の文章です",
            "42",
            None,
        ],
    )
    assert [
        row["doc_id"] for row in collect_sorted_by_id(filter_languages(docs_df, model))
    ] == [0, 1]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(filter_languages(docs_df, model, ["bb"]))
    ] == [1]


def test_model_is_independent_of_partitioning_and_row_order(spark, model):
    retrained_model = fit_language_model(
        table(spark, LABELLED_TEXTS[::-1], TRAINING_SCHEMA, 7)
    )
    assert (
        retrained_model.languages == tuple(SYLLABLES)
        and retrained_model.temperature == model.temperature
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_sampling_avoids_bias_on_imbalanced_and_mixed_language_data(spark):
    class_sizes = {"aa": 6000, "bb": 1200, "cc": 400}
    languages = list(SYLLABLES)

    def generate_mixed_text(seed: int, lang: str) -> str:
        return f"{generate_text(seed, 30, lang)} {generate_text(seed, 10 * (seed % 5 == 0), languages[seed % 3])}"

    training_rows = [
        (generate_mixed_text(seed, lang), lang)
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    sampled_model = fit_language_model(
        table(spark, training_rows, TRAINING_SCHEMA),
        TrainingConfig(examples_per_language=400),
    )
    held_out = [
        (generate_mixed_text(-seed, lang), lang)
        for lang in class_sizes
        for seed in range(1, 60)
    ]
    predictions = collect_predictions(
        spark, sampled_model, [text for text, _ in held_out]
    )
    assert [lang for lang, _ in predictions] == [lang for _, lang in held_out] and min(
        score for _, score in predictions
    ) > 0.5


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    sparse_model = fit_language_model(
        table(spark, LABELLED_TEXTS, TRAINING_SCHEMA), TrainingConfig(l1=0.5)
    )
    assert 0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights)


def test_calibration_lowers_confidence_for_noisy_labels(spark):
    noisy_rows = [
        (generate_text(seed, 30, lang), lang)
        for lang in ("aa", "bb")
        for seed in range(300)
    ]
    label_swaps = [("aa", "bb"), ("bb", "aa")]
    noisy_rows += [
        (generate_text(seed, 30, lang), wrong_label)
        for lang, wrong_label in label_swaps
        for seed in range(300, 400)
    ]
    predictions = collect_predictions(
        spark,
        fit_language_model(table(spark, noisy_rows, TRAINING_SCHEMA)),
        [generate_text(-seed, 10) for seed in range(1, 99)],
    )
    assert np.mean([score for _, score in predictions]) == pytest.approx(0.75, abs=0.12)


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    empty_model = fit_language_model(
        table(spark, [("some words", None)], TRAINING_SCHEMA)
    )
    assert collect_predictions(spark, empty_model, ["some words"]) == [("und", 0.0)]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            filter_languages(make_texts_df(spark, ["word", "1"]), empty_model)
        )
    ] == [0]
