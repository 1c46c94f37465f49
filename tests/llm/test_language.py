import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rentledger.llm.language import (
    MAX_LANGUAGES,
    fit_language_models,
    identify_language,
)
from rentledger.llm.queries import language_predictions, read_table
from rentledger.llm.segmentation import PieceVocabulary
from tests.llm.support import assert_rows_preserved, collect_by_text, make_documents_df

VOCABULARY = PieceVocabulary(
    [piece.encode() for piece in (" a", "ab", "ba", "aba", " abab", "é", "bé")]
)
WORDS = ["a", "abababa", "babé", "z", "abab"]


def enumerate_segmentations(remaining):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(remaining[len(piece) :])
            )


@pytest.fixture(scope="module")
def probabilities():
    return np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)), size=2).T


def test_forward_algorithm_sums_over_all_segmentations(probabilities):
    segmentations_per_word = (
        enumerate_segmentations(f" {word}".encode()) for word in WORDS
    )
    expected = [
        sum(probabilities[seg].prod(axis=0) for seg in segmentations)
        for segmentations in segmentations_per_word
    ]
    assert VOCABULARY.log_likelihoods(pa.array(WORDS), probabilities) == pytest.approx(
        np.log(expected)
    )


def test_expected_counts_weight_segmentations_by_posterior(probabilities):
    model = probabilities[:, 0]
    expected = np.zeros(len(VOCABULARY.pieces))
    for frequency, word in enumerate(WORDS, start=1):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for seg in segmentations:
            np.add.at(
                expected,
                seg,
                frequency
                * model[seg].prod()
                / sum(model[s].prod() for s in segmentations),
            )
    actual = VOCABULARY.expected_counts(
        pa.array(WORDS), np.arange(1, len(WORDS) + 1), model
    )
    assert actual == pytest.approx(expected)


def test_long_word_does_not_underflow():
    low_probabilities = np.full((len(VOCABULARY.pieces), 1), 1e-9)
    actual = VOCABULARY.log_likelihoods(pa.array(["z" * 9999]), low_probabilities)
    assert actual[0, 0] == pytest.approx(10_000 * math.log(1e-9))


def make_labeled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_scores_full_text_and_breaks_ties_by_language_order(spark, odd_docs):
    rows = [("xa", "abab aba"), ("xb", "abab aba"), ("xz", "zuzu zu"), (None, "zuzu")]
    models = fit_language_models(make_labeled_df(spark, rows), VOCABULARY)
    mostly_z = "abab " * 500 + "ZUZU " * 900
    predictions = collect_by_text(
        identify_language(
            make_documents_df(spark, [(1, "abab"), (2, mostly_z)]), models
        ),
        "lang_pred",
    )
    assert predictions == {"abab": "xa", mostly_z: "xz"}

    edge_case_df = identify_language(odd_docs, models)
    assert_rows_preserved(edge_case_df, "lang_pred", "score")
    for text, (language, score) in collect_by_text(
        edge_case_df, "lang_pred", "score"
    ).items():
        has_letters = any(map(str.isalpha, text or ""))
        assert (language != "und", 0 < score <= 1) == (has_letters, has_letters)


def test_empty_training_set_predicts_undetermined(spark, odd_docs, no_docs):
    models = fit_language_models(make_labeled_df(spark, []), VOCABULARY)
    predictions = collect_by_text(
        identify_language(odd_docs, models), "lang_pred", "score"
    )
    assert set(predictions.values()) == {("und", 0)}
    assert identify_language(no_docs, models).isEmpty()


def test_rejects_too_many_distinct_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_models(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'a' AS text"),
            VOCABULARY,
        )


def test_held_out_accuracy_exceeds_98_percent(spark, sample):
    predictions_df = language_predictions(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    match_counts = Counter(
        row.lang == row.lang_pred for row in predictions_df.filter("held_out").collect()
    )
    assert 280 < match_counts.total() < 390
    assert match_counts[True] > 0.98 * match_counts.total()
